"""Benchmark questions in documents: exact, re-parameterised, inconsistent and unrelated ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolog.llm.decontamination import NAME, NUMBER, UNIT, contaminated, decontaminated, template_tokens, valued_tokens
from tests.llm.frames import ODD_TEXTS, documents, prose

# Made-up questions for the tests.
QUESTION = "On the market Anna sells 12 apples, and later Anna buys 3 kg of pears and gives 12 apples to her friend Otto for free."
CHANGED = "On the market Berta sells 40 apples, and later Berta buys 2.5 lb of pears and gives 40 apples to her friend Emil for free."
MIXED_UP = "On the market Berta sells 40 apples, and later Clara buys 2.5 lb of pears and gives 41 apples to her friend Emil for free."


def benchmark(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_templates_and_values_have_the_same_tokens(spark):
    texts = [QUESTION, "A 5 km run, 3.5% of 1,000 in 2 Hours; at Rome X9.", "", None, "12", "1.2.3 a-b x3y", "The U.S. Army and O'Neil", prose(1, 50), "ÄÖ Ünit 5°"]
    frame = documents(spark, texts).select(template_tokens(F.col("text")).alias("t"), valued_tokens(F.col("text")).alias("v"))
    for row in frame.collect():
        assert row.t == [v[0] if v[0] in (NAME, NUMBER, UNIT) else v for v in row.v]


def test_changed_slots_are_found_and_inconsistent_ones_are_not(spark):
    before, after = prose(1, 60), prose(2, 60)
    texts = [f"{before}. {QUESTION} {after}", f"{before}. {CHANGED}", f"{MIXED_UP} {after}", before, *ODD_TEXTS, "12 " * 500]
    found = contaminated(documents(spark, texts), benchmark(spark, QUESTION, None, "", "too short", prose(9, 40))).collect()
    assert {(r.doc_id, r.item_id, r.changed_slots > 0) for r in found} == {(0, 0, False), (1, 0, True)}
    clean = decontaminated(documents(spark, texts), benchmark(spark, QUESTION))
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {0, 1}


def test_plain_passages_match_brute_force(spark):
    items = [prose(seed, 20 + seed) for seed in range(10)]
    texts = [f"{prose(50 + i, 30)} {items[i % 10] if i % 3 else ''} {prose(80 + i, 30)}" for i in range(30)]
    found = {(r.doc_id, r.item_id) for r in contaminated(documents(spark, texts), benchmark(spark, *items)).collect()}
    assert found == {(i, j) for i, t in enumerate(texts) for j, item in enumerate(items) if item in t}
    assert contaminated(documents(spark, []), benchmark(spark, *items)).count() == 0


def test_whole_copies_are_found_in_any_case_and_length(spark):
    items = ["What is the capital of France?", "What is 12 plus 30?", "12 + 30 = ?", QUESTION, "Ada, Bob, Cy and Di had 3, 4, 5 and 6 kg in Rome, Oslo, Bonn and Kiel.", "Who?"]
    around = [prose(i, 40) for i in range(3)]
    texts = [f"{around[0]} {change(item)} {around[1]}" for item in items[:5] for change in (str, str.upper, str.lower)]
    clean = [*around, "What is the capital of Spain? Who? What is 12 plus 31? 12 + 31 =", "what is the capital of", *ODD_TEXTS]
    rows = contaminated(documents(spark, texts + clean), benchmark(spark, *items)).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, i // 3) for i in range(15)}
    assert all(r.changed_slots == 0 for r in rows)
