"""The corpus pipeline: what each stage drops, and that the mix survives into the shards."""

from __future__ import annotations

import pytest

import corpus_pipeline
from aerolog.llm.common import stage
from tests.llm.frames import ODD_TEXTS, SCHEMA, documents, prose


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = prose(1070, 40)
    texts = [prose(i, 60) for i in range(200)]
    texts += [prose(3, 60), prose(4, 60).upper(), " ".join(w + "***" for w in prose(5, 60).split()), f"{prose(91, 30)} {item}", *ODD_TEXTS]
    documents(spark, texts, sources=("a", "a", "a", "b")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 200, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_drops_junk_copies_and_leaks_and_shards_the_rest(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, sizes = docs.columns, []
    for name, step in corpus_pipeline.STAGES:
        docs = stage(step(spark, docs, corpus), "test")
        sizes.append(docs.count())
        if name != "sharding":
            assert docs.columns == columns
    kept = {r.doc_id for r in docs.collect()}
    assert set(range(200)) <= kept and not kept & {200, 201, 202, 203}
    assert sizes == sorted(sizes, reverse=True) and sizes[2:] == [len(kept)] * 3
    slots = docs.groupBy("shard").agg({"slot": "max", "*": "count"}).collect()
    assert all(r["max(slot)"] + 1 == r["count(1)"] for r in slots)
    assert corpus_pipeline.run(spark, corpus).count() == len(kept)


def test_rows_without_an_id_or_with_a_repeated_one_are_kept_once(spark, tmp_path):
    texts = [prose(i, 60) for i in range(60)]
    junk, item = prose(61, 60).upper(), prose(62, 40)
    unnamed = [*texts[40:50], texts[45], texts[3], junk, item]  # a copy in the group, one of a named text, junk and a leak
    repeated = [*texts[50:60], texts[55], junk, item]
    rows = [(i, t) for i, t in enumerate(texts[:40])] + [(None, t) for t in unnamed] + [(7, t) for t in repeated]
    docs = spark.createDataFrame([(i, t, "en", "ab"[n % 2], len(t)) for n, (i, t) in enumerate(rows)], SCHEMA)
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40) if i != 7], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.text for r in found) == sorted(texts)
    assert {r.text: r.doc_id for r in found} == {t: i if i < 40 else None if i < 50 else 7 for i, t in enumerate(texts)}
    assert len({(r.shard, r.slot) for r in found}) == len(texts)


def test_columns_of_any_name_stay_and_empty_tables_pass(spark, corpus, tmp_path):
    names = ["_file", "_row", "_place", "_position", "_row_key", "_ROW_KEY_", "_metadata", "_spot", "_path"]
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for folder, rows in (("named", docs), ("empty", docs.limit(0))):
        rows.selectExpr("*", *[f"concat('{n}', doc_id) AS `{n}`" for n in names]).write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        for table in ("benchmark", "labels"):
            spark.read.parquet(f"{corpus}/{table}.parquet").write.parquet(f"{tmp_path}/{folder}/{table}.parquet")
    found = corpus_pipeline.run(spark, f"{tmp_path}/named")
    assert found.columns == [*docs.columns, *names, "shard", "slot"]
    rows = found.collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in corpus_pipeline.run(spark, corpus).collect()}
    assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").collect() == []
