"""Undoing disguises, and held-out accuracy.  Insults and disguised words here are made up for the tests."""

from __future__ import annotations

from collections import Counter
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st

from aerolog.llm.toxicity import LEET, PUT_IN, STRETCHED, SWAPPED, UNSEEN, Deobfuscator, _joined_weight, score_toxicity
from tests.llm.frames import ODD_TEXTS, documents, prose

BAD = "grumblax"


@cache
def trained() -> Deobfuscator:
    grams = Counter()
    for word in prose(1, 3000).split() + [BAD] * 50 + ["toad", "idiot"] * 30:
        padded = f"  {word} "
        grams.update(padded[i : i + 3] for i in range(len(padded) - 2))
    return Deobfuscator(grams)


def test_disguised_words_are_restored():
    channel = trained()
    for disguised in ("grumb1ax", "gruuuumblax", "g.r.u.m.b.l.a.x", "grumbl4x!!", "9rumbl@x", "grumblax"):
        assert channel.restore(disguised) == BAD
    assert BAD in channel.words_of("such a g r u m b l a x here")
    for disguised in ("!diot", "idio+", "idiiot", "idiot!", "(idiot)", "|diot,"):
        assert "idiot" in channel.readings(disguised), disguised
    assert {"idiot", "toad"} <= channel.words_of("i d i o t t o a d")
    assert _joined_weight(channel, {"idiot$": 2.0}, "id", "iot") == 2.0 and not _joined_weight(channel, {"toad$": 2.0}, "idiot", "toad")


def every_reading(channel: Deobfuscator, word: str):
    """All ways through the lattice, one sign at a time, with their chances."""
    paths = [(0.0, "")]
    for sign in word:
        letters = [(sign, 0.0)] if sign.isalpha() else [(c, SWAPPED) for c in LEET.get(sign, "")]
        longer = []
        for chance, text in paths:
            last = f"  {text}"[-2:]
            longer += [(chance + cost + channel.chances.get(last + c, UNSEEN), text + c) for c, cost in letters]
            longer += [(chance + STRETCHED, text) for c, _ in letters if text.endswith(c)]
            longer += [] if sign.isalpha() else [(chance + PUT_IN * (6 if sign in LEET else 1), text)]
        paths = longer
    return [(chance + channel.chances.get(f"  {text}"[-2:] + " ", UNSEEN), text) for chance, text in paths]


@settings(max_examples=200, deadline=None)
@given(st.text("idot1!|+.a", min_size=1, max_size=7))
def test_the_decoder_finds_the_likeliest_of_all_readings(word):
    channel = trained()
    readings = every_reading(channel, word)
    best = max(chance for chance, _ in readings)
    assert any(text == channel.decode(word) and chance > best - 1e-9 for chance, text in readings)


def test_held_out_documents_are_told_apart(spark):
    forms = [BAD, BAD, "GRUMBLAX!", "grumb1ax", "g r u m b l a x", "grumblaxen"]
    texts = [prose(i, 60) + (f" {forms[i % 6]} " if i % 4 == 0 else " ") + prose(i + 999, 20) for i in range(400)]
    docs = documents(spark, [*texts, *ODD_TEXTS])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS)
    assert [rows[i].predicted for i in range(200, 400)] == [int(i % 4 == 0) for i in range(200, 400)]
    assert all(0 <= r.score <= 1 for r in rows.values()) and not any(rows[400 + i].predicted for i in range(len(ODD_TEXTS)))


def test_nothing_to_learn_or_score(spark):
    docs = documents(spark, ["a", None])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.predicted for r in score_toxicity(docs, labels).collect()} == {0}
    assert score_toxicity(documents(spark, []), labels).count() == 0
