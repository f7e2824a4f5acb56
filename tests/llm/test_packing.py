"""Packing: every token lands once, in about as few sequences as the tokens need."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerolog.llm.common import stage
from aerolog.llm.packing import fullest, packed, packed_documents, plan_sequences, token_pieces
from aerolog.llm.words import tokenizer_file
from tests.llm.frames import ODD_TEXTS, SCHEMA, documents, prose

#: Made up to break a word-by-word encoder: signs, contractions, accents in one or two characters, special tokens.
HARD_TEXTS = ["It's O'Neil's. (don't)!?", "áb H̱X ÀÉß ΣΑΣ", "x.'s ...'re 12,5% <|endoftext|> <|ENDOFTEXT|>", "a b c\x1cd\x85e", "日本語 ｆｕｌｌ ﬁ", "İstanbul ŸÿªºµM"]


def sequences(rows):
    """Tokens by sequence, with a check that the pieces fill it without gaps."""
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == len(found[r.sequence_id])
        found[r.sequence_id] += np.frombuffer(r.tokens, "<u4").tolist()
    return found


def test_packed_sequences_hold_every_token_once(spark):
    texts = [*HARD_TEXTS, *ODD_TEXTS, *(prose(i, 5 + 7 * i) for i in range(120))]
    pieces = token_pieces(documents(spark, texts), tokenizer_file("word_bpe_49k.json"), capacity=64)
    rows = packed(stage(pieces, "test"), capacity=64).collect()
    assert max(map(len, sequences(rows).values())) <= 64
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    by_document = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(by_document[r.doc_id]) and r.length == len(r.tokens) // 4
        by_document[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
    for i, text in enumerate(texts):
        assert by_document[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], text


def test_rows_without_an_id_and_empty_tables(spark):
    rows = [(None, "one two", "en", "a", 7), (5, "three", "en", "a", 5), (5, None, "en", "a", None)]
    pieces = token_pieces(spark.createDataFrame(rows, SCHEMA), tokenizer_file("word_bpe_49k.json"))
    found = packed(stage(pieces, "test")).collect()
    assert Counter(r.doc_id for r in found) == {None: 1, 5: 2} and {r.sequence_id for r in found} == {0}
    assert packed(stage(pieces.limit(0), "test")).collect() == []


def test_knapsack_equals_trying_every_set():
    lengths, prices = np.array([3, 5, 7]), np.array([2.0, 4.0, 5.5])
    best, _ = fullest(lengths, prices, 20)
    for room in range(21):
        every = [a * 2 + b * 4 + c * 5.5 for a in range(7) for b in range(5) for c in range(3) if 3 * a + 5 * b + 7 * c <= room]
        assert best[room] == max(every)


def best_fit(sizes, capacity):
    """Sequences used when pieces, longest first, go one by one where they leave the least room."""
    rooms = []
    for size in sorted(sizes, reverse=True):
        room = min((r for r in rooms if r >= size), default=None)
        if room is not None:
            rooms.remove(room)
        rooms.append((capacity if room is None else room) - size)
    return len(rooms)


@pytest.mark.parametrize("times", [1, 1000])
@pytest.mark.parametrize("kind", ["spread", "one length", "wide"])
def test_plans_place_all_pieces_as_tightly_as_one_by_one(kind, times):
    rng = random.Random(3)
    sizes = {"spread": [min(512, int(rng.lognormvariate(4.5, 1)) + 1) for _ in range(3000)], "one length": [200] * 2000 + [rng.randint(1, 150) for _ in range(1000)], "wide": [300] * 50}[kind]
    counts = {size: n * times for size, n in Counter(sizes).items()}
    plan = plan_sequences(counts, 512)
    placed, used = Counter(), 0
    for groups in plan.groups.values():
        for amount, items in groups:
            assert sum(size * n for size, n in items) <= 512
            used += amount
            for size, n in items:
                placed[size] += amount * n
    assert placed == counts
    assert used <= best_fit(sizes, 512) * times * 1.001


def test_all_documents_are_packed(spark, sf0001):
    rows = packed_documents(spark, sf0001).collect()
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and len(ends) <= best_fit([r.length for r in rows], 2048)
    assert len({r.doc_id for r in rows}) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
