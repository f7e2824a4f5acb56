"""Tokenizer alignment against one that compares all bytes of whole texts."""

from __future__ import annotations

import gc
import hashlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from aerolog.llm.alignment import WordAlignments, aligned_documents, aligned_texts, alignments, with_pair_counts
from aerolog.llm.common import stage
from aerolog.llm.words import byte_characters, tokenizer_file
from tests.llm.frames import ODD_TEXTS, documents, prose

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
#: Made up: runs of white space, characters of several bytes, special tokens, and one text that the second side changes.
HARD_TEXTS = ["  two  spaces ", "a\n b\t c", "Hé 😀 日本\U0001f9ff x", "it's 12,5% <|endoftext|> <s> <0x41>", "a▁b", "ｆ ﬁ́", "a b   c", "x\x1c y\x00", " "]


@pytest.fixture(scope="module")
def sides():
    first = Tokenizer.from_file(tokenizer_file(FILES[0]))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))


def whole(text: str, sides) -> tuple[list[int], list[int], str, Counter]:
    """Tokens, groups and links of a text, from the owner of each byte."""
    first, second = sides
    to_byte = {c: b for b, c in byte_characters().items()}
    a, b = first.encode(f" {text}", add_special_tokens=False), second.encode(text)
    a_ids = a.ids
    a_pieces = [bytes(to_byte[c] for c in t) for t in a.tokens]
    b_pieces = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or not b"".join(a_pieces) == b"".join(b_pieces) == f" {text}".encode():
        return [], [], "", Counter()
    owners = [[n for n, piece in enumerate(pieces) for _ in piece] for pieces in (a_pieces, b_pieces)]
    links = Counter((a_ids[i], b[j]) for i, j in set(zip(*owners)))
    groups, left, right = [], [], []
    for at, (i, j) in enumerate(zip(*owners)):
        ends = [at + 1 == len(owner) or owner[at + 1] != owner[at] for owner in owners]
        left += [a_ids[i]] * ends[0]
        right += [b[j]] * ends[1]
        if all(ends):
            groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
            left, right = [], []
    return a_ids, b, ";".join(groups), links


def counted(found: dict) -> dict:
    """``(count_sum, n_best)`` of each text."""
    docs = Counter(pair for *_, links in found.values() for pair in links)
    best = defaultdict(int)
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    return {k: (sum(docs[p] * n for p, n in links.items()), sum(n for p, n in links.items() if docs[p] == best[p[0]])) for k, (*_, links) in found.items()}


@pytest.mark.parametrize("most_held", [1_000_000, 40, 0])
def test_alignment_equals_comparing_all_bytes(spark, sides, most_held):
    texts = [*HARD_TEXTS, *ODD_TEXTS, *(prose(i, 30) for i in range(40))]
    expected = {i: whole(text or "", sides) for i, text in enumerate(texts)}
    aligned = stage(alignments(documents(spark, texts), *map(tokenizer_file, FILES)), "test")
    rows = with_pair_counts(aligned, most_held).collect()
    sums = counted(expected)
    assert len(rows) == len(texts) and not expected[HARD_TEXTS.index("a▁b")][0]
    for r in rows:
        a, b, groups, links = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (len(a), len(b), groups, sum(links.values())), texts[r.doc_id]
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (r.count_sum, r.n_best) == sums[r.doc_id]


def test_new_words_are_encoded_together(monkeypatch):
    calls = []
    whole = WordAlignments.whole
    monkeypatch.setattr(WordAlignments, "whole", lambda self, words: calls.append(len(words)) or whole(self, words))
    texts = [prose(i, 300) for i in range(20)]
    known = WordAlignments(*map(tokenizer_file, FILES))
    together = [found[:5] for found in aligned_texts(texts, known)]
    assert len(calls) < 10 < max(calls)
    assert together == [next(aligned_texts([text], WordAlignments(*map(tokenizer_file, FILES))))[:5] for text in texts[:3]] + together[3:]


def test_kept_words_cost_the_garbage_collector_nothing():
    known = WordAlignments(*map(tokenizer_file, FILES))
    list(aligned_texts([prose(i, 300) for i in range(5)], known))
    gc.collect()
    assert known and not any(map(gc.is_tracked, known.values()))


def test_empty_tables(spark):
    assert with_pair_counts(stage(alignments(documents(spark, []), *map(tokenizer_file, FILES)), "test")).collect() == []


def test_all_documents_are_aligned(spark, sides, sf0001):
    expected = {r.doc_id: whole(r.text or "", sides) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    sums = counted(expected)
    rows = aligned_documents(spark, sf0001).collect()
    assert len(rows) == len(expected)
    for r in rows:
        a, b, groups, _ = expected[r.doc_id]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert (r.n_a, r.n_b, r.groups_sha256, (r.count_sum, r.n_best)) == (len(a), len(b), digest, sums[r.doc_id])
