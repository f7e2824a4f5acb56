"""Exact and near duplicates against plain Python, on rows the tests build."""

from __future__ import annotations

import hashlib
import random
import re

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolog.llm.components import connected_components
from aerolog.llm.exact_dedup import CuckooIndex, deduplicated, exact_duplicates
from aerolog.llm.simhash import near_duplicates, near_links, simhash, without_near_duplicates
from tests.llm.frames import ODD_TEXTS, documents, prose


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 60)), max_size=300))
def test_cuckoo_index_behaves_like_a_dict(steps):
    index, plain = CuckooIndex(buckets=2), {}
    for insert, n in steps:
        digest = hashlib.sha256(bytes([n])).digest()
        if insert:
            index.put(digest, n)
            plain[digest] = n
        else:
            assert index.delete(digest) == (plain.pop(digest, None) is not None)
        assert index.count == len(plain)
    for n in range(61):
        digest = hashlib.sha256(bytes([n])).digest()
        assert index.get(digest) == plain.get(digest)


def test_cuckoo_index_grows_from_its_stored_keys():
    index = CuckooIndex(buckets=1)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(20_000)]
    for i, digest in enumerate(digests):
        index.put(digest, i)
    assert index.count == 20_000 and all(index.get(d) == i for i, d in enumerate(digests))


def expected_groups(texts):
    normal = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    out = {}
    for i, n in enumerate(normal):
        group = [j for j, m in enumerate(normal) if m == n]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        out[i] = (keep, len(group), keep == i, hashlib.sha256(n.encode()).hexdigest())
    return out


def test_exact_groups_match_brute_force(spark):
    texts = ODD_TEXTS + [prose(i % 9, 30).replace(" ", " " * (1 + i % 3)) for i in range(60)]
    rows = exact_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == expected_groups(texts)
    assert len(rows) == len(texts)


def test_exact_dedup_of_nothing_and_of_a_withdrawn_text(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
    docs = documents(spark, ["a b", "ab", "c"])
    assert {r.doc_id for r in deduplicated(docs).collect()} == {0, 2}
    gone = {r.doc_id: (r.keep_id, r.kept) for r in exact_duplicates(docs, withdrawn=documents(spark, ["a\nb"])).collect()}
    assert gone == {0: (None, False), 1: (None, False), 2: (2, True)}


def plain_simhash(text, words=3):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_is_the_bit_majority():
    for text in [*[t for t in ODD_TEXTS if t is None or len(t) < 1000], prose(1, 200), "İstanbul ÄÖ Kelvin"]:
        assert simhash(text or "", 3) == plain_simhash(text)


def brute_components(prints, bits):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    label[a], changed = label[b], True
    return label


def test_near_duplicate_clusters_match_brute_force(spark):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for seed in range(12):
        words = prose(seed, 300).split()
        for _ in range(6):
            edited = list(words)
            for _ in range(rng.randint(0, 6)):
                edited[rng.randrange(300)] = "changed"
            texts.append(" ".join(edited))
    rows = near_duplicates(documents(spark, texts)).collect()
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.component_id for r in rows} == brute_components(prints, 3)
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] and len(r.fingerprint) == 16 for r in rows)


def test_one_huge_block_is_compared_in_parts(spark):
    base = 0x0123456789ABCDEF
    rows = [(i, base ^ (1 << i % 40) ^ (1 << (i * 7) % 40)) for i in range(200)]
    prints = {p: i for i, p in reversed(rows)}
    frame = spark.createDataFrame([(i, p) for p, i in prints.items()], "id long, print long")
    found = {r.node: r.component for r in connected_components(near_links(frame, at_once=8)).collect()}
    expected = brute_components({i: p for p, i in prints.items()}, 3)
    assert {i: found.get(i, i) for i in expected} == expected


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_near_duplicates_leave_one_document_each(spark):
    text = prose(5, 100)
    docs = documents(spark, [text, text.upper(), prose(6, 100), None])
    assert {r.doc_id for r in without_near_duplicates(docs).collect()} == {0, 2, 3}
    assert near_duplicates(documents(spark, [])).count() == 0
