"""Interleaving of source blocks: deviation from the target weights, whole results, odd rows."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from aerolog.llm.mixing import mixed, mixing_order, pfair_schedule, slot_shares
from tests.llm.frames import documents


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.text("abcdef", min_size=1, max_size=2), st.integers(1, 40), min_size=1, max_size=9))
def test_every_source_stays_within_one_block_of_its_share(shares):
    plan, period = pfair_schedule(shares), sum(shares.values())
    done = dict.fromkeys(shares, 0)
    for slot, (source, block, at) in enumerate(plan):
        assert (at, block) == (slot, done[source])
        done[source] += 1
        for s, n in done.items():
            assert abs(n - Fraction((slot + 1) * shares[s], period)) < 1
    assert done == dict(shares)


def test_shares_add_up():
    assert slot_shares({"a": 3, "b": 1, "c": 0}, 100) == {"a": 74, "b": 25, "c": 1}


def test_documents_are_mixed_whole(spark):
    docs = documents(spark, [str(i) for i in range(900)], sources=("a", "a", "b"))
    rows = sorted(mixing_order(docs, weights={"a": 1, "b": 1}, block=4, slots_per_source=10).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(900)) and len({r.doc_id for r in rows}) == 900
    for end in range(8, 600, 8):  # source b has 300 documents, so both last for 600
        assert abs(sum(r.source == "a" for r in rows[:end]) - end / 2) <= 4
    ordered = [r.doc_id for r in mixed(docs, weights={"a": 1, "b": 1}, block=4, slots_per_source=10).collect()]
    assert ordered == [r.doc_id for r in rows]


def test_odd_sources(spark):
    docs = documents(spark, ["x", None, "", "y", "x"], sources=(None, "", "b"))
    assert sorted(r.position for r in mixing_order(docs).collect()) == [0, 1, 2, 3, 4]
    assert mixing_order(docs, weights={}).count() == 5
    assert mixing_order(documents(spark, [])).count() == 0 and mixed(documents(spark, [])).count() == 0
