"""Shards of near-equal size against a plain prefix sum."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from aerolog.llm.sharding import assign_shards, text_bytes
from tests.llm.frames import ODD_TEXTS, documents


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(1)
    sizes = [rng.randint(1, 100) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, size long").repartition(7)
    found = sorted((r.doc_id, r.shard, r.slot) for r in assign_shards(rows, ["doc_id"]).collect())
    before, total, slots = 0, sum(sizes), {}
    for (doc_id, shard, slot), size in zip(found, sizes):
        assert shard == (2 * before + size) * 16 // (2 * total)
        assert slot == slots.get(shard, 0)
        slots[shard] = slot + 1
        before += size
    loads = [sum(s for (_, k, _), s in zip(found, sizes) if k == shard) for shard in range(16)]
    assert max(loads) - min(loads) <= 200


def test_odd_rows_keep_their_place(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("shard", F.lit("old")).withColumn("size", text_bytes())
    found = assign_shards(docs, ["doc_id"], shards=4).collect()
    assert len(found) == len(ODD_TEXTS) and {r.shard for r in found} <= {0, 1, 2, 3}
    assert next(r["size"] for r in found if r.doc_id == 0) == 1
    assert assign_shards(documents(spark, []).withColumn("size", text_bytes()), ["doc_id"]).count() == 0
    same = spark.createDataFrame([(1, 5)] * 800, "doc_id long, size long")
    counts = assign_shards(same, ["doc_id"]).groupBy("shard").count().collect()
    assert [r["count"] for r in counts] == [50] * 16
