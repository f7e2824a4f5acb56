"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling of their blocks."""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.common import free_name, global_positions, table

#: Sources one schedule takes; their names and weights are all that reaches the driver.
MOST_SOURCES = 2_000


def slot_shares(weights: Mapping[str, float], slots: int) -> dict[str, int]:
    """Whole slots per source that add up to ``slots``, at least one each, in proportion to the weights."""
    total = sum(weights.values())
    spare = slots - len(weights)
    exact = {s: spare * w / total for s, w in weights.items()}
    shares = {s: 1 + math.floor(e) for s, e in exact.items()}
    for s in sorted(exact, key=lambda s: (math.floor(exact[s]) - exact[s], s))[: slots - sum(shares.values())]:
        shares[s] += 1
    return shares


def pfair_schedule(shares: Mapping[str, int]) -> list[tuple[str, int, int]]:
    """``(source, block, slot)`` for one period, in which each source has ``shares[source]`` blocks.

    Block ``j`` of a source with weight ``w`` is released at ``floor(j / w)``
    and due at ``ceil((j + 1) / w)``.  Each slot takes the released block that
    is due first.  All deadlines are met, so after any number of slots a source
    is less than one block away from its exact share.
    """
    period = sum(shares.values())
    released = [(0, s, 0) for s in sorted(shares)]  # (release, source, block)
    ready: list[tuple[int, str, int]] = []  # (deadline, source, block)
    plan = []
    heapq.heapify(released)
    for slot in range(period):
        while released and released[0][0] <= slot:
            _, source, block = heapq.heappop(released)
            heapq.heappush(ready, (-(-(block + 1) * period // shares[source]), source, block))
        _, source, block = heapq.heappop(ready)
        plan.append((source, block, slot))
        if block + 1 < shares[source]:
            heapq.heappush(released, ((block + 1) * period // shares[source], source, block + 1))
    return plan


def mixing_order(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.5, block: int = 16, slots_per_source: int = 500, key: str = "doc_id") -> DataFrame:
    """The place of every document in a stream that mixes the sources to target weights.

    ``weights`` maps sources to target shares of the stream's documents; without
    it, a source weighs its number of documents to the power ``temperature``.
    Each source is put into a stable random order and cut into blocks of
    ``block`` documents, which :func:`pfair_schedule` interleaves.  The schedule
    repeats after ``slots_per_source`` slots for each source, to which weights
    are rounded.  No document is dropped or repeated: when a source runs out,
    the others go on in their proportions.

    Returns ``doc_id``, ``source``, ``block``, ``slot`` and ``position`` (from 0,
    without gaps) for every row.  A null source is a source named by the empty
    text.  Sources without a weight, or with weight zero, get the smallest share
    there is, one slot of a period.  Another ``key``, which tells rows apart
    where ids are null or repeated, is returned as well.
    """
    ids = list(dict.fromkeys(["doc_id", key]))
    named = docs.select(*ids, F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.lit(1).alias("_one"))
    found = {r["source"]: r["count"] for r in named.groupBy("source").count().limit(MOST_SOURCES + 1).collect()}
    if len(found) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources: mix groups of them instead")
    targets = {s: n**temperature for s, n in found.items()} if weights is None else {s: weights.get(s, 0.0) for s in found}
    if not sum(targets.values()):
        targets = dict.fromkeys(targets, 1.0)
    shares = slot_shares(targets, slots_per_source * len(targets)) if targets else {}
    plan = [(s, j, slot, shares[s]) for s, j, slot in pfair_schedule(shares)]
    schedule = docs.sparkSession.createDataFrame(plan, "source string, _turn long, _slot long, _share long")

    shuffled = global_positions(named.withColumn("_mix", F.xxhash64(F.coalesce("doc_id", key))), ["source", "_mix", *ids], "_one", "sources")
    firsts = shuffled.groupBy("source").agg(F.min("index").alias("_first"))
    shares_of = schedule.select("source", "_share").distinct()
    queued = (
        shuffled.join(F.broadcast(firsts.join(shares_of, "source")), "source")  # one row per source
        .withColumn("_place", F.col("index") - F.col("_first"))
        .withColumn("block", F.expr(f"_place div {block}"))
        .withColumn("_turn", F.expr("block % _share"))
        .drop("index", "before", "total", "_share")
    )
    period = sum(shares.values())
    slotted = queued.join(F.broadcast(schedule), ["source", "_turn"]).withColumn("slot", F.expr(f"(block div _share) * {period} + _slot"))
    placed = global_positions(slotted.select(*ids, "source", "block", "slot", "_place", "_one"), ["slot", "_place"], "_one", "mixed")
    return placed.select(*ids, "source", "block", "slot", F.col("index").alias("position"))


def mixed(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` (unique ``key``) sorted into mixing order; files written from it keep that order."""
    position = free_name(docs, "_position")
    order = mixing_order(docs, key=key, **options).select(key, F.col("position").alias(position))
    return docs.join(order, key).sort(position).drop(position)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in an order that mixes their sources by the square root of their sizes."""
    return mixing_order(table(spark, data_dir, "documents"))
