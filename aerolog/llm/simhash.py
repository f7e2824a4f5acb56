"""Near duplicates by SimHash fingerprints, found through pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.common import stage, table
from aerolog.llm.components import connected_components

SEED = 42
#: Shingles whose hashes are counted at once.
HASHES_AT_ONCE = 1 << 16


def simhash(text: str, words: int) -> int:
    """The 64-bit fingerprint of a text: a bit is set if over half the shingle hashes set it."""
    tokens = text.encode().lower().split()  # bytes: A-Z and ASCII white space only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(tokens) - words + 1].tolist(), ends[words - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[at : at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3, key: str = "doc_id") -> DataFrame:
    """``(doc_id, print)``: the fingerprint of every text as a signed 64-bit number; null texts count as empty.

    Another ``key``, a column of numbers, is returned as well.
    """
    ids = list(dict.fromkeys(["doc_id", key]))

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_py() or "", words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found.view(np.int64))], [*ids, "print"])

    columns = ", ".join(f"`{c}` long" for c in ids)
    return docs.select(*[F.col(c).cast("long") for c in ids], "text").mapInArrow(prints, f"{columns}, print long")


def _block_masks(bits: int, blocks: int) -> list[int]:
    """Bit masks of every choice of ``blocks - bits`` blocks, as signed numbers.

    ``bits`` differing bits touch at most ``bits`` blocks, so two fingerprints
    that close agree on all others, whichever those are.
    """
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(prints: np.ndarray, ids: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what ``bits`` or fewer differing bits connect: one fewer than the members of each cluster."""
    while len(prints) > 1:
        frontier = [(prints[0], ids[0])]
        prints, ids = prints[1:], ids[1:]
        while frontier and len(prints):
            at, name = frontier.pop()
            near = np.bitwise_count(prints ^ at) <= bits
            if near.any():
                yield from ((int(name), int(other)) for other in ids[near])
                frontier += zip(prints[near], ids[near])
                prints, ids = prints[~near], ids[~near]


def near_links(prints: DataFrame, bits: int = 3, blocks: int = 6, at_once: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints differing in ``bits`` or fewer bits.

    ``prints`` (``id``, ``print``) has each fingerprint once.  Every fingerprint
    joins one block key per choice of agreeing blocks; within a key the exact
    bit distance decides.  A key with more than ``at_once`` members is cut into
    parts, and each pair of parts is compared on its own, so a very large group
    of near copies spreads over many tasks and no pair is missed.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(m).alias("key")) for i, m in enumerate(_block_masks(bits, blocks))]))
    keyed = stage(prints.select("id", "print", keys.alias("k")).select("id", "print", "k.choice", "k.key"), "blocks")
    large = keyed.groupBy("choice", "key").count().filter(F.col("count") > at_once)
    large = large.select("choice", "key", F.ceil(F.col("count") / (at_once / 2)).cast("int").alias("parts"))
    dealt = keyed.join(large, ["choice", "key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(F.least(own, j).alias("low"), F.greatest(own, j).alias("high")))
    dealt = dealt.select("choice", "key", "id", "print", F.explode(pairs).alias("pair")).select("choice", "key", "pair.low", "pair.high", "id", "print")
    group = ["choice", "key", "low", "high"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None  # the last group of a batch may go on in the next
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in range(6)])
            rows = rows if carried is None else np.concatenate((carried, rows), axis=1)
            cuts = np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(axis=0)) + 1
            last = cuts[-1] if len(cuts) else 0
            yield linked(rows[:, :last], cuts[:-1])
            carried = rows[:, last:]
        if carried is not None:
            yield linked(carried, np.array([], np.int64))

    def linked(rows: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        bounds = np.concatenate(([0], cuts, [rows.shape[1]]))
        found: list[tuple[int, int]] = []
        for i in np.flatnonzero(np.diff(bounds) > 1):
            part = rows[4:, bounds[i] : bounds[i + 1]]
            found += _spanning_links(part[1].view(np.uint64), part[0], bits)
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """The cluster of near duplicates of every document.

    Documents link when the fingerprints of their ``words``-word shingles
    differ in ``bits`` or fewer bits, and links carry on from one to the next.
    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the cluster, for every input
    row.  Documents with equal fingerprints enter the search once.  Empty and
    null texts have fingerprint zero and link like any other.  Ids must not be null.
    """
    rows = stage(fingerprints(docs, words), "fingerprints")
    distinct = stage(rows.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    components = connected_components(near_links(distinct, bits))
    named = distinct.join(components, distinct["id"] == components["node"], "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3, key: str = "doc_id") -> DataFrame:
    """``docs`` (unique ``key``) with one document of each cluster.

    That is the one with the smallest ``doc_id``, and of equal ones the one with
    the smallest ``key``; documents without an id come last.
    """
    rows = stage(fingerprints(docs, words, key), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key"))
    distinct = stage(rows.groupBy("print").agg(F.min(order).alias("first")).select("print", "first", "first.key"), "distinct-fingerprints")
    components = connected_components(near_links(distinct.select(F.col("key").alias("id"), "print"), bits))
    named = distinct.join(components, distinct["key"] == components["node"], "left")
    first = named.groupBy(F.coalesce("component", "key")).agg(F.min("first").alias("first")).select(F.col("first.key").alias(key))
    return docs.join(first, key, "left_semi")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate cluster of every document: three-word shingles, at most three differing bits."""
    return near_duplicates(table(spark, data_dir, "documents"), words=3, bits=3)
