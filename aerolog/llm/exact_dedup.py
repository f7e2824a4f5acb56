"""Exact deduplication with a cuckoo-filter index over the digests of live texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.common import stage, table

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLOTS = 4
#: Entries moved on before an insertion counts as an overflow.
MOVES = 64
#: Groups a task gathers before it passes them on; bounds its memory.
GATHERED = 100_000


class CuckooIndex:
    """Digests of live texts: a cuckoo filter in front of the stored keys.

    Each digest has two candidate buckets of four slots.  A slot holds a short
    fingerprint, and beside it the stored digest and its payload.  A look-up
    reads the fingerprints first; only a hit is verified against the stored
    digest.  An insertion that finds no free slot moves other entries to their
    second bucket; when that fails too, the index doubles and is refilled from
    its stored keys, so no entry is ever lost.
    """

    def __init__(self, buckets: int = 1024):
        self._allocate(buckets)

    def _allocate(self, buckets: int) -> None:
        self.buckets, self.count = buckets, 0  # a power of two
        self.prints = bytearray(2 * SLOTS * buckets)
        self.entries: list = [None] * (SLOTS * buckets)

    def _home(self, digest: bytes) -> tuple[bytes, int]:
        mark = digest[:2] if digest[:2] != b"\0\0" else b"\0\1"  # zero marks a free slot
        return mark, int.from_bytes(digest[2:8], "big") & (self.buckets - 1)

    def _other(self, bucket: int, mark: bytes) -> int:
        return bucket ^ ((int.from_bytes(mark, "big") * 0x5BD1E995 | 1) & (self.buckets - 1))

    def _find(self, digest: bytes) -> int | None:
        mark, bucket = self._home(digest)
        for b in (bucket, self._other(bucket, mark)):
            for slot in range(SLOTS * b, SLOTS * (b + 1)):
                if self.prints[2 * slot : 2 * slot + 2] == mark and self.entries[slot][0] == digest:
                    return slot
        return None

    def get(self, digest: bytes):
        """The payload stored for ``digest``; None if it is not live."""
        slot = self._find(digest)
        return None if slot is None else self.entries[slot][1]

    def put(self, digest: bytes, payload) -> None:
        """Insert ``digest``, or replace its payload."""
        slot = self._find(digest)
        if slot is not None:
            self.entries[slot] = (digest, payload)
            return
        pending = [(digest, payload)]
        while pending:
            left_over = self._place(pending.pop())
            if left_over is not None:
                pending += [left_over, *(e for e in self.entries if e is not None)]
                self._allocate(2 * self.buckets)

    def _place(self, entry: tuple) -> tuple | None:
        """Store an entry, moving others on if need be; the entry left without a slot, if any."""
        mark, bucket = self._home(entry[0])
        for turn in range(MOVES):
            for slot in range(SLOTS * bucket, SLOTS * (bucket + 1)):
                if self.entries[slot] is None:
                    self._store(slot, mark, entry)
                    self.count += 1
                    return None
            if turn:  # both buckets are full: take the place of an entry, which goes to its other bucket
                slot = SLOTS * bucket + turn % SLOTS
                moved = self.entries[slot]
                self._store(slot, mark, entry)
                entry, mark = moved, self._home(moved[0])[0]
            bucket = self._other(bucket, mark)
        return entry

    def _store(self, slot: int, mark: bytes, entry: tuple) -> None:
        self.prints[2 * slot : 2 * slot + 2] = mark
        self.entries[slot] = entry

    def delete(self, digest: bytes) -> bool:
        """Remove ``digest``; False if it was not live."""
        slot = self._find(digest)
        if slot is None:
            return False
        self.prints[2 * slot : 2 * slot + 2] = b"\0\0"
        self.entries[slot] = None
        self.count -= 1
        return True


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, length, digest)``: code points of each text and SHA-256 of its UTF-8 form without white space."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found = [hashlib.sha256(t.encode().translate(None, WHITE_SPACE)).digest() for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(found, pa.binary())], ["doc_id", "length", "digest"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digests, "doc_id long, length long, digest binary")


def _better(a: tuple, b: tuple) -> tuple:
    """Two groups of the same text in one: copies add up; the longest original, then the smallest id, stays."""
    best = min(a, b, key=lambda g: (-g[1], g[2] is None, g[2]))
    return a[0] + b[0], best[1], best[2]


GROUP_SCHEMA = "digest binary, copies long, length long, keep_id long"


def _as_batch(groups: list[tuple]) -> pa.RecordBatch:
    names = ["digest", "copies", "length", "keep_id"]
    columns = zip(*groups) if groups else ([], [], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.binary(), *[pa.int64()] * 3])], names)


def _gather_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and task, so that a text with very many copies does not meet in one task row by row."""
    groups: dict[bytes, tuple] = {}
    for batch in batches:
        for doc_id, length, digest in zip(*(c.to_pylist() for c in batch.columns)):
            new = (1, length, doc_id)
            groups[digest] = _better(groups[digest], new) if digest in groups else new
        if len(groups) >= GATHERED:
            yield _as_batch([(d, *g) for d, g in groups.items()])
            groups = {}
    yield _as_batch([(d, *g) for d, g in groups.items()])


def _index_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run one shard of digests through its index; rows without copies take a digest out again."""
    index, withdrawn = CuckooIndex(), []
    for batch in batches:
        for digest, *group in zip(*(c.to_pylist() for c in batch.columns)):
            if group[0] == 0:
                withdrawn.append(digest)
                continue
            live = index.get(digest)
            index.put(digest, _better(live, group) if live else tuple(group))
    for digest in withdrawn:
        index.delete(digest)
    live = [(e[0], *e[1]) for e in index.entries if e is not None]
    for start in range(0, max(1, len(live)), GATHERED):
        yield _as_batch(live[start : start + GATHERED])


def exact_duplicates(docs: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    Each text's digest goes to one shard of the index by its hash.  There a
    cuckoo filter tells new texts from live ones, and hits are verified against
    the stored digests.  Of each group, the document with the longest original
    text stays, then the one with the smallest id.  ``withdrawn`` (``doc_id``,
    ``text``) names texts to take out of the index: no copy of them stays.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  A null text counts as empty, and all empty
    texts are one group.  In a withdrawn group ``keep_id`` is null and ``kept``
    false.  Rows that repeat the id and text that stay are all marked as kept.
    """
    rows = stage(text_digests(docs), "digests")
    groups = rows.mapInArrow(_gather_locally, GROUP_SCHEMA)
    if withdrawn is not None:
        gone = text_digests(withdrawn).select("digest", F.lit(0).cast("long").alias("copies"), "length", F.col("doc_id").alias("keep_id"))
        groups = groups.unionByName(gone)
    live = groups.repartition("digest").mapInArrow(_index_shard, GROUP_SCHEMA).drop("length")
    return rows.join(live, "digest", "left").select(
        "doc_id",
        "keep_id",
        F.coalesce("copies", F.lit(0)).alias("group_size"),
        F.coalesce(F.col("copies").isNotNull() & F.col("doc_id").eqNullSafe(F.col("keep_id")), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs`` (unique ``doc_id``) with one document of each group of equal texts."""
    return docs.join(exact_duplicates(docs).filter("kept").select("doc_id"), "doc_id", "left_semi")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return exact_duplicates(table(spark, data_dir, "documents"))
