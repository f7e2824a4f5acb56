"""Contiguous shards of near-equal byte size, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.common import clear_names, global_positions, table, with_row_keys


def text_bytes(text: str = "text"):
    """Bytes a text takes in a shard: its UTF-8 length (null: none) and one separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(rows: DataFrame, order: list[str], size: str = "size", shards: int = 16) -> DataFrame:
    """Cut the rows, in ``order``, into ``shards`` contiguous runs of near-equal ``size``.

    The cuts lie at equal fractions of the total size; a row goes to the shard
    that holds its middle byte, so a shard misses its target by less than the
    larger of the two rows at its ends.  A row larger than a target takes a
    shard of its own and may leave a neighbour empty.  ``size`` must be positive.

    Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0).
    Rows that are equal in ``order`` stand next to each other in any order.  An
    empty input gives an empty result; columns of these names are replaced.
    """
    placed = global_positions(clear_names(rows, "shard", "slot", "index", "before", "total"), order, size, "shards")
    shard = F.expr(f"(2 * before + `{size}`) * {shards} div (2 * total)")  # in whole bytes, so cuts are exact
    placed = placed.withColumn("shard", shard.cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("index").alias("_first"))
    return (
        placed.join(F.broadcast(firsts), "shard")  # one row per shard
        .withColumn("slot", F.col("index") - F.col("_first"))
        .drop("index", "before", "total", "_first")
    )


def sharded_files(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` (read from files) with ``shard`` and ``slot``, cut in the order of the files and their rows."""
    keyed, key = with_row_keys(docs)
    placed = assign_shards(keyed.select(key, text_bytes().alias("_size")), [key], "_size", shards).select(key, "shard", "slot")
    return clear_names(keyed, "shard", "slot").join(placed, key).drop(key)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of near-equal bytes over all documents, in order of ``doc_id``."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
