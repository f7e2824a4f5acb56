"""Shared steps of the corpus operators: table access, staged tables, global row positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolog.session import new_work_path

#: White space between words, as a Java and Python character class: space and \t to \r.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: what follows reads the written files, so a lost
    executor costs a re-read, not the whole computation.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, read from files, with a number of each row's own, whatever ids the rows have or lack; and that column's name.

    It joins the place of the row's file among all files, by part number and
    path, to the row's place in the file, so every read of the same files gives
    the same numbers.  The name is one that ``docs`` doesn't have, so all its
    columns stay.
    """
    key, spot, path = (free_name(docs, name) for name in ("_row_key", "_spot", "_path"))
    origin = docs.metadataColumn("_metadata")
    placed = docs.withColumn(spot, F.struct(origin["file_path"].alias("path"), origin["row_index"].alias("row")))
    files = placed.select(F.col(spot)["path"].alias(path)).distinct()
    part = F.regexp_extract(path, r"part-(\d+)[^/]*$", 1).try_cast("long")
    files = files.withColumn(key, F.shiftleft(F.row_number().over(Window.orderBy(part, path)).cast("long"), 40))  # one row per file
    keyed = placed.join(F.broadcast(files), F.col(spot)["path"] == F.col(path))
    return keyed.withColumn(key, F.col(key) + F.col(spot)["row"]).drop(spot, path), key


def clear_names(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns that clash with the ones an operator adds."""
    taken = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])


def crc_bucket(column: Column, buckets: int) -> Column:
    """crc32 of the value's text form, modulo ``buckets``: a stable split of rows."""
    return F.crc32(column.cast("string").cast("binary")) % buckets


def global_positions(df: DataFrame, order: list[str], size: str, name: str) -> DataFrame:
    """Give every row its place in one global order, without a global sort in one task.

    Rows are dealt into contiguous ranges of ``order``; each range counts its
    rows and sums ``size``; the prefix sums of those totals (one row per range)
    are added to the running sums inside each range.  Equal rows are split over
    ranges as well, so no value can fill a range on its own.

    Adds ``index`` (from 0), ``before`` (sum of ``size`` ahead of the row) and
    ``total`` (the sum over all rows).
    """
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    keys = [*order, "_tie"]
    ranged = stage(keyed.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()), name)
    totals = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(size).alias("_size"))
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_rows_ahead"),
        F.coalesce(F.sum("_size").over(ahead), F.lit(0)).alias("_size_ahead"),
        F.sum("_size").over(everything).alias("total"),
    )
    inside = Window.partitionBy("_range").orderBy(*keys)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranged.withColumn("_row", F.row_number().over(inside))
        .withColumn("_sum", F.sum(size).over(running))
        .join(F.broadcast(offsets), "_range")  # one row per range of the shuffle
        .withColumn("index", F.col("_rows_ahead") + F.col("_row") - 1)
        .withColumn("before", F.col("_size_ahead") + F.col("_sum") - F.col(size))
        .drop("_range", "_tie", "_row", "_sum", "_rows_ahead", "_size_ahead")
    )


def small_enough(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df``, a written table, with a broadcast hint if a count shows that it has at most ``most_rows`` rows.

    Beyond that the join shuffles both sides.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
