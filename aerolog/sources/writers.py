"""Writers: append, insert-if-absent, and replace-by-key upserts on Parquet.

Plain Parquet has no MERGE, so an upsert rewrites only the partitions it
touches: the new rows are staged in the shared checkpoint folder (which also
cuts the lineage, so a lost executor recomputes from the staged files, not
from the raw scan), merged with the stored rows of the touched partitions,
staged again, and then swapped in with dynamic partition overwrite.
Partitions the batch does not touch are never read or rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.session import new_work_path
from aerolog.specs import STATION, TIME


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def rebalanced(df: DataFrame, partition_by) -> DataFrame:
    """Group rows by the output partition columns before a partitioned write.

    Without it every task writes a file into every partition it holds (tasks
    times partitions small files).  The rebalance hint hashes rows by the
    partition columns, and adaptive execution splits a partition that grew
    too big and merges small ones, so each output partition gets a few
    files of reasonable size without a sampling pass over the input.
    Each file is ordered by station, then newest first.
    """
    return newest_first(df.hint("rebalance", *partition_by), partition_by) if partition_by else df


def newest_first(df: DataFrame, partition_by) -> DataFrame:
    """Order each task's rows by output partition, station and time, newest first."""
    # Inside each file: station, then newest first, so station and time
    # predicates skip row groups through Parquet statistics.
    order = [F.col(c) for c in partition_by]
    if STATION in df.columns:
        order.append(F.col(STATION))
    order += [F.col(t).desc() for t in ("bucket", TIME) if t in df.columns][:1]
    return df.sortWithinPartitions(*order)


def append(df: DataFrame, columns, target: str, partition_by=()) -> None:
    """Append rows with the given columns, in that order, to a Parquet target."""
    writer = rebalanced(df.select(*columns), partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def insert_if_absent(new: DataFrame, existing: DataFrame, keys) -> DataFrame:
    """Rows of ``new`` whose key is not stored yet; the stored row wins."""
    keys = list(keys)
    return new.join(existing.select(*keys).distinct(), keys, "left_anti")


def stage(df: DataFrame, spark: SparkSession, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back."""
    path = new_work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def replace_partitions(spark: SparkSession, merged: DataFrame, target: str, partition_by) -> None:
    """Overwrite exactly the partitions present in ``merged``; others stay."""
    (
        rebalanced(merged, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(target)
    )


def touched_partitions(df: DataFrame, columns) -> list[tuple]:
    """Distinct partition values present in ``df``.

    The list is as long as the number of partitions one batch touches (days,
    periods), never the number of rows, so it is safe to bring to the driver;
    it turns into a static partition filter, which Spark applies when listing
    files, so untouched partitions are never opened.
    """
    return [tuple(r) for r in df.select(*columns).distinct().collect()]


def prune_to(stored: DataFrame, columns, values) -> DataFrame:
    """``stored`` restricted to the listed partition values (a superset filter per column)."""
    if not values:
        return stored.limit(0)
    cond = None
    for i, c in enumerate(columns):
        p = F.col(c).isin(sorted({v[i] for v in values if v[i] is not None}))
        if any(v[i] is None for v in values):
            p = p | F.col(c).isNull()
        cond = p if cond is None else cond & p
    return stored.where(cond)


def upsert_by_key(
    spark: SparkSession,
    new: DataFrame,
    target: str,
    keys,
    partition_by,
    schema: T.StructType,
) -> None:
    """Replace stored rows by key with ``new`` rows; other stored rows stay.

    ``new`` should be cheap to read several times (staged, or derived from
    staged data).  Only partitions holding new rows are read and rewritten:
    the stored table is read with a static filter on the touched partition
    values (pruned at file listing), then semi-joined on the exact partition
    tuples.
    """
    keys = list(keys)
    partition_by = list(partition_by)
    if not path_exists(spark, target):
        rebalanced(new, partition_by).write.mode("append").partitionBy(*partition_by).parquet(target)
        return
    stored = spark.read.schema(schema).parquet(target)
    touched = new.select(*partition_by).distinct()
    pruned = prune_to(stored, partition_by, touched_partitions(new, partition_by))
    stored_touched = pruned.join(touched, partition_by, "left_semi")
    kept = stored_touched.join(new.select(*keys), keys, "left_anti")
    merged = kept.unionByName(new.select(*stored.columns))
    staged = stage(merged, spark, "upsert-merge", schema)
    replace_partitions(spark, staged, target, partition_by)


def with_day(df: DataFrame, column: str, name: str = "day") -> DataFrame:
    """Add the UTC calendar day of ``column`` as a date partition column."""
    return df.withColumn(name, F.to_date(F.col(column)))


def with_week(df: DataFrame, column: str, name: str = "week") -> DataFrame:
    """Add the first day of the 7-day span of ``column`` (UTC, counted from 1970-01-01) as a date partition column."""
    day = F.to_date(F.col(column))
    return df.withColumn(name, F.date_sub(day, F.pmod(F.unix_date(day), F.lit(7))))
