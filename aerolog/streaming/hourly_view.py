"""Keep the hourly view current from a stream of readings.

Rules, per row in table order (arrival order):

* rows breaking the key rules never count;
* a row is too late, and never counts, when its timestamp is more than two
  days older than the greatest timestamp among valid rows before it;
* of counted rows sharing (timestamp, location_id) only the first counts.

Spark's watermark advances once per micro-batch, so rows inside one batch
would not see each other.  Each micro-batch therefore computes, for every
row, the greatest earlier timestamp exactly: the maximum carried from
earlier batches, the maxima of earlier chunks of the batch (a small table of
one row per million rows), and a running maximum inside the row's chunk.
That is exact and parallel, and the result does not depend on batch sizes.

State lives beside the view, in two folders used in turn (see
:mod:`aerolog.streaming.state`), and holds only what a later row can still
change:

* ``keys`` -- counted keys inside the allowance;
* ``sums`` -- partial sums per bucket of the days inside the allowance, and of
  those the last batch touched;
* ``view/day=D`` -- the view, rewritten for the days a batch touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.operators.keys import dedup_first, hour_of, valid_key
from aerolog.sources.writers import path_exists, replace_partitions
from aerolog.specs import KEY, STATION, TIME, DatasetSpec
from aerolog.streaming.source import read_stream
from aerolog.streaming.state import last_applied, mark_applied, next_folder

ALLOWANCE = dt.timedelta(days=2)
CHUNK_ROWS = 1_000_000


def _allowance(delta: dt.timedelta) -> Column:
    return F.make_dt_interval(F.lit(delta.days), F.lit(0), F.lit(0), F.lit(delta.seconds))


def counted_rows(batch: DataFrame, prior_max, allowance: dt.timedelta = ALLOWANCE) -> DataFrame:
    """Rows of a batch that are not too late, given the greatest earlier timestamp."""
    valid = batch.where(valid_key()).withColumn("_chunk", F.floor(F.col("_row") / F.lit(CHUNK_ROWS)))
    chunk_max = valid.groupBy("_file", "_chunk").agg(F.max(TIME).alias("_chunk_max"))
    earlier_chunks = Window.orderBy("_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_before = chunk_max.select("_file", "_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_before_chunk"))
    inside = Window.partitionBy("_file", "_chunk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    with_prefix = valid.withColumn("_before_row", F.max(TIME).over(inside)).join(chunk_before, ["_file", "_chunk"], "left")
    prior = F.lit(prior_max).cast(T.TimestampType()) if prior_max is not None else F.lit(None).cast(T.TimestampType())
    before = F.greatest(prior, F.col("_before_chunk"), F.col("_before_row"))
    late = before.isNotNull() & (F.col(TIME) < before - _allowance(allowance))
    return with_prefix.where(~late).drop("_chunk", "_chunk_max", "_before_chunk", "_before_row")


def _partials(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    exprs = []
    for a in spec.view_aggs:
        c = F.col(a.source)
        if a.fn == "avg":
            exprs += [F.sum(c.cast(T.DoubleType())).alias(f"_s_{a.name}"), F.count(c).alias(f"_n_{a.name}")]
        else:
            exprs.append(F.max(c).alias(a.name))
    exprs.append(F.count(F.lit(1)).alias("sample_count"))
    return rows.groupBy(hour_of(TIME).alias("bucket"), F.col(STATION)).agg(*exprs)


def _merge_partials(parts: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add up partial sums per (bucket, station); the result is still partial."""
    exprs = []
    for a in spec.view_aggs:
        if a.fn == "avg":
            exprs += [F.sum(f"_s_{a.name}").alias(f"_s_{a.name}"), F.sum(f"_n_{a.name}").alias(f"_n_{a.name}")]
        else:
            exprs.append(F.max(a.name).alias(a.name))
    exprs.append(F.sum("sample_count").alias("sample_count"))
    return parts.groupBy("bucket", STATION).agg(*exprs)


def _finish_view(parts: DataFrame, spec: DatasetSpec) -> DataFrame:
    """View rows from partial sums holding one row per (bucket, station)."""
    out = []
    for f in spec.view_schema.fields:
        agg = next((a for a in spec.view_aggs if a.name == f.name), None)
        if agg is not None and agg.fn == "avg":
            n = F.col(f"_n_{f.name}")
            out.append(F.when(n > 0, F.col(f"_s_{f.name}") / n).cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return parts.select(*out)


def _partial_columns(spec: DatasetSpec) -> list:
    cols = ["bucket", STATION]
    for a in spec.view_aggs:
        cols += [f"_s_{a.name}", f"_n_{a.name}"] if a.fn == "avg" else [a.name]
    return cols + ["sample_count"]


def _sums_schema(spec: DatasetSpec) -> T.StructType:
    """Declared schema of the partial sums."""
    fields = [T.StructField("bucket", T.TimestampType(), True), T.StructField(STATION, T.StringType(), True)]
    for a in spec.view_aggs:
        if a.fn == "avg":
            fields += [T.StructField(f"_s_{a.name}", T.DoubleType(), True), T.StructField(f"_n_{a.name}", T.LongType(), True)]
        else:
            fields.append(T.StructField(a.name, spec.schema[a.source].dataType, True))
    fields += [T.StructField("sample_count", T.LongType(), True), T.StructField("day", T.DateType(), True)]
    return T.StructType(fields)


class HourlyViewSink:
    """foreachBatch sink that applies one micro-batch to the view and its state."""

    def __init__(self, spark: SparkSession, spec: DatasetSpec, target: str, allowance: dt.timedelta = ALLOWANCE):
        self.spark = spark
        self.spec = spec
        self.target = target.rstrip("/")
        self.allowance = allowance

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, spec = self.spark, self.spec
        last = last_applied(spark, self.target)
        if last is not None and last.batch >= batch_id:
            return
        folder = next_folder(self.target, last)
        first = dedup_first(counted_rows(batch, last and last.newest, self.allowance))
        if last is not None:
            seen = spark.read.schema("timestamp timestamp, location_id string").parquet(f"{last.folder}/keys")
            first = first.join(seen, list(KEY), "left_anti")
        fresh = first.select(*spec.columns).withColumn("day", F.to_date(TIME)).persist()
        try:
            # The days touched (a short list) and the newest kept timestamp.  The
            # newest valid timestamp of the batch is never late and, when it is
            # newer than every earlier batch, its key cannot be stored yet, so
            # the kept rows carry it; no second pass over the batch is needed.
            summary = fresh.agg(F.max(TIME).alias("newest"), F.collect_set("day").alias("days")).first()
            touched = sorted(summary["days"])
            newest = max((m for m in (last and last.newest, summary["newest"]) if m is not None), default=None)
            oldest = F.lit(newest).cast(T.TimestampType()) - _allowance(self.allowance)  # later rows before it are too late

            keys, sums = fresh.select(*KEY), _partials(fresh, spec).select(*_partial_columns(spec))
            if last is not None:
                keys = keys.unionByName(seen)
                earlier = spark.read.schema(_sums_schema(spec)).parquet(f"{last.folder}/sums")
                sums = sums.unionByName(earlier.select(*_partial_columns(spec)))
            keys.where(F.col(TIME) >= oldest).write.mode("overwrite").parquet(f"{folder}/keys")
            sums = _merge_partials(sums, spec).withColumn("day", F.to_date("bucket"))
            sums.where((F.col("day") >= F.to_date(oldest)) | F.col("day").isin(touched)).write.mode("overwrite").parquet(f"{folder}/sums")
        finally:
            fresh.unpersist()
        if touched:
            current = spark.read.schema(_sums_schema(spec)).parquet(f"{folder}/sums").where(F.col("day").isin(touched))
            view = _finish_view(current, spec).withColumn("day", F.to_date("bucket"))
            replace_partitions(spark, view, f"{self.target}/view", ["day"])
        mark_applied(spark, folder, batch_id, newest)


def start_hourly_view_stream(
    spark: SparkSession,
    spec: DatasetSpec,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream; returns the StreamingQuery."""
    stream = read_stream(spark, spec, source, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(HourlyViewSink(spark, spec, target))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_view(spark: SparkSession, spec: DatasetSpec, target: str) -> DataFrame:
    schema = T.StructType(list(spec.view_schema.fields) + [T.StructField("day", T.DateType(), True)])
    path = f"{target.rstrip('/')}/view"
    if not path_exists(spark, path):
        return spark.createDataFrame([], spec.view_schema)
    return spark.read.schema(schema).parquet(path).select(*spec.view_columns)
