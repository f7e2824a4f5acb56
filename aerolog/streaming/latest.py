"""Keep the newest reading of each station current from a stream.

The per-station pick is a streaming aggregation, so Spark's checkpointed
state store holds one row per station: ``min_by(row, (-timestamp, file,
row index))``, i.e. the greatest timestamp and, among equal timestamps, the
first row in table order.  A row that arrives later with an older or equal
timestamp can never win.  Each micro-batch emits only the stations it
changed (update mode); ``foreachBatch`` merges them with the last applied
snapshot by the same rule into a new snapshot, so replaying a batch after a
failure, even one during a write, gives the same target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.operators.keys import ORDER, valid_key
from aerolog.specs import STATION, TIME, DatasetSpec
from aerolog.streaming.source import read_stream
from aerolog.streaming.state import last_applied, mark_applied, next_folder


def _rank() -> Column:
    return F.struct((-F.unix_micros(F.col(TIME))).alias("t"), F.col("_file"), F.col("_row"))


def _target_schema(spec: DatasetSpec) -> T.StructType:
    return T.StructType(
        list(spec.schema.fields)
        + [T.StructField("_file", T.StringType(), True), T.StructField("_row", T.LongType(), True)]
    )


def newest_per_station(rows: DataFrame) -> DataFrame:
    """Newest row per station (batch or stream); keeps the order columns."""
    rest = [c for c in rows.columns if c != STATION]
    picked = rows.groupBy(STATION).agg(F.min_by(F.struct(*rest), _rank()).alias("_r"))
    return picked.select(STATION, *[F.col("_r")[c].alias(c) for c in rest])


def merge_latest(spark: SparkSession, spec: DatasetSpec, changed: DataFrame, target: str, batch_id: int) -> None:
    """Merge changed stations into the target by the newest-first rule.

    The snapshot after the last applied batch is read from one folder and the
    new one written to the other (see :mod:`aerolog.streaming.state`), so a
    batch lost halfway is replayed from the last applied snapshot and gives
    the same result.
    """
    last = last_applied(spark, target)
    if last is not None and last.batch >= batch_id:
        return
    cols = spec.columns + list(ORDER)
    changed = changed.select(*cols)
    if last is not None:
        stored = spark.read.schema(_target_schema(spec)).parquet(f"{last.folder}/stations").select(*cols)
        changed = newest_per_station(stored.unionByName(changed)).select(*cols)
    folder = next_folder(target, last)
    changed.write.mode("overwrite").parquet(f"{folder}/stations")
    mark_applied(spark, folder, batch_id)


def start_latest_stream(
    spark: SparkSession,
    spec: DatasetSpec,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream; returns the StreamingQuery."""
    stream = read_stream(spark, spec, source, max_files_per_trigger).where(valid_key())
    latest = newest_per_station(stream)
    writer = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: merge_latest(spark, spec, batch, target, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest(spark: SparkSession, spec: DatasetSpec, target: str) -> DataFrame:
    """The newest applied snapshot, ordered by station (empty before the first batch).

    Read it before the stream applies two more batches, or ask again then.
    """
    last = last_applied(spark, target)
    if last is None:
        return spark.createDataFrame([], spec.schema)
    snapshot = spark.read.schema(_target_schema(spec)).parquet(f"{last.folder}/stations")
    return snapshot.select(*spec.columns).orderBy(STATION)
