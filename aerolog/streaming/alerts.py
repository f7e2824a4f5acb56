"""Alerts on a stream of air readings: one whenever a station's health level changes.

A reading counts if it is later than all readings of its station that arrived
before it, so late ones raise no alert.  Each micro-batch compares its readings
with the last counted one of every station, which is all the state there is,
and writes its alerts to a folder of its own.  A replayed batch replaces that
folder and starts from the same state, so no alert is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.functions.aqi import advisory, two_pollutant_score
from aerolog.operators.cleaning import validate
from aerolog.operators.keys import ORDER, dedup_first, valid_key
from aerolog.sources.writers import path_exists
from aerolog.specs import AIR, KEY, STATION, TIME
from aerolog.streaming.landings import LANDED_AT
from aerolog.streaming.source import read_stream
from aerolog.streaming.state import last_applied, mark_applied, next_folder

ALERT_SCHEMA = "landed_at timestamp, timestamp timestamp, location_id string, aqi int, level string, previous_level string"
STATE_SCHEMA = "location_id string, timestamp timestamp, level string"

#: Rows of a file that one task puts in order; a busy station's readings are split into runs of this many rows.
RUN_ROWS = 65_536


def with_levels(rows: DataFrame) -> DataFrame:
    """Index and health level of landed concentrations; rows without a valid key or concentration are left out."""
    checked = validate(rows.where(valid_key()), AIR, ["pm25", "o3"])
    scored = two_pollutant_score(checked).where(F.col("aqi").isNotNull())
    landing = F.date_format(LANDED_AT, "yyyy-MM-dd HH:mm:ss.SSSSSS ")  # landings come in order, whatever their place in a file
    placed = scored.withColumn(ORDER[0], F.concat(landing, ORDER[0]))
    return advisory(placed).select(LANDED_AT, *KEY, "aqi", F.col("advisory_label").alias("level"), *ORDER)


def level_changes(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The alerts that ``rows`` (of :func:`with_levels`) raise after the ``known`` last counted reading of each station."""
    last = known.select(STATION, F.struct(TIME, "level").alias("_known"))
    # A repeat of a counted timestamp never counts, so one row per key is enough.
    news = dedup_first(rows).join(last, STATION, "left").where(F.col("_known").isNull() | (F.col(TIME) > F.col("_known")[TIME]))

    # The latest reading so far is the last one that counted: first inside a run of rows, then over the runs before.
    reading, run = F.struct(TIME, "level"), F.struct(ORDER[0], F.floor(F.col(ORDER[1]) / RUN_ROWS).alias("part"))
    news = news.withColumns({"_reading": reading, "_run": run})
    inside = Window.partitionBy(STATION, "_run").orderBy(ORDER[1]).rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy(STATION).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = news.groupBy(STATION, "_run").agg(F.max("_reading").alias("_latest"))
    runs = runs.select(STATION, "_run", F.max("_latest").over(ahead).alias("_ahead"))
    placed = news.withColumn("_inside", F.max("_reading").over(inside)).join(runs, [STATION, "_run"])
    placed = placed.withColumn("_before", F.greatest("_inside", "_ahead", "_known"))
    previous = F.col("_before")["level"]
    changed = F.col("_before").isNull() | ((F.col(TIME) > F.col("_before")[TIME]) & (F.col("level") != previous))
    return placed.where(changed).select(LANDED_AT, *KEY, "aqi", "level", previous.alias("previous_level"))


class AlertSink:
    """foreachBatch sink that appends each batch's alerts and keeps the last counted reading of every station."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        last = last_applied(self.spark, self.target)
        if last is not None and last.batch >= batch_id:
            return
        known = self.spark.createDataFrame([], STATE_SCHEMA) if last is None else self.spark.read.schema(STATE_SCHEMA).parquet(f"{last.folder}/stations")
        rows = with_levels(batch)
        level_changes(rows, known).write.mode("overwrite").parquet(f"{self.target}/alerts/batch={batch_id}")
        # Of equal timestamps the stored reading, then the first to arrive, has counted.
        stored = known.select(*KEY, "level", F.lit("").alias(ORDER[0]), F.lit(-1).cast("long").alias(ORDER[1]))
        rank = F.struct((-F.unix_micros(TIME)).alias("t"), *ORDER)
        newest = stored.unionByName(rows.drop("aqi", LANDED_AT)).groupBy(STATION).agg(F.min_by(F.struct(TIME, "level"), rank).alias("r"))
        folder = next_folder(self.target, last)
        newest.select(STATION, "r.*").write.mode("overwrite").parquet(f"{folder}/stations")
        mark_applied(self.spark, folder, batch_id)


def start_alert_stream(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the stream over the landed air readings at ``source``, up to what is there now; returns the StreamingQuery."""
    stream = read_stream(spark, AIR, source, max_files_per_trigger, extra=[T.StructField(LANDED_AT, T.TimestampType())])
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(AlertSink(spark, target))
    return writer.trigger(availableNow=True).start()


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts raised so far."""
    alerts = f"{target.rstrip('/')}/alerts"
    if not path_exists(spark, alerts):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts).select("landed_at", *KEY, "aqi", "level", "previous_level")
