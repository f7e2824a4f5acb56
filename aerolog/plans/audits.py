"""Checks of the tables themselves: faulty sensors, and stored rollups that need another run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.operators.cleaning import CHUNK, clean, in_range
from aerolog.operators.keys import day_of, keyed_readings
from aerolog.plans.common import raw, stored_rollups
from aerolog.specs import AIR, KEY, STATION, WEATHER, DatasetSpec


def _column_quality(name: str, low, high) -> Column:
    value, valid = F.col(name), in_range(name, low, high).cast("double")
    missing = value.isNull() | F.isnan(value)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count_if(missing).alias("missing_count"),
        F.count_if(~missing & valid.isNull()).alias("out_of_range_count"),
        F.min(valid).alias("min_value"),
        F.max(valid).alias("max_value"),
    )


def column_quality(keyed: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Per station and measured column: how many values are missing or out of range, and the valid extremes.

    All columns are counted in one aggregate per station and turned into rows
    afterwards, so the readings are not multiplied by the number of columns.
    """
    columns = F.array(*[_column_quality(c, low, high) for c, (low, high) in spec.ranges.items()])
    stations = keyed.groupBy(STATION).agg(F.count(F.lit(1)).alias("reading_count"), columns.alias("columns"))
    rows = stations.select(STATION, "reading_count", F.explode("columns").alias("c"))
    counts = ["c.missing_count", "c.out_of_range_count", "c.min_value", "c.max_value"]
    return rows.select(F.lit(spec.raw_table).alias("table_name"), STATION, "c.column_name", "reading_count", *counts)


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data quality of both readings tables, to find faulty sensors and wrong units."""
    weather, air = (column_quality(keyed_readings(raw(spark, s, data_dir)), s) for s in (WEATHER, AIR))
    return weather.unionByName(air)


def weather_rollup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weather rollups against what the raw readings give now, to find buckets that need another run.

    ``status`` is ``missing`` (not stored), ``orphan`` (no readings), ``stale``
    (another number of readings) or ``same``.
    """
    cleaned = clean(raw(spark, WEATHER, data_dir), WEATHER, keep_chunk=True, columns=[*KEY, "temperature"])
    sums = [F.sum("temperature").alias("total"), F.count("temperature").alias("values"), F.count(F.lit(1)).alias("n")]
    hours = cleaned.groupBy(STATION, F.col(CHUNK).alias("hour")).agg(*sums)
    periods = F.array(
        F.struct(F.lit("hourly").alias("period_type"), F.col("hour").alias("bucket")),
        F.struct(F.lit("daily").alias("period_type"), day_of("hour").alias("bucket")),
    )
    keys = ["bucket", STATION, "period_type"]
    current = hours.select(STATION, "total", "values", "n", F.explode(periods).alias("p")).select("p.bucket", STATION, "p.period_type", "total", "values", "n")
    average = F.when(F.sum("values") > 0, F.sum("total") / F.sum("values"))
    current = current.groupBy(*keys).agg(F.sum("n").cast("int").alias("current_count"), average.alias("current_avg_temperature"))
    stored = stored_rollups(spark, WEATHER, data_dir).select(
        *keys, F.col("sample_count").alias("stored_count"), F.col("avg_temperature").alias("stored_avg_temperature"), F.lit(True).alias("stored")
    )
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("current_count").isNull(), "orphan")
        .when(F.col("stored_count").eqNullSafe(F.col("current_count")), "same")
        .otherwise("stale")
    )
    both = current.join(stored, keys, "full").withColumn("status", status)
    return both.select(*keys, "status", "stored_count", "current_count", "stored_avg_temperature", "current_avg_temperature")
