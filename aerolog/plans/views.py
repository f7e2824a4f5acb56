"""Hourly view jobs: batch views over raw readings and the trailing-window refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.operators.keys import keyed_readings
from aerolog.operators.rollups import hourly_view
from aerolog.operators.views import refresh_window, refreshed_view
from aerolog.plans.common import raw, stored_view
from aerolog.session import new_work_path
from aerolog.sources.readers import read_table
from aerolog.sources.writers import append, replace_partitions, stage, with_day
from aerolog.specs import AIR, WEATHER, DatasetSpec

REFRESH_AS_OF = "2024-03-31T00:00:00"


def view_over_raw(spark: SparkSession, spec: DatasetSpec, data_dir: str) -> DataFrame:
    """Hourly view of the whole raw table (key rules, no validation or fill)."""
    return hourly_view(keyed_readings(raw(spark, spec, data_dir)), spec)


def weather_hourly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_over_raw(spark, WEATHER, data_dir)


def air_hourly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_over_raw(spark, AIR, data_dir)


def view_store_schema(spec: DatasetSpec) -> T.StructType:
    return T.StructType(list(spec.view_schema.fields) + [T.StructField("day", T.DateType(), True)])


def refresh_view_store(spark: SparkSession, spec: DatasetSpec, data_dir: str, store: str, as_of=REFRESH_AS_OF) -> None:
    """Refresh a day-partitioned view store in place.

    Only the day partitions overlapping the refresh window are read,
    recomputed (staged first) and swapped in by dynamic partition overwrite;
    raw rows are scanned for the window only.
    """
    low, high = refresh_window(as_of)
    readings = raw(spark, spec, data_dir, low, high)
    stored = read_table(spark, store, view_store_schema(spec))
    days = (F.col("day") >= F.to_date(F.lit(low))) & (F.col("day") <= F.to_date(F.lit(high)))
    touched = stored.where(days).select(*spec.view_columns)
    merged = refreshed_view(keyed_readings(readings), touched, spec, as_of)
    staged = stage(with_day(merged, "bucket"), spark, f"view-refresh-{spec.name}")
    # A day whose every bucket the refresh removed has no row left to carry
    # it through a dynamic overwrite; such a day (at most the few days the
    # window spans) is overwritten with no rows instead.
    emptied = stored.where(days).select("day").distinct().join(staged.select("day").distinct(), ["day"], "left_anti")
    for row in emptied.collect():
        empty = spark.createDataFrame([], spec.view_schema)
        empty.write.mode("overwrite").parquet(f"{store.rstrip('/')}/day={row['day'].isoformat()}")
    replace_partitions(spark, staged, store, ["day"])


def refresh_hourly_view(spark: SparkSession, spec: DatasetSpec, data_dir: str, as_of=REFRESH_AS_OF) -> DataFrame:
    """Seed a view store from the stored view, refresh it, and read it back whole."""
    store = new_work_path(spark, f"view-{spec.name}")
    append(with_day(stored_view(spark, spec, data_dir), "bucket"), spec.view_columns + ["day"], store, ["day"])
    refresh_view_store(spark, spec, data_dir, store, as_of)
    return read_table(spark, store, view_store_schema(spec)).select(*spec.view_columns)


def refresh_weather_hourly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_hourly_view(spark, WEATHER, data_dir)


def refresh_air_hourly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_hourly_view(spark, AIR, data_dir)

