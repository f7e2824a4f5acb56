"""Upkeep of the readings stores: retention, compaction and a report on every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.plans.landings import LANDINGS_AS_OF, load_scored_air_landings, load_weather_landings
from aerolog.plans.readings import load_store
from aerolog.sources.readers import as_timestamp
from aerolog.sources.store import compact, drop_expired_days, store_days
from aerolog.sources.writers import stage
from aerolog.specs import AIR, WEATHER, DatasetSpec


def maintain_store(spark: SparkSession, spec: DatasetSpec, store: str, as_of, keep_months: int = 12, older_than_days: int = 7) -> DataFrame:
    """Drop expired days, compact the days older than a week, leave the rest; one row per day the store held.

    Returns ``table_name``, ``day``, ``action`` (dropped, compacted or kept),
    ``rows_before``, ``rows_after`` and ``station_count`` (before the run).
    """
    before = stage(store_days(spark, spec, store), spark, f"days-{spec.name}")
    drop_expired_days(spark, store, as_of, keep_months)
    compact(spark, spec, store, as_of, older_than_days)
    after = store_days(spark, spec, store).select("day", F.col("row_count").alias("rows_after"))
    today = F.to_date(as_timestamp(as_of))
    action = F.when(F.col("day") < F.add_months(today, -keep_months), "dropped").when(F.col("day") < F.date_sub(today, older_than_days), "compacted").otherwise("kept")
    return before.join(after, "day", "left").select(
        F.lit(spec.raw_table).alias("table_name"), "day", action.alias("action"), F.col("row_count").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0).cast("long")).alias("rows_after"), "station_count",
    )


def maintain_readings_stores(spark: SparkSession, data_dir: str, as_of=LANDINGS_AS_OF) -> DataFrame:
    """Fill both readings stores from the raw tables and the landings, then maintain them."""
    weather, _ = load_store(spark, WEATHER, data_dir)
    load_weather_landings(spark, data_dir, weather)
    air, _ = load_store(spark, AIR, data_dir)
    load_scored_air_landings(spark, data_dir, air)
    return maintain_store(spark, WEATHER, weather, as_of).unionByName(maintain_store(spark, AIR, air, as_of))
