"""Bring stored tables up to date with readings that landed after the last run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.functions.aqi import two_pollutant_score
from aerolog.operators.cleaning import CHUNK, clean, validate
from aerolog.operators.keys import ORDER, day_of
from aerolog.operators.rollups import hourly_partials, rollup_columns_read, rollups_from_partials
from aerolog.plans.common import raw
from aerolog.plans.readings import load_store
from aerolog.plans.rollup_jobs import ROLLUP_KEYS, read_rollup_store, seed_rollup_store, write_rollups
from aerolog.session import new_work_path, use_utc
from aerolog.sources.readers import read_table, table_path, with_arrival_order
from aerolog.sources.store import (
    EXPIRED,
    MISSING_STATION,
    MISSING_TIME,
    REPEATED_KEY,
    load_finished,
    load_outcomes,
    load_readings,
    typed,
    with_defaults,
)
from aerolog.sources.writers import stage
from aerolog.specs import AIR, STATION, WEATHER, DatasetSpec

LANDED_AT = "landed_at"
LANDED = "_landed"
LANDINGS_AS_OF = "2024-04-09T00:00:00"


def scan_landings(spark: SparkSession, spec: DatasetSpec, path: str, columns, keep_landing: bool = False) -> DataFrame:
    """Landed readings with the spec's ``columns``; ``_file`` starts with the landing, so table order follows the landings."""
    use_utc(spark)
    schema = T.StructType([T.StructField(LANDED_AT, T.TimestampType()), *[f for f in spec.schema.fields if f.name in columns]])
    rows = with_arrival_order(read_table(spark, path, schema))
    landing = F.date_format(LANDED_AT, "yyyy-MM-dd HH:mm:ss.SSSSSS ")
    rows = rows.withColumn("_file", F.concat(landing, "_file"))
    return rows if keep_landing else rows.drop(LANDED_AT)


def load_weather_landings(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Load the landed weather readings into the weather readings store; returns the rejected rows."""
    feed = scan_landings(spark, WEATHER, table_path(data_dir, "weather_landings"), WEATHER.columns)
    return load_readings(spark, feed, WEATHER, store, "weather_landings")


def _reason_codes(spec: DatasetSpec) -> dict:
    """Short codes for the reasons of the table contract."""
    codes = {f"unreadable {name}": f"bad_{name}" for name in spec.columns}
    codes |= {f"{name} over {limit} characters": "long_station" if name == STATION else f"long_{name}" for name, limit in spec.text_limits.items()}
    return codes | {MISSING_TIME: "no_timestamp", MISSING_STATION: "no_station", REPEATED_KEY: "repeated_key", EXPIRED: "expired"}


def load_text_feed(spark: SparkSession, texts: DataFrame, spec: DatasetSpec, store: str, feed: str) -> DataFrame:
    """Load a feed of text columns into a typed readings store; tells what became of every record.

    ``texts`` has the spec's columns as text and the order columns.  Returns all
    records with typed values (null where the text does not fit), ``outcome``
    (``added``, ``skipped`` for a key that the store held from elsewhere, or
    ``rejected``) and ``reasons``, an array of short codes such as
    ``bad_humidity`` or ``repeated_key``.  Rejected records stay in the
    quarantine table beside the store, with their text as received.
    """
    use_utc(spark)
    codes = F.create_map(*[F.lit(x) for pair in _reason_codes(spec).items() for x in pair])
    loaded = load_outcomes(spark, typed(texts, spec), spec, store, feed)
    extra = [c for c in texts.columns if c not in (*spec.columns, *ORDER)]
    return loaded.select(*extra, *spec.columns, "outcome", F.transform("reasons", lambda r: codes[r]).alias("reasons"))


def _checked_and_scored(rows: DataFrame) -> DataFrame:
    """Concentrations outside their range become null; index, category and dominant pollutant follow from the rest."""
    return two_pollutant_score(validate(rows, AIR))


def load_scored_air_landings(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the landed concentrations into the air readings store; returns the rows that were added.

    The feed has no index, category or source: the first two are computed and
    the source takes the table's default.  Keys that are stored already stay as
    they are, and rejected rows are kept with their reasons beside the store.
    Without a ``store``, a new one is filled from the raw table first.
    """
    if store is None:
        store, _ = load_store(spark, AIR, data_dir)
    path = table_path(data_dir, "air_quality_landings")
    feed = scan_landings(spark, AIR, path, spark.read.parquet(path).columns)
    return load_finished(spark, with_defaults(feed, AIR), AIR, store, _checked_and_scored, "air_quality_landings")


def rollup_landed_weather(spark: SparkSession, data_dir: str, as_of=LANDINGS_AS_OF, target: str | None = None) -> DataFrame:
    """Recompute every stored hour and day that a landed weather reading touches; returns the stored rollups.

    Old and landed readings are cleaned together, so a late reading also
    corrects what the fill carries on.  Buckets without a landed reading stay
    as stored.
    """
    if target is None:
        target = new_work_path(spark, "rollup-landed")
        seed_rollup_store(spark, WEATHER, data_dir, target)
    columns = rollup_columns_read(WEATHER)
    old = raw(spark, WEATHER, data_dir).withColumn("_file", F.concat(F.lit(" "), "_file"))  # sorts before any landing
    landed = scan_landings(spark, WEATHER, table_path(data_dir, "weather_landings"), columns)
    readings = old.withColumn(LANDED, F.lit(False)).unionByName(landed.withColumn(LANDED, F.lit(True)))
    cleaned = clean(readings, WEATHER, keep_chunk=True, columns=[*columns, LANDED])
    parts = stage(hourly_partials(cleaned, WEATHER, extra=[F.max(LANDED).alias(LANDED)]), spark, "partials-landed")
    hourly, daily = rollups_from_partials(parts, WEATHER, as_of)
    touched = parts.where(LANDED)
    hours = touched.select(F.col(CHUNK).alias("bucket"), STATION, F.lit("hourly").alias("period_type"))
    days = touched.select(day_of(CHUNK).alias("bucket"), STATION, F.lit("daily").alias("period_type"))
    fresh = hourly.unionByName(daily).join(hours.union(days), list(ROLLUP_KEYS), "left_semi")
    write_rollups(spark, fresh, WEATHER, target, mode="replace")
    return read_rollup_store(spark, WEATHER, target)
