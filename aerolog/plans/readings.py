"""Jobs over the raw readings: scan, key rules, validation, fill, cleaning and the store.

Each job takes the session and the folder holding the tables, reads what it
needs with declared schemas, and returns a lazy DataFrame (jobs that write
return their target read back).  Weather and air quality share every job;
the ``*_weather`` / ``*_air`` functions bind the dataset spec.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolog.operators.cleaning import clean, forward_fill, validate
from aerolog.operators.keys import drop_order, keyed_readings
from aerolog.plans.common import raw
from aerolog.session import new_work_path
from aerolog.sources.readers import read_table
from aerolog.sources.store import compact, load_readings, quarantine, read_store, retain
from aerolog.sources.writers import append
from aerolog.specs import AIR, WEATHER, DatasetSpec

STORE_AS_OF = "2024-04-01T00:00:00"


def clean_readings(spark: SparkSession, spec: DatasetSpec, data_dir: str, start=None, end=None) -> DataFrame:
    """Cleaned readings: first row per key, out-of-range values nulled, gaps filled per station.

    With bounds, the fill sees only rows inside them (as a processing run over
    a date range does).  Nothing is written back to the raw table.
    """
    return clean(raw(spark, spec, data_dir, start, end), spec)


def clean_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(spark, WEATHER, data_dir)


def clean_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(spark, AIR, data_dir)


def dedup_readings(spark: SparkSession, spec: DatasetSpec, data_dir: str) -> DataFrame:
    """One row per valid (timestamp, location_id): the first in table order, raw values."""
    return drop_order(keyed_readings(raw(spark, spec, data_dir)))


def dedup_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_readings(spark, WEATHER, data_dir)


def dedup_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_readings(spark, AIR, data_dir)


def validate_readings(spark: SparkSession, spec: DatasetSpec, data_dir: str) -> DataFrame:
    """Every raw row, with each value outside its valid range (or NaN) set to null."""
    return validate(raw(spark, spec, data_dir, with_order=False), spec)


def validate_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_readings(spark, WEATHER, data_dir)


def validate_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_readings(spark, AIR, data_dir)


def forward_fill_readings(spark: SparkSession, spec: DatasetSpec, data_dir: str) -> DataFrame:
    """Key rules then forward fill, without a range check (NaN is carried as a value)."""
    keyed = drop_order(keyed_readings(raw(spark, spec, data_dir)))
    return forward_fill(keyed, spec.fill_columns)


def forward_fill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return forward_fill_readings(spark, WEATHER, data_dir)


def forward_fill_air(spark: SparkSession, data_dir: str) -> DataFrame:
    return forward_fill_readings(spark, AIR, data_dir)


def scan_range(spark: SparkSession, spec: DatasetSpec, data_dir: str, start=None, end=None) -> DataFrame:
    """Raw rows with ``start <= timestamp < end``, all columns as read."""
    return raw(spark, spec, data_dir, start, end, with_order=False)


def scan_weather_range(spark: SparkSession, data_dir: str, start="2024-03-01T00:00:00", end="2024-03-08T00:00:00") -> DataFrame:
    return scan_range(spark, WEATHER, data_dir, start, end)


def scan_air_range(spark: SparkSession, data_dir: str, start="2024-03-01T00:00:00", end="2024-03-08T00:00:00") -> DataFrame:
    return scan_range(spark, AIR, data_dir, start, end)


def store_clean_readings(spark: SparkSession, spec: DatasetSpec, data_dir: str, target: str | None = None) -> DataFrame:
    """Append cleaned readings to an explicit target (never the raw table); read it back."""
    target = target or new_work_path(spark, f"clean-{spec.name}")
    append(clean_readings(spark, spec, data_dir), spec.columns, target)
    return read_table(spark, target, spec.schema)


def store_clean_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_clean_readings(spark, WEATHER, data_dir)


def store_clean_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_clean_readings(spark, AIR, data_dir)


def load_store(spark: SparkSession, spec: DatasetSpec, data_dir: str, store: str | None = None) -> tuple[str, DataFrame]:
    """Load the raw table into a day-partitioned store; returns (store path, rejected rows)."""
    store = store or new_work_path(spark, f"store-{spec.name}")
    rejected = load_readings(spark, raw(spark, spec, data_dir), spec, store)
    return store, rejected


def load_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = load_store(spark, WEATHER, data_dir)
    return read_store(spark, WEATHER, store)


def load_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = load_store(spark, AIR, data_dir)
    return read_store(spark, AIR, store)


def quarantine_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine(raw(spark, WEATHER, data_dir), WEATHER)


def quarantine_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine(raw(spark, AIR, data_dir), AIR)


def compact_store(spark: SparkSession, spec: DatasetSpec, data_dir: str, as_of=STORE_AS_OF, older_than_days: int = 7) -> DataFrame:
    """Build the store from the raw table, compact its old days, read it back whole."""
    store, _ = load_store(spark, spec, data_dir)
    compact(spark, spec, store, as_of, older_than_days)
    return read_store(spark, spec, store)


def compact_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_store(spark, WEATHER, data_dir)


def compact_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_store(spark, AIR, data_dir)


def retain_readings(spark: SparkSession, spec: DatasetSpec, data_dir: str, as_of=STORE_AS_OF, keep_months: int = 12) -> DataFrame:
    """Write the rows retention keeps to a new target and read them back."""
    target = new_work_path(spark, f"retained-{spec.name}")
    kept = retain(raw(spark, spec, data_dir, with_order=False), as_of, keep_months)
    append(kept, spec.columns, target)
    return read_table(spark, target, spec.schema)


def retain_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return retain_readings(spark, WEATHER, data_dir)


def retain_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return retain_readings(spark, AIR, data_dir)


# ---------------------------------------------------------------- the same results in SQL
#
# Plain-SQL statements of the row-preserving jobs (DuckDB dialect), used by
# the tests as an independent check.

VALIDATED_WEATHER_READINGS_SQL = """
SELECT timestamp, location_id,
  CASE WHEN temperature BETWEEN -90 AND 60 THEN temperature END AS temperature,
  CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS humidity,
  CASE WHEN pressure BETWEEN 870 AND 1085 THEN pressure END AS pressure,
  CASE WHEN wind_speed BETWEEN 0 AND 120 THEN wind_speed END AS wind_speed
FROM weather_data
"""

VALIDATED_AIR_READINGS_SQL = """
SELECT timestamp, location_id,
  CASE WHEN aqi BETWEEN 0 AND 500 THEN aqi END AS aqi,
  aqi_category, dominant_pollutant,
  CASE WHEN pm25 BETWEEN 0 AND 1000 THEN pm25 END AS pm25,
  CASE WHEN pm10 BETWEEN 0 AND 1000 THEN pm10 END AS pm10,
  CASE WHEN o3 BETWEEN 0 AND 600 THEN o3 END AS o3,
  CASE WHEN no2 BETWEEN 0 AND 2000 THEN no2 END AS no2,
  CASE WHEN so2 BETWEEN 0 AND 1000 THEN so2 END AS so2,
  CASE WHEN co BETWEEN 0 AND 50 THEN co END AS co,
  source
FROM air_quality_data
"""

WEATHER_RANGE_SQL = """
SELECT * FROM weather_data
WHERE timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2024-03-08 00:00:00+00'
"""

AIR_RANGE_SQL = """
SELECT * FROM air_quality_data
WHERE timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2024-03-08 00:00:00+00'
"""

# A UTC day on or after 2023-04-01 is the same as an instant on or after its midnight.
RETAINED_WEATHER_SQL = """
SELECT * FROM weather_data WHERE timestamp IS NULL OR timestamp >= TIMESTAMPTZ '2023-04-01 00:00:00+00'
"""

RETAINED_AIR_SQL = """
SELECT * FROM air_quality_data WHERE timestamp IS NULL OR timestamp >= TIMESTAMPTZ '2023-04-01 00:00:00+00'
"""
