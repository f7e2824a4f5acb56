"""Dashboard lookups as jobs: latest readings, history pages, stats, trends, stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolog.functions.aqi import advisory
from aerolog.operators import lookups as L
from aerolog.operators.keys import keyed_readings, with_valid_keys
from aerolog.plans.common import raw, stored_rollups
from aerolog.specs import AIR, STATION, TIME, WEATHER, DatasetSpec

HUB = "HUB-000-REF"
STATS_AS_OF = "2024-03-25T06:00:00"


def latest_per_station(spark: SparkSession, spec: DatasetSpec, data_dir: str) -> DataFrame:
    """Newest raw reading of every station (valid keys only), ordered by station."""
    return L.latest_per_station(with_valid_keys(raw(spark, spec, data_dir)))


def latest_weather_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_station(spark, WEATHER, data_dir)


def latest_air_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_station(spark, AIR, data_dir)


def latest_for_station(spark: SparkSession, spec: DatasetSpec, data_dir: str, location_id: str = HUB) -> DataFrame:
    """Newest raw reading of one station; no row for an unknown station."""
    return L.latest_for_station(with_valid_keys(raw(spark, spec, data_dir)), location_id)


def latest_weather_for_station(spark: SparkSession, data_dir: str, location_id: str = HUB) -> DataFrame:
    return latest_for_station(spark, WEATHER, data_dir, location_id)


def latest_air_for_station(spark: SparkSession, data_dir: str, location_id: str = HUB) -> DataFrame:
    return latest_for_station(spark, AIR, data_dir, location_id)


def latest_air_advisory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's newest air reading with the advisory for its reported index."""
    latest = latest_per_station(spark, AIR, data_dir)
    return advisory(latest).select(STATION, TIME, "aqi", "advisory_label", "advisory_color", "advisory_note").orderBy(STATION)


def _history(spark: SparkSession, spec: DatasetSpec, data_dir: str, location_id, start, end) -> DataFrame:
    # Filters act on key columns, so they run before the key rules and reach
    # the Parquet scan as pushed filters.
    rows = L.filter_readings(raw(spark, spec, data_dir), location_id, start, end)
    return keyed_readings(rows)


def history_page(spark, spec, data_dir, location_id=None, start=None, end=None, page=1, per_page=20) -> DataFrame:
    """One page of keyed raw history, newest first (ties by station)."""
    return L.history_page(_history(spark, spec, data_dir, location_id, start, end), None, None, None, page, per_page)


def weather_history_page(spark: SparkSession, data_dir: str, location_id=None, start="2024-03-01T00:00:00",
                         end="2024-03-01T06:00:00", page=3, per_page=50) -> DataFrame:
    return history_page(spark, WEATHER, data_dir, location_id, start, end, page, per_page)


def air_history_page(spark: SparkSession, data_dir: str, location_id=None, start="2024-03-01T00:00:00",
                     end="2024-03-01T06:00:00", page=3, per_page=50) -> DataFrame:
    return history_page(spark, AIR, data_dir, location_id, start, end, page, per_page)


def page_summary(spark, spec, data_dir, location_id=None, start=None, end=None, page=1, per_page=20) -> DataFrame:
    """Paging summary of the keyed raw history under the same filters."""
    return L.page_summary(_history(spark, spec, data_dir, location_id, start, end), None, None, None, page, per_page)


def weather_page_summary(spark: SparkSession, data_dir: str, location_id=HUB, start="2024-03-01T00:00:00",
                         end="2024-03-08T00:00:00", page=0, per_page=10000) -> DataFrame:
    return page_summary(spark, WEATHER, data_dir, location_id, start, end, page, per_page)


def air_page_summary(spark: SparkSession, data_dir: str, location_id=HUB, start="2024-03-01T00:00:00",
                     end="2024-03-08T00:00:00", page=0, per_page=10000) -> DataFrame:
    return page_summary(spark, AIR, data_dir, location_id, start, end, page, per_page)


def recent_stats(spark, spec, data_dir, as_of=STATS_AS_OF, period="daily", location_id=None) -> DataFrame:
    """Stored rollups of one period over the last 7 days, newest first."""
    return L.recent_stats(stored_rollups(spark, spec, data_dir), as_of, period, location_id)


def weather_recent_stats(spark: SparkSession, data_dir: str, as_of=STATS_AS_OF, period="daily", location_id=None) -> DataFrame:
    return recent_stats(spark, WEATHER, data_dir, as_of, period, location_id)


def air_recent_stats(spark: SparkSession, data_dir: str, as_of=STATS_AS_OF, period="hourly", location_id=HUB) -> DataFrame:
    return recent_stats(spark, AIR, data_dir, as_of, period, location_id)


WEATHER_TREND_METRICS = ("avg_temperature", "min_temperature", "max_temperature")
AIR_TREND_METRICS = ("avg_aqi", "max_aqi", "avg_pm25", "avg_pm10")


def weather_trends(spark: SparkSession, data_dir: str, as_of=STATS_AS_OF, days=7, location_id=None) -> DataFrame:
    return L.trends(stored_rollups(spark, WEATHER, data_dir), WEATHER_TREND_METRICS, as_of, days, location_id)


def air_trends(spark: SparkSession, data_dir: str, as_of=STATS_AS_OF, days=365, location_id=None) -> DataFrame:
    return L.trends(stored_rollups(spark, AIR, data_dir), AIR_TREND_METRICS, as_of, days, location_id)


def station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct station ids of the weather readings (valid keys only)."""
    return L.station_list(with_valid_keys(raw(spark, WEATHER, data_dir, with_order=False)))



# ---------------------------------------------------------------- the same results in SQL
#
# Plain-SQL statements of the lookups with their default parameters (DuckDB
# dialect), used by the tests as an independent check.

STATION_LIST_SQL = """
SELECT DISTINCT location_id FROM weather_data
WHERE timestamp IS NOT NULL AND location_id IS NOT NULL AND length(location_id) <= 50
ORDER BY location_id
"""

WEATHER_RECENT_DAILY_STATS_SQL = """
SELECT * FROM aggregated_weather
WHERE period_type = 'daily' AND bucket >= TIMESTAMPTZ '2024-03-18 06:00:00+00'
ORDER BY bucket DESC, location_id
"""

HUB_RECENT_HOURLY_AIR_STATS_SQL = """
SELECT * FROM aggregated_air_quality
WHERE period_type = 'hourly' AND location_id = 'HUB-000-REF' AND bucket >= TIMESTAMPTZ '2024-03-18 06:00:00+00'
ORDER BY bucket DESC, location_id
"""

WEATHER_TREND_ROWS_SQL = """
SELECT bucket AS date, location_id, avg_temperature, min_temperature, max_temperature
FROM aggregated_weather
WHERE period_type = 'daily' AND bucket >= TIMESTAMPTZ '2024-03-18 06:00:00+00'
ORDER BY date, location_id
"""

# 365 days is held to 90: the cutoff is 2024-03-25 06:00 minus 90 days.
AIR_TREND_ROWS_SQL = """
SELECT bucket AS date, location_id, avg_aqi, max_aqi, avg_pm25, avg_pm10
FROM aggregated_air_quality
WHERE period_type = 'daily' AND bucket >= TIMESTAMPTZ '2023-12-26 06:00:00+00'
ORDER BY date, location_id
"""

# Distinct valid keys count once each, whichever copy is first.
HUB_WEEK_WEATHER_PAGES_SQL = """
SELECT 1 AS page, 100 AS per_page, count(*)::BIGINT AS total, CAST(ceil(count(*) / 100.0) AS INTEGER) AS pages
FROM (SELECT DISTINCT timestamp, location_id FROM weather_data
      WHERE location_id = 'HUB-000-REF' AND length(location_id) <= 50
        AND timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2024-03-08 00:00:00+00')
"""

HUB_WEEK_AIR_PAGES_SQL = """
SELECT 1 AS page, 100 AS per_page, count(*)::BIGINT AS total, CAST(ceil(count(*) / 100.0) AS INTEGER) AS pages
FROM (SELECT DISTINCT timestamp, location_id FROM air_quality_data
      WHERE location_id = 'HUB-000-REF' AND length(location_id) <= 50
        AND timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND timestamp <= TIMESTAMPTZ '2024-03-08 00:00:00+00')
"""
