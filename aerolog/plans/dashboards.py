"""The dashboard's data for all stations at once, and the series behind its charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.functions.aqi import advisory
from aerolog.functions.display import convert_temperatures
from aerolog.operators.lookups import PERIOD_TYPES, trailing_days
from aerolog.plans.common import stored_rollups
from aerolog.plans.lookups import STATS_AS_OF, latest_per_station
from aerolog.specs import AIR, POLLUTANTS, STATION, TIME, WEATHER, DatasetSpec


def _week_extremes(spark: SparkSession, spec: DatasetSpec, data_dir: str, as_of, lowest=(), highest=()) -> DataFrame:
    """Extremes of each station's stored daily rollups of the last 7 days; null and NaN are skipped."""
    days = trailing_days(stored_rollups(spark, spec, data_dir), "bucket", as_of, 7).where(F.col("period_type") == "daily")

    def number(c: str):
        return F.when(~F.isnan(c), F.col(c))

    lows, highs = [F.min(number(c)).alias(f"week_{c}") for c in lowest], [F.max(number(c)).alias(f"week_{c}") for c in highest]
    return days.groupBy(STATION).agg(*lows, *highs)


def station_dashboard(spark: SparkSession, data_dir: str, as_of=STATS_AS_OF) -> DataFrame:
    """Each weather station's newest reading beside its newest air reading with its advisory, and the week's extremes."""
    weather = latest_per_station(spark, WEATHER, data_dir).withColumnRenamed(TIME, "weather_timestamp")
    air = advisory(latest_per_station(spark, AIR, data_dir)).select(STATION, F.col(TIME).alias("air_timestamp"), "aqi", "advisory_label", *POLLUTANTS)
    temperatures = _week_extremes(spark, WEATHER, data_dir, as_of, ["min_temperature"], ["max_temperature"])
    indices = _week_extremes(spark, AIR, data_dir, as_of, highest=["max_aqi"])
    return weather.join(air, STATION, "left").join(temperatures, STATION, "left").join(indices, STATION, "left")


def weather_charts(spark: SparkSession, data_dir: str, as_of=STATS_AS_OF, unit: str = "C") -> DataFrame:
    """Hourly and daily series of the last 7 days for all stations, oldest first, temperatures in ``unit``."""
    recent = trailing_days(stored_rollups(spark, WEATHER, data_dir), "bucket", as_of, 7).where(F.col("period_type").isin(*PERIOD_TYPES))
    temperatures = ["avg_temperature", "min_temperature", "max_temperature"]
    series = recent.select("bucket", STATION, "period_type", *temperatures, "avg_humidity", "avg_pressure", "avg_wind_speed")
    return convert_temperatures(series, temperatures, unit).orderBy("bucket", STATION, "period_type")


def weather_charts_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_charts(spark, data_dir, unit="F")


# ---------------------------------------------------------------- the same results in SQL

# The charts' series with the default parameters (DuckDB dialect), used by the tests.
WEATHER_CHARTS_FAHRENHEIT_SQL = """
SELECT bucket, location_id, period_type,
  avg_temperature * 9.0::DOUBLE / 5.0::DOUBLE + 32.0::DOUBLE AS avg_temperature,
  min_temperature * 9.0::DOUBLE / 5.0::DOUBLE + 32.0::DOUBLE AS min_temperature,
  max_temperature * 9.0::DOUBLE / 5.0::DOUBLE + 32.0::DOUBLE AS max_temperature,
  avg_humidity, avg_pressure, avg_wind_speed
FROM aggregated_weather
WHERE period_type IN ('hourly', 'daily') AND bucket >= TIMESTAMPTZ '2024-03-18 06:00:00+00'
ORDER BY bucket, location_id, period_type
"""
