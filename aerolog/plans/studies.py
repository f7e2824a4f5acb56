"""Studies over both readings tables: polluted spells, silent stations, misspelt ids, the weekly report."""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolog.functions.aqi import band_score
from aerolog.operators.cleaning import CHUNK, clean
from aerolog.operators.keys import with_valid_keys
from aerolog.operators.pairing import with_latest
from aerolog.operators.spells import hour_number, silences, with_run
from aerolog.plans.common import raw
from aerolog.session import new_work_path
from aerolog.sources.archive import archive, read_archive
from aerolog.sources.readers import as_timestamp
from aerolog.specs import AIR, KEY, POLLUTANTS, STATION, TIME, WEATHER, DatasetSpec

STUDY_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)

#: The last index that is not yet unhealthy for anyone.
MODERATE_LIMIT = 100

#: Hours over which the health standard averages each pollutant, and the decimals its bands are stated in.
AVERAGING = {"pm25": (24, 1), "pm10": (24, 0), "o3": (8, 0), "no2": (1, 0), "so2": (1, 0), "co": (8, 1)}


def hourly_means(spark: SparkSession, spec: DatasetSpec, data_dir: str, columns) -> DataFrame:
    """``avg_`` of the given columns per station and UTC hour over cleaned readings; other columns are not read."""
    cleaned = clean(raw(spark, spec, data_dir), spec, keep_chunk=True, columns=[*KEY, *columns])
    means = cleaned.groupBy(STATION, CHUNK).agg(*[F.avg(c).alias(f"avg_{c}") for c in columns])
    return means.withColumnRenamed(CHUNK, "bucket")


def pollution_episodes(spark: SparkSession, data_dir: str, limit: float = MODERATE_LIMIT) -> DataFrame:
    """Every unbroken run of hours whose mean index is over ``limit``, with its peak and the weather during it."""
    polluted = with_run(hourly_means(spark, AIR, data_dir, ["aqi"]).where(F.col("avg_aqi") > limit))
    weather = hourly_means(spark, WEATHER, data_dir, ["temperature", "wind_speed"])
    episodes = polluted.join(weather, [STATION, "bucket"], "left").groupBy(STATION, "run").agg(
        F.min("bucket").alias("start_hour"),
        F.max("bucket").alias("end_hour"),
        F.count(F.lit(1)).alias("hour_count"),
        F.max("avg_aqi").alias("peak_aqi"),
        F.min_by("bucket", F.struct(-F.col("avg_aqi"), "bucket")).alias("peak_hour"),
        F.avg("avg_temperature").alias("avg_temperature"),
        F.avg("avg_wind_speed").alias("avg_wind_speed"),
    )
    return episodes.drop("run")


def _cut(value: Column, decimals: int) -> Column:
    """``value`` without its further decimals, so that it can't fall between two bands of the index."""
    scale = F.lit(float(10**decimals))
    return F.floor(F.round(value, 6) * scale) / scale


def air_index_by_averaging_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health index of every station and hour from means over each pollutant's own period.

    Every hour with readings weighs the same; hours without a value are left out.
    """
    hours = hourly_means(spark, AIR, data_dir, POLLUTANTS).withColumn("_hour", hour_number("bucket"))
    names = {p: f"{p}_{period}h" for p, (period, _) in AVERAGING.items()}
    recent = Window.partitionBy(STATION).orderBy("_hour")
    means = hours.select("bucket", STATION, *[F.avg(f"avg_{p}").over(recent.rangeBetween(1 - AVERAGING[p][0], 0)).alias(n) for p, n in names.items()])
    scored = band_score(means.withColumns({p: _cut(F.col(n), AVERAGING[p][1]) for p, n in names.items()}))
    return scored.select("bucket", STATION, *names.values(), "aqi", "aqi_category", "dominant_pollutant")


def air_readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned air reading with the newest cleaned weather reading of its station at that moment."""
    columns = ["temperature", "humidity", "pressure", "wind_speed"]
    air = clean(raw(spark, AIR, data_dir), AIR, keep_chunk=True, columns=[*KEY, "aqi", *POLLUTANTS])
    weather = clean(raw(spark, WEATHER, data_dir), WEATHER, keep_chunk=True, columns=[*KEY, *columns])
    return with_latest(air, weather, columns, "weather_timestamp")


def station_outages(spark: SparkSession, data_dir: str, as_of=STUDY_AS_OF) -> DataFrame:
    """When each station fell silent in either table, and for how many hours, up to ``as_of``."""
    weather, air = (
        silences(with_valid_keys(raw(spark, s, data_dir, with_order=False)), as_of).select(F.lit(s.raw_table).alias("table_name"), "*") for s in (WEATHER, AIR)
    )
    return weather.unionByName(air)


def station_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station id as stored, with the commonest id that differs from it only in outer spaces and the case of A-Z."""
    weather, air = (raw(spark, s, data_dir, with_order=False).select(STATION, F.lit(s.name).alias("dataset")) for s in (WEATHER, AIR))
    counts = [F.count_if(F.col("dataset") == s.name).alias(f"{s.name}_count") for s in (WEATHER, AIR)]
    ids = weather.unionByName(air).where(F.col(STATION).isNotNull()).groupBy(STATION).agg(*counts)
    meaning = F.translate(F.trim(STATION), string.ascii_uppercase, string.ascii_lowercase)
    rank = F.struct((-F.col("weather_count") - F.col("air_count")).alias("rows"), F.col(STATION).alias("id"))
    canonical = F.min(rank).over(Window.partitionBy(meaning))["id"]
    return ids.select(STATION, canonical.alias("canonical_id"), "weather_count", "air_count")


def _two_weeks(spark: SparkSession, spec: DatasetSpec, archived: str, as_of: dt.datetime, column: str, lowest: bool) -> DataFrame:
    """Count, mean and extremes of ``column`` per station for the week before ``as_of`` and the week before that."""
    week = as_of - dt.timedelta(days=7)
    cleaned = clean(read_archive(spark, spec, archived, week - dt.timedelta(days=7), as_of), spec, columns=[*KEY, column])
    now = F.col(TIME) >= as_timestamp(week)
    aggs = []
    for prefix, within in (("", now), ("previous_", ~now)):
        value = F.when(within, F.col(column))
        aggs += [F.count_if(within).alias(f"{prefix}{spec.name}_count"), F.avg(value).alias(f"{prefix}avg_{column}")]
        aggs += [F.min(value).alias(f"{prefix}min_{column}")] if lowest else []
        aggs += [F.max(value).alias(f"{prefix}max_{column}")]
    return cleaned.groupBy(STATION).agg(*aggs)


def weekly_report(spark: SparkSession, weather: str, air: str, as_of: dt.datetime = STUDY_AS_OF) -> DataFrame:
    """Each station's last seven days beside the seven days before, from the archives at ``weather`` and ``air``.

    Only the partitions of those days are opened, and gaps are filled from them alone.
    """
    temperatures = _two_weeks(spark, WEATHER, weather, as_of, "temperature", lowest=True)
    report = temperatures.join(_two_weeks(spark, AIR, air, as_of, "aqi", lowest=False), STATION, "full")
    week = ("weather_count", "avg_temperature", "min_temperature", "max_temperature", "air_count", "avg_aqi", "max_aqi")
    values = [*week, *[f"previous_{c}" for c in week]]
    return report.select(STATION, *[F.coalesce(c, F.lit(0).cast("long")).alias(c) if c.endswith("_count") else F.col(c) for c in values])


def weekly_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report after archiving both raw tables by day."""
    paths = {s.name: new_work_path(spark, f"archive-{s.name}") for s in (WEATHER, AIR)}
    for spec in (WEATHER, AIR):
        archive(raw(spark, spec, data_dir), spec, paths[spec.name])
    return weekly_report(spark, **paths)
