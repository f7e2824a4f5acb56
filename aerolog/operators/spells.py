"""Unbroken runs of hours: spells that last, and silences between readings.

Readings are first reduced to one row per station and hour, with a partial
step before the shuffle.  Only those rows are ordered per station, so a busy
station costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog.operators.keys import HOUR_MICROS, hour_of
from aerolog.sources.readers import as_timestamp
from aerolog.specs import STATION, TIME


def hour_number(column: str | Column) -> Column:
    """Whole hours since 1970 of the start of an hour."""
    c = F.col(column) if isinstance(column, str) else column
    return F.floor(F.unix_micros(c) / F.lit(HOUR_MICROS))


def with_run(hours: DataFrame, bucket: str = "bucket", name: str = "run") -> DataFrame:
    """Number the unbroken runs of a station's hours; ``hours`` holds one row per station and hour."""
    place = F.row_number().over(Window.partitionBy(STATION).orderBy(bucket))
    return hours.withColumn(name, hour_number(bucket) - place)


def silences(readings: DataFrame, as_of) -> DataFrame:
    """Every run of whole hours without a reading, from a station's first reading to ``as_of``.

    ``readings`` holds rows with valid keys; those from ``as_of`` on are left
    out.  Returns ``location_id``, ``start_hour``, ``missing_hours``,
    ``last_reading`` before the run and ``next_reading`` after it, null where
    the station is still silent.
    """
    end = as_timestamp(as_of)
    hours = readings.where(F.col(TIME) < end).groupBy(STATION, hour_of(TIME).alias("hour")).agg(F.min(TIME).alias("first"), F.max(TIME).alias("last_reading"))
    later = Window.partitionBy(STATION).orderBy("hour")
    missing = hour_number(F.coalesce(F.lead("hour").over(later), hour_of(end))) - hour_number("hour") - 1
    gaps = hours.select(STATION, "hour", "last_reading", F.lead("first").over(later).alias("next_reading"), missing.alias("missing_hours"))
    start = F.timestamp_micros(F.unix_micros("hour") + F.lit(HOUR_MICROS))
    return gaps.where(F.col("missing_hours") > 0).select(STATION, start.alias("start_hour"), "missing_hours", "last_reading", "next_reading")
