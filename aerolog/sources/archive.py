"""Readings as received, in one partition per UTC day, so that a report over some days opens only those.

Unlike the readings store, an archive rejects nothing but rows without a
timestamp; it keeps each row's place in table order, so readings can be cleaned
from it exactly as from the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.operators.keys import ORDER
from aerolog.sources.readers import time_range
from aerolog.sources.store import DAY
from aerolog.sources.writers import append, with_day
from aerolog.specs import TIME, DatasetSpec


def archive(df: DataFrame, spec: DatasetSpec, path: str) -> None:
    """Add readings, which carry the order columns, to the archive at ``path``."""
    append(with_day(df.where(F.col(TIME).isNotNull()), TIME, DAY), [*spec.columns, *ORDER, DAY], path, [DAY])


def read_archive(spark: SparkSession, spec: DatasetSpec, path: str, start=None, end=None) -> DataFrame:
    """Archived readings with ``start <= timestamp < end`` and their order columns; other days are not opened."""
    order = [T.StructField(ORDER[0], T.StringType()), T.StructField(ORDER[1], T.LongType())]
    rows = spark.read.schema(T.StructType([*spec.schema.fields, *order, T.StructField(DAY, T.DateType())])).parquet(path)
    within, days = time_range(start, end), time_range(start, end, DAY, end_inclusive=True, unit=F.to_date)
    return (rows if within is None else rows.where(days & within)).drop(DAY)
