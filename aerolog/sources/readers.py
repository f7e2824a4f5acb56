"""Scans of the readings, rollup and view tables with their declared schemas.

Schemas are always declared, never inferred.  Time bounds are plain Column
predicates on ``timestamp`` so Catalyst pushes them into the Parquet scan
(row-group statistics).  The day-partitioned store adds the same bounds on its
days (:func:`aerolog.sources.store.read_store`).

Arrival order: several operators keep "the first row in table order".  A scan
made with ``with_order=True`` carries two hidden columns, ``_file`` and
``_row`` (the file path and the row's index inside that file, from Spark's
``_metadata`` column), so table order is (file path, row index).  It is exact,
does not depend on how Spark splits files into tasks, and survives any
shuffle, so "first" can be taken with an ordinary aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.specs import TIME, DatasetSpec

ORDER_COLUMNS = ("_file", "_row")


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def as_timestamp(value) -> Column | None:
    """A UTC timestamp literal from a datetime, an ISO string or None."""
    if value is None or value == "":
        return None
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def time_range(start=None, end=None, column: str = TIME, end_inclusive: bool = False, unit=None) -> Column | None:
    """``start <= column < end`` (or ``<= end``); an absent bound adds nothing.

    ``unit`` is applied to both bounds, such as ``to_date`` for a column of days.
    """
    cond = None
    lo, hi = (bound if bound is None or unit is None else unit(bound) for bound in (as_timestamp(start), as_timestamp(end)))
    if lo is not None:
        cond = F.col(column) >= lo
    if hi is not None:
        c = F.col(column) <= hi if end_inclusive else F.col(column) < hi
        cond = c if cond is None else cond & c
    return cond


def with_arrival_order(df: DataFrame) -> DataFrame:
    """Attach ``_file`` and ``_row`` from the scan's ``_metadata`` column."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def scan_readings(
    spark: SparkSession,
    spec: DatasetSpec,
    source: str,
    start=None,
    end=None,
    with_order: bool = False,
) -> DataFrame:
    """Raw readings with ``start <= timestamp < end``; either bound optional.

    ``source`` is the path of the readings table.  Rows with a null timestamp
    never match a bound.  Values, repeats and dirty text come back as read.
    """
    df = read_table(spark, source, spec.schema)
    if with_order:
        df = with_arrival_order(df)
    cond = time_range(start, end)
    return df if cond is None else df.where(cond)


def read_rollups(spark: SparkSession, spec: DatasetSpec, path: str) -> DataFrame:
    return read_table(spark, path, spec.rollup_schema).select(*spec.rollup_columns)


def read_view(spark: SparkSession, spec: DatasetSpec, path: str) -> DataFrame:
    return read_table(spark, path, spec.view_schema).select(*spec.view_columns)
