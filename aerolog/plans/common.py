"""Shared plumbing of the named jobs: session setup and table access by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolog.session import use_utc
from aerolog.sources.readers import read_rollups, read_view, scan_readings, table_path
from aerolog.specs import DatasetSpec


def raw(spark: SparkSession, spec: DatasetSpec, data_dir: str, start=None, end=None, with_order: bool = True) -> DataFrame:
    """The raw readings table of ``spec`` under ``data_dir``, optionally time-bounded."""
    use_utc(spark)
    return scan_readings(spark, spec, table_path(data_dir, spec.raw_table), start, end, with_order=with_order)


def stored_rollups(spark: SparkSession, spec: DatasetSpec, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_rollups(spark, spec, table_path(data_dir, spec.rollup_table))


def stored_view(spark: SparkSession, spec: DatasetSpec, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_view(spark, spec, table_path(data_dir, spec.view_table))
