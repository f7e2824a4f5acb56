"""Hourly and daily rollups, hourly views and the stored-rollup rounding rule.

Metric sets come from the spec (``rollup_aggs``, ``view_aggs``).  Aggregates
skip nulls; ``sample_count`` is ``count(*)`` and so includes rows whose
metrics are null or were filled.  An empty bucket gives no row.

``rollup_both`` computes hourly and daily rows in one pass over cleaned
readings: the hourly step aggregates on the (station, hour) partitioning left
by forward fill (no shuffle) into additive partials -- sums, counts, minima,
maxima and the earliest value -- and the daily rows are merged from those
partials, so only the small hourly table is shuffled again.  Daily values are
still computed from the readings (sum of all readings over count of all
readings), never by averaging hourly averages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.operators.cleaning import CHUNK
from aerolog.operators.keys import day_of, hour_of
from aerolog.sources.readers import as_timestamp
from aerolog.specs import KEY, STATION, TIME, DatasetSpec

PERIODS = {"hourly": hour_of, "daily": day_of}


def _processed_at(as_of) -> Column:
    ts = as_timestamp(as_of if as_of is not None else dt.datetime.now(dt.timezone.utc))
    return ts


def _finish(df: DataFrame, spec: DatasetSpec, period: str, as_of) -> DataFrame:
    """Add period_type and processed_at and put columns in stored order."""
    out = df.withColumn("period_type", F.lit(period)).withColumn("processed_at", _processed_at(as_of))
    schema = spec.rollup_schema
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def metric_aggs(spec: DatasetSpec, dominant: str = "first") -> list:
    """The spec's metric set as aggregate columns over readings (see :func:`rollup`)."""
    exprs = []
    for a in spec.rollup_aggs:
        c = F.col(a.source)
        if a.fn == "avg":
            exprs.append(F.avg(c).alias(a.name))
        elif a.fn == "min":
            exprs.append(F.min(c).alias(a.name))
        elif a.fn == "max":
            exprs.append(F.max(c).alias(a.name))
        elif a.fn == "first":
            if dominant == "mode":
                exprs.append(F.mode(c, deterministic=True).alias(a.name))
            else:
                exprs.append(F.min_by(c, F.col(TIME)).alias(a.name))
    exprs.append(F.count(F.lit(1)).alias("sample_count"))
    return exprs


def rollup(df: DataFrame, spec: DatasetSpec, period: str, as_of=None, dominant: str = "first") -> DataFrame:
    """The spec's metric set per station and UTC hour or day.

    ``dominant`` chooses how a text column such as ``dominant_pollutant`` is
    summarised: ``first`` takes the earliest reading's value (null included),
    ``mode`` the most frequent non-null value, ties to the smallest.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be 'hourly' or 'daily', not {period!r}")
    grouped = df.groupBy(PERIODS[period](TIME).alias("bucket"), F.col(STATION))
    return _finish(grouped.agg(*metric_aggs(spec, dominant)), spec, period, as_of)


def _partial_aggs(spec: DatasetSpec) -> list:
    exprs = []
    for a in spec.rollup_aggs:
        c = F.col(a.source)
        if a.fn == "avg":
            exprs.append(F.sum(c.cast(T.DoubleType())).alias(f"_s_{a.name}"))
            exprs.append(F.count(c).alias(f"_n_{a.name}"))
        elif a.fn == "min":
            exprs.append(F.min(c).alias(a.name))
        elif a.fn == "max":
            exprs.append(F.max(c).alias(a.name))
        elif a.fn == "first":
            exprs.append(F.min_by(c, F.col(TIME)).alias(a.name))
    exprs.append(F.count(F.lit(1)).alias("sample_count"))
    return exprs


def _merge_aggs(spec: DatasetSpec, dominant: str = "first") -> list:
    exprs = []
    for a in spec.rollup_aggs:
        if a.fn == "avg":
            exprs.append(F.sum(f"_s_{a.name}").alias(f"_s_{a.name}"))
            exprs.append(F.sum(f"_n_{a.name}").alias(f"_n_{a.name}"))
        elif a.fn == "min":
            exprs.append(F.min(a.name).alias(a.name))
        elif a.fn == "max":
            exprs.append(F.max(a.name).alias(a.name))
        elif a.fn == "first":
            if dominant == "first":
                exprs.append(F.min_by(a.name, F.col("_first_at")).alias(a.name))
    exprs.append(F.sum("sample_count").alias("sample_count"))
    return exprs


def _averages(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    avgs = {
        a.name: F.when(F.col(f"_n_{a.name}") > 0, F.col(f"_s_{a.name}") / F.col(f"_n_{a.name}"))
        for a in spec.rollup_aggs
        if a.fn == "avg"
    }
    return df.withColumns(avgs)


def _texts(spec: DatasetSpec) -> list[str]:
    return [a.name for a in spec.rollup_aggs if a.fn == "first"]


def hourly_partials(cleaned: DataFrame, spec: DatasetSpec, dominant: str = "first", extra=()) -> DataFrame:
    """Additive per-(station, hour) partials of the metric set.

    With ``dominant="mode"`` there is one partial for each text value of the
    hour, so that the most frequent value of a longer period can be found too.
    ``extra`` adds aggregates of the caller's own.

    ``cleaned`` should carry the ``_hour`` column left by
    ``forward_fill(..., keep_chunk=True)`` so the aggregate reuses that
    partitioning; it is derived when absent.
    """
    if CHUNK not in cleaned.columns:
        cleaned = cleaned.withColumn(CHUNK, hour_of(TIME))
    if dominant == "mode" and _texts(spec):
        values = [F.col(a.source).alias(f"_text_{a.name}") for a in spec.rollup_aggs if a.fn == "first"]
        return cleaned.groupBy(STATION, CHUNK, *values).agg(*_partial_aggs(spec), *extra).drop(*_texts(spec))
    return cleaned.groupBy(STATION, CHUNK).agg(*_partial_aggs(spec), *extra)


def _merge_by_text(parts: DataFrame, spec: DatasetSpec, bucket: Column) -> DataFrame:
    """Partials per text value merged into one row per (station, bucket) with the most frequent value, ties to the smallest."""
    (name,) = _texts(spec)
    value = F.col(f"_text_{name}")
    by_value = parts.groupBy(STATION, bucket.alias("bucket"), value).agg(*_merge_aggs(spec, "mode"))
    rank = F.when(value.isNotNull(), F.struct(-F.col("sample_count"), value))
    return by_value.groupBy(STATION, "bucket").agg(F.min_by(value, rank).alias(name), *_merge_aggs(spec, "mode"))


def rollups_from_partials(parts: DataFrame, spec: DatasetSpec, as_of=None, dominant: str = "first") -> tuple[DataFrame, DataFrame]:
    """Hourly and daily rollup rows from hourly partials made with the same ``dominant``."""
    if dominant == "mode" and _texts(spec):
        buckets = {"hourly": F.col(CHUNK), "daily": day_of(CHUNK)}
        hourly, daily = (_finish(_averages(_merge_by_text(parts, spec, b), spec), spec, p, as_of) for p, b in buckets.items())
        return hourly, daily
    hourly = _finish(_averages(parts, spec).withColumnRenamed(CHUNK, "bucket"), spec, "hourly", as_of)
    daily_parts = (
        parts.withColumn("_first_at", F.col(CHUNK))
        .groupBy(STATION, day_of(CHUNK).alias("bucket"))
        .agg(*_merge_aggs(spec))
    )
    daily = _finish(_averages(daily_parts, spec), spec, "daily", as_of)
    return hourly, daily


def rollup_both(cleaned: DataFrame, spec: DatasetSpec, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Hourly and daily rollups of cleaned readings in one pass."""
    return rollups_from_partials(hourly_partials(cleaned, spec), spec, as_of)


def round_stored(column: str | Column, places: int = 2) -> Column:
    """Take a double to 15 significant digits, then round half away from zero.

    This is how the stored rollups round an average: the double is first
    written with 15 significant digits (so 12.344999999999999 becomes 12.345)
    and that decimal is rounded to ``places``.  NaN and infinities pass through.
    """
    c = F.col(column) if isinstance(column, str) else column
    text = F.format_string("%.14e", c)
    # Enough decimals for 15 digits of any value that can round away from zero.
    rounded = F.round(text.try_cast(T.DecimalType(38, 18)), places).cast(T.DoubleType())
    # Beyond 1e20 the decimal overflows; such values have no fraction to round.
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), c).otherwise(F.coalesce(rounded, text.try_cast(T.DoubleType())))


def rollup_columns_read(spec: DatasetSpec) -> list[str]:
    """The readings' columns that the metric set needs."""
    read = {a.source for a in spec.rollup_aggs} | set(KEY)
    return [c for c in spec.columns if c in read]


def rounded_rollup(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Round every double metric of a rollup as the stored tables do."""
    doubles = [
        f.name
        for f in spec.rollup_schema.fields
        if isinstance(f.dataType, T.DoubleType)
    ]
    return df.withColumns({c: round_stored(c) for c in doubles})


def _view_aggs(spec: DatasetSpec) -> list:
    exprs = []
    for a in spec.view_aggs:
        c = F.col(a.source)
        exprs.append((F.avg(c) if a.fn == "avg" else F.max(c)).alias(a.name))
    exprs.append(F.count(F.lit(1)).alias("sample_count"))
    return exprs


def hourly_view(keyed: DataFrame, spec: DatasetSpec) -> DataFrame:
    """One-hour tumbling buckets per station over raw keyed readings.

    Averages of the raw values (no range check or fill; nulls skipped, a NaN
    makes that average NaN), ``max_aqi`` for air, and ``sample_count``.
    Works on a batch DataFrame; the streaming form lives in
    ``aerolog.streaming``.
    """
    out = keyed.groupBy(hour_of(TIME).alias("bucket"), F.col(STATION)).agg(*_view_aggs(spec))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.view_schema.fields])
