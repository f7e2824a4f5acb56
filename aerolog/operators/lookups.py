"""Interactive lookups: latest readings, history pages, stats, trends, stations.

These answer the questions a dashboard asks, as lazy DataFrames over whole
tables.  Sorts that feed a page or a top-1 are planned by Spark as top-k
(``TakeOrderedAndProject``): each task keeps only ``offset + limit`` rows, so
a page never sorts the whole history on one machine.  The newest row per
station is an aggregate with a partial step before the shuffle, so a busy
station's rows collapse per task instead of meeting in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.operators.keys import ORDER
from aerolog.sources.readers import as_timestamp, time_range
from aerolog.specs import STATION, TIME

PERIOD_TYPES = ("hourly", "daily")
MAX_PER_PAGE = 100
MAX_TREND_DAYS = 90


def filter_readings(df: DataFrame, location_id=None, start=None, end=None) -> DataFrame:
    """AND of up to three predicates: station equality, ``timestamp >= start``
    and ``timestamp <= end`` (both inclusive).  An absent or empty argument
    adds no condition."""
    cond = time_range(start, end, end_inclusive=True)
    if location_id not in (None, ""):
        st = F.col(STATION) == F.lit(location_id)
        cond = st if cond is None else st & cond
    return df if cond is None else df.where(cond)


def trailing_days(df: DataFrame, column: str, as_of, days: int) -> DataFrame:
    """Keep ``column >= as_of - days``; the cutoff is not truncated and there
    is no upper bound."""
    cutoff = as_timestamp(as_of) - F.make_dt_interval(F.lit(days))
    return df.where(F.col(column) >= cutoff)


def _newest_first() -> Column:
    """Sort key: greatest timestamp first, then first in table order."""
    return F.struct((-F.unix_micros(F.col(TIME))).alias("t"), *[F.col(c) for c in ORDER])


def latest_per_station(df: DataFrame) -> DataFrame:
    """The whole newest row of each station, ordered by station.

    ``df`` holds rows with valid keys and the order columns; among rows with
    the greatest timestamp the first in table order wins.
    """
    cols = [c for c in df.columns if c not in ORDER]
    rest = [c for c in cols if c != STATION]
    picked = df.groupBy(STATION).agg(F.min_by(F.struct(*rest), _newest_first()).alias("_r"))
    return picked.select(*[F.col(STATION) if c == STATION else F.col("_r")[c].alias(c) for c in cols]).orderBy(STATION)


def latest_for_station(df: DataFrame, location_id: str) -> DataFrame:
    """The newest row of one station; an unknown station gives no row."""
    one = df.where(F.col(STATION) == F.lit(location_id))
    cols = [c for c in df.columns if c not in ORDER]
    return one.orderBy(F.col(TIME).desc(), *[F.col(c).asc() for c in ORDER]).limit(1).select(*cols)


def clamp_page(page, per_page) -> tuple[int, int]:
    """``page`` raised to at least 1, ``per_page`` held within 1..100."""
    page = max(1, int(page or 1))
    per_page = min(MAX_PER_PAGE, max(1, int(per_page or 20)))
    return page, per_page


def history_page(df: DataFrame, location_id=None, start=None, end=None, page=1, per_page=20) -> DataFrame:
    """One page of history, newest first, ties by station ascending."""
    page, per_page = clamp_page(page, per_page)
    cols = [c for c in df.columns if c not in ORDER]
    rows = filter_readings(df, location_id, start, end)
    ordered = rows.orderBy(F.col(TIME).desc(), F.col(STATION).asc())
    return ordered.offset((page - 1) * per_page).limit(per_page).select(*cols)


def page_summary(df: DataFrame, location_id=None, start=None, end=None, page=1, per_page=20) -> DataFrame:
    """One row ``page, per_page, total, pages`` for the filtered history."""
    page, per_page = clamp_page(page, per_page)
    rows = filter_readings(df, location_id, start, end)
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    return total.select(
        F.lit(page).cast(T.IntegerType()).alias("page"),
        F.lit(per_page).cast(T.IntegerType()).alias("per_page"),
        F.col("total").cast(T.LongType()).alias("total"),
        F.ceil(F.col("total") / F.lit(per_page)).cast(T.IntegerType()).alias("pages"),
    )


def recent_stats(rollups: DataFrame, as_of, period: str = "daily", location_id=None, days: int = 7) -> DataFrame:
    """Stored rollups of one period over the last ``days`` days, newest first."""
    if period not in PERIOD_TYPES:
        raise ValueError(f"period must be one of {PERIOD_TYPES}, not {period!r}")
    rows = rollups.where(F.col("period_type") == F.lit(period))
    if location_id not in (None, ""):
        rows = rows.where(F.col(STATION) == F.lit(location_id))
    rows = trailing_days(rows, "bucket", as_of, days)
    return rows.orderBy(F.col("bucket").desc(), F.col(STATION).asc())


def clamp_days(days) -> int:
    return min(MAX_TREND_DAYS, max(1, int(days)))


def trends(rollups: DataFrame, metrics, as_of, days: int = 7, location_id=None) -> DataFrame:
    """Daily trend rows from stored rollups, oldest first.

    ``date`` is the stored bucket (still a timestamp); ``days`` is held
    within 1..90.
    """
    rows = rollups.where(F.col("period_type") == F.lit("daily"))
    if location_id not in (None, ""):
        rows = rows.where(F.col(STATION) == F.lit(location_id))
    rows = trailing_days(rows, "bucket", as_of, clamp_days(days))
    out = rows.select(F.col("bucket").alias("date"), F.col(STATION), *[F.col(m) for m in metrics])
    return out.orderBy(F.col("date").asc(), F.col(STATION).asc())


def station_list(df: DataFrame) -> DataFrame:
    """Sorted distinct station ids."""
    return df.select(STATION).distinct().orderBy(STATION)
