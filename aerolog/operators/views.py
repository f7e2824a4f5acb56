"""Refresh of the stored hourly views over a trailing window.

A refresh recomputes the buckets lying wholly inside ``[as_of - lookback,
as_of - holdback)`` from all raw rows in them (late arrivals included) and
leaves every other stored bucket as it is.  A stored bucket inside the
window with no raw rows disappears; raw rows outside the window are ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.operators.keys import hour_of
from aerolog.operators.rollups import hourly_view
from aerolog.sources.readers import as_timestamp
from aerolog.specs import TIME, DatasetSpec

LOOKBACK = dt.timedelta(days=2)
HOLDBACK = dt.timedelta(hours=1)


def _utc(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def refresh_window(as_of, lookback=LOOKBACK, holdback=HOLDBACK) -> tuple[dt.datetime, dt.datetime]:
    """The [low, high) span whose whole hours a refresh recomputes."""
    as_of = _utc(as_of)
    return as_of - lookback, as_of - holdback


def bucket_inside(bucket: Column, low: dt.datetime, high: dt.datetime) -> Column:
    """True when the hour starting at ``bucket`` lies wholly inside [low, high)."""
    return (bucket >= as_timestamp(low)) & (bucket + F.expr("INTERVAL 1 HOUR") <= as_timestamp(high))


def refreshed_view(keyed_raw: DataFrame, stored: DataFrame, spec: DatasetSpec, as_of) -> DataFrame:
    """The whole view after a refresh: untouched stored rows plus recomputed buckets."""
    low, high = refresh_window(as_of)
    in_window = keyed_raw.where(bucket_inside(hour_of(TIME), low, high))
    fresh = hourly_view(in_window, spec)
    kept = stored.where(~bucket_inside(F.col("bucket"), low, high))
    return kept.unionByName(fresh.select(*stored.columns))
