"""Readings of two tables side by side: each row with what another table held at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.operators.cleaning import CHUNK, forward_fill
from aerolog.operators.keys import hour_of
from aerolog.specs import KEY, TIME


def with_latest(left: DataFrame, right: DataFrame, columns, time_name: str) -> DataFrame:
    """Every row of ``left`` with the newest row of ``right`` at its station that is not later.

    Both hold one row per (timestamp, location_id).  ``columns`` of the right
    row are added, and its timestamp as ``time_name``; they are null where the
    station has none yet.  The right rows are carried forward hour by hour, so
    the readings of one busy station are spread over many tasks.  Where both
    sides come with the hour column that cleaning leaves, it is used.
    """
    keys = [*KEY, CHUNK]
    names = [c for c in left.columns if c not in keys]
    left, right = (df if CHUNK in df.columns else df.withColumn(CHUNK, hour_of(TIME)) for df in (left, right))
    own, other = F.struct(*names), F.struct(F.col(TIME).alias(time_name), *columns)
    rows = right.select(*keys, other.alias("_other"), F.lit(False).alias("_left"))  # at one instant, right comes first
    rows = rows.unionByName(left.select(*keys, own.alias("_own"), F.lit(True).alias("_left")), allowMissingColumns=True)
    carried = forward_fill(rows, ["_other"], order=(TIME, "_left")).where("_left")
    return carried.select(*[F.col(c) if c in KEY else F.col("_own")[c].alias(c) for c in left.columns if c != CHUNK], *[F.col("_other")[c].alias(c) for c in (time_name, *columns)])
