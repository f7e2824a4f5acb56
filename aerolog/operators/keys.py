"""Key rules of the readings tables and "first in table order" deduplication.

A reading is keyed by (timestamp, location_id).  Rows with a null timestamp, a
null station or a station id longer than 50 characters break the table
contract and are ignored by every keyed operator.  Station ids are compared
exactly as stored: case and trailing spaces matter.

Deduplication keeps, per key, the first row in table order.  It is written as
``groupBy(key).agg(min_by(row, (file, row index)))`` rather than a window:
the aggregate runs a partial (map-side) step before the shuffle, so a key
repeated millions of times collapses to one row per input task before it
moves, and no single reducer ever receives all copies of a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog.specs import KEY, MAX_STATION_LENGTH, STATION, TIME

ORDER = ("_file", "_row")

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def valid_key() -> Column:
    """True for rows whose key satisfies the table contract."""
    return (
        F.col(TIME).isNotNull()
        & F.col(STATION).isNotNull()
        & (F.length(F.col(STATION)) <= MAX_STATION_LENGTH)
    )


def with_valid_keys(df: DataFrame) -> DataFrame:
    return df.where(valid_key())


def arrival_order() -> Column:
    """Sort key of table order; requires a scan made with ``with_order=True``."""
    return F.struct(*[F.col(c) for c in ORDER])


def place_among_copies(*also: str) -> Column:
    """1 for the first row of a key in table order, 2 for the next one, and so on.

    ``also`` names columns that rows must share too in order to be counted
    together.  Rows that are already dealt out by the station and some of these
    columns are not shuffled again.
    """
    return F.row_number().over(Window.partitionBy(*also, STATION, TIME).orderBy(*ORDER))


def floor_time(column: str | Column, width_micros: int) -> Column:
    """Start of the UTC bucket of ``width_micros`` holding the instant.

    Computed on epoch microseconds, so it does not depend on the session
    time zone and works for instants before 1970 too.
    """
    c = F.col(column) if isinstance(column, str) else column
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_micros)))


def hour_of(column: str | Column = TIME) -> Column:
    return floor_time(column, HOUR_MICROS)


def day_of(column: str | Column = TIME) -> Column:
    return floor_time(column, DAY_MICROS)


def dedup_first(df: DataFrame, keys=KEY) -> DataFrame:
    """One row per key: the first in table order, all columns as in that row.

    The input must carry ``_file`` and ``_row``; they are kept in the output
    so later steps can still break ties by table order.  Later rows of a key
    never contribute, even where the first row holds nulls.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), arrival_order()).alias("_first"))
    return picked.select(*keys, *[F.col("_first")[c].alias(c) for c in rest]).select(*df.columns)


def keyed_readings(df: DataFrame) -> DataFrame:
    """The key rules in one step: valid keys, then the first row per key."""
    return dedup_first(with_valid_keys(df))


def drop_order(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in ORDER if c in df.columns])
