"""Cleaning: range validation and per-station forward fill.

``clean(df, spec)`` is key rules -> validation -> forward fill, the cleaning
step of the processing and rollup jobs.  Schema is unchanged.

Forward fill and skew
---------------------
The plain form, ``last(c, ignorenulls) OVER (PARTITION BY station ORDER BY
timestamp)``, makes each station one window partition, so a busy station (one
of ours sends a tenth of all readings) becomes one enormous task.  We fill in
two levels instead, exactly equal to the plain form:

1. fill inside each (station, UTC hour) chunk with a window on that pair;
2. take each chunk's last filled values (an aggregate over rows that are
   already partitioned by the chunk, so no shuffle) into a summary of one
   row per (station, hour);
3. carry values across chunks with a window over that summary, which is
   bounded by the number of station-hours, not by the number of readings;
4. join the carried values back on (station, hour) and coalesce.

A station's readings therefore spread over as many tasks as it has hours,
and after deduplication an hour holds at most one row per distinct instant.
``clean`` deals the readings out by (station, hour) once, and both the
deduplication and the fill work on that; only hours that begin with a gap take
part in the join of step 4.
The output stays hash-partitioned by (station, hour), which is exactly the
grouping of the hourly rollup, so that rollup needs no further shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolog.operators.keys import ORDER, hour_of, with_valid_keys
from aerolog.specs import STATION, TIME, DatasetSpec

CHUNK = "_hour"
FILLED = "_filled"


def in_range(column: str, low, high) -> Column:
    """The value when inside [low, high], else null.  NaN is outside."""
    c = F.col(column)
    return F.when(c.between(F.lit(low), F.lit(high)), c)


def validate(df: DataFrame, spec: DatasetSpec, columns=None) -> DataFrame:
    """Set each metric outside its inclusive valid range (or NaN) to null.

    Every row stays; keys and in-range values are unchanged; idempotent.
    ``columns`` limits the check to those metrics.
    """
    checked = {c: r for c, r in spec.ranges.items() if columns is None or c in columns}
    return df.withColumns({c: in_range(c, lo, hi).cast(df.schema[c].dataType) for c, (lo, hi) in checked.items()})


def forward_fill(df: DataFrame, columns, keep_chunk: bool = False, count_filled: bool = False, order=(TIME,)) -> DataFrame:
    """Replace each null with the station's latest earlier non-null value.

    Column by column, no age limit, leading nulls stay null, no rows added,
    never across stations.  The input must hold one row per station and value
    of ``order``, which starts with the timestamp.  An hour column ``_hour`` in
    the input is used as it is.  With ``keep_chunk`` the hour column ``_hour`` used for
    partitioning is kept so a following hourly rollup reuses the partitioning.
    With ``count_filled`` the column ``_filled`` holds how many values of the
    row were taken from an earlier one.
    """
    columns = list(columns)
    chunked = df if CHUNK in df.columns else df.withColumn(CHUNK, hour_of(TIME))
    kept = [c for c in df.columns if c != CHUNK]
    inside = Window.partitionBy(STATION, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = chunked.withColumns({f"_in_{c}": F.last(c, ignorenulls=True).over(inside) for c in columns})

    # Last filled values per (station, hour): the chunk's newest row holds them.
    # The other columns ride along, so that both sides of the join below read
    # the same columns and Spark shuffles and deduplicates the readings once.
    others = [c for c in kept if c not in columns and c not in (STATION, TIME)]
    newest = F.struct(*[F.col(f"_in_{c}").alias(c) for c in columns], *others)
    gaps = reduce(or_, [F.col(f"_in_{c}").isNull() for c in columns], F.lit(False))
    summary = local.groupBy(STATION, CHUNK).agg(F.max_by(newest, F.struct(*order)).alias("_last"), F.bool_or(gaps).alias("_gaps"))
    before = Window.partitionBy(STATION).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        STATION,
        CHUNK,
        "_gaps",
        *[F.last(F.col("_last")[c], ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns],
    )
    carried = carried.where("_gaps").drop("_gaps")

    joined = local.join(carried, [STATION, CHUNK], "left")
    gained = [F.when(F.col(c).isNull() & F.coalesce(f"_in_{c}", f"_carry_{c}").isNotNull(), 1).otherwise(0) for c in columns]
    filled = joined.select(
        *[
            F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}")).cast(df.schema[c].dataType).alias(c)
            if c in columns
            else F.col(c)
            for c in kept
        ],
        *([F.col(CHUNK)] if keep_chunk else []),
        *([sum(gained, F.lit(0)).alias(FILLED)] if count_filled else []),
    )
    return filled


def clean(df: DataFrame, spec: DatasetSpec, keep_chunk: bool = False, count_filled: bool = False, columns=None) -> DataFrame:
    """Key rules, validation, then forward fill of the spec's fill columns.

    The input must come from a scan made with ``with_order=True``; the order
    columns are dropped from the result.  ``columns`` names what the caller
    needs (by default all columns of the spec): naming it here keeps the rest
    out of the shuffles, and lets the fill shuffle the readings only once.
    """
    columns = list(columns or spec.columns)
    dealt = with_valid_keys(df.select(*columns, *ORDER)).withColumn(CHUNK, hour_of(TIME)).repartition(STATION, CHUNK)
    arrivals = Window.partitionBy(STATION, CHUNK, TIME).orderBy(*ORDER)  # the order that the fill needs, so one sort serves both
    keyed = dealt.withColumn("_place", F.row_number().over(arrivals)).where(F.col("_place") == 1)
    checked = validate(keyed, spec, columns).select(*columns, CHUNK)
    filled = [c for c in spec.fill_columns if c in columns]
    return forward_fill(checked, filled, keep_chunk=keep_chunk, count_filled=count_filled)

