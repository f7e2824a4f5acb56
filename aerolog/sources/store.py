"""The day-partitioned readings store: contract checks, loading, compaction, retention.

Layout: Parquet partitioned by the UTC calendar ``day`` of ``timestamp``;
inside a day, files are range-clustered by station and sorted newest first,
so station and time predicates skip files through Parquet statistics and day
predicates prune whole partitions.

Loading follows the table contract: a row is rejected when its timestamp or
station is missing, when a text column is longer than its limit, when the text
of a typed column does not fit its type, or when it repeats the key of an
earlier valid row of the same feed.  A row whose key another feed has stored is
skipped.  Stored rows never change.

Every landed row is accounted for once: it is in the store, in the quarantine
table with its reasons, or in the table of skipped rows.  Stored and skipped rows
keep their feed and their place in its files, so a repeat that lands later can be told from
a reload of the same files, and loading in several batches (in table order)
gives the same three tables as one load.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.operators.keys import ORDER, arrival_order, place_among_copies
from aerolog.sources.readers import as_timestamp, time_range
from aerolog.sources.writers import newest_first, path_exists, prune_to, stage, touched_partitions, with_day
from aerolog.specs import KEY, STATION, TIME, DatasetSpec

DAY = "day"
FEED = "_feed"
_DAY, _APART = "_day", "_apart"

MISSING_TIME = "missing timestamp"
MISSING_STATION = "missing station"
REPEATED_KEY = "repeated key"
EXPIRED = "before the first day kept"

ADDED, SKIPPED, REJECTED = "added", "skipped", "rejected"

#: Columns that :func:`typed` adds: names of the columns whose text did not fit, and the record as received.
UNREAD, RECEIVED = "_unread", "received"

_PLACE = [T.StructField(FEED, T.StringType()), T.StructField(ORDER[0], T.StringType()), T.StructField(ORDER[1], T.LongType())]
_REASONS = [T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField(RECEIVED, T.MapType(T.StringType(), T.StringType()))]


def store_schema(spec: DatasetSpec) -> T.StructType:
    return T.StructType([*spec.schema.fields, *_PLACE, T.StructField(DAY, T.DateType(), True)])


def _parsed(name: str, dtype: T.DataType) -> Column:
    """The text of a column as its declared type; null where it does not fit."""
    value = F.col(name).try_cast(dtype)
    if isinstance(dtype, T.TimestampType):  # a time alone would be taken as one of today
        return F.when(F.col(name).rlike(r"^\s*\d{4}-\d"), value)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):  # "1.5f" is a number to Java only
        return F.when(~F.col(name).rlike(r"[0-9.][dDfF]\s*$"), value)
    return value


def typed(texts: DataFrame, spec: DatasetSpec) -> DataFrame:
    """A feed of text columns in the declared types of ``spec``; types are never inferred.

    A text that does not fit its column becomes null.  ``_unread`` names those
    columns, in column order, and ``received`` holds the record's texts as they
    came.  Other columns stay as they are.
    """
    names = spec.columns
    values = {f.name: _parsed(f.name, f.dataType) for f in spec.schema.fields}
    unread = F.array(*[F.when(F.col(n).isNotNull() & values[n].isNull(), F.lit(n)) for n in names])
    received = F.create_map(*[c for n in names for c in (F.lit(n), F.col(n))])
    return texts.withColumns({**values, UNREAD: F.filter(unread, lambda n: n.isNotNull()), RECEIVED: received})


def _rule_reasons(df: DataFrame, spec: DatasetSpec, first_day) -> list:
    unread = F.col(UNREAD) if UNREAD in df.columns else F.array().cast("array<string>")
    reasons = [F.when(F.array_contains(unread, n), F.lit(f"unreadable {n}")) for n in spec.columns if UNREAD in df.columns]
    reasons += [
        F.when(F.col(TIME).isNull() & ~F.array_contains(unread, TIME), F.lit(MISSING_TIME)),
        F.when(F.col(STATION).isNull() & ~F.array_contains(unread, STATION), F.lit(MISSING_STATION)),
    ]
    for column, limit in spec.text_limits.items():
        reasons.append(F.when(F.length(F.col(column)) > F.lit(limit), F.lit(f"{column} over {limit} characters")))
    if first_day is not None:
        reasons.append(F.when(F.to_date(TIME) < F.lit(first_day), F.lit(EXPIRED)))
    return reasons


def _with_reasons(df: DataFrame, spec: DatasetSpec, first_day=None) -> DataFrame:
    """``df`` with the ``reasons`` of the rules each row breaks, its ``_day``, and ``_apart``: null for valid rows only.

    Most rows break no rule, so the list is only put together where one does.
    """
    found = _rule_reasons(df, spec, first_day)
    broken = reduce(or_, [r.isNotNull() for r in found])
    reasons = F.when(broken, F.filter(F.array(*found), lambda r: r.isNotNull())).otherwise(F.array().cast("array<string>"))
    return df.withColumns({"reasons": reasons, _DAY: F.to_date(TIME), _APART: F.when(broken, F.col(ORDER[1]))})


def _dealt(checked: DataFrame) -> DataFrame:
    """Rows range-clustered by day and station, as the store keeps them; all copies of a valid key stay together."""
    return checked.repartitionByRange(_DAY, STATION, _APART)


def _reject_repeats(checked: DataFrame, first: Column | None = None) -> DataFrame:
    """Add the reason for valid rows that are not the first of their key, or not at the ``first`` place where that is known."""
    placed = checked.withColumn("_place", place_among_copies(_DAY, _APART))
    later = F.col("_place") > 1
    repeats = F.col(_APART).isNull() & (later if first is None else F.coalesce(arrival_order() != first, later))
    return placed.withColumn("reasons", F.when(repeats, F.array(F.lit(REPEATED_KEY))).otherwise(F.col("reasons")))


def conform(df: DataFrame, spec: DatasetSpec) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, rejected) under the table contract.

    ``df`` must carry the order columns.  ``accepted`` holds one row per key,
    the first valid row in table order.  ``rejected`` holds every other row
    unchanged plus ``reasons``, a non-empty array with one entry per broken rule.
    """
    judged = _reject_repeats(_with_reasons(df, spec)).select(*df.columns, "reasons")
    return judged.where(F.size("reasons") == 0).drop("reasons"), judged.where(F.size("reasons") > 0)


def quarantine(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The rejected side of ``conform``: input columns plus ``reasons``."""
    _, rejected = conform(df, spec)
    return rejected.select(*spec.columns, "reasons")


def _clustered(df: DataFrame) -> DataFrame:
    """Range-cluster by (day, station) and sort each file newest first."""
    return newest_first(df.repartitionByRange(F.col(DAY), F.col(STATION)), [DAY])


def _stored(spark: SparkSession, spec: DatasetSpec, store: str) -> DataFrame:
    """The store with its day and place columns, without the days that retention has dropped."""
    rows = spark.read.schema(store_schema(spec)).parquet(store)
    first_day = first_day_kept(spark, store)
    return rows if first_day is None else rows.where(F.col(DAY) >= F.lit(first_day))


def read_store(spark: SparkSession, spec: DatasetSpec, path: str, start=None, end=None) -> DataFrame:
    """Stored readings with ``start <= timestamp < end``; either bound optional.

    The bounds also limit the ``day`` partitions, so other days are not opened.
    """
    rows = _stored(spark, spec, path)
    within, days = time_range(start, end), time_range(start, end, DAY, end_inclusive=True, unit=F.to_date)
    return (rows if within is None else rows.where(days & within)).select(*spec.columns)


def store_days(spark: SparkSession, spec: DatasetSpec, store: str) -> DataFrame:
    """``day``, ``row_count`` and ``station_count`` of every day in a store."""
    per_station = _stored(spark, spec, store).groupBy(DAY, STATION).agg(F.count(F.lit(1)).alias("_rows"))
    return per_station.groupBy(DAY).agg(F.sum("_rows").alias("row_count"), F.count(F.lit(1)).alias("station_count"))


def quarantine_path(store: str) -> str:
    """Where the rows that a store rejected are kept."""
    return store.rstrip("/") + "-quarantine"


def skipped_path(store: str) -> str:
    """Where valid rows are kept whose key another feed had stored before."""
    return store.rstrip("/") + "-skipped"


def retention_path(store: str) -> str:
    """Where the first day kept is noted by each retention run."""
    return store.rstrip("/") + "-retention"


def with_defaults(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add the columns that ``df`` lacks: the table's default where it has one, else null."""
    missing = [f for f in spec.schema.fields if f.name not in df.columns]
    return df.withColumns({f.name: F.lit(spec.defaults.get(f.name)).cast(f.dataType) for f in missing})


def _outcomes(spark: SparkSession, df: DataFrame, spec: DatasetSpec, store: str, feed: str) -> DataFrame:
    """Every row with its ``reasons``, its ``outcome`` and ``_known`` (already recorded by an earlier load), staged.

    What earlier loads recorded is read for the batch's day partitions only.
    The rows of a store's first load are staged in the order of the store, so
    that one shuffle serves both the search for repeated keys and the store.
    """
    exists = path_exists(spark, store)
    rows = _with_reasons(df, spec, first_day_kept(spark, store) if exists else None)
    owner, held, first = F.lit(None).cast("string"), F.lit(False), None
    if not exists:
        rows = _dealt(rows)
    else:
        # The batch's days come from a light scan of its timestamps.
        days = touched_partitions(df.where(F.col(TIME).isNotNull()).select(F.to_date(F.col(TIME)).alias(DAY)), [DAY])
        stored = prune_to(_stored(spark, spec, store), [DAY], days)
        rows = rows.join(stored.select(*KEY, F.col(FEED).alias("_owner"), arrival_order().alias("_origin"), F.lit(True).alias("_held")), list(KEY), "left")
        owner, held = F.col("_owner"), F.col("_held").isNotNull()
        first = F.when(owner == feed, F.col("_origin"))
        if path_exists(spark, skipped_path(store)):
            skipped = prune_to(spark.read.schema(store_schema(spec)).parquet(skipped_path(store)), [DAY], days).where(F.col(FEED) == feed)
            rows = rows.join(skipped.select(*KEY, arrival_order().alias("_passed")), list(KEY), "left")
            first = F.coalesce(F.col("_passed"), first)
    own = F.coalesce(owner == feed, F.lit(False))
    passed = F.col("_passed").isNotNull() if "_passed" in rows.columns else F.lit(False)
    judged = _reject_repeats(rows, first)
    outcome = F.when(F.size("reasons") > 0, REJECTED).when(held & ~own, SKIPPED).otherwise(ADDED)
    judged = judged.withColumns({"outcome": outcome, "_known": own | passed})
    return stage(judged.select(*df.columns, "reasons", "outcome", "_known"), spark, f"load-{spec.name}")


def _write_load(spark: SparkSession, judged: DataFrame, spec: DatasetSpec, store: str, feed: str, added: DataFrame | None = None) -> None:
    """Add the new rows to the store, and the others once to the tables beside it."""
    judged = judged.withColumn(FEED, F.lit(feed))
    new = with_day(judged.where(~F.col("_known")), TIME)
    columns = [*spec.columns, FEED, *ORDER]
    # The store comes last: a load that was stopped before is judged again as if it were new.
    rejected = judged.where(F.col("outcome") == REJECTED)
    received = F.col(RECEIVED) if RECEIVED in judged.columns else F.lit(None).cast("map<string,string>").alias(RECEIVED)
    rejected = rejected.select(*spec.columns, "reasons", received, FEED, *ORDER)
    beside = quarantine_path(store)
    if path_exists(spark, beside):
        place = [FEED, *ORDER]
        known = spark.read.schema(T.StructType([*spec.schema.fields, *_REASONS, *_PLACE])).parquet(beside).select(*place)
        rejected = rejected.join(known, place, "left_anti").select(*rejected.columns)
    rejected.write.mode("append").parquet(beside)
    exists = path_exists(spark, store)
    if exists:
        _clustered(new.where(F.col("outcome") == SKIPPED).select(*columns, DAY)).write.mode("append").partitionBy(DAY).parquet(skipped_path(store))
    fresh = new.where(F.col("outcome") == ADDED) if added is None else added.withColumn(FEED, F.lit(feed))
    fresh = fresh.select(*columns, DAY)
    # A first load is staged by day and station already.
    fresh = _clustered(fresh) if exists or added is not None else newest_first(fresh, [DAY])
    fresh.write.mode("append").option("compression", "snappy").partitionBy(DAY).parquet(store)


def load_outcomes(spark: SparkSession, df: DataFrame, spec: DatasetSpec, store: str, feed: str | None = None) -> DataFrame:
    """Load landed rows into the store; returns every row of ``df`` with its ``outcome`` and ``reasons``.

    ``df`` carries the order columns and may come from :func:`typed`.  ``feed``
    names where the rows come from (the raw table if not given).  ``outcome`` is
    ``added`` (also for a reload of a stored row), ``skipped`` (another feed had
    stored the key) or ``rejected``.
    """
    feed = feed or spec.raw_table
    judged = _outcomes(spark, df, spec, store, feed)
    _write_load(spark, judged, spec, store, feed)
    return judged.drop("_known")


def load_readings(spark: SparkSession, df: DataFrame, spec: DatasetSpec, store: str, feed: str | None = None) -> DataFrame:
    """Load landed readings into the store exactly as read; returns the rejected rows with their reasons."""
    return load_outcomes(spark, df, spec, store, feed).where(F.col("outcome") == REJECTED).select(*spec.columns, "reasons")


def load_finished(spark: SparkSession, df: DataFrame, spec: DatasetSpec, store: str, finish, feed: str | None = None) -> DataFrame:
    """Load landed readings as :func:`load_readings` does, but store what ``finish`` makes of them; returns the added rows."""
    feed = feed or spec.raw_table
    judged = _outcomes(spark, df, spec, store, feed)
    fresh = with_day(judged.where((F.col("outcome") == ADDED) & ~F.col("_known")), TIME)
    finished = stage(finish(fresh).select(*spec.columns, *ORDER, DAY), spark, f"added-{spec.name}")
    _write_load(spark, judged, spec, store, feed, finished)
    return finished.select(*spec.columns)


def compact(spark: SparkSession, spec: DatasetSpec, store: str, as_of, older_than_days: int = 7) -> None:
    """Rewrite day partitions older than ``as_of - older_than_days`` compactly.

    The old partitions are range-clustered by station, sorted newest first and
    compressed with zstd, then swapped in by dynamic partition overwrite.
    Newer partitions are never touched and no row changes.  Loads write snappy
    files, so a day that holds only zstd files has had no rows added since it
    was compacted, and is left as it is.
    """
    cutoff = F.to_date(as_timestamp(as_of) - F.make_dt_interval(F.lit(older_than_days)))
    stored = _stored(spark, spec, store)
    old = stored.where(F.col(DAY) < cutoff)
    days = touched_partitions(old.where(~F.col("_metadata.file_name").endswith(".zstd.parquet")), [DAY])
    if not days:
        return
    # The new files are written beside the old ones, which are replaced only once all have been read.
    (
        _clustered(prune_to(old, [DAY], days))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(DAY)
        .parquet(store)
    )


def _first_day(as_of, keep_months: int) -> Column:
    return F.add_months(F.to_date(as_timestamp(as_of)), -keep_months)


def first_day_kept(spark: SparkSession, store: str):
    """The first day that retention keeps in a store; None if nothing was ever dropped."""
    if not path_exists(spark, retention_path(store)):
        return None
    return spark.read.schema("first_day date").parquet(retention_path(store)).agg(F.max("first_day")).first()[0]


def drop_expired_days(spark: SparkSession, store: str, as_of, keep_months: int = 12) -> None:
    """Drop the days before ``as_of`` minus ``keep_months`` from a store, in place.

    Only the first day kept is noted; no day is read or rewritten.  From then on
    readers leave out older day partitions before opening a file, and loads
    reject rows of those days.  The files themselves stay until the storage's
    own expiry rule removes them.
    """
    spark.range(1).select(_first_day(as_of, keep_months).alias("first_day")).coalesce(1).write.mode("append").parquet(retention_path(store))


def retain(df: DataFrame, as_of, keep_months: int = 12) -> DataFrame:
    """Drop rows whose UTC day is before ``as_of`` minus ``keep_months``.

    Rows with a null timestamp are kept; everything else is unchanged.
    """
    return df.where(F.col(TIME).isNull() | (F.to_date(F.col(TIME)) >= _first_day(as_of, keep_months)))
