"""Rollup jobs: hourly/daily rollups, the upserting rollup job, run counts,
the job dispatcher, backfills, the verification census and trend reports.

The rollup job runs as two short Spark jobs.  The heavy one scans, cleans
and aggregates the readings into per-(station, hour) partials and stages them
in the shared checkpoint folder; the light one turns the staged partials into
hourly and daily rows, and the upsert swaps them into the rollup store.  Run
counts are side results: the raw count is observed on the scan during the
heavy job, and the other counts are read from the small staged partials, so
nothing scans the readings twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolog.functions.aqi import band_score
from aerolog.operators.cleaning import CHUNK, FILLED, clean
from aerolog.operators.keys import day_of, hour_of, keyed_readings
from aerolog.operators.lookups import trailing_days
from aerolog.operators.rollups import hourly_partials, metric_aggs, rollup, rollup_both, rollup_columns_read, rollups_from_partials, rounded_rollup
from aerolog.plans.common import raw, stored_rollups
from aerolog.session import new_work_path, use_utc
from aerolog.sources.readers import as_timestamp, read_table, table_path
from aerolog.sources.writers import (
    append,
    insert_if_absent,
    path_exists,
    prune_to,
    stage,
    touched_partitions,
    upsert_by_key,
    with_week,
)
from aerolog.specs import AIR, KEY, STATION, TIME, WEATHER, DatasetSpec

ROLLUP_KEYS = ("bucket", STATION, "period_type")
ROLLUP_PARTITIONS = ("period_type", "week")

JOB_START = "2024-02-01T00:00:00"
JOB_END = "2024-04-01T00:00:00"
BACKFILL_AS_OF = "2024-03-28T00:00:00"
TREND_AS_OF = "2024-04-01T00:00:00"


def _now():
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# ---------------------------------------------------------------- rollups


def cleaned_rollups(spark: SparkSession, spec: DatasetSpec, data_dir: str, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Hourly and daily rollups of the whole cleaned table (unrounded)."""
    cleaned = clean(raw(spark, spec, data_dir), spec, keep_chunk=True, columns=rollup_columns_read(spec))
    return rollup_both(cleaned, spec, as_of or _now())


def weather_hourly_rollup(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return cleaned_rollups(spark, WEATHER, data_dir, as_of)[0]


def weather_daily_rollup(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return cleaned_rollups(spark, WEATHER, data_dir, as_of)[1]


def air_hourly_rollup(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return cleaned_rollups(spark, AIR, data_dir, as_of)[0]


def air_daily_rollup(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return cleaned_rollups(spark, AIR, data_dir, as_of)[1]


def hub_skew_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather rollups of every station with ``filled_count``: how many of the hour's values the fill supplied.

    A station that sends a large share of all readings is spread by hour, as
    in all cleaning jobs.
    """
    cleaned = clean(raw(spark, WEATHER, data_dir), WEATHER, keep_chunk=True, count_filled=True)
    hourly = cleaned.groupBy(F.col(CHUNK).alias("bucket"), STATION).agg(*metric_aggs(WEATHER), F.sum(FILLED).alias("filled_count"))
    return hourly.select("bucket", STATION, *[a.name for a in WEATHER.rollup_aggs], "sample_count", "filled_count")


def daily_temperature_trend(spark: SparkSession, data_dir: str, as_of=TREND_AS_OF, days: int = 7) -> DataFrame:
    """Each station's daily temperature over the last ``days`` days, from raw readings.

    The whole table is cleaned (so the fill sees every earlier row); only the
    days at or after the cutoff are rolled up.
    """
    cleaned = clean(raw(spark, WEATHER, data_dir), WEATHER, columns=[*KEY, "temperature"])
    cutoff = as_timestamp(as_of) - F.make_dt_interval(F.lit(days))
    daily = cleaned.groupBy(day_of(TIME).alias("date"), STATION).agg(
        F.avg("temperature").alias("avg_temperature"), F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature")
    )
    return daily.where(F.col("date") >= cutoff).orderBy("date", STATION)


def air_daily_rollup_rescored(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily air rollups after cleaning and rescoring every reading from its concentrations.

    Index and dominant pollutant of each cleaned, filled reading are
    recomputed by the band formula, so they agree; the day's dominant
    pollutant is the most frequent rescored one (ties to the smallest).
    """
    cleaned = clean(raw(spark, AIR, data_dir), AIR)
    rescored = band_score(cleaned).select(*AIR.columns)
    return rollup(rescored, AIR, "daily", as_of or _now(), dominant="mode")


# ---------------------------------------------------------------- rollup job


@dataclass
class RunCounts:
    raw_count: int
    clean_count: int
    hourly_count: int
    daily_count: int

    @property
    def total_count(self) -> int:
        return self.hourly_count + self.daily_count


def stage_rollups(spark: SparkSession, spec: DatasetSpec, readings: DataFrame, as_of, dominant: str = "first") -> tuple[DataFrame, RunCounts]:
    """Clean and aggregate ``readings`` (with order columns); stage the new rollup rows.

    Returns the new rows (hourly and daily, stored column order plus
    ``week``, derived from the staged partials) and the run counts, all from
    one pass over the readings.
    """
    seen = Observation(f"raw_{spec.name}")
    observed = readings.observe(seen, F.count(F.lit(1)).alias("raw_count"))
    cleaned = clean(observed, spec, keep_chunk=True, columns=rollup_columns_read(spec))
    parts = hourly_partials(cleaned, spec, dominant)
    staged_parts = stage(parts, spark, f"partials-{spec.name}")
    # Hours and days are distinct (station, hour) and (station, day) pairs;
    # the cleaned rows are the sum of sample counts.
    counts = staged_parts.agg(
        F.count_distinct(F.col(STATION), F.col(CHUNK)).alias("hourly"),
        F.count_distinct(F.col(STATION), day_of(CHUNK)).alias("daily"),
        F.sum("sample_count").alias("clean"),
    ).first()
    # A plan that turns out to be empty may be cut short before it observes anything.
    raw_count = int(seen.get["raw_count"]) if counts["hourly"] else readings.count()
    hourly, daily = rollups_from_partials(staged_parts, spec, as_of, dominant)
    # The rows are cheap to derive again from the staged partials, so the
    # upsert reads them from there instead of from another staged copy.
    new_rows = with_week(hourly.unionByName(daily), "bucket")
    return new_rows, RunCounts(raw_count, int(counts["clean"] or 0), int(counts["hourly"]), int(counts["daily"]))


def seed_rollup_store(spark: SparkSession, spec: DatasetSpec, data_dir: str, target: str) -> None:
    """Lay the stored rollup table out as a (period_type, week)-partitioned store."""
    append(with_week(stored_rollups(spark, spec, data_dir), "bucket"), spec.rollup_columns + ["week"], target, ROLLUP_PARTITIONS)


def rollup_store_schema(spec: DatasetSpec) -> T.StructType:
    return T.StructType(list(spec.rollup_schema.fields) + [T.StructField("week", T.DateType(), True)])


def run_rollup_job(
    spark: SparkSession,
    spec: DatasetSpec,
    data_dir: str,
    target: str,
    start=JOB_START,
    end=JOB_END,
    as_of=None,
    dominant: str = "first",
) -> RunCounts:
    """Clean readings in ``[start, end)``, roll up both periods, upsert by key into ``target``.

    Bounds should be whole UTC days: the job owns every bucket of its range.
    Empty input writes nothing; a rerun replaces the same keys with the same
    values (only processed_at changes).  ``dominant`` says how a text column is
    summarised (see :func:`aerolog.operators.rollups.rollup`).
    """
    use_utc(spark)
    as_of = as_of or _now()
    new_rows, counts = stage_rollups(spark, spec, raw(spark, spec, data_dir, start, end), as_of, dominant)
    if counts.total_count > 0:
        upsert_by_key(spark, new_rows, target, ROLLUP_KEYS, ROLLUP_PARTITIONS, rollup_store_schema(spec))
    return counts


WRITE_MODES = ("append", "ignore", "replace")


def write_rollups(spark: SparkSession, rows: DataFrame, spec: DatasetSpec, target: str, mode: str = "replace") -> DataFrame:
    """Write rollup rows to a (period_type, week)-partitioned rollup store.

    ``append`` adds the rows as given; ``ignore`` adds only keys not stored
    yet (stored rows win, as a backfill needs); ``replace`` lets new rows
    replace stored rows with the same (bucket, location_id, period_type).
    The rows are staged first, and only the partitions they touch are read.
    Returns the rows that were written.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    columns = spec.rollup_columns + ["week"]
    staged = stage(with_week(rows.select(*spec.rollup_columns), "bucket").select(*columns), spark,
                   f"rollups-{spec.name}", rollup_store_schema(spec))
    if mode == "replace":
        upsert_by_key(spark, staged, target, ROLLUP_KEYS, ROLLUP_PARTITIONS, rollup_store_schema(spec))
        return staged.select(*spec.rollup_columns)
    if mode == "ignore" and path_exists(spark, target):
        stored = read_table(spark, target, rollup_store_schema(spec))
        keys = prune_to(stored, ROLLUP_PARTITIONS, touched_partitions(staged, ROLLUP_PARTITIONS)).select(*ROLLUP_KEYS)
        # Staged again, because the store is about to hold these keys itself.
        fresh = insert_if_absent(staged, keys, ROLLUP_KEYS).select(*columns)
        staged = stage(fresh, spark, f"absent-{spec.name}", rollup_store_schema(spec))
    append(staged, columns, target, ROLLUP_PARTITIONS)
    return staged.select(*spec.rollup_columns)


def read_rollup_store(spark: SparkSession, spec: DatasetSpec, target: str) -> DataFrame:
    return read_table(spark, target, rollup_store_schema(spec)).select(*spec.rollup_columns)


def rollup_job(spark: SparkSession, spec: DatasetSpec, data_dir: str, start=JOB_START, end=JOB_END, as_of=None, dominant: str = "first") -> DataFrame:
    """The stored rollups after one upserting run over ``[start, end)``."""
    target = new_work_path(spark, f"rollup-store-{spec.name}")
    seed_rollup_store(spark, spec, data_dir, target)
    run_rollup_job(spark, spec, data_dir, target, start, end, as_of, dominant)
    return read_rollup_store(spark, spec, target)


def rollup_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_job(spark, WEATHER, data_dir)


def rollup_air_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_job(spark, AIR, data_dir)


def air_rollup_job_fixed_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The air rollup job with a fixed run time and the most frequent dominant pollutant, so every run gives the same table."""
    return rollup_job(spark, AIR, data_dir, as_of=JOB_END, dominant="mode")


RUN_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("raw_count", T.LongType(), False),
        T.StructField("clean_count", T.LongType(), False),
        T.StructField("hourly_count", T.LongType(), False),
        T.StructField("daily_count", T.LongType(), False),
        T.StructField("total_count", T.LongType(), False),
    ]
)


def run_counts(spark: SparkSession, spec: DatasetSpec, data_dir: str, as_of=None) -> DataFrame:
    """One-row summary of a rollup run over the whole raw table.

    The counts are side results of the run's own write (see module notes).
    """
    target = new_work_path(spark, f"rollup-run-{spec.name}")
    c = run_rollup_job(spark, spec, data_dir, target, None, None, as_of)
    return spark.createDataFrame(
        [(c.raw_count, c.clean_count, c.hourly_count, c.daily_count, c.total_count)], RUN_COUNT_SCHEMA
    )


def weather_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_counts(spark, WEATHER, data_dir)


def air_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_counts(spark, AIR, data_dir)


def rollup_range_counts(spark: SparkSession, spec: DatasetSpec, data_dir: str, start, end, as_of) -> DataFrame:
    """One row on a rollup run over ``[start, end)``: its counts, and what it replaced in and added to the stored rollups.

    A produced row has a key of its own, so the rows that the store gained are
    those added, and all others replaced a stored one.
    """
    target = new_work_path(spark, f"rollup-range-{spec.name}")
    seed_rollup_store(spark, spec, data_dir, target)
    before = read_rollup_store(spark, spec, target).count()
    c = run_rollup_job(spark, spec, data_dir, target, start, end, as_of)
    after = read_rollup_store(spark, spec, target).count()
    counts = (c.raw_count, c.clean_count, c.hourly_count, c.daily_count, c.total_count, c.total_count - (after - before), after - before, after)
    names = ("raw", "clean", "hourly", "daily", "total", "replaced", "added", "stored")
    row = spark.createDataFrame([counts], ", ".join(f"{n}_count long" for n in names))
    return row.withColumn("processed_at", as_timestamp(as_of))


def weather_rollup_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_range_counts(spark, WEATHER, data_dir, "2024-02-01", "2024-04-01", "2024-04-01")


# ---------------------------------------------------------------- dispatcher

JOB_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType(), False),
        T.StructField("raw_count", T.LongType(), True),
        T.StructField("clean_count", T.LongType(), True),
        T.StructField("hourly_count", T.LongType(), True),
        T.StructField("daily_count", T.LongType(), True),
        T.StructField("written_count", T.LongType(), True),
    ]
)

JOBS = {
    "process": (("process", WEATHER),),
    "aggregate": (("aggregate", WEATHER),),
    "air-process": (("air-process", AIR),),
    "air-aggregate": (("air-aggregate", AIR),),
    "air-all": (("air-process", AIR), ("air-aggregate", AIR)),
    "all": (("process", WEATHER), ("aggregate", WEATHER), ("air-process", AIR), ("air-aggregate", AIR)),
}


def process_counts(spark: SparkSession, spec: DatasetSpec, data_dir: str, start, end) -> tuple[int, int]:
    """Raw rows in range and cleaned rows, from one pass."""
    seen = Observation(f"process_{spec.name}")
    readings = raw(spark, spec, data_dir, start, end).observe(seen, F.count(F.lit(1)).alias("raw_count"))
    cleaned = clean(readings, spec).agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    raw_count = seen.get["raw_count"] if cleaned else raw(spark, spec, data_dir, start, end).count()
    return int(raw_count), int(cleaned)


def run_jobs(
    spark: SparkSession,
    data_dir: str,
    job: str = "all",
    start=JOB_START,
    end=JOB_END,
    targets: dict | None = None,
    as_of=None,
) -> DataFrame:
    """Run the named jobs over one date range on one session; one count row per job run.

    ``targets`` maps a dataset name to its rollup store; by default each
    aggregate job upserts into a fresh store seeded from the stored rollups.
    When a dataset's process and aggregate jobs both run, they share one
    pass: the process job's counts (raw rows in range, cleaned rows) are the
    same numbers the aggregate run observes while it cleans, so the readings
    are scanned and cleaned once, not twice.
    """
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; expected one of {sorted(JOBS)}")
    use_utc(spark)
    aggregated = {}
    for name, spec in JOBS[job]:
        if name.endswith("aggregate"):
            target = (targets or {}).get(spec.name)
            if target is None:
                target = new_work_path(spark, f"rollup-store-{spec.name}")
                seed_rollup_store(spark, spec, data_dir, target)
            aggregated[spec.name] = run_rollup_job(spark, spec, data_dir, target, start, end, as_of)
    rows = []
    for name, spec in JOBS[job]:
        c = aggregated.get(spec.name)
        if name.endswith("process"):
            raw_n, clean_n = (c.raw_count, c.clean_count) if c else process_counts(spark, spec, data_dir, start, end)
            rows.append((name, raw_n, clean_n, None, None, 0))
        else:
            rows.append((name, c.raw_count, c.clean_count, c.hourly_count, c.daily_count, c.total_count))
    return spark.createDataFrame(rows, JOB_COUNTS_SCHEMA)


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_jobs(spark, data_dir, "all")


# ---------------------------------------------------------------- backfill


def backfill_rows(spark: SparkSession, spec: DatasetSpec, data_dir: str, period: str, as_of=BACKFILL_AS_OF, days: int = 7) -> DataFrame:
    """Rounded rollups of the last ``days`` days of uncleaned readings, for keys not stored yet.

    Readings follow the key rules only (no validation or fill).  Doubles are
    rounded as the stored tables round; the text summary is the most
    frequent value.  Stored rows win: only absent keys are returned.
    """
    readings = trailing_days(raw(spark, spec, data_dir), TIME, as_of, days)
    keyed = keyed_readings(readings).select(*spec.columns)
    fresh = rounded_rollup(rollup(keyed, spec, period, as_of, dominant="mode"), spec)
    floor = (hour_of if period == "hourly" else day_of)(as_timestamp(as_of) - F.make_dt_interval(F.lit(days)))
    stored = stored_rollups(spark, spec, data_dir).where(
        (F.col("period_type") == F.lit(period)) & (F.col("bucket") >= floor)
    )
    return fresh.join(stored.select(*ROLLUP_KEYS), list(ROLLUP_KEYS), "left_anti")


def backfill(spark: SparkSession, spec: DatasetSpec, data_dir: str, period: str, as_of=BACKFILL_AS_OF, target: str | None = None) -> DataFrame:
    """Add the backfill rows to the rollup store ``target``; returns the rows that were added.

    Stored rows never change, and a second run adds nothing.  Without a target,
    a new store is laid out from the stored rollups first.
    """
    if target is None:
        target = new_work_path(spark, f"backfill-{spec.name}-{period}")
        seed_rollup_store(spark, spec, data_dir, target)
    return write_rollups(spark, backfill_rows(spark, spec, data_dir, period, as_of), spec, target, mode="ignore")


def backfill_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill(spark, WEATHER, data_dir, "hourly")


def backfill_weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill(spark, WEATHER, data_dir, "daily")


def backfill_air_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill(spark, AIR, data_dir, "hourly")


def backfill_air_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill(spark, AIR, data_dir, "daily")


# ---------------------------------------------------------------- census


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw table and hourly/daily rows per stored rollup table.

    Each count is a global aggregate, so an empty table still gives 0.
    """
    use_utc(spark)
    parts = []
    for spec in (WEATHER, AIR):
        rows = read_table(spark, table_path(data_dir, spec.raw_table), spec.schema)
        parts.append(rows.agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit(spec.raw_table).alias("table_name"), "record_count"))
    for spec in (WEATHER, AIR):
        stored = stored_rollups(spark, spec, data_dir)
        counts = stored.agg(
            F.count(F.when(F.col("period_type") == "hourly", 1)).alias("hourly"),
            F.count(F.when(F.col("period_type") == "daily", 1)).alias("daily"),
        )
        parts.append(counts.select(F.lit(f"{spec.rollup_table}_hourly").alias("table_name"), F.col("hourly").alias("record_count")))
        parts.append(counts.select(F.lit(f"{spec.rollup_table}_daily").alias("table_name"), F.col("daily").alias("record_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("record_count").cast(T.LongType()))


# ---------------------------------------------------------------- the same results in SQL

# The verification census in plain SQL (DuckDB dialect), used by the tests.
TABLE_CENSUS_SQL = """
SELECT 'weather_data' AS table_name, count(*)::BIGINT AS record_count FROM weather_data
UNION ALL SELECT 'air_quality_data', count(*) FROM air_quality_data
UNION ALL SELECT 'aggregated_weather_hourly', count(*) FILTER (WHERE period_type = 'hourly') FROM aggregated_weather
UNION ALL SELECT 'aggregated_weather_daily', count(*) FILTER (WHERE period_type = 'daily') FROM aggregated_weather
UNION ALL SELECT 'aggregated_air_quality_hourly', count(*) FILTER (WHERE period_type = 'hourly') FROM aggregated_air_quality
UNION ALL SELECT 'aggregated_air_quality_daily', count(*) FILTER (WHERE period_type = 'daily') FROM aggregated_air_quality
"""
