"""Rollups: one-pass hourly/daily equals direct aggregation, rounding, backfill, upserts."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from aerolog.operators.cleaning import clean
from aerolog.operators.rollups import rollup, rollup_both, round_stored
from aerolog.plans import rollup_jobs
from aerolog.plans.common import raw
from aerolog.sources.writers import append, with_day
from aerolog.specs import AIR, WEATHER
from tests.frames import assert_same_rows
from tests.tables import air_rows, t, weather_rows

AS_OF = "2024-04-01T00:00:00"


def _odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_one_pass_rollups_equal_direct_aggregation(spark):
    for spec in (WEATHER, AIR):
        cleaned = clean(raw(spark, spec, _odd()), spec, keep_chunk=True).drop("_hour")
        hourly, daily = rollup_both(cleaned, spec, AS_OF)
        assert_same_rows(hourly.collect(), rollup(cleaned, spec, "hourly", AS_OF).collect())
        assert_same_rows(daily.collect(), rollup(cleaned, spec, "daily", AS_OF).collect())
        n = cleaned.count()
        assert hourly.agg(F.sum("sample_count")).first()[0] == n
        assert daily.agg(F.sum("sample_count")).first()[0] == n


def test_air_bucket_takes_earliest_dominant_pollutant_even_null(spark, scratch):
    folder = os.path.join(scratch, "air")
    air_rows(folder, [
        (t("2024-03-01 00:30"), "st", 40, "Good", "o3", 5.0, 10.0, 30.0, 5.0, 1.0, 0.2, "src"),
        (t("2024-03-01 00:10"), "st", 60, "Moderate", None, 15.0, 10.0, 30.0, 5.0, 1.0, 0.2, "src"),
        (t("2024-03-01 00:50"), "st", 20, "Good", "pm25", 2.0, 10.0, 30.0, 5.0, 1.0, 0.2, "src"),
    ])
    row = rollup_jobs.air_hourly_rollup(spark, folder, AS_OF).first()
    assert row["dominant_pollutant"] is None
    assert (row["min_aqi"], row["max_aqi"], row["sample_count"]) == (20, 60, 3)
    assert row["avg_aqi"] == 40.0


def test_round_stored_matches_decimal_rounding(spark):
    values = [1.005, 2.675, -1.005, 12.344999999999999, 0.125, 1e300, math.nan, None, 7.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_stored("x")).collect()]
    assert got[:5] == [1.01, 2.68, -1.01, 12.35, 0.13]
    assert got[5] == 1e300
    assert math.isnan(got[6]) and got[7] is None and got[8] == 7.0


def test_backfill_adds_only_absent_buckets(spark, scratch):
    folder = os.path.join(scratch, "bf")
    weather_rows(folder, [
        (t("2024-03-27 10:00"), "st", 10.0, 50.0, 1000.0, 1.0),
        (t("2024-03-27 10:20"), "st", 11.0, 50.0, 1000.0, 1.0),
        (t("2024-03-27 10:20"), "st", 99.0, 50.0, 1000.0, 1.0),
        (t("2024-03-27 10:40"), "st", 10.0, 50.0, -999.0, 1.0),
        (t("2024-03-27 11:00"), "st", 20.0, 50.0, 1000.0, 1.0),
        (t("2024-03-10 11:00"), "st", 20.0, 50.0, 1000.0, 1.0),
    ])
    stored = spark.createDataFrame(
        [(t("2024-03-27 11:00"), "st", "hourly")], "bucket timestamp, location_id string, period_type string"
    ).select(*[F.col(c) if c in ("bucket", "location_id", "period_type") else F.lit(None).cast(f.dataType).alias(c)
               for c, f in zip(WEATHER.rollup_columns, WEATHER.rollup_schema.fields)])
    stored = stored.withColumn("processed_at", F.current_timestamp())
    stored.write.parquet(os.path.join(folder, "aggregated_weather.parquet"))
    out = rollup_jobs.backfill(spark, WEATHER, folder, "hourly", "2024-03-28T00:00:00").collect()
    assert len(out) == 1
    row = out[0]
    assert row["bucket"].isoformat() == "2024-03-27T10:00:00"
    # Uncleaned: the first copy of a repeated key, and -999 kept, rounded to 2 places.
    assert row["avg_temperature"] == 10.33
    assert row["avg_pressure"] == round((1000 + 1000 - 999) / 3, 2)
    assert row["sample_count"] == 3


def test_rollup_job_rerun_changes_nothing_but_processed_at(spark, scratch):
    odd = _odd()
    target = os.path.join(scratch, "store")
    rollup_jobs.seed_rollup_store(spark, WEATHER, odd, target)
    first = rollup_jobs.run_rollup_job(spark, WEATHER, odd, target, "2024-03-01", "2024-03-03", AS_OF)
    once = rollup_jobs.read_rollup_store(spark, WEATHER, target).drop("processed_at").collect()
    second = rollup_jobs.run_rollup_job(spark, WEATHER, odd, target, "2024-03-01", "2024-03-03", "2024-04-02T00:00:00")
    twice = rollup_jobs.read_rollup_store(spark, WEATHER, target).drop("processed_at").collect()
    assert first == second
    assert_same_rows(twice, once)
    stored = spark.read.parquet(os.path.join(odd, "aggregated_weather.parquet"))
    # Keys outside the run's days keep their stored rows.
    assert len(twice) >= stored.select("bucket", "location_id", "period_type").distinct().count()


def test_run_counts_add_up(spark):
    row = rollup_jobs.weather_run_counts(spark, _odd()).first()
    cleaned = rollup_jobs.clean(raw(spark, WEATHER, _odd()), WEATHER).count()
    assert row["raw_count"] == spark.read.parquet(os.path.join(_odd(), "weather_data.parquet")).count()
    assert row["clean_count"] == cleaned
    assert row["total_count"] == row["hourly_count"] + row["daily_count"]


def test_upsert_store_layout(spark, scratch):
    target = os.path.join(scratch, "plain")
    df = spark.createDataFrame([(t("2024-03-01 00:00"), "st")], "bucket timestamp, location_id string")
    append(with_day(df, "bucket"), ["bucket", "location_id", "day"], target, ["day"])
    assert os.path.isdir(os.path.join(target, "day=2024-03-01"))


def test_write_rollups_modes(spark, scratch):
    import pytest

    def rows(value, buckets):
        base = spark.createDataFrame([(t(b), "st", "hourly") for b in buckets], "bucket timestamp, location_id string, period_type string")
        cols = []
        for f in WEATHER.rollup_schema.fields:
            if f.name in ("bucket", "location_id", "period_type"):
                cols.append(F.col(f.name))
            elif f.name == "processed_at":
                cols.append(F.lit(t("2024-04-01 00:00")).alias(f.name))
            else:
                cols.append(F.lit(value).cast(f.dataType).alias(f.name))
        return base.select(*cols)

    def stored(target):
        return sorted((r["bucket"].isoformat(), r["avg_temperature"]) for r in rollup_jobs.read_rollup_store(spark, WEATHER, target).collect())

    target = os.path.join(scratch, "r")
    rollup_jobs.write_rollups(spark, rows(1, ["2024-03-01 00:00", "2024-03-02 00:00"]), WEATHER, target, "append")
    rollup_jobs.write_rollups(spark, rows(2, ["2024-03-02 00:00", "2024-03-03 00:00"]), WEATHER, target, "ignore")
    assert stored(target) == [("2024-03-01T00:00:00", 1.0), ("2024-03-02T00:00:00", 1.0), ("2024-03-03T00:00:00", 2.0)]
    rollup_jobs.write_rollups(spark, rows(3, ["2024-03-01 00:00"]), WEATHER, target, "replace")
    assert stored(target) == [("2024-03-01T00:00:00", 3.0), ("2024-03-02T00:00:00", 1.0), ("2024-03-03T00:00:00", 2.0)]
    with pytest.raises(ValueError):
        rollup_jobs.write_rollups(spark, rows(3, []), WEATHER, target, "merge")


def test_run_jobs_counts_match_separate_runs(spark):
    odd = _odd()
    both = {r["job"]: r for r in rollup_jobs.run_jobs(spark, odd, "air-all", "2024-03-01", "2024-03-04", as_of=AS_OF).collect()}
    alone = rollup_jobs.run_jobs(spark, odd, "air-process", "2024-03-01", "2024-03-04", as_of=AS_OF).first()
    assert list(both) == ["air-process", "air-aggregate"]
    assert (both["air-process"]["raw_count"], both["air-process"]["clean_count"]) == (alone["raw_count"], alone["clean_count"])
    assert both["air-process"]["hourly_count"] is None and both["air-process"]["written_count"] == 0
    agg = both["air-aggregate"]
    assert agg["written_count"] == agg["hourly_count"] + agg["daily_count"]
    raw_in_range = raw(spark, AIR, odd, "2024-03-01", "2024-03-04").count()
    assert alone["raw_count"] == raw_in_range


def test_rollup_runs_over_nothing_count_zero_and_write_nothing(spark, scratch, sf0001):
    from aerolog.plans import rollup_jobs
    from aerolog.specs import AIR, WEATHER

    for spec in (WEATHER, AIR):
        table = spark.read.parquet(f"{sf0001}/{spec.raw_table}.parquet")
        table.limit(0).coalesce(1).write.parquet(f"{scratch}/{spec.raw_table}.parquet")
        assert tuple(rollup_jobs.run_counts(spark, spec, scratch).first()) == (0, 0, 0, 0, 0)
        counts = rollup_jobs.run_rollup_job(spark, spec, sf0001, f"{scratch}/none-{spec.name}", "2031-01-01", "2031-01-02")
        assert (counts.raw_count, counts.total_count) == (0, 0)


def test_backfill_adds_once_and_leaves_stored_rows(spark, scratch, sf0001):
    from aerolog.plans import rollup_jobs
    from aerolog.specs import AIR

    target = f"{scratch}/store"
    rollup_jobs.seed_rollup_store(spark, AIR, sf0001, target)
    before = {tuple(r) for r in rollup_jobs.read_rollup_store(spark, AIR, target).collect()}
    added = {tuple(r) for r in rollup_jobs.backfill(spark, AIR, sf0001, "daily", target=target).collect()}
    after = [tuple(r) for r in rollup_jobs.read_rollup_store(spark, AIR, target).collect()]
    assert added and set(after) == before | added and len(after) == len(before) + len(added)
    assert rollup_jobs.backfill(spark, AIR, sf0001, "daily", target=target).count() == 0


def test_range_counts_match_the_tables(spark, sf0001):
    from aerolog.plans import rollup_jobs

    row = rollup_jobs.weather_rollup_range_counts(spark, sf0001).first()
    readings = spark.read.parquet(f"{sf0001}/weather_data.parquet").filter("timestamp >= '2024-02-01' and timestamp < '2024-04-01'")
    valid = readings.filter("location_id is not null and length(location_id) <= 50")
    buckets = [
        (r.location_id, period, r[period])
        for period in ("hour", "day")
        for r in valid.selectExpr("location_id", f"date_trunc('{period}', timestamp) as {period}").distinct().collect()
    ]
    stored = spark.read.parquet(f"{sf0001}/aggregated_weather.parquet").collect()
    periods = {"hourly": "hour", "daily": "day"}
    replaced = {(r.location_id, periods[r.period_type], r.bucket) for r in stored} & set(buckets)
    assert (row.raw_count, row.clean_count) == (readings.count(), valid.select("timestamp", "location_id").distinct().count())
    assert row.total_count == len(buckets) and row.replaced_count == len(replaced)
    assert row.added_count == len(buckets) - len(replaced) and row.stored_count == len(stored) + row.added_count


def test_stored_rounding_rounds_once(spark):
    from aerolog.operators.rollups import round_stored

    cases = {0.00499999999999999: 0.0, 0.005: 0.01, 12.344999999999999: 12.35, -0.005: -0.01, 1.5e25: 1.5e25, 123456789012345678.0: 123456789012346000.0}
    rows = spark.createDataFrame([(v,) for v in cases], "v double").select("v", round_stored("v").alias("r")).collect()
    assert {r.v: r.r for r in rows} == cases
