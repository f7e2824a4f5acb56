"""The readings store: contract checks, insert-if-absent loads, compaction, retention."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from aerolog.plans.common import raw
from aerolog.sources.store import compact, conform, load_readings, read_store, retain
from aerolog.specs import AIR, WEATHER
from tests.frames import assert_same_rows
from tests.tables import air_rows, t, weather_rows

# Made-up readings breaking each contract rule once, plus a repeated key.
ROWS = [
    (t("2024-03-01 00:00"), "st", 1.0, 1.0, 1.0, 1.0),
    (t("2024-03-01 00:00"), "st", 2.0, 2.0, 2.0, 2.0),
    (None, "st", 1.0, 1.0, 1.0, 1.0),
    (t("2024-03-01 00:00"), None, 1.0, 1.0, 1.0, 1.0),
    (None, None, 1.0, 1.0, 1.0, 1.0),
    (t("2024-03-01 00:00"), "y" * 51, 1.0, 1.0, 1.0, 1.0),
    (t("2024-03-02 00:00"), "st", 3.0, 3.0, 3.0, 3.0),
    (t("2022-01-01 00:00"), "st", 4.0, 4.0, 4.0, 4.0),
]


def test_conform_splits_rows_with_reasons(spark, scratch):
    folder = os.path.join(scratch, "d")
    weather_rows(folder, ROWS)
    accepted, rejected = conform(raw(spark, WEATHER, folder), WEATHER)
    assert accepted.count() == 3
    reasons = sorted(tuple(r["reasons"]) for r in rejected.collect())
    assert reasons == sorted([
        ("repeated key",), ("missing timestamp",), ("missing station",),
        ("missing timestamp", "missing station"), ("location_id over 50 characters",),
    ])


def test_air_text_limits(spark, scratch):
    folder = os.path.join(scratch, "a")
    air_rows(folder, [(t("2024-03-01 00:00"), "st", 10, "Good", "pm25", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, "s" * 31)])
    _, rejected = conform(raw(spark, AIR, folder), AIR)
    assert [tuple(r["reasons"]) for r in rejected.collect()] == [("source over 30 characters",)]


def test_reload_adds_nothing_and_compaction_keeps_rows(spark, scratch):
    folder = os.path.join(scratch, "d")
    weather_rows(folder, ROWS)
    store = os.path.join(scratch, "store")
    load_readings(spark, raw(spark, WEATHER, folder), WEATHER, store)
    once = read_store(spark, WEATHER, store).collect()
    load_readings(spark, raw(spark, WEATHER, folder), WEATHER, store)
    assert_same_rows(read_store(spark, WEATHER, store).collect(), once)
    assert sorted(d for d in os.listdir(store) if d.startswith("day=")) == ["day=2022-01-01", "day=2024-03-01", "day=2024-03-02"]
    compact(spark, WEATHER, store, "2024-03-05T00:00:00")
    assert_same_rows(read_store(spark, WEATHER, store).collect(), once)


def test_time_ranges_open_only_their_days(spark, scratch):
    folder, store = os.path.join(scratch, "d"), os.path.join(scratch, "store")
    weather_rows(folder, ROWS)
    load_readings(spark, raw(spark, WEATHER, folder), WEATHER, store)
    whole = read_store(spark, WEATHER, store).collect()
    assert len(whole) == 3
    bounds = [("2024-03-01T00:00:00", "2024-03-02T00:00:00", 1), ("2024-03-01T00:00:01", None, 1), (None, "2024-03-02T00:00:01", 3), ("2024-03-01", "2024-03-03", 2)]
    for start, end, expected in bounds:
        rows = read_store(spark, WEATHER, store, start, end)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        filters = plan.split("PartitionFilters: [")[1].split("]")[0]
        assert ("day" in filters and "2024-03-0" in filters), plan
        assert rows.count() == expected
    old = os.path.join(store, "day=2022-01-01")
    for name in os.listdir(old):
        if name.startswith("part-"):
            with open(os.path.join(old, name), "wb") as file:  # made unreadable: opening it would end the query
                file.write(b"unreadable")
    assert read_store(spark, WEATHER, store, "2024-03-01", "2024-03-03").count() == 2


def test_retain_drops_days_before_a_year_and_keeps_null_times(spark, scratch):
    folder = os.path.join(scratch, "d")
    weather_rows(folder, ROWS + [(t("2023-03-31 23:59"), "st", 1.0, 1.0, 1.0, 1.0), (t("2023-04-01 00:00"), "st", 1.0, 1.0, 1.0, 1.0)])
    kept = retain(raw(spark, WEATHER, folder, with_order=False), "2024-04-01T00:00:00")
    assert kept.count() == len(ROWS) - 1 + 1
    assert kept.where(F.col("timestamp").isNull()).count() == 2


def test_loading_in_batches_equals_one_load(spark, scratch):
    whole, first, second = (os.path.join(scratch, x) for x in ("whole", "first", "second"))
    weather_rows(whole, ROWS)
    weather_rows(first, ROWS[:3])
    weather_rows(second, ROWS[3:])
    one, two = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    load_readings(spark, raw(spark, WEATHER, whole), WEATHER, one)
    load_readings(spark, raw(spark, WEATHER, first), WEATHER, two)
    load_readings(spark, raw(spark, WEATHER, second), WEATHER, two)
    assert_same_rows(read_store(spark, WEATHER, two).collect(), read_store(spark, WEATHER, one).collect())


def test_upsert_reads_only_touched_partitions(spark, scratch):
    from aerolog.sources.writers import prune_to

    store = os.path.join(scratch, "s")
    df = spark.createDataFrame([(t("2024-03-01 00:00"), "a"), (t("2024-03-05 00:00"), "b")], "timestamp timestamp, location_id string")
    df.withColumn("day", F.to_date("timestamp")).write.partitionBy("day").parquet(store)
    import datetime as dt

    pruned = prune_to(spark.read.parquet(store), ["day"], [(dt.date(2024, 3, 5),)])
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2024-03-05" in plan
    assert [r["location_id"] for r in pruned.collect()] == ["b"]


def test_quarantine_on_odd_table_equals_brute_force(spark):
    import pyarrow.parquet as pq

    from aerolog.plans import readings

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = pq.read_table(os.path.join(odd, "weather_data.parquet")).to_pylist()
    seen, expected = set(), []
    for r in rows:
        reasons = []
        if r["timestamp"] is None:
            reasons.append("missing timestamp")
        if r["location_id"] is None:
            reasons.append("missing station")
        if r["location_id"] is not None and len(r["location_id"]) > 50:
            reasons.append("location_id over 50 characters")
        if not reasons:
            key = (r["timestamp"], r["location_id"])
            if key in seen:
                reasons.append("repeated key")
            seen.add(key)
        if reasons:
            expected.append(tuple(r[c] for c in WEATHER.columns) + (tuple(reasons),))
    got = readings.quarantine_weather_readings(spark, odd).collect()
    assert len(expected) > 0
    assert_same_rows(got, expected)


def test_load_keeps_its_rejects_once(spark, scratch, sf0001):
    from aerolog.plans.readings import load_store
    from aerolog.sources.store import quarantine_path, read_store
    from aerolog.specs import AIR

    total = spark.read.parquet(f"{sf0001}/{AIR.raw_table}.parquet").count()
    for _ in range(2):
        load_store(spark, AIR, sf0001, f"{scratch}/store")
        rejected = spark.read.parquet(quarantine_path(f"{scratch}/store"))
        assert read_store(spark, AIR, f"{scratch}/store").count() + rejected.count() == total
        assert rejected.filter("size(reasons) = 0").count() == 0


def _shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange" in line and "Reused" not in line for line in plan.splitlines())


def test_judging_shuffles_the_readings_once(spark, scratch):
    folder = os.path.join(scratch, "d")
    weather_rows(folder, ROWS)
    assert [_shuffles(df) for df in conform(raw(spark, WEATHER, folder), WEATHER)] == [1, 1]


def test_loading_and_compaction_write_no_second_copy(spark, scratch, monkeypatch):
    """A first load is staged once, ordered by day and station; compaction stages nothing."""
    from aerolog.sources import store as module

    staged, clustered = [], []
    stage, cluster = module.stage, module._clustered
    monkeypatch.setattr(module, "stage", lambda df, spark, name, *schema: staged.append(name) or stage(df, spark, name, *schema))
    monkeypatch.setattr(module, "_clustered", lambda df: clustered.append(1) or cluster(df))
    folder, store = os.path.join(scratch, "d"), os.path.join(scratch, "store")
    weather_rows(folder, ROWS)
    load_readings(spark, raw(spark, WEATHER, folder), WEATHER, store)
    assert (staged, clustered) == (["load-weather"], [])
    before = read_store(spark, WEATHER, store).collect()
    compact(spark, WEATHER, store, "2024-04-01")
    assert (staged, clustered) == (["load-weather"], [1])
    assert_same_rows(read_store(spark, WEATHER, store).collect(), before)
