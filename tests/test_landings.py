"""Loads, rollups and streams of landed readings against plain Python over the odd tables."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from aerolog.plans import landings, readings, rollup_jobs
from aerolog.specs import AIR, WEATHER
from tests.brute import buckets, checked, clean, first_per_key, has_key, metrics, odd_dir, rows_of
from tests.frames import assert_same_rows
from tests.tables import t


def by_landing(table: str) -> list[dict]:
    return sorted(rows_of(table), key=lambda r: r["landed_at"])


def stored_after(table: str, new: dict) -> list[tuple]:
    """The stored rollups with ``new`` rows put over those of the same (bucket, station, period)."""
    stored = {(r["bucket"], r["location_id"], r["period_type"]): tuple(r.values())[3:] for r in rows_of(table)}
    return [(*key, *rest) for key, rest in (stored | new).items()]


def test_air_rollups_with_fixed_run_time(spark):
    in_range = [r for r in rows_of("air_quality_data") if r["timestamp"] and t("2024-02-01 00:00") <= r["timestamp"] < t("2024-04-01 00:00")]
    cleaned = clean(in_range, AIR)
    new = {
        (*key, period): (*metrics(rows, AIR), len(rows), t("2024-04-01 00:00"))
        for period in ("hourly", "daily")
        for key, rows in buckets(cleaned, period).items()
    }
    assert_same_rows(rollup_jobs.air_rollup_job_fixed_as_of(spark, odd_dir()).collect(), stored_after("aggregated_air_quality", new))


def test_landed_weather_updates_the_buckets_it_touches(spark, scratch):
    late = [r | {"landed": True} for r in by_landing("weather_landings")]
    cleaned = clean([r | {"landed": False} for r in rows_of("weather_data")] + late, WEATHER)
    new = {
        (*key, period): (*metrics(rows, WEATHER), len(rows), t("2024-04-09 00:00"))
        for period in ("hourly", "daily")
        for key, rows in buckets(cleaned, period).items()
        if any(r["landed"] for r in rows)
    }
    expected = stored_after("aggregated_weather", new)
    target = os.path.join(scratch, "rollups")
    rollup_jobs.seed_rollup_store(spark, WEATHER, odd_dir(), target)
    for _ in range(2):  # a second run gives the same table
        assert_same_rows(landings.rollup_landed_weather(spark, odd_dir(), target=target).collect(), expected)


def test_landed_concentrations_are_scored_and_added_once(spark, scratch):
    store, _ = readings.load_store(spark, AIR, odd_dir(), os.path.join(scratch, "air"))
    before = readings.read_store(spark, AIR, store).collect()
    held = {(r["timestamp"], r["location_id"]) for r in first_per_key(rows_of("air_quality_data"))}
    feed = first_per_key(by_landing("air_quality_landings"))
    ranges = {c: r for c, r in AIR.ranges.items() if c != "aqi"}
    expected = [checked(r, ranges) for r in feed if (r["timestamp"], r["location_id"]) not in held]
    got = landings.load_scored_air_landings(spark, odd_dir(), store).collect()
    values = ("timestamp", "location_id", "pm25", "pm10", "o3", "no2", "so2", "co")
    assert_same_rows([tuple(r[c] for c in values) for r in got], [tuple(r[c] for c in values) for r in expected])
    assert {r["source"] for r in got} == {"openaq"}
    for r in got:
        assert (r["aqi"] is None) == (r["pm25"] is None and r["o3"] is None) == (r["dominant_pollutant"] is None)
        if r["o3"] is None and r["pm25"] is not None and r["pm25"] <= 12:
            assert (r["aqi"], r["aqi_category"], r["dominant_pollutant"]) == (round(r["pm25"] * 50 / 12), "Good", "pm25")
    assert_same_rows(readings.read_store(spark, AIR, store).collect(), before + got)
    rejected = spark.read.parquet(f"{store}-quarantine").count()
    assert rejected == len(rows_of("air_quality_data")) - len(before) + len(rows_of("air_quality_landings")) - len(feed)
    assert landings.load_scored_air_landings(spark, odd_dir(), store).count() == 0
    assert spark.read.parquet(f"{store}-quarantine").count() == rejected


def newest_after_each_landing(rows: list[dict]) -> list[tuple]:
    out, newest = [], {}
    for landing in sorted({r["landed_at"] for r in rows}):
        for r in rows:
            if r["landed_at"] == landing and has_key(r) and (r["location_id"] not in newest or r["timestamp"] > newest[r["location_id"]]["timestamp"]):
                newest[r["location_id"]] = r
        out += [(landing, *(r[c] for c in WEATHER.columns)) for r in newest.values()]
    return out
