"""Audits, dashboards and daily trends against plain Python over the odd tables."""

from __future__ import annotations

import math

from aerolog.plans import audits, dashboards, readings, rollup_jobs
from aerolog.specs import AIR, WEATHER
from tests.brute import buckets, clean, first_per_key, has_key, metrics, odd_dir, rows_of
from tests.frames import assert_same_rows
from tests.tables import t


def mean(values):
    values = [v for v in values if v is not None]
    return math.fsum(values) / len(values) if values else None


def extreme(pick, values):
    values = [v for v in values if v is not None and not math.isnan(v)]
    return pick(values) if values else None


def test_cleaned_readings(spark):
    for spec, job in ((WEATHER, readings.clean_weather_readings), (AIR, readings.clean_air_readings)):
        expected = [tuple(r[c] for c in spec.columns) for r in clean(rows_of(spec.raw_table), spec)]
        assert_same_rows(job(spark, odd_dir()).collect(), expected)


def test_hourly_rollup_counts_filled_values(spark):
    hours = buckets(clean(rows_of("weather_data"), WEATHER), "hourly")
    expected = [(*key, *metrics(rows, WEATHER), len(rows), sum(r["filled"] for r in rows)) for key, rows in hours.items()]
    assert_same_rows(rollup_jobs.hub_skew_rollup(spark, odd_dir()).collect(), expected)


def test_daily_temperature_trend(spark):
    days = buckets(clean(rows_of("weather_data"), WEATHER), "daily")
    expected = [
        (*key, mean(values), extreme(min, values), extreme(max, values))
        for key, values in ((k, [r["temperature"] for r in rows]) for k, rows in days.items())
        if key[0] >= t("2024-03-25 00:00")
    ]
    assert_same_rows(rollup_jobs.daily_temperature_trend(spark, odd_dir()).collect(), expected)


def test_rollup_audit(spark):
    cleaned = clean(rows_of("weather_data"), WEATHER)
    current = {(*k, p): (len(rows), mean(r["temperature"] for r in rows)) for p in ("hourly", "daily") for k, rows in buckets(cleaned, p).items()}
    stored = {(r["bucket"], r["location_id"], r["period_type"]): (r["sample_count"], r["avg_temperature"]) for r in rows_of("aggregated_weather")}
    expected = []
    for key in current.keys() | stored.keys():
        (now, now_avg), (then, then_avg) = current.get(key, (None, None)), stored.get(key, (None, None))
        status = "missing" if key not in stored else "orphan" if key not in current else "same" if now == then else "stale"
        expected.append((*key, status, then, now, then_avg, now_avg))
    assert_same_rows(audits.weather_rollup_audit(spark, odd_dir()).collect(), expected)


def test_reading_quality_report(spark):
    expected = []
    for spec in (WEATHER, AIR):
        rows = first_per_key(rows_of(spec.raw_table))
        for station in {r["location_id"] for r in rows}:
            own = [r for r in rows if r["location_id"] == station]
            for c, (low, high) in spec.ranges.items():
                known = [r[c] for r in own if r[c] is not None and not math.isnan(r[c])]
                valid = [float(v) for v in known if low <= v <= high]
                counts = len(own), len(own) - len(known), len(known) - len(valid)
                expected.append((spec.raw_table, station, c, *counts, min(valid, default=None), max(valid, default=None)))
    assert_same_rows(audits.reading_quality_report(spark, odd_dir()).collect(), expected)


def newest(rows: list[dict]) -> dict:
    found: dict = {}
    for r in rows:
        if has_key(r) and (r["location_id"] not in found or r["timestamp"] > found[r["location_id"]]["timestamp"]):
            found[r["location_id"]] = r
    return found


def test_station_dashboard(spark):
    weather, air = newest(rows_of("weather_data")), newest(rows_of("air_quality_data"))
    week = {
        table: [r for r in rows_of(table) if r["period_type"] == "daily" and r["bucket"] >= t("2024-03-18 06:00")]
        for table in ("aggregated_weather", "aggregated_air_quality")
    }
    labels = ((50, "Good"), (100, "Moderate"), (150, "Unhealthy for Sensitive Groups"), (200, "Unhealthy"), (300, "Very Unhealthy"))
    expected = []
    for station, w in weather.items():
        a = air.get(station)
        label = a and next((name for limit, name in labels if (a["aqi"] or 0) <= limit), "Hazardous")
        own = a or dict.fromkeys(AIR.columns)
        days, air_days = ([r for r in week[x] if r["location_id"] == station] for x in ("aggregated_weather", "aggregated_air_quality"))
        expected.append((
            station, w["timestamp"], w["temperature"], w["humidity"], w["pressure"], w["wind_speed"], own["timestamp"], own["aqi"], label,
            *(own[c] for c in ("pm25", "pm10", "o3", "no2", "so2", "co")),
            extreme(min, [r["min_temperature"] for r in days]), extreme(max, [r["max_temperature"] for r in days]), extreme(max, [r["max_aqi"] for r in air_days]),
        ))
    assert_same_rows(dashboards.station_dashboard(spark, odd_dir()).collect(), expected)
