"""Studies over both readings tables, and the alert stream, against plain Python over the odd tables."""

from __future__ import annotations

import datetime as dt
import os
from bisect import bisect_right
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from aerolog.functions.aqi import BREAKPOINTS, CATEGORIES, INDEX_BANDS, advisory, two_pollutant_score
from aerolog.plans import studies
from aerolog.specs import AIR, POLLUTANTS, WEATHER
from tests.brute import bucket_of, buckets, clean, has_key, odd_dir, rows_of
from tests.frames import assert_same_rows
from tests.tables import t

HOUR = dt.timedelta(hours=1)
AS_OF = t("2024-04-01 00:00")


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def hourly(spec, column) -> dict:
    return {key: mean(r[column] for r in rows) for key, rows in buckets(clean(rows_of(spec.raw_table), spec), "hourly").items()}


def test_pollution_episodes(spark):
    index = {k: v for k, v in hourly(AIR, "aqi").items() if v is not None and v > 100}
    weather = [hourly(WEATHER, c) for c in ("temperature", "wind_speed")]
    expected = []
    for hour, station in index:
        if (hour - HOUR, station) in index:
            continue
        run = [hour]
        while (run[-1] + HOUR, station) in index:
            run.append(run[-1] + HOUR)
        peak = max(index[h, station] for h in run)
        first = next(h for h in run if index[h, station] == peak)
        expected.append((station, hour, run[-1], len(run), peak, first, *(mean(w.get((h, station)) for h in run) for w in weather)))
    assert expected
    assert_same_rows(studies.pollution_episodes(spark, odd_dir()).collect(), expected)


def band_index(pollutant: str, value: float | None) -> int:
    for (low, high), (first, last) in zip(BREAKPOINTS[pollutant], INDEX_BANDS):
        if value is not None and low <= value <= high:
            return round((last - first) / (high - low) * (value - low) + first)
    return -1


def test_index_by_averaging_period(spark):
    hours = {p: hourly(AIR, p) for p in POLLUTANTS}
    expected = []
    for hour, station in hours["pm25"]:
        means = {
            p: mean(hours[p].get((hour - i * HOUR, station)) for i in range(period))
            for p, period in (("pm25", 24), ("pm10", 24), ("o3", 8), ("no2", 1), ("so2", 1), ("co", 8))
        }
        cut = {p: None if v is None else int(round(v, 6) * 10) / 10 if p in ("pm25", "co") else int(round(v, 6)) for p, v in means.items()}
        scores = {p: band_index(p, v) for p, v in cut.items()}
        best = max(scores.values())
        label = next((name for high, name in CATEGORIES if best <= high), "Hazardous")
        result = (best, label, next(p for p in POLLUTANTS if scores[p] == best)) if best >= 0 else (0, "Good", "none")
        expected.append((hour, station, *means.values(), *result))
    assert_same_rows(studies.air_index_by_averaging_period(spark, odd_dir()).collect(), expected)


def test_air_readings_with_weather(spark):
    weather = defaultdict(list)
    for r in clean(rows_of("weather_data"), WEATHER):
        weather[r["location_id"]].append(r)
    times = {station: [r["timestamp"] for r in rows] for station, rows in weather.items()}
    columns = ("timestamp", "temperature", "humidity", "pressure", "wind_speed")
    expected = []
    for r in clean(rows_of("air_quality_data"), AIR):
        before = bisect_right(times.get(r["location_id"], []), r["timestamp"])
        found = weather[r["location_id"]][before - 1] if before else dict.fromkeys(columns)
        expected.append((r["timestamp"], r["location_id"], r["aqi"], *(r[p] for p in POLLUTANTS), *(found[c] for c in columns)))
    assert_same_rows(studies.air_readings_with_weather(spark, odd_dir()).collect(), expected)


def test_station_outages(spark):
    expected = []
    for table in ("weather_data", "air_quality_data"):
        stations = defaultdict(set)
        for r in filter(has_key, rows_of(table)):
            if r["timestamp"] < AS_OF:
                stations[r["location_id"]].add(r["timestamp"])
        for station, times in stations.items():
            times = sorted(times)
            for last, after in zip(times, [*times[1:], None]):
                start = bucket_of(last, "hourly") + HOUR
                missing = (bucket_of(after or AS_OF, "hourly") - start) // HOUR
                if missing > 0:
                    expected.append((table, station, start, missing, last, after))
    assert_same_rows(studies.station_outages(spark, odd_dir()).collect(), expected)


def test_station_id_repairs(spark):
    counts = defaultdict(lambda: [0, 0])
    for place, table in enumerate(("weather_data", "air_quality_data")):
        for r in rows_of(table):
            if r["location_id"] is not None:
                counts[r["location_id"]][place] += 1

    def meaning(station: str) -> str:
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in station.strip(" "))

    forms = defaultdict(list)
    for station in counts:
        forms[meaning(station)].append(station)
    best = {m: min(ids, key=lambda i: (-sum(counts[i]), i.encode())) for m, ids in forms.items()}
    assert_same_rows(studies.station_id_repairs(spark, odd_dir()).collect(), [(s, best[meaning(s)], *n) for s, n in counts.items()])


def test_weekly_report_reads_two_weeks_only(spark):
    week = dt.timedelta(days=7)
    found: dict = defaultdict(dict)
    for spec, column in ((WEATHER, "temperature"), (AIR, "aqi")):
        rows = [r for r in rows_of(spec.raw_table) if r["timestamp"] is not None and AS_OF - 2 * week <= r["timestamp"] < AS_OF]
        for r in clean(rows, spec):
            found[r["location_id"]].setdefault((spec.name, r["timestamp"] >= AS_OF - week), []).append(r[column])
    expected = []
    for station, weeks in found.items():
        row = [station]
        for now in (True, False):
            for name in ("weather", "air"):
                values = weeks.get((name, now), [])
                known = [v for v in values if v is not None]
                row += [len(values), mean(known), *([min(known, default=None)] if name == "weather" else []), max(known, default=None)]
        expected.append(tuple(row))
    report = studies.weekly_station_report(spark, odd_dir())
    assert_same_rows(report.collect(), expected)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def brute_alerts(spark, rows: list[dict]) -> list[tuple]:
    """One reading at a time, in order of landing; the levels come from the library's scoring functions."""
    valid = [r for r in sorted(rows, key=lambda r: r["landed_at"]) if has_key(r)]
    ranges = {p: AIR.ranges[p] for p in ("pm25", "o3")}
    inputs = [(i, *(r[p] if r[p] is not None and low <= r[p] <= high else None for p, (low, high) in ranges.items())) for i, r in enumerate(valid)]
    scored = advisory(two_pollutant_score(spark.createDataFrame(inputs, "i int, pm25 double, o3 double")))
    levels = {r["i"]: (r["aqi"], r["advisory_label"]) for r in scored.collect()}
    last, alerts = {}, []
    for i, r in enumerate(valid):
        (aqi, level), (newest, before) = levels[i], last.get(r["location_id"], (None, None))
        if aqi is None or (newest is not None and r["timestamp"] <= newest):
            continue
        if level != before:
            alerts.append((r["landed_at"], r["timestamp"], r["location_id"], aqi, level, before))
        last[r["location_id"]] = r["timestamp"], level
    return alerts
