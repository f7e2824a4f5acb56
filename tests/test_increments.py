"""Rollup changes after each landing against cleaning all readings anew in plain Python."""

from __future__ import annotations

import os

from aerolog.plans import increments
from aerolog.specs import WEATHER
from tests.brute import buckets, clean, metrics, odd_dir, rows_of
from tests.frames import assert_same_rows


def expected_changes() -> list[tuple]:
    landed = rows_of("weather_landings")
    readings, out = rows_of("weather_data"), []
    before = clean(readings, WEATHER)
    for landing in sorted({r["landed_at"] for r in landed}):
        readings = readings + [r for r in landed if r["landed_at"] == landing]
        after = clean(readings, WEATHER)
        known = {(r["timestamp"], r["location_id"]): [r[c] for c in WEATHER.fill_columns] for r in before}
        for period in ("hourly", "daily"):
            old = buckets(before, period)
            for key, rows in buckets(after, period).items():
                if any(known.get((r["timestamp"], r["location_id"])) != [r[c] for c in WEATHER.fill_columns] for r in rows):
                    out.append((landing, *key, period, "changed" if key in old else "added", *metrics(rows, WEATHER), len(rows)))
        before = after
    return out


def test_changes_after_every_landing(spark):
    expected = expected_changes()
    assert {r[4] for r in expected} == {"added", "changed"}
    assert_same_rows(increments.weather_rollup_changes(spark, odd_dir()).collect(), expected)


def test_a_stopped_run_goes_on_where_it_stopped(spark, scratch, monkeypatch):
    """The run ends after the third landing's changes are written, before its readings are."""
    folder, state = odd_dir(), os.path.join(scratch, "state")
    write, calls = increments._write, []

    def stop(rows, path, landing, *partition_by):
        calls.append(path)
        if len(calls) == 2 + 3 * 2 + 2:
            raise KeyboardInterrupt
        write(rows, path, landing, *partition_by)

    monkeypatch.setattr(increments, "_write", stop)
    try:
        increments.weather_rollup_changes(spark, folder, state)
    except KeyboardInterrupt:
        monkeypatch.setattr(increments, "_write", write)
    assert increments._write is write
    assert_same_rows(increments.weather_rollup_changes(spark, folder, state).collect(), expected_changes())
