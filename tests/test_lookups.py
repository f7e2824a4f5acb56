"""Lookups: newest rows per station, history pages, summaries, against brute force."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from aerolog.plans import lookups
from aerolog.specs import WEATHER
from tests.frames import assert_same_rows
from tests.tables import t, weather_rows


def _odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _valid_rows(path):
    """Rows with valid keys as dicts, with their position in table order."""
    rows = pq.read_table(path).to_pylist()
    return [
        dict(r, _pos=i) for i, r in enumerate(rows)
        if r["timestamp"] is not None and r["location_id"] is not None and len(r["location_id"]) <= 50
    ]


def test_latest_per_station_equals_brute_force(spark):
    got = lookups.latest_weather_per_station(spark, _odd())
    best = {}
    for r in _valid_rows(os.path.join(_odd(), "weather_data.parquet")):
        cur = best.get(r["location_id"])
        if cur is None or r["timestamp"] > cur["timestamp"]:
            best[r["location_id"]] = r
    expected = [tuple(best[k][c] for c in WEATHER.columns) for k in sorted(best)]
    assert got.columns == WEATHER.columns
    assert_same_rows(got.collect(), expected, ordered=True)


def test_latest_tie_goes_to_first_in_table_order(spark, scratch):
    folder = os.path.join(scratch, "d")
    weather_rows(folder, [
        (t("2024-03-01 00:00"), "st", 1.0, 1.0, 1.0, 1.0),
        (t("2024-03-02 00:00"), "st", 2.0, 2.0, 2.0, 2.0),
        (t("2024-03-02 00:00"), "st", 3.0, 3.0, 3.0, 3.0),
        (t("2024-03-01 12:00"), "st", 4.0, 4.0, 4.0, 4.0),
    ])
    assert [r["temperature"] for r in lookups.latest_weather_per_station(spark, folder).collect()] == [2.0]
    assert [r["temperature"] for r in lookups.latest_weather_for_station(spark, folder, "st").collect()] == [2.0]
    assert lookups.latest_weather_for_station(spark, folder, "nobody").count() == 0


def test_pages_cover_history_once(spark, scratch):
    folder = os.path.join(scratch, "p")
    rows = [(t(f"2024-03-01 {h:02d}:{m:02d}"), s, float(h), 1.0, 1.0, 1.0) for h in range(5) for m in (0, 30) for s in ("a", "b")]
    rows.append(rows[0])  # an exact repeat counts once
    weather_rows(folder, rows)
    seen = []
    for page in (1, 2, 3, 4):
        seen += [(r["timestamp"], r["location_id"]) for r in
                 lookups.history_page(spark, WEATHER, folder, None, None, None, page, 6).collect()]
    assert len(seen) == 20 and len(set(seen)) == 20
    assert seen == sorted(seen, key=lambda k: (-k[0].timestamp(), k[1]))
    summary = lookups.page_summary(spark, WEATHER, folder, None, None, None, 0, 6).first()
    assert tuple(summary) == (1, 6, 20, 4)
    empty = lookups.page_summary(spark, WEATHER, folder, "nobody", None, None, 1, 500).first()
    assert tuple(empty) == (1, 100, 0, 0)


def test_history_end_is_inclusive(spark, scratch):
    folder = os.path.join(scratch, "e")
    weather_rows(folder, [(t("2024-03-01 00:00"), "a", 1.0, 1.0, 1.0, 1.0), (t("2024-03-02 00:00"), "a", 1.0, 1.0, 1.0, 1.0),
                          (t("2024-03-02 00:00:01"), "a", 1.0, 1.0, 1.0, 1.0)])
    page = lookups.history_page(spark, WEATHER, folder, "a", "2024-03-01T00:00:00", "2024-03-02T00:00:00", 1, 10)
    assert page.count() == 2


def test_stats_reject_unknown_period(spark, sf001):
    import pytest

    with pytest.raises(ValueError):
        lookups.recent_stats(spark, WEATHER, sf001, period="weekly")
