"""Text feeds into the typed store, accounting over several loads, and upkeep.  All rows are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from aerolog.plans.common import raw
from aerolog.plans.landings import load_text_feed
from aerolog.plans.upkeep import maintain_store
from aerolog.sources.store import drop_expired_days, load_readings, quarantine_path, read_store, skipped_path
from aerolog.specs import WEATHER
from tests.frames import assert_same_rows
from tests.tables import t, weather_rows
from tests.test_store import ROWS

TEXTS = [  # time, station, four metrics; then the expected outcome and reasons
    (("2024-03-01 00:00:00", "st", "1", "1", "1", "1"), "skipped", []),
    (("2024-03-01 00:00:00", "st", "2", "1", "1", "1"), "rejected", ["repeated_key"]),
    (("2024-03-01 00:00:00.5", "st", "1e1", " 2.5 ", None, "-0"), "added", []),
    (("2024-03-01 00:00:00.500000", "st", "1", "1", "1", "1"), "rejected", ["repeated_key"]),
    (("0000-00-00 00:00:00", None, "ERR", "1.5f", "", "1"), "rejected", ["bad_timestamp", "bad_temperature", "bad_humidity", "bad_pressure", "no_station"]),
    (("12:30", "x" * 51, "1", "1", "1", "1"), "rejected", ["bad_timestamp", "long_station"]),
    ((None, "st", "1", "1", "1", "1"), "rejected", ["no_timestamp"]),
    (("2024-03-05 00:00:00", "new", "ERR", "1", "1", "1"), "rejected", ["bad_temperature"]),
    (("2024-03-05 00:00:00", "new", "3", "1", "1", "1"), "added", []),
    (("2024-03-05 00:00:00", "new ", None, None, None, None), "added", []),
]


def test_every_record_of_a_text_feed_has_one_outcome_however_it_is_split(spark, scratch):
    weather_rows(os.path.join(scratch, "d"), ROWS)
    schema = ", ".join(f"{c} string" for c in WEATHER.columns) + ", _file string, _row long"
    feed = spark.createDataFrame([(*texts, "feed", i) for i, (texts, _, _) in enumerate(TEXTS)], schema)
    for name, cuts in {"one": [0, 10], "many": [0, 1, 3, 4, 8, 10], "again": [0, 10, 0, 5, 10]}.items():
        store = os.path.join(scratch, name)
        load_readings(spark, raw(spark, WEATHER, os.path.join(scratch, "d")), WEATHER, store)
        for low, high in zip(cuts, cuts[1:]):
            low, high = (low, high) if low < high else (0, 10)
            part = feed.where(F.col("_row").between(low, high - 1)).withColumn("n", F.col("_row"))
            got = {r.n: (r.outcome, r.reasons) for r in load_text_feed(spark, part, WEATHER, store, "texts").collect()}
            assert got == {i: (outcome, reasons) for i, (_, outcome, reasons) in enumerate(TEXTS) if low <= i < high}
        assert read_store(spark, WEATHER, store).count() == 3 + 3
        assert spark.read.parquet(skipped_path(store)).count() == 1
        kept = spark.read.parquet(quarantine_path(store)).where("_feed = 'texts'").collect()
        assert_same_rows([tuple(r.received[c] for c in WEATHER.columns) for r in kept], [texts for texts, outcome, _ in TEXTS if outcome == "rejected"])


def test_any_split_gives_the_same_store_and_quarantine(spark, scratch):
    weather_rows(os.path.join(scratch, "d"), ROWS * 2)
    rows, tables = raw(spark, WEATHER, os.path.join(scratch, "d")), []
    for name, cuts in {"one": [0, 16], "three": [0, 1, 7, 16]}.items():
        store = os.path.join(scratch, name)
        for low, high in zip(cuts, cuts[1:]):
            load_readings(spark, rows.where(F.col("_row").between(low, high - 1)), WEATHER, store)
        rejected = spark.read.parquet(quarantine_path(store)).select(*WEATHER.columns, "reasons").collect()
        tables.append((read_store(spark, WEATHER, store).collect(), rejected))
        assert len(tables[-1][0]) + len(rejected) == len(ROWS) * 2
    for one, three in zip(*tables):
        assert_same_rows(three, one)


def test_upkeep_drops_expired_days_without_touching_others(spark, scratch):
    store = os.path.join(scratch, "store")
    weather_rows(os.path.join(scratch, "d"), ROWS)
    load_readings(spark, raw(spark, WEATHER, os.path.join(scratch, "d")), WEATHER, store)
    files = lambda day: sorted(os.listdir(os.path.join(store, f"day={day}")))
    newest = files("2024-03-02")
    report = maintain_store(spark, WEATHER, store, "2024-03-09T00:00:00").collect()
    assert sorted((str(r.day), r.action, r.rows_before, r.rows_after, r.station_count) for r in report) == [
        ("2022-01-01", "dropped", 1, 0, 1), ("2024-03-01", "compacted", 1, 1, 1), ("2024-03-02", "kept", 1, 1, 1),
    ]
    assert files("2024-03-02") == newest
    assert {r.action for r in maintain_store(spark, WEATHER, store, "2024-03-09T00:00:00").collect()} == {"compacted", "kept"}
    weather_rows(os.path.join(scratch, "late"), [(t("2022-01-01 00:00"), "late", 1.0, 1.0, 1.0, 1.0)])
    rejected = load_readings(spark, raw(spark, WEATHER, os.path.join(scratch, "late")), WEATHER, store, "late").collect()
    assert [r.reasons for r in rejected] == [["before the first day kept"]]
    drop_expired_days(spark, store, "2023-03-09T00:00:00")  # an earlier date brings nothing back
    assert read_store(spark, WEATHER, store).count() == 2
