"""Key rules, validation and forward fill on small tables, plus odd and real tables."""

from __future__ import annotations

import math
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from aerolog.operators.cleaning import CHUNK, clean, forward_fill, validate
from aerolog.operators.keys import drop_order, keyed_readings
from aerolog.operators.pairing import with_latest
from aerolog.plans import readings
from aerolog.plans.common import raw
from aerolog.specs import KEY, WEATHER
from tests.frames import assert_same_rows
from tests.tables import t, weather_rows

NAN = math.nan

# Made-up readings: a repeated key with different values, an exact repeat,
# null keys, an over-long id, a trailing-space id, out-of-range values and NaN.
ROWS = [
    (t("2024-03-01 00:00"), "st-a", 10.0, 50.0, 1000.0, 3.0),
    (t("2024-03-01 00:00"), "st-a", 99.0, 99.0, 999.0, 9.0),
    (t("2024-03-01 00:10"), "st-a", None, 40.0, None, None),
    (t("2024-03-01 01:30"), "st-a", -999.0, NAN, 860.0, 121.0),
    (t("2024-03-01 02:00"), "st-a", 12.0, None, 1001.0, None),
    (t("2024-03-01 02:00"), "st-a", 12.0, None, 1001.0, None),
    (None, "st-a", 1.0, 1.0, 1000.0, 1.0),
    (t("2024-03-01 00:05"), None, 1.0, 1.0, 1000.0, 1.0),
    (t("2024-03-01 00:05"), "x" * 51, 1.0, 1.0, 1000.0, 1.0),
    (t("2024-03-01 00:05"), "st-a ", None, 20.0, None, 1.0),
    (t("2024-02-28 23:00"), "st-b", None, None, None, None),
    (t("2024-03-01 00:00"), "st-b", 5.0, None, None, None),
]


def _data(scratch):
    folder = os.path.join(scratch, "data")
    weather_rows(folder, ROWS)
    return folder


def test_dedup_keeps_first_row_in_table_order(spark, scratch):
    out = readings.dedup_weather_readings(spark, _data(scratch))
    got = {(r["timestamp"].isoformat(), r["location_id"]): r["temperature"] for r in out.collect()}
    assert len(got) == 7
    assert got[("2024-03-01T00:00:00", "st-a")] == 10.0
    assert ("2024-03-01T00:05:00", "st-a ") in got  # ids are compared as stored


def test_validate_nulls_out_of_range_and_nan_keeping_rows(spark, scratch):
    out = readings.validate_weather_readings(spark, _data(scratch))
    assert out.count() == len(ROWS)
    row = out.where((F.col("location_id") == "st-a") & (F.col("temperature").isNull()) & F.col("pressure").isNull()
                    & (F.hour("timestamp") == 1)).first()
    assert row is not None and row["humidity"] is None and row["wind_speed"] is None
    again = validate(out, WEATHER)
    assert_same_rows(again.collect(), out.collect())


def test_validate_keeps_boundaries(spark):
    df = spark.createDataFrame([(-90.0, 0.0, 870.0, 120.0), (60.0, 100.0, 1085.0, 0.0)],
                               "temperature double, humidity double, pressure double, wind_speed double")
    assert_same_rows(validate(df, WEATHER).collect(), df.collect())


def test_clean_fills_forward_per_station_across_hours(spark, scratch):
    out = readings.clean_weather_readings(spark, _data(scratch))
    rows = {(r["timestamp"].isoformat(), r["location_id"]): r for r in out.collect()}
    assert len(rows) == 7
    a1 = rows[("2024-03-01T00:10:00", "st-a")]
    assert (a1["temperature"], a1["pressure"], a1["wind_speed"]) == (10.0, 1000.0, 3.0)
    a2 = rows[("2024-03-01T01:30:00", "st-a")]  # invalid values become null, then take the last valid value
    assert (a2["temperature"], a2["humidity"], a2["pressure"], a2["wind_speed"]) == (10.0, 40.0, 1000.0, 3.0)
    a3 = rows[("2024-03-01T02:00:00", "st-a")]
    assert (a3["temperature"], a3["humidity"], a3["wind_speed"]) == (12.0, 40.0, 3.0)
    b0 = rows[("2024-02-28T23:00:00", "st-b")]  # leading nulls stay null
    assert b0["temperature"] is None
    sp = rows[("2024-03-01T00:05:00", "st-a ")]  # never filled from another station
    assert sp["temperature"] is None


def _plain_fill(df, columns):
    w = Window.partitionBy("location_id").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})


def test_two_level_fill_equals_plain_window_on_odd_table(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    keyed = drop_order(keyed_readings(raw(spark, WEATHER, odd)))
    checked = validate(keyed, WEATHER)
    ours = forward_fill(checked, WEATHER.fill_columns)
    plain = _plain_fill(checked, WEATHER.fill_columns)
    assert_same_rows(ours.collect(), plain.collect())


def test_clean_is_idempotent_on_odd_table(spark, scratch):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    once = readings.clean_weather_readings(spark, odd)
    folder = os.path.join(scratch, "again")
    once.write.parquet(os.path.join(folder, "weather_data.parquet"))
    twice = readings.clean_weather_readings(spark, folder)
    assert_same_rows(twice.collect(), once.collect())


def test_clean_does_not_depend_on_file_split(spark, scratch):
    import pyarrow.parquet as pq

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    table = pq.read_table(os.path.join(odd, "weather_data.parquet"))
    folder = os.path.join(scratch, "split", "weather_data.parquet")
    os.makedirs(folder)
    step = table.num_rows // 5 + 1
    for i in range(5):
        # Names sort in table order, and small row groups split each file into several tasks.
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"), row_group_size=500)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        split = readings.clean_weather_readings(spark, os.path.join(scratch, "split")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(split, readings.clean_weather_readings(spark, odd).collect())


def test_readings_are_dealt_out_once_by_hour(spark, scratch):
    weather_rows(scratch, ROWS)
    cleaned = clean(raw(spark, WEATHER, scratch), WEATHER, keep_chunk=True)
    both = with_latest(cleaned.select(*KEY, CHUNK, "humidity"), cleaned, ["temperature"], "weather_timestamp")
    for df in (cleaned, both):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(location_id" in plan and "hashpartitioning(timestamp" not in plan
    assert cleaned.count() == both.where(F.col("weather_timestamp") == F.col("timestamp")).count()
