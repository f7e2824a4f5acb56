"""Hourly view refresh, and exports that read back exactly."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from aerolog.operators.views import bucket_inside, refresh_window
from aerolog.plans import views
from aerolog.sources.exports import export_csv, export_json, read_csv_export, read_json_export
from aerolog.specs import AIR, WEATHER
from tests.frames import assert_same_rows
from tests.tables import air_rows, t, weather_rows, write_table


def test_refresh_recomputes_whole_hours_inside_window_only(spark, scratch):
    folder = os.path.join(scratch, "d")
    as_of = "2024-03-31T00:30:00"
    weather_rows(folder, [
        (t("2024-03-29 00:10"), "a", 1.0, 1.0, 1000.0, 1.0),  # hour starts before the window: untouched
        (t("2024-03-29 01:10"), "a", 2.0, 2.0, 1000.0, 2.0),  # inside
        (t("2024-03-29 01:20"), "a", 4.0, 4.0, 1000.0, 4.0),  # inside, late arrival
        (t("2024-03-30 23:10"), "a", 5.0, 5.0, 1000.0, 5.0),  # its hour ends after as_of - 1h: untouched
    ])
    stored = [
        (t("2024-03-29 00:00"), "a", 9.0, 9.0, 9.0, 9.0, 9),
        (t("2024-03-29 01:00"), "a", 9.0, 9.0, 9.0, 9.0, 9),
        (t("2024-03-29 05:00"), "a", 9.0, 9.0, 9.0, 9.0, 9),  # inside with no raw rows: removed
        (t("2024-03-20 00:00"), "b", 9.0, 9.0, 9.0, 9.0, 9),
    ]
    write_table(folder, WEATHER.view_table, WEATHER.view_schema, stored)
    got = {(r["bucket"].isoformat(), r["location_id"]): r for r in views.refresh_hourly_view(spark, WEATHER, folder, as_of).collect()}
    assert sorted(got) == [("2024-03-20T00:00:00", "b"), ("2024-03-29T00:00:00", "a"), ("2024-03-29T01:00:00", "a")]
    assert got[("2024-03-29T01:00:00", "a")]["avg_temperature"] == 3.0
    assert got[("2024-03-29T01:00:00", "a")]["sample_count"] == 2
    assert got[("2024-03-29T00:00:00", "a")]["avg_temperature"] == 9.0


def test_refresh_window_edges(spark):
    low, high = refresh_window("2024-03-31T00:30:00")
    df = spark.createDataFrame([(t("2024-03-29 00:00"),), (t("2024-03-29 01:00"),), (t("2024-03-30 22:00"),), (t("2024-03-30 23:00"),)], "b timestamp")
    inside = [r[0] for r in df.where(bucket_inside(F.col("b"), low, high)).collect()]
    assert [x.isoformat() for x in inside] == ["2024-03-29T01:00:00", "2024-03-30T22:00:00"]


# Made-up rows with text that needs quoting, nulls and NaN.
AIR_ROWS = [
    (t("2024-03-01 00:00"), "HUB", 42, 'Go,od "x"', "pm25", 1.5, None, math.nan, 0.1, 2e-7, 12.0, "line\nbreak"),
    (t("2024-03-01 01:00:00.25"), "HUB", None, None, None, None, 3.0, 4.0, 5.0, 6.0, 7.0, None),
]


def test_csv_export_reads_back_every_row(spark, scratch):
    folder = os.path.join(scratch, "d")
    air_rows(folder, AIR_ROWS)
    df = spark.read.schema(AIR.schema).parquet(os.path.join(folder, "air_quality_data.parquet"))
    path = export_csv(df, AIR, os.path.join(scratch, "csv"))
    back = read_csv_export(spark, AIR, path).collect()
    assert [tuple(r) for r in back] == [
        ("2024-03-01T01:00:00.250000+00:00", "HUB", None, None, None, "3", "4", "5", "6", "7"),
        ("2024-03-01T00:00:00+00:00", "HUB", "42", 'Go,od "x"', "1.5", None, "NaN", "0.1", "2e-7", "12"),
    ]
    text = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).read()
    assert text.splitlines()[0] == "Timestamp,Location,AQI,Category,PM2.5,PM10,O3,NO2,SO2,CO"


def test_json_export_round_trip_keeps_nulls(spark, scratch):
    folder = os.path.join(scratch, "d")
    air_rows(folder, AIR_ROWS)
    df = spark.read.schema(AIR.schema).parquet(os.path.join(folder, "air_quality_data.parquet"))
    path = export_json(df, os.path.join(scratch, "json"))
    lines = [ln for f in sorted(os.listdir(path)) if f.startswith("part-") for ln in open(os.path.join(path, f))]
    assert len(lines) == 2 and '"aqi":null' in lines[0] and '"o3":NaN' in lines[1]
    back = read_json_export(spark, AIR, path)
    expected = df.withColumn("timestamp", F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    got = back.withColumn("timestamp", F.regexp_replace("timestamp", r"\+00:00$", ""))
    norm = got.withColumn("timestamp", F.date_format(F.to_timestamp("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    assert_same_rows(norm.collect(), expected.collect())


def test_parallel_csv_parts_form_the_same_file(spark, scratch):
    rows = [(t(f"2024-03-{d:02d} {h:02d}:00"), f"st-{h % 3}", float(h), 1.0, 1000.0, 2.5) for d in range(1, 20) for h in range(24)]
    folder = os.path.join(scratch, "d")
    weather_rows(folder, rows)
    df = spark.read.schema(WEATHER.schema).parquet(os.path.join(folder, "weather_data.parquet")).repartition(7)
    one = export_csv(df, WEATHER, os.path.join(scratch, "one"))
    # Keep the small sorted ranges apart so the parallel form writes several parts.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        many = export_csv(df, WEATHER, os.path.join(scratch, "many"), single_file=False)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    def text(path):
        parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
        return "".join(open(os.path.join(path, f)).read() for f in parts), len(parts)

    one_text, one_parts = text(one)
    many_text, many_parts = text(many)
    assert one_parts == 1 and many_parts > 1
    assert one_text == many_text
    lines = one_text.splitlines()
    assert lines[0] == "Timestamp,Location,Temperature (C),Humidity (%),Pressure (hPa),Wind Speed (m/s)"
    assert len(lines) == len(rows) + 1
    assert read_csv_export(spark, WEATHER, many).count() == len(rows)
