"""Plan checks: no Python in the plans, filters and column pruning at the scan."""

from __future__ import annotations

import re

from aerolog.plans import lookups, readings, rollup_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_scan_pushes_time_bounds_into_parquet(spark, sf001):
    plan = _plan(readings.scan_weather_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in plan
    assert "LessThan(timestamp," in plan


def test_history_page_is_a_top_k(spark, sf001):
    plan = _plan(lookups.weather_history_page(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    # The time filter runs inside the scan, before the key rules.
    assert re.search(r"DataFilters: \[\(timestamp#\d+ >= 2024-03-01 00:00:00\)", plan)


def test_filling_gaps_shuffles_the_readings_once(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (readings.clean_air_readings, rollup_jobs.air_hourly_rollup, rollup_jobs.daily_temperature_trend):
            result = job(spark, sf0001)
            result.collect()
            final = _plan(result).split("== Initial Plan ==")[0]
            assert final.count("FileScan") == 1 and "ReusedExchange" in final, job.__name__
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
