"""Plain-Python statements of the cleaning and rollup rules, a row at a time, to compare the Spark jobs with."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq


def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def rows_of(table: str) -> list[dict]:
    return pq.read_table(os.path.join(odd_dir(), f"{table}.parquet")).to_pylist()


def has_key(row: dict) -> bool:
    return row["timestamp"] is not None and row["location_id"] is not None and len(row["location_id"]) <= 50


def first_per_key(rows: list[dict]) -> list[dict]:
    firsts: dict = {}
    for row in rows:
        if has_key(row):
            firsts.setdefault((row["timestamp"], row["location_id"]), row)
    return list(firsts.values())


def checked(row: dict, ranges: dict) -> dict:
    bad = [c for c, (low, high) in ranges.items() if row[c] is not None and not low <= row[c] <= high]
    return row | dict.fromkeys(bad)


def clean(rows: list[dict], spec) -> list[dict]:
    """First row per key, invalid values to null, gaps filled per station; ``filled`` counts the filled values."""
    last: dict = defaultdict(dict)
    out = []
    for row in sorted((checked(r, spec.ranges) for r in first_per_key(rows)), key=lambda r: r["timestamp"]):
        known = last[row["location_id"]]
        gaps = [c for c in spec.fill_columns if row[c] is None and c in known]
        row = row | {c: known[c] for c in gaps} | {"filled": len(gaps)}
        known.update({c: row[c] for c in spec.fill_columns if row[c] is not None})
        out.append(row)
    return out


def bucket_of(at: dt.datetime, period: str) -> dt.datetime:
    hour = at.replace(minute=0, second=0, microsecond=0)
    return hour if period == "hourly" else hour.replace(hour=0)


def buckets(rows: list[dict], period: str) -> dict:
    """Rows by (bucket, station)."""
    found = defaultdict(list)
    for row in rows:
        found[bucket_of(row["timestamp"], period), row["location_id"]].append(row)
    return found


def metrics(rows: list[dict], spec) -> tuple:
    """The spec's metric set; a text column gives its most frequent value, ties to the smallest."""
    out = []
    for agg in spec.rollup_aggs:
        values = [r[agg.source] for r in rows if r[agg.source] is not None]
        if not values:
            out.append(None)
        elif agg.fn == "avg":
            out.append(math.fsum(values) / len(values))
        elif agg.fn == "first":
            counts = Counter(values)
            out.append(min(counts, key=lambda v: (-counts[v], v.encode())))
        else:
            out.append(min(values) if agg.fn == "min" else max(values))
    return tuple(out)
