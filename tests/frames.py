"""Comparison of result rows: as multisets or in order, NaN equal to NaN.

Rows are plain tuples: Spark rows from ``collect()`` and DuckDB rows from
``fetchall()``.  Timestamps are compared as UTC instants and doubles to 12
significant digits, so sums taken in a different order still match.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, decimal.Decimal):
        return norm(float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def normalize(rows) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in rows]


def _key(row: tuple):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    a, e = normalize(actual), normalize(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"


def duck_rows(data_dir: str, sql: str, tables) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table registered as a view of its Parquet file."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
