"""Small tables written by the tests, in the same layout as the real ones.

Rows are written with pyarrow into one Parquet file per table, in the order
given, so "table order" in a test is the order of the list.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from aerolog.specs import AIR, WEATHER

UTC = dt.timezone.utc

_ARROW = {
    "TimestampType()": pa.timestamp("us", tz="UTC"),
    "StringType()": pa.string(),
    "DoubleType()": pa.float64(),
    "IntegerType()": pa.int32(),
    "LongType()": pa.int64(),
}


def arrow_schema(struct) -> pa.Schema:
    return pa.schema([pa.field(f.name, _ARROW[repr(f.dataType)]) for f in struct.fields])


def t(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_table(folder: str, name: str, struct, rows) -> str:
    os.makedirs(folder, exist_ok=True)
    schema = arrow_schema(struct)
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    return path


def weather_rows(folder: str, rows) -> str:
    return write_table(folder, WEATHER.raw_table, WEATHER.schema, rows)


def air_rows(folder: str, rows) -> str:
    return write_table(folder, AIR.raw_table, AIR.schema, rows)
