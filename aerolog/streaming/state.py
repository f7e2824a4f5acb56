"""State of a stream's sink in two folders used in turn.

A batch reads the state after the last applied batch from one folder and
writes the state after itself to the other, its progress record last.  A batch
that was lost halfway is therefore replayed from untouched state, and what is
stored does not grow with the number of batches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

from aerolog.sources.writers import path_exists


@dataclass(frozen=True)
class Applied:
    """The last applied batch: its number, the folder of its state and the newest timestamp so far."""

    batch: int
    folder: str
    newest: dt.datetime | None


def _folders(target: str) -> list[str]:
    return [f"{target.rstrip('/')}/state/{name}" for name in ("even", "odd")]


def last_applied(spark: SparkSession, target: str) -> Applied | None:
    found = []
    for folder in _folders(target):
        if path_exists(spark, f"{folder}/progress"):
            records = spark.read.schema("batch long, newest timestamp").parquet(f"{folder}/progress").collect()  # none after a lost write
            found += [Applied(r["batch"], folder, r["newest"]) for r in records]
    return max(found, key=lambda a: a.batch, default=None)


def next_folder(target: str, last: Applied | None) -> str:
    """The folder that does not hold the state after ``last``."""
    return next(f for f in _folders(target) if last is None or f != last.folder)


def mark_applied(spark: SparkSession, folder: str, batch: int, newest: dt.datetime | None = None) -> None:
    record = spark.createDataFrame([(batch, newest)], "batch long, newest timestamp")
    record.coalesce(1).write.mode("overwrite").parquet(f"{folder}/progress")
