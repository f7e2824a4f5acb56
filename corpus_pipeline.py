"""From raw documents to training shards: drop junk, near copies and benchmark leaks, mix the sources, cut shards.

Every stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
one before it kept; :func:`run` writes each result as Parquet and reads it
again for the next.  Rows are told apart by their places in those files, so
rows without a ``doc_id``, or with one that others have too, are documents like
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolog.llm import decontamination, mixing, quality, sharding, simhash
from aerolog.llm.common import stage, table, with_row_keys


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity lies outside that of trusted text of their language."""
    rows, key = with_row_keys(docs)
    return quality.of_good_quality(rows, quality.trusted_labels(spark, sf_dir), key=key).drop(key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows, key = with_row_keys(docs)
    return simhash.without_near_duplicates(rows, words=3, bits=3, key=key).drop(key)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, re-parameterised ones included."""
    rows, key = with_row_keys(docs)
    return decontamination.decontaminated(rows, table(spark, sf_dir, "benchmark"), key=key).drop(key)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into an order that mixes their sources by the square root of their sizes."""
    rows, key = with_row_keys(docs)
    return mixing.mixed(rows, key=key).drop(key)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the mixed stream into sixteen contiguous shards of near-equal bytes: adds ``shard`` and ``slot``."""
    return sharding.sharded_files(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table: the kept documents with their shard and slot."""
    docs = table(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), "corpus")
    return docs
