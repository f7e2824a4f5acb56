"""Corpus operators: scoring, cleaning, deduplicating, mixing and sharding text documents on Spark."""
