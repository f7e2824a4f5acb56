"""Secrets in documents: plain patterns, and weak credential parts linked when complementary ones stand close together."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.common import stage, table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Order of kinds that start at the same place; a linked secret has the kind "key".
KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")

# Weak parts, which are common in harmless text and count only together.
IDENTIFIER = re.compile(
    r"""(?:AKIA[A-Z0-9]{8,}|(?:user(?:name)?|login|account|client_?id|access_?key(?:_?id)?|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,})""",
    re.IGNORECASE | re.ASCII,
)
KEY = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ENDPOINT = re.compile(r"""[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+""", re.IGNORECASE | re.ASCII)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every match of the plain patterns, in order.

    The cheap tests before each pattern only skip texts that cannot match.
    """
    found = []
    if ":" in text or "=" in text:
        lower = text.lower()
        if any(word in lower for word in ("passw", "secret", "token", "api")):
            found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if _longest_word(text) >= 24:
        found += [(*m.span(), "hex") for m in HEX.finditer(text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _longest_word(text: str) -> int:
    return max(map(len, text.split()), default=0)


def _apart(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans without those that begin inside an earlier, kept one."""
    kept, free = [], 0
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start >= free:
            kept.append((start, end))
            free = end
    return kept


def weak_parts(text: str) -> list[tuple[int, int, str]]:
    """Identifiers, secrets and endpoints that may belong to one credential.

    A secret is a value assigned to a secret name, a long hexadecimal string, or
    a long string that mixes digits with letters in both cases.  A string
    inside an endpoint is part of its address and no secret, unless it is an
    assigned value.  Without a secret nothing can be linked, so the other
    patterns are not tried.
    """
    assigned = [m.span(2) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if ":" in text or "=" in text else []
    strings = []
    if _longest_word(text) >= 20:
        strings = [m.span() for m in HEX.finditer(text) if len(m[0]) >= 24]
        strings += [m.span() for m in KEY.finditer(text) if re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])]
    if not assigned and not strings:
        return []
    endpoints = [m.span() for m in ENDPOINT.finditer(text)]
    identifiers = [m.span() for m in IDENTIFIER.finditer(text)]
    addresses = set(_apart(endpoints + strings)) & set(endpoints)
    free = [s for s in _apart(endpoints + strings) if s not in addresses]
    parts = [("key", _apart(assigned + free)), ("identifier", identifiers), ("endpoint", endpoints)]
    return [(start, end, kind) for kind, spans in parts for start, end in spans]


def _digest(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _near(parts: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """The ``parts`` that have one of ``others`` in their text at most ``scope`` characters away.

    An interval join on stretches of the text: what is near lies in the same
    stretch or the next, so a text with very many parts is joined piece by piece.
    """
    stretch = F.expr(f"start div {scope}")
    sides = F.explode(F.sequence(stretch - 1, F.expr(f"`end` div {scope}") + 1)).alias("stretch")
    targets = others.select(F.col("row").alias("o_row"), F.explode(F.sequence(stretch, F.expr(f"`end` div {scope}"))).alias("o_stretch"), F.col("start").alias("o_start"), F.col("end").alias("o_end"))
    close = (F.col("o_start") - F.col("end") <= scope) & (F.col("start") - F.col("o_end") <= scope)
    joined = parts.select("*", sides).join(targets, (F.col("row") == F.col("o_row")) & (F.col("stretch") == F.col("o_stretch")) & close, "left_semi")
    return joined.drop("stretch").distinct()


def find_secrets(docs: DataFrame, scope: int = 400) -> DataFrame:
    """Secrets in every text (``doc_id``, ``text``).

    The plain patterns report assignments to secret names, access identifiers
    and long hexadecimal strings.  Weak parts -- identifiers, secrets, endpoints
    (:func:`weak_parts`) -- are reported only in company: a secret with an
    identifier or an endpoint at most ``scope`` characters away, both of them,
    and an endpoint that close to such an identifier.

    Returns one row per input row: ``doc_id``, the counts ``n_assign``,
    ``n_access`` and ``n_hex``, ``base`` (the plain spans as
    ``kind:start:end``, joined by commas), ``spans`` (all of them, in order) and
    ``n_linked``.  Positions are code points, ends exclusive.  A null text has
    no spans.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            base = [base_spans(t) for t in texts]
            weak = [[dict(zip(("start", "end", "kind"), p)) for p in weak_parts(t)] for t in texts]
            plain = [[dict(zip(("start", "end", "kind"), p)) for p in spans] for spans in base]
            rows = pa.array(range(row, row + len(texts)), pa.int64())
            row += len(texts)
            columns = [rows, batch.column(0), pa.array(map(_digest, base), pa.string()), pa.array(plain, pa.list_(span)), pa.array(weak, pa.list_(span))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "base", "plain", "weak"])

    spans = "array<struct<start: long, end: long, kind: string>>"
    scanned = stage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"row long, doc_id long, base string, plain {spans}, weak {spans}"), "secret-parts")
    parts = stage(scanned.select("row", F.explode("weak").alias("part")).select("row", "part.*"), "weak-parts")
    identifiers, keys, endpoints = (parts.filter(F.col("kind") == kind) for kind in ("identifier", "key", "endpoint"))
    paired = stage(_near(identifiers, keys, scope), "identifiers")
    partners = identifiers.unionByName(endpoints)
    linked = paired.unionByName(_near(keys, partners, scope)).unionByName(_near(endpoints, keys.unionByName(paired), scope))
    by_text = linked.groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind")).alias("linked"))
    rank = F.create_map(*[F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair])
    every = F.array_sort(F.transform(F.concat("plain", F.coalesce("linked", F.array().cast(spans))), lambda s: F.struct(s["start"], rank[s["kind"]].alias("rank"), s["end"], s["kind"])))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.join(by_text, "row", "left").select(
        "doc_id",
        *[count(kind) for kind in KINDS[:3]],
        "base",
        F.array_join(F.transform(every, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",").alias("spans"),
        F.coalesce(F.size("linked"), F.lit(0)).cast("long").alias("n_linked"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans", "n_linked")
