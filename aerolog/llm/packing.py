"""Best-fit packing of tokenized documents into sequences of fixed length.

How many pieces there are of each length decides everything, so the plan is
made on that histogram alone: a linear program over configurations (sets of
lengths that fit one sequence) is solved by multiplicative weights, with a
knapsack as its pricing step, and rounded to whole sequences.  The pieces then
look up their places in the plan by their rank in order of length.
"""

from __future__ import annotations

import bisect
import functools
import struct
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.common import clear_names, global_positions, stage, table
from aerolog.llm.words import CLOSING, PerWord, byte_characters, tokenizer_file


@functools.cache
def word_tokens(path: str) -> PerWord:
    """Little-endian unsigned 32-bit token ids by word, for a byte-level tokenizer that lowers case and drops white space.

    Latin letters are already as the tokenizer's own first steps would leave
    them, so they go straight to its merges, which is three times faster.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    merges, characters = tokenizer.model, byte_characters()

    def packed_ids(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    @functools.lru_cache(100_000)
    def closing(signs: str) -> bytes:
        return packed_ids(tokenizer.encode(signs, add_special_tokens=False).ids)

    def encode(word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(CLOSING)
        if not letters.isalpha() or max(letters) > "\xff":
            return packed_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        plain = letters.lower().encode().decode("latin-1").translate(characters)
        return packed_ids([token.id for token in merges.tokenize(plain)]) + closing(text[len(letters) :])

    return PerWord(encode)


def text_tokens(text: str, known: PerWord) -> bytes:
    """Token ids of a text.  No token spans ASCII white space, so its words are encoded one by one."""
    return b"".join(map(known.__getitem__, (text.lower() if text.isascii() else text).encode().split()))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Every document as token ids, closed by the id ``end`` and cut into pieces of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a lower-casing tokenizers file that drops white
    space.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length`` and ``tokens`` (little-endian unsigned
    32-bit ids).  A null or empty text is the one token ``end``.  Rows without
    an id, and rows that repeat one, are documents like any other.
    """
    close, width = struct.pack("<I", end), 4 * capacity

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        known = word_tokens(tokenizer)
        tokens = (text_tokens(text or "", known) + close for text in texts)
        return pd.Series([[data[at : at + width] for at in range(0, len(data), width)] for data in tokens], dtype=object)

    pieces = docs.select("doc_id", F.posexplode(cut("text")).alias("piece", "tokens"))
    start, length = F.col("piece").cast("long") * capacity, F.expr("octet_length(tokens) div 4")
    return pieces.select("doc_id", "piece", start.alias("start"), length.alias("length"), "tokens")


def fullest(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack over all capacities up to ``capacity``: the highest price that fits, and the item it ends with (-1: a token left free)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if fitting[room]:
            value = best[room - lengths[: fitting[room]]] + prices[: fitting[room]]
            top = int(value.argmax())
            if value[top] > best[room]:
                best[room], last[room] = value[top], top
    return best, last


def configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 40, rate: float = 2.0, step: float = 0.1) -> dict[tuple[int, ...], float]:
    """Fractional numbers of sequences by configuration, a sorted tuple of places in ``lengths``.

    Multiplicative weights: a length's price starts at its share of a sequence
    and falls exponentially as its pieces get covered.  In every round the
    knapsack gives, for each length, the dearest configuration that holds it;
    those within 2% of the dearest of all are used, scaled so that a round
    covers at most the share ``step`` of a length, and no more than is left.
    """
    left, used = counts.astype(float), defaultdict(float)
    for _ in range(rounds):
        open_ = np.flatnonzero(left > 1e-6 * counts)
        if not len(open_):
            break
        sizes = lengths[open_]
        prices = sizes / capacity * np.exp(-rate * (1 - left[open_] / counts[open_]))
        best, last = fullest(sizes, prices, capacity)
        value = prices + best[capacity - sizes]
        chosen = np.flatnonzero(value >= 0.98 * value.max())
        held = np.zeros((len(chosen), len(open_)))
        held[np.arange(len(chosen)), chosen] = 1
        room = capacity - sizes[chosen]
        while (room > 0).any():
            item = last[room]
            took = np.flatnonzero(item >= 0)
            held[took, item[took]] += 1
            room = np.maximum(room - np.where(item >= 0, sizes[item], 1), 0)
        amount, quota = np.zeros(len(chosen)), np.minimum(left[open_], step * counts[open_])
        for _ in range(3):
            demand = quota[chosen] @ held
            share = np.divide(quota, demand, out=np.ones(len(open_)), where=demand > 0)
            more = quota[chosen] * np.where(held > 0, share, 1).min(axis=1)
            quota = quota - more @ held
            amount += more
        left[open_] -= amount @ held
        for row, n in zip(held, amount):
            used[tuple(np.repeat(open_, row.astype(int)).tolist())] += n
    return used


@dataclass
class Plan:
    """Sequences in groups that hold the same lengths, and for each run of pieces, in order of length, where it goes."""

    capacity: int
    #: Free tokens -> groups of (number of sequences, ((length, pieces in a sequence), ...)).
    groups: dict = field(default_factory=lambda: defaultdict(list))

    def put(self, amount: int, items: tuple) -> None:
        if amount:
            self.groups[self.capacity - sum(size * n for size, n in items)].append((amount, items))

    def fit(self, size: int, count: int) -> None:
        """Best fit: pieces of one size go where they leave the least room, then into new sequences."""
        rooms = sorted(room for room, groups in self.groups.items() if groups and room >= size)
        while count:
            at = bisect.bisect_left(rooms, size)
            room = rooms[at] if at < len(rooms) else self.capacity
            amount, items = self.groups[room].pop() if at < len(rooms) else (count, ())
            if at < len(rooms) and not self.groups[room]:
                rooms.pop(at)
            each = min(room // size, count)
            took = min(amount, count // each)
            count -= took * each
            if items:
                if amount > took:
                    self.put(amount - took, items)
                    if room not in rooms:
                        bisect.insort(rooms, room)
            self.put(took, (*items, (size, each)))
            rest = room - each * size
            if rest >= size and rest not in rooms:
                bisect.insort(rooms, rest)

    def runs(self) -> np.ndarray:
        """One row for each run of equal pieces: its first rank by length, then length, pieces in a sequence, first sequence, offset."""
        rows, sequence = [], 0
        for groups in self.groups.values():
            for amount, items in groups:
                offset = 0
                for size, each in items:
                    rows.append((size, each, sequence, offset, amount * each))
                    offset += size * each
                sequence += amount
        found = np.array(sorted(rows), np.int64).reshape(-1, 5)
        return np.column_stack([np.cumsum(found[:, 4]) - found[:, 4], found[:, :4]])


def plan_sequences(counts: Mapping[int, int], capacity: int = 2048) -> Plan:
    """Sequences for ``counts`` pieces by length: the linear program's, rounded down, then best fit for what is left over."""
    plan = Plan(capacity)
    lengths = np.array(sorted(counts), np.int64)
    left = np.array([counts[size] for size in lengths.tolist()], np.int64)
    for items, amount in sorted(configurations(lengths, left, capacity).items()):
        kinds, each = np.unique(items, return_counts=True)
        whole = min(int(amount), (left[kinds] // each).min())
        left[kinds] -= whole * each
        plan.put(int(whole), tuple(zip(lengths[kinds].tolist(), each.tolist())))
    for size, count in zip(lengths[::-1].tolist(), left[::-1].tolist()):
        plan.fit(size, count)
    return plan


def packed(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (read from files) with ``sequence_id`` and ``offset``: their places in as few sequences as can be.

    Every row goes into one sequence, whole; its ``length`` must lie between 1
    and ``capacity``.  Columns of the added names are replaced, all others stay.
    Only the number of pieces of each length reaches the driver.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    first, size, each, sequence, offset = plan_sequences(counts, capacity).runs().T

    @F.pandas_udf("sequence_id long, offset long")
    def place(rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(first, rank, "right") - 1
        turn = rank.to_numpy() - first[run]
        return pd.DataFrame({"sequence_id": sequence[run] + turn // each[run], "offset": offset[run] + turn % each[run] * size[run]})

    ranked = global_positions(clear_names(pieces, "sequence_id", "offset", "index", "before", "total"), ["length"], "length", "packing")
    return ranked.withColumn("_place", place("index")).select(*[c for c in ranked.columns if c not in ("index", "before", "total")], "_place.*")


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: the place of every piece, with a checksum of its ids."""
    pieces = token_pieces(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
    summed = stage(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"), "pieces")
    return packed(summed)
