"""Document likelihood under a subword lattice: all segmentations of every word, weighted by a unigram piece vocabulary."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.common import crc_bucket, stage, table

#: Marks the start of a word in pieces and words; no word contains it.
START = b" "
#: Base of the polynomial hashes by which substrings are looked up among the pieces.
BASE = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a sentencepiece vocabulary file, best score first, then all single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    ranked = sorted(plain, key=lambda i: -model.get_score(i))
    pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in ranked]
    return list(dict.fromkeys([*pieces, *(bytes([b]) for b in range(256))]))


@dataclass
class PieceLattice:
    """Marginal probabilities of words over all their segmentations into pieces."""

    pieces: Sequence[bytes]

    def __post_init__(self):
        hashes = np.zeros(len(self.pieces), np.uint64)
        for group, rows in self._by_length(self.pieces):
            hashes[group] = self._hash(rows)[:, -1]
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.longest = max(map(len, self.pieces))

    @staticmethod
    def _hash(rows: np.ndarray) -> np.ndarray:
        """Hash of every prefix of every row."""
        out = np.zeros((rows.shape[0], rows.shape[1] + 1), np.uint64)
        for i in range(rows.shape[1]):
            out[:, i + 1] = out[:, i] * BASE + rows[:, i] + np.uint64(1)
        return out

    def _arcs(self, rows: np.ndarray) -> list[np.ndarray]:
        """For each piece length from 1: the piece that starts at each position, or one past the last piece."""
        prefix, power, found = self._hash(rows), np.ones(1, np.uint64), []
        for length in range(1, min(self.longest, rows.shape[1]) + 1):
            power = power * BASE
            hashes = prefix[:, length:] - prefix[:, :-length] * power
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            found.append(np.where(self.hashes[at] == hashes, self.order[at], len(self.pieces)))
        return found

    def _forward(self, costs: list[np.ndarray], ends: int) -> np.ndarray:
        """Log-space forward recursion: the total weight of all ways to reach each position."""
        total = np.full((costs[0].shape[0], ends), -np.inf)
        total[:, 0] = 0
        for end in range(1, ends):
            ways = [total[:, end - k] + costs[k - 1][:, end - k] for k in range(1, min(len(costs), end) + 1)]
            total[:, end] = np.logaddexp.reduce(ways, axis=0)
        return total

    def _by_length(self, words: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(group):
                yield group, np.frombuffer(b"".join([words[i] for i in group]), np.uint8).reshape(len(group), -1)

    def log_probability(self, words: Sequence[bytes], *weights: np.ndarray) -> np.ndarray:
        """Natural log of each word's marginal probability, one row for each set of log piece weights."""
        out = np.zeros((len(weights), len(words)))
        weights = [np.append(w, -np.inf) for w in weights]  # the last is that of no piece
        for group, rows in self._by_length(words):
            arcs = self._arcs(rows)
            for k, w in enumerate(weights):
                out[k, group] = self._forward([w[a] for a in arcs], rows.shape[1] + 1)[:, -1]
        return out

    def expected_counts(self, words: Sequence[bytes], counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, averaged over all segmentations: one row for each row of word ``counts``."""
        used = np.zeros((len(counts), len(self.pieces) + 1))
        weights = np.append(weights, -np.inf)
        for group, rows in self._by_length(words):
            arcs = self._arcs(rows)
            costs = [weights[a] for a in arcs]
            ends = rows.shape[1] + 1
            ahead = self._forward(costs, ends)
            mirrored = self._forward([c[:, ::-1] for c in costs], ends)[:, ::-1]
            for length, (arc, cost) in enumerate(zip(arcs, costs), 1):
                share = np.exp(ahead[:, :-length] + cost + mirrored[:, length:] - ahead[:, -1:])
                for k, n in enumerate(counts[:, group]):
                    in_use = n > 0
                    np.add.at(used[k], arc[in_use], share[in_use] * n[in_use, None])
        return used[:, :-1]


#: Chance of the end of a text before any was seen.
END_CHANCE = 0.01
#: Taken from every count and given to words not seen.
DISCOUNT = 0.7
#: A word that makes up this share of all tokens is kept in every task; there are at most 500,000 of them.
FREQUENT = 2e-6
#: Words a task counts before it passes the counts on.
GATHERED = 300_000


def starting_weights(pieces: int) -> np.ndarray:
    """Log probabilities by Zipf's law from the order of the vocabulary's scores."""
    chances = 1 / (np.arange(pieces) + 10.0)
    return np.log(chances / chances.sum())


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or "").encode().lower().split()


def _word_counts(docs: DataFrame, groups: dict[str | None, int]) -> DataFrame:
    """``(word, n0, n1, ...)``: how often each word occurs in the training documents of each group, zeros included.

    ``docs`` has ``text``, ``lang`` and ``held_out``.  The end of a text is the word START.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text, lang, held_out in zip(*batch.columns):
                words = Counter(tokens_of(text.as_py()))
                words[START] = 1
                group = groups.get(lang.as_py(), 0)
                if held_out.as_py():
                    words = dict.fromkeys(words, 0)
                known = counts.setdefault(group, {})
                for word, n in words.items():
                    known[word] = known.get(word, 0) + n
                if sum(map(len, counts.values())) > GATHERED:
                    yield from rows(counts)
                    counts = {}
        yield from rows(counts)

    def rows(counts: dict) -> Iterator[pa.RecordBatch]:
        for group, words in counts.items():
            columns = [pa.array(words.keys(), pa.string()), pa.array([group] * len(words), pa.int32()), pa.array(words.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "group", "n"])

    counted = docs.select("text", "lang", "held_out").mapInArrow(count, "word string, group int, n long")
    sums = [F.sum(F.when(F.col("group") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in sorted({0, *groups.values()})]
    return counted.groupBy("word").agg(*sums)


def _fitted_weights(words: DataFrame, names: list[str], pieces: list[bytes]) -> np.ndarray:
    """Log piece weights for each group after one expectation-maximisation step over its distinct training words."""
    start = starting_weights(len(pieces))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, used = PieceLattice(pieces), np.zeros((len(names), len(pieces)))
        for batch in batches:
            counts = np.stack([n.to_numpy() > 0 for n in batch.columns[1:]]).astype(float)
            used += lattice.expected_counts([START + w.encode() for w in batch.column(0).to_pylist()], counts, start)
        group, piece = np.nonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(piece), pa.array(used[group, piece])], ["group", "piece", "used"])

    expected = words.select("word", *names).mapInArrow(expect, "group long, piece long, used double")
    sums = expected.groupBy("group", "piece").agg(F.sum("used").alias("used")).toArrow()  # at most groups times pieces
    used = np.tile(np.exp(start), (len(names), 1))  # one word's worth of the vocabulary's own weights: no piece is impossible
    used[sums["group"].to_numpy(), sums["piece"].to_numpy()] += sums["used"].to_numpy()
    return np.log(used / used.sum(axis=1, keepdims=True))


def document_scores(docs: DataFrame, vocabulary: str, held_out, most_groups: int = 8) -> DataFrame:
    """Score every document (``doc_id``, ``text``, ``lang``) under a subword lattice model.

    A word's probability sums over all its segmentations into the pieces of
    ``vocabulary`` (path of a sentencepiece file).  Its scores give the first
    weights, which one expectation-maximisation step fits to the training words.
    Words seen in training get their discounted counts on top.  Weights and
    counts are kept apart for the ``most_groups - 1`` most common languages of
    the training documents and for the rest, and a text's probability is the
    average over these groups; the language of the text that is scored is not
    used.  ``held_out`` is a Column
    that is true for documents the model must not learn from.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` (add-one unigram words) and
    ``score``, both log10 probabilities of the whole text, its end included.
    Null and empty texts consist of the end alone.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"), held_out.alias("held_out"))
    common = docs.filter("not held_out and lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_groups - 1).collect()
    groups = {r["lang"]: k for k, r in enumerate(common, 1)}
    names = [f"n{k}" for k in range(len(groups) + 1)]

    pieces = read_pieces(vocabulary)
    counts = stage(_word_counts(docs, groups), "word-counts")
    seen = sum(F.col(n) for n in names)
    sizes = counts.agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names],
        *[F.count(F.when(F.col(n) > 0, 1)).alias(f"types_{n}") for n in names],
        F.count(F.when(seen > 0, 1)).alias("types"),
    ).first()
    total, types = sum(sizes[n] for n in names), sizes["types"]
    weights = _fitted_weights(counts.filter((seen > 0) & (F.col("word") != START.decode())), names, pieces)
    lattice = PieceLattice(pieces)
    mix = np.log([(sizes[n] + 1) / (total + len(names)) for n in names])  # of the groups

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w.encode() for w in batch.column(0).to_pylist()]
            by_group = lattice.log_probability([START + w for w in words], *weights)
            spelled = np.logaddexp.reduce(by_group + mix[:, None], axis=0) + np.log(1 - END_CHANCE)
            spelled[[w == START for w in words]] = np.log(END_CHANCE)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spelled)], [*batch.schema.names, "spelled"])

    words = stage(counts.mapInArrow(spell, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema) + ", spelled double"), "words")

    def discounted(count, mass: int, kinds: int, lower):
        """Natural log of the discounted share of ``count`` in ``mass``, with the rest spread by ``lower``, itself a log."""
        if not mass:
            return lower
        rest = lower + F.lit(float(np.log(DISCOUNT * kinds / mass)))
        return F.when(count > 0, F.log((count - DISCOUNT) / mass + F.exp(rest))).otherwise(rest)

    overall = discounted(seen, total, types, F.col("spelled"))
    logs = [discounted(F.col(n), sizes[n], sizes[f"types_{n}"], overall).alias(f"l{k}") for k, n in enumerate(names)]
    base = F.log10((seen + 1) / F.lit(float(total + types + 1))).alias("base")
    scored = words.select("word", (seen > 0).cast("long").alias("known"), base, *logs, seen.alias("seen"))
    values = ["known", "base", *[f"l{k}" for k in range(len(names))]]

    is_frequent = F.col("seen") >= max(1.0, FREQUENT * total)
    frequent = scored.filter(is_frequent).toArrow()  # bounded: each holds a fixed share of all tokens
    table_ = np.stack([frequent[v].to_numpy().astype(float) for v in values], axis=1)
    model = spark.sparkContext.broadcast(({w.encode(): i for i, w in enumerate(frequent["word"].to_pylist())}, table_))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text, one row with the sums over its frequent words, and one row for each other word."""
        from pyspark import TaskContext

        places, known = model.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out = {name: [] for name in ("row", "doc_id", "held_out", "word", "n", "sums")}
            for doc_id, text, held in zip(*batch.columns):
                row += 1
                tokens = tokens_of(text.as_py())
                found = Counter(tokens)
                found[START] = 1
                at = [places.get(w, -1) for w in found]
                used = np.array(at)
                times = np.fromiter(found.values(), np.int64, len(found))
                rare = [w for w, i in zip(found, at) if i < 0]
                out["sums"] += [times[used >= 0] @ known[used[used >= 0]], *[None] * len(rare)]
                out["n"] += [len(tokens) + 1, *times[used < 0].tolist()]
                out["word"] += [START + str(row).encode(), *rare]  # a key of its own, which no word has
                out["doc_id"] += [doc_id.as_py(), *[None] * len(rare)]
                out["held_out"] += [held.as_py(), *[None] * len(rare)]
                out["row"] += [row] * (1 + len(rare))
                if len(out["n"]) > GATHERED:
                    yield pa.RecordBatch.from_pydict(out, schema=schema)
                    out = {name: [] for name in out}
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("word", pa.string()), ("n", pa.int64()), ("sums", pa.list_(pa.float64()))])
    found = docs.select("doc_id", "text", "held_out").mapInArrow(look_up, "row long, doc_id long, held_out boolean, word string, n long, sums array<double>")
    joined = found.join(scored.filter(~is_frequent).drop("seen"), "word", "left")
    own = F.col("sums").isNotNull()
    sums = [F.sum(F.when(own, F.col("sums")[i]).otherwise(F.col("n") * F.col(v))).alias(v) for i, v in enumerate(values)]
    by_text = joined.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max(F.when(own, F.col("n"))).alias("n_tokens"), *sums)
    parts = [F.col(f"l{k}") + float(c) for k, c in enumerate(mix)]
    best = F.greatest(*parts) if len(parts) > 1 else parts[0]
    score = (best + F.log(sum(F.exp(p - best) for p in parts))) / float(np.log(10))
    return by_text.select(
        "doc_id", "held_out", "n_tokens", F.round("known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), score.alias("score"),
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; one document in seven, by a checksum of its id, is held out of the training."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return document_scores(table(spark, data_dir, "documents"), vocabulary, crc_bucket(F.col("doc_id"), 7) == 2)
