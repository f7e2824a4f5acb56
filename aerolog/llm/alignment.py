"""Alignment of two tokenizers over the same texts, down to the byte.

Every token stands for some bytes of its text, so the sizes of the tokens tell
where each one ends, even inside a character.  Where tokens of both sides end
together a group closes; tokens whose bytes overlap are linked.  Words that a
worker has not met yet are encoded and aligned many at a time.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, chain, groupby, pairwise
from types import MappingProxyType

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.common import clear_names, stage, table
from aerolog.llm.words import CLOSING, PerWord, byte_characters, tokenizer_file

#: No token of either side spans a single space between two words together with what stands before it.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Second ids that one first id leaves room for in the number of a pair.
PAIR = 1 << 32
#: Pairs whose counts every task holds in memory: 16 bytes each.
MOST_HELD = 1_000_000

#: Characters of text whose new words are encoded together.
AT_ONCE = 1_000_000

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


#: Alignment of one word: token numbers of both sides, groups as text, and the linked pairs as packed 64-bit numbers.
#: A plain tuple of plain values, so the garbage collector need not go through the many that a worker keeps.
Aligned = tuple[int, int, str, bytes]


def align(a: Sequence[Sequence[int]], b: Sequence[Sequence[int]], a_sizes: np.ndarray, b_sizes: np.ndarray) -> list[Aligned]:
    """Groups and links of many words; the tokens of both sides cover the same bytes of each word.

    The sizes are those of each token id in bytes.
    """
    if not a:
        return []
    a_ids, b_ids = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
    a_ends, b_ends = np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids])
    a_numbers, b_numbers = list(map(len, a)), list(map(len, b))
    word_ends = a_ends[np.cumsum(a_numbers) - 1]
    merged = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")  # both are in order already
    again = np.diff(merged, prepend=-1) == 0
    ends, shared = merged[~again], merged[again]  # one token of each side covers the bytes between two ends
    links = (a_ids[np.searchsorted(a_ends, ends)] * PAIR + b_ids[np.searchsorted(b_ends, ends)]).tobytes()
    link_ends = (8 * np.searchsorted(ends, word_ends, "right")).tolist()

    a_groups, b_groups = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
    a_first, b_first = np.diff(a_groups, prepend=-1) > 0, np.diff(b_groups, prepend=-1) > 0
    opens_word = np.isin(a_groups, np.searchsorted(shared, word_ends[:-1]) + 1) | (a_groups == 0)
    signs = np.concatenate([np.where(a_first, np.where(opens_word, "\n", ";"), ","), np.where(b_first, "|", ",")])
    order = np.argsort(np.concatenate([2 * a_groups, 2 * b_groups + 1]), kind="stable")
    numbers = map(str, np.concatenate([a_ids, b_ids])[order].tolist())
    groups = "".join(chain.from_iterable(zip(signs[order].tolist(), numbers)))[1:].split("\n")
    return list(zip(a_numbers, b_numbers, groups, map(links.__getitem__, map(slice, [0, *link_ends], link_ends))))


def reaches_on(piece: str) -> bool:
    """Whether a piece holds the end of a word and what follows, be it a space or a sign."""
    return any(before != "▁" == after or before.isalpha() and after in CLOSING for before, after in pairwise(piece))


class WordAlignments(PerWord):
    """Alignment by word, each taken with a space before it; None where the second side doesn't give the text's own bytes."""

    def __init__(self, byte_level: str, sentencepiece_model: str):
        import sentencepiece
        from tokenizers import Tokenizer

        super().__init__(self.joined, most=300_000)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        self.first = Tokenizer.from_file(byte_level)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = second = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_model)
        pieces = [second.id_to_piece(i) for i in range(second.get_piece_size())]
        special = (second.is_control, second.is_unknown, second.is_byte)
        if any(reaches_on(piece) and not any(kind(i) for kind in special) for i, piece in enumerate(pieces)):
            raise ValueError("the model has pieces that reach over the end of a word")
        to_byte = {character: byte for byte, character in byte_characters().items()}
        tokens = self.first.get_vocab(with_added_tokens=False)
        self.first_bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.first_bytes[i] = bytes(map(to_byte.__getitem__, token))
        self.second_bytes = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = [np.array([len(t) for t in side], np.int64) for side in (self.first_bytes, self.second_bytes)]
        self.closings = PerWord(self.closing, most=100_000)

    def whole(self, words: Sequence[str]) -> Iterator[Aligned | None]:
        """The alignment of every word, from one call of each tokenizer."""
        texts = [f" {word}" for word in words]
        a = [found.ids for found in self.first.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.second.encode(list(words), num_threads=1)
        first, second = self.first_bytes.__getitem__, self.second_bytes.__getitem__
        same = [b"".join(map(first, x)) == b"".join(map(second, y)) == text.encode() for x, y, text in zip(a, b, texts)]
        found = iter(align([x for x, ok in zip(a, same) if ok], [y for y, ok in zip(b, same) if ok], *self.sizes))
        return (next(found) if ok else None for ok in same)

    def closing(self, signs: str) -> Aligned | None:
        (found,) = self.whole([f"a{signs}"])  # "a" is one token on both sides
        return found and (found[0] - 1, found[1] - 1, found[2].partition(";")[2], found[3][8:])

    def joined(self, word: str, fresh: Mapping[str, Aligned | None] = MappingProxyType({})) -> Aligned | None:
        """A word from its letters, which may be among the ``fresh`` ones, and the signs that close it."""
        letters = lettered(word)
        if letters == word:
            return next(self.whole([word]))
        head, tail = fresh[letters] if letters in fresh else self[letters], self.closings[word[len(letters) :]]
        return head and tail and (head[0] + tail[0], head[1] + tail[1], f"{head[2]};{tail[2]}", head[3] + tail[3])

    def learn(self, words: Iterable[str]) -> dict[str, Aligned | None]:
        """The alignments of all ``words``; those not met before are encoded together."""
        words = set(words)
        found = {word: self[word] for word in words if word in self or word in self.older}
        new = words - found.keys()
        letters = [word for word in set(map(lettered, new)) if word not in self and word not in self.older]
        fresh = dict(zip(letters, self.whole(letters)))
        found |= {word: fresh[word] if word in fresh else self.joined(word, fresh) for word in new}
        for word in new | fresh.keys():
            self.keep(word, fresh[word] if word in fresh else found[word])
        return found


def lettered(word: str) -> str:
    """The letters of a word without the signs that close it; the whole word if it holds anything else."""
    letters = word.rstrip(CLOSING)
    return letters if letters.isalpha() else word


@functools.cache
def word_alignments(byte_level: str, sentencepiece_model: str) -> WordAlignments:
    """One for each Python worker."""
    return WordAlignments(byte_level, sentencepiece_model)


def aligned_text(words: Sequence[str], known: dict[str, Aligned | None]) -> tuple:
    """Token numbers, groups, links, and each linked pair with its number of places, of the words of one text."""
    found = list(map(known.__getitem__, words))
    if not found or None in found:
        return 0, 0, 0, 0, "", [], []
    a, b, groups, links = zip(*found)
    groups, links = ";".join(groups), np.frombuffer(b"".join(links), np.int64)
    pairs, times = np.unique(links, return_counts=True)
    return sum(a), sum(b), groups.count(";") + 1, len(links), groups, pairs, times.astype(np.int32)


def aligned_texts(texts: Sequence[str | None], known: WordAlignments) -> Iterator[tuple]:
    """:func:`aligned_text` of every text, some at a time."""
    sizes = accumulate(len(text or "") for text in texts)
    for _, part in groupby(zip(sizes, texts), lambda placed: placed[0] // AT_ONCE):
        held = [BETWEEN_WORDS.split(text) if text else [] for _, text in part]
        found = known.learn(chain.from_iterable(held))
        yield from (aligned_text(words, found) for words in held)


def alignments(docs: DataFrame, byte_level: str, sentencepiece_model: str) -> DataFrame:
    """Align the tokens of two public tokenizers over every text, with a space before it.

    Side a is a byte-level tokenizers file, side b a sentencepiece model with
    byte fallback; both arguments are paths.  Returns one row for each row:
    ``doc_id``; ``n_a`` and ``n_b``, the tokens; ``n_groups``; ``n_links``,
    token pairs whose bytes overlap; ``groups`` as ``a1,a2|b1;a3|b2,b3``; and
    each distinct linked pair of ids in ``pairs`` (a times 2^32 plus b) with its
    places in ``times``.  A null or empty text, and one that side b changes, has
    no tokens.
    """

    @F.pandas_udf(ALIGNED)
    def work(texts: pd.Series) -> pd.DataFrame:
        known = word_alignments(byte_level, sentencepiece_model)
        names = ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
        return pd.DataFrame(list(aligned_texts(texts, known)), columns=names)

    return docs.select("doc_id", work("text").alias("_found")).select("doc_id", "_found.*")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows each id pair is linked (``docs``), and whether that is the most for its first id (``best``)."""
    counts = stage(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs")), "pairs")
    a = F.expr(f"pair div {PAIR}")
    most = counts.groupBy(a.alias("_a")).agg(F.max("docs").alias("_most"))  # one row for each id of a vocabulary
    return counts.withColumn("_a", a).join(F.broadcast(most), "_a").select("pair", "docs", (F.col("docs") == F.col("_most")).alias("best"))


def with_pair_counts(aligned: DataFrame, most_held: int = MOST_HELD) -> DataFrame:
    """``aligned`` (read from files) with ``count_sum`` and ``n_best`` in place of its pairs.

    ``count_sum`` adds up, over all links of a row, in how many rows the ids are
    linked; ``n_best`` counts the links whose ids are linked at least as often
    as any other pair with the same first id.

    The commonest pairs, ``most_held`` at most, are held by every task.  The
    others are joined by a shuffle; none of them is in more rows than the rarest
    held one, so no key is hot there.
    """
    counts = pair_counts(aligned)
    level = F.floor(F.log2("docs")).cast("int")
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # one row for each power of two
    sizes = np.cumsum([row["count"] for row in levels])
    held_levels = [row["level"] for row, size in zip(levels, sizes) if size <= most_held]
    lowest = 2 ** min(held_levels) if held_levels else 2**62
    held = counts.where(F.col("docs") >= lowest).toPandas().sort_values("pair")  # at most ``most_held`` rows
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(held[c].to_numpy() for c in ("pair", "docs", "best")))

    @F.pandas_udf("count_sum long, n_best long, rare array<struct<pair: long, times: int>>")
    def look_up(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        known, docs, best = shared.value
        rows = []
        for ids, n in zip(pairs, times):
            at = np.minimum(np.searchsorted(known, ids), max(len(known) - 1, 0))
            hit = known[at] == ids if len(known) else np.zeros(len(ids), bool)
            at, places = at[hit], n[hit].astype(np.int64)
            rare = [{"pair": p, "times": t} for p, t in zip(ids[~hit].tolist(), n[~hit].tolist())]
            rows.append((int((docs[at] * places).sum()), int(places[best[at]].sum()), rare))
        return pd.DataFrame(rows, columns=["count_sum", "n_best", "rare"])

    kept = [c for c in clear_names(aligned, "count_sum", "n_best").columns if c not in ("pairs", "times")]
    found = aligned.withColumn("_found", look_up("pairs", "times")).withColumn("_key", F.monotonically_increasing_id())
    found = stage(found.select(*kept, "_key", "_found.*"), "linked")
    rare = found.select("_key", F.inline("rare")).join(counts.where(F.col("docs") < lowest), "pair")
    more = rare.groupBy("_key").agg(F.sum(F.col("docs") * F.col("times")).alias("_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("_best"))
    added = {"count_sum": "_sum", "n_best": "_best"}
    return found.join(more, "_key", "left").select(*kept, *[(F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in added.items()])


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of two public tokenizers over all documents, with a digest of each document's groups."""
    files = (tokenizer_file(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = alignments(table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = with_pair_counts(stage(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
