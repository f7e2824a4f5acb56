"""Toxicity of documents after undoing disguises: leetspeak, stretched letters and letters spaced apart."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.common import crc_bucket, stage, table

#: Letters a sign may stand for.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
#: Natural log chances of the channel: a sign for a letter, a separator put in, a letter repeated.
SWAPPED, PUT_IN, STRETCHED = -1.0, -1.0, -0.5
#: Log chance of three letters never seen in a row.
UNSEEN = -12.0
#: Single characters, three or more in a row, each apart from the next.
SPACED = re.compile(r"(?<!\S)(?:\S[ \t]){2,}\S(?!\S)")
ENDS = ".,;:!?*#%&\"'()[]{}<>|=+-_/\\~^`"
#: Those signs at a word's ends that stand for no letter.
SIGNS_ONLY = "".join(c for c in ENDS if c not in LEET)
TRIPLE = re.compile(r"(.)\1\1")
DOUBLE = re.compile(r"([^\W\d_])\1")
#: Penalty on weights in the regression.
REGULARISED = 0.001
#: Words whose weight a task remembers at a time.
REMEMBERED = 300_000


class Deobfuscator:
    """Viterbi decoding of disguised words under a character trigram model of plain ones."""

    def __init__(self, trigrams: Mapping[str, int]):
        pairs = Counter()
        for gram, n in trigrams.items():
            pairs[gram[:2]] += n
        self.chances = {gram: math.log(n / pairs[gram[:2]]) for gram, n in trigrams.items()}

    @staticmethod
    def disguised(word: str) -> bool:
        return not word.isalpha() and any(c.isalpha() for c in word) or TRIPLE.search(word) is not None

    def decode(self, word: str, gaps: bool = False) -> str:
        """The likeliest plain word: each sign is a letter, a stand-in, a separator or a repetition.

        With ``gaps``, the word may also end, and the next one begin, after any letter.
        """
        paths = {"  ": (0.0, "")}  # by the last two letters
        for sign in word:
            following: dict[str, tuple[float, str]] = {}
            letters = [(sign, 0.0)] if sign.isalpha() else [(c, SWAPPED) for c in LEET.get(sign, "")]
            for last, (chance, text) in paths.items():
                steps = [(last[1] + c, chance + cost + self.chances.get(last + c, UNSEEN), text + c) for c, cost in letters]
                steps += [(last, chance + STRETCHED, text) for c, _ in letters if c == last[1]]
                if not sign.isalpha():
                    steps.append((last, chance + PUT_IN * (1 if sign not in LEET else 6), text))
                for state, total, longer in steps:
                    if state not in following or following[state][0] < total:
                        following[state] = (total, longer)
            if gaps:
                ended = [(chance + self.chances.get(last + " ", UNSEEN), text + " ") for last, (chance, text) in following.items() if last[1] != " "]
                following["  "] = max([*ended, following.get("  ", (-math.inf, ""))])
            paths = following
        return max((chance + self.chances.get(last + " ", UNSEEN), text) for last, (chance, text) in paths.items())[1]

    def restore(self, word: str) -> str:
        """A word without the punctuation around it, decoded if it looks disguised."""
        word = word.rstrip(ENDS + "$").lstrip(ENDS)
        return self.decode(word) if self.disguised(word) else word

    def readings(self, word: str) -> set[str]:
        """What a word may stand for.

        Signs at its ends may be punctuation or letters, and a doubled letter may
        be meant or stretched, so both readings count.
        """
        plain = self.restore(word)
        found = {plain}
        inner = word.strip(SIGNS_ONLY)
        if inner != word.rstrip(ENDS + "$").lstrip(ENDS) and any(c.isalpha() for c in inner):
            found.add(self.decode(inner))
        if DOUBLE.search(plain):
            found.add(self.decode(plain))
        return found

    def chance(self, word: str) -> float:
        """Natural log chance of a plain word."""
        padded = f"  {word} "
        return sum(self.chances.get(padded[i : i + 3], UNSEEN) for i in range(len(padded) - 2))

    def words_of(self, text: str) -> set[str]:
        """Distinct lower-case words; letters spaced apart are put together and cut into the likeliest words.

        They are also taken whole, with and without the ones at the ends, which may be words.
        """
        text = text.lower()
        words = set(text.split())
        for run in SPACED.findall(text):
            letters = run[::2]
            words.update((letters, letters[1:], letters[:-1], *self.decode(letters, gaps=True).split()))
        return words


def _features(word: str) -> list[str]:
    """A word and its beginnings, under which it is known with other endings."""
    return [word + "$", *(word[:n] for n in range(4, min(len(word), 8) + 1))]


def _all_features(channel: Deobfuscator, word: str) -> set[str]:
    return {f for reading in channel.readings(word) for f in _features(reading)}


def _joined_weight(channel: Deobfuscator, weights: Mapping[str, float], first: str, second: str) -> float:
    """Weight of two neighbouring fragments as one word, if that is likelier than two words with a space between them."""
    word = first + second
    total = sum(weights.get(f, 0.0) for f in _features(word) if len(f) > len(first))
    return total if total > 0 and channel.chance(word) + PUT_IN > channel.chance(first) + channel.chance(second) else 0.0


def _trigrams(texts: DataFrame, most: int) -> dict[str, int]:
    """The commonest letter trigrams of plain words, a space at both ends."""

    def grams_of(words: Counter) -> pa.RecordBatch:
        grams = Counter()
        for word, n in words.items():
            word = word.strip(ENDS)
            if word.isalpha() and not TRIPLE.search(word):
                padded = f"  {word} "
                for i in range(len(padded) - 2):
                    grams[padded[i : i + 3]] += n
        return pa.RecordBatch.from_arrays([pa.array(grams.keys(), pa.string()), pa.array(grams.values(), pa.int64())], ["gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter()  # equal words are taken apart once
        for batch in batches:
            for text in batch.column(0):
                words.update((text.as_py() or "").lower().split())
                if len(words) > REMEMBERED:
                    yield grams_of(words)
                    words.clear()
        yield grams_of(words)

    counted = texts.select("text").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r["gram"]: r["n"] for r in counted.orderBy(F.desc("n"), "gram").limit(most).collect()}


def _weights(labelled: DataFrame, channel: Deobfuscator, evidence: float, most: int) -> tuple[dict[str, float], float]:
    """Weight of each telling feature in a logistic regression, and its intercept.

    Features are preselected by how surprising their surplus in toxic texts is;
    the regression then tells a toxic word from harmless ones that begin alike.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[f for w in channel.words_of(t or "") for f in _all_features(channel, w)] for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), batch.column(1)], ["features", "toxic"])

    sizes = labelled.agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")).first()
    bad, good = sizes["bad"] or 0, sizes["all"] - (sizes["bad"] or 0)
    if not bad or not good:
        return {}, -3.0
    share = bad / (bad + good)
    seen = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(features, "features array<string>, toxic int")
    each = seen.select("toxic", F.explode(F.array_distinct("features")).alias("feature"))
    counts = each.groupBy("feature").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    part = F.col("a") / (F.col("a") + F.col("b"))
    surprise = F.col("a") * F.log(part / share) + F.when(F.col("b") > 0, F.col("b") * F.log((1 - part) / (1 - share))).otherwise(0)
    telling = [r["feature"] for r in counts.filter((part > share) & (surprise > evidence)).orderBy(surprise.desc(), "feature").limit(most).collect()]
    if not telling:
        return {}, math.log(bad / good)
    vectors = stage(CountVectorizerModel.from_vocabulary(telling, "features", "vector").transform(seen).select("toxic", "vector"), "vectors")
    fitted = LogisticRegression(featuresCol="vector", labelCol="toxic", regParam=REGULARISED, elasticNetParam=0.5, maxIter=60).fit(vectors)
    return {f: float(w) for f, w in zip(telling, fitted.coefficients) if w}, float(fitted.intercept)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, evidence: float = 16.0, most: int = 20_000, trigrams: int = 200_000) -> DataFrame:
    """Score every document (``doc_id``, ``text``) for toxicity as ``labels`` (``doc_id``, ``toxic``) mark it.

    Words that look disguised are decoded by a noisy channel; a logistic
    regression then weighs each text's distinct words, by the word itself and by
    its beginnings of four to eight letters.  Features enter it if their surplus
    in toxic texts has a log likelihood ratio over ``evidence``.  Two neighbouring
    fragments count as one word where the letter model finds that likelier.  The
    letter model counts all documents and keeps the commonest ``trigrams``.  The
    weights, at most ``most``, are learned from at most ``sample`` labelled
    documents, chosen by a hash of their id.

    Returns ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for
    every row.  Null and empty texts have the score of a text without telling
    words.  Labels without a value are left out.
    """
    spark = docs.sparkSession
    chosen = labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    labelled = stage(docs.select("doc_id", "text").join(F.broadcast(stage(chosen, "labels")), "doc_id"), "labelled")  # at most ``sample`` rows
    channel = Deobfuscator(_trigrams(docs, trigrams))
    weights, usual = _weights(labelled, channel, evidence, most)
    model = spark.sparkContext.broadcast((channel, weights, usual))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        channel, weights, usual = model.value
        known: dict[str, float] = {}

        def weight(word: str) -> float:
            known[word] = found = sum(weights.get(f, 0.0) for f in _all_features(channel, word))
            return found

        # Only pairs whose joined beginning has a weight are looked at closely.
        begins = {f[:4].rstrip("$") for f, w in weights.items() if w > 0}

        def joined(text: str) -> float:
            words = text.lower().split()
            pairs = {(a, b) for a, b in zip(words, words[1:]) if len(a) < 8 and (a + b)[:4] in begins and a.isalpha()}
            return sum(_joined_weight(channel, weights, a, b.rstrip(ENDS)) for a, b in pairs)

        for batch in batches:
            scores = []
            for text in batch.column(1):
                text = text.as_py() or ""
                total = usual + joined(text) + sum(known[w] if w in known else weight(w) for w in channel.words_of(text))
                scores.append(1 / (1 + math.exp(-max(-30.0, min(total, 30.0)))))
                if len(known) > REMEMBERED:
                    known.clear()
            predicted = pa.array([int(s >= 0.5) for s in scores], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), predicted], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one label in five, by a checksum of the id, is held out of the training."""
    held_out = crc_bucket(F.col("doc_id"), 5) == 0
    labels = table(spark, data_dir, "labels").filter(~held_out)
    return score_toxicity(table(spark, data_dir, "documents"), labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")
