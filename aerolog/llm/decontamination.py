"""Find benchmark questions in documents, also when their numbers, names or units were changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.common import small_enough, stage, table

#: Typed placeholders: private-use characters, which no word contains.
NAME, NUMBER, UNIT = "\ue000", "\ue001", "\ue002"
UNITS = (
    "mm cm dm km m mg kg g t ml cl dl l ms s sec min h hr hrs kb mb gb tb hz khz mhz ghz w kw mw v a j kj cal kcal pa bar psi "
    "mph kmh in ft yd mi oz lb lbs usd eur gbp cents dollars euros pounds meters metres miles feet inches grams kilograms "
    "liters litres seconds minutes hours days weeks months years percent degrees"
).split()
_DIGITS = r"\d+(?:[.,:/]\d+)*"
_PLAIN = rf"\p{{L}}+|{_DIGITS}|[%°€£+=*/×÷^<>−]|(?<= )-(?= )"  # words, numbers and signs of arithmetic
_NAMES = r"\p{Lu}(?<=[\p{L}\p{N},;] \p{Lu})\p{L}*"  # a capital inside a sentence
_MEASURES = rf"({_DIGITS})\s?(?i:({'|'.join(sorted(UNITS, key=lambda u: (-len(u), u)))})(?!\p{{L}})|([%°€£]))"


def _marked(text: Column, keep_values: bool) -> Column:
    """The text in lower case with placeholders for names, numbers and units, each before its value if that is kept."""
    name, number, unit = (f" {NAME}$0", f" {NUMBER}$0", f" {NUMBER}$1 {UNIT}$2$3 ") if keep_values else (NAME, f" {NUMBER} ", f" {NUMBER} {UNIT} ")
    text = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{NAME}-{UNIT}]", " ")
    text = F.regexp_replace(F.regexp_replace(text, _NAMES, name), _MEASURES, unit)
    return F.lower(F.regexp_replace(text, rf"(?<![{NUMBER}\d.,:/]){_DIGITS}", number))


def template_tokens(text: Column) -> Column:
    """The text's words, with one placeholder for each name, number and unit."""
    return F.filter(F.split(_marked(text, False), rf"[^\p{{L}}{NAME}-{UNIT}]+"), lambda w: w != "")


def valued_tokens(text: Column) -> Column:
    """The same tokens, with the value behind each placeholder."""
    pattern = rf"[{NAME}{UNIT}]\p{{L}}+|{UNIT}[%°€£]|{NUMBER}{_DIGITS}|\p{{L}}+"
    return F.regexp_extract_all(_marked(text, True), F.lit(pattern), F.lit(0))


def plain_tokens(text: Column) -> Column:
    """The text's words, numbers and arithmetic signs in lower case, without placeholders."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_PLAIN), F.lit(0))


def _is_slot(token: Column) -> Column:
    return token.substr(1, 1).isin(NAME, NUMBER, UNIT)


def _template(tokens: Column) -> Column:
    return F.transform(tokens, lambda w: F.when(_is_slot(w), w.substr(1, 1)).otherwise(w))


def _starts(tokens: Column, words: int) -> Column:
    """First positions (from 1) of all windows; none in a shorter text."""
    return F.when(F.size(tokens) >= words, F.sequence(F.lit(1), F.size(tokens) - words + 1)).otherwise(F.array().cast("array<int>"))


def _valued_windows(rows: DataFrame, key: str, words: int) -> DataFrame:
    """``(key, at, window, values)`` of every window of ``words`` tokens."""
    tokens = rows.select(key, valued_tokens(F.col("text")).alias("tokens"))
    tokens = tokens.withColumn("template", _template(F.col("tokens")))
    starts = tokens.select(key, "tokens", "template", F.explode(_starts(F.col("tokens"), words)).alias("at"))
    return starts.select(key, "at", F.xxhash64(F.slice("template", F.col("at"), words)).alias("window"), F.slice("tokens", F.col("at"), words).alias("values"))


def _hashes(tokens: str, words: int) -> Column:
    """The hash of every window of ``words`` tokens."""
    return F.transform(_starts(F.col(tokens), words), lambda i: F.xxhash64(F.slice(tokens, i, words)))


def _whole_items(benchmark: DataFrame, words: int, least: int) -> DataFrame:
    """``(item_id, length, window, whole)``: hashes of the first ``words`` plain tokens and of all of them."""
    items = benchmark.select("item_id", plain_tokens(F.col("text")).alias("tokens")).filter(F.size("tokens") >= least)
    return items.select("item_id", F.size("tokens").alias("length"), F.xxhash64(F.slice("tokens", 1, words)).alias("window"), F.xxhash64("tokens").alias("whole"))


def _whole_copies(docs: DataFrame, whole: DataFrame, lengths: list[int]) -> DataFrame:
    """``(doc_id, item_id, length)`` of the items that a document holds from first to last token, values included.

    Where a document has the beginning of an item, the hash of as many tokens
    as the item has decides.  Items that begin alike are told apart by that
    hash, so no document is paired with all of them.
    """
    docs = docs.select("doc_id", plain_tokens(F.col("text")).alias("tokens"))
    windows = [F.arrays_zip(_starts(F.col("tokens"), n).alias("at"), _hashes("tokens", n).alias("window")) for n in lengths]
    begun = docs.select("doc_id", F.explode(F.concat(*windows)).alias("begun")).select("doc_id", "begun.at", "begun.window")
    begun = begun.join(small_enough(whole.select("window", "length").distinct()), "window")
    begun = begun.groupBy("doc_id").agg(F.collect_set(F.struct("at", "length")).alias("begun"))
    spans = F.transform("begun", lambda b: F.struct(b["length"].alias("length"), F.xxhash64(F.slice("tokens", b["at"], b["length"])).alias("whole")))
    held = docs.join(begun, "doc_id").select("doc_id", F.explode(F.array_distinct(spans)).alias("held")).select("doc_id", "held.*")
    return held.join(small_enough(whole.drop("window")), ["length", "whole"]).select("doc_id", "item_id", "length")


def contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 8, least_run: int = 13, least_whole: int = 4) -> DataFrame:
    """Which documents (``doc_id``, ``text``) hold which benchmark items (``item_id``, ``text``).

    Texts become templates: names, numbers and units turn into typed
    placeholders.  Windows of ``words`` template tokens are joined by their
    hash.  Matches of one document and item at the same offset form an
    alignment, which counts if its windows span ``least_run`` tokens, or all of
    a shorter item, and if its slots are consistent: wherever the item repeats
    a value, the document repeats the value it has in its place.  Windows with
    placeholders for more than half their tokens are too common to match on.

    Short items, items that are mostly placeholders, and copies in other
    letter case are found as a whole: all tokens with their values, in lower
    case and without placeholders.  Items of fewer than ``least_whole`` such
    tokens match nothing, as ordinary text holds them too.

    Returns ``doc_id``, ``item_id``, ``matched_windows`` and ``changed_slots``
    (values that differ from the item's), one row per document and item.  Null
    and empty texts and documents without an id match nothing.
    Repeated rows of one ``doc_id`` count as one document.
    """
    items = _valued_windows(benchmark.select("item_id", "text"), "item_id", words)
    items = stage(items.filter(F.size(F.filter("values", _is_slot)) <= words // 2).distinct(), "item-windows")
    whole = stage(_whole_items(benchmark, words, least_whole), "whole-items")
    short = whole.filter(F.col("length") < words).select("length").distinct().collect()  # fewer than ``words`` numbers
    lengths = [*sorted(r.length for r in short), words]
    hashes = small_enough(stage(items.select("window").union(whole.select("window")).distinct(), "item-hashes"))

    tokens = docs.select("doc_id", template_tokens(F.col("text")).alias("tokens"), plain_tokens(F.col("text")).alias("plain"))
    windows = F.concat(_hashes("tokens", words), *[_hashes("plain", n) for n in lengths])
    exploded = tokens.select("doc_id", F.explode(F.array_distinct(windows)).alias("window"))
    suspects = small_enough(stage(exploded.join(hashes, "window", "left_semi").select("doc_id").distinct(), "suspects"))
    suspected = docs.select("doc_id", "text").join(suspects, "doc_id", "left_semi")

    found = _valued_windows(suspected, "doc_id", words)
    item = items.select("item_id", "window", F.col("at").alias("item_at"), F.col("values").alias("item_values"))
    sizes = items.groupBy("item_id").agg(F.countDistinct("at").alias("windows"))
    slots = F.filter(F.arrays_zip(F.col("item_values").alias("item"), F.col("values").alias("own")), lambda p: _is_slot(p["item"]))
    aligned = (
        found.join(small_enough(item), "window")
        .withColumn("slots", slots)
        .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("offset"))
        .agg(F.count_distinct("item_at").alias("matched_windows"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    )
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda p: p["item"])))
    long_enough = F.col("matched_windows") >= F.least(F.col("windows"), F.lit(least_run - words + 1))
    changed = F.size(F.filter("slots", lambda p: p["item"] != p["own"]))
    by_template = aligned.join(sizes, "item_id").filter(consistent & long_enough).select("doc_id", "item_id", "matched_windows", changed.alias("changed"))
    copies = _whole_copies(suspected, whole, lengths)
    copies = copies.select("doc_id", "item_id", F.greatest(F.col("length") - words + 1, F.lit(1)).cast("long").alias("matched_windows"), F.lit(0).alias("changed"))
    best = F.max(F.struct("matched_windows", (-F.col("changed")).alias("changed"))).alias("best")
    return (
        by_template.unionByName(copies)
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.matched_windows", (-F.col("best.changed")).alias("changed_slots"))
    )


def decontaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` (unique ``key``) without the documents that hold a benchmark item."""
    found = contaminated(docs.select(F.col(key).alias("doc_id"), "text"), benchmark, **options)
    found = stage(found.select(F.col("doc_id").alias(key)).distinct(), "contaminated")
    return docs.join(small_enough(found), key, "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
