"""Main text of web pages, by their markup and by page differencing: what pages of a site share belongs to the site."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolog.llm.common import global_positions, small_enough, stage, table

#: A comment or declaration, or a tag with its name and attributes.  What a cut-off page leaves open runs to its end.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|<(?:/|[a-zA-Z])[^>]*(?:>|\Z)|</?\Z""", re.DOTALL)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Different pages a host needs before a line that all of them share counts as the site's, even inside marked articles.
SITE_PAGES = 10
# HTML elements by what they do to text.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr br".split())
CHROME = set("nav footer aside form head script style noscript template iframe svg math canvas object button select textarea title dialog menu audio video".split())
#: Words in a class, id or role that mark what is not part of the article.
NOT_ARTICLE = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices alert gdpr popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer comment comments reply replies disqus share sharing social related recommended newsletter subscribe signup".split()
)


def page_blocks(page: str) -> tuple[bool, list[str]]:
    """Whether the page marks its article, and the blocks of text in it, or of the whole page without clear surroundings."""
    open_tags: list[tuple[str, bool, bool]] = []  # (name, in surroundings, in an article)
    places: dict[str, list[int]] = defaultdict(list)  # of the open tags of each name
    blocks: dict[bool, list[str]] = {True: [], False: []}
    inline: list[str] = []
    marked = False
    hidden = article = False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(inline)).split())
        inline.clear()
        if text:
            blocks[article].append(text)

    def close_from(place: int) -> None:
        for name, *_ in open_tags[place:]:
            places[name].pop()
        del open_tags[place:]

    at = 0
    while at < len(page):
        found = MARKUP.search(page, at)
        start = found.start() if found else len(page)
        if not hidden and start > at:
            inline.append(page[at:start])
        if not found:
            break
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        elif name == "br":
            inline.append(" ")
        if found[1]:
            if places[name]:
                close_from(places[name][-1])
        elif name not in VOID:
            if name not in INLINE and places["p"]:  # a block ends an open paragraph
                close_from(places["p"][0])
            outer_hidden, outer_article = open_tags[-1][1:] if open_tags else (False, False)
            words = set(re.findall("[a-z]+", " ".join(map("".join, NAMES.findall(found[3]))).lower())) if found[3] else set()
            surroundings = name in CHROME or name == "header" and not outer_article or not words.isdisjoint(NOT_ARTICLE) and name not in ("html", "body")
            is_article = outer_article or not (outer_hidden or surroundings) and (name in ("article", "main") or "main" in words and "role" in found[3])
            marked |= is_article
            places[name].append(len(open_tags))
            open_tags.append((name, outer_hidden or surroundings, is_article))
            if name in RAW:  # text up to its own end tag, whatever it holds
                closing = re.compile(rf"</{name}(?=[\s/>]|\Z)", re.IGNORECASE).search(page, at)
                at = closing.start() if closing else len(page)
        hidden, article = open_tags[-1][1:] if open_tags else (False, False)
    end_block()
    return marked, blocks[marked]


def _subsequence(lines: Sequence[str], places: dict[str, list[int]]) -> set[int]:
    """Places in ``lines`` of a longest common subsequence; ``places`` are those of each line in the other text, last first."""
    ends: list[int] = []  # smallest last place in the other text for each length
    links: list[tuple] = []
    for i, line in enumerate(lines):
        for j in places.get(line, ()):
            length = bisect_left(ends, j)
            link = (i, links[length - 1] if length else None)
            if length == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[length], links[length] = j, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def _common_lengths(lines: Sequence[str], others: Sequence[str]) -> list[int]:
    """Length of the longest common subsequence of ``lines`` with every beginning of ``others``, a bit for each of these lines."""
    holds: dict[str, int] = defaultdict(int)
    for j, other in enumerate(others):
        holds[other] |= 1 << j
    everything = steps = (1 << len(others)) - 1
    for line in lines:
        met = steps & holds.get(line, 0)
        steps = ((steps + met) | (steps - met)) & everything
    grows = bin(steps | 1 << len(others))[:2:-1]  # a zero where one more line is shared
    return list(accumulate((bit == "0" for bit in grows), initial=0))


def shared_lines(lines: Sequence[str], others: Sequence[str]) -> set[int]:
    """Places in ``lines`` of a longest common subsequence with ``others``.

    Where lines repeat so often that the pairs of equal ones outnumber the lines
    by far, the texts are halved at the best place first, so neither time nor
    memory grows with the number of pairs.
    """
    found: set[int] = set()
    parts = [(0, len(lines), 0, len(others))]
    while parts:
        first, last, start, end = parts.pop()
        mine, theirs = lines[first:last], others[start:end]
        places = defaultdict(list)
        for j in range(len(theirs) - 1, -1, -1):
            places[theirs[j]].append(j)
        if len(mine) < 2 or sum(len(places.get(line, ())) for line in mine) <= 20 * (len(mine) + len(theirs)):
            found.update(first + i for i in _subsequence(mine, places))
            continue
        half = len(mine) // 2
        ahead, behind = _common_lengths(mine[:half], theirs), _common_lengths(mine[half:][::-1], theirs[::-1])
        cut = max(range(len(theirs) + 1), key=lambda j: ahead[j] + behind[len(theirs) - j])
        parts += [(first, first + half, start, start + cut), (first + half, last, start + cut, end)]
    return found


def divided_lines(lines: Sequence, neighbours: Sequence[tuple[str, Sequence]], path: str) -> tuple[list, list]:
    """The page's own lines, and those it shares, in order, with the neighbour whose path is nearest."""
    if not neighbours:
        return list(lines), []
    _, other = max(neighbours, key=lambda n: len(commonprefix([n[0], path])))
    shared = shared_lines(lines, other)
    return [line for i, line in enumerate(lines) if i not in shared], [lines[i] for i in sorted(shared)]


def compared_pages(pages: DataFrame, part: str, name: str) -> DataFrame:
    """Compare every different page of a host (``host``, ``path``, ``lines``, ``digest``) with the one whose path is nearest.

    Returns ``host``, ``digest`` and ``lines``: the page's ``own`` or its
    ``shared`` ones, as ``part`` says.
    """
    kind = pages.schema["lines"].dataType
    distinct = pages.groupBy("host", "digest").agg(F.min("path").alias("path"), F.first("lines").alias("lines"), F.lit(1).alias("_one"))
    placed = stage(global_positions(distinct, ["host", "path", "digest"], "_one", f"{name}-pages").drop("before", "total"), f"placed-{name}")

    def beside(step: int, name: str) -> DataFrame:
        return placed.select((F.col("index") - step).alias("index"), "host", F.struct("path", "lines").alias(name))

    compared = placed.join(beside(-1, "previous"), ["index", "host"], "left").join(beside(1, "next"), ["index", "host"], "left")

    def difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.select(["path", "lines", "previous", "next"]).to_pylist():
                neighbours = [(n["path"], n["lines"]) for n in (row["previous"], row["next"]) if n]
                own, shared = divided_lines(row["lines"], neighbours, row["path"])
                found.append(own if part == "own" else shared)
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("digest"), pa.array(found, batch.schema.field("lines").type)], ["host", "digest", "lines"])

    wanted = compared.select("host", "digest", "path", "lines", "previous", "next")
    return stage(wanted.mapInArrow(difference, f"host string, digest binary, lines {kind.simpleString()}"), f"{part}-lines")


def site_lines(articles: DataFrame) -> DataFrame:
    """Hashes of the lines that all different articles of a host share with their neighbours: ``host``, ``site``.

    Articles may well have a line in common.  One that stands in each of
    ``SITE_PAGES`` or more, in the same order, is the site's.
    """
    shared = compared_pages(articles, "shared", "articles")
    hosts = shared.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= SITE_PAGES)
    lines = shared.select("host", F.explode(F.array_distinct("lines")).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("pages"))
    return stage(lines.join(hosts, ["host", "pages"]).groupBy("host").agg(F.collect_list("line").alias("site")), "site-lines")  # no more than a page has


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page (``page_id``, ``url``, ``html``), one line for each block.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments go by their elements and class names; where the page marks its
    article, so does all that is outside it.  Then the page is compared with a
    different page of the same host whose URL path is nearest.  Where no article
    is marked, text lines that both have in the same order belong to the site,
    not to the page, and are deleted.  Marked articles lose only lines that all
    articles of the host share, see :func:`site_lines`.  Pages of a host with
    the same lines are compared once, at the first of their paths, and all get
    the result.

    Returns ``page_id``, ``url``, ``text`` (empty if there is none) and
    ``n_chars`` for every row.  A null page has no text; pages without a URL
    form a host of their own.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(p.as_py() or "") for p in batch.column(2)]
            texts = ["\n".join(b) if m else None for m, b in found]
            lines = [None if m else b for m, b in found]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(lines, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "lines"])

    parsed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    parsed = stage(parsed.mapInArrow(parse, "page_id long, url string, text string, lines array<string>"), "pages")

    address = F.regexp_replace(F.coalesce("url", F.lit("")), "^[a-zA-Z][a-zA-Z0-9+.-]*://|[?#].*$", "")
    host, path = F.lower(F.substring_index(address, "/", 1)), F.regexp_extract(address, "/.*", 0)
    placed = parsed.withColumns({"host": host, "path": path})
    digest = F.unhex(F.sha2(F.to_json(F.struct("lines")), 256)).alias("digest")

    open_pages = placed.filter("text is null").select("page_id", "url", "host", "path", "lines", digest)
    own = compared_pages(open_pages, "own", "open").select("host", "digest", F.array_join("lines", "\n").alias("text"))

    articles, text_lines = placed.filter("text is not null"), F.split("text", "\n")
    hashed = articles.where("text <> ''").select("host", "path", F.transform(text_lines, lambda line: F.xxhash64(line)).alias("lines"))
    site = site_lines(hashed.select("*", digest))
    kept = F.array_join(F.filter(text_lines, lambda line: ~F.array_contains("site", F.xxhash64(line))), "\n")
    texts = articles.join(small_enough(site), "host", "left").select("page_id", "url", F.when(F.col("site").isNull(), F.col("text")).otherwise(kept).alias("text"))

    texts = texts.unionByName(open_pages.join(own, ["host", "digest"]).select("page_id", "url", "text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return main_text(table(spark, data_dir, "pages"))
