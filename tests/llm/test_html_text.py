"""Main text of pages with and without a marked article.  All pages are made up for the tests."""

from __future__ import annotations

import time
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from aerolog.llm.html_text import main_text, page_blocks, shared_lines

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><a href="/a">Menu</a></nav><header>Site</header><div class="ad">Buy</div>
<article><header><h1>Title &amp; more</h1></header><p><b>First\n  line<br><p>Second &lt;b&gt; <i>li</i>ne</p><!-- x <p>no</p> -->
<aside>Side</aside><form>Name <input></form><div class="user-comments"><p>Nice!</p></div><ul><li>One<li>Two</ul></article>
<footer>&copy; Me</footer></body></html>"""


def test_marked_articles():
    assert page_blocks(ARTICLE) == (True, ["Title & more", "First line", "Second <b> line", "One", "Two"])
    assert page_blocks("<article><p>Cut off &am") == (True, ["Cut off &am"])
    assert page_blocks("<article><p>Cut off</p><p cla") == (True, ["Cut off"])
    assert page_blocks("a < b and c > d") == (False, ["a < b and c > d"])
    assert page_blocks("<script>if (a</b>) {}") == (False, []) == page_blocks("")


def length_by_table(a, b) -> int:
    best = [0] * (len(b) + 1)
    for x in a:
        best = [0, *best[1:]]
        before = 0
        for j, y in enumerate(b, 1):
            before, best[j] = best[j], before + 1 if x == y else max(best[j], best[j - 1])
    return best[-1]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from("ab"), min_size=60, max_size=150), st.lists(st.sampled_from("abc"), min_size=60, max_size=150))
def test_subsequence_of_few_different_lines(a, b):
    found, rest = shared_lines(a, b), iter(b)
    assert len(found) == length_by_table(a, b) and all(a[i] in rest for i in sorted(found))


@settings(max_examples=80, deadline=None)
@given(st.lists(st.sampled_from("abc"), max_size=7), st.lists(st.sampled_from("abc"), max_size=7))
def test_longest_common_subsequence(a, b):
    def is_in(part):
        rest = iter(b)
        return all(x in rest for x in part)

    found = [a[i] for i in sorted(shared_lines(a, b))]
    assert is_in(found)
    assert not any(is_in(part) for part in combinations(a, len(found) + 1))


def test_often_repeated_lines_and_deep_pages_take_little_time():
    start = time.monotonic()
    lines, others = ["a", "b"] * 3000 + ["c"], ["b"] * 2500 + ["a"] * 2500 + ["c"]
    assert len(shared_lines(lines, others)) == len(shared_lines(others, lines)) == 3001  # b's, then a's, then c
    assert page_blocks("<div>" * 100_000 + "deep") == (False, ["deep"])
    assert time.monotonic() - start < 20


def test_copies_lose_the_lines_of_their_site_too(spark):
    page = "<html><body><div>Welcome</div><p>{}</p><div>All rights kept</div></body></html>"
    rows = [(i, f"http://a.org/x?copy={i}", page.format("same")) for i in range(5)] + [(9, "http://a.org/y", page.format("other"))]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [*((i, "same") for i in range(5)), (9, "other")]


def test_unmarked_pages_lose_the_lines_of_their_site(spark):
    page = "<html><body><div>Welcome</div><p>{}</p><div>All rights kept</div></body></html>"
    rows = [
        (1, "http://a.org/x/1", page.format("one")),
        (2, "http://a.org/x/2", page.format("two")),
        (3, "http://b.org/x/2", page.format("alone")),
        (4, "http://c.org/", page.format("copy")),
        (5, "http://c.org/?again", page.format("copy")),
        (6, None, None),
        (7, "http://a.org/x/3", ARTICLE),
        (7, "http://a.org/x/3", ARTICLE),
    ]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert texts[1] == "one" and texts[2] == "two" and texts[6] == ""
    assert texts[3] == "Welcome\nalone\nAll rights kept" and texts[4] == texts[5] == "Welcome\ncopy\nAll rights kept"
    assert texts[7].startswith("Title & more\nFirst line")
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_marked_articles_lose_lines_that_all_articles_of_the_site_share(spark):
    page = "<body><nav>Menu</nav><article><p>Share this story</p><p>{}</p><p>{}</p></article></body>"
    rows = [(i, f"http://a.org/{i}", page.format(f"story {i}", "a common line" if i else "the end")) for i in range(12)]
    rows += [(20 + i, f"http://b.org/{i}", page.format(f"story {i}", "a common line")) for i in range(3)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "story 0\nthe end"
    assert all(found[i] == f"story {i}\na common line" for i in range(1, 12))
    assert all(found[20 + i] == f"Share this story\nstory {i}\na common line" for i in range(3))  # too few to tell
