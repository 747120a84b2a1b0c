"""Main text of pages against a plain reading of their article element, and odd markup."""

from __future__ import annotations

import html
import re

import pytest

from roadflow.llm import queries
from roadflow.llm.html_text import extract_main_text, main_text


def article_of(page: str) -> str:
    inner = re.search(r"<article>(.*?)(?:</article>|<footer|\Z)", page or "", re.S)
    blocks = re.split(r"</?(?:p|h1|article)\b[^>]*>", inner[1]) if inner else []
    texts = (" ".join(html.unescape(re.sub(r"<[^>]*>", " " if "<br" in b else "", b)).split()) for b in blocks)
    return "\n\n".join(t for t in texts if t)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_page_texts(spark, folder, request):
    data = request.getfixturevalue(folder)
    pages = {(r.page_id, r.url): article_of(r.html) for r in spark.read.parquet(f"{data}/pages.parquet").collect()}
    got = queries.page_texts(spark, data).collect()
    assert {(r.page_id, r.url): r.text for r in got} == pages
    assert all(r.n_chars == len(r.text) for r in got)


# Made-up pages for the tests.
SITE = """<html><head><title>T</title></head><body><div>Welcome to our shop</div><div class=nav1><a>x</a></div>
<div class="content"><h2>Title {0}</h2><p>First {0} &lt;b&gt; &amp;amp; text<p>Second<br>line {0}</div>
<div class="x comments"><p>I disagree {0}</p></div><div>Call us today</div></body></html>"""


def test_template_without_semantic_elements(spark):
    pages = [(i, f"http://Shop.example/{i}", SITE.format(i)) for i in range(5)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    for r in extract_main_text(rows).collect():
        assert r.text == "Title {0}\n\nFirst {0} <b> &amp; text\n\nSecond line {0}".format(r.page_id)


def texts_of(spark, pages: list[str]) -> list[str]:
    rows = spark.createDataFrame([(i, f"http://a.example/{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in extract_main_text(rows).orderBy("page_id").collect()]


def test_copies_of_a_page_keep_their_text(spark):
    page = "<html><body><div class=content><p>Text {0}</p>{1}</div></body></html>"
    quote = page.format("q", "<blockquote>Only here</blockquote>")
    assert texts_of(spark, [quote] * 3) == ["Text q\n\nOnly here"] * 3
    mixed = [quote] * 3 + [page.format(i, "") for i in range(5)]
    assert texts_of(spark, mixed) == ["Text q\n\nOnly here"] * 3 + [f"Text {i}" for i in range(5)]


def test_wrappers_keep_the_article():
    article = "<article><p>Text</p><div class=share>Share it</div></article>"
    for start, end in (("<div class='has-sidebar'>", "</div>"), ("<div class='widget page'>", "</div>"), ("<div><form>", "</form></div>")):
        assert main_text(f"<body>{start}<nav>m</nav>{article}{end}<p>Call us</p></body>") == "Text"
    for start, end in (("<div class='no-sidebar'>", "</div>"), ("<form>", "</form>")):
        assert main_text(f"<body>{start}<nav>m</nav><div><p>Text</p></div><div class=sidebar>s</div>{end}</body>") == "Text"
    cards = "<div class=related><article>One</article><article>Two</article></div>"
    assert main_text(f"<body><div><p>Text</p></div>{cards}</body>") == "Text"
    assert main_text(f"<body>{article}<div class=related><article>One</article></div></body>") == "Text"


def test_text_beside_the_largest_element_is_kept(spark):
    page = "<html><body><p>Our shop</p><div class=page><h2>Title {0}</h2><div class=lead>Lead {0}</div><div class=body><p>{1}</p></div></div></body></html>"
    long = "Many words. " * 50
    assert texts_of(spark, [page.format(i, f"{long}{i}") for i in range(5)]) == [
        f"Title {i}\n\nLead {i}\n\n{long}{i}" for i in range(5)]


def test_odd_pages(spark):
    pages = [(1, None, None), (2, "x", ""), (3, "http://a.example", "plain &copy; text"), (4, "http://b.example", "<p>a<p>b</div></p>c"),
             (5, "http://c.example", "<script>if (a<b) '</p>'</script><nav>m</nav>"), (6, "http://d.example", "<p title='a>b'>x</p"),
             (7, "http://e.example", "<article><header><h1>T</h1></header><p>x <span class=ad>buy</span> y</p><form>f</form><!-- <p>z"),
             (7, "http://e.example", "<" * 20_000 + "<a \"" * 5_000)]
    rows = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, text int")
    got = [(r.page_id, r.text) for r in extract_main_text(rows).collect()]
    assert {i: t for i, t in got if i < 7} == {1: "", 2: "", 3: "plain © text", 4: "a\n\nb\n\nc", 5: "", 6: "x"}
    assert (7, "T\n\nx y") in got
    assert len(got) == len(pages)
    assert extract_main_text(rows.limit(0)).count() == 0


def test_deep_markup_is_read_in_linear_time():
    assert main_text("<div>" * 3_000 + "x" + "</div>" * 3_000) == "x"
