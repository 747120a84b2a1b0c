"""Main text of web pages by deducing each site's template.

Pages of one host come from one template. A token is an element with its path of
tags and classes. Tokens that occur equally often on every page of a host share
an occurrence vector and form an equivalence class; classes nest as their paths
do and make up the template, and what stands between their tokens are its slots.
A slot that reads the same on different pages belongs to the template too. The
deepest element that occurs once a page and holds all the remaining text is the
article.

Occurrence vectors are compared by digests that add up over pages, so a host
with very many pages is never gathered in one task.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.blocks import stage

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_WORDS = re.compile(r"[a-z]+")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr output q ruby rb rp rt s samp"
    " small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe xmp noframes".split())
#: Elements that never hold the article.
_ASIDE = frozenset("head nav footer aside form button select dialog menu template svg object canvas audio video".split())
#: Words in classes, ids and roles that say the same.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup"
    " promo related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Names that tell how a page is laid out, like "has-sidebar"; they don't say that the element is a sidebar.
_LAYOUT = re.compile(r"(?<![^\s])(?:has|no|with|without)[-_]\S+")
_ARTICLE = re.compile(r">(?:article|main)\b")
#: Whether text is read: always, never, or only if it turns out to be the page's article inside a wrapper.
_READ, _DROPPED, _WRAPPED = range(3)


class Block(NamedTuple):
    """A run of text without a block element's border in it, and the path of the element around it."""

    path: str
    text: str


def page_blocks(page: str) -> tuple[list[Block], Counter[str]]:
    """Text blocks outside menus, notices and the like, and how often each element path opens.

    Unclosed and wrongly nested elements are read as browsers do: an end tag
    closes what is open inside its element, and one without a start is ignored.
    An article inside a menu or the like is read if it is the page's only one,
    since the element around it is then a wrapper of the page.
    """
    blocks: list[Block] = []
    opened: Counter[str] = Counter()
    stack: list[tuple[str, str, int]] = [("", "", _READ)]
    wrapped: set[int] = set()
    articles = 0
    parts: list[str] = []
    lower = ""

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            if stack[-1][2] == _WRAPPED:
                wrapped.add(len(blocks))
            blocks.append(Block(stack[-1][1], text))

    at = 0
    while m := _TAG.search(page, at):
        if stack[-1][2] != _DROPPED:
            parts.append(page[at:m.start()])
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name:
            continue
        if name in _INLINE and stack[-1][0] == name:
            # In an advert or the like that is an inline element.
            if m[1] or m[4]:
                stack.pop()
            else:
                stack.append(stack[-1])
            continue
        if name in _INLINE and not _NAMED.search(m[3] or m[6] or ""):
            continue
        if name == "br":
            parts.append(" ")
            continue
        if m[1] or m[4]:
            if any(name == x[0] for x in stack):
                if name not in _INLINE:
                    flush()
                while stack[-1][0] != name:
                    stack.pop()
                stack.pop()
            continue
        if name in _RAW:
            lower = lower or page.lower()
            end = lower.find("</" + name, at)
            at = len(page) if end < 0 else end
            continue
        attributes = m[3] or m[6] or ""
        names = [(n[1] or n[2] or n[3] or "").lower() for n in _NAMED.finditer(attributes)]
        words = {w for n in names for w in _NAME_WORDS.findall(n)}
        named_aside = bool(words & _ASIDE_WORDS) and any(
            w in _ASIDE_WORDS for n in names for w in _NAME_WORDS.findall(_LAYOUT.sub("", n)))
        if name in _INLINE:
            if named_aside:
                stack.append((name, stack[-1][1], _DROPPED))
            continue
        flush()
        if name == "p" or name in ("li", "td", "th", "tr", "dt", "dd", "option"):
            # These end where the next of their kind begins.
            if stack[-1][0] == name:
                stack.pop()
        elif stack[-1][0] == "p":
            stack.pop()
        path = f"{stack[-1][1]}>{name}" + "".join(f".{w}" for w in sorted(words)[:4])
        opened[path] += 1
        if name in _VOID:
            continue
        # A form right below the body is the frame of the whole page.
        framing = name == "form" and stack[-1][0] in ("", "html", "body")
        aside = name in _ASIDE and not framing or name == "header" and not _ARTICLE.search(path) or (
            named_aside and name not in ("html", "body", "article", "main"))
        read = _DROPPED if aside else stack[-1][2]
        if name in ("article", "main") and not _ARTICLE.search(stack[-1][1]):
            if read == _READ:
                articles += 2
            elif not named_aside:
                articles += 1
                read = _WRAPPED
        stack.append((name, path, read))
    if stack[-1][2] != _DROPPED:
        parts.append(page[at:])
    flush()
    if articles != 1:
        blocks = [b for i, b in enumerate(blocks) if i not in wrapped]
    return blocks, opened


def _inside(path: str, outer: str) -> bool:
    return path == outer or path.startswith((outer + ">", outer + "."))


def site_template(tokens: list[dict]) -> tuple[str, list[str]]:
    """The article's path and the paths of constant slots, from the token counts of one host.

    Each token has ``path, pages, opened, vector, chars, texts``: the pages with
    it, its occurrences, the digest of its occurrence vector, the letters of
    text right in it, and whether that text differs between pages. Pages with
    the same text count once, since copies of a page don't show what is constant.
    """
    pages = max(t["pages"] for t in tokens)
    tokens = [t for t in tokens if t["opened"] or t["chars"]]
    classes: dict[str, list[dict]] = {}
    for t in tokens:
        classes.setdefault(t["vector"], []).append(t)
    constant = [t["path"] for t in tokens
                if t["chars"] and not t["varies"] and t["pages"] >= 3 and 2 * t["pages"] > pages
                and not _ARTICLE.search(t["path"])]
    text = {t["path"]: t["chars"] for t in tokens if t["path"] not in constant}
    # A valid class stands on most pages and nests in the classes before it. Its
    # tokens that occur once a page frame the slots of the template.
    valid = sorted((c for c in classes.values() if 2 * c[0]["pages"] >= pages), key=lambda c: min(len(t["path"]) for t in c))
    template: list[dict] = []
    for members in valid:
        if not template or all(any(_inside(t["path"], outer["path"]) for outer in [*template, *members] if outer is not t)
                               or t["path"].count(">") == 1 for t in members):
            template += members
    frames = [t["path"] for t in template if t["opened"] == t["pages"]]
    article, total = "", sum(text.values())
    for path in sorted(frames, key=len):
        held = sum(n for p, n in text.items() if _inside(p, path))
        if _inside(path, article) and not _ARTICLE.search(article) and total and held == total:
            article = path
    # A frame below the last container is a single block, like a lone paragraph.
    while article and not _ARTICLE.search(article) and re.search(r">(?:p|h[1-6]|li|td|pre|blockquote)[^>]*$", article):
        article = article.rpartition(">")[0]
    return article, constant


def main_text(page: str, article: str = "", constant: list[str] | tuple[str, ...] = ()) -> str:
    """The article of a page: its blocks, joined by empty lines."""
    blocks, _ = page_blocks(page)
    blocks = [b for b in blocks if b.path not in constant]
    marked = [b for b in blocks if _ARTICLE.search(b.path)]
    framed = [b for b in blocks if _inside(b.path, article)] if article else []
    chosen = (framed or marked if _ARTICLE.search(article) else marked or framed) or blocks
    return "\n\n".join(b.text for b in chosen)


_COUNTED = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())


def _host() -> Column:
    """The host of ``url`` in lower case; empty if there is none, so that such pages share a template."""
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))


def site_templates(pages: DataFrame) -> DataFrame:
    """``(host, article, constant)`` for every host of ``pages (url, html)``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                blocks, opened = page_blocks(source.as_py() or "")
                texts: dict[str, list[str]] = {}
                for b in blocks:
                    texts.setdefault(b.path, []).append(b.text)
                content = "\0".join(x for b in blocks for x in b).encode("utf-8", "surrogatepass")
                page = int.from_bytes(blake2b(content, digest_size=8).digest(), "little", signed=True)
                # The empty path stands for the page itself.
                for path in opened.keys() | texts.keys() | {""}:
                    held = texts.get(path, [])
                    rows.append((host, path, page, opened[path], sum(map(len, held)), crc32("\n".join(held).encode())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 6, _COUNTED, strict=True)],
                ["host", "path", "page", "opened", "chars", "text"])

    def deduced(site: pa.Table) -> pa.Table:
        article, constant = site_template(site.to_pylist())
        return pa.table({"host": site.column("host").slice(0, 1), "article": [article],
                         "constant": pa.array([constant], pa.list_(pa.string()))})

    located = pages.select(_host().alias("host"), F.col("html").cast("string"))
    tokens = located.mapInArrow(
        counted, "host string, path string, page long, opened long, chars long, text long")
    tokens = tokens.groupBy("host", "path", "page").agg(*(F.max(c).alias(c) for c in ("opened", "chars", "text")))
    stats = tokens.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.sum("opened").alias("opened"), F.sum("chars").alias("chars"),
        F.sum(F.xxhash64("page", "opened").cast("decimal(20,0)")).cast("string").alias("vector"), (F.min("text") != F.max("text")).alias("varies"))
    return stats.groupBy("host").applyInArrow(deduced, "host string, article string, constant array<string>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` with the article of every row of ``pages (page_id, url, html)``.

    Blocks of text are joined by empty lines. White space in a block is one
    space and character references are decoded. A null or empty page, or one
    without text outside its menus, notices and the like, has an empty text.
    Repeated rows stay repeated and other columns are ignored.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(i).to_pylist() for i in (3, 4))
            texts = [main_text(page.as_py() or "", article or "", constant or ())
                     for page, article, constant in zip(batch.column(2), *columns, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    templates = stage(site_templates(pages), "site-templates")
    located = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"), _host().alias("host"))
    joined = located.join(templates, "host", "left").select("page_id", "url", "html", "article", "constant")
    return joined.mapInArrow(
        extracted, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
