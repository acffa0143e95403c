"""Main text of web pages, by wrappers inferred for each host.

Pages of one host come from the same templates.  A page's tags form a stream
that is read as a union-free regular expression: items in order, each with text
that is constant or a slot, that may be missing (?) or repeat (+).  Aligning one
page after another with the expression turns mismatches into optional items,
repeats into groups and changing text into slots.  The finished wrapper tells
which part of the host's pages holds the article.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.session import cut_lineage
from stockyard.sources.tables import read_table

TOKEN = re.compile(
    r"<!--(?:>|->|.*?(?:-->|\Z))"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(/?)([a-z][a-z0-9:-]*+)([^>]*+)(?:>|\Z)",
    re.I | re.S,
)
MARKS = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of these kinds ends where the next one of the same group begins.
ENDS = {"p": "p", "li": "li", "dt": "dd", "dd": "dd", "tr": "tr", "td": "td", "th": "td", "option": "option"}
#: Elements that never belong to an article.
BESIDE = frozenset("head nav header footer aside form button select menu dialog object canvas audio video".split())
#: Words in class, id or role that name parts beside an article.
BESIDE_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer form header masthead menu modal nav navbar "
    "navigation newsletter notice notices notification pagination popup promo promoted promotion related replies reply search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Elements that hold a page or its article are beside nothing, whatever their marks say.
HOLDERS = frozenset("html body main article".split())
#: Constant texts are remembered up to this length; longer ones are slots.
CONSTANT = 80


def elements(html: str) -> Iterator[tuple[str, str, str]]:
    """The page as a stream of ("open", label, tag), ("close", "", tag) and ("text", text, "")."""
    at = 0
    for m in TOKEN.finditer(html):
        if m.start() > at:
            yield "text", html[at : m.start()], ""
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        if m[2] or m[5]:
            yield "close", "", tag
            continue
        attributes = m[4] or m[7] or ""
        marks = {w for x in MARKS.findall(attributes) for w in re.split(r"[^a-z]+", "".join(x).lower()) if w} if "=" in attributes else ()
        beside = tag in BESIDE or tag not in HOLDERS and not BESIDE_MARKS.isdisjoint(marks)
        yield "open", "-" * beside + ".".join([tag, *sorted(marks)]), tag
    if at < len(html):
        yield "text", html[at:], ""


class _Path:
    """The open elements at a point of the stream, with missing end tags supplied."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.labels: list[str] = []

    def open(self, label: str, tag: str) -> int:
        """Enter an element; returns how many are left open around it."""
        if tag in ENDS:
            for k in range(len(self.tags) - 1, -1, -1):
                if ENDS.get(self.tags[k]) == ENDS[tag]:
                    self._cut(k)
                    break
                if self.tags[k] not in INLINE:
                    break
        depth = len(self.tags)
        self.tags.append(tag)
        self.labels.append(label)
        return depth

    def close(self, tag: str) -> None:
        for k in range(len(self.tags) - 1, -1, -1):
            if self.tags[k] == tag:
                self._cut(k)
                break

    def _cut(self, depth: int) -> None:
        del self.tags[depth:], self.labels[depth:]


# An item of a wrapper: [label, quantifier, characters of text, constant text or None for a slot, items]


def page_items(html: str) -> list:
    """A page as wrapper items; elements inside a line of text count as text."""
    top = ["", "", 0, "", []]
    path, nodes = _Path(), [top]
    for kind, value, tag in elements(html):
        if kind == "open" and tag not in INLINE and tag not in EMPTY:
            depth = path.open(value, tag)
            del nodes[depth + 1 :]
            nodes.append([value, "", 0, "", []])
            nodes[-2][4].append(nodes[-1])
        elif kind == "close" and tag not in INLINE:
            path.close(tag)
            del nodes[len(path.tags) + 1 :]
        elif kind == "text" and (text := value.strip()):
            node = nodes[-1]
            node[2] += len(text)
            node[3] = text if node[3] == "" and len(text) <= CONSTANT else None
    return fold(top[4])


def merge(a: list, b: list) -> list:
    """One item for two with the same label."""
    quantifier = "".join(sorted(set(a[1] + b[1])))
    return [a[0], quantifier, a[2] + b[2], a[3] if a[3] == b[3] else None, align(a[4], b[4])]


def fold(items: list) -> list:
    """Turn runs of the same label into one repeated item, inner items first."""
    out: list = []
    for item in items:
        item[4] = fold(item[4])
        if out and out[-1][0] == item[0]:
            out[-1] = merge(out[-1], item)
            out[-1][1] = "".join(sorted(set(out[-1][1] + "+")))
        else:
            out.append(item)
    return out


def align(a: list, b: list) -> list:
    """Align two sequences; items that only one of them has become optional."""
    later: dict[str, list[int]] = {}
    for k, item in enumerate(b):
        later.setdefault(item[0], []).append(k)
    out, at = [], 0
    optional = lambda item: [item[0], "".join(sorted(set(item[1] + "?"))), *item[2:]]
    for item in a:
        match = next((k for k in later.get(item[0], ()) if k >= at), None)
        if match is None:
            out.append(optional(item))
        else:
            out += [optional(x) for x in b[at:match]]
            out.append(merge(item, b[match]))
            at = match + 1
    return _join(out + [optional(x) for x in b[at:]])


def _join(items: list) -> list:
    """Neighbours of the same label, left by an alignment, are one repeated item."""
    out: list = []
    for item in items:
        if out and out[-1][0] == item[0]:
            merged = merge(out[-1], item)
            merged[1] = "".join(sorted(set(merged[1] + "+")))
            out[-1] = merged
        else:
            out.append(item)
    return out


def expression(items: list) -> str:
    """A wrapper in the notation of regular expressions; # is a text slot."""
    show = lambda i: f"<{i[0]}>{'#' if i[3] is None else i[3]}{expression(i[4])}"
    return "".join(f"({show(i)}){i[1][-1:] if len(i[1]) < 2 else '*'}" if i[1] else show(i) for i in items)


def _characters(item: list) -> int:
    """Text of an item without the parts beside an article."""
    return 0 if item[0][:1] == "-" else item[2] + sum(map(_characters, item[4]))


def _constant(item: list) -> bool:
    """Whether an item's text was seen more than once and never changed."""
    own = not item[2] or item[3] is not None and item[2] >= 2 * len(item[3])
    return own and all(_constant(i) for i in item[4] if i[0][:1] != "-")


def _wrapped(items: list, path: list[str]) -> list[tuple[int, list[str], list]]:
    """Elements marked as beside an article that could hold it, outer ones first: text, path, item."""
    found, level = [], [(item, path) for item in items]
    while level:
        for item, above in level:
            if item[0][:1] == "-" and (item[0][1:].split(".")[0] not in BESIDE or item[0].startswith("-form")):
                found.append((item[2] + sum(map(_characters, item[4])), [*above, item[0]], item))
        level = [(inner, [*above, item[0]]) for item, above in level for inner in item[4]]
    return found


def article_paths(items: list, path: list[str] | None = None) -> list[list[str]]:
    """Labels from the top to each element that holds a part of the article.

    Where nearly all text lies in an element marked as beside an article, such as
    a form around the page, that element is searched.  Otherwise an article or
    main element with text decides: the article, unless main holds more than twice
    its text.  Without them, constant blocks are left out and all others stay.
    """
    path = path or []
    total = sum(map(_characters, items))
    wrapped = _wrapped(items, path)
    most = max((n for n, _, _ in wrapped), default=0)
    if most > 4 * total:
        _, inside, item = next(x for x in wrapped if 4 * x[0] >= most)
        return [inside] if item[2] else article_paths(item[4], inside)

    named: dict[str, tuple[int, list[str]]] = {}

    def search(items: list, path: list[str]) -> None:
        for item in items:
            if item[0][:1] != "-":
                tag, n = item[0].split(".")[0], _characters(item)
                if tag in ("article", "main") and n > named.get(tag, (0,))[0]:
                    named[tag] = n, [*path, item[0]]
                search(item[4], [*path, item[0]])

    search(items, path)
    if named:
        article, main = (named.get(tag, (0, [])) for tag in ("article", "main"))
        return [article[1] if 2 * article[0] >= main[0] else main[1]]
    if not path and not any(i[0].split(".")[0] in HOLDERS for i in items):
        return [path]
    while blocks := [i for i in items if _characters(i)]:
        blocks = [i for i in blocks if not _constant(i)] or blocks
        if len(blocks) > 1:
            return [list(x) for x in dict.fromkeys((*path, i[0]) for i in blocks)]
        if blocks[0][0].split(".")[0] in ENDS:
            break
        path = [*path, blocks[0][0]]
        if blocks[0][2]:
            break
        items = blocks[0][4]
    return [path]


def page_text(html: str, paths: list[list[str]]) -> str | None:
    """Text under paths of labels, without the parts beside the article; None where the page has no such path."""
    open_, parts, found = _Path(), [], [] in paths
    for kind, value, tag in elements(html):
        if kind == "text":
            if any(open_.labels[: len(p)] == p and not any(x[0] == "-" for x in open_.labels[len(p) :]) for p in paths):
                parts.append(value)
        elif kind == "open":
            if tag not in INLINE or value[0] == "-":
                if tag not in EMPTY:
                    open_.open(value, tag)
                    found = found or any(open_.labels[: len(p)] == p for p in paths)
                parts.append(" ")
        else:
            if tag in open_.tags:
                open_.close(tag)
            if tag not in INLINE:
                parts.append(" ")
    return " ".join(unescape("".join(parts)).split()) if found else None


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host: ``host, wrapper`` (as JSON), ``expression, article`` (its paths).

    Each task aligns the pages that it reads, host by host, so a host with very
    many pages is a few small wrappers before anything is exchanged; these are
    aligned in two steps.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers: dict[str, list] = {}
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                items = page_items(html.as_py() or "")
                wrappers[host] = align(wrappers[host], items) if host in wrappers else items
            yield pa.RecordBatch.from_pydict({"host": list(wrappers), "wrapper": [json.dumps(w) for w in wrappers.values()]}, schema=pa.schema([("host", pa.string()), ("wrapper", pa.string())]))

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        items = None
        for other in group["wrapper"].sort_values():
            items = json.loads(other) if items is None else align(items, json.loads(other))
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": [json.dumps(items)]})

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        done = combine(group)
        items = json.loads(done["wrapper"].iloc[0])
        return done.assign(expression=expression(items), article=json.dumps(article_paths(items)))

    parts = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(read, "host string, wrapper string")
    parts = parts.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(32)))
    parts = parts.groupBy("host", "part").applyInPandas(combine, "host string, wrapper string")
    return parts.groupBy("host").applyInPandas(finish, "host string, wrapper string, expression string, article string")


def extract_page_text(pages: DataFrame) -> DataFrame:
    """The article of every page as plain text: ``page_id, url, text, n_chars``.

    Reads ``page_id, url, html``; other columns are ignored.  White space is one
    space, blocks are joined by one.  Null and empty pages give empty text.
    Pages without a host share a wrapper.  A page that lacks its host's article
    element is read by a wrapper of its own.  Repeated rows give repeated rows.
    """
    wrappers = cut_lineage(infer_wrappers(pages), "wrappers").select(F.col("host").alias("of_host"), "article")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, article in zip(batch.column(2), batch.column(3).to_pylist()):
                html = html.as_py() or ""
                text = page_text(html, json.loads(article or "[[]]"))
                texts.append(page_text(html, article_paths(page_items(html))) or "" if text is None else text)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    placed = pages.select("page_id", "url", "html").join(wrappers, host_of(F.col("url")) == F.col("of_host"), "left")
    return placed.select("page_id", "url", "html", "article").mapInArrow(read, "page_id long, url string, text string, n_chars long")


def page_text_query(spark: SparkSession, root: str) -> DataFrame:
    """Main text of the pages table."""
    return extract_page_text(read_table(spark, root, "pages"))
