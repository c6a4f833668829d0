"""Main text of web pages, without the template lines found on neighbouring pages.

A page is read as lines, one for each block element; lines in menus, forms,
adverts and the like are left out.  Every page is compared with the one whose
URL path comes next to its own on the same host: lines are aligned by longest
common subsequence, and shared ones are deleted as part of the template.  Pages
with the same lines are copies and count as one page there.  Everything else stays,
wherever on the page it stands.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtide.llm.workspace import Workspace
from seqtide.plans.ordering import global_rank

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
|<(?P<raw>script|style|noscript|template|textarea|title|svg|math|iframe|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""", re.I | re.S | re.X)

#: Elements that run within a line.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav header footer aside form menu dialog button select head".split())
_NAMED_ASIDE = re.compile(
    r"""\b(?:class|id|role|aria-label)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookie\w*|consent|notice|alert|popup|modal|overlay
    |sidebar|side-bar|menu|navbar|nav|navigation|breadcrumbs?|header|masthead|footer|comments?|commentlist|replies|respond|disqus|share|sharing|social
    |newsletter|subscribe|related|recommended|pagination|pager|login|search|complementary|contentinfo)(?![a-z])""", re.I | re.X)


def page_lines(page: str) -> list[str]:
    """The lines of a page."""
    lines: list[str] = []
    stack: list[tuple[str, bool]] = []  # tag, within something to leave out
    parts: list[str] = []

    def close() -> None:
        line = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if line and not (stack and stack[-1][1]):
            lines.append(line)

    at = 0
    for token in _TOKEN.finditer(page):
        parts.append(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or tag in _INLINE and not (token["attributes"] and _NAMED_ASIDE.search(token["attributes"])):
            continue
        if token["end"]:
            if tag in _INLINE and not any(t == tag for t, _ in stack):
                continue
            close()
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        close()
        if tag not in _VOID and not token["attributes"].endswith("/"):
            out = bool(stack) and stack[-1][1] or tag in _ASIDE or tag not in ("html", "body") and bool(_NAMED_ASIDE.search(token["attributes"]))
            stack.append((tag, out))
    parts.append(page[at:])
    close()
    return lines


def shared_lines(lines: list, others: list) -> set[int]:
    """Places in ``lines`` that take part in a longest common subsequence with ``others``."""
    places = defaultdict(list)
    for k, line in enumerate(others):
        places[line].append(k)
    ends: list[int] = []  # smallest end in ``others`` of a common subsequence of each length
    links: list[tuple] = []
    for i, line in enumerate(lines):
        for k in reversed(places.get(line, ())):
            n = bisect_left(ends, k)
            link = (i, links[n - 1] if n else None)
            if n == len(ends):
                ends.append(k)
                links.append(link)
            else:
                ends[n], links[n] = k, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_texts(pages: DataFrame) -> DataFrame:
    """``row`` (a struct of all columns of ``pages`` but ``html``) and ``text``, the lines of the main text.

    Works on every row's whole ``html``; a null page has an empty text, and a null
    or odd ``url`` counts as a host of its own kind.  Character references are
    decoded, white space within a line is one space, and lines go in page order.
    """
    ws = Workspace(pages.sparkSession)

    @F.arrow_udf("array<string>")
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([page_lines(t.as_py() or "") for t in texts], pa.list_(pa.string()))

    @F.arrow_udf("array<int>")
    def shared(own: pa.Array, neighbour: pa.Array) -> pa.Array:
        return pa.array([sorted(shared_lines(a, b or [])) for a, b in zip(own.to_pylist(), neighbour.to_pylist())], pa.list_(pa.int32()))

    url = F.lower(F.coalesce(F.col("url").cast("string"), F.lit("")))
    host = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
    row = F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != "html"))
    parsed = (pages.select(row.alias("row"), host.alias("host"), path.alias("path"), read(F.col("html").cast("string")).alias("lines"))
              .withColumn("content", F.xxhash64("lines")))

    # neighbours are found among hashes of lines, so the texts stay where they are; copies go by their first path
    distinct = (parsed.select("host", "path", "content", F.expr("transform(lines, x -> xxhash64(x))").alias("hashes"))
                .groupBy("host", "content").agg(F.min("path").alias("path"), F.first("hashes").alias("hashes")))
    ranked = ws.save(global_rank(distinct, ["host", "path", "content"], "place").select("host", "path", "content", "hashes", "place"))
    beside = F.struct("path", "hashes")
    paired = (ranked.join(ranked.select("host", (F.col("place") + 1).alias("place"), beside.alias("before")), ["host", "place"], "left")
              .join(ranked.select("host", (F.col("place") - 1).alias("place"), beside.alias("after")), ["host", "place"], "left")
              .withColumn("neighbour", F.when(F.coalesce(_alike("before") >= _alike("after"), F.col("after").isNull()), F.col("before.hashes")).otherwise(F.col("after.hashes"))))
    template = ws.save(paired.select("host", "content", shared("hashes", "neighbour").alias("template")).where("size(template) > 0"))
    own = F.when(F.col("template").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda _, k: ~F.array_contains("template", k)))
    return parsed.join(template, ["host", "content"], "left").select("row", F.array_join(own, "\n").alias("text"))


def _alike(other: str) -> Column:
    """How many leading folders two paths share."""
    return F.expr(f"size(filter(sequence(1, size(split(path, '/'))), k -> substring_index(path, '/', k) = substring_index({other}.path, '/', k)))")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return main_texts(pages).select("row.*", "text", F.char_length("text").cast("long").alias("n_chars"))
