"""Main text of web pages: markup where it is explicit, page differencing elsewhere.

Pages of one site share their template. Sorting a host's pages by URL path puts
pages made from the same template side by side; lines that a page shares with
its neighbours, aligned by longest common subsequence, are template and go.
Text inside an ``article`` or ``main`` element is the page's own by the
publisher's word, even where a neighbour quotes it, and text inside menus,
footers, forms and the like never counts, even where it is new on every page.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import block_count, keep, text_size

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style|itemprop)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.I)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
             "strong sub sup time tt u var wbr img".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id or role, that mark what is not part of the article.
SKIPPED = set("head nav footer aside form button dialog menu".split())
SKIPPED_WORDS = set("ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent gdpr notice "
                    "newsletter subscribe signup sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comments comment "
                    "disqus respond share sharing social related recommended popup modal paywall complementary contentinfo search "
                    "alert dialog".split())
COMMENTS = set("comments comment disqus respond".split())
CHROME, OPEN, MAIN, ARTICLE = range(4)


def blocks(html: str) -> list[tuple[str, int]]:
    """Text blocks of a page in order, each with the region it stands in."""
    found: list[tuple[str, int]] = []
    text: list[str] = []
    skip, depth, comments, region = "", 0, False, []

    def flush() -> None:
        line = " ".join(unescape("".join(text)).split())
        text.clear()
        if line:
            found.append((line, CHROME if skip else max(region, default=(OPEN,))[0]))

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            text.append(html[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name or name in ("br", "wbr", "img"):
            text.append(" " if name == "br" else "")
            continue
        closing = bool(token[2])
        attributes = {} if closing or not token[4].strip() else {
            a.lower(): v.strip("\"'").lower() for a, v in ATTRIBUTE.findall(token[4])}
        if name not in INLINE:
            flush()
        if skip:
            if name in ("article", "main") and not closing and not comments:
                skip = ""  # an element left open before the article
            else:
                depth += (name == skip) * (-1 if closing else 1)
                if depth <= 0:
                    flush()
                    skip = ""
                continue
        if closing:
            for i in range(len(region) - 1, -1, -1):
                if region[i][1] == name:
                    del region[i:]
                    break
            continue
        named = set(re.split(r"[^a-z]+", " ".join(attributes.get(a, "") for a in ("class", "id", "role"))))
        unseen = "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in attributes.get("style", "").replace(" ", "")
        heading = (name == "header" or named & {"header", "masthead"}) and not region
        if name not in VOID | {"html", "body", "article", "main"} or named & COMMENTS:
            if name in SKIPPED or heading or unseen or named & SKIPPED_WORDS:
                flush()
                skip, depth, comments = name, 1, bool(named & COMMENTS)
                continue
        if name == "article" or attributes.get("itemprop") == "articlebody":
            region.append((ARTICLE, name))
        elif name == "main" or "main" in attributes.get("role", "").split():
            region.append((MAIN, name))
    text.append(html[at:])
    flush()
    return found


def shared_lines(a: list[bytes], b: list[bytes]) -> list[tuple[int, int]]:
    """Longest common subsequence of two lists of lines, as pairs of places; repeats of a line pair up in order."""
    where: dict[tuple[bytes, int], int] = {}
    count: dict[bytes, int] = {}
    for j, line in enumerate(b):
        where[line, count.get(line, 0)] = j
        count[line] = count.get(line, 0) + 1
    count.clear()
    ends: list[int] = []
    last: list[tuple[int, int, tuple | None]] = []
    for i, line in enumerate(a):
        j = where.get((line, count.get(line, 0)))
        count[line] = count.get(line, 0) + 1
        if j is not None:
            k = bisect_left(ends, j)
            node = (i, j, last[k - 1] if k else None)
            ends[k:], last[k:] = [j, *ends[k + 1 :]], [node, *last[k + 1 :]]
    out, node = [], last[-1] if last else None
    while node:
        out.append(node[:2])
        node = node[2]
    return out[::-1]


def url_place(url: str | None) -> tuple[str, str]:
    """Host and path of a URL; addresses that differ in query, fragment or file ending share a path."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.").removeprefix("m.")
    except ValueError:
        return "", url or ""
    return host, re.sub(r"(/|/index)?(\.html?|\.php)?/*$", "", parts.path)


#: The article as a whole; what stands around it is enough to find the template.
INSIDE = re.compile(r"<article\b.*</article\s*>", re.S | re.I)


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the lines outside the article, by host and path."""
    for batch in batches:
        hosts, paths, lines = [], [], []
        for url, page in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist()):
            host, path = url_place(url)
            hosts.append(host)
            paths.append(path)
            lines.append([blake2b(t.encode("utf-8", "replace"), digest_size=8).digest() for t, r in blocks(INSIDE.sub("<p>", page or "")) if r < MAIN])
        yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(hosts), pa.array(paths), pa.array(lines, pa.list_(pa.binary())),
                                          pa.nulls(len(hosts), pa.int32())], names=["page", "host", "path", "lines", "part"])


OUTLINE = "page long, host string, path string, lines array<binary>, part int"


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines each page shares with the pages next to it; a part's first and last page are also passed on."""
    part = TaskContext.get().partitionId()
    before, first = None, None

    def batch(rows: list[tuple], shared: list) -> pa.RecordBatch:
        page, host, path, lines, own = zip(*rows)
        return pa.RecordBatch.from_arrays([
            pa.array(page, pa.int64()), pa.array(host, pa.string()), pa.array(path, pa.string()), pa.array(lines, pa.list_(pa.binary())),
            pa.array([part if p is None else p for p in own], pa.int32()), pa.array(shared, pa.list_(pa.binary()))],
            names=["page", "host", "path", "lines", "part", "shared"])

    for rows in batches:
        out = []
        for row in zip(*(rows.column(c).to_pylist() for c in ("page", "host", "path", "lines", "part"))):
            first = first or row
            # Two addresses of one page, copies of a page, and pages of one part met again say nothing about templates.
            if before and row[1] == before[1] and row[2] != before[2] and (row[4] is None or row[4] != before[4]):
                common = [row[3][j] for _, j in shared_lines(before[3], row[3])]
                if common and len(common) < 0.8 * max(len(row[3]), len(before[3])):
                    out += [(row[0], common), (before[0], common)]
            before = row
        if out:
            yield batch([(page, None, None, None, None) for page, _ in out], [common for _, common in out])
    if before:
        yield batch([first, before], [None, None])


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Main text of every page.

    Returns one row per row of ``pages``: the key, ``url``, ``text`` (blocks in
    page order joined by a line break, character references decoded, white
    space within a block made one space; empty if there is none) and
    ``n_chars``. Null pages are empty; pages without a URL are compared with
    each other; repeated rows get the same text. Other columns are ignored.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html")).withColumn(
        "page", F.xxhash64("key", "url", "html"))
    parts = block_count(text_size(rows, "html"))
    order = ["host", "path", "page"]
    outline = rows.select("page", "url", "html").mapInArrow(_outline, OUTLINE).repartitionByRange(parts, *order)
    compared = keep(outline.sortWithinPartitions(*order).mapInArrow(_compare_neighbours, f"{OUTLINE}, shared array<binary>"))
    # Where one part ends and the next begins: two rows per part.
    edges = compared.where("shared is null").drop("shared").coalesce(1).sortWithinPartitions("host", "path", "part", "page")
    shared = compared.unionByName(edges.mapInArrow(_compare_neighbours, f"{OUTLINE}, shared array<binary>")).where("shared is not null")
    template = shared.groupBy("page").agg(F.array_distinct(F.flatten(F.collect_list("shared"))).alias("template"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, gone in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist()):
                found = blocks(page or "")
                best = max((r for _, r in found), default=CHROME)
                lines = [t for t, r in found if r == best and best > CHROME]
                if best == OPEN and gone:
                    gone = set(gone)
                    lines = [t for t in lines if blake2b(t.encode("utf-8", "replace"), digest_size=8).digest() not in gone]
                texts.append("\n".join(lines))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(np.array([len(t) for t in texts], np.int64))], names=[key, "url", "text", "n_chars"])

    kind = dict(rows.dtypes)["key"]
    return rows.join(template, "page", "left").select("key", "url", "html", "template").mapInArrow(
        finish, f"`{key}` {kind}, url string, text string, n_chars long")
