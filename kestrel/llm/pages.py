"""Main text of web pages, by a style tree per site.

The pages of a host are merged by the path of their block elements.  A node of
that tree is as important as its content and its make-up vary from page to page,
measured by entropy: menus and notices repeat, articles do not.  Branches of low
importance are removed, as are those whose tag or class says what they are.  Of what
is left, the part with the most important text is the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kestrel.llm.staging import Staging, small_side

# Branches of less importance are removed; those of less than ``CERTAIN`` count less
# when the article is chosen.
IMPORTANCE, CERTAIN = 0.1, 0.5
# How much more an article element, or a part with the page's title, counts.
SIGN = 3
WHITE_SPACE = re.compile(r"[ \t\n\x0b\f\r]+")
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p "
                   "pre search section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that are never part of an article.
NOT_TEXT = frozenset("aside button footer head iframe menu nav noscript object script select style svg "
                     "template textarea title".split())
# Words in class, id or role that name other parts of a page.
OTHER_PARTS = frozenset("ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
                        "complementary contentinfo cookie cookies disqus footer menu modal nav navbar navigation "
                        "newsletter notice popup promo promotion related reply replies share sharing sidebar "
                        "social sponsor sponsored subscribe widget".split())
# Words beside them that leave the meaning as it is, and those that turn it into a
# remark on the whole page ("has-sidebar", "comments-open").
LAYOUT = frozenset("area bar block body bottom box container inner item left list panel reader right section thread "
                   "top user wrap wrapper".split())
REMARKS = frozenset("closed disabled enabled has hidden no open with without".split())
CONTENT = frozenset("article content entry main post story".split())
# An element of these that opens ends an open one of the same group.
SIBLINGS = {tag: group for group in ({"p"}, {"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}) for tag in group}
_BLOCKS = pa.list_(pa.struct([("node", pa.int64()), ("main", pa.bool_()), ("article", pa.int32()),
                              ("title", pa.bool_()), ("text", pa.string())]))
_PARTS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("sure", pa.bool_())]))
_STYLES = pa.list_(pa.struct([("node", pa.int64()), ("tags", pa.int64())]))
_PAGE = ("page_id long, url string, host string, "
         "blocks array<struct<node:long,main:boolean,article:int,title:boolean,text:string>>, "
         "parts array<struct<first:int,last:int,sure:boolean>>, styles array<struct<node:long,tags:long>>")
UNFINISHED = re.compile(r"<[A-Za-z/!?][^<>]*\Z")


def other_part(attributes: list[str]) -> bool | None:
    """Whether class, id and role name an element as another part than the article:
    True if they say nothing else, None if they may speak of something inside."""
    tokens = [set(re.findall("[a-z]+", t)) for a in attributes for t in a.lower().split()]
    named = [t for t in tokens if t & OTHER_PARTS and not t & REMARKS]
    if not named:
        return False
    return True if any(t <= OTHER_PARTS | LAYOUT for t in named) and not any(t and t <= CONTENT for t in tokens) else None


class Element(NamedTuple):
    """An open element: its place in the style tree and what it lies in."""

    tag: str
    path: str
    skipped: bool = False
    main: bool = False
    article: int = 0
    title: bool = False
    within: tuple[list, ...] = ()


class PageBlocks(HTMLParser):
    """Blocks of text of one page: the element and its text, for each element the
    tags of the blocks in it, and ``first, last, sure`` of each form and of each
    element that is named like another part of a page."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", "")]
        self.parts: list[str] = []
        self.blocks: list[tuple[Element, str]] = []
        self.inner: dict[str, list[str]] = {}
        self.named: list[list] = []
        self.articles = 0
        self.feed(UNFINISHED.sub("", html))
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = WHITE_SPACE.sub(" ", "".join(self.parts)).strip(" ")
        self.parts.clear()
        element = self.open[-1]
        if text and not element.skipped:
            self.blocks.append((element, text))
            for part in element.within:
                part[1] = len(self.blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self._flush() if tag == "hr" else self.parts.append(" " if tag == "br" else "")
            return
        if tag in BLOCKS or tag in NOT_TEXT:
            self._flush()
        if tag in BLOCKS and any(o.tag == "p" for o in self.open):
            self._close({"p"}, BLOCKS - {"p"})
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag], {"ul", "ol", "dl", "table", "article", "section", "div"})
        outer = self.open[-1]
        if tag not in BLOCKS:
            self.open.append(outer._replace(tag=tag, skipped=outer.skipped or tag in NOT_TEXT))
            return
        attributes = [v or "" for k, v in attrs if k in ("class", "id", "role")]
        names = {w for v in attributes for w in re.findall("[a-z]+", v.lower())}
        kept = self.inner.setdefault(outer.path, [])
        if not kept or kept[-1] != tag:
            kept.append(tag)
        skipped = outer.skipped or tag in NOT_TEXT or (tag == "header" and not (outer.main or outer.article))
        other = tag not in ("html", "body") and other_part(attributes)
        if tag == "form" and not other:
            other = None
        within = outer.within
        if other is not False and not skipped:
            self.named.append([len(self.blocks), 0, bool(other)])
            within = (*within, self.named[-1])
        self.articles += tag == "article"
        self.open.append(Element(
            tag, f"{outer.path}/{tag}" + "".join(f".{n}" for n in sorted(names)), skipped,
            outer.main or tag == "main" or "main" in names, outer.article or (self.articles if tag == "article" else 0),
            outer.title or tag == "h1", within))

    def _close(self, tags: set[str], barrier) -> None:
        """End the innermost open element of ``tags``, if no other of ``barrier`` lies inside."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in barrier:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in NOT_TEXT:
            self._flush()
        if tag not in VOID:
            self._close({tag}, () if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.parts.append(data)


def _number(value: str) -> int:
    return int.from_bytes(xxh3_64_intdigest(value).to_bytes(8, "little"), "little", signed=True)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of text of each page and the make-up of the nodes that they are in."""
    for batch in batches:
        blocks, parts, styles = [], [], []
        for html in batch.column("html").to_pylist():
            found = PageBlocks(html)
            nodes = {e.path: _number(e.path) for e, _ in found.blocks}
            blocks.append([{"node": nodes[e.path], "main": e.main, "article": e.article, "title": e.title, "text": text}
                           for e, text in found.blocks])
            parts.append([{"first": a, "last": b, "sure": sure} for a, b, sure in found.named if a < b])
            styles.append([{"node": node, "tags": _number(" ".join(found.inner.get(path, [])))} for path, node in nodes.items()])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in ("page_id", "url", "host")), pa.array(blocks, _BLOCKS), pa.array(parts, _PARTS),
             pa.array(styles, _STYLES)], ["page_id", "url", "host", "blocks", "parts", "styles"])


def node_features(parsed: DataFrame) -> DataFrame:
    """``host, node, kind, feature, page``: what stands in each node of a page.
    Pages with the same blocks count as one."""
    pages = parsed.filter("size(blocks) > 0").withColumn("page", F.xxhash64(F.transform("blocks", lambda b: b["text"])))
    texts = F.transform("blocks", lambda b: F.struct(
        b["node"].alias("node"), F.lit(0).alias("kind"), F.xxhash64(b["text"]).alias("feature")))
    styles = F.transform("styles", lambda s: F.struct(
        s["node"].alias("node"), F.lit(1).alias("kind"), s["tags"].alias("feature")))
    return pages.select("host", "page", F.inline(F.concat(texts, styles)))


def node_importance(features: DataFrame) -> DataFrame:
    """``host, nodes`` of the style trees: ``node, importance`` of those that hardly vary.

    A text found on k of a node's m pages has an entropy of log k / log m, and the
    content is as important as its texts fall short of 1 on average.  The
    importance of its make-up is the entropy of the different ones.  The greater
    of both counts, averaged with one more page on which all is new, so that few
    pages are weak evidence."""
    distinct = features.distinct()
    counts = distinct.groupBy("host", "node", "kind", "feature").agg(F.count(F.lit(1)).alias("k"))
    pages = distinct.select("host", "node", "page").distinct().groupBy("host", "node").agg(
        F.count(F.lit(1)).alias("m")).filter("m > 1")
    share = F.col("k") / F.col("m")
    scored = counts.join(pages, ["host", "node"]).groupBy("host", "node", "m").agg(
        (1 - F.avg(F.when(F.col("kind") == 0, F.log("k") / F.log("m")))).alias("content"),
        F.sum(F.when(F.col("kind") == 1, -share * F.log(share) / F.log("m"))).alias("style"))
    importance = (F.greatest("content", "style") * F.col("m") + 1) / (F.col("m") + 1)
    return (scored.select("host", F.struct("node", importance.alias("importance")).alias("item"))
            .filter(F.col("item.importance") < CERTAIN).groupBy("host").agg(F.collect_list("item").alias("nodes")))


def main_text(blocks: list[dict], parts: list[dict], importance: list[float]) -> str:
    """The article's blocks, one a line.

    Blocks of low importance go, and so do parts named as something else.  If the
    name is in doubt, the part stays if it has more than half of the text.  An
    article element is the article unless far more important text lies outside."""
    def depth(chosen: list[dict]) -> list[int]:
        steps = [0] * (len(blocks) + 1)
        for part in chosen:
            steps[part["first"]] += 1
            steps[part["last"]] -= 1
        return list(accumulate(steps))

    sure = depth([p for p in parts if p["sure"]])
    weights = [0.0 if d or w < IMPORTANCE else w * len(b["text"]) for b, w, d in zip(blocks, importance, sure)]
    sums = list(accumulate(weights, initial=0.0))
    doubtful = depth([p for p in parts if not p["sure"] and 2 * (sums[p["last"]] - sums[p["first"]]) <= sums[-1]])
    left = [(b, w) for b, w, d in zip(blocks, weights, doubtful) if w and not d]

    def weight(chosen: list[tuple[dict, float]]) -> float:
        """Titles alone are no article, but show where it is."""
        return sum(w for b, w in chosen if not b["title"]) * (SIGN if any(b["title"] for b, _ in chosen) else 1)

    def split(name: str) -> tuple[list, list, bool]:
        """Blocks inside and outside of such elements, and whether the greatest one is the article."""
        groups: dict[int, list] = {}
        for b, w in left:
            groups.setdefault(int(b[name]), []).append((b, w))
        outside = groups.pop(0, [])
        inside = [(b, w) for b, w in left if b[name]]
        return inside, outside, bool(groups) and SIGN * max(map(weight, groups.values())) >= weight(outside)

    inside, outside, in_main = split("main")
    left = inside if in_main else outside or left
    inside, outside, in_article = split("article")
    if not in_article:
        left = outside
    elif not in_main:
        left = inside
    return "\n".join(b["text"] for b, _ in left)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = map(main_text, *(batch.column(n).to_pylist() for n in ("blocks", "parts", "importance")))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def page_texts(pages: DataFrame, page: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, url, text`` per row of ``pages``: its article, one line per block.

    NULL or empty pages have an empty text, as do those that hold nothing but other
    parts; pages without a URL form a site of their own; repeated rows give repeated
    results; an empty table gives none.
    """
    staging = Staging(pages.sparkSession, "page-texts")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    source = pages.select(F.col(page).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                          F.coalesce(F.col(html), F.lit("")).alias("html"), host.alias("host"))
    parsed = staging.save(source.mapInArrow(_parsed, _PAGE), "parsed")
    nodes = staging.save(node_importance(node_features(parsed)), "nodes")
    found = parsed.join(small_side(nodes, items="nodes"), "host", "left")
    importance = F.transform("blocks", lambda b: F.coalesce(
        F.get(F.filter("nodes", lambda n: n["node"] == b["node"]), F.lit(0))["importance"], F.lit(1.0)))
    return found.select("page_id", "url", "blocks", "parts", importance.alias("importance")).mapInArrow(
        _texts, "page_id long, url string, text string")
