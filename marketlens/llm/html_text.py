"""Main text of web pages, with what a site repeats on its pages removed.

Every element's subtree is hashed, menus and footers included.  Spark counts for
each host on how many different pages a subtree stands; subtrees that recur on a
large share of them belong to the site's template and are deleted first.

What changes from page to page is told by tags and names: menus, adverts, forms,
comments.  Names also stand on elements that hold the article, so a name counts
for nothing on a page where its elements together hold most of what is left.

A page is parsed once, into pieces of text and the places of its elements among
them; templates and furniture are then cut out of the pieces.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.text import column_bytes, slices
from marketlens.session import written

#: A subtree is template from this many different pages of a host, if they are also this share of them.
MIN_PAGES = 10
MIN_PAGE_SHARE = 0.5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
FURNITURE = frozenset(
    "head nav footer aside script style noscript template iframe svg canvas object button select textarea dialog menu".split()
)
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies "
    "share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Page builders put these on any element, so one never tells alone what the element is.
WRAPPER_NAMES = frozenset("widget modal promo".split())
FURNITURE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Names with one of these tell how a page is laid out, not what the element is: has-sidebar, ad-free.
LAYOUT_WORDS = frozenset("has no not non with without free open closed enabled disabled".split())
ARTICLE = frozenset(("article", "main"))
#: Subtrees of these are never template: they hold single words, or the page's own text.
UNHASHED = INLINE | ARTICLE | {"html", "body"}
#: These hold no text for readers, so it is dropped at once.
SILENT = frozenset("head script style noscript template iframe svg canvas object".split())
#: Names by number; 0 stands for a tag that is always furniture, 1 for forms and roles.
NAMES = ["", "form", *sorted(FURNITURE_NAMES)]
#: A start tag closes these open elements, as their end tags may be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BREAK = "\n"


class PageText(HTMLParser):
    """Collects the text pieces of a page, and where its subtrees, articles and furniture lie among them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.open: list[tuple[str, int, tuple[int, int] | None, int]] = []  # tag, pieces before, furniture, mains before
        self.mains = 0
        self.subtrees: list[tuple[int, int, int]] = []  # hash, first piece, end of its pieces
        self.articles: list[tuple[int, int]] = []
        self.furniture: list[tuple[int, int, int, int]] = []  # first piece, end, name, whether the name alone decides

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.pieces.append(BREAK)
            closes = CLOSES.get(tag, ()) if tag in CLOSES else ("p",)
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in closes:
                    self._close(at)
                    break
                if self.open[at][0] not in INLINE and self.open[at][0] not in ("td", "th"):
                    break
        if tag not in VOID:
            self.open.append((tag, len(self.pieces), self._furniture(tag, dict(attrs)), self.mains))
            self.mains += tag == "main"

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break
        if tag not in INLINE:
            self.pieces.append(BREAK)

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)

    def close(self) -> None:
        super().close()
        self._close(0)

    def _furniture(self, tag: str, attrs: dict) -> tuple[int, int] | None:
        """Number of the name that makes an element furniture, and 1 if it does so wherever it stands."""
        if tag in FURNITURE or tag == "header" and not any(t in ARTICLE for t, *_ in self.open):
            return 0, 1
        if tag in ("html", "body", "main"):
            return None
        own = (attrs.get("id") or "").lower()
        names = [re.findall(r"[a-z0-9]+", name) for name in f"{attrs.get('class') or ''} {own}".lower().split()]
        listed = {word for name in names if LAYOUT_WORDS.isdisjoint(name) for word in FURNITURE_NAMES.intersection(name)}
        if listed:
            telling = sorted(listed - WRAPPER_NAMES)
            alone = own in FURNITURE_NAMES or all(FURNITURE_NAMES.issuperset(name) for name in names)
            return NAMES.index((telling or sorted(listed))[0]), int(alone and bool(telling))
        return (1, 0) if tag == "form" or (attrs.get("role") or "").lower() in FURNITURE_ROLES else None

    def _close(self, at: int) -> None:
        while len(self.open) > at:
            tag, start, furniture, mains = self.open.pop()
            if tag in SILENT:
                del self.pieces[start:]
                continue
            if furniture and (furniture[1] or self.mains == mains):  # names do not make furniture of the main element
                self.furniture.append((start, len(self.pieces), *furniture))
            if tag in ARTICLE:
                self.articles = [span for span in self.articles if span[0] < start] + [(start, len(self.pieces))]
            elif tag not in UNHASHED and (text := " ".join("".join(self.pieces[start:]).split())):
                subtree = xxhash.xxh3_64_intdigest(f"{tag} {text}") - 2**63
                self.subtrees.append((subtree, start, len(self.pieces)))


def _text(pieces: Iterable[str]) -> str:
    return " ".join("".join(pieces).split())


def _without(pieces: list[str], spans: Iterable[tuple[int, int]]) -> list[str]:
    pieces = list(pieces)
    for start, end in spans:
        pieces[start:end] = [BREAK] * (end - start)
    return pieces


def joined_text(page, template: Container[int] = ()) -> str:
    """Main text of a parsed page, without the subtrees in ``template`` and without furniture.

    Marked articles stand for the page if they hold most of its text.
    """
    left = _without(page.pieces, [(start, end) for subtree, start, end in page.subtrees if subtree in template])
    left = _without(left, [(start, end) for start, end, name, _ in page.furniture if not name])
    before = np.cumsum([0, *(len(piece.strip()) for piece in left)])
    # An element that holds most of the text is a wrapper of the page, whatever its name.
    named = [f for f in sorted(map(tuple, page.furniture)) if f[3] or 2 * (before[f[1]] - before[f[0]]) <= before[-1]]
    held: Counter[int] = Counter()  # text by name; an element inside another of the same name counts once
    ends: dict[int, int] = {}
    for start, end, name, _ in named:
        if start >= ends.get(name, 0):
            held[name] += int(before[end] - before[start])
            ends[name] = end
    named = [(start, end) for start, end, name, alone in named if alone or 2 * held[name] <= before[-1]]
    whole = _without(left, named)
    text = _text(whole)
    if not text:  # names that take away everything were no furniture
        whole, text = left, _text(left)
    marked = " ".join(part for start, end in page.articles if (part := _text(whole[start:end])))
    return marked if 2 * len(marked) > len(text) else text


def read_page(html: bytes) -> PageText:
    page = PageText()
    page.feed(html.decode("utf-8", "replace"))
    page.close()
    return page


PARSED = "pieces array<string>, articles array<array<int>>, furniture array<array<int>>, subtrees array<array<bigint>>, content bigint"


def parse_pages(pages: DataFrame, html_col: str) -> DataFrame:
    """``pages`` with ``__page`` in place of the html: text pieces, articles, furniture, subtrees and a hash of the main text."""
    parsed = pa.struct(
        [
            ("pieces", pa.list_(pa.string())),
            ("articles", pa.list_(pa.list_(pa.int32()))),
            ("furniture", pa.list_(pa.list_(pa.int32()))),
            ("subtrees", pa.list_(pa.list_(pa.int64()))),
            ("content", pa.int64()),
        ]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            rows = []
            for html in column_bytes(batch, html_col):
                page = read_page(html)
                content = xxhash.xxh3_64_intdigest(joined_text(page)) - 2**63
                rows.append((page.pieces, page.articles, page.furniture, page.subtrees, content))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), parsed)]
            kept = [i for i, name in enumerate(batch.schema.names) if name != html_col]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.StructArray.from_arrays(columns, fields=list(parsed))],
                [*(batch.schema.names[i] for i in kept), "__page"],
            )

    schema = T.StructType([f for f in pages.schema if f.name != html_col]).add("__page", T.StructType.fromDDL(PARSED))
    return pages.mapInArrow(parse, schema)


def host_of(url_col: str):
    return F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_templates(parsed: DataFrame) -> DataFrame:
    """(__host, template): hashes of the subtrees that recur on the host's pages.

    Pages with the same main text count once, so articles published twice are
    no template.  A subtree needs a fixed share of the pages, so a host's list
    is at most as long as two of its pages are on average.
    """
    found = parsed.select("__host", "__page.content", "__page.subtrees")
    hosts = found.select("__host", "content").distinct().groupBy("__host").agg(F.count(F.lit(1)).alias("pages"))
    subtrees = found.select("__host", "content", F.explode("subtrees").alias("subtree"))
    counts = subtrees.withColumn("subtree", F.col("subtree")[0]).distinct().groupBy("__host", "subtree").count()
    recurring = (
        counts.filter(F.col("count") >= MIN_PAGES)
        .join(hosts, "__host")
        .filter(F.col("count") >= MIN_PAGE_SHARE * F.col("pages"))
    )
    return recurring.groupBy("__host").agg(F.collect_list("subtree").alias("template"))


@F.udf(T.StringType())
def _text_without(page, template):
    return joined_text(page, frozenset(template or ()))


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the html; a column named ``text`` is replaced.

    Null or empty html gives the empty text.  Pages without a url share one
    host.  Broken or cut-off markup is read as far as it goes.  Repeated rows
    give equal texts; an empty table gives an empty result.
    """
    parsed = written(parse_pages(pages.drop("text"), html_col).withColumn("__host", host_of(url_col)), "parsed_pages")
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    templates = written(site_templates(parsed), "templates")
    return (
        parsed.join(templates, "__host", "left")
        .withColumn("text", _text_without("__page", "template"))
        .drop("__host", "__page", "template")
    )


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
