"""Main text of web pages, from the template that the pages of a host share.

A page is a tree of elements, and an element's token is its path of tag names, classes and ids.
Over the pages of a host each token has an occurrence vector: how often it is on each page. Tokens
with equal vectors form a class, and classes whose tokens are at most once on a page are parts of
a template: its frame is the class that is on every page, the others nest in the frame's slots.
Spark compares vectors by a hash that combines map-side, so a host with a third of all pages is
never gathered.

Each class offers one slot for the main text: its ``article`` or ``main`` element, or else the
innermost one that holds most of the text outside links. A page's text is taken from an ``article`` or
``main`` slot if it has one, or else from the innermost slot that holds most of its own text, with the
heading around it. Left out are elements that are no part of an article (menus, adverts, forms,
comments), unless they hold the page as a whole, and elements whose text is the same on nearly all pages
of a large host. Copies of a page count as one page, so that a text with many copies isn't taken for a
part of the template. Rows that repeat give repeated results.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import work_path

#: A host needs so many different pages before text that they share counts as template.
CONSTANT_PAGES = 20
#: Text counts as template only if this share of the host's different pages has it.
CONSTANT_SHARE = 0.9
#: A class needs this share of its host's pages to offer a slot. Other pages fall back on their own elements.
CLASS_SHARE = 0.02
#: A slot or wrapper must hold this share of a page's text outside links.
MOST_TEXT = 0.6
#: Elements deeper than this share the path of the one around them, which bounds the length of paths.
MAX_DEPTH = 100

# A tag ends before the next "<" outside quotes, so text with many unclosed tags is still read in one pass.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript")}
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
_SIBLINGS = frozenset("li tr td th dd dt".split())
_IN_HEAD = frozenset("title meta link style script noscript base template".split())
_NOT_TEXT = frozenset("""script style noscript template head nav footer aside button select textarea iframe svg
    canvas object dialog menu title""".split())
_COMMENTS = frozenset("comment comments respond replies disqus".split())
_NOT_ARTICLE = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo sidebar menu
    nav navbar navigation breadcrumb breadcrumbs cookie cookies consent notice popup modal newsletter subscribe share
    sharing social related recommended footer complementary contentinfo
    search pagination""".split()) | _COMMENTS
#: A class with one of these words says what a page has or lacks ("has-sidebar", "ad-free"), not what the element is.
_ABOUT_PAGE = frozenset("has with no without free is not enabled disabled".split())

_KEPT = ("html", "body", "main", "article")  # their classes describe the page, not a part of it


class Element(NamedTuple):
    token: str
    above: int  # place of the enclosing element, or -1
    tag: str
    depth: int
    left_out: bool  # it is no part of an article
    doubtful: bool  # it is none by its name or tag, unless it holds the page as a whole


def parse(page: str) -> tuple[list[Element], list[tuple[int, str | None]]]:
    """The elements of a page in order, and its text as (place of the element, text) pairs.

    A pair with None marks the border of a block. Missing end tags are made up for: a block ends an
    open paragraph, a list or table part ends the one before it, and an end tag ends all that is
    open in its element. Text outside all elements has place -1.
    """
    elements: list[Element] = []
    pieces: list[tuple[int, str | None]] = []
    open_: list[int] = []
    opened: Counter[str] = Counter()

    def close(depth: int) -> None:
        opened.subtract(elements[place].tag for place in open_[depth:])
        del open_[depth:]

    at, size = 0, len(page)
    while at < size:
        found = _MARKUP.search(page, at)
        here = open_[-1] if open_ else -1
        if (end := found.start() if found else size) > at:
            pieces.append((here, page[at:end]))
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if tag in _BLOCKS:
            pieces.append((here, None))
        elif tag == "br":
            pieces.append((here, " "))
        if found[1]:
            if opened[tag] > 0:
                close(next(depth for depth in range(len(open_) - 1, -1, -1) if elements[open_[depth]].tag == tag))
        elif tag and tag not in _EMPTY and not found[3].endswith("/"):
            if open_ and elements[open_[-1]].tag == "head" and tag not in _IN_HEAD:
                close(len(open_) - 1)
            if tag in _BLOCKS:
                for depth in range(len(open_) - 1, -1, -1):
                    inner = elements[open_[depth]].tag
                    if inner == "p" or inner == tag and tag in _SIBLINGS:
                        close(depth)
                        break
                    if inner in _BLOCKS:
                        break
            above = open_[-1] if open_ else -1
            names = " ".join(a or b or c for _, a, b, c in _NAMES.findall(found[3])).lower() if found[3] else ""
            outer = elements[above] if open_ else Element("", -1, "", 0, False, False)
            words = set() if tag in _KEPT else set().union(*(parts for name in names.split() if _ABOUT_PAGE.isdisjoint(
                parts := set(re.split(r"[^a-z]+", name)))))
            site_header = tag == "header" and not re.search("/(?:article|main)", outer.token)
            named = not _NOT_ARTICLE.isdisjoint(words)
            path = f"{outer.token}/{tag}.{re.sub('[0-9]+', '0', names)}" if names else f"{outer.token}/{tag}"
            opened[tag] += 1
            open_.append(len(elements))
            elements.append(Element(path if outer.depth < MAX_DEPTH else outer.token, above, tag, outer.depth + 1,
                                    tag in _NOT_TEXT or not _COMMENTS.isdisjoint(words), tag == "form" or site_header or named))
            if tag in _RAW:
                end = _RAW[tag].search(page, at)
                at = end.start() if end else size
    return elements, pieces


class Page:
    """A parsed page with the length of each element's text, and which elements are no part of an article."""

    def __init__(self, page: str):
        self.elements, self.pieces = parse(page)
        count = len(self.elements)
        self.length, self.linked, self.digest = ([0] * count for _ in range(3))
        self.headed = [element.tag in ("h1", "main", "article") for element in self.elements]
        self.loose = 0  # text outside all elements
        for place, text in self.pieces:
            if text and (text := text.strip()):
                if place < 0:
                    self.loose += len(text)
                elif not self.elements[place].left_out:
                    self.length[place] += len(text)
                    self.digest[place] = xxhash.xxh3_64_intdigest(text, self.digest[place])
        for place in range(count - 1, -1, -1):
            element, above = self.elements[place], self.elements[place].above
            if element.tag == "a":
                self.linked[place] = self.length[place]
            if above >= 0 and not element.left_out:
                self.length[above] += self.length[place]
                self.linked[above] += self.linked[place]
                self.digest[above] = (self.digest[above] * 31 + self.digest[place]) & (1 << 64) - 1
                self.headed[above] |= self.headed[place]
        whole = self.loose + sum(self.text(i) for i, element in enumerate(self.elements) if element.above < 0)
        self.left_out: list[bool] = []
        for place, element in enumerate(self.elements):
            wrapper = self.text(place) >= (MOST_TEXT if self.headed[place] else 0.8) * whole
            self.left_out.append(element.left_out or element.doubtful and not wrapper
                                 or element.above >= 0 and self.left_out[element.above])

    def text(self, place: int) -> int:
        """Length of an element's text outside links."""
        return self.length[place] - self.linked[place]

    def slot(self, slots: list[str]) -> int | None:
        """The element that holds the main text; None stands for the whole page."""
        places: dict[str, int] = {}
        for place, element in enumerate(self.elements):
            if not self.left_out[place]:
                places.setdefault(element.token, place)
        offered = [places[token] for token in slots if token in places]
        for named in (offered, places.values()):  # a page may have an article that its host's template lacks
            if (found := next((place for place in named if self.elements[place].tag in ("article", "main")), None)) is not None:
                return found
        whole = self.loose + sum(self.text(place) for place in places.values() if self.elements[place].above < 0)
        full = [place for place in offered if self.text(place) >= MOST_TEXT * whole]
        if not full:
            return offered[0] if offered else None
        best = max(full, key=lambda place: self.elements[place].depth)
        around = best
        while around >= 0 and not self.headed[around]:
            around = self.elements[around].above
        return best if around < 0 or self.elements[around].tag in ("body", "html") else around


def element_counts(page: str) -> list[tuple[str, int, int, int, int]]:
    """Per token: its elements on the page, their text's length, its part in links, and the text's hash.

    Elements that are no part of an article are left out.
    """
    parsed = Page(page)
    counts: dict[str, list[int]] = {}
    for place in range(len(parsed.elements) - 1, -1, -1):
        if not parsed.left_out[place]:
            own = counts.setdefault(parsed.elements[place].token, [0, 0, 0, 0])
            own[0] += 1
            own[1] += parsed.length[place]
            own[2] += parsed.linked[place]
            own[3] = (own[3] * 31 + parsed.digest[place]) & (1 << 63) - 1
    return [(token, *own) for token, own in counts.items()]


def article_text(page: str | None, slots: list[str], constant: frozenset[str] = frozenset()) -> str:
    """The text of the slot that suits the page best, or of the whole page.

    Blocks are joined by an empty line. White space in a block becomes one space, and character
    references become characters. A null page gives an empty text. Elements with a token in ``constant``
    are left out, unless the slot is one too: then the pages share their whole text, not a template. Elements
    around the slot always stay.
    """
    parsed = Page(page or "")
    elements, slot = parsed.elements, parsed.slot(slots)
    around, place = set(), slot if slot is not None else 0 if elements else -1
    while place >= 0:
        around.add(elements[place].token)
        place = elements[place].above
    if elements and elements[slot or 0].token in constant:
        constant = frozenset()
    inside: list[bool] = []
    for place, element in enumerate(elements):
        within = slot is None or place == slot or element.above >= 0 and inside[element.above]
        shared = element.token in constant and element.token not in around
        inside.append(within and not parsed.left_out[place] and not shared)
    blocks: list[str] = []
    block: list[str] = []
    for place, text in [*parsed.pieces, (-1, None)]:
        if text is None:
            if joined := " ".join(html.unescape("".join(block)).split()):
                blocks.append(joined)
            block = []
        elif inside[place] if place >= 0 else slot is None:
            block.append(text)
    return "\n\n".join(blocks)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(host, content, *counts)
                for host, content, page in zip(batch["host"].to_pylist(), batch["content"].to_pylist(), batch["html"])
                for counts in element_counts(page.as_py() or "")]
        columns = zip(*rows) if rows else [()] * 7
        types = [pa.string(), pa.int64(), pa.string(), *[pa.int64()] * 4]
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, types)],
                              ["host", "content", "token", "n", "length", "linked", "digest"])


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty for null and unreadable addresses."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Per host the ``slots`` for main text, best first, and the tokens of ``constant`` text."""
    counts = pages.select(F.xxhash64("html").alias("content"), host_of(F.col("url")).alias("host"), "html").mapInArrow(
        _count_batches, "host string, content long, token string, n long, length long, linked long, digest long")
    counts = counts.dropDuplicates(["host", "content", "token"])
    tokens = counts.groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("content", "n")).alias("vector"), F.count("*").alias("pages"), F.max("n").alias("most"),
        F.sum(F.col("length") - F.col("linked")).alias("text"), F.min("digest").alias("low"),
        F.max("digest").alias("high")).where("most = 1")
    host, vector = Window.partitionBy("host"), Window.partitionBy("host", "vector", "pages")
    tokens = (tokens.withColumn("host_pages", F.max("pages").over(host))
              .withColumn("class_text", F.max("text").over(vector))
              .withColumn("named", F.regexp_like("token", F.lit(r"/(article|main)[^/]*$")))
              .withColumn("same", (F.col("low") == F.col("high")) & (F.col("text") > 0)
                          & (F.col("pages") >= F.greatest(F.lit(CONSTANT_PAGES), CONSTANT_SHARE * F.col("host_pages")))))
    offers = F.col("named") | (F.col("text") >= 0.6 * F.col("class_text"))
    wanted = offers & (F.col("text") > 0) & (F.col("pages") >= CLASS_SHARE * F.col("host_pages"))
    depth = F.size(F.split("token", "/"))
    classes = tokens.groupBy("host", "vector", "pages").agg(
        F.max(F.when(wanted, F.struct("named", F.when(F.col("named"), F.col("text")).otherwise(0).alias("held"),
                                      depth.alias("depth"), "token"))).alias("slot"),
        F.collect_list(F.when(F.col("same"), F.col("token"))).alias("constant"))
    order = F.struct("slot.named", "pages", "slot.token")
    return classes.groupBy("host").agg(
        F.sort_array(F.collect_list(F.when(F.col("slot").isNotNull(), order)), asc=False).alias("slots"),
        F.flatten(F.collect_list("constant")).alias("constant")).select("host", "slots.token", "constant") \
        .withColumnRenamed("token", "slots")


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [article_text(page.as_py(), slots or [], frozenset(constant or ()))
                 for page, slots, constant in zip(batch["html"], batch["slots"].to_pylist(), batch["constant"].to_pylist())]
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                               pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    spark = pages.sparkSession
    path = work_path(spark, "page-templates")
    deduce_templates(pages).write.parquet(path)  # Spark then knows the size and may broadcast it
    return pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(
        spark.read.parquet(path), "host", "left").mapInArrow(
        _text_batches, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_articles(spark.read.parquet(f"{base}/pages.parquet"))
