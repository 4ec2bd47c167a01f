"""Main text of web pages.

Three things mark what is not the article.  Some elements say so themselves:
menus, forms, scripts, or a class such as "cookie".  Most pages name their
article.  And what a site's template prints recurs on page after page: the
subtrees of every page are hashed and counted per host, and a subtree found
on most of a host's different articles' pages is removed wherever it stands.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.storage import Scratch, read_table

#: A subtree is part of the template if it is on this share of a host's pages, and on so many.
TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 10

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose contents are no text of the page, or are shown only in place of another.
RAW = set("script style template noscript textarea title iframe svg select annotation annotation-xml".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter output progress q "
             "rp rt ruby s samp small span strike strong sub sup time tt u var object math maction merror mfrac mi "
             "mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup "
             "mtext munder munderover semantics".split())
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                "th": {"td", "th"}, "p": {"p"}}
#: Elements and class, id or role words of what surrounds an article.
BOILERPLATE_TAGS = set("nav footer aside form button dialog menu head".split())
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo "
    "promoted related search share sharing sidebar skip social sponsor sponsored subscribe".split())

_NAME = re.compile(r"[a-zA-Z][^\s/>]*")
_STOP = re.compile(r"""[>"']""")
_NAMED = re.compile(r"""(?:^|\s)(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Page:
    """A page's text blocks outside boilerplate elements, in order: text, level (2 inside
    an article, 1 inside the main element, else 0) and innermost element.  An element has
    the hash of its subtree and its parent, an earlier element; -1 is the page itself."""

    blocks: list[tuple[str, int, int]]
    subtrees: list[int]
    parents: list[int]


class _Element:
    __slots__ = ("tag", "level", "dropped", "hash", "number")

    def __init__(self, tag: str, level: int, dropped: bool, number: int):
        self.tag, self.level, self.dropped, self.number = tag, level, dropped, number
        self.hash = xxhash.xxh64(tag)


class _Tags:
    """Finds where tags end, reading the page once whatever is left open in it."""

    def __init__(self, html: str):
        self.html, self.quoted, self.last = html, True, html.rfind(">")

    def end(self, at: int) -> int:
        """The place of the ``>`` that ends a tag, from ``at`` on; quotes may hold others.  -1 if none."""
        place = at
        while self.quoted:
            stop = _STOP.search(self.html, place)
            if stop and stop[0] == ">":
                return stop.start()
            closing = self.html.find(stop[0], stop.end()) if stop else -1
            if closing < 0:
                # A quote or tag is left open: from here on the next > ends a tag.
                self.quoted = False
            place = closing + 1
        return self.html.find(">", at) if at <= self.last else -1


def read_page(html: str | None) -> Page:
    """The text blocks of a page and the elements they lie in.

    Unclosed comments and scripts run to the end of the page, as browsers read them.
    The time taken grows with the length of the page, also where tags, quotes or
    elements are left open.
    """
    html = html or ""
    page = Page([], [], [])
    stack = [_Element("", 0, False, -1)]
    opened: Counter[str] = Counter()
    text: list[str] = []
    tags = _Tags(html)
    at, end = 0, len(html)

    def flush() -> None:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            stack[-1].hash.update(words)
            if not stack[-1].dropped:
                page.blocks.append((words, stack[-1].level, stack[-1].number))

    def close_last() -> None:
        element = stack.pop()
        opened[element.tag] -= 1
        page.subtrees[element.number] = element.hash.intdigest() - (1 << 63)
        stack[-1].hash.update(element.hash.digest())

    while at < end:
        mark = html.find("<", at)
        if mark < 0:
            mark = end
        text.append(html[at:mark])
        if mark == end:
            break
        if html.startswith("<!--", mark):
            stop = html.find("-->", mark + 4)
            at = end if stop < 0 else stop + 3
            continue
        if html[mark + 1:mark + 2] in ("!", "?"):
            stop = html.find(">", mark)
            at = end if stop < 0 else stop + 1
            continue
        closing = html.startswith("/", mark + 1)
        name = _NAME.match(html, mark + 1 + closing)
        stop = tags.end(name.end()) if name else -1
        if stop < 0:
            text.append("<")
            at = mark + 1
            continue
        at, tag, attributes = stop + 1, name[0], html[name.end():stop]
        tag = tag.lower()
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                stop = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = stop.end() if stop else end
            text.append(" ")
            continue
        if tag in INLINE:
            continue
        if tag in ("br", "wbr", "img"):
            text.append("" if tag == "wbr" else " ")
            continue
        flush()
        if tag in VOID:
            continue
        if closing:
            if opened[tag]:
                while stack[-1].tag != tag:
                    close_last()
                close_last()
            continue
        closes = SELF_CLOSING.get(tag, {"p"})
        if stack[-1].tag in closes:
            close_last()
        parent, named = stack[-1], {}
        if attributes:
            named = {name.lower(): value.strip("\"'").lower() for name, value in _NAMED.findall(attributes)}
        level = parent.level
        if tag == "article" or named.get("itemprop") == "articlebody":
            level = 2
        elif tag == "main" or named.get("role") == "main":
            level = max(level, 1)
        if level == 2:
            # An article's own sections have names such as "related-work"; only a whole name tells here.
            words = {word for name, value in named.items() if name != "id" for word in value.split()}
        else:
            words = {word for value in named.values() for word in _WORD.findall(value)}
        dropped = (parent.dropped or tag in BOILERPLATE_TAGS or (tag not in ("body", "html", "main") and not words.isdisjoint(BOILERPLATE_WORDS))
                   or (level < 2 and (tag == "header" or "header" in words)))
        stack.append(_Element(tag, level, dropped, len(page.parents)))
        opened[tag] += 1
        page.parents.append(parent.number)
        page.subtrees.append(0)
    flush()
    while len(stack) > 1:
        close_last()
    return page


def _article(blocks: list[tuple[str, int, int]]) -> str:
    """The text in the article, else in the main element, else all text."""
    best = max((level for _, level, _ in blocks), default=0)
    return "\n".join(text for text, level, _ in blocks if level == best)


def _with_text(page: Page) -> Page:
    """The page without elements that hold no text block."""
    held = set()
    for _, _, element in page.blocks:
        while element >= 0 and element not in held:
            held.add(element)
            element = page.parents[element]
    kept = sorted(held)
    number = {element: n for n, element in enumerate(kept)} | {-1: -1}
    return Page([(text, level, number[element]) for text, level, element in page.blocks],
                [page.subtrees[element] for element in kept], [number[page.parents[element]] for element in kept])


_BLOCK = pa.struct([("text", pa.string()), ("level", pa.int32()), ("element", pa.int32())])
_PARSED = ("page_id bigint, url string, host string, article_hash bigint, blocks array<struct<text:string,level:int,element:int>>, "
           "subtrees array<bigint>, parents array<int>")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            pages = [_with_text(read_page(html.as_py())) for html in part.column("html")]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), part.column("host"),
                 pa.array([xxhash.xxh64_intdigest(_article(page.blocks)) - (1 << 63) for page in pages], pa.int64()),
                 pa.array([[dict(zip(("text", "level", "element"), block)) for block in page.blocks] for page in pages], pa.list_(_BLOCK)),
                 pa.array([page.subtrees for page in pages], pa.list_(pa.int64())),
                 pa.array([page.parents for page in pages], pa.list_(pa.int32()))],
                names=["page_id", "url", "host", "article_hash", "blocks", "subtrees", "parents"])


def _without_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for blocks, subtrees, parents, template in zip(*(batch.column(c) for c in ("blocks", "subtrees", "parents", "template"))):
            template = set(template.as_py() or ())
            gone = {-1: False}
            for element, (subtree, parent) in enumerate(zip(subtrees.as_py(), parents.as_py())):
                gone[element] = subtree in template or gone[parent]
            texts.append(_article([(b["text"], b["level"], b["element"]) for b in blocks.as_py() if not gone[b["element"]]]))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def extract_text(pages: DataFrame, share: float = TEMPLATE_SHARE, least_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """One row per page: page_id, url and its main text, blocks joined by a newline.

    Where a page has article elements only their text counts, else that of its
    main element, else all that is left.  Pages with the same such text count
    once towards a template, whatever surrounds it.  A null or empty page gives an empty text, a null url is a host
    of its own, repeated rows each give a row; other columns are ignored.
    """
    scratch = Scratch(pages.sparkSession, "pages")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    parsed = scratch.write(pages.select("page_id", "url", host.alias("host"), "html").mapInArrow(_parse, _PARSED), "pages")

    counted = parsed.groupBy("host", "article_hash").agg(F.count(F.lit(1)).alias("copies"))
    sizes = counted.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    recurring = (parsed.select("host", "article_hash", F.explode(F.array_distinct("subtrees")).alias("subtree"))
                 .distinct().groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") >= least_pages))
    # A page has few subtrees, so few can be on such a share of a host's pages: the sets stay
    # small.  Written first, they have a known size, and pages need not be shuffled to meet them.
    templates = scratch.write(
        recurring.join(sizes, "host").where(F.col("n") >= share * F.col("pages"))
        .groupBy("host").agg(F.collect_set("subtree").alias("template")), "templates")
    return parsed.join(templates, "host", "left").drop("article_hash").mapInArrow(
        _without_templates, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
