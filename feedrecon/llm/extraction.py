"""Main text of web pages, with a wrapper inferred for every host.

Each page becomes a stream of text blocks, every block named by the chain of
containers around it. Counts over all pages of a host tell the site's template
from its content: a container in which all text is repeated by most pages is fixed,
and all other text fills slots. So a heading or a paragraph that articles share stays
where it is, among text that they do not share. A page's main text is what stands in the
slots of its article, or of its body if the host's articles are only teasers there.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm import common

FIXED_PAGES = 3  # text may be template if so many different pages share it,
FIXED_SHARE = 0.5  # and this share of the host's pages that have its article or, outside articles, its container;
# it is if that holds for everything that its container ever holds

# Comments, elements whose content is not markup, then tags; a tag's quoted attributes may hold ">".
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none", re.IGNORECASE)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br picture source input".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset(
    "html head body main article section div nav header footer aside form ul ol dl table figure menu dialog details "
    "fieldset blockquote".split()
)
BOILERPLATE_TAGS = frozenset("head nav footer aside menu dialog".split())
STATES = frozenset("has have no not with without is hide show".split())  # "has-sidebar" describes a page, not a sidebar
BOILERPLATE_NAMES = frozenset(
    "ad ads adslot advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notices alert popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs sidebar "
    "aside widget share sharing social comment comments disqus replies respond footer related recommended newsletter "
    "subscribe subscription signup login search complementary contentinfo masthead toolbar pagination pager".split()
)


@dataclass
class Block:
    path: str
    text: str
    boilerplate: bool
    article: bool
    linked: int  # characters that stand in links
    region: str  # path of the outermost article around it, or else its own
    element: int  # which element of the page that is

    @property
    def worth(self) -> int:
        """Characters outside links less those inside; a list of links has less than nothing."""
        return len(self.text) - 2 * self.linked


def _named(attributes: str) -> list[list[str]]:
    """Every class, id and role, each in its parts."""
    found = []
    for match in _NAMES.finditer(attributes):
        found += [re.split(r"[_-]+", x) for x in (match[2] or match[3] or match[4] or "").lower().split()]
    return found


@dataclass
class _Marked:
    """A container that its name or tag makes look like boilerplate, and what it holds."""

    doubtful: bool  # only part of a name says so, or it is a form
    articles: int = 0
    size: int = 0


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, white space reduced to single spaces and character references decoded.

    A container with a name of boilerplate merely surrounds the content if all articles of the page are inside, or, in
    a page without articles, if only part of its name says so and most of the text is inside.
    """
    out: list[tuple[Block, tuple[int, ...]]] = []
    # tag, path, boilerplate, marked containers around it, region and element of the outermost article, own element
    stack: list[tuple[str, str, bool, tuple[int, ...], str, int, int]] = [("", "", False, (), "", 0, 0)]
    marked: list[_Marked] = []
    parts: list[str] = []
    linked, in_link, at, elements, articles, size = 0, 0, 0, 0, 0, 0
    page = page or ""

    def close() -> None:
        nonlocal linked, size
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                _, path, boilerplate, marks, region, article, element = stack[-1]
                out.append((Block(path, text, boilerplate, article > 0, min(linked, len(text)), region or path, article or element), marks))
                if not boilerplate:
                    size += len(text)
                    for k in marks:
                        marked[k].size += len(text)
            parts.clear()
        linked = 0

    for match in _TOKEN.finditer(page):
        if match.start() > at:
            parts.append(page[at : match.start()])
            linked += (match.start() - at) * in_link
        at = match.end()
        tag = match[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if match[2] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        if tag not in CONTAINERS or tag in VOID:
            continue
        if match[2]:
            if any(x[0] == tag for x in stack):
                while stack.pop()[0] != tag:
                    pass
            in_link = 0
            continue
        _, path, boilerplate, marks, region, article, _ = stack[-1]
        attributes = match[4]
        names = _named(attributes) if "=" in attributes else []
        elements += 1
        if tag == "body" and stack[-1][0] == "head":
            stack.pop()
            boilerplate = False
        label = ".".join([tag, *sorted({x for name in names for x in name if x and not x.isdigit()})])
        path = f"{path}/{label}"
        if tag not in ("html", "body", "article", "main"):
            boilerplate = boilerplate or tag in BOILERPLATE_TAGS or (tag == "header" and not article)
            boilerplate = boilerplate or bool(attributes and _HIDDEN.search(attributes))
            telling = [x for x in names if x[0] not in STATES and not BOILERPLATE_NAMES.isdisjoint(x)]
            if telling or tag == "form":
                marks = (*marks, len(marked))
                marked.append(_Marked(not any(BOILERPLATE_NAMES.issuperset(x) for x in telling)))
        elif tag in ("article", "main") and not article:
            region, article = path, elements
            if not boilerplate:
                articles += 1
                for k in marks:
                    marked[k].articles += 1
        stack.append((tag, path, boilerplate, marks, region, article, elements))
    if at < len(page):
        parts.append(page[at:])
    close()
    unwanted = {k for k, x in enumerate(marked) if (x.articles < articles if articles else not x.doubtful or 2 * x.size <= size)}
    for block, marks in out:
        block.boilerplate = block.boilerplate or not unwanted.isdisjoint(marks)
    return [block for block, _ in out]


def _key(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def text_key(block: Block) -> int:
    """Stands for a text in its container."""
    return _key(f"{block.path}\n{block.text}")


def template_texts(pages: list[str | None]) -> list[int]:
    """The keys of the fixed texts of one host's pages; pages with equal content count once."""
    contents = {tuple((x.region, x.path, text_key(x)) for x in blocks(page) if not x.boilerplate) for page in pages}
    regions = Counter(region for content in contents for region in {region for region, *_ in content})
    texts = Counter(text for content in contents for text in set(content))
    shared = {x for x, n in texts.items() if n >= FIXED_PAGES and n >= FIXED_SHARE * regions[x[0]]}
    mixed = {path for _, path, _ in texts.keys() - shared}
    return [key for _, path, key in shared if path not in mixed]


def _worths(found: list[Block]) -> dict[int, float]:
    """The mean worth of a page's elements in every region."""
    total, elements = Counter(), defaultdict(set)
    for x in found:
        total[x.region] += x.worth
        elements[x.region].add(x.element)
    return {_key(region): total[region] / len(elements[region]) for region in total}


def main_text(page: str | None, template: frozenset[int] = frozenset(), worths: Mapping[int, float] | None = None) -> str:
    """The text in the slots of the page's article, or of its body if that holds more than an article does.

    ``template`` has the keys of the host's fixed texts and ``worths`` what an element of each region holds on the
    host's pages; regions not in there are judged by this page alone. Lists of links outside articles are left out.
    """
    found = [x for x in blocks(page) if not x.boilerplate and text_key(x) not in template]
    inside = [x for x in found if x.article]
    if len(inside) < len(found):
        known = {**_worths(found), **(worths or {})}
        worth = {x.region: known[_key(x.region)] for x in found}
        outside = [x for x in found if not x.article and worth[x.region] > 0]
        if outside and max((worth[x.region] for x in inside), default=0) < max(worth[x.region] for x in outside):
            inside = outside
    return "\n\n".join(x.text for x in inside)


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def templates(pages: DataFrame) -> DataFrame:
    """(host, template, worths) of every host, from the blocks of all its pages (host, html)."""

    def count(batches):
        for batch in batches:
            for part in common.chunks(batch, "html"):
                rows = []
                for name, page in zip(part.column("host").to_pylist(), part.column("html")):
                    found = [x for x in blocks(page.as_py()) if not x.boilerplate]
                    keys = [text_key(x) for x in found]
                    content, seen = hash(tuple(keys)), set()  # the hash of integers is the same in every process
                    for x, key in zip(found, keys):
                        rows.append((name, _key(x.region), _key(x.path), key, content, x.worth, int(x.element not in seen)))
                        seen.add(x.element)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)

    names = ["host", "region", "container", "text", "content", "worth", "elements"]
    found = common.stored(
        pages.where("host <> ''").select("host", "html").mapInArrow(count, "host string, " + ", ".join(f"{x} long" for x in names[1:])), "page-blocks"
    )
    having = found.groupBy("host", "region").agg(F.countDistinct("content").alias("having"))
    texts = found.groupBy("host", "region", "container", "text").agg(F.countDistinct("content").alias("pages"), F.sum("worth").alias("worth"))
    shared = (F.col("pages") >= FIXED_PAGES) & (F.col("pages") >= FIXED_SHARE * F.col("having"))
    texts = common.stored(texts.join(having, ["host", "region"]).withColumn("shared", shared), "page-texts")
    whole = texts.groupBy("host", "container").agg(F.min("shared").alias("whole")).where("whole")
    fixed = texts.where("shared").join(whole, ["host", "container"])
    fixed = common.stored(fixed.select("host", "region", "text", "worth"), "fixed-texts")
    slots = found.select("host", "region", "worth", "elements").unionByName(fixed.select("host", "region", (-F.col("worth")).alias("worth"), F.lit(0).cast("long").alias("elements")))
    regions = (
        slots.groupBy("host", "region").agg(F.sum("worth").alias("worth"), F.sum("elements").alias("elements"))
        .where(F.col("elements") >= FIXED_PAGES).groupBy("host")
        .agg(F.map_from_entries(F.collect_list(F.struct("region", F.col("worth") / F.col("elements")))).alias("worths"))
    )
    return regions.join(fixed.groupBy("host").agg(F.collect_set("text").alias("template")), "host", "left").select("host", "template", "worths")


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page (page_id, url, html).

    Null html counts as empty and gives an empty text. Pages without a usable URL are read without a template.
    """
    pages = pages.select("page_id", "url", "html", host(F.coalesce("url", F.lit(""))).alias("host"))
    known = common.stored(templates(pages), "page-templates")

    def work(batches):
        for batch in batches:
            texts = []
            for page, template, worths in zip(batch.column("html"), batch.column("template"), batch.column("worths")):
                texts.append(main_text(page.as_py(), frozenset(template.as_py() or ()), dict(worths.as_py() or ())))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(known, "host", "left").select("page_id", "url", "html", "template", "worths").mapInArrow(
        work, f"page_id {kind}, url string, text string"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract(common.table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
