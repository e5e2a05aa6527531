"""Main text of web pages, found by a consensus among the pages of a host.

Pages of one site share a layout. Each page scores its containers by the text
that stands directly in them; the scores are added up per host and generalised
tag-class path; and every page is read again at its host's winning path. A
page without that path falls back on its own best container. Where no article
or main element tells how far the article goes, the containers beside it that
hold paragraphs belong to it too.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutegate.session import materialize

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template iframe textarea title svg select object".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr math mfrac mi mn mo mrow ms msqrt msub msubsup msup mtext".split()
)
# Elements that stand outside of articles, and words in a class, id or role that
# mark others as such. Wrappers around the article can look the same.
OUTSIDE = set("nav footer aside form button dialog menu head fieldset".split()) | RAW
OUTSIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login paywall nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination pager sidebar aside widget footer masthead topbar toolbar "
    "social share sharing related recommended comment comments respond reply replies disqus complementary contentinfo "
    "search dialog form skip".split()
)
# Words that such a name may have besides. With other words it is about
# something else, as in share-price or comment-count.
PART_WORDS = set(
    "area bar block body bottom box button buttons card column container content div element frame group header inner item items "
    "label layer left link links list main message module outer page panel part post posts right row section site slot small space "
    "text thread title top unit user wrap wrapper zone primary secondary reader".split()
)
# Words that turn such a name into one of the page's layout, as in no-sidebar.
STATE_WORDS = set("no not non without has have with hide hides hidden show shows is enabled disabled open closed free".split())
# What is said in these is no article, even where it is most of a page.
NEVER_WORDS = set(
    "ad ads advert adverts advertisement advertising cookie cookies consent gdpr comment comments respond reply replies disqus".split()
)
NEVER_WRAPPERS = set("nav footer aside button dialog menu".split()) | RAW
# An open element of the key ends where one of its values begins.
ENDS_BEFORE = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option"},
}
SCOPES = {"table", "ul", "ol", "dl", "div", "article", "section", "main", "body", "html", "td", "th", "li", "blockquote"}

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = {"p", "blockquote", "pre"}
LEAST_PARAGRAPH = 80  # characters from which text in other elements is a paragraph

# A tag that is not closed ends before the next one.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-zA-Z!?][^<>]*>", re.S
)
_ATTRIBUTE = re.compile(r"([\w:-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class Element:
    tag: str
    parent: int
    path: str  # a hash of the tags and classes around it
    outside: bool
    never: bool = False  # outside whatever it holds
    in_article: bool = False
    in_link: bool = False
    block: int = 0  # the element itself, or what an inline one stands in
    text: int = 0  # characters directly in it, those of links left out
    depth_text: int = 0  # characters anywhere in it


@dataclass
class Page:
    elements: list[Element] = field(default_factory=lambda: [Element("", 0, "", False)])
    said: list[tuple[int, str, int]] = field(default_factory=list)  # element, text and characters in links, in page order
    blocks: list[tuple[int, str]] = field(default_factory=list)  # element and text of what is not outside
    paragraphs: list[int] = field(default_factory=list)  # which of the blocks are paragraphs


def _attributes(source: str) -> dict[str, str]:
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(source)}


def _marking_words(attributes: dict[str, str]) -> tuple[set[str], set[str]]:
    """Words of the names in class, id and role: of those that name a part of a
    page and nothing else, and of the others. Names that only tell whether the
    page has such a part are left out."""
    plain: set[str] = set()
    mixed: set[str] = set()
    for name in " ".join(attributes.get(k, "") for k in ("class", "id", "role")).split():
        own = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
        if not own & STATE_WORDS:
            (plain if own <= OUTSIDE_WORDS | PART_WORDS else mixed).update(own)
    return plain, mixed


def _is_outside(tag: str, attributes: dict[str, str], in_article: bool) -> tuple[bool, bool]:
    """Whether an element looks as if it stood outside of the article, and
    whether that holds whatever is in it."""
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or _HIDDEN.search(attributes.get("style", "")):
        return True, False
    if tag in ("html", "body", "main"):
        return False, False
    plain, mixed = _marking_words(attributes)
    never = bool(plain & NEVER_WORDS)
    if tag in OUTSIDE or (tag == "header" and not in_article):
        return True, tag in NEVER_WRAPPERS or never
    if tag == "article":
        return never, never
    # Within an article only a name without further words counts.
    marks = plain if in_article or tag in HEADINGS | PARAGRAPHS else plain | mixed
    return bool(marks & OUTSIDE_WORDS) or (not in_article and "header" in marks), never


def _free_wrappers(page: Page) -> None:
    """Settle which elements are outside. One that only looks so is a wrapper
    if it holds the page's articles or most of its text."""
    elements = page.elements
    own = [0] * len(elements)
    for i, text, linked in page.said:
        own[i] += max(len(text) - 2 * linked, 0)
    for i, e in enumerate(elements):
        if e.tag == "main":
            while i := elements[i].parent:
                elements[i].never = False
    # Whatever is inside of an element that is outside for good counts nowhere.
    lost, covered = [False] * len(elements), [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        lost[i] = lost[e.parent] or (e.outside and e.never)
        covered[i] = covered[e.parent] or e.outside
    held = [0 if gone else n for n, gone in zip(own, lost)]
    total = sum(held)
    articles = [not gone and e.tag in ("article", "main") and not e.outside for e, gone in zip(elements, lost)]
    # Articles in a sidebar are teasers where the page has others.
    free = any(a and not c for a, c in zip(articles, covered))
    for i in range(len(elements) - 1, 0, -1):
        e = elements[i]
        if e.outside and not e.never and ((articles[i] and not free) or 2 * held[i] > total):
            e.outside = False
        if not e.outside:
            held[e.parent] += held[i]
            articles[e.parent] |= articles[i]
    for e in elements[1:]:
        e.outside |= elements[e.parent].outside


def parse_page(source: str) -> Page:
    """Elements and text blocks of a page, however broken its markup."""
    page = Page()
    elements = page.elements
    stack = [0]
    opened: Counter[str] = Counter()  # tags in the stack
    held: list[str] = []
    owner, linked = 0, 0

    def add(text: str) -> None:
        nonlocal linked, owner
        if text:
            if not held:
                owner = elements[stack[-1]].block
            held.append(text)
            if elements[stack[-1]].in_link:
                linked += len(text)

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            page.said.append((owner, text, linked))
        held.clear()
        linked = 0

    def close_from(depth: int) -> None:
        opened.subtract(elements[i].tag for i in stack[depth:])
        del stack[depth:]

    at = 0
    while m := _TAG.search(source, at):
        add(source[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            add(" ")
        if m[1]:
            if opened[tag] > 0:
                close_from(next(d for d in range(len(stack) - 1, 0, -1) if elements[stack[d]].tag == tag))
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = elements[stack[depth]].tag
                if open_tag == "p" or tag in ENDS_BEFORE.get(open_tag, ()):
                    close_from(depth)
                    break
                if open_tag in SCOPES:
                    break
        above = elements[stack[-1]]
        attributes = _attributes(m[3] or "")
        kind = ".".join([tag, *sorted(re.sub(r"\d+", "#", attributes.get("class", "")).split())])
        path = above.path if tag in INLINE else hashlib.md5(f"{above.path}>{kind}".encode()).hexdigest()
        element = Element(tag, stack[-1], path, *_is_outside(tag, attributes, above.in_article))
        element.in_article = above.in_article or tag in ("article", "main")
        element.in_link = above.in_link or tag == "a"
        element.block = above.block if tag in INLINE else len(elements)
        elements.append(element)
        if tag in RAW and not (m[3] or "").endswith("/"):
            close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
            at = close.end() if close else len(source)
            continue
        stack.append(len(elements) - 1)
        opened[tag] += 1
    add(source[at:])
    end_block()
    _free_wrappers(page)
    for i, text, linked in page.said:
        if elements[i].outside:
            continue
        own = len(text) - 2 * linked
        if own > 0 and (elements[i].tag in PARAGRAPHS or own >= LEAST_PARAGRAPH):
            page.paragraphs.append(len(page.blocks))
        page.blocks.append((i, text))
        # A paragraph speaks for the element around it.
        home = elements[i].parent if elements[i].tag in ("p", "blockquote", "pre", "li") else i
        elements[home].text += max(own, 0)
        elements[i].depth_text += len(text)
    for e in reversed(elements[1:]):
        elements[e.parent].depth_text += e.depth_text
    return page


def score_containers(page: Page) -> dict[str, float]:
    """Share of the page's text that stands directly in each kind of container."""
    scores: Counter[str] = Counter()
    for e in page.elements:
        if e.text:
            scores[e.path] += e.text
    total = sum(scores.values())
    return {path: n / total for path, n in scores.items()}


def _widened(page: Page, i: int) -> int:
    """The article around a container: the outermost article or else main, or
    the widest element that adds little to it, such as a heading."""
    around, j = [], i
    while j:
        around.append(j)
        j = page.elements[j].parent
    for tag in ("article", "main"):
        if named := [j for j in around if page.elements[j].tag == tag]:
            return named[-1]
    for above in around[1:]:
        e = page.elements[above]
        if e.tag in ("body", "html") or e.depth_text > 1.3 * page.elements[i].depth_text + 200:
            break
        i = above
    return i


def _beside(page: Page, roots: set[int]) -> set[int]:
    """The blocks around containers: in each one's parent those from the first
    paragraph, or the headings above it, to the last."""
    elements = page.elements
    parents = {elements[i].parent for i in roots if elements[i].tag not in ("article", "main", "body", "html", "")}
    if not parents:
        return set()
    # The first and last paragraph anywhere below each element.
    spans: list[tuple[int, int] | None] = [None] * len(elements)

    def widen(i: int, first: int, last: int) -> None:
        old = spans[i] or (first, last)
        spans[i] = min(old[0], first), max(old[1], last)

    for b in page.paragraphs:
        widen(elements[page.blocks[b][0]].parent, b, b)
    for i in range(len(elements) - 1, 0, -1):
        if span := spans[i]:
            widen(elements[i].parent, *span)
    blocks: set[int] = set()
    for parent in parents:
        if not spans[parent]:
            continue
        first, last = spans[parent]
        while first and elements[i := page.blocks[first - 1][0]].tag in HEADINGS and elements[i].parent == parent:
            first -= 1
        blocks.update(range(first, last + 1))
    return blocks


def extract_text(page: Page, path: str | None) -> str:
    """Blocks of the containers at ``path``, or of the page's best container
    where it has none, and of those beside them, joined by line feeds."""
    found = [i for i, e in enumerate(page.elements) if e.path == path and e.text and e.tag not in INLINE]
    if not found:
        scores = score_containers(page)
        best = max(scores, key=lambda p: (scores[p], p), default=None)
        found = [i for i, e in enumerate(page.elements) if e.path == best and e.text and e.tag not in INLINE]
    roots = {_widened(page, i) for i in found}
    beside = _beside(page, roots)
    inside = [0 in roots]
    for i, e in enumerate(page.elements[1:], 1):
        inside.append(i in roots or inside[e.parent])
    return "\n".join(text for b, (i, text) in enumerate(page.blocks) if inside[i] or b in beside)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Votes of a task's pages, added up per host and path."""
    votes: Counter[tuple[str, str]] = Counter()

    def counted() -> pa.RecordBatch:
        hosts, paths = zip(*votes)
        return pa.record_batch([pa.array(hosts), pa.array(paths), pa.array(votes.values(), pa.float64())], ["host", "path", "votes"])

    for batch in batches:
        for host, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            for path, score in score_containers(parse_page(source or "")).items():
                votes[host, path] += score
        if len(votes) > 100_000:
            yield counted()
            votes.clear()
    if votes:
        yield counted()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sources, paths = batch.column("html").to_pylist(), batch.column("path").to_pylist()
        texts = [extract_text(parse_page(s or ""), p) for s, p in zip(sources, paths)]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``, ``html``):
    ``page_id, url, text, n_chars``.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments. Null or empty html, and pages that
    have nothing else, give an empty text. Pages without a url form one host.
    Between paths with equal votes the first in order wins. Repeated rows are
    read alike. An empty table gives an empty result. Other columns are not
    read."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), host.alias("host"), "html")
    votes = rows.select("host", "html").mapInArrow(_votes, "host string, path string, votes double")
    votes = votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
    best = F.min_by("path", F.struct(-F.col("votes"), F.col("path")))
    winners = materialize(votes.groupBy(F.col("host").alias("_host")).agg(best.alias("path")), "page_paths")
    read = rows.join(winners, rows["host"] == winners["_host"], "left").select("page_id", "url", "html", "path")
    texts = read.mapInArrow(_texts, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every crawled page, without what surrounds it."""
    return extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
