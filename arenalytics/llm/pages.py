"""Main text of web pages by removing what a site repeats.

Every element of a page is hashed with all it contains.  Spark counts beside how
many different texts of a host each hash occurs; what several texts share is the
template of the site and is deleted with everything inside.  Sites publish one
text under several addresses, so pages with equal text count once.  A repeated
heading, paragraph, list or table between texts of the page's own stays: recipes
share the heading "Ingredients".

Navigation, adverts, forms and the like that differ from page to page are recognised
by their elements and class names.  These never discard the longest marked article nor, on
pages without one, an element that holds most of the text, such as a form around it.  Where the
marked articles hold at least half of the text that is left, only they count, and their
paragraphs and headings are never taken for a template.

Cases: NULL and empty pages give an empty text; unclosed and stray tags are
accepted; pages without a host share one; repeated rows are extracted one by
one; other columns stay as they are.  The time to read a page grows with its length,
whatever its tags.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from arenalytics.llm.text import slices
from arenalytics.session import materialize

MIN_PAGES = 5  # with different texts that share an element before it counts as template

# A tag never reaches past the next "<" outside quotes, so broken tags cost no more than others.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']|"[^"]*+"|'[^']*+')*+)>""", re.DOTALL
)
ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template svg annotation".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr br "
    "math semantics mi mn mo ms mtext mrow mstyle msup msub msubsup mfrac msqrt mroot mover munder mpadded mfenced".split()
)
ARTICLE = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset("p blockquote pre".split()) | INLINE | ARTICLE
# What a text itself may repeat from page to page between its own sentences.
PASSAGES = HEADINGS | frozenset("p blockquote pre ul ol dl table".split())
# Parts of lists and tables: "Yes" or "10" in many of them is no template.
ITEMS = frozenset("li dt dd caption thead tbody tfoot tr td th".split())
# Elements, and class, id and role names, that hold no main text.
BOILERPLATE = frozenset("nav footer aside form button select dialog menu object audio video canvas".split())
BOILERPLATE_NAMES = frozenset(
    "banner popup modal overlay cookie cookies "
    "consent notice newsletter subscribe subscription signup login nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar aside footer masthead share sharing social related recommended "
    "pagination pager toolbar widget search complementary contentinfo "
    "site-footer page-footer site-nav main-nav main-menu main-navigation site-navigation nav-menu nav-links "
    "cookie-banner cookie-notice cookie-consent newsletter-signup share-buttons social-share social-links "
    "related-posts related-articles".split()
)
# Texts of readers and advertisers.
FOREIGN_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo ad-container ad-banner ad-slot "
    "comment comments disqus replies user-comments reader-comments comments-area comments-section comment-list "
    "comment-form comment-respond".split()
)
# Boilerplate by a name or as a form around it, which an article inside or most of the page's text outweighs; foreign
# texts, which only an article outweighs, since they can be longer than the main text; and boilerplate in any case.
NAMED, FOREIGN, ALWAYS = 1, 2, 3
RAW_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in RAW}
# Elements whose start ends an open element of the same list.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
    "nav ol p pre section table ul".split()
)


class Element:
    """An element with its children: texts and further elements."""

    __slots__ = ("tag", "parent", "children", "boilerplate", "hash", "size", "linked", "held")

    def __init__(self, tag: str, boilerplate: int = 0, parent: Element | None = None):
        self.tag = tag
        self.parent = parent
        self.children: list[str | Element] = []
        self.boilerplate = boilerplate
        self.hash = 0
        self.size = 0  # characters outside boilerplate
        self.linked = 0  # those in links
        self.held = 0  # characters outside what is boilerplate in any case

    def seal(self) -> None:
        """Hash and measure the element with all it contains."""
        parts = [self.tag]
        for child in self.children:
            if isinstance(child, str):
                parts.append(" ".join(child.split()))
                self.size += len(parts[-1])
                self.held += len(parts[-1])
            else:
                parts.append(f"<{child.hash}>")
                if not child.boilerplate:
                    self.size += child.size
                    self.linked += child.linked
                if child.boilerplate < FOREIGN:
                    self.held += child.held
        if self.tag == "a":
            self.linked = self.size
        self.hash = xxh3_64_intdigest("\x00".join(parts).encode("utf-8", "replace")) - 2**63


def _boilerplate(tag: str, attributes: str) -> int:
    if tag in BOILERPLATE:
        return NAMED if tag == "form" else ALWAYS
    if not attributes or tag in ("html", "body"):
        return 0
    values = {name.lower(): a or b or c for name, a, b, c in reversed(ATTRIBUTE.findall(attributes))}
    if "hidden" in values or HIDDEN_STYLE.search(values.get("style", "")):
        return ALWAYS
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).lower().replace("_", "-").split()
    if not FOREIGN_NAMES.isdisjoint(names):
        return FOREIGN
    return 0 if BOILERPLATE_NAMES.isdisjoint(names) else NAMED


def parse(html: str) -> Element:
    """The element tree of a page, every element sealed."""
    root = Element("")
    stack = [root]
    depths: dict[str, list[int]] = defaultdict(list)  # of the open elements, by tag
    discarded = 0  # open elements that are boilerplate in any case
    article = None  # the longest marked one

    def close_to(depth: int) -> None:
        nonlocal article, discarded
        while len(stack) > depth:
            element = stack.pop()
            depths[element.tag].pop()
            element.seal()
            if element.tag in ARTICLE and not discarded and element.size > (article.size if article else 0):
                article = element
            discarded -= element.boilerplate == ALWAYS

    def innermost(tags: set[str] | frozenset[str]) -> int:
        """Depth of the innermost open element among ``tags``, 0 if none."""
        return max((depths[tag][-1] for tag in tags if depths[tag]), default=0)

    at = 0
    while match := TOKEN.search(html, at):
        if match.start() > at:
            stack[-1].children.append(unescape(html[at : match.start()]))
        at = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            if depth := innermost({tag}):
                close_to(depth)
        elif tag in RAW:
            if not attributes.endswith("/") or tag not in ("svg", "annotation"):
                end = RAW_ENDS[tag].search(html, at)
                at = end.end() if end else len(html)
        elif tag in VOID:
            stack[-1].children.append("\n" if tag == "br" else Element(tag))
        else:
            if tag in ENDS_PARAGRAPH and (depth := innermost({"p"})):
                close_to(depth)
            elif tag in CLOSES and (depth := innermost(CLOSES[tag])) > innermost({"ul", "ol", "dl", "table", "select"}):
                close_to(depth)
            element = Element(tag, _boilerplate(tag, attributes), stack[-1])
            stack[-1].children.append(element)
            if not attributes.endswith("/"):
                depths[tag].append(len(stack))
                stack.append(element)
                discarded += element.boilerplate == ALWAYS
    if at < len(html):
        stack[-1].children.append(unescape(html[at:]))
    close_to(1)
    root.seal()
    if not article:
        _keep_most(root)
    while article:
        article.boilerplate, article = 0, article.parent
    return root


def _keep_most(root: Element) -> None:
    """Unmark named boilerplate that holds most of the page's text."""
    element = root
    while element:
        large = (c for c in element.children if isinstance(c, Element) and c.boilerplate <= NAMED and 2 * c.held > root.held)
        element = next(large, None)
        if element:
            element.boilerplate = 0


def _articles(element: Element) -> list[Element]:
    """Outermost marked articles in page order."""
    found, waiting = [], [element]
    while waiting:
        element = waiting.pop()
        if element.boilerplate:
            continue
        if element.tag in ARTICLE:
            found.append(element)
        else:
            waiting += [child for child in reversed(element.children) if isinstance(child, Element)]
    return found


def template_candidates(root: Element) -> set[int]:
    """Hashes of the elements that a site may repeat."""
    found: set[int] = set()
    waiting = [(root, False)]
    while waiting:
        element, marked = waiting.pop()
        if element.boilerplate or not element.children:
            continue
        marked = marked or element.tag in ARTICLE
        if _may_repeat(element, marked):
            found.add(element.hash)
        waiting += [(child, marked) for child in element.children if isinstance(child, Element)]
    return found


def _may_repeat(element: Element, marked: bool) -> bool:
    if element.tag in ITEMS:  # entries of a menu are links and nothing else
        return not marked and 0 < element.size == element.linked
    return element.tag not in (PROSE if marked else INLINE | {"", "html", "body"})


def _remaining(element: Element, template: set[int], marked: bool) -> list[tuple[str | Element, bool]]:
    """Children of an element that are neither boilerplate nor template, and whether each
    stays with all it contains."""
    EMPTY, REPEATED, OWN = range(3)

    def kind(child: str | Element) -> int:
        if isinstance(child, str):
            return OWN if child.strip() else EMPTY
        if child.boilerplate or child.hash in template and _may_repeat(child, marked):
            return REPEATED
        return OWN if child.size else EMPTY

    kinds = list(map(kind, element.children))
    if REPEATED not in kinds:
        return [(child, False) for child in element.children]
    # Nearest neighbours with text, on both sides of each child.
    before = list(accumulate(kinds, lambda last, now: now or last, initial=EMPTY))
    after = list(accumulate(reversed(kinds), lambda last, now: now or last, initial=EMPTY))[-2::-1]
    left = []
    for child, what, one, other in zip(element.children, kinds, before, after):
        if what != REPEATED:
            left.append((child, False))
        elif not child.boilerplate and other == OWN and (child.tag in HEADINGS or child.tag in PASSAGES and one == OWN):
            left.append((child, True))
    return left


def _text(roots: list[Element], template: set[int], with_articles: bool = True) -> str:
    """Text of ``roots`` outside boilerplate and template, one space between blocks."""
    pieces: list[str] = []
    waiting: list[tuple[str | Element, bool, bool]] = [(root, False, False) for root in reversed(roots)]
    while waiting:
        node, marked, whole = waiting.pop()
        if isinstance(node, str):
            pieces.append(node)
            continue
        if node.tag in ARTICLE:
            if not with_articles:
                continue
            marked = True
        if node.boilerplate or not marked and node.tag == "header":
            continue
        if node.tag not in INLINE:
            pieces.append("\n")
            waiting.append(("\n", marked, whole))
        left = _remaining(node, set() if whole else template, marked)
        waiting += [(child, marked, whole or stays) for child, stays in reversed(left)]
    return " ".join("".join(pieces).split())


def main_text(root: Element, template: set[int]) -> str:
    """Text of the marked articles, or of the whole page where they hold the smaller part."""
    if articles := _articles(root):
        text = _text(articles, template)
        if len(text) >= len(_text([root], template, with_articles=False)):
            return text
    return _text([root], template)


def host_of(url: Column) -> Column:
    """Lower-case host name of a URL; empty when there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _page_elements(pages: DataFrame) -> DataFrame:
    """One row per element that the site of a page may repeat, for ``pages`` with host,
    key and HTML; ``content`` is a hash of the text of the page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, contents, hashes = [], [], []
            for row, html in enumerate(batch.column(2).to_pylist()):
                root = parse(html or "")
                found = template_candidates(root)
                content = xxh3_64_intdigest(main_text(root, set()).encode("utf-8", "replace")) - 2**63
                rows += [row] * len(found)
                contents += [content] * len(found)
                hashes += found
            places = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(places), batch.column(1).take(places),
                    pa.array(contents, pa.int64()), pa.array(hashes, pa.int64()),
                ],
                names=["host", "page", "content", "hash"],
            )

    return pages.mapInArrow(run, "host string, page long, content long, hash long")


def site_templates(elements: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host`` and ``hash`` of the elements that several texts of a host share."""
    # Equal texts are counted first, so that each has one vote.
    texts = elements.select("host", "hash", "content").distinct().groupBy("host", "hash")
    return texts.agg(F.count("content").alias("texts")).where(F.col("texts") >= min_pages).select("host", "hash")


def extract_main_text(
    pages: DataFrame, min_pages: int = MIN_PAGES, url_col: str = "url", html_col: str = "html", text_col: str = "main_text"
) -> DataFrame:
    """``pages`` without the HTML, with the main text as ``text_col``."""
    # Under one name, the columns of the input can't clash with those added here.
    keyed = pages.select(F.struct("*").alias("row"), host_of(F.col(url_col)).alias("host"), F.xxhash64(html_col).alias("page"))
    elements = materialize(_page_elements(keyed.select("host", "page", F.col("row")[html_col].alias("html"))))
    # No page gets more hashes than it has elements, however many its site repeats.
    templates = elements.join(site_templates(elements, min_pages), ["host", "hash"])
    templates = templates.groupBy("host", "page").agg(F.collect_set("hash").alias("template"))
    rows = keyed.join(templates.hint("shuffle_hash"), ["host", "page"], "left")
    kept = [column for column in pages.columns if column not in (html_col, text_col)]
    schema = pages.select(*kept).schema.add(text_col, "string")
    columns = [F.col("row")[column].alias(f"c{n}") for n, column in enumerate([*kept, html_col])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            *others, html, template = batch.columns
            texts = [
                main_text(parse(page or ""), set(hashes or ())) for page, hashes in zip(html.to_pylist(), template.to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([*others, pa.array(texts, pa.string())], names=[*kept, text_col])

    return rows.select(*columns, "template").mapInArrow(run, schema)
