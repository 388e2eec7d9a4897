"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas, and hands them to
the elements around it, less at each step. An element's sum is discounted by
the share of its text that lies in links. The best element holds the article;
its siblings are kept too if they score well or read like paragraphs.

Names such as "sidebar" mark what surrounds an article, but also stand on articles
("has-sidebar"). An element so named is left out, unless it is an article or holds
most of the page's points: then it takes part with a lower score.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.common import read_parquet_table, slices

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S
)
# For pages with a quote that is never closed, where tags end at the next bracket.
LOOSE_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
TAG_START = re.compile("<[a-zA-Z/!?]")
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|\b(hidden)\b""")

# Elements whose content is not markup, up to their own end tag.
RAW = {"script", "style", "textarea", "title", "xmp", "noscript", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that are never part of an article.
UNWANTED = set("head nav footer aside form button select option dialog menu template svg canvas object audio video".split()) | RAW
# Words of a class, id or role that mark what surrounds an article. In a class or id
# they can also describe an article.
UNWANTED_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent gdpr notice newsletter subscribe "
    "popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary widget related recommended share sharing "
    "social comment comments disqus respond footer contentinfo pagination pager toolbar search".split()
)
# Names that begin so are those of readers' comments, which can be longer than the article.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|disqus|respond)(?![a-z])")
# Elements around a paragraph that get a share of its points.
STEPS = 30
# What a point counts for inside an element with such a name.
NAMED_WEIGHT = 0.5
# A page's header is left out; an article's own holds its title.
HEADERS = {"header", "masthead"}
PARAGRAPHS = {"p", "pre", "blockquote", "li", "dd", "dt", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "figcaption", "summary", "caption"}
# What an opening tag closes first, if it is open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class _Element:
    __slots__ = ("tag", "parent", "wanted", "article", "link", "points", "length", "linked", "named", "inside_named", "held", "fits", "branch")

    def __init__(self, tag: str, parent: _Element | None, attributes: str = ""):
        self.tag, self.parent, self.points, self.length, self.linked, self.held = tag, parent, 0.0, 0, 0, 0.0
        above = parent or self
        self.article = tag in ("article", "main") or (parent is not None and above.article)
        self.link = tag == "a" or (parent is not None and above.link)
        self.named, self.fits, self.branch = False, True, None
        self.wanted = (parent is None or above.wanted) and not self._unwanted(attributes)
        # Whether the name of this element, or of one around it, speaks against it.
        self.inside_named = self.named or (parent is not None and above.inside_named)

    def _unwanted(self, attributes: str) -> bool:
        if self.tag in UNWANTED or (self.tag in HEADERS and not self.article):
            return True
        if not attributes.strip() or self.tag in ("html", "body", "main"):
            return False
        for name, a, b, c, hidden in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), (a or b or c).lower()
            if hidden or name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
                return True
            if name in ("class", "id", "role"):
                words = set(re.findall("[a-z]+", value))
                if words & UNWANTED_NAMES or (words & HEADERS and not self.article):
                    if name == "role" or self.tag in INLINE or COMMENTS.search(value):
                        return True
                    self.named = True
        return False

    def around(self) -> Iterator[_Element]:
        at = self.parent
        while at:
            yield at
            at = at.parent


def _tags(page: str) -> Iterator[re.Match]:
    """Tags and comments in page order. The next place to look at can be sent in."""
    last, markup, at = page.rfind(">"), MARKUP, 0
    while start := TAG_START.search(page, at):
        at = start.end()
        if start.start() > last and not page.startswith("<!--", start.start()):
            continue
        tag = markup.match(page, start.start())
        if tag is None and markup is MARKUP:
            markup = LOOSE_MARKUP
            tag = markup.match(page, start.start())
        if tag:
            at = (yield tag) or tag.end()


def _blocks(page: str) -> tuple[list[_Element], list[tuple[_Element, str]]]:
    """All elements, each after its parent, and the texts of the wanted blocks in page
    order, each with its element."""
    at = _Element("html", None)
    elements, open_tags = [at], Counter()
    found, texts, linked, end = [], [], 0, 0

    def close_block() -> None:
        nonlocal texts, linked
        text = " ".join("".join(texts).split())
        if text:
            block = at
            while block.tag in INLINE and block.parent:
                block = block.parent
            found.append((block, text))
            block.length += len(text)
            block.linked += min(linked, len(text))
        texts, linked = [], 0

    def say(text: str) -> None:
        nonlocal linked
        if text and at.wanted:
            text = entities.unescape(text)
            texts.append(text)
            linked += len(text) if at.link else 0

    def leave(tags: set[str], barrier: set[str]) -> bool:
        """Closes the nearest open element of ``tags``, and what is open inside it."""
        nonlocal at
        e = at
        while e.parent and any(open_tags[t] for t in tags):
            if e.tag in tags:
                while at is not e.parent:
                    open_tags[at.tag] -= 1
                    at = at.parent
                return True
            if e.tag in barrier:
                return False
            e = e.parent
        return False

    tags = _tags(page)
    tag = next(tags, None)
    while tag:
        say(page[end : tag.start()])
        end = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            texts.append(" ")
        elif name and tag[1]:
            if name not in INLINE:
                close_block()
            leave({name}, {"table"} if name in ("li", "p", "div") else set())
        elif name in RAW:
            close = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, end)
            end = close.end() if close else len(page)
        elif name:
            if name not in INLINE:
                close_block()
                leave({"p"}, {"table", "td", "button"}) or leave(CLOSES.get(name, set()), {"ul", "ol", "dl", "table"})
            if name not in VOID:
                at = _Element(name, at, tag[3])
                elements.append(at)
                open_tags[name] += 1
        try:
            tag = tags.send(end)
        except StopIteration:
            break
    say(page[end:])
    close_block()
    return elements, found


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _without_surroundings(elements: list[_Element], blocks: list[tuple[_Element, str]]) -> list[tuple[_Element, str]]:
    """``blocks`` without those in elements whose names speak against them, but
    for articles and elements with most of the points, links not counted."""
    if not any(e.inside_named for e, _ in blocks):
        return blocks
    total = 0.0
    for element, text in blocks:
        points = _points(text) * (1 - min(1, element.linked / max(element.length, 1)))
        total += points
        element.held += points
    for e in reversed(elements[1:]):
        e.parent.held += e.held
    for e in elements[1:]:
        e.fits = e.parent.fits and (not e.named or e.tag == "article" or 2 * e.held > total)
    return [(e, text) for e, text in blocks if e.fits]


def extract_main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, white space inside a
    block as one space, joined by one space. A page without any text outside
    menus, notices and the like gives an empty text. Time grows in proportion to
    the page, however its tags are nested or left open."""
    elements, blocks = _blocks(page or "")
    blocks = _without_surroundings(elements, blocks)
    if not blocks:
        return ""
    for e in elements:
        e.length = 0
    for element, text in blocks:
        element.length += len(text)
        points = _points(text) * (NAMED_WEIGHT if element.inside_named else 1)
        homes = [*([] if element.tag in PARAGRAPHS else [element]), *islice(element.around(), STEPS)]
        for step, e in enumerate(homes):
            e.points += points / (1, 2, 6)[step] if step < 3 else points / (3 * step)
    kept = {id(e) for e, _ in blocks}
    for e in elements:
        e.linked = e.linked if id(e) in kept else 0
    for e in reversed(elements[1:]):
        e.parent.length += e.length
        e.parent.linked += e.linked
    for e in elements:
        e.points *= 1 - min(1, e.linked / max(e.length, 1))
    best = max(elements, key=lambda e: e.points)
    named = {id(e) for e in [best, *best.around()] if e.named}
    # Parts of one article belong together.
    best = next((e for e in reversed([best, *best.around()]) if e.tag == "article"), best)
    # The part of the page beside the best element, or that element, that each lies in.
    for e in elements:
        e.fits = (e.parent is None or e.parent.fits) and (not e.named or id(e) in named)
        e.branch = e if e is best or (e.parent and e.parent is best.parent) else e.parent and e.parent.branch

    def belongs(e: _Element, text: str) -> bool:
        child = e.branch
        if child is best or child is None:
            return child is best
        reads = child.tag in PARAGRAPHS and (child.tag[0] == "h" or len(text) > 80) and child.linked < 0.25 * max(child.length, 1)
        return child.points >= 0.2 * best.points or reads

    return " ".join(text for e, text in blocks if e.fits and belongs(e, text))


def with_main_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``df`` with the column ``text``, the main text of ``html``, in its place.
    Null pages give empty texts; all other columns are passed on."""
    others = [c for c in df.columns if c not in (html, text)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, html):
            texts = [extract_main_text(p) for p in part[html].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in others), pa.array(texts, pa.string())], [*others, text])

    return df.select(*others, html).mapInArrow(work, df.select(*others).schema.add(text, "string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = read_parquet_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
