"""Extract the main text of web pages by scoring the element tree.

1. Elements that never hold the article are left out with all they contain: menus, headers, footers, sidebars,
   scripts and styles by tag; notices, adverts, comments and the like by class, id or role; hidden elements.
   If such a word is only part of a name, and for forms, which some systems put around the whole page, the points
   decide: elements that hold most of the page's points stay.
2. Each paragraph earns points for its length and commas, less its share of link text. It passes them to its
   container, half of them to the container above, and a third to the next.
3. The container with the most points, discounted by its own share of link text, is kept. If it lies inside an
   ``article`` or ``main`` element, that element is taken, with other articles beside it, siblings that have at least
   a fifth of its points and headings before it. Otherwise all that stands beside it in the containers around it is
   kept too, except what is mostly links. Of the page's outermost ``div`` elements, those without a paragraph, or
   with a copyright line, are kept only if they have at least a fifth of its points.

Character references are decoded, white space becomes single spaces, and blocks are joined by a space in page
order. Unclosed and cut-off markup is accepted; a page ends where a tag begins that never ends. Null and empty pages have an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.texts import per_text

DROPPED_TAGS = frozenset(
    "head title script style noscript template svg iframe object canvas audio video map nav header footer aside "
    "annotation annotation-xml button select textarea input dialog menu".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small span "
    "strike strong sub sup time tt u var "
    # Formulas stand within sentences.
    "math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub "
    "msubsup msup mtable mtd mtext mtr munder munderover semantics annotation annotation-xml".split()
)
PARAGRAPH_TAGS = frozenset("p pre blockquote li dt dd td th figcaption caption".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_TAGS = frozenset(("article", "main"))
PAGE_TAGS = frozenset(("html", "body", *ARTICLE_TAGS))
# Parts of class, id and role names of elements beside the article.
BESIDE = re.compile(
    r"(?i)(?<![a-z])(?<!has[-_])(?<!with[-_])(?<!no[-_])(?:ads?|adverts?|advertisements?|advertising|alert|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?"
    r"|disqus|footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promos?"
    r"|promoted|related|replies|respond|share|sharing|sidebar|signup|social|sponsor(?:ed|s)?|subscribe|toolbar|widget)(?![a-z])"
)
COMMENT_LIST = re.compile(r"(?i)(?<![\w-])comments?[-_](?:area|list|section|thread|wrapper)(?![\w-])")
MOST_LEVELS = 8
COPYRIGHT = re.compile(r"(?i)©|\(c\) ?\d{4}|all rights reserved|copyright")
HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
SIBLING_SHARE = 0.2


class Element:
    """An element of the page with what scoring needs."""

    __slots__ = ("tag", "parent", "block", "dropped", "in_link", "children", "size", "links", "commas", "own", "own_links", "score", "names", "prose")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped or bool(parent and parent.dropped)
        self.block = parent.block if parent and tag in INLINE_TAGS else self
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.children: list[Element | str] = []
        self.size = self.links = self.commas = self.own = self.own_links = 0
        self.score = 0.0
        self.prose = False  # whether it holds a paragraph with text
        # Listed words in the names of this element and those around it, each with how many around it have the word too.
        self.names: frozenset[tuple[str, int]] = parent.names if parent else frozenset()

    def add_names(self, words: set[str]) -> None:
        levels = Counter(word for word, _ in self.names)
        self.names |= {(word, min(levels[word], MOST_LEVELS)) for word in words}


def beside_article(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether an element never holds the article."""
    if tag in DROPPED_TAGS:
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if HIDDEN_STYLE.search(attributes.get("style") or ""):
        return True
    names = [attributes.get(name) or "" for name in ("class", "id", "role")]
    return tag not in PAGE_TAGS and any(BESIDE.fullmatch(name.strip()) or COMMENT_LIST.search(name) for name in names)


def listed_words(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Words in the names of an element that often stand for something beside the article."""
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return set() if tag in PAGE_TAGS else {word.lower() for word in BESIDE.findall(names)} | ({tag} & {"form"})


def count_commas(text: str) -> int:
    return text.count(",") + text.count("，") + text.count("、")


class TreeBuilder(HTMLParser):
    """Builds the element tree; closes paragraphs that a new block implies to be over."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.top = self.current = Element("html", None)
        self.elements = [self.top]
        self.open = Counter()

    def leave(self, element: Element) -> None:
        """Close an open element and all inside it."""
        while self.current is not element.parent:
            self.open[self.current.tag] -= 1
            self.current = self.current.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE_TAGS and tag not in VOID_TAGS and self.current.block.tag == "p":
            self.leave(self.current.block)
        element = Element(tag, self.current, bool(attrs or tag in DROPPED_TAGS) and beside_article(tag, dict(attrs)))
        if (attrs or tag == "form") and not element.dropped and (words := listed_words(tag, dict(attrs))):
            element.add_names(words)
        self.current.children.append(element)
        if tag not in VOID_TAGS:
            self.elements.append(element)
            self.open[tag] += 1
            self.current = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        element = self.current
        while element.tag != tag:
            if tag in INLINE_TAGS and element.tag not in INLINE_TAGS:
                return  # an inline element does not end the block around it
            element = element.parent
        self.leave(element)

    def handle_data(self, data: str) -> None:
        element = self.current
        if element.dropped or not data:
            return
        element.children.append(data)
        size = len(data.strip())
        if size:
            element.size += size
            element.block.own += size
            element.block.commas += count_commas(data)
            if element.in_link:
                element.links += size
                element.block.own_links += size


def own_points(block: Element) -> float:
    """Points for the length and commas of a block's own text, less its share of link text."""
    if not block.own or block.tag in HEADING_TAGS:
        return 0.0
    return ((block.own >= 25) + block.commas + min(block.own / 100, 3)) * (1 - block.own_links / block.own)


def drop_by_name(elements: list[Element]) -> None:
    """Leave out elements with listed words in their names, unless all with the same word hold most of the points."""
    if not any(element.names for element in elements):
        return
    total, held = 0.0, Counter()
    for block in elements:
        points = own_points(block)
        total += points
        for name in block.names if points else ():
            held[name] += points
    kept = {name for name, points in held.items() if 2 * points > total}
    for element in elements:
        if element.dropped or element.names <= kept:
            continue
        element.dropped = True
        element.block.own -= element.size
        element.block.own_links -= element.links
        element.block.commas -= sum(count_commas(child) for child in element.children if isinstance(child, str) and child.strip())
        element.size = element.links = 0


def score(elements: list[Element]) -> None:
    """Sum text sizes upwards and give containers the points of their paragraphs."""
    for element in reversed(elements):
        if element.parent:
            element.parent.size += element.size
            element.parent.links += element.links
            element.parent.prose |= element.prose or element.tag == "p" and element.size > 0
    for block in elements:
        if not (points := own_points(block)):
            continue
        target = block.parent if block.tag in PARAGRAPH_TAGS else block
        for share in (1, 2, 3):
            if not target:
                break
            target.score += points / share
            target = target.parent
    for element in elements:
        if element.size:
            element.score *= 1 - element.links / element.size


def kept_elements(elements: list[Element]) -> list[Element]:
    """The best container and the siblings that belong to it, in page order."""
    best = max(elements, key=lambda element: element.score)
    above = best
    while above and above.tag not in ARTICLE_TAGS:
        above = above.parent
    if not above:
        return [common_container(best)]
    best = above
    siblings = [child for child in best.parent.children if isinstance(child, Element)]
    place = siblings.index(best)
    return [
        element
        for number, element in enumerate(siblings)
        if element is best
        or element.tag in HEADING_TAGS and number < place
        or element.tag == "article" and 2 * element.links < element.size
        or max(element.score, paragraph_points(element)) >= SIBLING_SHARE * best.score > 0
    ]


def common_container(best: Element) -> Element:
    """The page without what does not belong to the best container."""
    inner = best
    while outer := inner.parent:
        for element in outer.children:
            if isinstance(element, Element) and element is not inner and not belongs(element, best):
                element.dropped = True
        inner = outer
    return inner


def belongs(element: Element, best: Element) -> bool:
    """Whether an element beside the best container, or beside one around it, is part of the article."""
    if element.tag in INLINE_TAGS:
        return 2 * element.block.own_links < element.block.own
    if 2 * element.links >= element.size > 0:
        return False
    if element.tag != "div" or element.parent.parent is not None or element.score >= SIBLING_SHARE * best.score > 0:
        return True
    return element.prose and not COPYRIGHT.search(text_of([element]))


def paragraph_points(element: Element) -> float:
    """What a paragraph beside the best container would have passed on."""
    if element.tag not in PARAGRAPH_TAGS or not element.own:
        return 0.0
    return (1 + element.commas + min(element.own / 100, 3)) * (1 - element.own_links / element.own)


def text_of(elements: list[Element]) -> str:
    parts, todo = [], list(reversed(elements))
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            parts.append(node)
        elif not node.dropped:
            edge = [] if node.tag in INLINE_TAGS or node.tag == "wbr" else [" "]
            todo += [*edge, *reversed(node.children), *edge]
    return " ".join("".join(parts).split())


def main_text(html: str) -> str:
    """The article of a page as one line of text."""
    if unclosed := re.compile(r"<[a-zA-Z/!?]").search(html, html.rfind(">") + 1):
        html = html[: unclosed.start()]
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    drop_by_name(builder.elements)
    score(builder.elements)
    return text_of(kept_elements(builder.elements))


extracted = per_text(main_text, pa.string())


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page."""
    return pages.withColumn(text_col, extracted(F.col(html_col)))


def main_text_report(pages: DataFrame) -> DataFrame:
    """One row per page: its id, address, main text and length in characters."""
    texts = extract_main_text(pages.select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
