"""Parse a web page into a flat list of text blocks and compute the features used to classify each block."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

from tillcast.llm.scripts import UNSPACED_LETTERS

# HTML tags grouped by role. Inline tags do not end a block, and text in hidden tags is never rendered as prose.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
GROUPING_TAGS = PROSE_TAGS | frozenset(
    "dl figure hgroup ol section table tbody tfoot thead tr ul".split()
)
# The open elements that each start tag implicitly closes, where end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class, id or role attributes, that identify article content and boilerplate.
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_KEYWORDS = AD_KEYWORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion disqus foot footer gdpr header legal login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup related replies reply search share sharing side sidebar signup social "
    "subscribe tags toolbar topbar widget".split()
)
# A class with one of these prefixes describes the element's state or topic, not its role in the page.
QUALIFIERS = frozenset("category has no tag with without".split())
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. Eight digits already exceed the maximum code point.
LONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
UNSPACED_RUN_PATTERN = re.compile(f"[{UNSPACED_LETTERS}]+")
LETTERS_PER_UNSPACED_WORD = 2
TITLE_WEIGHT = 4
# Article marker levels, from weakest to strongest.
BY_NAME, BY_MAIN_TAG, BY_ARTICLE_TAG = 1, 2, 3

FEATURES = (
    "words",
    "link_density",
    "words_before",
    "link_density_before",
    "words_after",
    "link_density_after",
    "is_prose",
    "is_heading",
    "is_title",
    "in_furniture",
    "in_article",
    "in_main_container",
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element containing blocks. `words` is their total non-link word count; `furniture` flags boilerplate."""

    tag: str
    parent: "Element | None" = None
    unseen: bool = False
    article: int = 0
    furniture: bool = False
    classes: str | None = None
    words: int = 0
    has_title: bool = False

    def outwards(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(frozen=True, slots=True)
class Block:
    """The text between two block-level tags."""

    text: str
    words: int
    link_density: float
    element: Element

    @property
    def plain_words(self) -> int:
        """The number of words outside links."""
        return round(self.words * (1 - self.link_density))


def extract_blocks(html: str | None) -> list[tuple[str, tuple[float, ...]]]:
    """Return the text and `FEATURES` of each block, in document order.

    `in_article` is 1 inside the marked article, -1 outside it, and 0 if the page has no article marker. The main
    container is the element whose own paragraphs have the most non-link words, weighted by `TITLE_WEIGHT` if it has a
    title, plus any related elements of the same article.
    """
    parser = _BlockParser()
    parser.feed(LONG_CHARREF_PATTERN.sub(r"&#\1", html or ""))
    parser.close()
    blocks, elements = parser.blocks, parser.elements
    _propagate_flags(blocks, elements)
    candidates = [block for block in blocks if not block.element.furniture]
    article_level = max((block.element.article for block in candidates), default=0)
    main = _find_main_container(
        [block for block in candidates if block.element.article == article_level],
        elements,
    )
    stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]

    def compute_features(index: int, element: Element) -> tuple[float, ...]:
        in_article = (
            (1 if element.article == article_level else -1) if article_level else 0
        )
        tag_features = (
            element.tag in PROSE_TAGS,
            element.tag in HEADING_TAGS,
            element.tag == "h1",
        )
        layout_features = (element.furniture, in_article, element in main)
        return (
            *stats[index + 1],
            *stats[index],
            *stats[index + 2],
            *tag_features,
            *layout_features,
        )

    return [
        (block.text, compute_features(index, block.element))
        for index, block in enumerate(blocks)
    ]


def _propagate_flags(blocks: list[Block], elements: list[Element]) -> None:
    """Propagate boilerplate flags and article levels down the element tree.

    An element containing the title and most of the text is treated as a wrapper, regardless of its class or id. Only
    the top-ranked `article` element (by title, then word count) is the article; the others are teasers or comments.
    """
    for block in blocks:
        block.element.words += block.plain_words * (block.element.tag != "h1")
        block.element.has_title |= block.element.tag == "h1"
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.has_title |= element.has_title or element.tag == "main"
    _unflag_article_ancestors(elements)
    for element in elements[1:]:
        is_wrapper = (
            element.has_title
            and element.tag != "header"
            and 2 * element.words > elements[0].words
        )
        element.furniture = (
            element.parent.furniture or element.furniture and not is_wrapper
        )
    articles = (
        element
        for element in elements
        if element.tag == "article" and not element.furniture
    )
    main_article = max(
        articles, key=lambda element: (element.has_title, element.words), default=None
    )
    for element in elements[1:]:
        is_excluded = (
            element.furniture
            or element.tag == "article"
            and element is not main_article
        )
        element.article = max(
            element.parent.article, 0 if is_excluded else element.article
        )


def _unflag_article_ancestors(elements: list[Element]) -> None:
    """Clear the boilerplate flag on the ancestors of the largest titled `article` or `main` element.

    This only applies if that element has more words than all non-boilerplate text combined.
    """
    articles = (
        element
        for element in elements
        if element.tag in ARTICLE_TAGS and element.has_title
    )
    article = max(
        (element for element in articles if not element.furniture),
        key=lambda e: e.words,
        default=None,
    )
    if article is None or not any(element.furniture for element in article.outwards()):
        return
    unflagged = {elements[0]}
    unflagged.update(
        element
        for element in elements
        if element.parent in unflagged and not element.furniture
    )
    boilerplate_words = sum(
        element.words
        for element in elements
        if element.parent in unflagged and element.furniture
    )
    if article.words > elements[0].words - boilerplate_words:
        for element in article.outwards():
            element.furniture = False


def _find_main_container(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Return the main container and its descendants. Table cells with nested blocks are treated as layout columns."""
    containers = {}
    layout_cells = {
        element.parent for element in elements[1:] if element.parent.tag == "td"
    }
    for element in elements:
        is_grouping = element.tag in GROUPING_TAGS and element not in layout_cells
        containers[element] = containers[element.parent] if is_grouping else element
    word_counts, titled = Counter(), set()
    for block in blocks:
        is_only_block = (
            block.element.parent and block.element.words <= block.plain_words
        )
        container = containers[block.element.parent if is_only_block else block.element]
        word_counts[container] += block.plain_words
        if block.element.tag == "h1":
            titled.add(container)
    if not word_counts:
        return set()
    body = max(
        word_counts,
        key=lambda container: word_counts[container]
        * (TITLE_WEIGHT if container in titled else 1),
    )
    main_elements = {body, *_find_related_article_elements(body, elements)}
    main_elements.update(
        element for element in elements if element.parent in main_elements
    )
    return main_elements


def _find_related_article_elements(
    body: Element, elements: list[Element]
) -> list[Element]:
    """Return the elements related to the article body: its enclosing `article` element, or else the preceding title.

    If the ancestor containing both title and body is marked as the article, also include its direct prose children and
    the body's siblings with the same tag and classes.
    """
    if body.article == BY_ARTICLE_TAG:
        return [
            element for element in body.outwards() if element.article == BY_ARTICLE_TAG
        ]
    root = next((element for element in body.outwards() if element.has_title), body)
    if root is body:
        return []
    # A header outside the marked article contains the site name, not the article title.
    preceding = elements[elements.index(root) : elements.index(body)]
    title = [
        element
        for element in preceding
        if element.tag == "h1" and (root.article or not element.furniture)
    ][-1:]
    if not root.article:
        return title
    body_key = (body.parent, body.tag, body.classes)
    siblings = [
        element
        for element in elements
        if (element.parent, element.tag, element.classes) == body_key
    ]
    return [
        *title,
        *siblings,
        *(e for e in elements if e.parent is root and e.tag in PROSE_TAGS),
    ]


def _estimate_unspaced_words(text: str) -> int:
    """Estimate the number of words that whitespace tokenization misses in scripts written without spaces."""
    return (
        0
        if text.isascii()
        else sum(map(len, UNSPACED_RUN_PATTERN.findall(text)))
        // LETTERS_PER_UNSPACED_WORD
    )


def _parse_attribute_hints(
    attrs: list[tuple[str, str | None]],
) -> tuple[set[str], bool]:
    """Return the keywords in a tag's identifying attributes, and whether its attributes hide it."""
    keywords, hidden = set(), False
    for key, value in attrs:
        hidden |= (
            key == "hidden"
            or key == "style"
            and bool(HIDDEN_STYLE_PATTERN.search(value or ""))
        )
        for name in (
            (value or "").split() if key in ("class", "id", "role", "itemprop") else ()
        ):
            parts = [part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
            if QUALIFIERS.isdisjoint(parts[:-1]):
                keywords.update(parts)
    return keywords, hidden


def _build_element(
    tag: str, attrs: list[tuple[str, str | None]], parent: Element
) -> Element:
    keywords, hidden = _parse_attribute_hints([] if tag in ("html", "body") else attrs)
    skip_text = parent.unseen or hidden or tag in HIDDEN_TAGS or tag in INLINE_TAGS
    keyword_level = 0 if ARTICLE_KEYWORDS.isdisjoint(keywords) else BY_NAME
    level = (
        BY_ARTICLE_TAG
        if tag == "article"
        else BY_MAIN_TAG if tag == "main" else keyword_level
    )
    boilerplate = (
        tag in BOILERPLATE_TAGS
        or tag not in HEADING_TAGS
        and not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
    )
    return Element(
        tag,
        parent,
        skip_text,
        level * (tag not in PROSE_TAGS),
        boilerplate,
        dict(attrs).get("class"),
    )


class _BlockParser(HTMLParser):
    """HTML parser that collects text blocks and their enclosing elements.

    An inline tag only creates an element if it is hidden, an ad or a notice, or is nested in one. An unclosed link ends
    with the element in which it was opened.
    """

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("")]
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked_words = 0
        self._link_holder: Element | None = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif tag in INLINE_TAGS:
            if tag == "a" and "href" in dict(attrs):
                self._link_holder = self._current
            keywords, hidden = _parse_attribute_hints(attrs)
            if (
                hidden
                or self._open[tag]
                or not AD_KEYWORDS.isdisjoint(keywords)
                or self._opens_notice(tag, keywords)
            ):
                self._enter(tag, attrs)
        elif tag in HIDDEN_TAGS or tag in VOID_TAGS and self._current.unseen:
            self._enter(tag, attrs)
        else:
            while self._current.tag == "p" or self._current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
            if not self._current.unseen:
                self._end_block()
            self._enter(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_holder = None
        if self._open[tag]:
            while self._leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._link_holder:
                self._linked_words += len(data.split()) + _estimate_unspaced_words(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class fails on most such sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _opens_notice(self, tag: str, keywords: set[str]) -> bool:
        """Return whether the tag is a standalone `span` or `small` with boilerplate keywords, outside any prose."""
        if tag not in ("span", "small") or BOILERPLATE_KEYWORDS.isdisjoint(keywords):
            return False
        return (
            self._current.tag not in PROSE_TAGS
            and not self._open["pre"]
            and not any(map(str.strip, self._pieces))
        )

    def _enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in VOID_TAGS:
            self._current = _build_element(tag, attrs, self._current)
            self.elements.append(self._current)
            self._open[tag] += 1

    def _leave(self) -> str:
        element = self._current
        if not element.unseen:
            self._end_block()
        if element is self._link_holder:
            self._link_holder = None
        self._open[element.tag] -= 1
        self._current = element.parent
        return element.tag

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            separator_count = (
                sum(len(word) == 1 and not word.isalnum() for word in words)
                if self._linked_words
                else 0
            )
            text = " ".join(words)
            word_count = len(words) + _estimate_unspaced_words(text)
            link_density = min(
                self._linked_words / max(word_count - separator_count, 1), 1.0
            )
            self.blocks.append(Block(text, word_count, link_density, self._current))
        self._pieces, self._linked_words, self._after_break = [], 0, False
