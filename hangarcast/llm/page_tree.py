"""Parse a web page into text blocks and a tree of block-level elements, with boilerplate hints."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

LONG_PARAGRAPH_CHARS = 80

_MAX_ANCESTORS = 32

# Tag categories: containers, boilerplate, headings, prose blocks, and tags whose text is ignored.
CONTAINER_TAGS = frozenset("article body center div html main section td".split())
CLUTTER_TAGS = frozenset("aside dialog footer form header menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | CLUTTER_TAGS | PROSE_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate boilerplate or main content.
_CLUTTER_WORDS = re.compile(
    r"\b(?:ads?|adsbygoogle|advert\w*|alert\w*|aside|banner|breadcrumbs?|comments?|commentlist|complementary|consent"
    r"|contentinfo|cookies?|dialog|discussion|disqus|foot|footer|gdpr|header|masthead|menu\w*|modal|nav|navbar"
    r"|navigation|newsletter|notices?|pager|pagination|paywall|popup|promo\w*|recommended|related|replies|reply"
    r"|respond|search|share|sharing|side|sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar|widgets?)\b"
)
_CONTENT_WORDS = re.compile(r"\b(?:article|body|content|entry|main|post|story|text)\b")
# Classes such as "has-sidebar", "tag-search" or "comments-open" describe a state or topic, not the element's role.
_STATE_NAME = re.compile(
    r"(?:has|with|without|no|category|tag)[-_].*|.*[-_](?:open|closed|enabled)",
    re.IGNORECASE,
)
_WORD_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])|[\d_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's blocks in the range [`first`, `stop`)."""

    tag: str
    parent: "Element | None" = None
    css_class: str = ""
    looks_like_clutter: bool = False
    looks_like_content: bool = False
    first: int = 0
    stop: int = 0

    def upward(self) -> Iterator["Element"]:
        """Yield this element and then its ancestors, up to `_MAX_ANCESTORS` elements in total."""
        current = self
        for _ in range(_MAX_ANCESTORS):
            yield current
            if not (current := current.parent):
                return


@dataclass
class Block:
    """The text between two block boundaries, with whitespace collapsed and character references decoded."""

    text: str
    link_chars: int
    element: Element

    @property
    def prose_chars(self) -> int:
        """The number of characters outside links."""
        return len(self.text) - self.link_chars


class PrefixSums:
    """Prefix sums of a per-block value, for constant-time range queries."""

    def __init__(self, values: Iterable[int]) -> None:
        self._before = list(accumulate(values, initial=0))

    def between(self, first: int, stop: int) -> int:
        """Return the sum over the blocks in the range [`first`, `stop`)."""
        return self._before[stop] - self._before[first]

    def within(self, element: Element) -> int:
        """Return the sum over an element's blocks."""
        return self.between(element.first, element.stop)


def block_coverage_mask(elements: Iterable[Element], block_count: int) -> list[bool]:
    """Return a mask of the blocks contained in at least one of the elements."""
    deltas = [0] * (block_count + 1)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.stop] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the page's block-level elements (root first) and non-empty text blocks, both in document order."""
    parser = _PageParser()
    # Browsers treat marked sections as comments, whereas Python's parser rejects unknown ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    parser.close_down_to(0)
    return parser.elements, parser.blocks


@dataclass
class _OpenTag:
    tag: str
    element: Element
    in_link: bool = False
    is_silent: bool = False


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements, self.blocks = [Element("body")], []
        self.open = [_OpenTag("", self.elements[0])]
        self.depths_of = defaultdict(list, {"": [0]})
        self.pending, self.pending_link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while (
                current := self.open[-1].element.tag
            ) == "p" or current in _IMPLIED_END_TAGS.get(tag, ()):
                self.close_down_to(self.depths_of[current][-1])
        parent = self.open[-1]
        if (is_block or tag in ("br", "hr")) and not parent.is_silent:
            self.end_block()
        if tag in _VOID_TAGS:
            return

        attr_map = {name: value or "" for name, value in attrs}
        raw_names = " ".join(
            attr_map[name]
            for name in ("class", "id", "role", "itemprop")
            if name in attr_map
        ).split()
        names = _WORD_BOUNDARY.sub(
            " ", " ".join(name for name in raw_names if not _STATE_NAME.fullmatch(name))
        ).lower()
        is_clutter = tag in CLUTTER_TAGS or bool(_CLUTTER_WORDS.search(names))
        has_hidden_attr = "hidden" in attr_map or attr_map.get("aria-hidden") == "true"
        is_hidden = has_hidden_attr or bool(
            _HIDDEN_STYLE.search(attr_map.get("style", ""))
        )
        element = parent.element
        if is_block:
            is_content = tag in ("article", "main") or bool(
                _CONTENT_WORDS.search(names)
            )
            element = Element(
                tag,
                element,
                attr_map.get("class", ""),
                is_clutter,
                is_content,
                len(self.blocks),
            )
            self.elements.append(element)
        skip_text = (
            parent.is_silent
            or is_hidden
            or tag in _IGNORED_TAGS
            or (is_clutter and not is_block)
        )
        self.depths_of[tag].append(len(self.open))
        self.open.append(
            _OpenTag(
                tag,
                element,
                parent.in_link or (tag == "a" and "href" in attr_map),
                skip_text,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if self.depths_of[tag]:
            self.close_down_to(self.depths_of[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.open[-1].is_silent:
            self.pending.append(data)
            self.pending_link_chars += len(data.strip()) if self.open[-1].in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.pending).split()):
            self.blocks.append(
                Block(
                    text, min(self.pending_link_chars, len(text)), self.open[-1].element
                )
            )
        self.pending, self.pending_link_chars = [], 0

    def close_down_to(self, depth: int) -> None:
        while len(self.open) > depth:
            closing = self.open[-1]
            if closing.tag in _BLOCK_TAGS and not closing.is_silent:
                self.end_block()
            closing.element.stop = len(self.blocks)
            self.depths_of[self.open.pop().tag].pop()
