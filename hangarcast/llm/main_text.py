"""Main content extraction from web pages by scoring the DOM tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density, the fraction of its text in links.
The top-scoring container is selected, along with any siblings that appear to continue the article.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column

from hangarcast.llm.batches import apply_text_udf
from hangarcast.llm.page_clutter import flag_clutter_blocks
from hangarcast.llm.page_tree import (
    HEADING_TAGS,
    LONG_PARAGRAPH_CHARS,
    PROSE_TAGS,
    Block,
    Element,
    PrefixSums,
    block_coverage_mask,
    parse_page,
)

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9)
_FULL_PARAGRAPH_CHARS = 25
_CHARS_PER_POINT = 100
_HEADLINE_POINTS = 10
_CONTENT_POINTS = 5
_ARTICLE_POINTS = 15
_MIN_SIBLING_SCORE = 10
_MIN_SIBLING_SHARE = 0.2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.6
_MENU_TAGS = ("div", "ol", "section", "table", "ul")


def extract_main_text(html: Column | str = "html") -> Column:
    """Extract the article text from a full page: one block per line, in document order, with whitespace collapsed.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, hidden elements and reader comments
    are removed. A null page, or one with no main text, yields an empty string. Malformed HTML is parsed on a
    best-effort basis, and score ties go to the first container. Rows are processed independently, so duplicate
    rows and other columns do not affect the result.
    """
    return apply_text_udf(
        lambda pages: pa.array(map(article_of, pages.tolist()), pa.string()),
        html,
        "string",
    )


def article_of(html: str) -> str:
    """Extract the article text from a single page. See `extract_main_text`."""
    page = _Page(*parse_page(html))
    if not (scores := page.scores()):
        return ""
    best = max(scores, key=scores.get)
    best = next(
        (element for element in best.upward() if element.tag == "article"), best
    )
    while (
        best.tag != "article"
        and best.parent
        and page.chars(best.parent) == page.chars(best)
    ):
        best = best.parent

    def should_include(sibling: Element) -> bool:
        if best.tag == "article" and sibling.tag not in ("article", "h1"):
            return False
        if scores.get(sibling, 0) >= max(
            _MIN_SIBLING_SCORE, _MIN_SIBLING_SHARE * top_score
        ):
            return True
        if not page.chars(sibling) or page.link_density(sibling) > _PROSE_LINK_DENSITY:
            return False
        if sibling.tag == "p":
            return (
                page.chars(sibling) >= LONG_PARAGRAPH_CHARS
                or page.blocks[sibling.stop - 1].text[-1] in ".!?"
            )
        same_tag_and_class = (sibling.tag, sibling.css_class) == (
            best.tag,
            best.css_class,
        )
        return sibling.tag in PROSE_TAGS or (
            same_tag_and_class and (best.tag == "section" or bool(best.css_class))
        )

    top_score = max(scores.values())
    selected = [
        el
        for el in page.elements
        if el is best or (el.parent is best.parent and should_include(el))
    ]
    menus = [
        el
        for el in page.elements
        if page.is_menu(el) and not el.first <= best.first < best.stop <= el.stop
    ]
    if best.tag != "article":
        selected += page.headline_above(selected[0])
    selected_mask, menu_mask = (
        block_coverage_mask(elements, len(page.blocks))
        for elements in (selected, menus)
    )
    flagged_blocks = zip(
        page.blocks, selected_mask, page.is_clutter, menu_mask, strict=True
    )
    return "\n".join(
        block.text
        for block, is_selected, *exclusions in flagged_blocks
        if is_selected and not any(exclusions)
    )


class _Page:
    """A page's blocks, with prefix sums for constant-time element metrics. Clutter is excluded from the metrics."""

    def __init__(self, elements: list[Element], blocks: list[Block]) -> None:
        self.elements, self.blocks = elements, blocks
        self.is_clutter = flag_clutter_blocks(elements, blocks)
        flagged_blocks = list(zip(blocks, self.is_clutter, strict=True))
        self._chars = PrefixSums(
            0 if is_clutter else len(block.text) for block, is_clutter in flagged_blocks
        )
        self._link_chars = PrefixSums(
            0 if is_clutter else block.link_chars
            for block, is_clutter in flagged_blocks
        )

    def chars(self, element: Element) -> int:
        return self._chars.within(element)

    def link_density(self, element: Element) -> float:
        return self._link_chars.within(element) / max(self.chars(element), 1)

    def headline_above(self, element: Element) -> list[Element]:
        """Return the `h1` directly before `element`, unless the element starts with its own heading.

        An `h1` that contains a link is skipped, as it is probably the site name.
        """
        if (
            not 0 < element.first < element.stop
            or self.blocks[element.first].element.tag in HEADING_TAGS
        ):
            return []
        previous_block = self.blocks[element.first - 1]
        return (
            [previous_block.element]
            if previous_block.element.tag == "h1" and not previous_block.link_chars
            else []
        )

    def is_menu(self, element: Element) -> bool:
        return (
            element.tag in _MENU_TAGS
            and self.link_density(element) > _MENU_LINK_DENSITY
        )

    def scores(self) -> dict[Element, float]:
        raw_scores: dict[Element, float] = defaultdict(float)
        for block, is_clutter in zip(self.blocks, self.is_clutter, strict=True):
            if not is_clutter:
                block_score = _score_block(block)
                for weight, container in zip(
                    _ANCESTOR_WEIGHTS, _iter_containers(block), strict=False
                ):
                    raw_scores[container] += weight * block_score
        for element in raw_scores:
            raw_scores[element] += _CONTENT_POINTS * element.looks_like_content
            raw_scores[element] += _ARTICLE_POINTS * (element.tag == "article")
        return {
            element: score * (1 - self.link_density(element))
            for element, score in raw_scores.items()
        }


def _score_block(block: Block) -> float:
    length = len(block.text)
    comma_count = sum(map(block.text.count, ",，、،"))
    score = (1 + comma_count + length / _CHARS_PER_POINT) * min(
        length / _FULL_PARAGRAPH_CHARS, 1
    )
    return score + _HEADLINE_POINTS * (block.element.tag == "h1")


def _iter_containers(block: Block) -> Iterator[Element]:
    element = block.element
    # Treat a div that contains only this block as a paragraph rather than a container.
    is_paragraph = (
        element.tag == "div"
        and element.stop - element.first == 1
        and not element.looks_like_content
    )
    return (
        el
        for el in (element.parent if is_paragraph else element).upward()
        if el.tag not in PROSE_TAGS
    )
