"""Detection of clutter (boilerplate) around a page's article, based on element names, captions and structure."""

import re
from collections import defaultdict
from collections.abc import Iterator

from hangarcast.llm.page_tree import (
    CLUTTER_TAGS,
    HEADING_TAGS,
    LONG_PARAGRAPH_CHARS,
    Block,
    Element,
    PrefixSums,
    block_coverage_mask,
)

# Captions that precede reader comments and adverts, in English, German, French and Spanish.
_COMMENTS_CAPTION = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments?|leave a (?:comment|reply)|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_ADVERT_CAPTION = re.compile(
    r"\W*(?:advertisement|sponsored|anzeige|werbung|publicité|publicidad)\W*",
    re.IGNORECASE,
)

_MAX_CAPTION_CHARS = 60
_MAX_ADVERT_BLOCKS = 3
_COMMENT_TAGS = ("article", "div", "li", "section")


def flag_clutter_blocks(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Return a boolean mask that marks which blocks are clutter."""
    headlines = PrefixSums(block.element.tag == "h1" for block in blocks)
    clutter = [
        *_find_clutter_by_name(elements, blocks, headlines),
        *_find_adverts(blocks, headlines),
    ]
    paragraphs = PrefixSums(
        not is_clutter and block.prose_chars >= LONG_PARAGRAPH_CHARS
        for block, is_clutter in zip(
            blocks, block_coverage_mask(clutter, len(blocks)), strict=True
        )
    )

    def follows_article(group: list[Element]) -> bool:
        first, stop = group[0].first, group[-1].stop
        is_last = not paragraphs.between(stop, group[0].parent.stop)
        return (
            is_last
            and paragraphs.between(0, first) > 0
            and not headlines.between(first, stop)
        )

    for group in filter(
        follows_article,
        [*_find_captioned_comments(blocks), *_find_comment_threads(elements, blocks)],
    ):
        clutter += group
    return block_coverage_mask(clutter, len(blocks))


def _find_clutter_by_name(
    elements: list[Element], blocks: list[Block], headlines: PrefixSums
) -> Iterator[Element]:
    """Yield elements whose tag or names indicate clutter, except article wrappers and article headers."""

    def count_tag_starts(*tags: str) -> PrefixSums:
        starts = {
            element.first
            for element in elements
            if element.tag in tags and element.stop > element.first
        }
        return PrefixSums(position in starts for position in range(len(blocks)))

    candidates = [
        el
        for el in elements
        if el.looks_like_clutter and el.tag not in ("html", "body")
    ]
    candidate_mask = block_coverage_mask(candidates, len(blocks))
    unflagged_chars = sum(
        block.prose_chars
        for block, flag in zip(blocks, candidate_mask, strict=True)
        if not flag
    )
    prose_chars = PrefixSums(block.prose_chars for block in blocks)
    paragraphs = PrefixSums(
        block.prose_chars >= LONG_PARAGRAPH_CHARS for block in blocks
    )
    main_starts = count_tag_starts("main")
    article_starts = count_tag_starts("article", "main")
    footer_nav_starts = count_tag_starts("footer", "nav")

    # Some layouts wrap the whole page in a form, a class such as "sidebar-layout", or an unclosed header.
    def is_article_wrapper(element: Element) -> bool:
        is_page_form = element.tag == "form" and footer_nav_starts.within(element) > 0
        if not (
            is_page_form or headlines.within(element) or main_starts.within(element)
        ):
            return False
        has_most_prose = 2 * prose_chars.within(element) > prose_chars.between(
            0, len(blocks)
        )
        if element.tag in CLUTTER_TAGS and element.tag != "form":
            return has_most_prose and (
                article_starts.within(element) > 0 or element.stop == len(blocks)
            )
        return has_most_prose or (
            prose_chars.within(element) > unflagged_chars
            and paragraphs.within(element) > 1
        )

    def is_article_header(element: Element) -> bool:
        has_content_hints = (
            element.looks_like_content and element.parent.looks_like_content
        )
        return (
            element.parent.tag == "article" or has_content_hints
        ) and headlines.within(element) > 0

    return (
        el for el in candidates if not (is_article_wrapper(el) or is_article_header(el))
    )


def _find_adverts(blocks: list[Block], headlines: PrefixSums) -> Iterator[Element]:
    """Yield small containers that start with an advert caption, or just the caption if no container qualifies."""
    for caption, container in _find_captions(blocks, _ADVERT_CAPTION):
        is_small = (
            container is not None
            and container.stop - container.first <= _MAX_ADVERT_BLOCKS
        )
        yield (
            container
            if is_small
            and not (container.looks_like_content or headlines.within(container))
            else caption
        )


def _find_captioned_comments(blocks: list[Block]) -> Iterator[list[Element]]:
    return (
        [container]
        for _, container in _find_captions(blocks, _COMMENTS_CAPTION)
        if container and container.parent
    )


def _find_captions(
    blocks: list[Block], pattern: re.Pattern
) -> Iterator[tuple[Element, Element | None]]:
    """Yield each caption-only element matching `pattern`, with the nearest larger ancestor that starts with it."""
    for block in blocks:
        caption, is_short = block.element, len(block.text) <= _MAX_CAPTION_CHARS
        if (
            is_short
            and caption.stop - caption.first == 1
            and pattern.fullmatch(block.text)
        ):
            containers = (
                el
                for el in caption.upward()
                if el.first == caption.first and el.stop > caption.stop
            )
            yield caption, next(containers, None)


def _find_comment_threads(
    elements: list[Element], blocks: list[Block]
) -> Iterator[list[Element]]:
    """Yield groups of siblings with the same tag and class that all start, or all end, with a byline.

    An article's own sections are excluded.
    """
    sibling_groups = defaultdict(list)
    for element in elements:
        if element.tag in _COMMENT_TAGS and element.stop > element.first:
            sibling_groups[element.parent, element.tag, element.css_class].append(
                element
            )
    for (parent, tag, _), group in sibling_groups.items():
        is_part_of_article = parent.tag == "article" and tag != "article"
        if (
            is_part_of_article
            or len(group) < 2
            or any(el.stop - el.first < 2 for el in group)
        ):
            continue
        if all(_is_byline(blocks[el.first]) for el in group) or all(
            _is_byline(blocks[el.stop - 1]) for el in group
        ):
            yield group


def _is_byline(block: Block) -> bool:
    """Return whether the block is short, is not a sentence or heading, and has a date, a link or a trailing colon."""
    if (
        len(block.text) > _MAX_CAPTION_CHARS
        or block.text[-1] in ".!?"
        or block.element.tag in HEADING_TAGS
    ):
        return False
    return (
        block.link_chars > 0
        or block.text.endswith(":")
        or any(map(str.isdigit, block.text))
    )
