"""Assign each HTML block to a page zone, used as a feature by the block classifier.

The zones are ``furniture`` (boilerplate such as menus), ``article`` (the main content) and
``beside`` (outside the article). If no article is found, non-boilerplate blocks are ``open``.
"""

import re
from collections import Counter
from itertools import chain

from tokenmeter.llm.html_blocks import Block, Element, parse_blocks

# Headings that start a section of reader comments or of links to other articles.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"\W*\d* ?(?:(?:reader |user )?comments?|replies|responses|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)


def assign_block_zones(html: str) -> list[tuple[Block, str]]:
    """Return a ``(block, zone)`` pair for each block of a page, in document order."""
    blocks, elements = parse_blocks(html)
    boilerplate = _find_boilerplate_elements(blocks, elements)
    article_elements = {
        _find_article_element(
            [block for block in blocks if block.element not in boilerplate], elements
        )
    }
    for element in elements[1:]:
        if element.parent in article_elements:
            article_elements.add(element)

    def get_zone(element: Element) -> str:
        if element in boilerplate:
            return "furniture"
        return (
            "open"
            if None in article_elements
            else "article" if element in article_elements else "beside"
        )

    return [(block, get_zone(block.element)) for block in blocks]


def _find_boilerplate_elements(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return boilerplate elements and their descendants, excluding an article's own title.

    An element flagged by a class name, heading or form is treated as a layout wrapper instead if
    it contains the page's core content and most of its text.
    """
    first_blocks = {block.element.parent: block for block in reversed(blocks)}
    flagged_by_heading = {
        parent
        for parent, block in first_blocks.items()
        if block.is_heading and _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text)
    }
    boilerplate_roots: dict[Element, Element] = {}
    article_elements = set()
    for element in elements[1:]:
        is_reply = element.tag == "article" and element.parent in article_elements
        is_likely_boilerplate = (
            element.hint == "likely furniture"
            or element in flagged_by_heading
            or is_reply
        )
        is_layout = element.has_core and 2 * element.prose > elements[0].prose
        if element.parent in boilerplate_roots:
            boilerplate_roots[element] = boilerplate_roots[element.parent]
        elif element.hint == "furniture" or is_likely_boilerplate and not is_layout:
            boilerplate_roots[element] = element
        if (
            element.parent in article_elements
            or element.tag == "article"
            and element.has_core
        ):
            article_elements.add(element)
    titles = {
        block.element
        for block in blocks
        if (root := boilerplate_roots.get(block.element))
        and root.parent.hint == "article"
        if block.element.tag == "h1" or block.is_heading and root.tag == "header"
    }
    return boilerplate_roots.keys() - titles


def _find_article_element(
    blocks: list[Block], elements: list[Element]
) -> Element | None:
    """Return the element containing the article, based on the non-boilerplate blocks, or None.

    The stronger the evidence for an element, the smaller the share of the prose it must contain.
    """
    prose_chars = Counter()
    block_counts = Counter()
    title_counts = Counter()
    for block in blocks:
        prose_chars[block.element] += len(block.text) * (1.01 - block.link_share)
        block_counts[block.element] += 1
        title_counts[block.element] += block.element.tag == "h1"
    paragraph_chars = Counter()
    for element in reversed(elements[1:]):
        paragraph_chars[element.parent] += (
            prose_chars[element] if block_counts[element] == 1 else 0
        )
        for counter in (prose_chars, block_counts, title_counts):
            counter[element.parent] += counter[element]

    def has_all_titles(element: Element) -> bool:
        return 0 < title_counts[element] == title_counts[elements[0]]

    def filter_by_prose(min_share: float) -> list[Element]:
        threshold = min_share * prose_chars[elements[0]]
        return [
            element for element in innermost_first if prose_chars[element] > threshold
        ]

    innermost_first = [
        el for el in reversed(elements[1:]) if el.tag not in ("html", "body")
    ]
    candidates = chain(
        (
            el
            for el in filter_by_prose(0.05)
            if el.tag == "article" and has_all_titles(el)
        ),
        (el for el in filter_by_prose(0.5) if el.tag in ("article", "main")),
        (
            el
            for el in filter_by_prose(0.25)
            if has_all_titles(el) and block_counts[el] > 2
        ),
        (
            el
            for el in filter_by_prose(0.5)
            if title_counts[el] and block_counts[el] > 1
        ),
        (el for el in filter_by_prose(0.5) if el.hint == "article"),
        (
            el
            for el in filter_by_prose(0.5)
            if block_counts[el] > 1 and 2 * paragraph_chars[el] > prose_chars[el]
        ),
    )
    return next(candidates, None)
