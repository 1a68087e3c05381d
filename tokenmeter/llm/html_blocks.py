"""Parse an HTML page into blocks of visible text, each with its position in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by their role in a page.
_INLINE_TAGS = _parse_name_set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr"
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _parse_name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video"
)
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer header menu nav")
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")

# The open elements that each start tag implicitly closes, where HTML makes the end tag optional.
_IMPLIED_END_TAGS = {
    "li": _parse_name_set("li"),
    "dd": _parse_name_set("dd dt"),
    "dt": _parse_name_set("dd dt"),
    "td": _parse_name_set("td th"),
    "th": _parse_name_set("td th"),
    "tr": _parse_name_set("td th tr"),
    "body": _parse_name_set("head"),
}

# ARIA roles, and keywords in class names and ids, that indicate boilerplate or article content.
_BOILERPLATE_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog navigation"
)
_BOILERPLATE_WORDS = _parse_name_set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disqus foot footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
_ARTICLE_WORDS = _parse_name_set("article articlebody content entry main post story")

# A class such as "has-sidebar" or "tag-cookies" describes the page and not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\S*\b(?:category|has|no|tag|with|without)[-_]\S+"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """A node in the DOM tree.

    Attributes:
        box: The nearest block-level ancestor, or this element if it is block-level.
        hint: The zone its markup suggests: "furniture" (boilerplate), "likely furniture",
            "article" or an empty string.
        prose: The number of non-link characters in all blocks under this element.
        has_core: Whether it has an ``h1`` or ``main`` descendant.
    """

    tag: str
    parent: "Element | None"
    box: "Element | None" = None
    depth: int = 0
    hint: str = ""
    unseen: bool = False
    in_link: bool = False
    prose: int = 0
    has_core: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, with whitespace collapsed."""

    text: str
    link_share: float
    element: Element

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.element.tag in _HEADING_TAGS


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the text blocks in document order, and all elements with parents before children.

    Tolerates missing or unmatched end tags and truncated pages.
    """
    parser = _BlockParser()
    # Unlike browsers, HTMLParser fails on unknown marked sections and huge character references.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.replace("<![", "<!-[")))
    parser.close()
    parser.end_block()
    for element in reversed(parser.elements[1:]):
        element.parent.prose += element.prose
        element.parent.has_core |= element.has_core or element.tag in ("h1", "main")
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._current = Element("", None)
        self._current.box = self._current
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self.elements, self.blocks = [self._current], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        # Inside code blocks, a class such as "comment" is only for syntax highlighting.
        hint = (
            ""
            if self._open["pre"] or self._open["code"]
            else _infer_zone_hint(tag, attributes)
        )
        is_hidden = tag in _NON_TEXT_TAGS or bool(attributes) and _is_hidden(attributes)
        is_inline = is_hidden or tag in _INLINE_TAGS and "furniture" not in hint
        if not is_inline:
            self.end_block()
        if not is_inline and tag not in _INLINE_TAGS:
            while (
                self._current.box.tag == "p"
                or self._current.box.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(self._current.box.tag)
        parent = self._current
        element = Element(tag, parent, parent.box, parent.depth, hint)
        element.unseen, element.in_link = is_hidden or parent.unseen, parent.in_link
        if tag == "a":
            element.in_link = "href" in attributes
        if not is_inline:
            element.box, element.depth = element, parent.depth + 1
        self._current = element
        self._open[tag] += 1
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closed_element = self._current
            if closed_element.box is closed_element:
                self.end_block()
            self._open[closed_element.tag] -= 1
            self._current = closed_element.parent
            if closed_element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._parts.append(data)
            if self._current.in_link:
                self._linked += len(data.strip())

    def end_block(self) -> None:
        """Flush the text buffered since the last block-level tag into a block."""
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._linked, len(text))
            container = self._current.box
            self.blocks.append(Block(text, link_chars / len(text), container))
            container.prose += len(text) - link_chars
        self._parts, self._linked = [], 0


def _infer_zone_hint(tag: str, attributes: dict[str, str]) -> str:
    role = attributes.get("role")
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return "furniture"
    if tag == "main" or role == "main":
        return "article"
    words = set()
    if attributes and tag not in ("html", "body"):
        # Heading ids are often generated from the heading text, so they do not indicate a zone.
        hint_attrs = ("class",) if tag in _HEADING_TAGS else ("class", "id", "itemprop")
        names = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(attributes.get(key, "") for key in hint_attrs)
        )
        words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return "likely furniture"
    return "article" if tag == "article" or words & _ARTICLE_WORDS else ""


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_style = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    return bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or hidden_style
    )
