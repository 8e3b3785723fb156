"""Split a web page into blocks of visible text, each linked to its node in the element tree."""

import html
import re
from collections import Counter
from typing import NamedTuple, Self

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
# Comments, declarations and raw text elements match without a tag name and are skipped. Every
# branch can terminate at end of input, so unclosed markup is not rescanned from each "<".
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>])"
    rf"{_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-sidebar" or "tag-cookies" describe the page, not the element.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")
# Python rejects integer strings with thousands of digits, which are not valid code points anyway.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{99,};?")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BLOCK_TAGS = HEADINGS.union(
    _BOILERPLATE_TAGS,
    """address article blockquote body caption center dd details div dl dt fieldset figcaption
    figure hgroup hr legend li main ol p pre section summary table tbody td tfoot th thead tr
    ul""".split(),
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright crumbs dialog discussion disqus foot footer gdpr header login masthead menu menubar
    modal nav navbar navigation newsletter notice pager pagination paywall popup promo recommended
    related replies reply respond responses search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar trending widget""".split()
)


class Element:
    """An HTML element that delimits text blocks. ``marks`` holds its boilerplate indicators."""

    __slots__ = ("tag", "kind", "marks", "parent", "first", "end")

    def __init__(
        self, tag: str, names: str, marks: frozenset, parent: Self | None, first: int
    ):
        self.tag = tag
        self.marks = marks
        self.parent = parent
        self.kind = (tag, names)
        # The element contains the blocks in the half-open range [first, end).
        self.first = self.end = first


class Block(NamedTuple):
    """A contiguous run of text, with its innermost enclosing element and its link density."""

    text: str
    element: Element
    link_share: float


class Page(NamedTuple):
    """Blocks and elements in document order. The first element is the root."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(source: str) -> Page:
    """Parse any string as HTML in linear time, closing unclosed tags."""
    parser = _BlockParser()
    tokens = _MARKUP.split(
        _OVERLONG_CHAR_REFERENCE.sub("\ufffd", source.removeprefix("\ufeff"))
    )
    parser.add_text(tokens[0])
    for slash, tag, attributes, text in zip(
        *(tokens[group::5] for group in range(2, 6))
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _BlockParser:
    def __init__(self):
        self._element = Element("", "", frozenset(), None, 0)
        self._page = Page([], [self._element])
        # For each open tag: its name, whether it is an Element, and whether it hides its text.
        self._stack: list[tuple[str, bool, bool]] = []
        self._n_open, self._n_hiding = Counter(), 0
        self._pieces, self._link_chars = [], 0

    def add_text(self, text: str) -> None:
        if not self._n_hiding:
            text = html.unescape(text)
            self._pieces.append(text)
            if self._n_open.get("a"):
                self._link_chars += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while (
                self._element.tag == "p"
                or self._element.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.close(self._element.tag)
        elif tag == "a":
            self.close("a")
        if tag in _VOID_TAGS or (
            tag in ("a", "svg") and attributes.endswith(('"/', "'/", " /"))
        ):
            if tag in ("br", "hr"):
                self.add_text(" ")
            return
        class_names, marks, is_hidden = _classify_tag(tag, attributes)
        is_hidden = is_hidden or tag in _NON_TEXT_TAGS
        is_element = is_block or bool(marks)
        if is_element:
            self._end_block()
            self._element = Element(
                tag, class_names, marks, self._element, len(self._page.blocks)
            )
            self._page.elements.append(self._element)
        self._stack.append((tag, is_element, is_hidden))
        self._n_open[tag] += 1
        self._n_hiding += is_hidden

    def close(self, tag: str) -> None:
        if tag in HEADINGS and self._element.tag in HEADINGS:
            tag = self._element.tag
        if self._n_open.get(tag):
            while self._pop() != tag:
                pass
        elif tag == "br" or tag in _BLOCK_TAGS:
            self.add_text(" ")

    def finish(self) -> Page:
        while self._stack:
            self._pop()
        self._end_block()
        self._element.end = len(self._page.blocks)
        return self._page

    def _pop(self) -> str:
        tag, is_element, is_hidden = self._stack.pop()
        self._n_open[tag] -= 1
        self._n_hiding -= is_hidden
        if is_element:
            self._end_block()
            self._element.end = len(self._page.blocks)
            self._element = self._element.parent
        return tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_density = min(self._link_chars / len(text), 1.0)
            self._page.blocks.append(Block(text, self._element, link_density))
        self._pieces, self._link_chars = [], 0


def _classify_tag(tag: str, attributes: str) -> tuple[str, frozenset, bool]:
    """Return a tag's CSS classes, its boilerplate indicators, and whether it is hidden."""
    marks = _BOILERPLATE_TAGS & {tag}
    if not attributes or tag in ("html", "body"):
        return "", marks, False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if names := " ".join(
        [values[attr] for attr in ("class", "id", "role") if attr in values]
    ):
        parts = _NAME_PARTS.findall(_DESCRIPTIVE_NAME.sub("", names))
        marks |= _BOILERPLATE_NAMES.intersection(map(str.lower, parts))
    is_hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
    return values.get("class", ""), marks, is_hidden
