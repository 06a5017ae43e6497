"""Parse raw HTML into text lines with their DOM context. Malformed markup is tolerated."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body br center details dialog div dl fieldset figure footer form header hgroup hr html "
    "legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_CLOSED_BY_SIBLING = {
    "dd": "dt",
    "dt": "dd",
    "li": "li",
    "td": "th",
    "th": "td",
    "tr": "tr",
}

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
# Keywords indicating that a class describes a layout or topic instead, as in "has-sidebar" or "tag-cookies".
_QUALIFIERS = frozenset("category has no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(iframe|noscript|script|style|textarea|title)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python raises an error when parsing integers with thousands of digits. Valid code points need at most seven.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Article:
    """An ``<article>``. It is ``titled`` if it contains an ``<h1>``, and ``aside`` if it is likely a teaser or comment."""

    aside: bool
    titled: bool = False


class DomContext(NamedTuple):
    """The location of a piece of text in the DOM.

    ``in_furniture`` marks boilerplate such as menus and ads. Headers are tracked separately because they may
    contain the title.
    """

    element: str = ""
    prose_element: str | None = None
    article: Article | None = None
    in_main: bool = False
    in_furniture: bool = False
    in_header: bool = False


class Line(NamedTuple):
    """The text of one block, with character references decoded and whitespace collapsed.

    ``depth`` is the number of enclosing elements, of which ``shared_depth`` also enclose the previous line.
    """

    text: str
    place: DomContext
    is_link: bool
    depth: int
    shared_depth: int


def extract_text_lines(page: str) -> list[Line]:
    """Return a page's text lines in document order, excluding scripts, styles and comments."""
    parser, parts = _LineParser(), _MARKUP.split(page)
    parser.read(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.read(text)
    parser.end_line()
    return parser.lines


class _LineParser:
    """Builds text lines while tracking open block elements and inline boilerplate elements."""

    def __init__(self):
        self.lines: list[Line] = []
        self._stack = [DomContext()]
        self._n_open = Counter()
        self._block = self._stack[0]
        self._depth = 0
        self._shared_depth = 0
        self._texts = []
        self._in_link = False
        self._all_link = True

    def read(self, text: str) -> None:
        top = self._stack[-1]
        if top.element in _BLOCK_TAGS or not top.element:
            self._block, self._depth = top, len(self._stack) - 1
            self._texts.append(
                html.unescape(_OVERLONG_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            self._all_link = self._all_link and (
                self._in_link or not text.strip(" \t\r\n|·/")
            )

    def end_line(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                is_link = self._all_link and any(map(str.isalnum, text))
                self.lines.append(
                    Line(text, self._block, is_link, self._depth, self._shared_depth)
                )
                self._shared_depth = self._depth
            self._texts, self._all_link = [], True

    def open(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a"
        if tag in _BLOCK_TAGS:
            self.end_line()
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and attributes.endswith("/") and tag != "a"
        ):
            return
        effective_tag = _effective_tag(tag, attributes) if attributes else tag
        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
        elif effective_tag not in _BOILERPLATE_TAGS and not self._n_open[tag]:
            return
        self._stack.append(_child_context(self._stack[-1], tag, effective_tag))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._n_open[tag]:
            closed = self._stack.pop().element
            self._n_open[closed] -= 1
            self._shared_depth = min(self._shared_depth, len(self._stack) - 1)
            if closed == tag:
                break
            self.end_line()

    def _close_implied(self, tag: str) -> None:
        if self._n_open["p"]:
            self.close("p")
        if tag in _CLOSED_BY_SIBLING and self._stack[-1].element in (
            tag,
            _CLOSED_BY_SIBLING[tag],
        ):
            self.close(self._stack[-1].element)


def _child_context(parent: DomContext, tag: str, effective_tag: str) -> DomContext:
    """Return the context inside a newly opened element.

    ``main`` and ``article`` reset the boilerplate flags, because some layouts wrap the whole page in a form or
    similar element.
    """
    is_boilerplate = effective_tag in _BOILERPLATE_TAGS
    if "main" in (tag, effective_tag):
        return DomContext(tag, article=parent.article, in_main=True)
    if "article" in (tag, effective_tag):
        is_aside = is_boilerplate or parent.in_furniture or parent.article is not None
        return DomContext(tag, article=Article(is_aside), in_main=parent.in_main)
    in_boilerplate = parent.in_furniture or (
        is_boilerplate and effective_tag != "header"
    )
    if tag == "h1" and parent.article and not in_boilerplate:
        parent.article.titled = True
    prose_tag = tag if tag in _PROSE_TAGS else parent.prose_element
    return DomContext(
        tag,
        prose_tag,
        parent.article,
        parent.in_main,
        in_boilerplate,
        parent.in_header or effective_tag == "header",
    )


def _effective_tag(tag: str, attributes: str) -> str:
    """Infer an element's semantic tag from its attributes."""
    if tag in ("html", "body"):
        return tag
    values = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    ):
        return "aside"
    if values.get("role") in ("main", "article"):
        return values["role"]
    # Heading ids are generated from the heading text, so they can contain arbitrary words.
    keys = ("role",) if tag in _HEADING_TAGS else ("class", "id", "role")
    labels = (
        re.findall("[a-z]+", label)
        for key in keys
        for label in values.get(key, "").split()
    )
    matched_names = {
        word for words in labels if _QUALIFIERS.isdisjoint(words) for word in words
    } & _BOILERPLATE_NAMES
    if matched_names == {"header"} and tag not in _BOILERPLATE_TAGS:
        return "header"
    return "aside" if matched_names else tag
