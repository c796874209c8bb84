"""Parse possibly malformed HTML into block elements and their text in linear time."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Inline tags do not break text flow, void tags have no content, and raw tag content is neither parsed nor displayed.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = "script|style|title|textarea|noscript|noframes|iframe"
# Tags, ARIA roles and class/id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright discussion foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo recommended related replies reply share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Class/id keywords that identify an article, used to distinguish article headers from site headers.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Prefixes of class names that describe page state or topic rather than an element's purpose.
STATE_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

_TAG_REST = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|({RAW_TAGS})(?=[\s/>]){_TAG_REST}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*>?|\Z))"
    rf"|(/?)([a-z][^\s/>]*)({_TAG_REST})>?|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Matches page-specific numbers in classes and ids. Short numbers, as in `col-8`, usually describe the layout.
_SERIAL_NUMBER_PATTERN = re.compile(
    "[0-9]{3,}|((?:article|entry|id|item|node|page|post|story)[-_]?)[0-9]+"
)
# Python rejects decimal strings with thousands of digits; more than eight is never a valid code point anyway.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_ROOT_TAGS = ("html", "head", "body")
# Elements with optional end tags that each start tag implicitly closes, in addition to an open paragraph.
_TERMS, _CELLS = ("dd", "dt"), ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": _TERMS,
    "dt": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}


@dataclass(eq=False)
class Element:
    """A block element whose ``selector`` combines its tag, id and classes."""

    tag: str
    selector: str
    parent: Element | None
    words: frozenset[str] = frozenset()
    is_furniture: bool = False
    children: list[Element] = field(default_factory=list)
    links: int = 0

    @property
    def step(self) -> str:
        """The selector without page-specific numbers, so it matches across pages that share a template."""
        return _SERIAL_NUMBER_PATTERN.sub(r"\1", self.selector)


class TextBlock(NamedTuple):
    """Whitespace-normalised text between block boundaries. ``linked`` is the number of characters inside links."""

    element: Element
    text: str
    linked: int


class Outline:
    """A page's ``elements`` and ``blocks`` in document order. The body is always first, even if its tag is omitted."""

    def __init__(self, html: str):
        self.elements = [Element("body", "body", None)]
        self.blocks: list[TextBlock] = []
        # Open tags, each paired with the element that receives text while that tag is on top of the stack.
        self._stack = [("body", self.elements[0])]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._in_link = False
        self._article_has_paragraph = False
        offset = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._text(html[offset : match.start()])
            offset = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if tag and (tag := tag.lower()) not in _ROOT_TAGS:
                self._tag(tag, is_end_tag, attributes)
        self._text(html[offset:])
        self._end_block()

    def _tag(self, tag: str, is_end_tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
            self._stack[-1][1].links += self._in_link
        if tag in ("br", "hr", "p"):
            self._end_block()
        if is_end_tag:
            self._close(tag)
        elif (
            tag not in VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._start(tag, attributes)

    def _text(self, text: str) -> None:
        if text:
            self._parts.append(
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._linked += len(self._parts[-1].strip()) * self._in_link

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(self._stack[-1][1], text, min(self._linked, len(text)))
            )
            self._article_has_paragraph |= self._stack[-1][1].tag == "p"
        self._parts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        selector, words, is_boilerplate = self._describe(tag, attributes)
        element = self._stack[-1][1]
        if is_boilerplate or tag not in INLINE_TAGS:
            self._end_block()
            while tag not in INLINE_TAGS and element.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(element.tag)
                element = self._stack[-1][1]
            if tag == "article":
                # Per the HTML standard, a nested article is related content, such as a reader's comment.
                self._article_has_paragraph &= self._open[tag] > 0
                is_boilerplate |= self._article_has_paragraph
            element = Element(tag, selector, element, words, is_boilerplate)
            element.parent.children.append(element)
            self.elements.append(element)
        self._stack.append((tag, element))
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost matching element and its descendants. A misplaced inline end tag never closes a block."""
        while self._open[tag] and (
            tag not in INLINE_TAGS or self._stack[-1][0] in INLINE_TAGS
        ):
            if self._stack[-1][1] is not self._stack[-2][1]:
                self._end_block()
            closed_tag, _ = self._stack.pop()
            self._open[closed_tag] -= 1
            self._in_link &= closed_tag != "a"
            if closed_tag == tag:
                return

    def _describe(self, tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
        """Return an element's selector, attribute keywords and boilerplate flag. Article headers count as content."""
        in_article = (
            self._open["article"]
            or self._open["main"]
            or self._stack[-1][1].words & ARTICLE_WORDS
        )
        exempt_names = {"header"} if in_article else set()
        if not attributes:
            return tag, frozenset(), tag in BOILERPLATE_TAGS and tag not in exempt_names
        parsed_attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        classes = {
            name
            for name in parsed_attrs.get("class", "").split()
            if not name.startswith(STATE_PREFIXES)
        }
        element_id = parsed_attrs.get("id", "")
        # Avoid false positives: heading and section ids often derive from titles, and highlighted code has a comment class.
        in_code = self._open["pre"] or self._open["code"]
        semantic_id = (
            element_id
            if tag in ("div", "ul", "ol", "td") or element_id == "comments"
            else ""
        )
        names = (
            ""
            if in_code
            else " ".join([*classes, semantic_id, parsed_attrs.get("itemprop", "")])
        )
        role = parsed_attrs.get("role", "").lower()
        words = frozenset(
            word.lower() for word in _NAME_WORD_PATTERN.findall(f"{names} {role}")
        )
        exempt_names = {"header"} if words & ARTICLE_WORDS else exempt_names
        is_hidden = (
            "hidden" in parsed_attrs
            or parsed_attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(parsed_attrs.get("style", ""))
        )
        is_boilerplate = tag in BOILERPLATE_TAGS and tag not in exempt_names
        is_boilerplate = (
            is_boilerplate
            or is_hidden
            or role in BOILERPLATE_ROLES
            or (words - exempt_names) & BOILERPLATE_WORDS
        )
        selector = ".".join(["#".join([tag, *element_id.split()]), *sorted(classes)])
        return selector, words, bool(is_boilerplate)
