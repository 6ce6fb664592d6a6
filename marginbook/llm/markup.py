"""Tokenize HTML pages for template inference.

A token is the start or end of a block element, or a block's text. Tokens are distinguished by their
role (their DOM path), so the same tag yields different tokens in a menu and in an article. Pages
may be malformed or truncated: missing end tags are inferred as they are in browsers.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import Enum, auto
from html import unescape

from xxhash import xxh64_intdigest

MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tag categories: non-text content, void elements, block containers,
# text blocks and their parts, and boilerplate around the main content.
OPAQUE_TAGS = {
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
}
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
CONTAINER_TAGS = {
    "article",
    "aside",
    "center",
    "dialog",
    "div",
    "footer",
    "form",
    "header",
    "main",
    "nav",
    "section",
    "td",
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXT_BLOCK_TAGS = {
    "address",
    "blockquote",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "summary",
    "th",
}
GROUPING_TAGS = {
    "details",
    "dl",
    "fieldset",
    "figure",
    "hgroup",
    "menu",
    "ol",
    "table",
    "tr",
    "ul",
}
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | TEXT_BLOCK_TAGS | GROUPING_TAGS
BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "label",
    "menu",
    "nav",
    "select",
}
# Maps a start tag to the open elements it implicitly closes. Every block tag also closes an open paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
# Keywords in class, id and role attributes that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = {
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "advertising",
        "adverts",
        "promo",
        "sponsor",
        "sponsored",
    ),
    *(
        "alert",
        "banner",
        "consent",
        "cookie",
        "cookies",
        "dialog",
        "gdpr",
        "modal",
        "notice",
        "notification",
        "popup",
    ),
    *(
        "breadcrumb",
        "breadcrumbs",
        "menu",
        "nav",
        "navbar",
        "navigation",
        "pager",
        "pagination",
        "toolbar",
        "topbar",
    ),
    *("comment", "commentlist", "comments", "replies", "reply", "respond"),
    *("aside", "complementary", "recommended", "related", "side", "sidebar", "widget"),
    *("contentinfo", "copyright", "foot", "footer", "masthead"),
    *("newsletter", "share", "sharing", "signup", "social", "subscribe"),
}
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names such as has-sidebar or tag-cookies describe an element's context or topic, not the element itself.
MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)\S*\b(?:category|has|no|tag|with)[-_]\S*")


class ElementRole(Enum):
    """An element's markup-based classification: non-content, named like boilerplate, or a header."""

    APART = auto()
    NAMED = auto()
    HEADER = auto()


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's blocks from ``first`` (inclusive) to ``last`` (exclusive)."""

    tag: str
    label: str
    role: int
    parent: "Element | None"
    mark: ElementRole | None
    first: int
    last: int = 0
    children: dict[str, list["Element"]] = field(default_factory=dict)

    def ancestors(self) -> Iterator["Element"]:
        """Yield this element's ancestors, from its parent up to the page root."""
        element = self
        while element := element.parent:
            yield element


@dataclass(eq=False, slots=True)
class Block:
    """A run of text directly in ``element``, at token index ``place``. ``prose`` counts non-link characters."""

    text: str
    token: int
    place: int
    prose: int
    links: int
    element: Element
    container: Element


class Page:
    """A parsed page with its ``tokens``, ``elements`` and text ``blocks``, each in document order."""

    def __init__(self, html: str):
        root = Element("", "", 0, None, False, 0)
        self.tokens = [root.role]
        self.elements = [root]
        self.blocks = []
        self._open = [root]
        self._containers = [root]
        self._open_tags = Counter()
        self._text = []
        self._links = 0
        self._link_chars = 0
        self._in_link = False

        position = 0
        while match := MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            closing_slash, tag, attributes = match.groups("")
            position, tag = match.end(), tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in OPAQUE_TAGS and not attributes.endswith("/"):
                position = (
                    re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
                    .search(html, position)
                    .end()
                )
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._finish_block()
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        if text:
            self._text.append(
                unescape(LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            self._link_chars += len(self._text[-1]) * self._in_link

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a" and "href" in attributes.lower():
            self._in_link, self._links = True, self._links + 1
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            self._text.append(" " * (tag in ("br", "hr")))
            return
        label, classification = _describe_element(tag, attributes)
        if tag in BLOCK_TAGS:
            self._end("p", implied=True)
            while self._open[-1].tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close()
        elif self._open_tags["pre"] or not (classification or self._open_tags[tag]):
            # Inline markup matters only as boilerplate or within it. Inside <pre> it is just syntax highlighting.
            return

        self._finish_block()
        parent = self._open[-1]
        siblings = parent.children.setdefault(label, [])
        # Containers with the same label often serve different purposes, so their role includes the sibling index.
        role = _hash_token(
            parent.role, f"<{label} {len(siblings) if tag in CONTAINER_TAGS else 0}"
        )
        element = Element(tag, label, role, parent, classification, len(self.blocks))
        for element_list in (siblings, self.elements, self._open):
            element_list.append(element)
        if tag in CONTAINER_TAGS:
            self._containers.append(element)
        self.tokens.append(role)
        self._open_tags[tag] += 1

    def _end(self, tag: str, implied: bool = False) -> None:
        self._in_link &= tag != "a"
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            tag = self._open[-1].tag
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass
        elif tag in BLOCK_TAGS and not implied:
            self._finish_block()

    def _close(self) -> Element:
        self._finish_block()
        element = self._open.pop()
        element.last = len(self.blocks)
        if element is self._containers[-1]:
            self._containers.pop()
            self._in_link = False
        self.tokens.append(~element.role)
        self._open_tags[element.tag] -= 1
        return element

    def _finish_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            token = _hash_token(self._open[-1].role, f">{text}")
            non_link_chars = max(0, len(text) - self._link_chars)
            enclosing_elements = self._open[-1], self._containers[-1]
            self.blocks.append(
                Block(
                    text,
                    token,
                    len(self.tokens),
                    non_link_chars,
                    self._links,
                    *enclosing_elements,
                )
            )
            self.tokens.append(token)
        self._text, self._links, self._link_chars = [], 0, 0


def _hash_token(role: int, content: str) -> int:
    return xxh64_intdigest(content.encode(), role) >> 1


def _describe_element(tag: str, attributes: str) -> tuple[str, ElementRole | None]:
    """Return an element's label (tag plus first class, role or id, without serial numbers) and classification."""
    if not attributes:
        return tag, _classify_element(tag, set(), hidden=False)
    values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attributes)
    }
    values["id"] = re.sub(r"[-_]\d+", "", values.get("id", ""))
    # Ignore multi-word section ids such as related-work, which are anchors generated from the heading.
    if (
        tag == "section"
        and len(NAME_WORD.findall(values["id"])) > 1
        and "comment" not in values["id"].lower()
    ):
        values["id"] = ""
    # Ignore class, role and id on headings and table rows, where they describe text or styling.
    names = (
        ""
        if tag in HEADING_TAGS | {"th", "tr"}
        else " ".join(values.get(name, "") for name in ("class", "role", "id"))
    )
    hidden = (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    )
    words = set(
        map(str.lower, NAME_WORD.findall(MODIFIER_CLASS_PATTERN.sub("", names)))
    )
    first_name = re.sub(r"\d{3,}", "", "".join(names.split()[:1]))
    return f"{tag}.{first_name}".rstrip("."), _classify_element(tag, words, hidden)


def _classify_element(tag: str, words: set[str], hidden: bool) -> ElementRole | None:
    if hidden or tag in BOILERPLATE_TAGS:
        return ElementRole.APART
    if tag == "form" or not words.isdisjoint(BOILERPLATE_KEYWORDS):
        return ElementRole.NAMED
    return ElementRole.HEADER if tag == "header" or "header" in words else None
