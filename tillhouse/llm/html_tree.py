"""Parse HTML into text blocks and their enclosing elements, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum
from functools import lru_cache

import xxhash


class Role(Enum):
    """An element's semantic role, inferred from its markup. ``FURNITURE`` means boilerplate."""

    PLAIN = "plain"
    ARTICLE = "article"
    MAIN = "main"
    HEADER = "header"
    FURNITURE = "furniture"
    HIDDEN = "hidden"


HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements that start a new block, have no end tag, or contain no readable text.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TAGS = "script|style|title|textarea|noscript|noframes|iframe"
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that indicate boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW_TAGS})(?=[\s>])[^>]*+(?<!/)(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """An HTML element spanning the text blocks from ``first`` to ``end`` (exclusive).

    ``digest`` hashes the tag, then the text and child digests in document order. Attributes are
    excluded so that a menu hashes the same regardless of which page it marks as current.
    """

    tag: str
    role: Role
    first: int
    in_article: bool
    end: int = 0
    digest: int = 0
    parts: list[str] = field(default_factory=list)


class Page:
    """A parsed page: text ``blocks`` in document order, their ``link_characters`` counts, and the
    block-level ``elements`` that contain text, in post-order (children before parents).
    """

    def __init__(self, markup: str):
        self.blocks: list[str] = []
        self.link_characters: list[int] = []
        self.elements: list[Element] = []
        self._stack = [Element("", Role.PLAIN, 0, False)]
        self._open = Counter()
        self._muted = 0
        self._pending: list[str] = []
        self._pending_links = 0

        tokens = _MARKUP.split(markup.removeprefix("\ufeff"))
        self._add_text(tokens[0])
        for closing, tag, attributes, text in zip(*(tokens[i::5] for i in range(2, 6))):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while len(self._stack) > 1:
            self._pop()
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._pending.append(_unescape(text))
            if self._open["a"]:
                self._pending_links += len(self._pending[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._muted:
                self._end_block()
            return
        role = _infer_role(tag, attributes)
        if tag in _BLOCK_TAGS:
            if not self._muted:
                self._end_block()
            if not self._muted or self._stack[-1].tag == "p":
                self._end("p")
            while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif tag in ("html", "body") or (tag != "a" and attributes.endswith("/")):
            return
        elif role is Role.PLAIN and tag != "a" and not self._open[tag]:
            return
        elif role is Role.FURNITURE:
            # Inside <pre>, a class such as "comment" is syntax highlighting, not boilerplate.
            role = Role.PLAIN if self._open["pre"] else Role.HIDDEN
        parent = self._stack[-1]
        in_article = parent.in_article or parent.role is Role.ARTICLE
        self._stack.append(Element(tag, role, len(self.blocks), in_article))
        self._open[tag] += 1
        self._muted += role is Role.HIDDEN

    def _end(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        is_block = self._stack[-1].tag in _BLOCK_TAGS
        if is_block and not self._muted:
            self._end_block()
        element = self._stack.pop()
        self._open[element.tag] -= 1
        self._muted -= element.role is Role.HIDDEN
        if element.parts:
            element.end = len(self.blocks)
            content = "\n".join([element.tag, *element.parts])
            element.digest = int.from_bytes(
                xxhash.xxh3_64_digest(content.encode()), signed=True
            )
            self._stack[-1].parts.append(str(element.digest))
            if is_block:
                self.elements.append(element)
        return element.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self.blocks.append(text)
            self.link_characters.append(self._pending_links)
            self._stack[-1].parts.append(text)
        self._pending, self._pending_links = [], 0


def _unescape(text: str) -> str:
    """Unescape HTML entities, truncating decimal character references to eight digits.

    Eight digits already exceed the Unicode range, and Python refuses to parse integers with
    thousands of digits.
    """
    return (
        html.unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
        if "&" in text
        else text
    )


@lru_cache(maxsize=1024)
def _infer_role(tag: str, attributes: str) -> Role:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if (
        tag in _SKIPPED_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return Role.HIDDEN
    if tag == "main" or attrs.get("role") == "main":
        return Role.MAIN
    # Ignore heading ids, which are usually generated from the heading text.
    hint_attrs = ("class", "role") if tag in HEADINGS else ("class", "role", "id")
    words = set()
    for name in " ".join(attrs.get(attribute, "") for attribute in hint_attrs).split():
        parts = [word.lower() for word in _NAME_WORD.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(parts):
            words.update(parts)
    if tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words):
        return Role.FURNITURE
    if tag == "header" or "header" in words:
        return Role.HEADER
    return (
        Role.ARTICLE
        if tag == "article" or attrs.get("role") == "article"
        else Role.PLAIN
    )
