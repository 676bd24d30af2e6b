"""Split an HTML page into text blocks, each linked to its node in the block element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Elements that delimit a text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is not readable page text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noframes noscript object script select style svg template "
    "textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})

# Classification hints derived from an element's markup.
CONTENT, PLAIN, BOILERPLATE = 1, 0, -1
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_NAMES = re.compile(
    r"\b(?:ads?|adv|advert\w*|adsbygoogle|alert\w*|aside|banner|breadcrumbs?|comments?|"
    r"commentlist|complementary|consent|contentinfo|cookies?\w*|copyright|cta|dialog|disclaimer|"
    r"discussion|disqus|foot|\w*footer|gdpr|header|legal|login|masthead|\w*menu\w*|modal|\w*nav|"
    r"navbar|navigation|newsletter|notice|overlay|pager|pagination|paywall|popup|promo\w*|rail|"
    r"recommend\w*|related|repl(?:y|ies)|respon(?:d|ses)|search|shar(?:e|ing)|side|sidebar\w*|"
    r"signup|social|sponsor\w*|subscri\w+|tags|teaser|toolbar|topbar|trending|widgets?)\b"
)
_CONTENT_NAMES = re.compile(r"\b(?:article\w*|content|entry|main|post|prose|story)\b")
# Names such as "has-sidebar" or "tag-social" are modifiers and do not indicate an element's role.
_QUALIFIERS = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Element:
    """A block element; `parent` is the index of its parent in the page's element list."""

    tag: str
    attributes: str
    parent: int
    depth: int
    hint: int


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries; `element` is the index of its enclosing element."""

    text: str
    link_chars: int
    element: int


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its block elements and text blocks, both in document order.

    The element list starts with an unnamed root, and parents precede their children.
    Character references are decoded and whitespace is collapsed. A single <br> counts as
    whitespace, and two in a row end a block. Malformed markup is parsed on a best-effort basis.
    """
    builder = _PageBuilder()
    position = 0
    unclosed_tags = set()
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.close(tag)
        elif tag not in _SKIPPED_TAGS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/") and tag not in unclosed_tags:
            if end_tag := re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                html, position
            ):
                position = end_tag.end()
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.elements, builder.blocks


def _classify_element(tag: str, attributes: str) -> int:
    """Classify an element as `CONTENT`, `PLAIN` or `BOILERPLATE` from its tag and attributes."""
    if tag in BOILERPLATE_TAGS or tag == "form":
        return BOILERPLATE
    if attributes and tag != "body":
        values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        # Ignore heading ids, which are generated from the heading text.
        keys = ("class", "role", "itemprop") + (() if tag in HEADING_TAGS else ("id",))
        names = _QUALIFIERS.sub("", " ".join(values.get(key, "") for key in keys))
        names = " ".join(_NAME_PARTS.findall(names)).lower()
        is_hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
        if is_hidden or _BOILERPLATE_NAMES.search(names):
            return BOILERPLATE
        if _CONTENT_NAMES.search(names):
            return CONTENT
    return CONTENT if tag in ("article", "main") else PLAIN


class _PageBuilder:
    """Accumulates parsed elements and blocks, and tracks those that are still open."""

    def __init__(self) -> None:
        self.elements = [Element("", "", 0, 0, PLAIN)]
        self.blocks: list[Block] = []
        self._current = 0
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False
        # Index of the element containing the open link; an unclosed link ends with that element.
        self._link_owner: int | None = None
        # Tag and nesting depth of the inline boilerplate being skipped, e.g. an ad in a paragraph.
        self._muted_tag, self._muted_depth = "", 0

    def add_text(self, raw_text: str) -> None:
        if self._muted_depth:
            return
        text = unescape(raw_text)
        self._parts.append(text)
        self._link_chars += 0 if self._link_owner is None else len(text.strip())
        self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                current_tag := self.elements[self._current].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            depth = self.elements[self._current].depth + 1
            hint = _classify_element(tag, attributes)
            self.elements.append(Element(tag, attributes, self._current, depth, hint))
            self._current = len(self.elements) - 1
            self._open_tags[tag] += 1
        elif tag == "a":
            self._link_owner = self._current if "href" in attributes.lower() else None
        elif tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif attributes and tag not in _VOID_TAGS and not self._open_tags["pre"]:
            self._muted_tag, self._muted_depth = tag, int(
                _classify_element(tag, attributes) == BOILERPLATE
            )

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_owner = None
        elif self._open_tags[tag]:
            self.end_block()
            while self._pop() != tag:
                pass
        elif self._muted_depth:
            self._muted_depth -= tag == self._muted_tag

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._current)
            )
        self._parts, self._link_chars, self._muted_depth, self._after_break = (
            [],
            0,
            0,
            False,
        )

    def _pop(self) -> str:
        element = self.elements[self._current]
        self._open_tags[element.tag] -= 1
        if self._link_owner == self._current:
            self._link_owner = None
        self._current = element.parent
        return element.tag
