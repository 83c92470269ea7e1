"""Parse HTML into blocks of visible text, annotated with structural metadata."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Page zones: unmarked, main content, article, and boilerplate such as navigation or footers.
PLAIN, MAIN, ARTICLE, FURNITURE = range(4)

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre"
    " section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset("article body div main section td".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer header masthead menu nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply share sidebar social sponsor"
    " sponsored subscribe widget".split()
)

# Unterminated markup matches to the end of the page, so no text is scanned twice.
_MARKUP_RE = re.compile(
    r"""<(?:
          !--(?:-?>|.*?(?:-->|\Z))
        | (?P<slash>/)?(?P<tag>[A-Za-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
        | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("iframe", "noscript", "script", "style", "textarea", "title")
}
_OVERLONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_LABEL_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_LABEL_RE = re.compile(r"(?<!\S)(?:has|with|no|category|tag)[-_]\S*")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A span of text between block-level tags.

    Attributes:
        text: The text, with character references decoded and whitespace normalized.
        markup: The tags since the previous block, as space-separated tokens.
        zone: One of ``PLAIN``, ``MAIN``, ``ARTICLE`` or ``FURNITURE``.
        container: The id of the nearest enclosing container, such as a section or div.
        is_links: Whether most of the text is link text.
    """

    text: str
    markup: str
    zone: int
    container: int
    is_links: bool


class _Element(NamedTuple):
    tag: str
    zone: int
    container: int
    is_invisible: bool


def parse_blocks(html: str) -> list[Block]:
    """Parse blocks in document order in linear time, tolerating unclosed, stray and truncated tags."""
    parser, position = _BlockParser(), 0
    while match := _MARKUP_RE.search(html, position):
        parser.add_text(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["slash"]:
            parser.end_tag(tag)
        elif tag:
            is_self_closing = tag in VOID_TAGS or (
                tag not in BLOCK_TAGS and match[0].endswith("/>")
            )
            parser.start_tag(tag, match["attributes"], is_self_closing)
            if tag in _RAW_TEXT_END_PATTERNS and not is_self_closing:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_Element("", PLAIN, 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._markup: list[str] = []
        self._link_chars = self._containers = 0

    def start_tag(self, tag: str, raw_attributes: str, is_self_closing: bool) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close("p")
        if tag in ("li", "dd", "dt", "td", "th", "a") and self._open[-1].tag == tag:
            self._close(tag)
        self._markup.append(f"<{tag}>")
        if tag == "br":
            self.add_text(" ")
        if not is_self_closing:
            pairs = _ATTRIBUTE_RE.findall(raw_attributes)
            attributes = {name.lower(): value.strip("\"'") for name, value in pairs}
            self._open.append(self._element(tag, attributes))
            self._open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._markup.append(f"</{tag}>")
        self._close(tag)

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_invisible:
            text = (
                unescape(_OVERLONG_CHAR_REF_RE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._texts.append(text)
            self._link_chars += len(text.strip()) if self._open_tags["a"] else 0

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            _, zone, container, _ = self._open[-1]
            is_links = 2 * self._link_chars > len(text)
            self.blocks.append(
                Block(text, " ".join(self._markup), zone, container, is_links)
            )
            self._markup = []
        self._texts, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its unclosed descendants."""
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        _, zone, container, is_invisible = self._open[-1]
        if tag in CONTAINER_TAGS:
            container = self._containers = self._containers + 1
        if tag in BLOCK_TAGS and tag not in ("html", "body"):
            zone = _classify_zone(tag, attributes, zone)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_RE.search(
            attributes.get("style", "")
        )
        is_invisible = is_invisible or tag in INVISIBLE_TAGS or bool(is_hidden)
        return _Element(tag, zone, container, is_invisible)


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: int) -> int:
    # Main content is never boilerplate, even when nested in a form or a layout wrapper.
    if "main" in (tag, attributes.get("role")):
        return ARTICLE if tag == "article" or parent_zone == ARTICLE else MAIN
    boilerplate_hints = BOILERPLATE_TAGS & {tag}
    if attributes:
        labels = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        words = _LABEL_WORD_RE.findall(_STATE_LABEL_RE.sub("", labels))
        boilerplate_hints |= BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
    # A header inside an article contains its title, so it is not boilerplate.
    if boilerplate_hints and not (
        parent_zone == ARTICLE and boilerplate_hints == {"header"}
    ):
        return FURNITURE
    return max(parent_zone, ARTICLE) if tag == "article" else parent_zone
