"""A lenient HTML parser that builds a tree of blocks in linear time, even for malformed markup.

Nodes are block elements, inline elements whose attributes hint at boilerplate, and text runs. Other inline
markup is only used to identify link text and count inline tags.
"""

import re
import zlib
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Maps each hint to the tags and attribute keywords that trigger it.
HINT_KEYWORDS = {
    "article": (
        "article main",
        "article articlebody content entry main page post prose story text",
    ),
    "menu": (
        "nav menu",
        "breadcrumb crumbs links menu menubar nav navbar navigation pager pagination skip topnav",
    ),
    "header": (
        "header",
        "banner brand branding hdr head header logo masthead top topbar",
    ),
    "footer": (
        "footer",
        "bottom colophon contentinfo copyright foot footer ftr imprint legal",
    ),
    "sidebar": (
        "aside",
        "aside complementary popular rail recommended related side sidebar teaser trending widget",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    ),
    "advert": (
        "",
        "ad ads adv advert advertisement advertising adverts promo promoted sponsor sponsored",
    ),
    "form": (
        "form fieldset button label select",
        "form login newsletter search signin signup subscribe",
    ),
    "comment": (
        "",
        "comment commentlist comments discussion feedback replies reply respond responses thread",
    ),
    "social": ("", "follow share sharing social tags toolbar"),
    "hidden": ("audio canvas object svg video", "hidden"),
}
HINT_BITS = {name: 1 << index for index, name in enumerate(HINT_KEYWORDS)}

# Maps each node kind to its tags. Unlisted tags are treated as inline.
NODE_KINDS = {
    "text": "",
    "inline": "",
    "division": "body center details dialog div fieldset form hgroup html",
    "section": "aside footer header nav section",
    "main": "main",
    "article": "article",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dl menu ol ul",
    "item": "dd dt li",
    "table": "table tbody tfoot thead tr",
    "cell": "td th",
    "inset": "address blockquote caption figcaption figure legend pre summary",
}
NODE_KIND_IDS = {name: index for index, name in enumerate(NODE_KINDS)}
TEXT = NODE_KIND_IDS["text"]
INLINE = NODE_KIND_IDS["inline"]
BLOCK_TAGS = {
    tag: NODE_KIND_IDS[name]
    for name, tags in NODE_KINDS.items()
    for tag in tags.split()
}

VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Open blocks that each start tag implicitly closes. Any block start tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(("p", *HEADINGS), HEADINGS),
}

# Elements whose content is not rendered as page text and is skipped without parsing.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in (
        "iframe",
        "noembed",
        "noframes",
        "noscript",
        "script",
        "style",
        "template",
        "textarea",
        "title",
    )
}

# An unterminated tag or comment consumes the rest of the page, so no input is scanned twice.
MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HINT_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop", "aria-label"))
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")
MIN_SUBSTRING_MATCH_LENGTH = 6

# In training pages, this attribute labels the text inside an element as main text ("1") or boilerplate ("0").
LABEL_ATTRIBUTE = "data-main"


class Node(NamedTuple):
    """An element or a text run. Runs with the same ``line`` have no break between them.

    ``cues`` is a bitmask of ``HINT_BITS``, and ``style`` is a hash of the element's tag and class.
    """

    parent: int
    depth: int
    kind: int
    cues: int
    label: bool
    text: str = ""
    line: int = 0
    link_characters: int = 0
    inline_tags: int = 0
    style: int = 0


class Page(NamedTuple):
    """A page's title and its nodes in document order. The first node is the root, which is its own parent."""

    title: str
    nodes: list[Node]


def parse(html: str) -> Page:
    """Parse any string as HTML. Unmatched end tags are ignored and missing ones are inferred."""
    builder, title, pos = _DomBuilder(), "", 0
    while match := MARKUP_PATTERN.search(html, pos):
        if pos < match.start():
            builder.add_text(html[pos : match.start()])
        closing_slash, tag, attributes = match.groups("")
        tag, pos = tag.lower(), match.end()
        if closing_slash:
            builder.close(tag)
        elif tag in RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
            pos = RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            title = title or (
                _decode_char_refs(html[match.end() : pos]) if tag == "title" else ""
            )
        elif tag:
            builder.open(tag, attributes)
    builder.add_text(html[pos:])
    builder.end_run(breaks=True)
    return Page(" ".join(title.split()), builder.nodes)


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block: str


class _DomBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(0, 0, NODE_KIND_IDS["division"], 0, False)]
        self._stack = [_OpenElement("", 0, "")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._line = self._link_characters = self._inline_tags = 0

    def add_text(self, text: str) -> None:
        text = _decode_char_refs(text)
        self._pieces.append(text)
        if self._open_tags["a"]:
            self._link_characters += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            self._inline_tags += 1
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        hints, style, label = _parse_tag_attributes(tag, attributes)
        kind = BLOCK_TAGS.get(tag, INLINE)
        if kind != INLINE:
            while (
                block_tag := self._stack[-1].block
            ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.close(block_tag)
        _, node_idx, block_tag = self._stack[-1]
        if kind != INLINE or hints > HINT_BITS["article"]:
            self.end_run(breaks=kind != INLINE)
            parent = self.nodes[node_idx]
            label = parent.label if label is None else label
            self.nodes.append(
                Node(node_idx, parent.depth + 1, kind, hints, label, style=style)
            )
            node_idx = len(self.nodes) - 1
        else:
            self._inline_tags += 1
        self._stack.append(
            _OpenElement(tag, node_idx, block_tag if kind == INLINE else tag)
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self.end_run(breaks=True)
        while self._open_tags[tag]:
            node_idx = self._stack[-1].node
            if node_idx != self._stack[-2].node:
                self.end_run(breaks=self.nodes[node_idx].kind != INLINE)
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_run(self, breaks: bool) -> None:
        if self._pieces:
            text = "".join(self._pieces)
            if text.strip():
                parent_idx = self._stack[-1].node
                parent = self.nodes[parent_idx]
                counts = (self._line, self._link_characters, self._inline_tags)
                self.nodes.append(
                    Node(
                        parent_idx,
                        parent.depth + 1,
                        TEXT,
                        0,
                        parent.label,
                        text,
                        *counts,
                    )
                )
            else:
                breaks = True
            self._pieces, self._link_characters = [], 0
        self._inline_tags = 0
        self._line += breaks


def _decode_char_refs(text: str) -> str:
    """Decode character references. Overlong numbers are first truncated to 8 digits, which is still out of range."""
    return (
        unescape(NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


@lru_cache(maxsize=1024)
def _parse_tag_attributes(tag: str, attributes: str) -> tuple[int, int, bool | None]:
    """Return a start tag's hint bitmask, style hash and training label (``None`` if unlabelled)."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    hints = sum(
        HINT_BITS[name]
        for name, (tags, _) in HINT_KEYWORDS.items()
        if tag in tags.split()
    )
    hint_values = [value for name, value in attrs.items() if name in HINT_ATTRIBUTES]
    for word in ATTRIBUTE_WORD_PATTERN.findall(
        " ".join([*hint_values, tag if "-" in tag else ""])
    ):
        hints |= _get_word_hints(word.lower())
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        hints |= HINT_BITS["hidden"]
    style = zlib.crc32(f"{tag} {attrs.get('class')}".encode())
    return (
        hints,
        style,
        attrs[LABEL_ATTRIBUTE] == "1" if LABEL_ATTRIBUTE in attrs else None,
    )


@lru_cache(maxsize=65_536)
def _get_word_hints(word: str) -> int:
    """Return the hint bitmask of an attribute word. Longer keywords also match as substrings, as in ``sitefooter``."""
    return sum(
        HINT_BITS[name]
        for name, (_, keywords) in HINT_KEYWORDS.items()
        if any(
            kw in word if len(kw) >= MIN_SUBSTRING_MATCH_LENGTH else kw == word
            for kw in keywords.split()
        )
    )
