"""A lenient HTML parser that extracts what wrappers need: block-level tags and their text."""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import xxhash

from stratokeep.llm.wrappers import PROSE_TAGS, TEXT, Block, Node, fold_repeats

ROOT_LABEL = "page"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that label the text after or beside them.
CAPTION_TAGS = HEADINGS | frozenset(
    "caption figcaption dt thead tbody tfoot tr th td".split()
)

# Elements that are not part of the main content.
_NOISE_TAGS = frozenset(
    "nav header footer aside form dialog menu button select label object audio video canvas".split()
)
# Keywords matched against class names, ids and roles. The first sets cover ads, other boilerplate,
# and ambiguous words that can also name a topic (as most do on a <section>). The remaining sets
# cover layout (position or shape only), main content, and article preambles.
_ADVERT_WORDS = frozenset("ad ads advert adverts advertisement sponsored".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """promo nav navbar breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer
    contentinfo sidebar widget gdpr popup newsletter signup comments""".split()
)
_NOISE_WORDS = _BOILERPLATE_WORDS | frozenset(
    """advertising sponsor banner navigation menu header copyright aside complementary related
    cookie cookies consent notice alert modal subscribe login share sharing social
    comment reply replies hidden""".split()
)
_SECTION_NOISE_WORDS = _BOILERPLATE_WORDS | frozenset(
    "comment reply replies related share".split()
)
_LAYOUT_WORDS = frozenset(
    """site page top bottom left right side inner outer primary secondary global mobile
    area bar block box container panel section slot unit wrap wrapper
    button buttons form icons item items link links list articles posts stories""".split()
)
_CONTENT_WORDS = frozenset(
    """article articlebody main content post entry story body text
    intro lead summary caption quote pullquote""".split()
)
_PREAMBLE_WORDS = frozenset(
    "head heading headline hero title intro lead summary teaser".split()
)
# Modifier classes such as has-sidebar, tag-social or text-center don't identify an element's role.
_MODIFIER_PREFIXES = (
    "has-",
    "is-",
    "no-",
    "with-",
    "without-",
    "tag-",
    "category-",
    "text-",
    "align",
)
_HIDDEN = "hidden"

_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article main section div nav header footer aside form dialog menu fieldset address center "
    "details summary hgroup".split()
)
_BREAK_TAGS = frozenset("br hr html head body".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(["tbody", "tfoot"], ({"thead", "tbody"}, {"table"})),
}

_TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])
            (?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
        |(/?)([a-z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    r"class|id\s*=|role|itemprop|hidden|none", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{5,}")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z][a-z])")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#0*+([0-9]{8})[0-9]*|&#0{8,}+([0-9]*)")


class ElementTraits(NamedTuple):
    """Properties of an element, inferred from its label.

    ``aside`` marks noise tags and hidden elements; ``suspect`` marks boilerplate-like names.
    """

    tag: str
    named: bool
    aside: bool
    suspect: bool
    header: bool
    preamble: bool
    content: bool


@lru_cache(maxsize=1 << 14)
def traits(label: str) -> ElementTraits:
    """Classify an element by its label (a tag and its names, joined by dots).

    A name is suspect if it only describes boilerplate: share-buttons does, share-price does not.
    A single keyword in a longer name counts only on a <div>, and only if it never names a topic.
    Headings and table cells are never suspect; inline elements are suspect only if named as ads.
    """
    tag, *names = label.split(".")
    tokenized_names = [
        set(re.split("[-_]+", name))
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
    ]
    words = {tag}.union(*tokenized_names)
    if tag in CAPTION_TAGS or tag == "main":
        suspect = False
    elif tag not in _BLOCK_TAGS:
        suspect = any(name <= _ADVERT_WORDS for name in tokenized_names)
    else:
        core_names = [name - _LAYOUT_WORDS - _CONTENT_WORDS for name in tokenized_names]
        noise_words = _SECTION_NOISE_WORDS if tag == "section" else _NOISE_WORDS
        suspect = any(
            name <= _NOISE_WORDS and not name.isdisjoint(noise_words)
            for name in core_names
        )
        if tag == "div" and not any(name <= _CONTENT_WORDS for name in tokenized_names):
            suspect |= not words.isdisjoint(_BOILERPLATE_WORDS)
    aside = tag in _NOISE_TAGS or _HIDDEN in names
    content = not words.isdisjoint(_CONTENT_WORDS)
    preamble = not words.isdisjoint(_PREAMBLE_WORDS)
    return ElementTraits(
        tag, bool(tokenized_names), aside, suspect, "header" in words, preamble, content
    )


def parse_page(page: str) -> Node:
    """Parse HTML into a wrapper tree that matches only this page and holds its text blocks.

    Inline tags are stripped, leaving their text, and a line break ends a block. Comments, scripts
    and styles are dropped. Missing end tags are implied and unmatched ones are ignored, so any
    string can be parsed.
    """
    parser, pos = _PageParser(), 0
    page = page.removeprefix("\ufeff")
    for token in _TOKEN.finditer(page):
        start, end = token.span()
        if start > pos:
            parser.add_text(page[pos:start])
        pos = end
        _, slash, tag, attributes = token.groups()
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[pos:])
    return parser.finish()


class _PageParser:
    def __init__(self):
        self._tags = [ROOT_LABEL]
        self._nodes = [Node(ROOT_LABEL)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._blocks = self._link_chars = 0
        self._in_link = False
        self._muted: list[str] = []

    def add_text(self, text: str) -> None:
        if self._muted:
            return
        if "&" in text:
            text = html.unescape(_OVERSIZED_CHAR_REFERENCE.sub(r"&#0\1\2", text))
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        label = (
            _build_label(tag, attributes)
            if _RELEVANT_ATTRIBUTE.search(attributes)
            else tag
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._tags[-1] == "p" or (
                self._tags[-1] in HEADINGS and tag in PROSE_TAGS
            ):
                self._close_to(len(self._tags) - 1)
            if tag in _IMPLIED_END_TAGS:
                self._close_nearest(*_IMPLIED_END_TAGS[tag])
            self._tags.append(tag)
            self._nodes.append(Node(label))
            self._open_tags[tag] += 1
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag in self._muted or (not self._muted and _is_noise(label)):
            if tag not in _VOID_TAGS and not attributes.endswith("/"):
                self._muted.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
            self._close_nearest((tag,), ())
            self._in_link = False
        elif tag in self._muted:
            self._muted.pop()
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Node:
        self._end_block()
        self._close_to(1)
        return Node(ROOT_LABEL, fold_repeats(self._nodes[0].parts))

    def _close_nearest(self, tags, boundary_tags) -> None:
        if not any(map(self._open_tags.get, tags)):
            return
        for depth in range(len(self._tags) - 1, 0, -1):
            if self._tags[depth] in tags:
                return self._close_to(depth)
            if self._tags[depth] in boundary_tags:
                return

    def _close_to(self, depth: int) -> None:
        while len(self._tags) > depth:
            self._open_tags[self._tags.pop()] -= 1
            node = self._nodes.pop()
            if node.parts:
                node.parts = fold_repeats(node.parts)
                self._nodes[-1].parts.append(node)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_chars = min(self._link_chars, len(text))
            node = Node(TEXT, chars=len(text) - link_chars, link_chars=link_chars)
            node.literal = xxhash.xxh3_64_intdigest(content := text.encode())
            node.wording = xxhash.xxh3_64_intdigest(
                content.translate(None, b"0123456789")
            )
            node.blocks.append(Block(self._blocks, text))
            self._nodes[-1].parts.append(node)
            self._blocks += 1
        self._pieces, self._link_chars, self._muted = [], 0, []


def _is_noise(label: str) -> bool:
    return (element_traits := traits(label)).aside or element_traits.suspect


@lru_cache(maxsize=1 << 12)
def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag, classes, id, role and itemprop, without page-specific numbers."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = _SERIAL_NUMBER.sub("", _CAMEL_CASE_BOUNDARY.sub("-", names)).lower()
    if tag in _BLOCK_TAGS and values.get("role") in ("main", "article"):
        tag = values["role"]
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "").lower()):
        names += f" {_HIDDEN}"
    return ".".join([tag, *sorted(set(re.findall(r"[\w-]+", names)))])
