"""A lenient HTML parser that keeps block elements, inline elements with boilerplate hints, and visible text."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

# Tags grouped by purpose. A node's `kind` is an index into this table.
NODE_KINDS = {
    "run": "",
    "inline": "",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "quotation": "blockquote pre figure figcaption caption",
    "item": "li dt dd",
    "list": "ul ol dl menu",
    "cell": "td th",
    "table": "table thead tbody tfoot tr",
    "section": "section",
    "box": "div center details summary address hgroup fieldset legend dialog nav aside header footer form",
    "article": "article",
    "main": "main",
    "page": "",
}
# Tags and class, id or role keywords that hint at a page region. Each group is one bit of the `hints` mask.
HINTS = {
    "content": "article main content post entry story body text prose",
    "navigation": """nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar
        links skip tags toc""",
    "header": "header masthead topbar logo brand tagline",
    "footer": "footer foot contentinfo copyright legal colophon imprint",
    "sidebar": "aside sidebar side complementary widget rail related recommended popular trending teaser",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion banner",
    "notice": """dialog notice cookie cookies consent gdpr privacy popup modal overlay alert disclaimer paywall
        share social""",
    "form": "form newsletter subscribe signup login search",
    "comments": """comments comment commentlist reply replies respond responses discussion disqus feedback
        thread reviews""",
}
# Ids are often generated from headings, where most hint keywords are ordinary words. An id is trusted like a class
# only if it contains one of these web design terms and consists entirely of hint keywords and layout words.
DESIGN_TERMS = set(
    """nav navbar menubar breadcrumb breadcrumbs crumbs pager toolbar toc header masthead topbar footer contentinfo
    aside sidebar widget teaser ad ads advert adverts advertisement adsbygoogle sponsored promo popup modal paywall
    newsletter signup comments comment commentlist respond disqus""".split()
)
_LAYOUT_WORDS = set(
    "top bottom left right site page section area box bar block list slot wrapper container".split()
)
RUN, INLINE, PAGE = 0, 1, len(NODE_KINDS) - 1
CONTENT_HINT, HEADER_HINT, COMMENTS_HINT = (
    1 << list(HINTS).index(name) for name in ("content", "header", "comments")
)
# Phrases that are far more common in short boilerplate text than in the article body.
BOILERPLATE_PHRASES = [
    "©",
    "copyright",
    "cookie",
    "privacy",
    "terms of",
    "subscribe",
    "newsletter",
    "sign up",
    "log in",
    "advertisement",
    "sponsored",
    "share this",
    "read more",
    "related",
    "comment",
    "reply",
    "wrote:",
    "says:",
    "posted by",
    "powered by",
]
_SHORT_TEXT_LENGTH = 300

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(NODE_KINDS.values()) for tag in tags.split()
}
_HINT_BY_WORD = {
    word: 1 << bit for bit, words in enumerate(HINTS.values()) for word in words.split()
}
_IGNORED_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Map each start tag to (tags it implicitly closes, scope tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | (script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
            | [!?][^>]*+>?
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# State and taxonomy classes such as "has-sidebar" or "category-social" do not describe the element's role.
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|no|with|is|category|tag)[-_]\S*|\S*[-_](?:open|closed)(?!\S))"
)
_BOILERPLATE_PHRASE = re.compile("|".join(BOILERPLATE_PHRASES))
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A numeric character reference too long to be a code point, which Python would refuse to convert.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(frozen=True)
class Forest:
    """The DOM nodes of a batch of pages, in document order. Each page's root has parent -1.

    `hints` is a bitmask derived from an element's tag, class and role. `doubts` holds the ambiguous hints from an
    id that may have been generated from a heading, and `echoes` flags elements whose first text contains those
    keywords. `controls` counts an element's form controls.

    Text is stored in leaf nodes of kind `RUN`. `link_chars` counts a run's characters inside links, `stops` counts
    its periods and commas, and `stock` flags short runs containing a boilerplate phrase. An `INLINE` element splits
    a block into several runs: `block` is the index of the first, and `spaced` flags runs separated from the
    previous one by whitespace.
    """

    parent: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    doubts: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    stops: np.ndarray
    stock: np.ndarray
    block: np.ndarray
    spaced: np.ndarray
    echoes: np.ndarray
    controls: np.ndarray
    end: np.ndarray
    texts: dict[int, str]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> "Forest":
        nodes, texts = [], {}
        for html in pages:
            _PageParser(nodes, texts).read(html)
        return cls(*np.array(nodes, np.int64).reshape(-1, _END + 1).T.copy(), texts)

    def by_block(self, runs: Iterable[int]) -> Iterator[list[int]]:
        return (list(block_runs) for _, block_runs in groupby(runs, self.block.item))

    def joined(self, runs: list[int]) -> str:
        """Concatenate runs from one block, inserting a space wherever whitespace separated them."""
        rest = (
            " " * self.spaced[prev + 1 : run + 1].max() + self.texts[run]
            for prev, run in pairwise(runs)
        )
        return "".join([self.texts[runs[0]], *rest])


_ECHOES, _CONTROLS, _END = 10, 11, 12


class _OpenElement(NamedTuple):
    """An open element, with its node index, the stack index of the innermost block, and its inherited state."""

    tag: str
    node: int
    block_place: int
    in_link: bool = False
    hidden: bool = False


@lru_cache(maxsize=4096)
def _block_kind(tag: str) -> int | None:
    """Return the tag's block kind, or None if it is inline. Custom tags with a hint, like `site-footer`, are boxes."""
    is_custom_block = "-" in tag and any(
        word in _HINT_BY_WORD for word in tag.split("-")
    )
    return _KIND_BY_TAG.get("div" if is_custom_block else tag)


@lru_cache(maxsize=4096)
def _parse_attributes(tag: str, attributes: str) -> tuple[int, tuple[str, ...], bool]:
    """Return an element's hint mask, the ambiguous keywords in its id, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        [tag, *(values.get(name, "") for name in ["class", "role", "itemprop"])]
    )
    words = _split_words(_STATE_CLASS.sub("", names))
    id_words = _split_words(values.get("id") or values.get("aria-label", ""))
    if id_words & DESIGN_TERMS and all(
        word in _HINT_BY_WORD or word in _LAYOUT_WORDS for word in id_words
    ):
        ambiguous = set()
    else:
        ambiguous = {
            word for word in id_words if _HINT_BY_WORD.get(word, 0) > CONTENT_HINT
        }
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return (
        _hint_mask(words if ambiguous else words | id_words),
        tuple(ambiguous),
        tag in _NON_TEXT_TAGS or bool(hidden),
    )


def _split_words(names: str) -> set[str]:
    return set(map(str.lower, _WORD.findall(names)))


def _hint_mask(words: Iterable[str]) -> int:
    return sum({_HINT_BY_WORD.get(word, 0) for word in words})


class _PageParser:
    """A linear-time, non-recursive parser that appends one page's nodes as rows in `Forest` field order."""

    def __init__(self, nodes: list[list[int]], texts: dict[int, str]):
        self._nodes, self._texts = nodes, texts
        self._stack = [_OpenElement("", self._add_node(-1, PAGE), 0)]
        self._places: dict[str, list[int]] = defaultdict(lambda: [0])
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = self._after_space = False
        self._block: int | None = None
        self._awaiting_text: list[tuple[int, tuple[str, ...]]] = []

    def read(self, html: str) -> None:
        offset = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > offset:
                self._add_text(html[offset : markup.start()])
            offset = markup.end()
            _, closing_slash, tag, attributes = markup.groups()
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(html[offset:])
        self._close_from(1)
        self._end_run()
        self._nodes[self._stack[0].node][_END] = len(self._nodes)

    def _start_tag(self, tag: str, attributes: str) -> None:
        kind, top = _block_kind(tag), self._stack[-1]
        if kind:
            self._close_implied_by(tag)
            top = self._stack[-1]
        elif tag in ("input", "button", "select"):
            self._nodes[top.node][_CONTROLS] += 1
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_run()
        elif tag == "br":
            self._add_text(" ")
            self._after_break = not top.hidden
        if tag in _IGNORED_TAGS or (
            not kind and attributes.endswith("/") and tag != "a"
        ):
            return
        hints, ambiguous, hidden = _parse_attributes(tag, attributes)
        node = top.node
        block_index = len(self._stack) if kind else top.block_place
        if not (hidden or top.hidden) and (kind or hints > CONTENT_HINT):
            self._end_run(ends_block=bool(kind))
            node = self._add_node(
                top.node, kind or INLINE, hints, _hint_mask(ambiguous)
            )
            self._awaiting_text += [(node, ambiguous)] * bool(ambiguous)
        in_link = top.in_link or (tag == "a" and "href" in attributes.lower())
        element = _OpenElement(tag, node, block_index, in_link, hidden or top.hidden)
        self._places[tag].append(len(self._stack))
        self._stack.append(element)

    def _close_implied_by(self, tag: str) -> None:
        block_index = self._stack[-1].block_place
        if (
            self._stack[block_index].tag == "p"
            and self._stack[block_index].hidden == self._stack[-1].hidden
        ):
            self._close_from(block_index)
        if tag in _IMPLIED_END_TAGS:
            close_index, scope_index = (
                max(self._places[name][-1] for name in names)
                for names in _IMPLIED_END_TAGS[tag]
            )
            if close_index > scope_index:
                self._close_from(close_index)

    def _end_tag(self, tag: str) -> None:
        """Close the matching open element, if any. A visible inline element's end tag never closes a block."""
        if stack_index := self._places[tag][-1]:
            if (
                _block_kind(tag)
                or stack_index > self._stack[-1].block_place
                or self._stack[stack_index].hidden
            ):
                self._close_from(stack_index)

    def _close_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            top = self._stack[-1]
            if top.node != self._stack[-2].node:
                self._end_run(ends_block=bool(_block_kind(top.tag)))
                self._nodes[top.node][_END] = len(self._nodes)
            self._places[self._stack.pop().tag].pop()

    def _add_text(self, text: str) -> None:
        top = self._stack[-1]
        if top.hidden:
            return
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        self._pieces.append(text)
        self._after_break &= text.isspace()
        if top.in_link:
            self._link_chars += len(text.strip())

    def _end_run(self, ends_block: bool = True) -> None:
        raw = "".join(self._pieces)
        if text := " ".join(raw.split()):
            node = len(self._nodes)
            short_text = text.lower() if len(text) < _SHORT_TEXT_LENGTH else ""
            punct_count = text.count(".") + text.count(",")
            is_boilerplate = _BOILERPLATE_PHRASE.search(short_text) is not None
            text_stats = [len(text), self._link_chars, punct_count, is_boilerplate]
            self._block = self._block or node
            block_fields = [self._block, self._after_space or raw[0].isspace()]
            self._nodes.append(
                [
                    self._stack[-1].node,
                    RUN,
                    0,
                    0,
                    *text_stats,
                    *block_fields,
                    0,
                    0,
                    node + 1,
                ]
            )
            self._texts[node] = text
            while self._awaiting_text:
                element, words = self._awaiting_text.pop()
                self._nodes[element][_ECHOES] = all(
                    word in short_text for word in words
                )
        if raw:
            self._pieces, self._link_chars, self._after_space = [], 0, raw[-1].isspace()
        if ends_block:
            self._block = None

    def _add_node(
        self, parent: int, kind: int, hints: int = 0, ambiguous_hints: int = 0
    ) -> int:
        self._nodes.append([parent, kind, hints, ambiguous_hints, *[0] * (_END - 3)])
        return len(self._nodes) - 1
