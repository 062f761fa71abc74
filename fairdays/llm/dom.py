"""Parse HTML into trees of block elements and text blocks, tolerating malformed nesting.

The parser makes a single non-recursive pass over the tags and runs in linear time. Inline elements
are flattened into their text, and elements without readable text are omitted.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

TEXT, PAGE, INLINE = "#text", "#page", "#inline"

# HTML elements that start a new text block.
_BLOCK_TAGS = """
    address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul
""".split()
TAGS = {tag: code for code, tag in enumerate([TEXT, PAGE, INLINE, *_BLOCK_TAGS])}

# Elements whose content is not rendered as text: raw text elements, and elements that can nest.
_RAW_TEXT_TAGS = (
    "script style title textarea select noscript noembed noframes iframe".split()
)
_NESTABLE_SKIPPED_TAGS = "template svg canvas video audio object datalist".split()
_SKIPPED_TAG_PATTERNS = {
    tag: re.compile(rf"<({slash}){tag}(?![^\s/>])([^>]*)>?", re.I)
    for tags, slash in ((_RAW_TEXT_TAGS, "/"), (_NESTABLE_SKIPPED_TAGS, "/?"))
    for tag in tags
}

# Void elements, plus document wrappers that do not add a nesting level.
_VOID_TAG_NAMES = "html head body area base br col embed hr img input link meta param source track wbr"
_VOID_TAGS = frozenset(_VOID_TAG_NAMES.split())
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Maps each element with an optional end tag to (tags it implicitly closes, scope boundary tags).
_CELL_TAGS = ("td", "th")
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr", *_CELL_TAGS), ("table",)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(_CELL_TAGS, (_CELL_TAGS, ("table",))),
}

# Hints about an element's purpose, inferred from keywords in its class, id or role.
NO_HINT, CONTENT_HINT, HEADER_HINT, CLUTTER_HINT, HIDDEN = range(5)
_CONTENT_KEYWORDS = "article body content entry main post prose story text"
_HEADER_KEYWORDS = "header head heading"
_BOILERPLATE_KEYWORDS = """
    ad ads adsbygoogle advert adverts advertisement alert banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies copyright disclaimer
    discussion disqus foot footer gdpr legal login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond search
    share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget
"""
_KEYWORD_HINTS = {
    **dict.fromkeys(_CONTENT_KEYWORDS.split(), CONTENT_HINT),
    **dict.fromkeys(_HEADER_KEYWORDS.split(), HEADER_HINT),
    **dict.fromkeys(_BOILERPLATE_KEYWORDS.split(), CLUTTER_HINT),
}

# CSS classes that describe an element's topic or surrounding layout rather than its purpose.
_QUALIFIER_PATTERN = re.compile(r"(?<=\s)(?:tag|category)-\S+|(?<!\S)(?:no|has)-\S+")

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+|&#0++")


@dataclass(frozen=True)
class DomForest:
    """The DOM nodes of a batch of pages, in document order. Each page's root has parent -1.

    ``names`` holds hashes of class names, and ``texts`` holds the content of the ``TEXT`` nodes.
    Only those nodes have a nonzero ``chars`` count, of which ``link_chars`` are inside links.
    """

    parents: np.ndarray
    depths: np.ndarray
    tags: np.ndarray
    hints: np.ndarray
    names: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    texts: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> DomForest:
        """Parse HTML pages. Every page gets a root node, even if it is empty."""
        nodes, texts = [], []
        for page in pages:
            _PageParser(nodes, texts).read(page)
        return cls(*np.array(nodes, np.int64).reshape(-1, 7).T, texts)

    @property
    def pages(self) -> np.ndarray:
        """The index of the page that contains each node."""
        return np.cumsum(self.parents < 0) - 1

    def has_tag(self, *tags: str) -> np.ndarray:
        """Return a boolean mask of the nodes that have any of the given tags."""
        return np.isin(self.tags, [TAGS[tag] for tag in tags])


class _PageParser:
    """Parses one page, appending to the shared node and text lists.

    ``_open`` is the stack of open elements. Each entry holds the element's tag, followed by the
    node index and stack index of its nearest block (possibly the element itself).
    """

    def __init__(self, nodes: list[tuple], texts: list[str]) -> None:
        self._nodes, self._texts = nodes, texts
        self._open = [(PAGE, len(nodes), 0)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        nodes.append((-1, 0, TAGS[PAGE], NO_HINT, 0, 0, 0))

    def read(self, page: str) -> None:
        offset = int(page.startswith("\N{BYTE ORDER MARK}"))
        while markup := _MARKUP_PATTERN.search(page, offset):
            self._text(page[offset : markup.start()])
            offset = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag == "br":
                self._pieces.append(" ")
            elif is_end_tag:
                self._end(tag)
            elif tag not in _SKIPPED_TAG_PATTERNS:
                self._start(tag, attributes)
            elif not _is_self_closing(tag, attributes):
                offset = _find_skipped_element_end(tag, page, offset)
        self._text(page[offset:])
        self._end_block()
        self._close_from(1)

    def _text(self, raw: str) -> None:
        if raw:
            # Truncate numeric character references, since int() rejects thousands of digits.
            sanitized = (
                _NUMERIC_CHARREF_PATTERN.sub(r"&#0\1", raw) if "&#" in raw else raw
            )
            self._pieces.append(html.unescape(sanitized))
            if self._places["a"]:
                self._link_chars += len(self._pieces[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr":
                self._end_block()
            return
        if tag in TAGS:
            self._close_implied(tag)
        elif tag == "a":
            self._end(tag)
        hint, name_hash = (
            self._hint_and_name(tag, attributes) if attributes else (NO_HINT, 0)
        )
        _, node, block_index = self._open[-1]
        if tag in TAGS or hint >= CLUTTER_HINT:
            self._end_block()
            node = self._add(TAGS.get(tag, TAGS[INLINE]), hint, name_hash, 0, 0)
            block_index = len(self._open)
        self._places[tag].append(len(self._open))
        self._open.append((tag, node, block_index))

    def _hint_and_name(self, tag: str, attributes: str) -> tuple[int, int]:
        values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
            return HIDDEN, 0

        # Ignore classes inside code (syntax highlighting) and ids in headings (slugs of the text).
        block_tag = tag if tag in TAGS else self._open[self._open[-1][2]][0]
        if tag not in TAGS and (block_tag == "pre" or self._places["code"]):
            return NO_HINT, 0
        label = values.get("aria-label", "")
        names = (
            _QUALIFIER_PATTERN.sub("", values.get("class", "")),
            "" if block_tag in _HEADING_TAGS else values.get("id", ""),
            values.get("role", ""),
            values.get("itemprop", ""),
            label if label.isalpha() else "",
        )
        if not (
            words := [
                word.lower() for word in _NAME_WORD_PATTERN.findall(" ".join(names))
            ]
        ):
            return NO_HINT, 0
        return max(_KEYWORD_HINTS.get(word, NO_HINT) for word in words), zlib.crc32(
            words[0].encode()
        )

    def _close_implied(self, tag: str) -> None:
        stack_index = self._open[-1][2]
        if self._open[stack_index][0] == "p" and tag not in ("button", "label"):
            self._close_from(stack_index)
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        for tag_to_close in tags_to_close:
            if (stack_index := self._innermost(tag_to_close)) > max(
                map(self._innermost, scope_tags)
            ):
                self._close_from(stack_index)

    def _end(self, tag: str) -> None:
        stack_index = self._innermost(tag)
        if tag in TAGS:
            self._end_block()
        if stack_index and (
            stack_index >= self._open[-1][2]
            or stack_index == self._open[stack_index][2]
        ):
            self._close_from(stack_index)

    def _innermost(self, tag: str) -> int:
        stack_indices = self._places[tag]
        return stack_indices[-1] if stack_indices else 0

    def _close_from(self, stack_index: int) -> None:
        if self._open[-1][2] >= stack_index:
            self._end_block()
        while len(self._open) > stack_index:
            tag, node, block_index = self._open.pop()
            self._places[tag].pop()
            if block_index == len(self._open) and node == len(self._nodes) - 1:
                self._nodes.pop()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add(
                    TAGS[TEXT], NO_HINT, 0, len(text), min(self._link_chars, len(text))
                )
                self._texts.append(text)
            self._pieces, self._link_chars = [], 0

    def _add(self, *fields: int) -> int:
        parent = self._open[-1][1]
        self._nodes.append((parent, self._nodes[parent][1] + 1, *fields))
        return len(self._nodes) - 1


def _is_self_closing(tag: str, attributes: str) -> bool:
    """Return whether a start tag is self-closing.

    On raw text elements such as scripts and iframes, a slash ending an unquoted URL does not count.
    """
    if not attributes.endswith("/"):
        return False
    last_attribute = (
        _ATTRIBUTE_PATTERN.findall(attributes)[-1:] if tag in _RAW_TEXT_TAGS else []
    )
    return not any(value.endswith("/") for _, value in last_attribute)


def _find_skipped_element_end(tag: str, page: str, content_start: int) -> int:
    """Return the offset just past the element's end tag, or the page length if it is unclosed."""
    depth = 1
    for markup in _SKIPPED_TAG_PATTERNS[tag].finditer(page, content_start):
        is_end_tag, attributes = markup.groups()
        depth += -1 if is_end_tag else not _is_self_closing(tag, attributes)
        if not depth:
            return markup.end()
    return len(page)
