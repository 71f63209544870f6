"""Parse HTML, including malformed markup, into a tree of block-level elements with text blocks as leaves."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

TEXT, ROOT = "#text", "#page"

# Block-level elements, void elements that also start a new text block, and elements whose content isn't text.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul".split()
)
_BREAK_TAGS = frozenset("br hr".split())
_OPAQUE_TAGS = "audio button canvas iframe noscript object script select style svg template textarea title video".split()
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
# Elements with optional end tags: start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# As in browsers, elements nested deeper than this become siblings.
_MAX_DEPTH = 512

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in _OPAQUE_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A block-level element or a text block. ``parent`` is an index into the page's node list, or -1 for the root."""

    tag: str
    parent: int
    depth: int
    attributes: str = ""
    text: str = ""
    link_chars: int = 0
    has_controls: bool = False


def parse_blocks(page: str) -> list[Node]:
    """Return the page's nodes in document order, with character references decoded and whitespace collapsed."""
    builder = _TreeBuilder()
    for is_end_tag, tag, content in _tokenize_html(
        _OVERLONG_REFERENCE.sub(r"&#\1", page.removeprefix("\ufeff"))
    ):
        if tag == TEXT:
            builder.add_text(html.unescape(content))
        elif is_end_tag:
            builder.close(tag)
        else:
            builder.open(tag, content)
    builder.end_block()
    return builder.nodes


def _tokenize_html(page: str) -> Iterator[tuple[bool, str, str]]:
    """Yield ``(is_end_tag, tag, attributes)`` or ``(False, TEXT, text)``, skipping the content of opaque elements."""
    position, unclosed_tags = 0, set()
    while match := _MARKUP_PATTERN.search(page, position):
        if match.start() > position:
            yield False, TEXT, page[position : match.start()]
        position = match.end()
        closing_slash, name, attributes = match.groups()
        if name is None:
            continue
        tag = name.lower()
        yield bool(closing_slash), tag, attributes
        if (
            tag in _END_TAG_PATTERNS
            and not closing_slash
            and not attributes.endswith("/")
            and tag not in unclosed_tags
        ):
            if end_match := _END_TAG_PATTERNS[tag].search(page, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                return
            else:
                unclosed_tags.add(tag)
    yield False, TEXT, page[position:]


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(ROOT, -1, 0)]
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._link_chars = 0
        self._link_depth = None
        # A text block inherits the attributes of an inline element that wraps it entirely.
        self._inline = None
        self._wrapper = None
        self._has_words = False

    def add_text(self, text: str) -> None:
        self._pieces.append(text)
        if text and not text.isspace():
            self._wrapper = (
                self._inline
                if not self._has_words or self._wrapper is self._inline
                else None
            )
            self._has_words = True
            if self._link_depth is not None:
                self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or "-" in tag and self.nodes[self._open[-1]].tag != "p":
            self.end_block()
            self._close_implied(tag)
            self.nodes.append(Node(tag, self._open[-1], len(self._open), attributes))
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif tag in _FORM_CONTROL_TAGS:
            self.nodes[self._open[-1]].has_controls = True
        elif tag in ("a", "span", "ins", "label", "small") and self._inline is None:
            self._inline = (tag, attributes)
        if tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else None

    def close(self, tag: str) -> None:
        current_tag = self.nodes[self._open[-1]].tag
        if tag in HEADINGS and current_tag in HEADINGS:
            tag = current_tag
        if self._open_tags[tag]:
            self.end_block()
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self.end_block()
        elif self._inline and self._inline[0] == tag:
            self._inline = None
        if tag == "a":
            self._link_depth = None

    def end_block(self) -> None:
        if self._has_words:
            text = " ".join("".join(self._pieces).split())
            attributes = self._wrapper[1] if self._wrapper else ""
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    TEXT, self._open[-1], len(self._open), attributes, text, link_chars
                )
            )
        self._pieces, self._link_chars, self._has_words = [], 0, False

    def _close_implied(self, tag: str) -> None:
        current_tag = self.nodes[self._open[-1]].tag
        if (
            current_tag == "p"
            or current_tag in HEADINGS
            or len(self._open) > _MAX_DEPTH
        ):
            self._pop()
        tags_to_close, scope_boundaries = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_tags[name] for name in tags_to_close):
            for name in (self.nodes[index].tag for index in self._open[::-1]):
                if name in tags_to_close:
                    self.close(name)
                if name in tags_to_close or name in scope_boundaries:
                    break

    def _pop(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        self._inline = None
        if self._link_depth is not None and self._link_depth > len(self._open):
            self._link_depth = None
        return tag
