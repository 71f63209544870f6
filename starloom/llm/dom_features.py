"""Extract hashed, language-independent features that describe a DOM node's role in its page."""

from __future__ import annotations

import re
import zlib
from bisect import bisect
from dataclasses import dataclass
from functools import lru_cache

from starloom.llm.dom import HEADINGS, ROOT, TEXT, Node

FEATURE_COUNT = 1 << 15

# Tags, and keywords in class, id and role attributes, that commonly identify the sections of a page.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus foot "
    "footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "promoted rail recommended related replies reply respond responses search share sharing side sidebar signup skip "
    "social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
_HEADER_WORDS = frozenset("head header top".split())
_CONTENT_TAGS = frozenset("article main".split())
_CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
_TAG_CATEGORIES = {
    TEXT: "text",
    **dict.fromkeys(HEADINGS, "heading"),
    **dict.fromkeys(
        "p pre li dd dt th caption figcaption summary address blockquote".split(),
        "paragraph",
    ),
    **dict.fromkeys("ul ol dl table tr figure".split(), "list"),
    "td": "cell",
}

_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|\shidden(?=\s*$|=|\s+[\w-]+=)""", re.IGNORECASE
)
# Modifier classes such as has-sidebar or tag-cookies describe an element's context or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:has|with|no|tag|category)[-_][\w-]+"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class _SubtreeStats:
    """Aggregates over a node's subtree. ``prose`` counts characters outside links and boilerplate (``furniture``)."""

    hint: str
    chars: int
    link_chars: int
    prose: int
    has_controls: bool
    headline_role: str = ""
    has_title: bool = False
    has_content: bool = False
    has_furniture: bool = False
    own_blocks: int = 0
    heaviest: int = -1


def extract_node_features(nodes: list[Node]) -> list[tuple[int, ...]]:
    """Return a fixed-length tuple of hashed features for each node in a page."""
    subtree_stats = _compute_subtree_stats(nodes)
    page_stats = subtree_stats[0]
    headline_index = _mark_headline(nodes, subtree_stats)
    in_content, features = [False] * len(nodes), []
    for index, (node, stats) in enumerate(zip(nodes, subtree_stats)):
        in_content[index] = stats.hint == "content" or (
            index > 0 and in_content[node.parent]
        )
        has_dominant_child = (
            stats.heaviest >= 0
            and subtree_stats[stats.heaviest].prose > 0.7 * stats.prose
        )
        features.append(
            _hash_features(
                node.tag if "-" not in node.tag else "div",
                stats.hint,
                bisect((1, 12, 40, 120, 400), stats.chars),
                bisect((0.01, 0.35, 0.75), stats.link_chars / max(stats.chars, 1)),
                bisect((0.1, 0.3, 0.55, 0.85), stats.prose / max(page_stats.prose, 1)),
                stats.headline_role
                or (
                    "none"
                    if headline_index < 0
                    else "before" if index < headline_index else "after"
                ),
                (
                    "around"
                    if stats.has_content
                    else (
                        "in"
                        if in_content[index]
                        else "out" if page_stats.has_content else "none"
                    )
                ),
                (
                    _get_tag_category(nodes[stats.heaviest].tag)
                    if has_dominant_child
                    else "none"
                ),
                index > 0 and subtree_stats[node.parent].heaviest == index,
                min(stats.own_blocks, 3),
                stats.has_furniture,
                stats.has_controls,
            )
        )
    return features


@lru_cache(maxsize=1 << 16)
def _hash_features(
    tag,
    hint,
    size,
    links,
    share,
    headline,
    content,
    dominant,
    heaviest,
    blocks,
    furniture,
    controls,
):
    category = _get_tag_category(tag)
    feature_crosses = (
        (tag,),
        (hint,),
        (hint, headline in ("leads", "holds"), content == "around"),
        (category, size),
        (category, links),
        (category, share),
        (category, headline),
        (category, content),
        (category, dominant),
        (category, heaviest),
        (category, blocks),
        (category, furniture, controls),
        (category, hint, headline, content),
        (tag == ROOT, content, dominant, blocks),
    )
    return tuple(
        zlib.crc32(repr(feature).encode()) % FEATURE_COUNT
        for feature in enumerate(feature_crosses)
    )


def is_container(tag: str) -> bool:
    """Return whether an element with this tag can contain an entire article."""
    return _get_tag_category(tag) in ("container", "cell")


def _get_tag_category(tag: str) -> str:
    return _TAG_CATEGORIES.get(tag, "container")


def _compute_subtree_stats(nodes: list[Node]) -> list[_SubtreeStats]:
    subtree_stats = [
        _SubtreeStats(
            _get_semantic_hint(node),
            len(node.text),
            node.link_chars,
            len(node.text) - node.link_chars,
            node.has_controls,
        )
        for node in nodes
    ]
    non_link_chars = sum(stats.prose for stats in subtree_stats)
    for index in range(len(nodes) - 1, 0, -1):
        stats, parent_stats = subtree_stats[index], subtree_stats[nodes[index].parent]
        parent_stats.has_title |= stats.has_title or nodes[index].tag in ("h1", "main")
        # An element containing the title and most of the text wraps the article, even if it is marked as boilerplate.
        if (
            stats.hint == "furniture"
            and stats.has_title
            and 2 * (stats.chars - stats.link_chars) > non_link_chars
        ):
            stats.hint = "content" if nodes[index].tag in _CONTENT_TAGS else "none"
        if stats.hint == "furniture":
            stats.prose, stats.has_content, parent_stats.has_furniture = 0, False, True
        parent_stats.chars += stats.chars
        parent_stats.link_chars += stats.link_chars
        parent_stats.prose += stats.prose
        parent_stats.has_controls |= stats.has_controls
        parent_stats.has_content |= stats.has_content or (
            stats.hint == "content" and stats.prose > 0
        )
        parent_stats.own_blocks += _get_tag_category(nodes[index].tag) in (
            "text",
            "paragraph",
            "heading",
        )
        if (
            parent_stats.heaviest < 0
            or stats.prose >= subtree_stats[parent_stats.heaviest].prose
        ):
            parent_stats.heaviest = index
    return subtree_stats


def _mark_headline(nodes: list[Node], subtree_stats: list[_SubtreeStats]) -> int:
    """Set ``headline_role`` on the headline and its ancestors, and return the headline's index, or -1 if not found.

    The headline is the first highest-level heading outside links, boilerplate and the page header.
    """
    is_excluded = [False] * len(nodes)
    in_content = [False] * len(nodes)
    candidates = []
    for index, (node, stats) in enumerate(zip(nodes, subtree_stats)):
        in_content[index] = in_content[node.parent] or stats.hint == "content"
        is_boilerplate = stats.hint == "furniture" or (
            stats.hint == "header" and not in_content[index]
        )
        is_excluded[index] = is_excluded[node.parent] or (
            is_boilerplate and not stats.has_content
        )
        if node.tag in HEADINGS and stats.prose and not is_excluded[index]:
            candidates.append((node.tag, index))
    headline_index = index = min(candidates)[1] if candidates else -1
    # Walk up from the headline. The role is "title" until the first non-header ancestor with additional prose,
    # which gets "leads". All higher ancestors get "holds".
    role = "title"
    while index >= 0:
        stats = subtree_stats[index]
        if role != "title":
            role = "holds"
        elif (
            stats.prose > subtree_stats[headline_index].prose and stats.hint != "header"
        ):
            role = "leads"
        stats.headline_role, index = role, nodes[index].parent
    return headline_index


def _get_semantic_hint(node: Node) -> str:
    """Classify a node by its tag and attributes as ``furniture`` (boilerplate), ``header``, ``content`` or ``none``."""
    if node.tag in _BOILERPLATE_TAGS or _HIDDEN_PATTERN.search(node.attributes):
        return "furniture"
    names = " ".join(_NAMING_ATTRIBUTE_PATTERN.findall(node.attributes)) + (
        node.tag if "-" in node.tag else ""
    )
    words = (
        {
            word.lower()
            for word in _WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
        }
        if names
        else frozenset()
    )
    if words & _BOILERPLATE_WORDS and node.tag != "main":
        return "furniture"
    if node.tag == "header" or words & _HEADER_WORDS:
        return "header"
    return "content" if node.tag in _CONTENT_TAGS or words & _CONTENT_WORDS else "none"
