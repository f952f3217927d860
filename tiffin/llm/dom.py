"""Parse HTML pages into trees of block elements and align them with simple tree matching (Yang, 1991).

Inline markup is flattened into text *blocks*, which form the leaves. Consecutive leaves of the same kind, such as an
article's paragraphs, are merged into one, so pages with the same layout have the same structure regardless of length.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# Standard HTML element names, grouped by how the parser handles them.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, unless a nested list or table lies between them.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
_SCOPE_TAGS = frozenset("dl menu ol table ul".split())

# Tags, and keywords in class, id and role attributes, that identify boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# CSS classes such as `has-sidebar` or `tag-cookies` that describe a state or topic rather than the element's role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?:author|category|tag|topic|(?:.*[-_])?(?:has|is|no|with|without))[-_]"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile(r"<[a-zA-Z!/?]")
_DIGITS = re.compile(r"\d+")

# Text nested beyond this depth is attached to the deepest retained ancestor, as in browsers.
_MAX_DEPTH = 120
_MAX_TABLE_CELLS = 40_000
_SAME_LABEL, _SAME_TEXT = 4, 4
_SHAPE_CACHE_SIZE = 64


class Block(NamedTuple):
    text: str
    linked: int

    @property
    def prose(self) -> int:
        """The number of characters outside links."""
        return len(self.text) - self.linked


@dataclass(eq=False, slots=True)
class Node:
    """A container with `children` or a leaf with `blocks`. `label` is the tag plus its class with digits removed."""

    tag: str
    label: str
    furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    @property
    def kind(self) -> tuple[str, bool, bool]:
        """The key two nodes must share to match: tag, boilerplate flag and container flag."""
        return self.tag, self.furniture, not self.blocks

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))

    def adopt(self, child: "Node") -> None:
        last = self.children[-1] if self.children else None
        if (
            last
            and last.blocks
            and child.blocks
            and (last.label, last.furniture) == (child.label, child.furniture)
        ):
            last.blocks += child.blocks
        else:
            self.children.append(child)


def parse(html: str) -> Node:
    """Parse HTML into a tree, tolerating malformed markup. Scripts, styles, controls and hidden elements are dropped."""
    builder = _TreeBuilder()
    # Browsers treat a marked section as a comment, but the standard library parser may reject it.
    builder.feed(html.replace("<![", "<!-["))
    return builder.finish()


class _OpenElement(NamedTuple):
    tag: str
    node: Node | None
    muted: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self._path = [Node("body", "body")]
        self._open: list[_OpenElement] = []
        self._open_tags = Counter()
        self._muted = 0
        self._parts, self._linked = [], 0

    def finish(self) -> Node:
        """Finish parsing and return the root. As in browsers, an unterminated tag or comment is dropped, not kept as text."""
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._close_from(0)
        self._end_block()
        return self._path[0]

    def handle_data(self, data: str) -> None:
        if not self._muted:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._linked += len(data.strip())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr") and not self._muted:
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        self._close_implied(tag)
        attributes = {name: value or "" for name, value in attrs}
        skip_text = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        )
        is_boilerplate = _is_boilerplate(tag, attributes)
        node = None
        if tag in _BLOCK_TAGS and not (skip_text or self._muted):
            self._end_block()
            if len(self._path) < _MAX_DEPTH:
                name = attributes.get("class") or (
                    "" if tag in HEADING_TAGS else attributes.get("id", "")
                )
                semantic_tag = (
                    attributes["role"]
                    if attributes.get("role") in ("main", "article")
                    else tag
                )
                self._path.append(
                    node := Node(
                        semantic_tag, f"{tag}.{_DIGITS.sub('', name)}", is_boilerplate
                    )
                )
        # Exempt code, because syntax highlighters emit spans with the class "comment".
        skip_text |= is_boilerplate and not (
            node or tag == "a" or self._open_tags["pre"] or self._open_tags["code"]
        )
        self._open.append(_OpenElement(tag, node, skip_text))
        self._open_tags[tag] += 1
        self._muted += skip_text

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close_from(
                next(
                    i
                    for i in reversed(range(len(self._open)))
                    if self._open[i].tag == tag
                )
            )
        elif tag in ("p", "br") and not self._muted:
            self._end_block()

    def _close_implied(self, tag: str) -> None:
        if tag == "a" or (
            tag in _BLOCK_TAGS and self._open_tags["p"] and not self._in_unread()
        ):
            self.handle_endtag("a" if tag == "a" else "p")
        if tag in _IMPLIED_END_TAGS and any(
            self._open_tags[end_tag] for end_tag in _IMPLIED_END_TAGS[tag]
        ):
            for i in reversed(range(len(self._open))):
                if self._open[i].tag in _SCOPE_TAGS:
                    break
                if self._open[i].tag in _IMPLIED_END_TAGS[tag]:
                    self._close_from(i)
                    break

    def _in_unread(self) -> bool:
        return bool(self._muted) and any(self._open_tags[tag] for tag in _IGNORED_TAGS)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, node, skip_text = self._open.pop()
            if tag in _BLOCK_TAGS and not self._muted:
                self._end_block()
            self._open_tags[tag] -= 1
            self._muted -= skip_text
            if node:
                self._path.pop()
                if len(node.children) == 1 and node.children[0].tag == "#text":
                    node.blocks = node.children.pop().blocks
                if node.blocks or node.children:
                    self._path[-1].adopt(node)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._path[-1].adopt(
                Node(
                    "#text", "#text", blocks=[Block(text, min(self._linked, len(text)))]
                )
            )
        self._parts, self._linked = [], 0


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if not attributes or tag in _BOILERPLATE_TAGS:
        return tag in _BOILERPLATE_TAGS
    # Ignore heading IDs, which are generated from the heading text.
    checked_attrs = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    )
    names = " ".join(attributes.get(attribute, "") for attribute in checked_attrs)
    structural_names = " ".join(
        name for name in names.split() if not _DESCRIPTIVE_CLASS.match(name)
    )
    return not _BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, _NAME_WORD.findall(structural_names))
    )


class Match(NamedTuple):
    """A matched pair of nodes, with their ordered child matches and the total weight of the matched subtrees."""

    weight: float
    ours: Node
    theirs: Node
    below: list["Match"]


def match_trees(left: Node, right: Node) -> Match | None:
    """Return the maximum-weight matching that preserves ancestry and order, or None if the roots cannot match.

    Nodes can match if they have the same tag and boilerplate flag and are both leaves or both containers. Equal labels
    and equal text each add weight. The text bonus anchors the static parts of layouts that have no CSS classes.
    """
    if left.kind != right.kind:
        return None
    child_matches = (
        _match_children(left.children, right.children) if left.children else []
    )
    same_text = bool(left.blocks) and left.blocks[0] == right.blocks[0]
    node_weight = 1 + _SAME_LABEL * (left.label == right.label) + _SAME_TEXT * same_text
    return Match(
        node_weight + sum(match.weight for match in child_matches),
        left,
        right,
        child_matches,
    )


def _match_children(left: list[Node], right: list[Node]) -> list[Match]:
    """Align two lists of siblings using dynamic programming.

    Very long lists are split where an optimal alignment crosses the midpoint of `left` (Hirschberg, 1975), so the
    result is still optimal.
    """
    if len(left) > 1 and len(left) * len(right) > _MAX_TABLE_CELLS:
        head = left[: len(left) // 2]
        tail = left[len(left) // 2 :]
        split = int(
            np.argmax(
                _prefix_alignment_weights(head, right)
                + _prefix_alignment_weights(tail[::-1], right[::-1])[::-1]
            )
        )
        return _match_children(head, right[:split]) + _match_children(
            tail, right[split:]
        )
    # Each cell holds the best weight so far and its matches as a linked list in reverse order.
    prev_row = [(0, None)] * (len(right) + 1)
    for left_node in left:
        row = [(0, None)]
        for i, right_node in enumerate(right):
            best = prev_row[i + 1] if prev_row[i + 1][0] >= row[i][0] else row[i]
            if (
                left_node.tag == right_node.tag
                and (match := match_trees(left_node, right_node))
                and prev_row[i][0] + match.weight > best[0]
            ):
                best = (prev_row[i][0] + match.weight, (match, prev_row[i][1]))
            row.append(best)
        prev_row = row
    matches, backpointer = [], prev_row[-1][1]
    while backpointer:
        match, backpointer = backpointer
        matches.append(match)
    return matches[::-1]


def _prefix_alignment_weights(left: list[Node], right: list[Node]) -> np.ndarray:
    """Return the optimal alignment weight of `left` against each prefix of `right`, starting with the empty prefix."""
    best = np.zeros(len(right) + 1)
    for weights in _pair_weights(left, right):
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + weights))
    return best


def _pair_weights(left: list[Node], right: list[Node]) -> Iterator[np.ndarray]:
    """Yield each `left` node's match weights against all `right` nodes, with 0 where they cannot match.

    Text found on only one side adds no weight, so containers that differ only in such text are matched once and cached.
    """
    common_blocks = _first_blocks(left) & _first_blocks(right)
    codes = {}

    def encode(*values: object) -> int:
        return codes.setdefault(values, len(codes))

    def encode_shape(node: Node) -> int:
        return encode(
            node.kind,
            node.label,
            *common_blocks.intersection(node.blocks[:1]),
            *map(encode_shape, node.children),
        )

    features = [
        (
            encode(node.kind),
            encode(node.label),
            encode(*node.blocks[:1]),
            encode_shape(node),
        )
        for node in right
    ]
    kinds, labels, texts, shapes = map(np.array, zip(*features))
    _, first_indices, inverse_indices = np.unique(
        shapes, return_index=True, return_inverse=True
    )
    unique_right = [right[i] for i in first_indices]
    left_by_shape = {}

    @lru_cache(_SHAPE_CACHE_SIZE)
    def compute_container_weights(left_node: Node) -> np.ndarray:
        matches = (match_trees(left_node, right_node) for right_node in unique_right)
        return np.array([match.weight if match else 0 for match in matches])[
            inverse_indices
        ]

    for left_node in left:
        if left_node.blocks:
            leaf_weights = (
                1
                + _SAME_LABEL * (labels == encode(left_node.label))
                + _SAME_TEXT * (texts == encode(left_node.blocks[0]))
            )
            yield leaf_weights * (kinds == encode(left_node.kind))
        else:
            yield compute_container_weights(
                left_by_shape.setdefault(encode_shape(left_node), left_node)
            )


def _first_blocks(siblings: list[Node]) -> set[Block]:
    return {
        node.blocks[0] for sibling in siblings for node in sibling.walk() if node.blocks
    }
