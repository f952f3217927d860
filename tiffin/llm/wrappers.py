"""Wrapper induction: learn a site's template from its pages and use it to extract their main text.

Pages are aligned and merged into a template tree one at a time. Text that appears in the same node on nearly all pages
is *constant* and belongs to the template. The other nodes are *slots*. Menus, ads and comments also vary between pages,
so the main content is the region where a variable headline precedes body text, falling back to the region with the
most variable prose. Nodes whose markup identifies them as boilerplate are excluded.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import dropwhile

from tiffin.llm.dom import HEADING_TAGS, Block, Match, Node, match_trees

# Text is constant if it appears in at least these fractions of the pages with its container, and of all pages.
_CONSTANT_IN_CONTAINER = 0.9
_CONSTANT_IN_COHORT = 0.2
# A few articles can share a line by chance, so plain paragraphs need a higher minimum page count than other nodes.
_FEWEST_PAGES = 2
_FEWEST_PAGES_FOR_A_PARAGRAPH = 4
# Pages that share this fraction of their main text are duplicates and count only once when detecting constant text.
_DUPLICATE_ARTICLE_THRESHOLD = 0.5
_DOMINANT_SHARE = 0.5
_LINK_LIST_SHARE = 0.8
# A slot holds body text if, on any page, it has multiple paragraphs totaling at least this many characters.
_MIN_PROSE_LENGTH = 200
_HEADER_LABEL = re.compile(
    r"div\.(?:(?:site|page|main|top)[-_]?)?header", re.IGNORECASE
)
# Discount prose by its nesting depth within a region, so an article outweighs a longer comment thread.
_LEVEL_DISCOUNT = 0.5
_LAYOUT_TAGS = frozenset(
    "article body center div form main section table td tr".split()
)
# Matches entire comment section headings in English, French, German and Spanish, with an optional count.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments|commentaires|kommentare|comentarios|leave a (?:comment|reply))[\W\d]*"
    r"|\d+ (?:comment|commentaire|kommentar|comentario|reply|replies|responses?)",
    re.IGNORECASE,
)


def extract_host_texts(pages: Sequence[Node]) -> list[str]:
    """Extract the main text of each page from one host. With a single page, only structural heuristics apply."""
    for page in pages:
        _mark_comments(page)
        _remove_boilerplate(page, _prose_length(page), in_content=False)
    wrapper = Wrapper(pages, _deduplicate_pages(pages))
    return ["\n".join(block.text for block in wrapper.content(page)) for page in pages]


class Wrapper:
    """A template tree with per-node text statistics. Only `unique_pages` are used to detect constant text."""

    def __init__(self, pages: Sequence[Node], unique_pages: Sequence[Node]):
        self._template = Node("body", "body")
        self._slot: dict[Node, Node] = {}
        for page in pages:
            self._absorb(match_trees(self._template, page))
        self._constant = self._find_constants(unique_pages)
        self._varying_prose = Counter()
        self._running = set()
        for node in (node for page in pages for node in page.walk() if node.blocks):
            blocks = self._varying(node)
            self._varying_prose[self._slot[node]] += (
                prose_length := sum(block.prose for block in blocks)
            )
            if len(blocks) > 1 and prose_length >= _MIN_PROSE_LENGTH:
                self._running.add(self._slot[node])
        self._weight = {}
        for slot in reversed(list(self._template.walk())):
            direct = sum(self._varying_prose[child] for child in slot.children)
            nested = [self._weight[child] for child in slot.children if child.children]
            self._weight[slot] = (
                max([direct + _LEVEL_DISCOUNT * sum(nested), *nested])
                + self._varying_prose[slot]
            )

    def _absorb(self, match: Match) -> None:
        """Map a page's nodes to template nodes, copying any unmatched subtrees into the template."""
        slot, node = match.ours, match.theirs
        self._slot[node] = slot
        child_matches = {child_match.theirs: child_match for child_match in match.below}
        index = 0
        for child in node.children:
            if child in child_matches:
                index = slot.children.index(child_matches[child].ours, index)
                self._absorb(child_matches[child])
            else:
                slot.children.insert(index, self._new_slot(child))
            index += 1

    def _new_slot(self, node: Node) -> Node:
        children = [self._new_slot(child) for child in node.children]
        self._slot[node] = Node(
            node.tag, node.label, node.furniture, children, node.blocks[:1]
        )
        return self._slot[node]

    def _find_constants(self, unique_pages: Sequence[Node]) -> dict[Node, set[str]]:
        page_counts = Counter()
        text_counts = defaultdict(Counter)
        for node in (node for page in unique_pages for node in page.walk()):
            page_counts[self._slot[node]] += 1
            text_counts[self._slot[node]].update({block.text for block in node.blocks})
        constants = defaultdict(set)
        for container in self._template.walk():
            threshold = max(
                _CONSTANT_IN_CONTAINER * page_counts[container],
                _CONSTANT_IN_COHORT * len(unique_pages),
            )
            for slot in container.children:
                min_pages = max(
                    threshold,
                    (
                        _FEWEST_PAGES_FOR_A_PARAGRAPH
                        if slot.label == "p."
                        else _FEWEST_PAGES
                    ),
                )
                constants[slot] = {
                    text
                    for text, count in text_counts[slot].items()
                    if count >= min_pages
                }
        return constants

    def _varying(self, node: Node) -> list[Block]:
        constant_texts = self._constant[self._slot[node]]
        return [block for block in node.blocks if block.text not in constant_texts]

    def _has_content(self, node: Node) -> bool:
        return any(self._varying(descendant) for descendant in node.walk())

    def content(self, page: Node) -> list[Block]:
        """Return the variable blocks of the page's main region, prepending the headline if it is outside the region."""
        path = self._path_to_region(page)
        body = list(self._leaves(path[-1], is_region=True))
        lead = [] if any(leaf.tag == "h1" for leaf in body) else self._lead(path)
        return [block for leaf in lead + body for block in self._varying(leaf)]

    def _path_to_region(self, page: Node) -> list[Node]:
        """Return the path from the page root to the main content region.

        Descends into the child that is marked up as content, holds a complete article, or outweighs its siblings.
        Stops at an `<article>` element or at a set of similar sibling sections.
        """
        path = [page]
        while (node := path[-1]).tag != "article":
            eligible = [child for child in node.children if self._has_content(child)]
            preferred = [
                child for child in eligible if self._declares_content(child)
            ] or self._whole_story(eligible)
            best = max(preferred or eligible, key=self._weight_of, default=None)
            if best is None or not (preferred or self._dominates(best, eligible)):
                break
            path.append(best)
        return path

    def _weight_of(self, node: Node) -> float:
        return self._weight[self._slot[node]]

    def _declares_content(self, node: Node) -> bool:
        return any(
            _is_declared_content(descendant) and self._has_content(descendant)
            for descendant in node.walk()
        )

    def _whole_story(self, siblings: list[Node]) -> list[Node]:
        """Return a list containing the sibling that holds a complete article, or an empty list if there is none.

        It must be the only sibling with a headline, and have body text that no later sibling continues in the same
        markup. Each comment has its own container, so even a long comment thread does not count as a continuation.
        """
        with_headline = [
            node for node in siblings if any(map(self._is_headline, node.walk()))
        ]
        if len(with_headline) != 1:
            return []
        body_labels = self._running_kinds(with_headline[0].walk())
        following = siblings[siblings.index(with_headline[0]) + 1 :]
        is_continued = any(
            body_labels & self._running_kinds(_walk_non_repeating(node))
            for node in following
        )
        return with_headline if body_labels and not is_continued else []

    def _is_headline(self, node: Node) -> bool:
        return node.tag == "h1" and bool(self._varying(node))

    def _running_kinds(self, nodes: Iterable[Node]) -> set[str]:
        return {node.label for node in nodes if self._slot[node] in self._running}

    def _dominates(self, best: Node, siblings: list[Node]) -> bool:
        if best.tag not in _LAYOUT_TAGS:
            return False
        others = [sibling for sibling in siblings if sibling is not best]
        has_specific_label = best.tag in ("section", "tr") or not best.label.endswith(
            "."
        )
        similar = [other for other in others if other.label == best.label]
        if has_specific_label and similar:
            return False
        # Similar paragraph containers under one headline are parts of a single article split up by ads.
        if any(map(self._is_headline, others)) and any(
            child.tag == "p" for node in similar for child in node.children
        ):
            return False
        # A table or container next to a headline and body text is part of the article and does not enclose it.
        if (
            best.tag != "article"
            and {"h1", "p"} <= {other.tag for other in others}
            and not _contains_tag(best, "p")
        ):
            return False
        return self._weight_of(best) > _DOMINANT_SHARE * sum(
            map(self._weight_of, siblings)
        )

    def _leaves(self, node: Node, is_region: bool = False) -> Iterator[Node]:
        if is_region or not _is_link_list(node):
            if node.blocks:
                yield node
            for child in node.children:
                yield from self._leaves(child)

    def _lead(self, path: list[Node]) -> list[Node]:
        """Return the nearest variable headline before the content region, along with its lead paragraphs.

        Lead paragraphs are those in the headline's container or directly between it and the region. If `<h1>` is used
        for the site name, falls back to an `<h2>` just before the region.
        """
        intervening = []
        for parent, child in zip(path[-2::-1], path[::-1]):
            for sibling in reversed(parent.children[: parent.children.index(child)]):
                subtree = list(sibling.walk())
                if h1_indices := [
                    index
                    for index, node in enumerate(subtree)
                    if self._is_headline(node)
                ]:
                    return [
                        node
                        for node in subtree[h1_indices[-1] :]
                        if node.tag in ("h1", "h2", "p")
                    ] + intervening
                if sibling.tag in ("p", "h2"):
                    intervening.insert(0, sibling)
        return list(
            dropwhile(
                lambda node: node.tag != "h2" or not self._varying(node), intervening
            )
        )


def _walk_non_repeating(node: Node) -> Iterator[Node]:
    """Yield a node and its descendants, skipping repeated sibling containers (e.g. list items) except sections."""
    yield node
    container_counts = Counter(child.label for child in node.children if child.children)
    for child in node.children:
        if container_counts[child.label] < 2 or child.tag == "section":
            yield from _walk_non_repeating(child)


def _deduplicate_pages(pages: Sequence[Node]) -> list[Node]:
    """Return one page per article, so that a republished article is not mistaken for template text.

    A page is a duplicate if most of its main text, extracted by structure alone, appears on earlier pages with the
    same headline.
    """
    seen, unique_pages = defaultdict(set), []
    for page in pages:
        headline = tuple(
            block.text
            for node in page.walk()
            if node.tag == "h1"
            for block in node.blocks
        )
        texts = [block.text for block in Wrapper([page], []).content(page)]
        if sum(
            len(text) for text in texts if text in seen[headline]
        ) < _DUPLICATE_ARTICLE_THRESHOLD * sum(map(len, texts)):
            unique_pages.append(page)
        seen[headline].update(texts)
    return unique_pages


def _contains_tag(node: Node, *tags: str) -> bool:
    return any(descendant.tag in tags for descendant in node.walk())


def _is_declared_content(node: Node) -> bool:
    return node.tag == "main" or (node.tag == "article" and _contains_tag(node, "h1"))


def _prose_length(node: Node) -> int:
    return sum(block.prose for descendant in node.walk() for block in descendant.blocks)


def _is_link_list(node: Node) -> bool:
    if node.tag not in ("div", "ol", "section", "ul"):
        return False
    blocks = [block for descendant in node.walk() for block in descendant.blocks]
    link_length = sum(block.linked for block in blocks)
    text_length = sum(len(block.text) for block in blocks)
    return link_length >= _LINK_LIST_SHARE * text_length and not _contains_tag(
        node, "h1"
    )


def _mark_comments(node: Node, article_length: int = 0) -> None:
    """Mark reader comments as boilerplate when no CSS class identifies them.

    Detects sections under a comments heading, and `<article>` elements nested in a longer article, which is how the
    HTML standard marks up comments.
    """
    if node.tag == "article":
        article_length = _own_prose_length(node)
    heading_tag = None
    for child in node.children:
        if heading_tag and (
            (child.tag in HEADING_TAGS and child.tag <= heading_tag)
            or _contains_tag(child, "h1")
        ):
            heading_tag = None
        if not heading_tag and _is_comments_heading(child):
            heading_tag = child.tag
        child.furniture |= bool(heading_tag) or (
            child.tag == "article" and _own_prose_length(child) < article_length
        )
        _mark_comments(child, article_length)


def _is_comments_heading(node: Node) -> bool:
    is_subheading = (
        node.tag in HEADING_TAGS and node.tag != "h1" and len(node.blocks) == 1
    )
    return is_subheading and bool(_COMMENTS_HEADING.fullmatch(node.blocks[0].text))


def _own_prose_length(node: Node) -> int:
    """Return the prose length of a subtree, excluding nested `<article>` elements."""
    children_length = sum(
        _own_prose_length(child) for child in node.children if child.tag != "article"
    )
    return children_length + sum(block.prose for block in node.blocks)


def _remove_boilerplate(node: Node, page_length: int, in_content: bool) -> None:
    """Remove boilerplate nodes and the page header, preserving the article and its enclosing containers."""

    def should_keep(child: Node) -> bool:
        if child.furniture:
            has_content = child.tag in _LAYOUT_TAGS and any(
                map(_is_declared_content, child.walk())
            )
            return has_content or (
                _contains_tag(child, "h1")
                and _prose_length(child) > _DOMINANT_SHARE * page_length
            )
        if in_content or not (
            child.tag == "header" or _HEADER_LABEL.fullmatch(child.label)
        ):
            return True
        is_page_header = child.tag == "header" and (
            node.tag == "body" or _contains_tag(child, "nav")
        )
        return _contains_tag(child, *HEADING_TAGS) and not is_page_header

    node.children = [child for child in node.children if should_keep(child)]
    for child in node.children:
        _remove_boilerplate(
            child, page_length, in_content or child.tag in ("article", "main")
        )
