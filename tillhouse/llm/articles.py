"""Identify which slots of a site's wrapper contain the article.

The wrapper provides signals that a single page cannot: text repeated across pages belongs to the template,
slots with high link density are menus, and repeated records after the prose are comments or teasers.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import median_low

from tillhouse.llm.markup import BOILERPLATE_TAGS, HEADINGS
from tillhouse.llm.wrappers import TEXT, TextBlock, Node

_DIVISIONS = frozenset({"div", "section", "center", "form"})

# Text that appears on at least this fraction of a site's pages is treated as template text.
_TEMPLATE_SHARE = 0.8

# A container is a candidate if it has at least this fraction of the competing container's prose.
_MIN_PROSE_SHARE = 0.2


@dataclass(frozen=True, eq=False)
class _Slot:
    """A text slot's ancestor path, including its `container`. `rotates` is true if it repeats a few distinct texts."""

    path: tuple[Node, ...]
    container: Node
    article: Node | None
    is_menu: bool
    rotates: bool

    def below(self, ancestor: Node) -> tuple[Node, ...]:
        return self.path[self.path.index(ancestor) + 1 :]


_SlottedBlock = tuple[TextBlock, _Slot]


def extract_articles(wrapper: Node) -> list[str]:
    """Return the article text of each page the wrapper was inferred from, ordered by page index."""
    site = _Site(wrapper)
    return [
        "\n".join(_Page(site, blocks).article()) if blocks else ""
        for blocks in site.pages
    ]


class _Site:
    """Non-boilerplate blocks per page, mean `prose` length per container, and page count per text (`pages_with`)."""

    def __init__(self, wrapper: Node):
        self.pages: list[list[_SlottedBlock]] = [[] for _ in range(wrapper.count)]
        self.prose: dict[Node, float] = defaultdict(float)
        for node, path in _iter_content_nodes(
            (wrapper,), _unique_prose_length(wrapper)
        ):
            slot = _describe_slot(node, path)
            self.prose[slot.container] += (
                _unique_prose_length(node) / slot.container.count
            )
            for block in node.blocks:
                self.pages[block.page].append((block, slot))
        self.pages_with = Counter(
            text
            for blocks in self.pages
            for text in {block.text for block, _ in blocks}
        )

    def weight(self, slot: _Slot) -> float:
        """Score how likely the slot's container is to hold an article."""
        has_paragraphs = any(child.repeated for child in slot.container.children)
        return (
            self.prose[slot.container]
            * (4 if slot.article else 1)
            * (2 if has_paragraphs else 1)
        )


class _Page:
    """A page's title and core container: the first container, from the title onwards, with enough prose."""

    def __init__(self, site: _Site, blocks: list[_SlottedBlock]):
        self._site = site
        self._blocks = sorted(blocks, key=lambda pair: pair[0])
        headlines = [
            (block, slot) for block, slot in self._blocks if slot.path[-1].tag == "h1"
        ]
        titled_articles = {slot.article for _, slot in headlines} - {None}
        candidates = [
            (block, slot)
            for block, slot in self._blocks
            if not titled_articles or slot.article in titled_articles
        ]
        slot_by_container = {slot.container: slot for _, slot in candidates}
        weights = {
            container: site.weight(slot)
            for container, slot in slot_by_container.items()
        }
        best_block, best_slot = max(
            candidates, key=lambda pair: weights[pair[1].container]
        )

        # A republished article repeats across pages like template text, but is distinguished by its amount of prose.
        is_article = site.prose[best_slot.container] >= _MIN_PROSE_SHARE * max(
            site.prose.values()
        )
        page_counts = [
            site.pages_with[block.text]
            for block, slot in candidates
            if slot.container is best_slot.container
        ]
        self._copies = median_low(page_counts) if is_article else 1

        titles = [
            (block, slot)
            for block, slot in headlines
            if not self._is_template(block, slot)
        ]
        titles_inside = [
            (block, slot)
            for block, slot in titles
            if (best_slot.article or best_slot.container) in slot.path
        ]
        titles_before = [
            (block, slot)
            for block, slot in titles
            if block.place <= best_block.place and not slot.is_menu
        ]
        self._title, title_slot = (
            titles_inside[:1] or titles_before[-1:] or [(None, best_slot)]
        )[0]

        after_title = (
            slot
            for block, slot in candidates
            if (self._title or best_block).place <= block.place <= best_block.place
        )
        min_weight = _MIN_PROSE_SHARE * weights[best_slot.container]
        self._core = next(
            (slot for slot in after_title if weights[slot.container] >= min_weight),
            best_slot,
        )
        container_path = self._core.path[
            : self._core.path.index(self._core.container) + 1
        ]
        self._frame = (
            self._core.article
            or [ancestor for ancestor in container_path if ancestor in title_slot.path][
                -1
            ]
        )

    def article(self) -> list[str]:
        """Return the texts from the title to the last high-confidence block, skipping template text and menus."""
        positions = [
            block.place
            for block, slot in self._blocks
            if self._surely_belongs(block, slot)
        ]
        if not positions:
            return []
        start = (
            self._title.place
            if self._title and not self._core.article
            else positions[0]
        )
        return [
            block.text
            for block, slot in self._blocks
            if start <= block.place <= positions[-1]
            and (
                self._is_fresh(block, slot)
                or self._is_running_text(slot)
                or slot.path[-1].tag in HEADINGS
            )
        ]

    def _surely_belongs(self, block: TextBlock, slot: _Slot) -> bool:
        if block is self._title:
            return True
        in_article = self._core.article is not None
        is_content = self._is_fresh(block, slot)
        if self._in_core(slot):
            return is_content or (
                in_article and self._is_running_text(slot) and not slot.is_menu
            )
        if (
            not is_content
            or self._frame not in slot.path
            or any(map(_is_record, slot.below(self._frame)))
        ):
            return False
        return (
            in_article
            or self._site.prose[slot.container]
            >= _MIN_PROSE_SHARE * self._site.prose[self._core.container]
        )

    def _in_core(self, slot: _Slot) -> bool:
        """Check whether the slot is in the core container or one with the same tag and name, as articles can span several."""
        core, other = self._core.container, slot.container
        return core is other or (
            core.name != "" and (core.tag, core.name) == (other.tag, other.name)
        )

    def _is_running_text(self, slot: _Slot) -> bool:
        return self._in_core(slot) and not any(
            node.name for node in slot.below(slot.container)
        )

    def _is_fresh(self, block: TextBlock, slot: _Slot) -> bool:
        return not slot.is_menu and not self._is_template(block, slot)

    def _is_template(self, block: TextBlock, slot: _Slot) -> bool:
        page_count = self._site.pages_with[block.text]
        return page_count > self._copies and (
            slot.rotates or page_count >= _TEMPLATE_SHARE * len(self._site.pages)
        )


def _unique_prose_length(node: Node) -> int:
    """Count the non-link characters in a subtree, deduplicating texts within each slot."""
    length_by_text = {
        block.text: max(len(block.text) - block.linked, 0) for block in node.blocks
    }
    return sum(length_by_text.values()) + sum(map(_unique_prose_length, node.children))


def _contains_title(node: Node) -> bool:
    return node.tag in ("h1", "main") or any(map(_contains_title, node.children))


def _iter_content_nodes(
    path: tuple[Node, ...], total_prose_length: int
) -> Iterator[tuple[Node, tuple[Node, ...]]]:
    """Yield non-boilerplate text nodes with their paths.

    An element that contains the title and most of the prose counts as content regardless of its class.
    """
    for node in path[-1].children:
        if node.tag == TEXT:
            yield node, path
        elif not node.furniture or (
            node.tag not in BOILERPLATE_TAGS
            and _contains_title(node)
            and 2 * _unique_prose_length(node) > total_prose_length
        ):
            yield from _iter_content_nodes((*path, node), total_prose_length)


def _is_container(node: Node) -> bool:
    """Check whether an element is a layout container rather than part of the surrounding body text."""
    if node.tag in _DIVISIONS:
        return not node.repeated or len(node.children) > 1
    if node.tag in ("td", "li"):
        return (len(node.children) > 1 and node.children[0].tag != TEXT) or any(
            child.repeated for child in node.children
        )
    return node.tag in ("body", "main", "article")


def _is_record(node: Node) -> bool:
    """Check whether an element is a repeated record in a list. Sections count as parts of the article instead."""
    return (
        node.repeated
        and node.tag != "section"
        and (node.tag == "div" or _is_container(node))
    )


def _describe_slot(node: Node, path: tuple[Node, ...]) -> _Slot:
    occurrences = {(block.page, block.text) for block in node.blocks}
    return _Slot(
        path,
        container=next(filter(_is_container, reversed(path))),
        article=next(
            (ancestor for ancestor in path if ancestor.tag == "article"), None
        ),
        is_menu=2 * sum(block.linked for block in node.blocks)
        > sum(len(block.text) for block in node.blocks),
        rotates=2 * len({text for _, text in occurrences}) <= len(occurrences),
    )
