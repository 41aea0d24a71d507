"""Infer union-free regular expressions over a site's markup, following RoadRunner (Crescenzi et al., 2001).

The initial wrapper matches a single page. Aligning it with each additional page generalises it: mismatched text
becomes a slot, tandem repeats become a repeated group, and nodes present on only one side become optional.
Alternation is not supported. The wrapper accumulates the text it matches, so once all pages are aligned,
each slot holds its value for every page.
"""

from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from typing import NamedTuple

TEXT = "#text"

_MAX_REPEAT_LENGTH = 4

# Without a class, these tags do not identify their content, so they count as repeats only if their child labels match.
_GENERIC_TAGS = frozenset({"div", "section", "table", "tr", "td"})


class TextBlock(NamedTuple):
    """A block of text with its page, its position among that page's blocks, and its amount of link text."""

    page: int
    place: int
    text: str
    linked: int


@dataclass(eq=False)
class Node:
    """An element or text slot in a wrapper tree.

    `count` is the number of occurrences and `runs` the number of consecutive runs they form. `joined` puts the node in
    the same repeated group as its previous sibling, and `loops` counts how often the group restarted at this node.
    """

    tag: str
    name: str = ""
    furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)
    count: int = 1
    runs: int = 1
    loops: int = 0
    joined: bool = False

    @property
    def repeated(self) -> bool:
        return self.count > self.runs or self.joined or self.loops > 0


def _label_key(node: Node) -> Hashable:
    return node.tag, node.name, node.furniture


def _structure_key(node: Node) -> Hashable:
    return (
        (_label_key(node), *map(_label_key, node.children))
        if node.tag in _GENERIC_TAGS and not node.name
        else _label_key(node)
    )


def _anchor_key(node: Node) -> Hashable:
    """Return a key that aligns named elements first, so varying paragraphs between them cannot misalign them."""
    return _label_key(node) if node.name else node


def collapse_tandem_repeats(siblings: list[Node]) -> list[Node]:
    """Collapse adjacent repeats into repeated groups: single nodes first, then short sequences."""
    collapsed: list[Node] = []
    for node in siblings:
        if collapsed and _structure_key(collapsed[-1]) == _structure_key(node):
            generalise_wrapper(collapsed[-1], node)
            collapsed[-1].runs -= 1
        else:
            collapsed.append(node)
    for width in range(2, min(_MAX_REPEAT_LENGTH, len(collapsed) // 2) + 1):
        siblings, collapsed = collapsed, []
        for node in siblings:
            collapsed.append(node)
            group = collapsed[-2 * width : -width]
            repeat = collapsed[-width:]
            if len(group) == width and list(map(_structure_key, group)) == list(
                map(_structure_key, repeat)
            ):
                for index, (group_node, repeat_node) in enumerate(zip(group, repeat)):
                    generalise_wrapper(group_node, repeat_node)
                    group_node.joined |= index > 0
                group[0].loops += not repeat[0].joined
                del collapsed[-width:]
    return collapsed


def generalise_wrapper(wrapper: Node, other: Node) -> None:
    """Generalise `wrapper` in place to also match `other`, which must have the same label and must not be reused."""
    wrapper.blocks += other.blocks
    wrapper.count += other.count
    wrapper.runs += other.runs
    wrapper.loops += other.loops
    if not other.children:
        return

    left = wrapper.children
    right = other.children
    merged = []
    i = j = 0
    for next_i, next_j in [
        *_align_nodes(left, right, (_anchor_key, _structure_key, _label_key)),
        (len(left), len(right)),
    ]:
        for node in left[i:next_i]:
            node.joined |= j < len(right) and right[j].joined
        for node in right[j:next_j]:
            node.joined |= next_i < len(left) and left[next_i].joined
        merged += left[i:next_i] + right[j:next_j] + left[next_i : next_i + 1]
        if next_i < len(left):
            generalise_wrapper(left[next_i], right[next_j])
            left[next_i].joined |= right[next_j].joined
        i, j = next_i + 1, next_j + 1
    wrapper.children = merged


def _align_nodes(
    left: list[Node], right: list[Node], key_funcs: Sequence[Callable[[Node], Hashable]]
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of matching nodes, aligning on the first key and then on looser keys within the gaps."""
    if not (key_funcs and left and right):
        return
    if list(map(_label_key, left)) == list(map(_label_key, right)):
        yield from enumerate(range(len(left)))
        return
    matcher = SequenceMatcher(
        None, list(map(key_funcs[0], left)), list(map(key_funcs[0], right))
    )
    i = j = 0
    for next_i, next_j, length in matcher.get_matching_blocks():
        yield from (
            (i + a, j + b)
            for a, b in _align_nodes(left[i:next_i], right[j:next_j], key_funcs[1:])
        )
        i, j = next_i + length, next_j + length
        yield from zip(range(next_i, i), range(next_j, j))


def pattern(wrapper: Node) -> str:
    """Render the wrapper's content as a regular expression over `<tag>`, `</tag>`, `#fixed` text and `#slot`."""
    groups: list[list[Node]] = []
    for child in wrapper.children:
        if not (child.joined and groups):
            groups.append([])
        groups[-1].append(child)

    def render_node(node: Node, expected_runs: int) -> str:
        if node.tag == TEXT:
            term = (
                "#slot" if len({block.text for block in node.blocks}) > 1 else "#fixed"
            )
        else:
            term = f"<{node.tag}>{pattern(node)}</{node.tag}>"
        quantifier = ("", "?", "+", "*")[
            2 * (node.count > node.runs) + (node.runs < expected_runs)
        ]
        return f"({term}){quantifier}" if quantifier else term

    def render_group(group: list[Node]) -> str:
        terms = "".join(
            render_node(node, wrapper.count + sum(member.loops for member in group))
            for node in group
        )
        return f"({terms})+" if len(group) > 1 else terms

    return "".join(map(render_group, groups))
