"""Wrappers: union-free regular expressions over a site's tokens (Crescenzi et al., 2001).

Each page starts as a wrapper that matches only that page. Two wrappers are aligned into one that
matches the pages of both by resolving each mismatch:

- different texts at the same position become a variable text slot;
- unmatched elements that repeat their neighbours become a repeated group, ``(...)+``;
- all other unmatched elements become optional, ``(...)?``.

Opening and closing tags stay paired, so a wrapper is a tree of sequences. The same rules apply at
any depth and for any number of siblings, and the implementation avoids call-stack recursion.
"""

import json
import math
from collections import defaultdict, deque
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

TEXT = "#text"

# Prose elements are expected to repeat, so they are folded even without a mismatch.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption "
    "table caption thead tbody tfoot tr th td".split()
)

# A trampolined computation: a generator that yields subcomputations and is sent their results.
type _Steps = Generator[_Steps, Node, Node | list[Node]]


class Block(NamedTuple):
    """A contiguous block of text and its position in page order."""

    number: int
    text: str


@dataclass(slots=True)
class Node:
    """An element, group or text node, with its child ``parts`` and statistics across pages.

    ``literal`` is the text's hash if it is identical on all ``pages``, or None for a variable slot;
    ``wording`` is the same but ignores digits. ``chars`` and ``link_chars`` are the text's total
    lengths outside and inside links over all its ``occurrences``. ``blocks`` holds the text of the
    page being extracted and is never persisted.
    """

    label: str
    parts: list[Self] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    occurrences: int = 1
    chars: int = 0
    link_chars: int = 0
    literal: int | None = None
    wording: int | None = None
    blocks: list[Block] = field(default_factory=list)

    @property
    def is_group(self) -> bool:
        """Whether this is a sequence of siblings that repeats as a unit."""
        return self.label[0] == "("

    def walk(self) -> list[Self]:
        """Return all nodes in pre-order."""
        nodes, stack = [], [self]
        while stack:
            nodes.append(node := stack.pop())
            stack += node.parts[::-1]
        return nodes

    def expression(self) -> str:
        """Render the wrapper as a regex, with ``$`` for fixed text and ``#`` for a slot."""
        stack: list[str] = []
        for node in reversed(self.walk()):
            body = "".join([stack.pop() for _ in node.parts])
            if node.label == TEXT:
                body = "#" if node.literal is None else "$"
            elif not node.is_group:
                body = f"<{node.label}>{body}</>"
            quantifier = ("", "?", "+", "*")[2 * node.repeated + node.optional]
            stack.append(f"({body}){quantifier}" if quantifier else body)
        return stack[0]

    def skeleton(self) -> str:
        """Encode the labels and their nesting. Wrappers with equal skeletons align node by node."""
        return "".join([f"{node.label}[{len(node.parts)}]" for node in self.walk()])

    def size(self) -> int:
        """Return the number of nodes."""
        return len(self.walk())

    def to_json(self) -> str:
        """Serialize the tree as a flat JSON list of nodes, each with its child count."""
        return json.dumps(
            list(map(_serialize_fields, self.walk())), separators=(",", ":")
        )

    @classmethod
    def from_json(cls, serialized: str) -> Self:
        """Deserialize a tree written by ``to_json``."""
        stack: list[Self] = []
        for label, n_parts, *rest in reversed(json.loads(serialized)):
            stack.append(cls(label, [stack.pop() for _ in range(n_parts)], *rest))
        return stack[0]


def generalize(wrapper: Node, sample: Node) -> Node:
    """Merge two wrappers with the same root label into one that matches the pages of both."""
    return _run_trampoline(_merge_nodes(wrapper, sample, folding=False))


def fold_repeats(parts: list[Node]) -> list[Node]:
    """Collapse adjacent repetitions into one repeated node: single nodes first, then groups."""
    return _run_trampoline(_fold_repeats_steps(parts)) if len(parts) > 1 else parts


def _run_trampoline(steps: _Steps) -> Node | list[Node]:
    stack, result = [steps], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def _fold_repeats_steps(parts: list[Node]) -> _Steps:
    for singles_only in (True, False):
        if len({part.label for part in parts if not part.is_group}) == len(parts):
            break
        folded: list[Node] = []
        # Indices of the nodes and groups ending in each label, where a repetition may have ended.
        ends_by_label: dict[str, list[int]] = defaultdict(list)
        for part in parts:
            folded.append(part)
            while match := _find_trailing_repeat(
                folded, ends_by_label[_last_label(folded[-1])], singles_only
            ):
                first, second, span = match
                merged = yield from _merge_pairs(first, second, folding=True)
                label = f"({' '.join(part.label for part in merged)})"
                repeat = merged[0] if len(merged) == 1 else Node(label, merged)
                repeat.repeated, repeat.optional = True, all(
                    p.optional for p in folded[-span:]
                )
                for replaced in folded[-span:-1]:
                    ends_by_label[_last_label(replaced)].pop()
                folded[-span:] = [repeat]
            ends_by_label[_last_label(folded[-1])].append(len(folded) - 1)
        parts = folded
    return parts


def _last_label(node: Node) -> str:
    return node.label.rstrip(")").rpartition(" ")[2]


def _find_trailing_repeat(
    parts: list[Node], end_indices: list[int], singles_only: bool
) -> tuple | None:
    """Return both occurrences of a trailing repeat and the number of parts they span, or None."""
    last, widths = parts[-1], [1]
    if not singles_only:
        widths += [len(parts) - 1 - end for end in end_indices[-1:]] + [
            len(last.parts)
        ] * last.is_group
    for width in sorted({width for width in widths if width < len(parts)}):
        previous, span = parts[-width - 1], width + 1
        if previous.is_group and _sequences_match(previous.parts, parts[-width:]):
            return previous.parts, parts[-width:], span
        if last.is_group and _sequences_match(parts[-span:-1], last.parts):
            return parts[-span:-1], last.parts, span
        first = parts[-2 * width : -width]
        second = parts[-width:]
        if _sequences_match(first, second) and any(map(_may_repeat, first + second)):
            return first, second, 2 * width
    return None


def _may_repeat(node: Node) -> bool:
    return (
        node.optional or node.repeated or node.label == TEXT or node.label in PROSE_TAGS
    )


def _sequences_match(first: list[Node], second: list[Node]) -> bool:
    return len(first) == len(second) and all(map(_is_same_kind, first, second))


def _is_same_kind(one: Node, other: Node) -> bool:
    return one.label == other.label and _get_node_signature(one) == _get_node_signature(
        other
    )


def _get_node_signature(node: Node) -> tuple:
    """Return a node's match key, including child labels for layout elements without a class."""
    if node.label not in ("div", "td"):
        return (node.label,)
    return node.label, frozenset(part.label for part in node.parts)


def _merge_nodes(one: Node, other: Node, folding: bool) -> _Steps:
    """Merge two nodes from different pages or, if ``folding``, from different page positions."""
    if [part.label for part in one.parts] == [part.label for part in other.parts]:
        parts = yield from _merge_pairs(one.parts, other.parts, folding)
    else:
        left = _group_matching_runs(one.parts, other.parts)
        right = _group_matching_runs(other.parts, one.parts)
        parts = yield from _fold_repeats_steps(
            (yield from _align_parts(left, right, folding))
        )
    return _build_merged_node(one, other, parts, folding)


def _merge_pairs(left: list[Node], right: list[Node], folding: bool) -> _Steps:
    merged = []
    for one, other in zip(left, right):
        if one.label == TEXT:
            merged.append(_build_merged_node(one, other, [], folding))
        else:
            merged.append((yield _merge_nodes(one, other, folding)))
    return merged


def _build_merged_node(
    one: Node, other: Node, parts: list[Node], folding: bool
) -> Node:
    def merge_hashes(left: int | None, right: int | None) -> int | None:
        if not folding:
            return left if left == right else None
        if one.pages == other.pages and None not in (left, right):
            return (31 * left + right) % 2**63
        return None

    blocks = one.blocks or other.blocks
    if one.blocks and other.blocks:
        blocks.extend(other.blocks)
    return Node(
        one.label,
        parts,
        one.optional or other.optional,
        one.repeated or other.repeated,
        max(one.pages, other.pages) if folding else one.pages + other.pages,
        one.occurrences + other.occurrences,
        one.chars + other.chars,
        one.link_chars + other.link_chars,
        merge_hashes(one.literal, other.literal),
        merge_hashes(one.wording, other.wording),
        blocks,
    )


def _group_matching_runs(parts: list[Node], other_parts: list[Node]) -> list[Node]:
    """Group runs in ``parts`` that match a single occurrence of a group in ``other_parts``."""
    for group in other_parts:
        if group.is_group and all(part.label != group.label for part in parts):
            width = len(group.parts)
            for start in range(len(parts) - width + 1):
                if _sequences_match(run := parts[start : start + width], group.parts):
                    parts = [
                        *parts[:start],
                        Node(group.label, run),
                        *parts[start + width :],
                    ]
                    break
    return parts


def _align_parts(
    left: list[Node], right: list[Node], folding: bool, strict: bool = True
) -> _Steps:
    """Merge matching nodes, by signature and then by label, and mark the rest as optional."""
    keys = (
        [_get_node_signature(part) if strict else part.label for part in side]
        for side in (left, right)
    )
    aligned, i, j = [], 0, 0
    for i_match, j_match in [*_find_matching_pairs(*keys), (len(left), len(right))]:
        left_unmatched, right_unmatched = left[i:i_match], right[j:j_match]
        if strict and left_unmatched and right_unmatched:
            aligned += yield from _align_parts(
                left_unmatched, right_unmatched, folding, strict=False
            )
        else:
            aligned += [
                replace(part, optional=True)
                for part in left_unmatched + right_unmatched
            ]
        i, j = i_match + 1, j_match + 1
        aligned += yield from _merge_pairs(left[i_match:i], right[j_match:j], folding)
    return aligned


def _find_matching_pairs(*sequences: list) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of matching keys in two sequences, in a single pass.

    On a mismatch, each side's key is looked up in the remainder of the other side. The key whose
    next match is further away, or missing, is skipped.
    """
    remaining = defaultdict(deque), defaultdict(deque)
    for keys, indices_by_key in zip(sequences, remaining):
        for index, key in enumerate(keys):
            indices_by_key[key].append(index)
    (left, right), i, j = sequences, 0, 0
    while i < len(left) and j < len(right):
        candidates = remaining[1][left[i]], remaining[0][right[j]]
        left_gap, right_gap = (
            indices[0] - pos if indices else math.inf
            for indices, pos in zip(candidates, (j, i))
        )
        if not left_gap:
            yield i, j
        if left_gap >= right_gap:
            i = remaining[0][left[i]].popleft() + 1
        if left_gap < right_gap or not left_gap:
            j = remaining[1][right[j]].popleft() + 1


def _serialize_fields(node: Node) -> list:
    structure = node.label, len(node.parts), node.optional, node.repeated
    counts = node.pages, node.occurrences, node.chars, node.link_chars
    return [*structure, *counts, node.literal, node.wording]
