"""Build a prefix tree of one host's generalised URL paths and merge its statistically similar branches.

Siblings are merged top-down, like the states in Carrasco and Oncina, "Learning Stochastic Regular
Grammars by Means of a State Merging Method", 1994. Merging pools their subtrees, so a site section
with too few labels under each language prefix can have enough once the languages are combined.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

# Maximum number of names shown for a merged segment. The rest are shown as a count.
MAX_DISPLAYED_NAMES = 4


@dataclass(eq=False, slots=True)
class Tally:
    """The number of labelled URLs, and the number of those labelled bad."""

    labelled: int = 0
    bad: int = 0

    def add(self, other: "Tally") -> None:
        self.labelled += other.labelled
        self.bad += other.bad


@dataclass(eq=False, slots=True)
class Node:
    """A path segment with label counts for its whole subtree (``below``) and for the ``branches`` ending at it (``own``)."""

    names: set[str]
    below: Tally = field(default_factory=Tally)
    own: Tally = field(default_factory=Tally)
    branches: list[int] = field(default_factory=list)
    children: dict[str, "Node"] = field(default_factory=dict)

    def __str__(self) -> str:
        names = sorted(self.names)
        if len(names) > MAX_DISPLAYED_NAMES:
            names[MAX_DISPLAYED_NAMES:] = [f"+{len(names) - MAX_DISPLAYED_NAMES}"]
        return names[0] if len(names) == 1 else f"({'|'.join(names)})"


@dataclass(frozen=True)
class Similarity:
    """Similarity test for bad-URL rates. Rates differ if their gap exceeds both ``tolerance`` and ``z`` standard errors."""

    z: float = 1.96
    tolerance: float = 0.05

    def differ(self, left: Tally, right: Tally) -> bool:
        """Return whether the rates differ under a two-proportion z-test, or False if either side has no labels."""
        if not (left.labelled and right.labelled):
            return False
        pooled_rate = (left.bad + right.bad) / (left.labelled + right.labelled)
        standard_error = math.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / left.labelled + 1 / right.labelled)
        )
        return abs(left.bad / left.labelled - right.bad / right.labelled) > max(
            self.tolerance, self.z * standard_error
        )

    def holds(self, left_root: Node, right_root: Node) -> bool:
        """Return whether both subtrees have labels and their rates do not differ on any shared path."""
        stack = [(left_root, right_root)]
        while stack:
            left, right = stack.pop()
            if self.differ(left.below, right.below) or self.differ(left.own, right.own):
                return False
            stack += (
                (left.children[name], child)
                for name, child in right.children.items()
                if name in left.children
            )
        return bool(left_root.below.labelled and right_root.below.labelled)


def merge_branches(
    branches: Iterable[tuple[Sequence[str], Tally]], similarity: Similarity
) -> Iterator[tuple[int, str, Tally]]:
    """Merge similar branches, yielding each branch's index, its path template and that template's label counts."""
    root = Node({""})
    for branch_idx, (segments, label_counts) in enumerate(branches):
        node = root
        for segment in segments:
            node = node.children.setdefault(segment, Node({segment}))
            node.below.add(label_counts)
        node.own.add(label_counts)
        node.branches.append(branch_idx)

    path, stack = [], [(0, root)]
    while stack:
        depth, node = stack.pop()
        path[depth:] = [str(node)]
        if node.branches:
            template = "/".join(path)
            yield from (
                (branch_idx, template, node.own) for branch_idx in node.branches
            )
        stack += (
            (depth + 1, child) for child in _merge_similar_children(node, similarity)
        )


def _merge_similar_children(parent: Node, similarity: Similarity) -> list[Node]:
    """Greedily merge each child into the first similar earlier sibling, in descending order of label count."""
    merged_children = []
    for _, child in sorted(
        parent.children.items(), key=lambda item: (-item[1].below.labelled, item[0])
    ):
        if match := next(
            (
                sibling
                for sibling in merged_children
                if similarity.holds(sibling, child)
            ),
            None,
        ):
            _merge_subtree(match, child)
        else:
            merged_children.append(child)
    return merged_children


def _merge_subtree(target: Node, source: Node) -> None:
    stack = [(target, source)]
    while stack:
        target, source = stack.pop()
        target.names |= source.names
        target.below.add(source.below)
        target.own.add(source.own)
        target.branches += source.branches
        for name, child in source.children.items():
            if target.children.setdefault(name, child) is not child:
                stack.append((target.children[name], child))
