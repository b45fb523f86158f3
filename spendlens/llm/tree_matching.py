"""Simple tree matching: the maximum top-down, order-preserving alignment of two labelled trees."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple


class Tree(NamedTuple):
    """A labelled, ordered tree. Identical subtrees share cached match results across pages."""

    label: str
    children: tuple[Tree, ...] = ()

    @classmethod
    def from_lists(cls, nested: list) -> Tree:
        """Deserialise a tree from its nested-list JSON representation."""
        return cls(nested[0], tuple(map(cls.from_lists, nested[1])))

    def narrowed(self, width: int) -> Tree:
        """Return a copy pruned to the first ``width`` children of each node."""
        return Tree(
            self.label, tuple(child.narrowed(width) for child in self.children[:width])
        )


class Matching(NamedTuple):
    """The number of matched nodes in two trees, and the index pairs of their roots' matched children."""

    size: int
    pairs: tuple[tuple[int, int], ...]


@lru_cache(maxsize=2**12)
def match(first: Tree, second: Tree) -> Matching:
    """Compute the maximum matching. Two nodes match only if their labels are equal and their parents match."""
    if first.label != second.label:
        return Matching(0, ())
    num_rows = len(first.children)
    num_columns = len(second.children)
    scores = [[0] * (num_columns + 1) for _ in range(num_rows + 1)]
    for row in reversed(range(num_rows)):
        for column in reversed(range(num_columns)):
            left = first.children[row]
            right = second.children[column]
            match_score = scores[row + 1][column + 1] + (
                match(left, right).size if left.label == right.label else 0
            )
            scores[row][column] = max(
                match_score, scores[row + 1][column], scores[row][column + 1]
            )

    pairs, row, column = [], 0, 0
    while scores[row][column]:
        subtree_score = match(first.children[row], second.children[column]).size
        if (
            subtree_score
            and scores[row][column] == scores[row + 1][column + 1] + subtree_score
        ):
            pairs.append((row, column))
            row, column = row + 1, column + 1
        elif scores[row][column] == scores[row + 1][column]:
            row += 1
        else:
            column += 1
    return Matching(1 + scores[0][0], tuple(pairs))


def merge(first: Tree, second: Tree) -> Tree:
    """Build a common supertree by merging matched nodes and preserving the order of unmatched nodes."""
    children, next_left, next_right = [], 0, 0
    for left, right in match(first, second).pairs:
        children += [
            *first.children[next_left:left],
            *second.children[next_right:right],
        ]
        children.append(merge(first.children[left], second.children[right]))
        next_left, next_right = left + 1, right + 1
    return Tree(
        first.label,
        (*children, *first.children[next_left:], *second.children[next_right:]),
    )
