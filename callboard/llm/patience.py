"""Patience diff: align two sequences on the items that are unique in both."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Match = tuple[int, int]


def align(earlier: Sequence[Hashable], later: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matched items, ascending in both sequences.

    The common prefix and suffix are matched first. In between, the longest common subsequence of
    unique items provides the anchors, and the gaps between anchors are aligned in the same way.
    """
    matches: list[Match] = []
    gaps = [(range(len(earlier)), range(len(later)))]
    while gaps:
        left, right = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while left and right and earlier[left[end]] == later[right[end]]:
                matches.append((left[end], right[end]))
                left, right = left[rest], right[rest]
        unique_left, unique_right = _unique_positions(earlier, left), _unique_positions(
            later, right
        )
        common = [
            (i, unique_right[item])
            for item, i in unique_left.items()
            if item in unique_right
        ]
        if common:
            anchors = _longest_increasing_subsequence(common)
            matches += anchors
            bounds = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            ]
    return sorted(matches)


def _unique_positions(items: Sequence[Hashable], indices: range) -> dict[Hashable, int]:
    seen: dict[Hashable, int | None] = {}
    for i in indices:
        seen[items[i]] = None if items[i] in seen else i
    return {item: i for item, i in seen.items() if i is not None}


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Return a longest subsequence with increasing second indices, using patience sorting."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = [pile_tops[-1]]
    while predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
