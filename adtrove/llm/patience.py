"""Patience diff: align the lines that are unique on both sides, then recurse into the gaps between them."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence

Match = tuple[int, int]


class Aligner:
    """Aligns `left` with other sequences. It is indexed once, so aligning a short sequence is cheap even if `left` is long."""

    def __init__(self, left: Sequence[Hashable]):
        self.ours = left
        self._places = defaultdict(list)
        for pos, line in enumerate(left):
            self._places[line].append(pos)

    def align(self, right: Sequence[Hashable]) -> list[Match]:
        """Return the (left, right) positions of the aligned lines, increasing on both sides."""
        left, matches = self.ours, []
        gaps = [(0, len(left), 0, len(right))]
        while gaps:
            left_start, left_end, right_start, right_end = gaps.pop()
            while (
                left_start < left_end
                and right_start < right_end
                and left[left_start] == right[right_start]
            ):
                matches.append((left_start, right_start))
                left_start = left_start + 1
                right_start = right_start + 1
            while (
                left_start < left_end
                and right_start < right_end
                and left[left_end - 1] == right[right_end - 1]
            ):
                left_end, right_end = left_end - 1, right_end - 1
                matches.append((left_end, right_end))
            if anchors := _longest_increasing_subsequence(
                self._unique_in_both(
                    left_start, left_end, right[right_start:right_end], right_start
                )
            ):
                matches += anchors
                for left_pos, right_pos in [*anchors, (left_end, right_end)]:
                    if left_start < left_pos and right_start < right_pos:
                        gaps.append((left_start, left_pos, right_start, right_pos))
                    left_start = left_pos + 1
                    right_start = right_pos + 1
        return sorted(matches)

    def block_around(self, match: Match, right: Sequence[Hashable]) -> slice:
        """Expand `match` to the longest block common to both sides, and return its slice of the left sequence."""
        start, offset = match[0], match[1] - match[0]
        end = start + 1
        while (
            min(start, start + offset) > 0
            and self.ours[start - 1] == right[start + offset - 1]
        ):
            start -= 1
        while (
            end < min(len(self.ours), len(right) - offset)
            and self.ours[end] == right[end + offset]
        ):
            end += 1
        return slice(start, end)

    def _unique_in_both(
        self,
        left_start: int,
        left_end: int,
        right: Sequence[Hashable],
        right_start: int,
    ) -> Iterator[Match]:
        counts = Counter(right)
        for right_pos, line in enumerate(right, right_start):
            if counts[line] == 1 and (left_positions := self._places.get(line)):
                first = bisect_left(left_positions, left_start)
                if bisect_left(left_positions, left_end) - first == 1:
                    yield left_positions[first], right_pos


def align_around_anchors(
    anchors: Iterable[Match],
    left: Mapping[int, Hashable],
    right: Mapping[int, Hashable],
) -> list[int]:
    """Return the `left` positions of lines that align before, between and after `anchors`. Both sides map position to line."""
    anchor_chain = _longest_increasing_subsequence(
        sorted(set(anchors), key=lambda match: (match[1], -match[0]))
    )
    gaps, aligned = defaultdict(lambda: ({}, {})), []
    for side, lines in enumerate((left, right)):
        bounds = [match[side] for match in anchor_chain]
        for pos in sorted(lines.keys() - bounds):
            gaps[bisect_left(bounds, pos)][side][pos] = lines[pos]
    for left_gap, right_gap in gaps.values():
        common = set(left_gap.values()) & set(right_gap.values())
        positions = [pos for pos, line in left_gap.items() if line in common]
        aligner = Aligner([left[pos] for pos in positions])
        aligned += [
            positions[i]
            for i, _ in aligner.align(
                [line for line in right_gap.values() if line in common]
            )
        ]
    return aligned


def _longest_increasing_subsequence(matches: Iterable[Match]) -> list[Match]:
    """Return the longest increasing subsequence of `matches`, using patience sorting."""
    pile_tops, predecessors = [], {}
    for match in matches:
        pile = bisect_left(pile_tops, match)
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = []
    match = pile_tops[-1] if pile_tops else None
    while match:
        subsequence.append(match)
        match = predecessors[match]
    return subsequence[::-1]
