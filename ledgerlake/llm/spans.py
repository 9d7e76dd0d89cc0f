"""Spans of characters in a text."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate


def overlap_test(spans: Sequence[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A function that tells whether (start, end) overlaps one of `spans`, which are sorted by start.

    Each call is one binary search, so long texts with many spans stay cheap.
    """
    starts = [start for start, _ in spans]
    reach = list(accumulate((end for _, end in spans), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start
    return overlaps
