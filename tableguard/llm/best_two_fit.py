"""Best-two-fit bin packing (Friesen and Langston, 1991) over a histogram of item lengths.

Items of equal length are interchangeable, so each packing pattern is computed once and repeated
while enough items remain. This produces the same bins as packing items individually, in a number
of steps that depends on the capacity rather than the number of items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A bin layout repeated ``bins`` times. ``items`` maps length to count, longest first."""

    items: dict[int, int]
    bins: int


def pack_best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns for ``counts``, the item count per length from 1 to ``capacity``.

    Each pattern either exhausts a length, or at least halves its count and leaves too few items for
    another such bin. The number of patterns is therefore ``O(capacity * log2(capacity))``.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    while remaining.any():
        items, free_space = _fill_greedily(remaining, capacity)
        needed, smallest = items.copy(), min(items)
        # Never swap out a bin's only item: it is the longest remaining, so the hardest to place.
        if free_space and items.total() > 1:
            available = remaining.copy()
            available[list(items)] -= list(items.values())
            pair = _find_best_fit_pair(available, free_space + smallest)
            if sum(pair) > smallest:
                needed.update(pair)
                items = needed - Counter([smallest])
        bins = 1 + min(
            int(remaining[length] - needed[length]) // n for length, n in items.items()
        )
        remaining[list(items)] -= [n * bins for n in items.values()]
        yield PackingPattern(dict(sorted(items.items(), reverse=True)), bins)


def _fill_greedily(remaining: np.ndarray, free_space: int) -> tuple[Counter, int]:
    """Repeatedly add the longest item that fits. Return the item counts and the unused space."""
    lengths = np.flatnonzero(remaining)
    items = Counter()
    limit = free_space
    while n_candidates := np.searchsorted(lengths, limit, side="right"):
        length = int(lengths[n_candidates - 1])
        items[length] = min(int(remaining[length]), free_space // length)
        free_space -= items[length] * length
        limit = min(free_space, length - 1)
    return items, free_space


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the lengths of the two items that best fill ``free_space``, or ``[]`` if no pair fits.

    Ties go to the most balanced pair, which saves short items for later bins.
    """
    longer = np.flatnonzero(remaining[:free_space])
    limits = np.minimum(free_space - longer, longer - (remaining[longer] < 2))
    n_candidates = np.searchsorted(longer, limits, side="right")
    if not n_candidates.any():
        return []
    shorter = longer[n_candidates - 1]
    best = np.argmax(np.where(n_candidates > 0, longer + shorter, 0))
    return [int(longer[best]), int(shorter[best])]
