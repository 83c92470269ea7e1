"""Minimum bin slack packing: fill one bin at a time as fully as the remaining items allow."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence


def pack_bins(lengths: Iterable[int], capacity: int) -> Iterator[list[int]]:
    """Yield the item lengths in each bin. Lengths must be between 1 and ``capacity``.

    Each bin starts with the longest remaining item, so that hard-to-fit items are placed early.
    """
    counts = Counter(lengths)
    remaining = sorted(counts)
    while remaining:
        longest = remaining[-1]
        counts[longest] -= 1
        selected = solve_subset_sum(counts, remaining, capacity - longest)
        counts.subtract(selected)
        for length in {longest, *selected}:
            if not counts[length]:
                del remaining[bisect_right(remaining, length) - 1]
        yield [longest, *selected]


def solve_subset_sum(
    counts: Mapping[int, int], lengths: Sequence[int], capacity: int
) -> list[int]:
    """Return the lengths with the largest sum not exceeding ``capacity``, longest first.

    Uses subset-sum dynamic programming on a bitset: bit ``s`` is set if the lengths tried so far
    can sum to ``s``. The sorted ``lengths`` are tried in descending order and the search stops at
    an exact fit, which saves short items for the gaps that only they can fill.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        history.append((length, reachable))
        # Binary splitting: groups of 1, 2, 4, ... can be combined into any number of copies.
        copies = min(counts[length], capacity // length)
        group_size = 1
        while copies:
            group_size = min(group_size, copies)
            reachable |= (reachable << (group_size * length)) & capacity_mask
            copies = copies - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, []
    while total:
        length, prev_reachable = history.pop()
        while not (prev_reachable >> total) & 1:
            selected.append(length)
            total -= length
    return selected[::-1]
