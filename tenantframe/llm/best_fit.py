"""Best-fit decreasing bin packing over a histogram of item lengths.

Items of equal length are interchangeable, as are identically filled bins. Each step therefore places a whole
run of items, and the plan size depends on the capacity rather than the number of items. The resulting bins
match those of standard item-by-item best-fit decreasing.
"""

from collections.abc import Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """Placement of items ``first_item`` to ``last_item`` (1-based, by descending length), ``per_bin`` items per bin.

    The items fill consecutive bins starting at ``first_bin``, beginning at offset ``used`` within each bin.
    """

    length: int
    first_item: int
    last_item: int
    per_bin: int
    first_bin: int
    used: int


class OpenBins:
    """Bin ranges indexed by remaining capacity, with a segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._roomiest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[range]] = {}

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, or None, in O(log capacity) time."""
        if self._roomiest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._roomiest[2 * node] < length)
        return node - self._leaves

    def put(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._bins.setdefault(free_space, []).append(bins)
            self._refresh(free_space)

    def take(self, free_space: int) -> range:
        bins = self._bins[free_space].pop()
        self._refresh(free_space)
        return bins

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._roomiest[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._roomiest[node] = max(
                self._roomiest[2 * node], self._roomiest[2 * node + 1]
            )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Place ``counts[length]`` items of each length, longest first, each in the fullest bin that fits it."""
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must lie between 1 and {capacity}")
    open_bins = OpenBins(capacity)
    runs = []
    num_placed = 0
    num_bins = 0
    for length, num_pending in sorted(counts.items(), reverse=True):
        while num_pending:
            best_fit = open_bins.tightest(length)
            free_space = best_fit or capacity
            # Once a bin receives an item, it remains the best fit until no more items of this length fit.
            per_bin = min(free_space // length, num_pending)
            bins_needed = num_pending // per_bin
            if best_fit:
                bins = open_bins.take(free_space)
            else:
                bins = range(num_bins, num_bins + bins_needed)
                num_bins = num_bins + bins_needed
            run_size = len(bins[:bins_needed]) * per_bin
            runs.append(
                PlacementRun(
                    length,
                    num_placed + 1,
                    num_placed + run_size,
                    per_bin,
                    bins[0],
                    capacity - free_space,
                )
            )
            open_bins.put(free_space, bins[bins_needed:])
            open_bins.put(free_space - per_bin * length, bins[:bins_needed])
            num_placed = num_placed + run_size
            num_pending = num_pending - run_size
    return runs
