"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", 2002).

A branch-and-bound search fills one bin at a time, starting from the largest remaining item and
branching only on undominated completions. Best fit decreasing provides the initial solution.
Branches that waste too much capacity to improve on the current best solution are pruned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

STEPS_PER_ITEM = 100
MIN_STEPS = 200_000

Bin = tuple[int, ...]


def pack(
    sizes: Sequence[int], capacity: int, steps_per_item: int = STEPS_PER_ITEM
) -> list[Bin]:
    """Pack item sizes, each from 1 to ``capacity``, into as few bins as the search can find.

    The result is optimal if the search finishes within its step budget, and is never worse than
    best fit decreasing.
    """
    best = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    total_size = sum(sizes)
    remaining = _RemainingItems(
        sizes, capacity, max(MIN_STEPS, steps_per_item * len(sizes))
    )
    packed_bins: list[Bin] = []
    branches: list[Iterator[Bin]] = []
    total_waste = 0
    while len(best) > min_bins and remaining.steps_left > 0:
        waste_budget = (len(best) - 1) * capacity - total_size - total_waste
        if len(branches) == len(packed_bins):
            branches.append(remaining.completions(waste_budget))
        candidate = next(branches[-1], None) if waste_budget >= 0 else None
        if candidate and capacity - sum(candidate) <= waste_budget:
            remaining.remove(candidate)
            packed_bins.append(candidate)
            total_waste += capacity - sum(candidate)
            if not remaining.present:
                best = list(packed_bins)
        elif packed_bins:
            branches.pop()
            remaining.add(packed_bins[-1])
            total_waste -= capacity - sum(packed_bins.pop())
        else:
            break
    return (
        min(
            best,
            packed_bins + best_fit_decreasing(remaining.sizes(), capacity),
            key=len,
        )
        if packed_bins
        else best
    )


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin it fits in."""
    bins: list[list[int]] = []
    bins_by_residual: list[list[list[int]]] = [[] for _ in range(capacity)]
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << residual - size
    return [tuple(items) for items in bins]


def lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the bin count, allowing for unavoidable waste next to large items."""
    counts = Counter(sizes)
    waste = carry = 0
    for residual in range(1, (capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste += max(0, -carry)
        carry = max(0, carry)
    return -(-(sum(counts.elements()) + waste) // capacity)


class _RemainingItems:
    """Items not yet assigned to a bin. Sets of sizes and subset sums are integer bitsets."""

    def __init__(self, sizes: Iterable[int], capacity: int, steps: int):
        self.capacity, self.steps_left = capacity, steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self.add(sizes)

    def add(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self.counts[size] += 1
            self.present |= 1 << size

    def remove(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.present ^= 1 << size

    def sizes(self) -> list[int]:
        return [size for size, count in enumerate(self.counts) for _ in range(count)]

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest item, fullest first."""
        largest = self.present.bit_length() - 1
        residual = self.capacity - largest
        counts = self.counts[: residual + 1]
        if largest <= residual:
            counts[largest] -= 1
        if counts[residual]:
            yield largest, residual
            return
        for subset in self._fillings(counts, residual, max_waste):
            if not self._is_dominated(largest, subset):
                yield largest, *subset

    def _fillings(
        self, counts: list[int], residual: int, max_waste: int
    ) -> Iterator[Bin]:
        """Yield subsets that fill the residual capacity to within ``max_waste``, least waste first.

        Balanced pairs come first, as they preserve the small items needed to fill later bins.
        """
        for smaller in range(residual // 2, 0, -1):
            if (
                counts[smaller] > (2 * smaller == residual)
                and counts[residual - smaller]
            ):
                self.steps_left -= 1
                yield residual - smaller, smaller

        sizes = [size for size in range(1, residual + 1) if counts[size]]
        subset_sums = [1]
        capacity_mask = (2 << residual) - 1
        for size in sizes:
            reachable = subset_sums[-1]
            for _ in range(min(counts[size], residual // size)):
                reachable |= reachable << size & capacity_mask
            subset_sums.append(reachable)
        self.steps_left -= len(sizes) // 4

        def iter_subsets(target: int, n_sizes: int) -> Iterator[Bin]:
            if not target:
                yield ()
                return
            for i in reversed(range(n_sizes)):
                if sizes[i] > target:
                    continue
                self.steps_left -= 1
                if self.steps_left <= 0 or not subset_sums[i + 1] >> target & 1:
                    return
                for n_copies in range(min(counts[sizes[i]], target // sizes[i]), 0, -1):
                    if (
                        subset_sums[i] >> (remainder := target - n_copies * sizes[i])
                        & 1
                    ):
                        yield from (
                            (sizes[i],) * n_copies + tail
                            for tail in iter_subsets(remainder, i)
                        )

        for target in range(residual, max(residual - max_waste, 0) - 1, -1):
            if subset_sums[-1] >> target & 1:
                subsets = iter_subsets(target, len(sizes))
                yield from (
                    subset
                    for subset in subsets
                    if target < residual or len(subset) != 2
                )

    def _is_dominated(self, largest: int, subset: Bin) -> bool:
        """Check whether an excluded item could be added, or replace items of no greater total size."""
        waste = self.capacity - largest - sum(subset)
        self.remove((largest, *subset))
        excluded_sizes = self.present
        self.add((largest, *subset))
        item_sizes = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= (multi_item_sums | item_sizes) << size
            item_sizes |= 1 << size
        dominating_sizes, width = multi_item_sums, 1
        if waste:
            dominating_sizes |= (multi_item_sums | item_sizes | 1) << 1
        while width < waste:
            dominating_sizes |= dominating_sizes << min(width, waste - width)
            width *= 2
        self.steps_left -= 4 + len(subset)
        return bool(dominating_sizes & excluded_sizes)
