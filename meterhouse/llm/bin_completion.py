"""Bin completion, based on Korf, "An improved algorithm for optimal bin packing" (2003).

The search fills one bin at a time, starting from the largest remaining item, and tries only
undominated completions, fullest first. A branch is pruned once it wastes too much space to use
fewer bins than the best solution so far. Best-fit decreasing provides the initial solution.

Equal-sized items are interchangeable, so a bin is a tuple of sizes and the remaining items are
stored as a count per size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

Bin = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin that can hold it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return [tuple(items) for items in bins]


def complete_bins(sizes: Sequence[int], capacity: int, effort: int) -> list[Bin]:
    """Return the best packing within ``effort`` completions; optimal if the search finishes."""
    best, total_size = best_fit_decreasing(sizes, capacity), sum(sizes)
    state = _SearchState(sizes, capacity, effort)
    path: list[Bin] = []
    candidate_stack: list[Iterator[Bin]] = []
    packed_size = 0

    def get_waste_budget() -> int:
        return (len(best) - 1 - len(path)) * capacity - (total_size - packed_size)

    while state.effort > 0 and (len(best) - 1) * capacity >= total_size:
        if packed_size == total_size and len(path) < len(best):
            best = list(path)
            candidate_stack.append(iter(()))
            continue
        if len(candidate_stack) == len(path):
            candidate_stack.append(
                state.bins(path[-1][0] if path else capacity, get_waste_budget())
            )
        items = next(candidate_stack[-1], None)
        if items is not None and capacity - sum(items) <= get_waste_budget():
            path.append(items)
            packed_size += state.change(items, -1)
        elif path:
            candidate_stack.pop()
            packed_size -= state.change(path.pop(), +1)
        else:
            break
    return best


class _SearchState:
    """Tracks the unpacked items and the remaining search budget (``effort``)."""

    def __init__(self, sizes: Sequence[int], capacity: int, effort: int) -> None:
        self._capacity, self.effort = capacity, effort
        self._counts = [0] * (capacity + 1)
        self.change(sizes, +1)

    def change(self, items: Sequence[int], delta: int) -> int:
        """Adjust each item's count by ``delta`` and return the items' total size."""
        for size in items:
            self._counts[size] += delta
        return sum(items)

    def bins(self, max_size: int, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest item, fullest first.

        The item counts must be the same each time the generator resumes.
        """
        largest = next(size for size in range(max_size, 0, -1) if self._counts[size])
        free_space = self._capacity - largest
        self.effort -= 1
        if free_space == 0 or self._has((largest, free_space)):
            yield (largest, free_space) if free_space else (largest,)
            return
        # Exact two-item completions are cheap to find. Try even splits first to save small items.
        for smaller in range(free_space // 2, max(free_space - largest - 1, 0), -1):
            if self._counts[smaller] and self._has(
                items := (largest, free_space - smaller, smaller)
            ):
                self.effort -= 1
                yield items

        subset_sums = _SubsetSums(
            [n - (size == largest) for size, n in enumerate(self._counts[:free_space])]
        )
        for waste in range(min(max_waste, free_space) + 1):
            for completion in subset_sums.subsets(free_space - waste):
                self.effort -= 1
                if self.effort < 0:
                    return
                if (waste or len(completion) > 2) and not self._is_dominated(
                    largest, completion, waste
                ):
                    yield (largest, *completion)

    def _has(self, items: Bin) -> bool:
        return all(self._counts[size] >= items.count(size) for size in items)

    def _is_dominated(self, largest: int, completion: Bin, waste: int) -> bool:
        """Check if an unused item fits in place of a smaller one, or several no larger in total."""
        single_item_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        for size in range(1, self._capacity - largest + 1):
            if self._counts[size] and self._counts[size] > completion.count(size) + (
                size == largest
            ):
                replaceable = (
                    multi_item_sums & (2 << size) - 1
                    | single_item_sums & (1 << size) - 1
                )
                if replaceable >> max(size - waste, 0):
                    return True
        return False


class _SubsetSums:
    """Bitsets of reachable subset sums up to ``len(counts)``, used to prune infeasible branches."""

    def __init__(self, counts: list[int]) -> None:
        self._sizes = [size for size, count in enumerate(counts) if count]
        self._counts = [counts[size] for size in self._sizes]
        self._reachable = [totals := 1]
        range_mask = (2 << len(counts)) - 1
        for size, count in zip(self._sizes, self._counts, strict=True):
            for _ in range(min(count, len(counts) // size)):
                totals |= totals << size & range_mask
            self._reachable.append(totals)

    def subsets(self, total: int, num_sizes: int | None = None) -> Iterator[Bin]:
        """Yield subsets summing to ``total`` from the ``num_sizes`` smallest sizes, largest first."""
        if total == 0:
            yield ()
            return
        for size_index in reversed(
            range(bisect_right(self._sizes, total, hi=num_sizes))
        ):
            if not self._reachable[size_index + 1] >> total & 1:
                return
            size = self._sizes[size_index]
            for n in range(min(self._counts[size_index], total // size), 0, -1):
                for rest in self.subsets(total - n * size, size_index):
                    yield (size,) * n + rest
