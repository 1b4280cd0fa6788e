"""Bin packing for a bounded set of items, using bin completion (Korf, 2002; Fukunaga and Korf, 2007).

The branch-and-bound search fills one bin at a time, starting from the largest remaining item. It considers only
undominated completions and prunes a branch once its waste rules out improving on the incumbent solution, which
is initialized with best-fit decreasing.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

MAX_STEPS = 300_000

# Number of bin completions generated per batch. Each batch is explored in order of increasing waste.
_BRANCH_BATCH_SIZE = 16

Bin = list[int]


class Packing(NamedTuple):
    """The item sizes in each bin, and whether the number of bins is proven optimal."""

    bins: list[Bin]
    optimal: bool


def pack(sizes: Sequence[int], capacity: int, max_steps: int = MAX_STEPS) -> Packing:
    """Pack items with sizes from 1 to ``capacity`` into bins.

    After ``max_steps``, the current branch is completed with best-fit decreasing, and the better of that solution
    and the incumbent is returned.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin it fits in."""
    bins: list[Bin] = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(residuals, (size, 0))
        if idx == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_idx = residuals.pop(idx)
        bins[bin_idx].append(size)
        insort(residuals, (residual - size, bin_idx))
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute a lower bound from the total size plus the space beside large items that small items cannot fill."""
    small_sizes = sorted(size for size in sizes if 2 * size <= capacity)
    prefix_sums = [0, *accumulate(small_sizes)]
    residuals = sorted(capacity - size for size in sizes if 2 * size > capacity)
    waste_bounds = (
        available - prefix_sums[bisect_right(small_sizes, residual)]
        for residual, available in zip(residuals, accumulate(residuals))
    )
    return -(-(sum(sizes) + max(0, max(waste_bounds, default=0))) // capacity)


class _BinCompletionSearch:
    """Depth-first search that uses an explicit stack, because its depth equals the number of bins."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._total = sum(sizes)
        self._steps = max_steps
        self._best = best_fit_decreasing(sizes, capacity)
        self._floor = bin_count_lower_bound(sizes, capacity)
        self._left = sorted(sizes)
        self._counts = Counter(sizes)
        self._present = sum(1 << size for size in self._counts)
        self._bins: list[Bin] = []
        self._waste = 0

    def run(self) -> Packing:
        stack = [self._branch()]
        while stack and len(self._best) > self._floor:
            if next(stack[-1], False):
                if self._left:
                    stack.append(self._branch())
                else:
                    self._best = list(self._bins)
            elif self._steps > 0:
                stack.pop()
            else:
                self._best = min(
                    self._best,
                    self._bins + best_fit_decreasing(self._left, self._capacity),
                    key=len,
                )
                break
        return Packing(self._best, len(self._best) == self._floor or self._steps > 0)

    @property
    def _spare(self) -> int:
        """The remaining waste budget for a packing with one bin fewer than the incumbent."""
        return (len(self._best) - 1) * self._capacity - self._total - self._waste

    def _branch(self) -> Iterator[bool]:
        """Apply each candidate completion of the next bin in turn, backtracking when resumed."""
        largest = self._left[-1]
        self._take([largest])
        for waste, completion in _order_by_waste(
            self._fillings(self._capacity - largest)
        ):
            if waste <= self._spare and self._steps > 0:
                self._take(completion)
                self._bins.append([largest, *completion])
                self._waste += waste
                yield True
                self._waste -= waste
                self._bins.pop()
                self._put_back(completion)
        self._put_back([largest])

    def _fillings(self, residual: int) -> Iterator[tuple[int, Bin]]:
        """Yield ``(waste, completion)`` for each undominated completion that fits ``residual`` and the waste budget."""
        remaining, selected = self._left, []
        idx = bisect_right(remaining, residual) - 1
        if idx < 0:
            yield residual, []
        while self._steps > 0 and (idx >= 0 or selected):
            self._steps -= 1
            if idx < 0:
                last_idx = selected.pop()
                residual += remaining[last_idx]
                idx = bisect_left(remaining, remaining[last_idx], 0, last_idx) - 1
                continue
            selected.append(idx)
            residual -= remaining[idx]
            idx = bisect_right(remaining, residual, 0, idx) - 1
            if idx < 0 and residual <= self._spare:
                completion = [remaining[i] for i in selected]
                self._steps -= len(completion)
                if not self._is_dominated(completion, residual):
                    yield residual, completion

    def _is_dominated(self, completion: Bin, residual: int) -> bool:
        """Check whether an unused item could be added, or replace some selected items without increasing waste.

        Sets of sizes and subset sums are represented as integer bitsets.
        """
        subset_sums = 1
        multi_item_sums = 0
        unused_sizes = self._present
        for size in completion:
            multi_item_sums |= (subset_sums - 1) << size
            subset_sums |= subset_sums << size
        for size, used_count in Counter(completion).items():
            if used_count == self._counts[size]:
                unused_sizes ^= 1 << size
        improving_sizes = subset_sums << 1 if residual else 0
        max_shift = 1
        while max_shift < residual:
            shift = min(max_shift, residual - max_shift)
            improving_sizes |= improving_sizes << shift
            max_shift += shift
        return bool(unused_sizes & (improving_sizes | multi_item_sums))

    def _take(self, sizes: Bin) -> None:
        for size in sizes:
            del self._left[bisect_right(self._left, size) - 1]
            self._counts[size] -= 1
            if not self._counts[size]:
                self._present ^= 1 << size

    def _put_back(self, sizes: Bin) -> None:
        for size in sizes:
            insort(self._left, size)
            self._counts[size] += 1
            self._present |= 1 << size


def _order_by_waste(
    completions: Iterator[tuple[int, Bin]],
) -> Iterator[tuple[int, Bin]]:
    """Sort completions by waste in small batches. A zero-waste completion flushes the batch immediately."""
    batch = []
    for waste, completion in completions:
        batch.append((waste, completion))
        if not waste or len(batch) == _BRANCH_BATCH_SIZE:
            yield from sorted(batch, key=lambda entry: entry[0])
            batch = []
    yield from sorted(batch, key=lambda entry: entry[0])
