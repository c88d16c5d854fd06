"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item, and branches only on
undominated completions. A branch is pruned when it wastes too much capacity to beat the incumbent. Incumbents come from
best-fit decreasing, run on all items at the start and on the remaining items whenever a branch reaches a new depth.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]

# Number of bin completions the search may evaluate before returning the incumbent.
SEARCH_BUDGET_PER_ITEM = 2
MIN_SEARCH_BUDGET = 5_000


def pack(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack item sizes into bins. Never worse than best-fit decreasing, and optimal if the search budget suffices."""
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"Every size must lie between 1 and {capacity}.")
    return _BinCompletionSearch(sizes, capacity).run()


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, in descending size order, to the fullest bin that can hold it."""
    bins, open_bins = [], []
    for size in sorted(sizes, reverse=True):
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx == len(open_bins):
            free_space, bin_idx = capacity, len(bins)
            bins.append([])
        else:
            free_space, bin_idx = open_bins.pop(best_fit_idx)
        bins[bin_idx].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_idx))
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Compute a lower bound on the bin count from the total item size plus unavoidable waste.

    Waste is the capacity in bins with a large item that would stay unused even if small items could be split.
    """
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carry = 0
    for free_space in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= free_space:
            carry += small_sizes.pop()
        waste = waste + max(0, free_space - carry)
        carry = max(0, carry - free_space)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int):
        self.capacity, self.total = capacity, sum(sizes)
        self.stock = Counter(sizes)
        self.in_stock = sorted(self.stock)
        self.incumbent = best_fit_decreasing(sizes, capacity)
        self.lower_bound = bin_count_lower_bound(sizes, capacity)
        self.effort = max(MIN_SEARCH_BUDGET, SEARCH_BUDGET_PER_ITEM * len(sizes))
        self.closed: list[Bin] = []
        self.waste = 0

    def run(self) -> list[Bin]:
        # Store only the number of branches explored at each level to keep memory usage low in deep searches.
        branch_counts, max_depth = [0], 0
        while branch_counts and len(self.incumbent) > self.lower_bound:
            next_bin = self._branch(branch_counts[-1])
            if next_bin:
                branch_counts[-1] += 1
                branch_counts.append(0)
                self._close(next_bin)
                continue
            if len(self.closed) > max_depth or not self.in_stock:
                max_depth = len(self.closed)
                candidate = self.closed + best_fit_decreasing(
                    self.stock.elements(), self.capacity
                )
                self.incumbent = min(self.incumbent, candidate, key=len)
            if self.effort <= 0 or not self.closed:
                break
            branch_counts.pop()
            self._reopen()
        return self.incumbent

    def _close(self, items: Bin) -> None:
        self.closed.append(items)
        self.waste += self.capacity - sum(items)
        self._take(items)

    def _reopen(self) -> None:
        items = self.closed.pop()
        self.waste -= self.capacity - sum(items)
        self._put_back(items)

    def _take(self, items: Bin) -> None:
        for size in items:
            self.stock[size] -= 1
            if not self.stock[size]:
                del self.in_stock[bisect_left(self.in_stock, size)]

    def _put_back(self, items: Bin) -> None:
        for size in items:
            if not self.stock[size]:
                insort(self.in_stock, size)
            self.stock[size] += 1

    def _branch(self, skip: int) -> Bin | None:
        """Return the next undominated bin containing the largest remaining item, skipping the first ``skip``.

        Return None if no such bin could beat the incumbent or the search budget is exhausted.
        """
        allowed_waste = (
            (len(self.incumbent) - 1) * self.capacity - self.total - self.waste
        )
        if not self.in_stock or allowed_waste < 0:
            return None
        largest, next_bin = self.in_stock[-1], None
        free_space = self.capacity - largest
        self._take((largest,))
        for completion in self._fillings(free_space, allowed_waste):
            self.effort -= 1
            if self.effort <= 0:
                break
            if not self._is_dominated(completion, free_space - sum(completion)):
                if not skip:
                    next_bin = (largest, *completion)
                    break
                skip -= 1
        self._put_back((largest,))
        return next_bin

    def _fillings(self, free_space: int, allowed_waste: int) -> Iterator[Bin]:
        """Yield all completions that fit in ``free_space`` and leave at most ``allowed_waste`` unused.

        The fullest come first. Ties favor those that avoid small items, which later bins need for an exact fit.
        """
        sizes = self.in_stock[: bisect_right(self.in_stock, free_space)][::-1]
        # Subset-sum bitsets: bit t of ``reachable[i]`` is set if items of the first i sizes can sum to t.
        reachable = [1]
        capacity_mask = (2 << free_space) - 1

        def find_subsets(target: int, num_sizes: int) -> Iterator[Bin]:
            if not target:
                yield ()
                return
            for size_idx in range(
                bisect_left(sizes, -target, key=int.__neg__), num_sizes
            ):
                size, sums = sizes[size_idx], reachable[size_idx]
                for count in range(1, min(self.stock[size], target // size) + 1):
                    sums |= reachable[size_idx] << count * size
                    if reachable[size_idx] >> target - count * size & 1:
                        for larger_items in find_subsets(
                            target - count * size, size_idx
                        ):
                            yield larger_items + (size,) * count
                if size_idx + 1 == len(reachable):
                    reachable.append(sums & capacity_mask)

        yield from find_subsets(free_space, len(sizes))
        for target in range(free_space - 1, max(free_space - allowed_waste, 0) - 1, -1):
            if reachable[-1] >> target & 1:
                yield from find_subsets(target, len(sizes))

    def _is_dominated(self, completion: Bin, slack: int) -> bool:
        """Check whether an excluded item could be added, or replace a smaller item or a subset of no greater sum."""
        used = Counter(completion)
        sums, multi_sums = set(), set()
        for size, count in used.items():
            multiples = range(size, size * count + 1, size)
            multi_sums.update(
                multiples[1:],
                (subtotal + multiple for subtotal in sums for multiple in multiples),
            )
            sums.update(multiples, multi_sums)
        size_ranges = [(size + 1, size + slack) for size in (0, *used)] + [
            (s, s + slack) for s in multi_sums
        ]
        return any(
            self.stock[size] > used[size]
            for min_size, max_size in size_ranges
            for size in self.in_stock[
                bisect_left(self.in_stock, min_size) : bisect_right(
                    self.in_stock, max_size
                )
            ]
        )
