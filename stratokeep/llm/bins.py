"""Bin packing for one bounded group of items: best-fit decreasing, then swap-based local search."""

import bisect
from itertools import combinations

import numpy as np

type Bin = list[int]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin that has room for it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect.bisect_left(open_bins, (size, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_idx = open_bins.pop(position)
        bins[bin_idx].append(size)
        if free_space > size:
            bisect.insort(open_bins, (free_space - size, bin_idx))
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Reduce the bin count with swaps between underfull bins that raise the sum of squared loads.

    Each bin contributes up to two items, which covers moves, one-for-one and two-for-one swaps.
    Each swap makes one bin fuller and the other lighter, concentrating free space in a few bins
    until they are empty. The search stops at a lower bound on the bin count or when no swap
    improves the objective. It always terminates because the objective is a bounded integer that
    increases with every pass.
    """
    bins = [list(items) for items in bins]
    sizes = [size for items in bins for size in items]
    lower_bound = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    while len(bins) > lower_bound:
        underfull = sorted((items for items in bins if sum(items) < capacity), key=sum)
        if not _run_exchange_pass(underfull, capacity):
            break
        bins = [items for items in bins if items]
    return bins


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Shift load from each bin, lightest first, to later bins, and return whether any changed.

    Each bin is the target of at most one swap per pass.
    """
    candidates = [
        (bin_idx, total, items)
        for bin_idx, bin_items in enumerate(bins)
        for total, items in _subsets_by_total(bin_items).items()
    ]
    bin_indices, totals = (
        np.array([entry[field] for entry in candidates]) for field in (0, 1)
    )
    loads = np.array([sum(items) for items in bins])[bin_indices]
    # Maximum size a bin can accept in exchange for each candidate subset; 0 marks it as stale.
    limits = totals + capacity - loads
    bin_offsets = np.searchsorted(bin_indices, np.arange(len(bins) + 1))
    changed = False
    for source_idx, source in enumerate(bins[:-1]):
        remaining = slice(bin_offsets[source_idx + 1], None)
        while source:
            source_subsets = _subsets_by_total(source)
            source_totals = np.zeros(capacity + 1, np.int64)
            source_totals[list(source_subsets)] = list(source_subsets)
            outgoing_totals = np.maximum.accumulate(source_totals)[limits[remaining]]
            load_deltas = np.maximum(outgoing_totals - totals[remaining], 0)
            gains = 2 * load_deltas * (loads[remaining] - sum(source) + load_deltas)
            best = gains.argmax()
            if gains[best] <= 0:
                break
            target_idx, _, incoming_items = candidates[remaining.start + best]
            _move_items(source_subsets[outgoing_totals[best]], source, bins[target_idx])
            _move_items(incoming_items, bins[target_idx], source)
            limits[bin_offsets[target_idx] : bin_offsets[target_idx + 1]] = 0
            changed = True
    return changed


def _subsets_by_total(items: Bin) -> dict[int, tuple[int, ...]]:
    """Map each possible sum of up to two items to the smallest subset with that sum."""
    ordered = sorted(items)
    candidates = ordered[:2] + [
        size for prior, size in zip(ordered, ordered[2:]) if prior != size
    ]
    return {
        sum(subset): subset for k in (2, 1, 0) for subset in combinations(candidates, k)
    }


def _move_items(items: tuple[int, ...], source: Bin, target: Bin) -> None:
    for size in items:
        source.remove(size)
        target.append(size)
