"""Best-fit-decreasing bin packing, refined by a local search that swaps items between underfull bins."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]

# Swap types as (items out, items in): a move, a one-for-one swap, and two-for-one swaps in both directions.
SWAP_SIZES = ((0, 1), (1, 1), (2, 1), (1, 2))


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, into the fullest bin that can hold it."""
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_space_mask = 0  # Bit r is set if some bin has exactly r units free.
    for length in sorted(lengths, reverse=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_mask |= 1 << (free_space - length)
    return bins


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Swap items while that increases the sum of squared bin loads and the bin count exceeds its lower bound.

    Each pass visits the underfull bins from fullest to emptiest, filling each from the bins after it. Load only
    moves to the fuller of two bins, so the sum strictly increases and the search terminates.
    """
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_swap_pass(
        [items for items in bins if sum(items) < capacity], capacity
    ):
        bins = [items for items in bins if items]
    return bins


def _run_swap_pass(underfull: list[Bin], capacity: int) -> bool:
    underfull.sort(key=sum, reverse=True)
    candidates = _SwapCandidates()
    for bin_id, items in enumerate(underfull):
        candidates.add(bin_id, items)
    changed = False
    for bin_id, items in enumerate(underfull):
        subsets = candidates.withdraw(bin_id)
        while items and (swap := candidates.best_for(subsets, capacity - sum(items))):
            outgoing, other_id, incoming = swap
            candidates.withdraw(other_id)
            _move_items(outgoing, items, underfull[other_id])
            _move_items(incoming, underfull[other_id], items)
            candidates.add(other_id, underfull[other_id])
            subsets, changed = _subsets_by_total(items), True
    return changed


def _move_items(lengths: tuple[int, ...], source: Bin, target: Bin) -> None:
    for length in lengths:
        source.remove(length)
        target.append(length)


def _subsets_by_total(items: Bin) -> list[dict[int, tuple[int, ...]]]:
    """For subset sizes 0, 1 and 2, map each achievable total length to one subset with that total."""
    counts = Counter(items)
    pairs = [
        *combinations(counts, 2),
        *((length, length) for length, count in counts.items() if count > 1),
    ]
    return [
        {0: ()},
        {length: (length,) for length in counts},
        {sum(pair): pair for pair in pairs},
    ]


class _SwapCandidates:
    """Index of the single items and item pairs available for swapping, keyed by total length."""

    def __init__(self):
        self.subsets = {}
        self.holders = {1: defaultdict(dict), 2: defaultdict(dict)}
        self.totals = {
            1: 0,
            2: 0,
        }  # Bit t is set if some bin has a subset with total length t.

    def add(self, bin_id: int, items: Bin) -> None:
        self.subsets[bin_id] = _subsets_by_total(items)
        for size, bins_by_total in self.holders.items():
            for total in self.subsets[bin_id][size]:
                bins_by_total[total][bin_id] = None
                self.totals[size] |= 1 << total

    def withdraw(self, bin_id: int) -> list[dict]:
        for size, bins_by_total in self.holders.items():
            for total in self.subsets[bin_id][size]:
                del bins_by_total[total][bin_id]
                if not bins_by_total[total]:
                    self.totals[size] ^= 1 << total
        return self.subsets.pop(bin_id)

    def best_for(
        self, subsets: list[dict], free_space: int
    ) -> tuple[tuple, int, tuple] | None:
        """Return the swap that fills the most free space as (outgoing items, other bin, incoming items), if any."""
        best, gain = None, 0
        for n_out, n_in in SWAP_SIZES:
            for total_out, outgoing in subsets[n_out].items():
                total_in = (
                    self.totals[n_in] & ((2 << (total_out + free_space)) - 1)
                ).bit_length() - 1
                if total_in - total_out > gain:
                    other_id = next(reversed(self.holders[n_in][total_in]))
                    best = (outgoing, other_id, self.subsets[other_id][n_in][total_in])
                    gain = total_in - total_out
        return best
