"""Bin packing by linear grouping.

Large items are sorted into groups of equal cardinality and rounded up to the
largest of their group, so that only a few sizes are left.  For those the best
mix of configurations (which sizes share a bin) is a small linear programme.
The actual items then take the places of the rounded ones, and small items go
by best fit into whatever room that leaves.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np

GROUPS = (8, 96)
PER_BIN = 3  # an item is large if no more than this many of its size fit into a bin


class _Rooms:
    """Open bins by the room they have left; finds the tightest one that an item fits into."""

    def __init__(self, capacity: int):
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = 0  # bit r is set where a bin has room r

    def add(self, number: int, room: int) -> None:
        self.bins[room].append(number)
        self.open |= 1 << room

    def best_fit(self, size: int) -> tuple[int, int] | None:
        """Take out the bin with the least room for ``size``, and say how much room it had."""
        fitting = self.open >> size
        if not fitting:
            return None
        room = size + (fitting & -fitting).bit_length() - 1
        number = self.bins[room].pop()
        if not self.bins[room]:
            self.open ^= 1 << room
        return number, room


def configurations(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """All sets of up to PER_BIN rounded sizes that fit into a bin, as rows of counts by size."""
    found = []
    for count in range(1, PER_BIN + 1):
        chosen = np.array(list(combinations_with_replacement(range(len(sizes)), count)))
        chosen = chosen[sizes[chosen].sum(axis=1) <= capacity]
        rows = np.zeros((len(chosen), len(sizes)))
        np.add.at(rows, (np.arange(len(chosen))[:, None], chosen), 1)
        found.append(rows)
    return np.concatenate(found)


def best_mix(options: np.ndarray, demand: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """Configurations and how often to use each, with the fewest bins that hold ``demand`` items of each size.

    This is the simplex method on the bins' linear programme: the duals price
    every configuration, and the one that saves most enters the mix.
    """
    basis = np.eye(len(demand))  # a column for each configuration in use; at first a bin for each item
    amount = demand.astype(float)
    for _ in range(100 * len(demand)):
        prices = np.linalg.solve(basis.T, np.ones(len(demand)))
        worth = options @ prices
        best = int(worth.argmax())
        if worth[best] <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis, options[best])
        ratios = np.divide(amount, change, out=np.full(len(demand), np.inf), where=change > 1e-9)
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        amount = np.maximum(amount - step * change, 0)
        amount[leaving] = step
        basis[:, leaving] = options[best]
    return [(basis[:, i], amount[i]) for i in range(len(demand))]


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin (numbered from 0) of each item; items have sizes from 1 to ``capacity``.

    Coarse groups do best where small items fill what rounding wastes, fine ones
    where most items are large; the packing with fewer bins counts.
    """
    best = None
    for groups in GROUPS:
        bins = _pack(sizes, capacity, groups)
        if best is None or bins.max(initial=-1) < best.max(initial=-1):
            best = bins
        if (best.max(initial=-1) + 1) * capacity < sizes.sum() + capacity:  # no packing has fewer
            break
    return best


def _pack(sizes: np.ndarray, capacity: int, groups: int) -> np.ndarray:
    order = np.argsort(-sizes, kind="stable")
    large = order[sizes[order] > capacity // (PER_BIN + 1)]
    placed = np.full(len(sizes), -1, np.int64)
    rooms, bins = _Rooms(capacity), 0

    if len(large):
        grouped = np.array_split(large, min(groups, len(large)))
        rounded = np.array([sizes[group[0]] for group in grouped])
        waiting = [list(group[::-1]) for group in grouped]  # the largest is taken first
        for configuration, times in best_mix(configurations(rounded, capacity), np.array([len(g) for g in grouped])):
            members = np.repeat(np.arange(len(rounded)), configuration.astype(int))
            for _ in range(int(times + 1e-6)):
                room = capacity
                for group in members:
                    item = waiting[group].pop()
                    placed[item] = bins
                    room -= int(sizes[item])
                rooms.add(bins, room)
                bins += 1

    for item in order[placed[order] < 0].tolist():  # large ones that whole bins left over, then the small ones
        size = int(sizes[item])
        found = rooms.best_fit(size)
        if found is None:
            found = bins, capacity
            bins += 1
        number, room = found
        placed[item] = number
        rooms.add(number, room - size)
    return placed
