"""How many documents of each length go together into sequences of fixed capacity.

The plan works on the histogram of lengths, so its size and time depend on the capacity and not on the
number of documents. Large lengths are sorted, cut into groups of equal cardinality and rounded up to
their group's largest; with so few sizes, the best mix of configurations (which sizes share a sequence)
is a small linear programme, solved by column generation. Then actual documents take the places of the
rounded sizes, and what is left, with all small documents, goes best-fit into the space that remains.
"""

from __future__ import annotations

from collections import defaultdict, deque
from dataclasses import dataclass, field

import numpy as np

#: Groups of large lengths, and the fractions of the capacity tried as the largest small length.
GROUPS, SMALL = 24, (1 / 4, 1 / 2)


@dataclass
class Plan:
    """Placements: documents ``rank .. rank + sequences * each`` of a length fill ``each`` places, from
    ``offset`` on, in every one of the ``sequences`` from ``first`` on."""

    capacity: int
    sequences: int = 0
    rows: list[tuple[int, int, int, int, int]] = field(default_factory=list)  # length, rank, each, first, offset
    taken: dict[int, int] = field(default_factory=lambda: defaultdict(int))

    def place(self, length: int, each: int, first: int, sequences: int, offset: int) -> None:
        self.rows.append((length, self.taken[length], each, first, offset))
        self.taken[length] += each * sequences

    def open(self, sequences: int) -> int:
        self.sequences += sequences
        return self.sequences - sequences


def best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How often each size occurs in the most valuable sequence (an unbounded knapsack)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        totals = np.where(sizes <= room, best[np.maximum(room - sizes, 0)] + values, -1)
        k = int(totals.argmax())
        best[room], choice[room] = (totals[k], k) if totals[k] > best[room - 1] else (best[room - 1], -1)
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 400) -> list[tuple[np.ndarray, float]]:
    """Configurations and how many sequences each gets, fractions included, so that few are needed."""
    basis = np.diag((capacity // sizes).astype(float))
    amounts = demand / np.diag(basis)
    for _ in range(rounds):
        inverse = np.linalg.inv(basis)
        column = best_configuration(sizes, inverse.sum(axis=0), capacity)
        if inverse.sum(axis=0) @ column <= 1 + 1e-7:
            break
        change = inverse @ column
        ratios = np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf)
        leaving = int(ratios.argmin())
        amounts = np.maximum(amounts - ratios[leaving] * change, 0)
        amounts[leaving] = ratios[leaving]
        basis[:, leaving] = column
    return list(zip(basis.T, amounts))


def plan_sequences(histogram: dict[int, int], capacity: int) -> Plan:
    """Plan all documents of ``histogram`` (length: count), none longer than ``capacity``.

    Which lengths should count as small depends on how many there are to fill gaps, so several borders
    are tried and the plan with the fewest sequences stays.
    """
    return min((_plan(histogram, capacity, small) for small in SMALL), key=lambda plan: plan.sequences)


def _plan(histogram: dict[int, int], capacity: int, small: float) -> Plan:
    plan, left = Plan(capacity), {k: n for k, n in histogram.items() if n and k < capacity}
    if histogram.get(capacity):
        plan.place(capacity, 1, plan.open(histogram[capacity]), histogram[capacity], 0)
    spaces: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: (first sequence, sequences)
    large = sorted((k for k in left if k > small * capacity), reverse=True)
    if large:
        _place_large(plan, left, large, spaces)
    for length in sorted(left, reverse=True):
        count = left[length]
        for room in range(length, capacity + 1):
            while count and spaces.get(room):
                first, sequences = spaces[room].pop()
                count = _fill(plan, spaces, length, count, room, first, sequences)
        if count:
            sequences = -(-count // (capacity // length))
            _fill(plan, spaces, length, count, capacity, plan.open(sequences), sequences)
    return plan


def _place_large(plan: Plan, left: dict[int, int], large: list[int], spaces: dict) -> None:
    """Replace the rounded sizes of the best configurations by documents, longest first."""
    total = sum(left[k] for k in large)
    groups: list[deque] = []
    seen = 0
    for length in large:
        group = seen * GROUPS // total
        while len(groups) <= group:
            groups.append(deque())
        groups[group].append([length, left[length]])
        seen += left[length]
    groups = [g for g in groups if g]
    sizes = np.array([g[0][0] for g in groups])
    demand = np.array([float(sum(n for _, n in g)) for g in groups])
    for counts, amount in configurations(sizes, demand, plan.capacity):
        places = [g for g, n in zip(groups, counts) for _ in range(int(n))]
        remaining = int(amount + 1e-6)
        while remaining and places:
            # As many sequences as can hold the same actual lengths.
            wanted = defaultdict(int)
            for group in places:
                wanted[id(group)] += 1
            same = min(remaining, *(g[0][1] // wanted[id(g)] if g else 0 for g in places))
            if same:
                first, offset = plan.open(same), 0
                for group in places:
                    length = group[0][0]
                    plan.place(length, 1, first, same, offset)
                    group[0][1] -= same
                    left[length] -= same
                    offset += length
                spaces[plan.capacity - offset].append((first, same))
                remaining -= same
            elif not _place_one(plan, left, places, spaces):
                break
            else:
                remaining -= 1
            for group in groups:
                while group and not group[0][1]:
                    group.popleft()


def _place_one(plan: Plan, left: dict[int, int], places: list[deque], spaces: dict) -> bool:
    """One sequence whose places in a group take documents of different lengths."""
    if any(sum(n for _, n in g) < sum(g is other for other in places) for g in places):
        return False
    first, offset = plan.open(1), 0
    for group in places:
        while not group[0][1]:
            group.popleft()
        length = group[0][0]
        plan.place(length, 1, first, 1, offset)
        group[0][1] -= 1
        left[length] -= 1
        offset += length
    spaces[plan.capacity - offset].append((first, 1))
    return True


def _fill(plan: Plan, spaces: dict, length: int, count: int, room: int, first: int, sequences: int) -> int:
    """Put documents of a length into equal spaces, as many to each as fit; returns how many are left."""
    each, offset = room // length, plan.capacity - room
    full = min(sequences, count // each)
    if full:
        plan.place(length, each, first, full, offset)
        spaces[room - each * length].append((first, full))
        count -= full * each
    if count and full < sequences:
        plan.place(length, count, first + full, 1, offset)
        spaces[room - count * length].append((first + full, 1))
        full, count = full + 1, 0
    if full < sequences:
        spaces[room].append((first + full, sequences - full))
    return count
