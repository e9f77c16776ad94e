"""Sorting the suffixes of a sequence by grouping them, without recursion or renaming.

The Lyndon prefix of a suffix ends where the next smaller suffix begins. First,
suffixes are grouped by that prefix: groups are taken in descending order, and
each lengthens the prefixes of the suffixes that its members' previous-smaller
pointers lead to. Then every suffix, once placed, places those whose Lyndon
prefix ends where it begins, which fills each group in order.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def sort_suffixes(symbols: Sequence[int]) -> list[int]:
    """Start positions of all suffixes in ascending order; a suffix comes before those it is a prefix of."""
    n = len(symbols)
    members: dict[int, list[int]] = defaultdict(list)
    for i, x in enumerate(symbols):
        members[x].append(i)
    names = {x: g for g, x in enumerate(sorted(members))}
    groups = [members[x] for x in names]
    lower, upper = list(range(-1, len(groups) - 1)), list(range(1, len(groups) + 1))
    group = [names[x] for x in symbols]
    smaller, done, order = [-1] * n, bytearray(n), []

    current = len(groups) - 1
    while current >= 0:
        own = groups[current] = sorted(i for i in groups[current] if group[i] == current)
        order.append(current)
        for i in own:
            done[i] = 1
        for i in own:
            j = i - 1
            while j >= 0 and done[j]:
                j = smaller[j]
            smaller[i] = j
        moved: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, times in Counter(smaller[i] for i in own).items():
            if j >= 0:
                moved[times, group[j]].append(j)
        for times, below in sorted(moved, reverse=True):  # more repeats of a prefix sort higher
            new, above = len(groups), upper[below]
            groups.append(moved[times, below])
            lower.append(below)
            upper.append(above)
            upper[below], lower[above] = new, new
            for j in groups[new]:
                group[j] = new
        current = lower[current]

    starts, total = [0] * len(groups), 0
    for g in reversed(order):
        starts[g] = total
        total += len(groups[g])
    out, placed = [n] * n, bytearray(n)
    for at in range(-1, n):
        j = (out[at] if at >= 0 else n) - 1
        while j >= 0 and not placed[j]:
            placed[j] = 1
            out[starts[group[j]]] = j
            starts[group[j]] += 1
            j = smaller[j]
    return out


def common_prefixes(symbols: Sequence[int], order: Sequence[int]) -> list[int]:
    """For each place in ``order``, how many symbols its suffix shares with the one before."""
    n, shared = len(symbols), 0
    rank, out = [0] * n, [0] * n
    for at, i in enumerate(order):
        rank[i] = at
    for i in range(n):
        if not rank[i]:
            shared = 0
            continue
        j = order[rank[i] - 1]
        while max(i, j) + shared < n and symbols[i + shared] == symbols[j + shared]:
            shared += 1
        out[rank[i]] = shared
        shared = max(0, shared - 1)
    return out
