"""One-to-one matching of new cluster labels to earlier ones."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import count


def best_pairs(weights: list[list[int]]) -> list[int]:
    """For each row of a square table, the column that makes the total of the
    chosen weights largest, each column once.

    Rows are added one at a time.  A new row takes the column that costs least
    after the rows before it have moved on, found as a shortest path under
    prices that keep all costs non-negative.
    """
    size = len(weights)
    row_price, column_price = [0] * size, [0] * size
    owner: list[int | None] = [None] * size
    for new in range(size):
        distance = [float("inf")] * size
        before: list[int | None] = [None] * size
        done = [False] * size
        row, at, column = new, 0, None
        while row is not None:
            for c in range(size):
                cost = at - weights[row][c] - row_price[row] - column_price[c]
                if not done[c] and cost < distance[c]:
                    distance[c], before[c] = cost, column
            column = min((c for c in range(size) if not done[c]), key=distance.__getitem__)
            done[column] = True
            at, row = distance[column], owner[column]
        for c in range(size):
            if done[c] and c != column:
                row_price[owner[c]] += at - distance[c]
                column_price[c] -= at - distance[c]
        row_price[new] += at
        while column is not None:
            previous = before[column]
            owner[column] = new if previous is None else owner[previous]
            column = previous
    chosen = [0] * size
    for c, r in enumerate(owner):
        chosen[r] = c
    return chosen


def renumber(new: Iterable[int], shared: Mapping[tuple[int, int], int], earlier: Iterable[int]) -> dict[int, int]:
    """New label -> number, so that as many rows as possible keep their label.

    ``shared`` counts the rows with a new and an earlier label.  New labels
    that share no row with the earlier one left for them get numbers from 0 up
    that no ``earlier`` label uses.
    """
    new, earlier = sorted(set(new)), sorted(set(earlier))
    size = max(len(new), len(earlier))
    weights = [[0] * size for _ in range(size)]
    for (label, old), rows in shared.items():
        weights[new.index(label)][earlier.index(old)] = rows
    used = set(earlier)
    free = (n for n in count() if n not in used)
    chosen = best_pairs(weights)
    return {label: earlier[chosen[i]] if weights[i][chosen[i]] else next(free) for i, label in enumerate(new)}
