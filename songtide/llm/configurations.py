"""Plan sequence packing from a length histogram using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP minimizes the number of
sequences needed to cover the histogram, allowing fractional configuration counts (Gilmore and
Gomory, 1961). Its size depends only on the capacity, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

Configuration = tuple[int, ...]

_TEMPERATURES = np.geomspace(0.02, 0.0003, 30)
_UPDATES_PER_PRICING = 40


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration that packs each item exactly once.

    ``histogram[length]`` is the item count for each length from 0 to the capacity; ``histogram[0]``
    must be 0. The LP solution is rounded both down and, where enough items remain, to the nearest
    integer. Leftover items are packed best-fit, and the plan with fewer sequences is returned.
    """
    if not histogram.any():
        return Counter()
    solution = solve_relaxation(histogram)
    return min(
        (_round_solution(solution, histogram, offset) for offset in (0.5, 0.0)),
        key=Counter.total,
    )


def solve_relaxation(histogram: np.ndarray) -> dict[Configuration, float]:
    """Solve the LP relaxation by multiplicative weights, returning fractional configuration counts.

    Each length has a weight, its dual price. A configuration's usage grows exponentially with the
    total price of its items, and each price is multiplied by a power of its demand-to-coverage
    ratio. Column generation solves a knapsack to add the best configurations at the current prices.
    As the temperature falls, usage concentrates on those of value 1, which is the optimum.
    """
    capacity = len(histogram) - 1
    has_demand = histogram > 0
    demand = histogram / histogram.sum()
    prices = has_demand * (np.arange(capacity + 1) / capacity) ** 1.01
    column_ids: dict[Configuration, int] = {}
    entries = np.empty((3, 0), np.int64)
    for temperature in _TEMPERATURES:
        new_entries = []
        for configuration in find_best_configurations(prices):
            if configuration not in column_ids:
                new_entries += [
                    (len(column_ids), *entry)
                    for entry in Counter(configuration).items()
                ]
                column_ids[configuration] = len(column_ids)
        entries = np.hstack([entries, np.array(new_entries, np.int64).reshape(-1, 3).T])
        columns, lengths, multiplicities = np.ascontiguousarray(entries)
        for _ in range(_UPDATES_PER_PRICING):
            values = np.bincount(columns, prices[lengths] * multiplicities)
            usage = np.exp(np.clip((values - 1) / temperature, -200, 200))
            coverage = np.bincount(
                lengths, usage[columns] * multiplicities, capacity + 1
            )
            prices[has_demand] *= (
                demand[has_demand] / coverage[has_demand]
            ) ** temperature
    return dict(zip(column_ids, (usage * histogram.sum()).tolist()))


def find_best_configurations(prices: np.ndarray) -> Iterator[Configuration]:
    """For each length with a nonzero price, yield the highest-value configuration containing it.

    A single unbounded knapsack pass covers all lengths, since it solves every smaller capacity too.
    Lengths with a zero price represent padding.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    packings = [()]
    for space in range(1, capacity + 1):
        candidate_values = prices[1 : space + 1] + best_values[space - 1 :: -1]
        length = int(candidate_values.argmax()) + 1
        best_values[space] = candidate_values[length - 1]
        packings.append(
            packings[space - length] + ((length,) if prices[length] else ())
        )
    for length in np.flatnonzero(prices).tolist():
        yield tuple(sorted((length, *packings[capacity - length]), reverse=True))


def _round_solution(
    solution: dict[Configuration, float], histogram: np.ndarray, rounding_offset: float
) -> Counter[Configuration]:
    remaining, plan = histogram.tolist(), Counter()
    for configuration in sorted(solution, key=solution.get, reverse=True):
        rounded = int(solution[configuration] + rounding_offset)
        if not rounded:
            break
        required = Counter(configuration)
        count = min(
            rounded,
            *(remaining[length] // copies for length, copies in required.items()),
        )
        plan[configuration] = count
        for length, copies in required.items():
            remaining[length] -= count * copies
    return _pack_best_fit_decreasing(+plan, remaining)


def _pack_best_fit_decreasing(
    plan: Counter[Configuration], remaining: list[int]
) -> Counter[Configuration]:
    """Pack the remaining items, longest first, into the best-fitting sequence or a new one."""
    capacity = len(remaining) - 1
    by_free_space: list[Counter[Configuration]] = [Counter() for _ in remaining]
    by_free_space[capacity][()] = sum(remaining)
    for configuration, count in plan.items():
        by_free_space[capacity - sum(configuration)][configuration] = count
    for length in range(capacity, 0, -1):
        while remaining[length]:
            space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            configuration, count = by_free_space[space].popitem()
            copies = min(space // length, remaining[length])
            num_filled = min(count, remaining[length] // copies)
            if num_filled < count:
                by_free_space[space][configuration] = count - num_filled
            new_configuration = tuple(
                sorted(configuration + (length,) * copies, reverse=True)
            )
            by_free_space[space - copies * length][new_configuration] += num_filled
            remaining[length] -= num_filled * copies
    return Counter(
        {
            key: count
            for group in by_free_space[:capacity]
            for key, count in group.items()
        }
    )
