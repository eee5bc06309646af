"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a histogram of lengths.

Sequences containing the same piece lengths are represented as one layout with a count, so the planning cost depends
on the capacity rather than the number of pieces.
"""

from collections import Counter, deque
from collections.abc import Mapping, Sequence

import numpy as np

# Maps each combination of piece lengths to the number of sequences that use it.
Layouts = Counter[tuple[int, ...]]

TOLERANCE = 1e-9
PIVOTS_PER_SIZE = 40
WASTE_TOLERANCE = 0.0005


def find_best_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int,
    large_thresholds: Sequence[float],
) -> Layouts:
    """Try each large-piece threshold and return the plan with the fewest sequences.

    Stops early once a plan is within `WASTE_TOLERANCE` of the lower bound. A higher threshold loses less to rounding
    but leaves more pieces to best-fit decreasing, so the best choice depends on the length distribution.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = []
    for threshold in large_thresholds:
        plans.append(plan_layouts(histogram, capacity, num_groups, threshold))
        if plans[-1].total() <= (1 + WASTE_TOLERANCE) * lower_bound:
            break
    return min(plans, key=Counter.total)


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, num_groups: int, large_threshold: float
) -> Layouts:
    """Plan layouts for exactly the pieces in the histogram. Pieces above `large_threshold * capacity` are large."""
    large = {
        length: count
        for length, count in histogram.items()
        if large_threshold * capacity < length < capacity
    }
    groups = linear_grouping(large, num_groups)
    demand = [sum(count for _, count in group) for group in groups.values()]
    layouts = _restore_actual_lengths(
        solve_configuration_lp(list(groups), demand, capacity), groups
    )
    unassigned = Counter(histogram)
    for layout, count in layouts.items():
        for length in layout:
            unassigned[length] -= count
    return best_fit_decreasing(layouts, +unassigned, capacity)


def linear_grouping(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split the pieces, longest first, into equal-count groups and round each group up to its maximum length.

    Returns a mapping from each rounded size to its original (length, count) pairs.
    """
    group_size = -(-sum(histogram.values()) // num_groups)
    groups, rounded_size, free_slots = {}, 0, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, group_size
            num_assigned = min(count, free_slots)
            groups.setdefault(rounded_size, deque()).append((length, num_assigned))
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return groups


def solve_configuration_lp(
    sizes: list[int], demand: list[int], capacity: int
) -> Layouts:
    """Minimize the sequence count using the simplex method with column generation (Gilmore and Gomory, 1961).

    Intended for a small set of sizes. The fractional solution is rounded down, which leaves a few pieces of each size
    unassigned.
    """
    if not sizes:
        return Counter()
    size_array = np.array(sizes)
    basis = np.diag(capacity // size_array)
    basis_inverse = np.diag(1 / basis.diagonal())
    solution = basis_inverse @ np.array(demand, float)
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(size_array, dual_prices, capacity)
        if dual_prices @ entering <= 1 + 1e-6:
            break
        direction = basis_inverse @ entering
        ratios = np.divide(
            solution,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > TOLERANCE,
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        solution = np.maximum(solution - ratios[leaving] * direction, 0)
        basis[leaving], basis_inverse[leaving], solution[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    configurations = (tuple(np.repeat(size_array, counts).tolist()) for counts in basis)
    return +Counter(
        dict(
            zip(
                configurations,
                np.floor(solution + 1e-6).astype(np.int64).tolist(),
                strict=True,
            )
        )
    )


def best_fit_decreasing(
    layouts: Layouts, histogram: Mapping[int, int], capacity: int
) -> Layouts:
    """Assign each piece, longest first, to the sequence with the tightest fit, or to a new one if none fits."""
    by_free_space = [Counter() for _ in range(capacity + 1)]
    for layout, count in layouts.items():
        by_free_space[capacity - sum(layout)][layout] = count
    by_free_space[capacity][()] = sum(histogram.values())
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        free_space = length
        while num_pieces:
            while not by_free_space[free_space]:
                free_space += 1
            layout, count = by_free_space[free_space].popitem()
            per_sequence = min(free_space // length, num_pieces)
            num_filled = min(count, num_pieces // per_sequence)
            if num_filled < count:
                by_free_space[free_space][layout] = count - num_filled
            by_free_space[free_space - per_sequence * length][
                layout + (length,) * per_sequence
            ] += num_filled
            num_pieces -= num_filled * per_sequence
    return Counter(
        {
            layout: count
            for bucket in by_free_space[:capacity]
            for layout, count in bucket.items()
        }
    )


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the count of each size that maximizes the total price."""
    size_order = np.argsort(sizes)
    best_smaller_price = np.maximum.accumulate(np.append(0, prices[size_order]))[:-1]
    undominated = size_order[prices[size_order] > best_smaller_price + TOLERANCE]
    min_size = sizes[undominated[0]]
    # Negative capacities wrap around to the second half of `best_value`, where -inf marks them as infeasible.
    best_value = np.append(np.zeros(capacity + 1), np.full(capacity, -np.inf))
    last_item = np.zeros(capacity + 1, np.int64)
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        candidates = (
            best_value[capacities[:, None] - sizes[undominated]] + prices[undominated]
        )
        best_value[capacities], last_item[capacities] = (
            candidates.max(axis=1),
            undominated[candidates.argmax(axis=1)],
        )
    counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while free_space >= min_size:
        counts[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return counts


def _restore_actual_lengths(
    configurations: Layouts, groups: dict[int, deque[tuple[int, int]]]
) -> Layouts:
    """Replace the rounded sizes in each configuration with actual piece lengths consumed from `groups`."""
    layouts = Counter()
    stack = [
        ((), configuration, count) for configuration, count in configurations.items()
    ]
    while stack:
        layout, sizes, count = stack.pop()
        if not sizes or not groups[sizes[0]]:
            layouts[layout] += count
            continue
        length, available = groups[sizes[0]].popleft()
        if available > count:
            groups[sizes[0]].appendleft((length, available - count))
        elif available < count:
            stack.append((layout, sizes, count - available))
        stack.append(((*layout, length), sizes[1:], min(count, available)))
    return layouts
