"""Plan sequence packing as a cutting stock problem, using only a histogram of piece lengths.

A configuration is a combination of lengths that fits in one sequence. The LP relaxation minimises
the fractional number of sequences whose configurations cover all pieces (Gilmore and Gomory, 1961).
A multiplicative weights sweep (Plotkin, Shmoys and Tardos, 1995; Young, 2001) gives an initial
cover. If it is not within ``OPTIMALITY_GAP`` of a lower bound, the simplex method runs until the
gap is met. The cover is then rounded. Plan size depends on the capacity, not the number of pieces.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np

from matchlake.llm.arrays import lengths_to_offsets

Configuration = tuple[int, ...]

# (steepness, tolerance) pairs. Slow price decay wastes least when short pieces can fill every gap,
# and fast decay when complementary lengths are scarce.
SCHEDULES = ((0.02, 0.01), (0.5, 0.03))

# Maximum fraction of any length's demand that one step can cover.
STEP = 0.25

# Maximum relative gap between the cover and a proven lower bound of the LP.
OPTIMALITY_GAP = 1e-3

_EPSILON = 1e-9

# Simplex tolerances: the minimum pivot, and the largest magnitude treated as zero.
_PIVOT, _NOISE = 1e-7, 1e-13

_ROW_BATCH_SIZE = 32


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, given ``demand[n]`` pieces of length ``n``.

    The capacity is ``len(demand) - 1``. The plan meets the demand exactly, with no surplus slots.
    """
    min_sequences = -(-int(demand @ np.arange(len(demand))) // (len(demand) - 1))
    covers, plans = [], []
    for steepness, tolerance in SCHEDULES:
        covers.append(approximate_cover_lp(demand, steepness, tolerance))
        plans.append(_round_cover(covers[-1], demand))
        if plans[-1].total() == min_sequences:
            return plans[-1]
    cover, _ = solve_cover_lp(demand, min(covers + plans, key=Counter.total))
    # Rounding an empty cover is equivalent to best-fit decreasing, which can win on small inputs.
    return min(
        *plans,
        _round_cover(cover, demand),
        _round_cover(Counter(), demand),
        key=Counter.total,
    )


def solve_cover_lp(
    demand: np.ndarray, incumbent: Counter[Configuration]
) -> tuple[Counter[Configuration], float]:
    """Return a cover within ``OPTIMALITY_GAP`` of the optimum, and the lower bound that proves it.

    Uses the revised simplex method with knapsack column generation, and may return ``incumbent``.
    The total price of all pieces divided by the highest configuration price is a lower bound on
    any cover (Farley, 1990).
    """
    lengths = np.flatnonzero(demand)
    capacity = len(demand) - 1
    row_by_length = np.cumsum(demand > 0) - 1
    basis = [(length,) * (capacity // length) for length in lengths.tolist()]
    basis_inv = np.diag(1 / (capacity // lengths))
    amounts = basis_inv @ demand[lengths]
    prices = np.zeros(len(demand))
    lower_bound = max(
        demand[lengths] @ lengths / capacity, demand[capacity // 2 + 1 :].sum()
    )
    while min(amounts.sum(), incumbent.total()) > (1 + OPTIMALITY_GAP) * lower_bound:
        prices[lengths] = basis_inv.sum(axis=0)
        clipped_prices = np.maximum(prices, 0)
        max_price = _solve_knapsack(clipped_prices)[0][-1]
        lower_bound = max(lower_bound, clipped_prices @ demand / max_price)
        candidates = [
            *incumbent,
            *_price_configurations(clipped_prices, 1 - 1 / max_price)[1],
        ]
        for configuration, gain in _iter_entering_columns(candidates, prices):
            direction = basis_inv[:, row_by_length.take(configuration)].sum(axis=1)
            eligible = np.flatnonzero(direction > _PIVOT)
            leaving = eligible[
                np.argmin((amounts[eligible] + _EPSILON) / direction[eligible])
            ]
            step = amounts[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            amounts = np.maximum(amounts - step * direction, 0)
            nonzero_rows = np.flatnonzero(abs(direction) > _NOISE)
            for block in np.split(
                nonzero_rows, range(_ROW_BATCH_SIZE, len(nonzero_rows), _ROW_BATCH_SIZE)
            ):
                basis_inv[block] -= np.outer(direction[block], pivot_row)
            basis[leaving], amounts[leaving], basis_inv[leaving] = (
                configuration,
                step,
                pivot_row,
            )
            prices[lengths] -= gain * pivot_row
    return (
        min(incumbent, +Counter(dict(zip(basis, amounts.tolist()))), key=Counter.total),
        lower_bound,
    )


def _iter_entering_columns(
    candidates: list[Configuration], prices: np.ndarray
) -> Iterator[tuple[Configuration, float]]:
    """Repeatedly yield the best candidate and its gain (negated reduced cost).

    The caller updates ``prices`` in place between yields. Iteration stops once the gains are small
    enough that generating new columns is worthwhile.
    """
    lengths = np.fromiter(chain.from_iterable(candidates), int)
    starts = lengths_to_offsets([len(candidate) for candidate in candidates])[:-1]
    min_gain = _EPSILON
    while (gains := np.add.reduceat(prices[lengths], starts) - 1).max() > min_gain:
        best = gains.argmax()
        min_gain = max(min_gain, gains[best] / 10)
        yield candidates[best], gains[best]


def approximate_cover_lp(
    demand: np.ndarray, steepness: float, tolerance: float
) -> Counter[Configuration]:
    """Approximate the LP in one multiplicative weights sweep; often, but not always, near-optimal.

    A length's price starts at the length, and decays by a factor of exp(``steepness``) as its
    demand is covered. Each pass adds a small amount of every configuration within ``tolerance`` of
    the highest price, which prioritises the least-covered lengths.
    """
    cover: Counter[Configuration] = Counter()
    counts = demand.tolist()
    uncovered_fraction = [float(count > 0) for count in counts]
    prices = [length * fraction for length, fraction in enumerate(uncovered_fraction)]
    while any(prices):
        min_price, candidates = _price_configurations(np.array(prices), tolerance)
        for configuration in candidates:
            uses = Counter(configuration)
            while (
                all(prices[n] for n in uses)
                and sum(prices[n] * uses[n] for n in uses) >= min_price
            ):
                amount = min(
                    min(STEP, uncovered_fraction[n]) * counts[n] / uses[n] for n in uses
                )
                cover[configuration] += amount
                for length, copies in uses.items():
                    remaining = (
                        uncovered_fraction[length] - amount * copies / counts[length]
                    )
                    uncovered_fraction[length] = remaining
                    prices[length] = (
                        length
                        * math.exp(steepness * (remaining - 1))
                        * (remaining > _EPSILON)
                    )
    return cover


def _price_configurations(
    prices: np.ndarray, tolerance: float
) -> tuple[float, list[Configuration]]:
    """Return the price threshold, and each length's best configuration if it meets the threshold."""
    best_value, longest = _solve_knapsack(prices)
    min_price = best_value[-1] * (1 - tolerance)
    candidates = []
    for length in np.flatnonzero(
        (prices > 0) & (prices + best_value[::-1] >= min_price)
    )[::-1].tolist():
        lengths = [length]
        free_space = len(prices) - 1 - length
        while longest[free_space]:
            lengths.append(longest[free_space])
            free_space -= longest[free_space]
        candidates.append(tuple(sorted(lengths, reverse=True)))
    return min_price, candidates


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack, returning each capacity's best value and longest piece or 0."""
    best_value = np.zeros(len(prices))
    longest = np.zeros(len(prices), int)
    for length in np.flatnonzero(prices).tolist():
        weight, price = length, prices[length]
        if price < best_value[length] - _EPSILON:
            continue
        # Binary splitting: bundles of 1, 2, 4, ... copies can form any count of this length.
        while weight < len(prices):
            candidate_value = best_value[:-weight] + price
            longest[weight:][candidate_value >= best_value[weight:] - _EPSILON] = length
            np.maximum(best_value[weight:], candidate_value, out=best_value[weight:])
            weight, price = 2 * weight, 2 * price
    return best_value, longest.tolist()


def _round_cover(
    cover: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    """Round the cover down, then pack the remaining pieces with best-fit decreasing."""
    plan: Counter[Configuration] = Counter()
    remaining = demand.tolist()
    for configuration, amount in cover.items():
        available = (
            remaining[length] // copies
            for length, copies in Counter(configuration).items()
        )
        if count := min(int(amount + _EPSILON), *available):
            plan[configuration] = count
            for length in configuration:
                remaining[length] -= count

    capacity = len(demand) - 1
    bins = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in plan.items()
    )
    bins.append((capacity, (), sum(remaining)))
    for length in range(capacity, 0, -1):
        while remaining[length]:
            free_space, lengths, count = bins.pop(bisect_left(bins, (length,)))
            per_bin = min(free_space // length, remaining[length])
            bins_used = min(count, remaining[length] // per_bin)
            remaining[length] -= bins_used * per_bin
            insort(
                bins,
                (
                    free_space - per_bin * length,
                    lengths + (length,) * per_bin,
                    bins_used,
                ),
            )
            if bins_used < count:
                insort(bins, (free_space, lengths, count - bins_used))

    plan.clear()
    for _, lengths, count in bins:
        if lengths:
            plan[lengths] += count
    return plan
