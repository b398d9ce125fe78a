"""Bin packing over a length histogram, with a runtime that is nearly independent of the number of pieces.

A *configuration* is a combination of piece lengths that fits in one sequence. The configuration linear program
finds fractional configuration counts that cover the demand for every length with minimal unused capacity. It is
solved with multiplicative weights. Each length has a weight, and a configuration's weight is the product of those
weights, scaled by an exponential penalty for unused capacity. A softmax form of the knapsack recurrence prices all
configurations at once. Each length's weight is then multiplied by a power of its demand-to-coverage ratio. As the
penalty steepens, the solution concentrates on the optimal configurations.

Randomized rounding samples sequences from the fractional solution to cover half of the remaining demand, then
re-solves for the rest. The last few pieces are packed with best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# Piece lengths in descending order.
Configuration = tuple[int, ...]

# Penalty exponent for an empty sequence, in each successive solve.
_STEEPNESS_SCHEDULE = np.geomspace(20, 1200, 12)
_NUM_UPDATES = 60
_MOMENTUM = 0.9
_MAX_LOG_WEIGHT = 650
_NUM_SAMPLES = 1024
_BEST_FIT_SEQUENCES = 16


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Plan sequences that hold exactly ``demand[n]`` pieces of each length n. The capacity is ``len(demand) - 1``."""
    if not demand.any():
        return Counter()
    program = ConfigurationProgram(demand)
    rng = np.random.default_rng(0)
    rounded_plan = Counter()
    remaining = demand.copy()
    candidate_plans = []
    while True:
        num_sequences = program.sequences()
        max_copies = max(1, int(num_sequences / 2 / _NUM_SAMPLES))
        previous_remaining = remaining.sum()
        for configuration in program.draw(int(num_sequences / 2 / max_copies), rng):
            length_counts = Counter(configuration)
            if copies := min(
                max_copies,
                *(
                    int(remaining[length]) // count
                    for length, count in length_counts.items()
                ),
            ):
                rounded_plan[configuration] += copies
                np.subtract.at(remaining, list(configuration), copies)
        candidate_plans.append(pack_best_fit(remaining, rounded_plan))
        if num_sequences <= _BEST_FIT_SEQUENCES or remaining.sum() in (
            0,
            previous_remaining,
        ):
            return min(candidate_plans, key=Counter.total)
        program.solve(remaining)


class ConfigurationProgram:
    """A fractional LP solution, stored as one weight per length without enumerating configurations."""

    def __init__(self, demand: np.ndarray):
        self._shares = np.arange(len(demand)) / (len(demand) - 1)
        self._log_weights = np.log(
            np.maximum(demand, 1) / demand.sum()
        ) + self._shares * np.log(demand.sum())
        for steepness in _STEEPNESS_SCHEDULE:
            self._penalties = np.exp(
                np.maximum(steepness * (self._shares - 1), -_MAX_LOG_WEIGHT)
            )
            self.solve(demand)

    def solve(self, demand: np.ndarray) -> None:
        """Update the weights to approximately cover ``demand``, warm-starting from their current values.

        Each length's step size is its fraction of the capacity. These sum to at most 1 in any configuration, so
        an update never overshoots. Momentum speeds up convergence and is reset whenever it opposes the gradient.
        """
        has_demand, step_sizes = demand > 0, self._shares
        velocity = np.zeros(len(demand))
        for _ in range(_NUM_UPDATES):
            coverage = self._price(np.exp(self._log_weights) * has_demand)
            step = step_sizes * np.log(
                np.maximum(demand, 1) / np.where(has_demand, coverage + 1e-30, 1)
            )
            velocity = step + _MOMENTUM * velocity * (
                (demand - coverage) @ velocity > 0
            )
            self._log_weights += step + _MOMENTUM * velocity.clip(
                -step_sizes, step_sizes
            )
            self._log_weights = self._log_weights.clip(
                -_MAX_LOG_WEIGHT, _MAX_LOG_WEIGHT
            )
        self._scale = (
            demand.sum() / self._price(np.exp(self._log_weights) * has_demand).sum()
        )

    def sequences(self) -> float:
        """Return the fractional number of sequences, summed over all configurations."""
        return self._completions[0] * self._scale

    def draw(self, num_samples: int, rng: np.random.Generator) -> list[Configuration]:
        """Sample configurations by weight using a traceback of the recurrence, sorted by descending total length."""
        samples = [[] for _ in range(num_samples)]
        buckets = [samples, *([] for _ in self._shares[1:])]
        for used_capacity, bucket in enumerate(buckets):
            if bucket:
                weights = (
                    self._weights[: len(buckets) - used_capacity]
                    * self._completions[used_capacity:]
                )
                weights[0] = self._penalties[used_capacity] * (used_capacity > 0)
                for sample, length in zip(
                    bucket,
                    rng.choice(
                        len(weights), len(bucket), p=weights / weights.sum()
                    ).tolist(),
                ):
                    if length:
                        sample.append(length)
                        buckets[used_capacity + length].append(sample)
        return sorted(
            (tuple(sorted(sample, reverse=True)) for sample in samples),
            key=sum,
            reverse=True,
        )

    def _price(self, weights: np.ndarray) -> np.ndarray:
        """Run the knapsack recurrence and return the piece count for each length across all configurations.

        ``totals[n]``, the total weight of all packings of length exactly n, is the sum of
        ``weights[k] * totals[n - k]``. Each iteration doubles the computed prefix by summing over the single
        piece that crosses its boundary.
        """
        totals = np.ones(1)
        while (prefix_length := len(totals)) < len(weights):
            boundary_weights = np.convolve(
                weights[1 : 2 * prefix_length], totals, "valid"
            )
            totals = np.append(
                totals, np.convolve(boundary_weights, totals)[: len(boundary_weights)]
            )
        self._weights = weights
        self._completions = np.correlate(self._penalties, totals, "full")[
            len(totals) - 1 :
        ]
        return (
            weights * np.correlate(self._completions, totals, "full")[len(totals) - 1 :]
        )


def pack_best_fit(
    demand: np.ndarray, initial_plan: Counter[Configuration]
) -> Counter[Configuration]:
    """Extend ``initial_plan`` using best-fit decreasing, opening a new sequence when a piece fits no existing one."""
    capacity = len(demand) - 1
    groups = sorted(
        (capacity - sum(lengths), lengths, count)
        for lengths, count in initial_plan.items()
    )
    for length in demand.nonzero()[0][::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            index = bisect_left(groups, (length,))
            free_capacity, lengths, count = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            pieces_per_sequence = min(free_capacity // length, remaining)
            num_filled = min(count, remaining // pieces_per_sequence)
            insort(
                groups,
                (
                    free_capacity - pieces_per_sequence * length,
                    lengths + (length,) * pieces_per_sequence,
                    num_filled,
                ),
            )
            if lengths and num_filled < count:
                insort(groups, (free_capacity, lengths, count - num_filled))
            remaining -= pieces_per_sequence * num_filled
    plan = Counter()
    for _, lengths, count in groups:
        plan[tuple(sorted(lengths, reverse=True))] += count
    return plan
