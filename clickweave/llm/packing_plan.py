"""Plan sequence packing from a histogram of chunk lengths, following Krell et al. (2021).

Each pattern of up to three lengths that exactly fills a sequence is a column of a sparse matrix. Non-negative least
squares finds the repeat count for each pattern that best matches the histogram. The counts are rounded, and remaining
chunks are packed with best-fit decreasing. The cost depends on the capacity, not on the number of documents.
"""

import bisect
from collections import Counter

import numpy as np

# Each entry is a pattern (chunk count by length) and the number of sequences that use it.
Plan = list[tuple[Counter, int]]

_FIT_STEPS = 600


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Plan sequences holding exactly ``histogram[n]`` chunks of each length ``n``. The last index is the capacity."""
    patterns = full_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    # Cumulative rounding preserves the many repeat counts below 0.5; element-wise rounding leaves more to best fit.
    roundings = np.diff(np.rint(np.cumsum(repeats)), prepend=0), np.rint(repeats)
    return min(
        (
            _plan_with_remainder(patterns, rounded.astype(np.int64), histogram)
            for rounded in roundings
        ),
        key=sequences_in,
    )


def sequences_in(plan: Plan) -> int:
    """Return the total number of sequences in a plan."""
    return sum(count for _, count in plan)


def _plan_with_remainder(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Plan:
    """Apply each pattern up to its repeat count while chunks remain, then pack the rest with best-fit decreasing."""
    remaining, plan = histogram.tolist(), []
    for lengths, target_count in zip(
        patterns.T[repeats > 0].tolist(), repeats[repeats > 0].tolist()
    ):
        pattern = Counter(filter(None, lengths))
        if count := min(
            target_count,
            *(
                remaining[length] // per_sequence
                for length, per_sequence in pattern.items()
            ),
        ):
            plan.append((pattern, count))
            for length, per_sequence in pattern.items():
                remaining[length] -= count * per_sequence
    return plan + best_fit_decreasing(remaining)


def full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return the length triples that sum to the capacity, one per column, longest first.

    Each triple is in descending order and contains only 0 or lengths present in the histogram.
    """
    capacity = len(histogram) - 1
    usable = histogram > 0
    usable[0] = True
    first, second = np.meshgrid(*[np.flatnonzero(usable)[::-1]] * 2, indexing="ij")
    third = capacity - first - second
    valid = (first >= second) & (second >= third) & (third >= 0) & usable[third.clip(0)]
    return np.stack([first[valid], second[valid], third[valid]])


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = _FIT_STEPS
) -> np.ndarray:
    """Fit non-negative pattern repeat counts to the histogram using accelerated projected gradient descent."""

    def count_chunks(repeats: np.ndarray) -> np.ndarray:
        counts = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
        )
        counts[0] = 0
        return counts

    def sum_by_pattern(values: np.ndarray) -> np.ndarray:
        return sum(values.take(lengths) for lengths in patterns)

    repeats = lookahead = np.zeros(patterns.shape[1])
    curvature = sum_by_pattern(count_chunks(repeats + 1))
    for step in range(steps):
        updated = np.maximum(
            lookahead - sum_by_pattern(count_chunks(lookahead) - histogram) / curvature,
            0,
        )
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats


def best_fit_decreasing(histogram: list[int]) -> Plan:
    """Run best-fit decreasing bin packing, filling identical sequences as a group."""
    capacity = len(histogram) - 1
    # Groups are (free space, pattern, sequence count), sorted by free space. Start with one empty sequence per chunk.
    groups = [(capacity, Counter(), sum(histogram))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_idx = bisect.bisect_left(groups, length, key=_remaining_capacity)
            free_space, pattern, count = groups.pop(best_idx)
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            if n_filled < count:
                groups.insert(best_idx, (free_space, pattern, count - n_filled))
            bisect.insort(
                groups,
                (
                    free_space - per_sequence * length,
                    pattern + Counter({length: per_sequence}),
                    n_filled,
                ),
                key=_remaining_capacity,
            )
            remaining -= n_filled * per_sequence
    return [(pattern, count) for _, pattern, count in groups if pattern]


def _remaining_capacity(group: tuple) -> int:
    return group[0]
