"""Histogram-based sequence packing (Krell et al., 2021).

Planning uses only the histogram of chunk lengths, so its cost depends on sequence length, not chunk count.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

# The contents of a packed sequence, as (chunk length, chunk count) pairs.
Pattern = tuple[tuple[int, int], ...]

_PASSES = 60
_STEPS_PER_PASS = 40


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that exactly fill a sequence, as zero-padded columns."""
    capacity = len(histogram) - 1
    usable = np.append(True, histogram[1:] > 0)
    patterns = [np.empty((3, 0), np.int32)]
    for shortest in np.flatnonzero(usable[: capacity // 3 + 1]).tolist():
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1, dtype=np.int32)
        middle = middle[usable[middle] & usable[capacity - shortest - middle]]
        patterns.append(
            np.stack(
                [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
            )
        )
    return np.concatenate(patterns, axis=1)


def _count_pieces_used(
    patterns: np.ndarray, repeats: np.ndarray, num_bins: int
) -> np.ndarray:
    return sum(np.bincount(slot, repeats, num_bins) for slot in patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram using non-negative least squares.

    Residuals are weighted by length because short chunks are easy to place afterwards. Each pass adds the
    pattern with the steepest gradient for each length to the active set, then runs accelerated projected
    gradient steps on that set. This keeps the solution sparse enough to round.
    """
    num_bins = len(histogram)
    repeats = np.zeros(patterns.shape[1])
    weights = np.arange(num_bins) / num_bins
    jitter = np.random.default_rng(0).uniform(0.5, 1, len(repeats))
    for _ in range(_PASSES):
        is_active = repeats > 0
        residual = weights * (
            histogram
            - _count_pieces_used(patterns[:, is_active], repeats[is_active], num_bins)
        )
        slope, max_slope = sum(residual[slot] for slot in patterns) * jitter, np.full(
            num_bins, 1e-3
        )
        for slot in patterns:
            np.maximum.at(max_slope, slot, slope)
        if not (
            entering := np.any([slope >= max_slope[slot] for slot in patterns], axis=0)
        ).any():
            break
        is_active |= entering
        active_patterns = patterns[:, is_active]
        fitted = repeats[is_active]
        step = 1 / (weights * np.bincount(active_patterns.ravel(), minlength=num_bins))[
            active_patterns
        ].sum(axis=0)
        lookahead = fitted
        for iteration in range(_STEPS_PER_PASS):
            residual = weights * (
                histogram - _count_pieces_used(active_patterns, lookahead, num_bins)
            )
            previous = fitted
            fitted = np.maximum(
                0, lookahead + step * residual[active_patterns].sum(axis=0)
            )
            lookahead = fitted + iteration / (iteration + 3) * (fitted - previous)
        repeats[is_active] = fitted
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: Counter
) -> Counter[Pattern]:
    """Round repeat counts by the largest remainder method, limited to the available chunks.

    Allocated chunks are subtracted from `remaining` in place.
    """
    nonzero, plan = np.flatnonzero(repeats), Counter()
    requests = [(index, int(repeats[index])) for index in nonzero]
    requests += [
        (index, 1)
        for index in nonzero[np.argsort(-(repeats[nonzero] % 1), kind="stable")]
    ]
    for index, requested in requests:
        required = Counter(length for length in patterns[:, index].tolist() if length)
        if allocated := min(
            requested,
            *(remaining[length] // count for length, count in required.items()),
        ):
            plan[tuple(required.items())] += allocated
            remaining.subtract(
                {length: count * allocated for length, count in required.items()}
            )
    return plan


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing, updating sequences with the same pattern as one batch."""
    groups = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit = bisect_left(groups, (length,))
            free, pattern, num_sequences = (
                groups.pop(best_fit)
                if best_fit < len(groups)
                else (capacity, (), remaining)
            )
            per_sequence = min(free // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                groups,
                (
                    free - per_sequence * length,
                    (*pattern, (length, per_sequence)),
                    num_filled,
                ),
            )
            if pattern and num_filled < num_sequences:
                insort(groups, (free, pattern, num_sequences - num_filled))
            remaining -= per_sequence * num_filled
    return Counter({pattern: num_sequences for _, pattern, num_sequences in groups})


def plan_sequences(counts: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of sequences per pattern needed to pack exactly the chunks in `counts`."""
    histogram = np.zeros(capacity + 1)
    remaining = Counter(counts)
    histogram[list(counts)] = list(counts.values())
    patterns = enumerate_full_patterns(histogram)
    return _round_repeats(
        patterns, fit_repeats(patterns, histogram), remaining
    ) + best_fit_decreasing(remaining, capacity)
