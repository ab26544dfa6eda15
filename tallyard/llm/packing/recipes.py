"""Plan which piece lengths to pack into the same window, using only the length histogram.

Implements the non-negative least squares histogram packing of Krell, Kosec, Perez and Fitzgibbon,
"Efficient sequence packing without cross-contamination" (2021). Its cost depends on the window
size, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

# The piece lengths packed into one window, in descending order.
Recipe = tuple[int, ...]


def choose_recipes(histogram: np.ndarray, max_depth: int = 3) -> Counter[Recipe]:
    """Return a repeat count per recipe such that every piece is packed exactly once.

    ``histogram[n]`` counts the pieces of length ``n``, and its last index is the window size. The
    repeat counts of all exact fits of up to ``max_depth`` lengths are fitted to the histogram and
    rounded. The remaining pieces are packed greedily, with no depth limit.
    """
    window = len(histogram) - 1
    exact_fits = list(enumerate_exact_fits(window, max_depth, window))
    repeats = solve_repeat_counts(exact_fits, histogram)
    remaining, plan = histogram.copy(), Counter()
    for index in sorted(np.flatnonzero(repeats), key=lambda index: -repeats[index]):
        recipe = exact_fits[index]
        max_repeats = min(
            remaining[length] // count for length, count in Counter(recipe).items()
        )
        plan[recipe] = int(min(round(repeats[index]), max_repeats))
        np.subtract.at(remaining, list(recipe), plan[recipe])
    return plan + best_fit_decreasing(remaining)


def enumerate_exact_fits(
    total: int, max_depth: int, max_length: int
) -> Iterator[Recipe]:
    """Yield every way to write ``total`` as a sum of at most ``max_depth`` lengths up to ``max_length``."""
    if total <= max_length:
        yield (total,)
    for first in range(min(max_length, total - 1), (total - 1) // max_depth, -1):
        for rest in enumerate_exact_fits(total - first, max_depth - 1, first):
            yield first, *rest


def solve_repeat_counts(recipes: list[Recipe], histogram: np.ndarray) -> np.ndarray:
    """Fit the recipes' repeat counts to the histogram by non-negative least squares.

    Uses Lawson and Hanson's active-set method. It selects no more recipes than there are lengths,
    so rounding the counts introduces little error.
    """
    max_depth = max(map(len, recipes))
    lengths = np.array(
        [recipe + (0,) * (max_depth - len(recipe)) for recipe in recipes]
    )
    target = histogram[1:].astype(float)
    tolerance = 1e-7 * max(target.max(), 1)
    selected, repeats = np.zeros(0, int), np.zeros(0)
    packing_matrix = np.zeros((0, len(target)))
    residual = target
    while (gains := np.append(0, residual)[lengths].sum(axis=1)).max() > tolerance:
        selected = np.append(selected, gains.argmax())
        repeats = np.append(repeats, 0)
        packing_matrix = np.vstack(
            [
                packing_matrix,
                np.bincount(lengths[selected[-1]], minlength=len(histogram))[1:],
            ]
        )
        while (
            (
                unconstrained := np.linalg.solve(
                    packing_matrix @ packing_matrix.T, packing_matrix @ target
                )
            )
            < 0
        ).any():
            blocking = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[blocking] / (
                repeats[blocking] - unconstrained[blocking]
            )
            repeats = repeats + step_sizes.min() * (unconstrained - repeats)
            keep_mask = np.arange(len(selected)) != blocking[step_sizes.argmin()]
            selected = selected[keep_mask]
            repeats = repeats[keep_mask]
            packing_matrix = packing_matrix[keep_mask]
        repeats = unconstrained
        prev_residual = residual
        residual = target - unconstrained @ packing_matrix
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return np.bincount(selected, repeats, len(recipes))


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Recipe]:
    """Pack pieces longest first, each into the fullest window that has enough free space.

    Identical windows are filled in bulk, so the cost scales with the size of the histogram.
    """
    window = len(histogram) - 1
    bins_by_space: list[list[tuple[Recipe, int]]] = [[] for _ in range(window + 1)]
    for length in range(window, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            space = next(
                (space for space in range(length, window) if bins_by_space[space]),
                window,
            )
            recipe, num_bins = (
                bins_by_space[space].pop() if space < window else ((), remaining)
            )
            pieces_per_bin = min(space // length, remaining)
            num_filled = min(num_bins, remaining // pieces_per_bin)
            if recipe and num_filled < num_bins:
                bins_by_space[space].append((recipe, num_bins - num_filled))
            bins_by_space[space - pieces_per_bin * length].append(
                (recipe + (length,) * pieces_per_bin, num_filled)
            )
            remaining -= pieces_per_bin * num_filled
    plan = Counter()
    for bins in bins_by_space:
        for recipe, num_bins in bins:
            plan[recipe] += num_bins
    return plan
