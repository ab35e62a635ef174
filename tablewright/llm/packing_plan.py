"""Plan how to pack chunks into windows using only their length histogram (Krell et al., 2021).

The sizes of the problem and the plan depend on the window size, not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many bins for the least-squares problem.
LENGTH_CLASSES = 256
SLOT_SCHEMA = "length long, first long, n_pieces long, position long, abreast long, stride long, placed_by string"


class Slot(NamedTuple):
    """The placement of `n_pieces` same-length chunks, starting at index `first`, in the concatenation of all windows.

    Chunks are placed in contiguous groups of `abreast`, starting at `position` and repeating every `stride` tokens.
    """

    length: int
    first: int
    n_pieces: int
    position: int
    abreast: int
    stride: int
    placed_by: str


def plan_slots(
    histogram: Mapping[int, int], window: int, depth: int, max_gap: int
) -> list[Slot]:
    """Assign every chunk a slot: first by least squares, then greedily, then by concatenating and splitting the rest."""
    plan = _PackingPlan(histogram, window)
    plan.repeat(Counter([window]), "full")
    bin_width = -(-window // LENGTH_CLASSES)
    for bins, repeats in _solve_repeat_counts(
        plan.left, window // bin_width, bin_width, depth
    ):
        while repeats > 0 and (lengths := plan.pick_by_class(bins, bin_width)):
            repeats -= plan.repeat(lengths, "least_squares", repeats)
    while plan.lengths:
        lengths = plan.pick_longest_first()
        if window - sum(lengths.elements()) <= max_gap:
            plan.repeat(lengths, "greedy")
        else:
            plan.lengths.pop()
    plan.lay_end_to_end()
    return plan.slots


def integer_partitions(
    total: int, depth: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of `total` into at most `depth` parts in descending order, none exceeding `max_part`."""
    if total == 0:
        yield ()
    elif depth > 0:
        for part in range(min(total, max_part), (total - 1) // depth, -1):
            yield from (
                (part, *rest)
                for rest in integer_partitions(total - part, depth - 1, part)
            )


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimises |matrix x - target|, using the Lawson-Hanson active-set method.

    The solution has at most as many nonzero entries as the matrix has rows, so rounding it introduces little error.
    """
    columns = np.ascontiguousarray(matrix.T, float)
    active, values = np.zeros(0, int), np.zeros(0)
    tolerance = 1e-7 * max(1.0, np.abs(target).max())
    for _ in range(3 * len(columns)):
        gradient = columns @ (target - values @ columns[active])
        gradient[active] = 0
        if gradient.max() <= tolerance:
            break
        active = np.append(active, gradient.argmax())
        values = np.append(values, 0)
        while True:
            active_columns = columns[active]
            unconstrained = np.linalg.solve(
                active_columns @ active_columns.T, active_columns @ target
            )
            if (unconstrained >= 0).all():
                values = unconstrained
                break
            step_sizes = np.divide(
                values,
                values - unconstrained,
                out=np.full(len(unconstrained), np.inf),
                where=unconstrained < 0,
            )
            values = np.delete(
                np.maximum(0, values + step_sizes.min() * (unconstrained - values)),
                step_sizes.argmin(),
            )
            active = np.delete(active, step_sizes.argmin())
    solution = np.zeros(len(columns))
    solution[active] = values
    return solution


def _solve_repeat_counts(
    histogram: Mapping[int, int], n_bins: int, bin_width: int, depth: int
) -> list[tuple[tuple, int]]:
    """Return the repeat count for each combination of length bins that fills a window, most frequent first."""
    bin_counts = np.zeros(n_bins + 2)
    for length, count in histogram.items():
        bin_counts[-(-length // bin_width)] += count
    candidates = list(integer_partitions(n_bins, depth, n_bins))
    packing_matrix = np.array(
        [np.bincount(bins, minlength=len(bin_counts)) for bins in candidates], float
    )
    solution = nonnegative_least_squares(packing_matrix.T, bin_counts)
    return [
        (candidates[index], round(solution[index]))
        for index in np.argsort(-solution)
        if solution[index] > 0.5
    ]


class _PackingPlan:
    """Tracks the slots assigned so far and the chunks that remain unassigned."""

    def __init__(self, histogram: Mapping[int, int], window: int):
        self.histogram = histogram
        self.left = Counter(histogram)
        self.lengths = sorted(histogram)
        self.window, self.end = window, 0
        self.slots: list[Slot] = []

    def _longest(self, max_length: int, selected: Counter) -> int:
        """Return the longest length up to `max_length` still available after excluding `selected`, or 0 if none."""
        indices = reversed(range(bisect_right(self.lengths, max_length)))
        return next(
            (
                length
                for index in indices
                if self.left[length := self.lengths[index]] > selected[length]
            ),
            0,
        )

    def pick_by_class(self, bins: tuple[int, ...], bin_width: int) -> Counter | None:
        """Select chunk lengths for one window from the given bins, or return None if any bin is exhausted."""
        selected = Counter()
        for bin_index in bins:
            if (length := self._longest(bin_index * bin_width, selected)) <= (
                bin_index - 1
            ) * bin_width:
                return None
            selected[length] += 1
        return selected

    def pick_longest_first(self) -> Counter:
        """Greedily select chunk lengths for one window, always taking the longest that still fits."""
        selected = Counter()
        remaining_capacity = self.window
        while length := self._longest(remaining_capacity, selected):
            selected[length] = min(self.left[length], remaining_capacity // length)
            remaining_capacity -= selected[length] * length
        return selected

    def repeat(
        self, lengths: Counter, placed_by: str, max_repeats: float = float("inf")
    ) -> int:
        """Add up to `max_repeats` windows with these lengths while enough chunks remain, and return the number added."""
        repeats = min(
            max_repeats,
            *(
                self.left[length] // per_window
                for length, per_window in lengths.items()
            ),
        )
        position = self.end
        for length, per_window in lengths.items() if repeats else ():
            self._place(
                length,
                repeats * per_window,
                position,
                per_window,
                self.window,
                placed_by,
            )
            position += length * per_window
            if not self.left[length]:
                self.lengths.remove(length)
        self.end += repeats * self.window
        return repeats

    def lay_end_to_end(self) -> None:
        """Append all remaining chunks contiguously, allowing them to cross window boundaries."""
        for length, count in sorted((+self.left).items(), reverse=True):
            self._place(length, count, self.end, 1, length, "cutting")
            self.end += length * count

    def _place(
        self,
        length: int,
        count: int,
        position: int,
        group_size: int,
        stride: int,
        placed_by: str,
    ) -> None:
        first_index = self.histogram[length] - self.left[length]
        self.slots.append(
            Slot(length, first_index, count, position, group_size, stride, placed_by)
        )
        self.left[length] -= count
