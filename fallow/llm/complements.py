"""Plan sequence packing by piece length: exact complements first, then best-fit decreasing.

Plans are built from a histogram of piece lengths, so their size and cost depend on the
sequence length rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import comb
from typing import NamedTuple

import numpy as np

MAX_COMBINATION_SIZE = 3


class PackingPattern(NamedTuple):
    """An ordered layout of piece lengths shared by `repeats` sequences."""

    lengths: tuple[int, ...]
    repeats: int


class SumIndex:
    """Tracks available pieces and indexes the singles, pairs and triples of their lengths by sum."""

    def __init__(
        self, counts: Mapping[int, int], capacity: int, even_first: bool
    ) -> None:
        self._step = 1 if even_first else -1
        self.available = np.zeros(capacity + 1, np.int64)
        self.available[list(counts)] = list(counts.values())
        # `_ways[n][total]` counts the ordered n-tuples of available lengths that sum to `total`.
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(MAX_COMBINATION_SIZE):
            self._ways.append(
                np.convolve(self._ways[-1], self.available > 0)[: capacity + 1]
            )

    def combinations(
        self, total: int, size: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield non-increasing length tuples that sum to `total`, starting from the most or least even split."""
        if size == 0:
            if total == 0:
                yield ()
        elif self._ways[size][total]:
            heads = np.arange(-(-total // size), min(max_length, total) + 1)[
                :: self._step
            ]
            for head in heads[
                (self.available[heads] > 0) & (self._ways[size - 1][total - heads] > 0)
            ].tolist():
                for tail in self.combinations(total - head, size - 1, head):
                    yield head, *tail

    def consume(self, lengths: tuple[int, ...]) -> int:
        """Consume as many copies of the combination as are available and return the count."""
        required = Counter(lengths)
        repeats = int(
            min(self.available[length] // count for length, count in required.items())
        )
        for length, count in required.items():
            self.available[length] -= repeats * count
            if repeats and not self.available[length]:
                self._forget(length)
        return repeats

    def _forget(self, length: int) -> None:
        """Remove a length from the index by subtracting the tuples that use it one, two or three times."""
        for size in range(1, MAX_COMBINATION_SIZE + 1):
            for uses in range(1, size + 1):
                affected = self._ways[size][uses * length :]
                affected -= comb(size, uses) * self._ways[size - uses][: len(affected)]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly `counts[length]` pieces of each length into sequences of at most `capacity`.

    Gaps are filled exactly with single pieces, then pairs, then triples. Pairs and triples can consume
    short pieces that the remainder would have needed, so a candidate plan is completed with best fit after
    each phase, for both combination orders. The plan with the fewest sequences is returned.
    """
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plans = (
        plan
        for even_first in (False, True)
        for plan in _generate_candidate_plans(counts, capacity, even_first)
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def _generate_candidate_plans(
    counts: Mapping[int, int], capacity: int, even_first: bool
) -> Iterator[list[PackingPattern]]:
    index = SumIndex(counts, capacity, even_first)
    exact_fits = list(_pack_exact_fits(index, capacity, size=0))
    for size in range(1, MAX_COMBINATION_SIZE + 1):
        exact_fits += _pack_exact_fits(index, capacity, size)
        yield exact_fits + _pack_best_fit(
            {length: int(index.available[length]) for length in counts}, capacity
        )


def _pack_exact_fits(
    index: SumIndex, capacity: int, size: int
) -> Iterator[PackingPattern]:
    """Pack each piece, longest first, with `size` equal or shorter pieces that exactly fill the sequence."""
    for longest in np.flatnonzero(index.available)[::-1].tolist():
        for complement in index.combinations(capacity - longest, size, longest):
            if not index.available[longest]:
                break
            if repeats := index.consume((longest, *complement)):
                yield PackingPattern((longest, *complement), repeats)


def _pack_best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack with best-fit decreasing, filling all sequences that share a pattern in a single step."""
    by_gap = [(capacity, PackingPattern((), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, best_fit = by_gap.pop(bisect_left(by_gap, (length,)))
            n_pieces = min(gap // length, remaining)
            n_filled = min(best_fit.repeats, remaining // n_pieces)
            insort(
                by_gap,
                (
                    gap - n_pieces * length,
                    PackingPattern(best_fit.lengths + (length,) * n_pieces, n_filled),
                ),
            )
            if n_filled < best_fit.repeats:
                insort(
                    by_gap,
                    (
                        gap,
                        PackingPattern(best_fit.lengths, best_fit.repeats - n_filled),
                    ),
                )
            remaining -= n_pieces * n_filled
    return [pattern for _, pattern in by_gap if pattern.lengths]
