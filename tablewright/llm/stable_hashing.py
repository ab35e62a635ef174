"""Locality-sensitive hashing (LSH) with 2-stable projections (Datar et al., 2004) and multi-probe (Lv et al., 2007)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd

from tablewright.runtime.ragged import concat_ranges, find_run_offsets

# Bucket width as a multiple of the typical distance between a query and its neighbours.
WIDTH_PER_DISTANCE = 2.0
# Projection counts per table to try during tuning, most selective first.
PROJECTION_COUNTS = (16, 14, 12, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1)
QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class HashFamily:
    """Hash functions for all LSH tables, derived deterministically from these parameters.

    Vectors are divided by `longest` and mapped onto the unit sphere with one extra component, and queries are scaled to
    unit length. This reduces maximum inner product search to nearest neighbour search (Neyshabur and Srebro, 2015).
    """

    dimensions: int
    longest: float
    n_tables: int
    n_probes: int
    seed: int
    n_projections: int = 1
    width: float = 4.0

    @cached_property
    def _functions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        shape = (self.n_tables, self.n_projections)
        projections = rng.standard_normal(
            (self.dimensions + 1, self.n_tables * self.n_projections)
        )
        return (
            projections / self.width,
            rng.random(shape),
            rng.integers(1, 1 << 40, shape),
        )

    @cached_property
    def perturbations(self) -> np.ndarray:
        """Perturbation matrix with one row per probe, most likely first, marking the sorted bucket boundaries crossed.

        A probe's cost is the expected sum of squared distances to those boundaries. Row 0 is the query's own bucket.
        """
        n = self.n_projections
        ranks = np.arange(1, n + 1)
        near_costs = ranks * (ranks + 1) / (4 * (n + 1) * (n + 2))
        costs = np.concatenate(
            [near_costs, (1 - ranks / (n + 1) + near_costs)[::-1]]
        ).tolist()
        probe_sets, heap = [()], [(costs[0], (0,))]
        while heap and len(probe_sets) < self.n_probes:
            cost, boundaries = heapq.heappop(heap)
            if not any(2 * n - 1 - boundary in boundaries for boundary in boundaries):
                probe_sets.append(boundaries)
            if (next_idx := boundaries[-1] + 1) < 2 * n:
                heapq.heappush(heap, (cost + costs[next_idx], (*boundaries, next_idx)))
                heapq.heappush(
                    heap,
                    (
                        cost + costs[next_idx] - costs[boundaries[-1]],
                        (*boundaries[:-1], next_idx),
                    ),
                )
        return np.array(
            [
                [boundary in boundaries for boundary in range(2 * n)]
                for boundaries in probe_sets
            ],
            float,
        )

    def _locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's bucket per table and its fractional offset within the cell on each projection."""
        projections, shifts, multipliers = self._functions
        cells, fractions = np.divmod(
            (points @ projections).reshape(len(points), *shifts.shape) + shifts, 1
        )
        return (cells.astype(np.int64) * multipliers).sum(axis=2) + (
            np.arange(self.n_tables) << 54
        ), fractions

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each vector in each table."""
        scaled = vectors / self.longest
        extra_component = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return self._locate(np.column_stack([scaled, extra_component]))[0]

    def probes(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets to probe, indexed by query, table and probe."""
        unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        base_buckets, fractions = self._locate(
            np.column_stack([unit_queries, np.zeros(len(unit_queries))])
        )
        multipliers = self._functions[2]
        boundary_order = np.argsort(
            np.concatenate([fractions, 1 - fractions], axis=2), axis=2
        )
        deltas = np.take_along_axis(
            np.concatenate([-multipliers, multipliers], axis=1)[None],
            boundary_order,
            axis=2,
        )
        return base_buckets[:, :, None] + (
            deltas.astype(float) @ self.perturbations.T
        ).astype(np.int64)

    def candidates(
        self, buckets: np.ndarray, queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the distinct candidate row indices for each query, given the `buckets` of the indexed rows."""
        keys = buckets.ravel()
        order = np.argsort(keys)
        offsets = find_run_offsets(keys[order])
        rows = order // self.n_tables
        bucket_index = pd.Index(keys[order[offsets[:-1]]])
        sizes = np.diff(offsets)
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            for probes in self.probes(queries[start : start + QUERY_BATCH_SIZE]):
                matches = bucket_index.get_indexer(probes.ravel())
                matches = matches[matches >= 0]
                is_candidate = np.zeros(len(keys) // self.n_tables, bool)
                is_candidate[rows[concat_ranges(offsets[matches], sizes[matches])]] = (
                    True
                )
                yield np.flatnonzero(is_candidate)

    def tuned(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        neighbours: np.ndarray,
        recall: float,
    ) -> HashFamily:
        """Return the most selective family, with the fewest probes, that reaches `recall` on known neighbours.

        `query_ids` gives the query index of each neighbour. Falls back to coarse tables that match every row.
        """
        cosines = (
            (queries[query_ids] * neighbours).sum(axis=1)
            / np.linalg.norm(queries, axis=1)[query_ids]
            / self.longest
        )
        width = WIDTH_PER_DISTANCE * max(
            float(np.quantile(np.sqrt(np.maximum(0, 2 - 2 * cosines)), 0.75)), 1e-3
        )
        for n_projections in PROJECTION_COUNTS:
            family = replace(self, n_projections=n_projections, width=width)
            probes, targets = family.probes(queries), family.buckets(neighbours)
            hits = np.array(
                [
                    (probes[i] == target[:, None]).any(axis=0)
                    for i, target in zip(query_ids, targets)
                ]
            )
            meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
            if meets_recall.any():
                return replace(family, n_probes=int(meets_recall.argmax()) + 1)
        return replace(self, n_projections=1, n_probes=3, width=1e3)
