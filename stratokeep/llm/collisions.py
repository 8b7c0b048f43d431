"""Collision counting over query-centred windows (QALSH; Huang et al., 2015) for a single tile.

A single window covers about a third of all points, so projections are searched in small bands.
Points are sorted by bucket on all but the last projection of a band, then by value on the last.
A query's windows across the band then map to a few short ranges of that sort order. Only pairs in
those ranges are counted, and a pair is pruned once it cannot reach the required collision count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
from numpy.polynomial.polynomial import polypow

from stratokeep.llm.arrays import expand_ranges

type Pairs = tuple[np.ndarray, np.ndarray]

# Window half-width, as a multiple of the distance between two unit vectors at the threshold.
_SEARCH_RADIUS_FACTOR = 1.6
_MAX_BAND_WIDTH = 4
# Limits the number of pairs held in memory when all points in a tile are close together.
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class CollisionCounter:
    """Finds pairs within ``reach`` on at least ``needed`` projections, including a full band."""

    bands: int
    band_width: int
    reach: float
    needed: int

    @classmethod
    def calibrated(cls, threshold: float, recall: float, num_projections: int) -> Self:
        """Choose the widest bands and highest collision count that meet ``recall`` at ``threshold``.

        The difference between two vectors on a Gaussian projection is normally distributed, with
        their distance as its standard deviation, so the collision count is binomial. Closer pairs
        are only more likely to collide.
        """
        collision_prob = math.erf(_SEARCH_RADIUS_FACTOR / math.sqrt(2))
        for width in range(min(_MAX_BAND_WIDTH, num_projections), 0, -1):
            num_bands = num_projections // width
            band_pmf = polypow([1 - collision_prob, collision_prob], width)
            count_probs = polypow(band_pmf, num_bands)
            no_full_band_probs = polypow(band_pmf[:-1], num_bands)
            count_probs[: len(no_full_band_probs)] -= no_full_band_probs
            if num_feasible := np.count_nonzero(np.cumsum(count_probs[::-1]) >= recall):
                return cls(
                    num_bands,
                    width,
                    _SEARCH_RADIUS_FACTOR * math.sqrt(2 - 2 * threshold),
                    int(num_feasible) - 1,
                )
        raise ValueError(
            f"{num_projections} projections cannot reach a recall of {recall}"
        )

    def candidates(
        self, queries: np.ndarray, points: np.ndarray | None = None
    ) -> Pairs:
        """Return the query and point indices of the pairs with enough collisions.

        Both inputs must be unit vectors. If ``points`` is omitted, the queries are self-joined
        and each unordered pair is returned once.
        """
        query_proj = self.project(queries)
        point_proj = query_proj if points is None else self.project(points)
        matches = [(np.empty(0, np.int64),) * 2]
        for band in range(self.bands):
            pair_batches = self.in_windows(
                query_proj[band], point_proj[band], one_way=points is None
            )
            matches += [
                self._counted(query_proj, point_proj, band, *batch)
                for batch in pair_batches
            ]
        return tuple(map(np.concatenate, zip(*matches)))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Return random projections in units of ``reach``, shaped (band, projection, vector)."""
        shape = self.bands, self.band_width, vectors.shape[1]
        return np.random.default_rng(0).standard_normal(shape) @ vectors.T / self.reach

    @staticmethod
    def in_windows(
        query_proj: np.ndarray, point_proj: np.ndarray, one_way: bool
    ) -> Iterator[Pairs]:
        """Yield one band's candidate pairs, a superset of those that collide on the full band."""
        if not (query_proj.size and point_proj.size):
            return
        # Flatten the buckets into one sort key, padded so that no window spans two buckets.
        extent = (
            2 * math.ceil(max(np.abs(query_proj).max(), np.abs(point_proj).max())) + 4
        )
        strides = float(extent) ** np.arange(len(point_proj) - 1, 0, -1)
        query_keys, point_keys = (
            strides @ np.floor(proj[:-1]) + proj[-1]
            for proj in (query_proj, point_proj)
        )
        bucket_offsets = np.array(
            [strides @ step for step in product((-1, 0, 1), repeat=len(strides))]
        )
        bucket_offsets = (
            bucket_offsets[bucket_offsets >= 0] if one_way else bucket_offsets
        )
        point_keys = point_keys[point_order := np.argsort(point_keys)]
        query_order = point_order if one_way else np.argsort(query_keys)
        for ranks in np.array_split(
            np.arange(len(query_keys)), math.ceil(len(query_keys) / _QUERY_BATCH_SIZE)
        ):
            centres = (
                bucket_offsets[:, None] + query_keys[query_idx := query_order[ranks]]
            )
            starts = point_keys.searchsorted(centres - 1)
            ends = point_keys.searchsorted(centres + 1, "right")
            starts = np.maximum(starts, ranks + 1) if one_way else starts
            window_idx, point_ranks = expand_ranges(starts.ravel(), ends.ravel())
            yield np.tile(query_idx, len(bucket_offsets))[window_idx], point_order[
                point_ranks
            ]

    def _counted(
        self,
        query_proj: np.ndarray,
        point_proj: np.ndarray,
        band: int,
        query_idx: np.ndarray,
        point_idx: np.ndarray,
    ) -> Pairs:
        """Keep the pairs with enough collisions whose first fully colliding band is ``band``."""

        def count_misses(band_idx: int, width: int) -> np.ndarray:
            diffs = query_proj[band_idx, :width].take(query_idx, 1) - point_proj[
                band_idx, :width
            ].take(point_idx, 1)
            return (np.abs(diffs, out=diffs) > 1).sum(axis=0, dtype=np.int16)

        # The window search is exact on the band's last projection, so it needs no recheck.
        keep = np.flatnonzero(count_misses(band, self.band_width - 1) == 0)
        query_idx, point_idx = query_idx.take(keep), point_idx.take(keep)
        miss_budget = np.full(
            len(query_idx), self.bands * self.band_width - self.needed, np.int16
        )
        for other_band in [*range(band), *range(band + 1, self.bands)]:
            misses = count_misses(other_band, self.band_width)
            keep = np.flatnonzero(
                (misses <= miss_budget) & (misses >= (other_band < band))
            )
            query_idx, point_idx, miss_budget = (
                query_idx.take(keep),
                point_idx.take(keep),
                (miss_budget - misses).take(keep),
            )
        return query_idx, point_idx
