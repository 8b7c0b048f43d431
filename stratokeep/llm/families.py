"""Families of highly similar sets, each delta-encoded against its family's pivot set."""

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from stratokeep.llm.arrays import lengths_to_offsets, offsets_to_row_indices, row_sums

FAMILY_SCHEMA = """ids array<long>, copies array<long>, sizes array<long>, pivot array<long>,
    changed_sets array<long>, changed_shingles array<long>"""

_MATRIX_COLUMNS = 4096


@dataclass
class Family:
    """Delta-encoded shingle sets with their ``ids``, occurrence counts (``copies``) and ``sizes``.

    ``pivot`` is the first set, sorted. The set at index ``changed_sets[n]`` differs from it by
    ``changed_shingles[n]``: a removal if the pivot contains that shingle, otherwise an addition.
    """

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    pivot: np.ndarray
    changed_sets: np.ndarray
    changed_shingles: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, copies: np.ndarray, sizes: np.ndarray, sets: list
    ) -> Self:
        """Build a family from arrays of distinct shingles, using the first as the pivot."""
        deltas = [
            sets[0][:0],
            *(np.setxor1d(sets[0], member, True) for member in sets[1:]),
        ]
        changed_sets = offsets_to_row_indices(
            lengths_to_offsets([len(delta) for delta in deltas])
        )
        return cls(
            ids, copies, sizes, np.sort(sets[0]), changed_sets, np.concatenate(deltas)
        )

    @classmethod
    def read(cls, structs: pa.StructArray) -> Iterator[Self]:
        """Deserialize families from a column of ``FAMILY_SCHEMA`` structs."""
        columns = [structs.field(field.name) for field in fields(cls)]
        columns = [
            (column.values.to_numpy(), column.offsets.to_pylist()) for column in columns
        ]
        for row in range(len(structs)):
            yield cls(
                *(
                    values[offsets[row] : offsets[row + 1]]
                    for values, offsets in columns
                )
            )

    def overlaps(self, other: Self) -> np.ndarray:
        """Return the pairwise intersection sizes between the sets in this family and ``other``.

        Only the pivots are intersected in full. Each member's counts are derived from its pivot's
        by adjusting for the few shingles in its delta.
        """
        pivot_intersection_size = np.count_nonzero(_contains(self.pivot, other.pivot))
        pivot_overlaps = pivot_intersection_size + other._gains_against(self.pivot)
        intersection_sizes = pivot_overlaps + self._gains_against(other.pivot)[:, None]
        # Add a second-order correction for shingles where both sets differ from their pivots.
        shared_shingles = self._shared_changes(other)
        for start in range(0, len(shared_shingles), _MATRIX_COLUMNS):
            shingles = shared_shingles[start : start + _MATRIX_COLUMNS]
            intersection_sizes += (
                self._change_matrix(shingles) @ other._change_matrix(shingles).T
            )
        return intersection_sizes.astype(np.int64)

    def links(self, other: Self, threshold_percent: int) -> np.ndarray:
        """Return a mask of the set pairs with Jaccard similarity >= ``threshold_percent``."""
        intersection_sizes = self.overlaps(other)
        return 100 * intersection_sizes >= threshold_percent * (
            self.sizes[:, None] + other.sizes - intersection_sizes
        )

    @cached_property
    def _signs(self) -> np.ndarray:
        return np.where(_contains(self.pivot, self.changed_shingles), -1.0, 1.0)

    def _gains_against(self, shingles: np.ndarray) -> np.ndarray:
        overlap_deltas = self._signs * _contains(shingles, self.changed_shingles)
        return np.bincount(self.changed_sets, overlap_deltas, len(self.ids)).astype(
            np.float64
        )

    def _shared_changes(self, other: Self) -> np.ndarray:
        is_shared = _contains(np.sort(other.changed_shingles), self.changed_shingles)
        return np.unique_counts(self.changed_shingles[is_shared]).values

    def _change_matrix(self, shingles: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.ids), len(shingles)), np.float32)
        mask = _contains(shingles, self.changed_shingles)
        columns = np.searchsorted(shingles, self.changed_shingles[mask])
        matrix[self.changed_sets[mask], columns] = self._signs[mask]
        return matrix


def group_into_families(
    sets: list[np.ndarray], pending_indices: np.ndarray
) -> Iterator[np.ndarray]:
    """Greedily cluster the sets at ``pending_indices``; yield each family's indices, pivot first.

    The first unassigned set becomes a pivot and is grouped with every remaining set whose overlap
    with it covers at least half of both. The clustering affects only join performance.
    """
    while len(pending_indices) > 1:
        pivot, candidates = np.sort(sets[pending_indices[0]]), [
            sets[index] for index in pending_indices
        ]
        offsets = lengths_to_offsets([len(shingles) for shingles in candidates])
        intersection_sizes = row_sums(
            _contains(pivot, np.concatenate(candidates)), offsets, np.int64
        )
        is_similar = 2 * intersection_sizes >= np.maximum(np.diff(offsets), len(pivot))
        yield pending_indices[is_similar]
        pending_indices = pending_indices[~is_similar]
    if len(pending_indices):
        yield pending_indices


def _contains(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_array):
        return np.zeros(len(values), bool)
    return sorted_array.take(sorted_array.searchsorted(values), mode="clip") == values
