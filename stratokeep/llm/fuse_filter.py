"""A static binary fuse filter (Graf and Lemire, 2022) for one shard of a snapshot's digests."""

import math
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

from stratokeep.llm.arrays import mix


@dataclass(frozen=True)
class FuseFilter:
    """An approximate membership filter for 64-bit keys with a false positive rate of 1/256.

    Uses about nine bits per key. Each key maps to one cell in each of three consecutive segments,
    and the three cells XOR to its fingerprint.
    """

    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a filter from ``keys``. Key order and duplicates do not affect the result."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Sizing parameters recommended by the paper for a 3-wise filter.
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), 18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(math.ceil(capacity / segment_length), 3)
        for seed in count():
            cells = np.zeros((num_segments + seed // 4) * segment_length, np.uint8)
            candidate = cls(seed, segment_length, cells)
            if candidate._fill(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership, with rare false positives and no false negatives."""
        cell_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix(keys.astype(np.uint64) ^ mix(np.array([self.seed + 1], np.uint64)))
        first_segment = (hashes >> 8) % (len(self.cells) // self.segment_length - 2)
        segment_offsets = np.arange(3, dtype=np.uint64)
        cell_offsets = (
            mix(hashes)[:, None] >> (segment_offsets * 21)
        ) % self.segment_length
        cell_indices = (
            first_segment[:, None] + segment_offsets
        ) * self.segment_length + cell_offsets
        return cell_indices.astype(np.int64), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells, then assign those cells in reverse peeling order."""
        cell_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        key_index_xor = np.zeros(len(self.cells), np.int64)
        np.bitwise_xor.at(
            key_index_xor, cell_indices.ravel(), np.repeat(np.arange(len(keys)), 3)
        )
        peeling_rounds = []
        singleton_cells = np.flatnonzero(key_counts == 1)
        while len(singleton_cells):
            peeled, first_indices = np.unique(
                key_index_xor[singleton_cells], return_index=True
            )
            peeling_rounds.append((peeled, singleton_cells[first_indices]))
            affected_cells = cell_indices[peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.bitwise_xor.at(key_index_xor, affected_cells, np.repeat(peeled, 3))
            singleton_cells = affected_cells[key_counts[affected_cells] == 1]
        if key_counts.any():
            return False
        for peeled, assigned_cells in reversed(peeling_rounds):
            other_cells_xor = np.bitwise_xor.reduce(
                self.cells[cell_indices[peeled]], axis=1
            )
            self.cells[assigned_cells] = fingerprints[peeled] ^ other_cells_xor
        return True
