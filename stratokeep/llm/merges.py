"""Batched byte-pair encoding (BPE) merges over pieces split at guaranteed token boundaries.

Two bytes that are never adjacent in any vocabulary token cannot be merged into one token. Each
piece is split between such bytes, its fragments are merged independently, and their ids are
concatenated. Splitting keeps fragments short, so nearly all of them take the vectorized path.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from stratokeep.llm.arrays import from_string_array, lengths_to_offsets, to_list_array

# Longer fragments are merged individually, since the vectorized merge is quadratic in length.
_MAX_VECTORIZED_LENGTH = 48
_TOMBSTONE = -1


class MergeTable:
    """A vocabulary's BPE merge rules and the byte pairs that occur within its tokens."""

    def __init__(
        self,
        inner_ids: list[int],
        final_ids: list[int],
        merges: dict[tuple[int, int], int],
        tokens: list[bytes],
    ):
        """Build lookups from each byte's non-final and end-of-piece ids and rank-ordered merges."""
        self._inner_ids = np.array(inner_ids, np.int32)
        self._final_ids = np.array(final_ids, np.int32)
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        self._merged_ids = np.array(list(merges.values()), np.int32)
        self._joinable = np.zeros((256, 256), bool)
        for pair in {pair for token in tokens for pair in zip(token, token[1:])}:
            self._joinable[pair] = True

    def fragment_starts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offset of each fragment. No token can span these boundaries."""
        is_boundary = np.ones(len(content), bool)
        is_boundary[1:] = ~self._joinable[content[:-1], content[1:]]
        is_boundary[offsets[:-1]] = True
        return np.flatnonzero(is_boundary)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece as a list of token ids. Pieces must be non-empty."""
        content, offsets = from_string_array(pieces)
        ids = self._inner_ids[content]
        ids[offsets[1:] - 1] = self._final_ids[content[offsets[1:] - 1]]
        starts = self.fragment_starts(content, offsets)
        lengths = np.diff(starts, append=len(content))
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        merged = self._merge_in_lockstep(ids, starts[is_short], lengths[is_short])
        for start, end in zip(starts[~is_short], (starts + lengths)[~is_short]):
            merged[start:end] = self._merge_with_heap(ids[start:end].tolist())
        is_token = merged != _TOMBSTONE
        return to_list_array(merged[is_token], lengths_to_offsets(is_token)[offsets])

    def _merge_in_lockstep(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge equal-length fragments as a matrix, applying each row's best merge per step."""
        merged = np.full_like(ids, _TOMBSTONE)
        max_length = lengths.max(initial=0)
        rows = np.empty((0, max_length), np.int64)
        row_starts = np.empty(0, np.int64)
        for width in range(max_length, 0, -1):
            columns = np.arange(width)
            new_starts = starts[lengths == width]
            rows = np.vstack([rows, ids[new_starts[:, None] + columns]])
            row_starts = np.concatenate([row_starts, new_starts])
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            # Pairs with no merge rule get -1, which ranks last when cast to unsigned.
            ranks = (
                self._pairs.get_indexer(pairs.ravel())
                .astype(np.uint32)
                .reshape(pairs.shape)
            )
            best_ranks = ranks.min(axis=1, initial=len(self._pairs))
            active = best_ranks < len(self._pairs)
            merged[row_starts[~active, None] + columns] = rows[~active]
            if width > 1:
                rows = rows[active]
                row_starts = row_starts[active]
                merge_pos = ranks[active].argmin(axis=1)
                rows = np.where(
                    columns[:-1] < merge_pos[:, None], rows[:, :-1], rows[:, 1:]
                )
                rows[np.arange(len(rows)), merge_pos] = self._merged_ids[
                    best_ranks[active]
                ]
        return merged

    def _merge_with_heap(self, ids: list[int]) -> list[int]:
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        heap: list[tuple[int, int, int]] = []

        def get_pair(pos: int) -> int:
            has_pair = pos >= 0 and ids[pos] != _TOMBSTONE and next_pos[pos] < len(ids)
            return ids[pos] << 32 | ids[next_pos[pos]] if has_pair else _TOMBSTONE

        def push_candidate(pos: int) -> None:
            if (pair := get_pair(pos)) in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), pos, pair))

        for pos in range(len(ids)):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if get_pair(pos) == pair:
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = int(self._merged_ids[rank]), _TOMBSTONE
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return ids
