"""Lossless counting quotient filters that store permuted keys instead of hashes.

A key's high bits (the quotient) index its home slot and are not stored. The remainder is stored
in full, so the key can be reconstructed and the permutation inverted.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from stratokeep.llm.arrays import mix, expand_ranges, find_run_starts

FILTER_SCHEMA = """
    size long, head_bits int, tail_bits int, occupieds binary, run_ends binary,
    remainders binary, tails binary, repeated binary, counters binary"""

# The odd multipliers of MurmurHash3's 64-bit finaliser.
_MULTIPLIERS = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)


class KeyCounts(NamedTuple):
    """Sorted distinct keys and their counts. ``tails`` holds any key bits beyond 64."""

    heads: np.ndarray
    tails: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, heads: np.ndarray, tails: np.ndarray) -> Self:
        """Count the occurrences of each key."""
        return cls(heads, tails, np.ones(len(heads), np.int64))._added_up("quicksort")

    @classmethod
    def merge(cls, partial_counts: Iterable[Self]) -> Self:
        """Sum partial counts by key. The stable sort only has to merge the presorted runs."""
        return cls(*map(np.concatenate, zip(*partial_counts)))._added_up("stable")

    def split(self, low_bits: int) -> Iterator[tuple[int, Self]]:
        """Partition by head bits above ``low_bits``, yielding each prefix and its stripped keys."""
        prefixes = self.heads >> np.uint64(low_bits)
        heads = self.heads & _mask(low_bits)
        for start, end in pairwise([*find_run_starts(prefixes), len(heads)]):
            partition = KeyCounts(
                heads[start:end], self.tails[start:end], self.counts[start:end]
            )
            yield int(prefixes[start]), partition

    def _added_up(self, sort_kind: str) -> Self:
        has_tails = self.tails.any()
        order = (
            np.lexsort((self.tails, self.heads))
            if has_tails
            else self.heads.argsort(kind=sort_kind)
        )
        heads = self.heads[order]
        tails = self.tails[order] if has_tails else self.tails
        starts = find_run_starts(heads, tails)
        return KeyCounts(
            heads[starts], tails[starts], np.add.reduceat(self.counts[order], starts)
        )


class Permutation(NamedTuple):
    """A bijection from n-grams of ``length`` ids to uniformly distributed keys of equal bit width."""

    length: int
    id_bits: int

    @property
    def head_bits(self) -> int:
        return min(64, self.length * self.id_bits)

    @property
    def tail_bits(self) -> int:
        return self.length * self.id_bits - self.head_bits

    def keys(self, columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Encode n-grams as key heads and tails, given one id array per n-gram position."""
        shift = np.uint64(self.id_bits)
        carry_shift = np.uint64(64 - self.id_bits)
        heads = tails = np.zeros(len(columns[0]), np.uint64)
        for ids in columns:
            heads, tails = (
                heads << shift | ids.astype(np.uint64),
                tails << shift | heads >> carry_shift,
            )
        return self._scrambled(heads ^ mix(tails), _MULTIPLIERS), tails

    def ids(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Decode keys into n-grams, with one row of ids per key."""
        shift = np.uint64(self.id_bits)
        carry_shift = np.uint64(64 - self.id_bits)
        inverses = [
            pow(multiplier, -1, 1 << 64) for multiplier in reversed(_MULTIPLIERS)
        ]
        heads = self._scrambled(heads, inverses) ^ mix(tails)
        columns = []
        for _ in range(self.length):
            columns.append(heads & _mask(self.id_bits))
            heads = heads >> shift | tails << carry_shift
            tails = tails >> shift
        return np.stack(columns[::-1], axis=1).astype(np.int64)

    def _scrambled(self, heads: np.ndarray, multipliers: Sequence[int]) -> np.ndarray:
        # A half-width xorshift is its own inverse, and an odd multiplier has a modular inverse.
        half_width = np.uint64((self.head_bits + 1) // 2)
        mask = _mask(self.head_bits)
        for multiplier in multipliers:
            heads = (heads ^ heads >> half_width) * np.uint64(multiplier) & mask
        return heads ^ heads >> half_width


class QuotientFilter(NamedTuple):
    """An immutable rank-and-select quotient filter encoding a ``KeyCounts`` of ``size`` keys.

    There are about as many home slots as keys. Remainders are stored contiguously in key order, and
    the i-th set bit of ``run_ends`` ends the run of the i-th set bit of ``occupieds``. Only keys
    flagged in ``repeated`` have a counter, which is stored as a varint.
    """

    size: int
    head_bits: int
    tail_bits: int
    occupieds: bytes
    run_ends: bytes
    remainders: bytes
    tails: bytes
    repeated: bytes
    counters: bytes

    @classmethod
    def of(cls, key_counts: KeyCounts, head_bits: int, tail_bits: int) -> Self:
        """Build a filter from non-empty key counts."""
        size = len(key_counts.heads)
        is_repeated = key_counts.counts > 1
        remainder_bits = _remainder_bits(size, head_bits)
        quotients = key_counts.heads >> np.uint64(remainder_bits)
        occupied = np.zeros(1 << head_bits - remainder_bits, bool)
        occupied[quotients] = True
        return cls(
            size,
            head_bits,
            tail_bits,
            occupieds=np.packbits(occupied).tobytes(),
            run_ends=np.packbits(
                np.append(quotients[1:] != quotients[:-1], True)
            ).tobytes(),
            remainders=_pack_bits(key_counts.heads, remainder_bits),
            tails=_pack_bits(key_counts.tails, tail_bits),
            repeated=np.packbits(is_repeated).tobytes(),
            counters=_to_varints(key_counts.counts[is_repeated]),
        )

    def tally(self) -> KeyCounts:
        """Decode the filter into its original keys and counts."""
        remainder_bits = _remainder_bits(self.size, self.head_bits)
        run_lengths = np.diff(_set_bit_positions(self.run_ends), prepend=-1)
        quotients = np.repeat(
            _set_bit_positions(self.occupieds).astype(np.uint64), run_lengths
        )
        remainders = _unpack_bits(self.remainders, self.size, remainder_bits)
        counts = np.ones(self.size, np.int64)
        counts[_set_bit_positions(self.repeated)] = _from_varints(self.counters)
        tails = _unpack_bits(self.tails, self.size, self.tail_bits)
        return KeyCounts(
            quotients << np.uint64(remainder_bits) | remainders, tails, counts
        )


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _remainder_bits(size: int, head_bits: int) -> int:
    return max(0, head_bits - (size - 1).bit_length())


def _set_bit_positions(bit_vector: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bit_vector, np.uint8)).view(bool))


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack the low ``width`` bits of the values: one plane per full byte, then one per extra bit."""
    octets = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    full_bytes, extra_bits = divmod(width, 8)
    planes = [
        octets[:full_bytes],
        *(np.packbits(octets[full_bytes] & 1 << bit) for bit in range(extra_bits)),
    ]
    return b"".join(plane.tobytes() for plane in planes)


def _unpack_bits(packed: bytes, size: int, width: int) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8)
    octets = np.zeros((8, size), np.uint8)
    full_bytes, extra_bits = divmod(width, 8)
    octets[:full_bytes] = planes[: full_bytes * size].reshape(full_bytes, size)
    for bit, plane in enumerate(
        planes[full_bytes * size :].reshape(extra_bits, (size + 7) // 8)
    ):
        octets[full_bytes] |= np.unpackbits(plane, count=size) << bit
    return octets.T.copy().view("<u8").ravel()


def _to_varints(counts: np.ndarray) -> bytes:
    """Encode positive integers as LEB128 varints: 7-bit groups, lowest first, with a continuation bit."""
    shifted = counts[:, None] >> np.arange(
        0, int(counts.max(initial=0)).bit_length(), 7
    )
    shifted = shifted[shifted > 0]
    return (shifted & 127 | (shifted > 127) << 7).astype(np.uint8).tobytes()


def _from_varints(encoded: bytes) -> np.ndarray:
    octets = np.frombuffer(encoded, np.uint8).astype(np.int64)
    offsets = np.append(0, np.flatnonzero(octets < 128) + 1)
    _, byte_positions = expand_ranges(np.zeros_like(offsets[1:]), np.diff(offsets))
    return np.add.reduceat((octets & 127) << 7 * byte_positions, offsets[:-1])
