"""Bloom filter cascade for exact set membership over a known universe of keys.

The first level stores the member keys. The second stores the first level's false positives, the
third stores the members that are false positives of the second, and so on until a level has no
false positives. A key is a member if it passes an odd number of levels.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, bit_or, sha2, substring, unhex

from stratokeep.llm.arrays import from_string_array, mix
from stratokeep.llm.batches import Batches, Columns, map_partitions
from stratokeep.storage import ScratchTables

_DIGEST_BYTES = 16
# A level's false positive rate is 1 in 2 ** probes. Levels after the first use the minimum.
_FEWEST_PROBES, _MOST_PROBES = 6, 40


def digest(key: Column) -> Column:
    """Return the collision-resistant digest that represents a key in a cascade."""
    return unhex(substring(sha2(key, 256), 1, 2 * _DIGEST_BYTES))


class BloomLevel(NamedTuple):
    """A Bloom filter seeded by ``depth``, so false positives are independent across levels."""

    depth: int
    probes: int
    words: np.ndarray

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys whose probed bits are all set."""
        indices = np.arange(len(keys))
        for probe in range(self.probes):
            word_indices, masks = _probe_positions(
                keys[indices], self.depth, probe, len(self.words)
            )
            indices = indices[self.words[word_indices] & masks != 0]
        return indices


class BloomCascade(NamedTuple):
    """Filter levels for one member set. Results are undefined for keys outside its universe."""

    levels: list[BloomLevel]

    def contains(self, digests: pa.Array) -> np.ndarray:
        """Return a boolean mask of the digests that are members."""
        keys = _split_digests(digests)
        is_member = np.zeros(len(keys), bool)
        indices = np.arange(len(keys))
        for level in self.levels:
            indices = indices[level.passing(keys[indices])]
            is_member[indices] = level.depth % 2 == 0
        return is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade that distinguishes ``members`` from all other keys in ``universe``.

    Both inputs need a ``digest`` column. The universe is scanned twice and may contain duplicates;
    only distinct keys that pass the first level are shuffled. That level is sized to produce about
    as many false positives as there are members. The whole cascade uses under ten bytes per
    member, for any universe up to a trillion times the size of the member set.
    """
    with ScratchTables(members.sparkSession, "cascade") as scratch:
        included = scratch.table(members.select("digest").distinct(), "listed")
        excluded, num_keys, levels = universe.select("digest"), included.count(), []
        if not num_keys:
            return BloomCascade(levels)
        size_ratio = (
            excluded.agg(approx_count_distinct("digest")).first()[0] // num_keys
        )
        num_probes = min(max(size_ratio.bit_length(), _FEWEST_PROBES), _MOST_PROBES)
        while num_keys:
            levels.append(_build_level(included, num_keys, len(levels), num_probes))
            level = members.sparkSession.sparkContext.broadcast(levels[-1])
            false_positives = map_partitions(
                excluded, partial(_filter_by_level, level), "digest binary"
            )
            if len(levels) == 1:
                false_positives = false_positives.distinct().join(
                    included, "digest", "left_anti"
                )
            included, excluded = scratch.table(false_positives, "mistakes"), included
            level.destroy()
            num_keys, num_probes = included.count(), _FEWEST_PROBES
        return BloomCascade(levels)


def _build_level(
    keys: DataFrame, num_keys: int, depth: int, num_probes: int
) -> BloomLevel:
    """Build one Bloom filter by merging per-partition bit arrays with bitwise OR."""
    num_words = math.ceil(num_keys * num_probes / math.log(2) / 64)

    def set_bits(batches: Batches) -> Iterator[Columns]:
        words = np.zeros(num_words, np.uint64)
        for batch in batches:
            digest_halves = _split_digests(batch["digest"])
            for probe in range(num_probes):
                np.bitwise_or.at(
                    words, *_probe_positions(digest_halves, depth, probe, num_words)
                )
        indices = np.flatnonzero(words)
        yield {"place": indices, "word": words[indices].view(np.int64)}

    partial_filters = map_partitions(keys, set_bits, "place long, word long")
    merged = (
        partial_filters.groupBy("place").agg(bit_or("word").alias("word")).toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[merged["place"].to_numpy()] = merged["word"].to_numpy()
    return BloomLevel(depth, num_probes, words.view(np.uint64))


def _filter_by_level(level: Broadcast, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        yield {
            "digest": batch["digest"].take(
                level.value.passing(_split_digests(batch["digest"]))
            )
        }


def _split_digests(digests: pa.Array) -> np.ndarray:
    return from_string_array(digests)[0].view("<u8").reshape(-1, 2)


def _probe_positions(
    keys: np.ndarray, depth: int, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each key to a word index below ``num_words`` and a single-bit mask."""
    seed = mix(np.array([depth * _MOST_PROBES + probe + 1], np.uint64))
    hashes = mix(mix(keys[:, 0] ^ seed) + keys[:, 1])
    return (hashes >> np.uint64(6)) % np.uint64(num_words), np.uint64(1) << (
        hashes & np.uint64(63)
    )
