"""Prefilter a large table by another table's keys without shuffling the large table.

The lookup keys are inserted into a split-block Bloom filter: each key hashes to a block of eight
64-bit words and sets one bit in each. The filter is a DataFrame with one row per block. It is built
by an aggregation and probed by a broadcast join, so both steps run in generated code on all
executors.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    expr,
    pmod,
    xxhash64,
)

MAX_BYTES_SETTING = "spark.stratokeep.keyFilter.maxBytes"
_MAX_BYTES = 128 << 20

_WORDS = 8
_BLOCK_BITS = 64 * _WORDS
# Bits per key for false positive rates of about 0.1% and 10%, respectively.
_BEST_BITS, _FEWEST_BITS = 16, 6


def should_prefilter(df: DataFrame) -> bool:
    """Return whether a table is too large to broadcast. Smaller ones cost less than the filter."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes > df.sparkSession._jconf.autoBroadcastJoinThreshold()


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Keep rows whose ``keys`` occur in ``lookup_df``. Callers must tolerate false positives.

    The number of distinct lookup keys is estimated first. If their Bloom filter fits within the
    session's ``MAX_BYTES_SETTING`` (enough for 170 million keys by default), it is broadcast and
    ``df`` is filtered without a shuffle. Otherwise, this falls back to a shuffle semi join.
    """
    key_hash = xxhash64(*keys).alias("_hash")
    hashed_df = df.select("*", key_hash)
    lookup_df = lookup_df.select(key_hash)
    num_keys = lookup_df.agg(approx_count_distinct("_hash", rsd=0.1)).first()[0]
    max_bits = 8 * int(df.sparkSession.conf.get(MAX_BYTES_SETTING, str(_MAX_BYTES)))
    if num_keys * _FEWEST_BITS > max_bits:
        return hashed_df.join(lookup_df.distinct(), "_hash", "left_semi").drop("_hash")

    num_blocks = max(1, math.ceil(min(num_keys * _BEST_BITS, max_bits) / _BLOCK_BITS))
    masks = [
        f"shiftleft(1L, int(shiftright(_bits, {6 * i}) & 63))" for i in range(_WORDS)
    ]
    words = [expr(f"bit_or({mask}) AS _word{i}") for i, mask in enumerate(masks)]
    bloom_df = (
        _with_bloom_positions(lookup_df, num_blocks)
        .groupBy(col("_block").alias("_filled"))
        .agg(*words)
    )
    bit_checks = [f"_word{i} & {mask} != 0" for i, mask in enumerate(masks)]
    might_contain = expr(" AND ".join(["_block = _filled", *bit_checks]))
    filtered_df = _with_bloom_positions(hashed_df, num_blocks).join(
        broadcast(bloom_df), might_contain, "left_semi"
    )
    return filtered_df.drop("_hash", "_block", "_bits")


def _with_bloom_positions(hashed_df: DataFrame, num_blocks: int) -> DataFrame:
    """Add each key's ``_block`` index and ``_bits``, which encodes its bit offset in each word."""
    return hashed_df.withColumns(
        {"_block": pmod("_hash", num_blocks), "_bits": xxhash64("_hash")}
    )
