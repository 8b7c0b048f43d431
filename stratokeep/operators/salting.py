"""Salted lookup joins that handle key skew, with or without adaptive query execution.

Rows with a hot key are distributed across several salts, and the matching lookup rows are
replicated once per salt. All other keys use a single salt, so the lookup table barely grows.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from stratokeep.session import get_shuffle_partitions

# A key outside the N most frequent accounts for less than 1/N of the rows.
_MAX_HOT_KEYS = 256
_SKETCH_ITEMS = 4096
# Salts hash to arbitrary tasks, so each is sized to a fraction of the average rows per task.
_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Hot keys for a salted join; ``salts`` maps each key's hash to its salt count.

    This only affects partitioning. The join result is the same whichever keys are treated as hot.
    """

    salts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, *keys: Column | str) -> Self:
        """Detect hot keys across the given columns in one pass, using a fixed-size sketch for each."""
        hot_keys_per_column = cls.find_each(df, *keys)
        salt_counts = sorted(
            (count, key_hash)
            for hot_keys in hot_keys_per_column
            for key_hash, count in hot_keys.salts.items()
        )
        return cls({key_hash: count for count, key_hash in salt_counts if count > 1})

    @classmethod
    def find_each(cls, df: DataFrame, *keys: Column | str) -> list[Self]:
        """Detect each column's keys that exceed the target row count per salt, in a single pass."""
        column_names = [f"key{index}" for index in range(len(keys))]
        hashes = df.select(*map(xxhash64, keys)).toDF(*column_names)
        sketches = [
            f"approx_top_k({name}, {_MAX_HOT_KEYS}, {_SKETCH_ITEMS})"
            for name in column_names
        ]
        total_rows, *top_keys_per_column = hashes.selectExpr(
            "count(*)", *sketches
        ).first()
        rows_per_salt = total_rows / (
            _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        )
        return [
            cls(
                {
                    key_hash: math.ceil(count / max(1, rows_per_salt))
                    for key_hash, count in top_keys
                    if count > rows_per_salt
                }
            )
            for top_keys in top_keys_per_column
        ]

    def holds(self, key: Column | str) -> Column:
        """Return whether a row's ``key`` is a hot key. The result is never null."""
        return xxhash64(key).isin(list(self.salts))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: str,
        lookup_key: str,
        salt_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted 'inner' or 'left' join on ``key == lookup_key`` and drop ``lookup_key``.

        ``salt_by`` distinguishes rows that share a hot key and assigns their salts deterministically
        across task retries. Null keys are salted too, so those unmatched rows are also distributed.
        """
        salted_df = df.withColumn("_salt", pmod(F.hash(salt_by), self._salts_of(key)))
        exploded_salts = explode(sequence(lit(0), self._salts_of(lookup_key) - 1))
        replicated_df = lookup_df.withColumn("_table_salt", exploded_salts)
        # The hash comes first so that it resolves nearly all comparisons in a sort-merge join.
        join_condition = (xxhash64(key) == xxhash64(lookup_key)) & (
            col(key) == col(lookup_key)
        )
        join_condition &= col("_salt") == col("_table_salt")
        return salted_df.join(replicated_df, join_condition, how).drop(
            "_salt", "_table_salt", lookup_key
        )

    def _salts_of(self, key: str) -> Column:
        if not self.salts:
            return lit(1)
        map_entries = ", ".join(
            f"{key_hash}L, {salt_count}" for key_hash, salt_count in self.salts.items()
        )
        return coalesce(
            try_element_at(expr(f"map({map_entries})"), xxhash64(key)), lit(1)
        )
