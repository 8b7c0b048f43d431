"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their
next free slot in round-robin order. Slot counts therefore differ by at most one, and adding or
removing a shard remaps few other slots. A row's key hashes to a slot, which maps to a shard.

The table depends only on the shard names. Rows are assigned with a broadcast join, which avoids
a shuffle and runs entirely in the JVM.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

TABLE_SIZE = 65_537
# Limits the size of the broadcast table, which holds two integers per slot.
MAX_TABLE_SIZE = 1 << 21


def generate_shard_names(num_shards: int) -> list[str]:
    """Generate ``num_shards`` shard names. Existing names stay stable as the count grows."""
    return [f"shard-{number:05d}" for number in range(num_shards)]


def build_slot_table(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[str]:
    """Return the shard assigned to each slot. The order of ``shards`` does not affect the result."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("give at least one shard, and no name twice")
    if not len(shards) <= table_size <= MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(
            f"the table size must be a prime from {len(shards)} to {MAX_TABLE_SIZE}"
        )
    round_robin = cycle(
        [(shard, _iter_slot_permutation(shard, table_size)) for shard in sorted(shards)]
    )
    shard_by_slot: dict[int, str] = {}
    for shard, preferences in islice(round_robin, table_size):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(table_size)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Keys are hashed as strings, so assignment does not depend on the column type. Rows with equal
    keys, including null, share a shard. Other columns have no effect; empty input returns no rows.
    """
    shard_names = sorted(shards)
    slot = pmod(xxhash64(col(key).cast("string")), lit(table_size)).cast("int")
    hashed = df.withColumn("slot", slot).drop("shard")
    lookup = _build_lookup_table(df.sparkSession, shard_names, table_size)
    shard = lit(shard_names)[lookup["shard"]].alias("shard")
    joined = hashed.join(broadcast(lookup), hashed["slot"] == lookup["slot"], "left")
    return joined.select(hashed["*"], shard)


def write_shards(df: DataFrame, output_path: str, key: str = "doc_id") -> None:
    """Write the output of ``assign_shards`` to a new Parquet table partitioned by shard.

    Spark sizes write tasks by bytes, so a large shard is split across several tasks.
    """
    rebalanced = df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot", key
    )
    rebalanced.write.parquet(output_path, partitionBy="shard")


def _build_lookup_table(
    spark: SparkSession, shard_names: list[str], table_size: int
) -> DataFrame:
    index_by_name = {name: str(index) for index, name in enumerate(shard_names)}
    indices_csv = ",".join(
        index_by_name[name] for name in build_slot_table(shard_names, table_size)
    )
    shard_indices = split(lit(indices_csv), ",").cast("array<int>")
    return spark.range(1, numPartitions=1).select(
        posexplode(shard_indices).alias("slot", "shard")
    )


def _iter_slot_permutation(shard: str, table_size: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. The table size is prime, so any stride visits all."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    stride = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((offset + i * stride) % table_size for i in range(table_size))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
