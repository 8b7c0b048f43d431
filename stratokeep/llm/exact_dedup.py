"""Incremental exact deduplication of a corpus ingested in batches.

Texts are duplicates if they are identical after ASCII lowercasing. Each batch is committed as an
immutable snapshot, with static binary fuse filters over the digests of texts first seen in that
batch. Later batches probe these filters: only positives are looked up in the snapshot's exact-match
buckets and compared byte by byte. Duplicates within a batch are grouped separately, also by byte
content. A digest or filter match alone never marks a text as a duplicate.

Only texts that need to be compared are shuffled.

Null and empty texts are treated as equal. Rows with a null id are dropped, rows with the same id
are deduplicated by keeping the maximum text, and other columns are ignored regardless of name.
Texts of any length are compared in full, using a few times their size in worker memory.
"""

import hashlib
import json
import math
import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    width_bucket,
    xxhash64,
)

from stratokeep.llm.batches import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    map_text_chunks,
)
from stratokeep.llm.fuse_filter import FuseFilter
from stratokeep.llm.rows import documents
from stratokeep.operators.key_filter import prefilter_by_keys
from stratokeep.storage import (
    Folder,
    ScratchTables,
    materialize,
    observe_metrics,
    write_table,
)

KEYS_PER_FILTER = 250_000

# Maximum number of id ranges pushed down to the scan when looking up texts.
_ID_RANGES = 32
_SNAPSHOT_MARKER_FILE = "SNAPSHOT.json"
_MEMBERS_SCHEMA = "doc_id long, digest binary, group_id long, shard long"
_FILTERS_SCHEMA = "shard long, seed int, segment_length int, cells binary"

type Digest = Callable[[bytes], bytes]


def sha256(content: bytes) -> bytes:
    """Return the SHA-256 hash of ``content``. This is the default digest function."""
    return hashlib.sha256(content).digest()


@dataclass(frozen=True)
class Snapshot:
    """A committed batch. ``texts`` is not copied, so its source table must not change.

    ``members`` maps each ``doc_id`` to its ``digest`` and ``group_id``, the id of the canonical
    document in the first snapshot containing that text. It is partitioned by ``shard`` into
    exact-match buckets, each with its own filter.
    """

    texts: DataFrame
    members: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def open(cls, batch_df: DataFrame, location: str) -> Self:
        """Load the snapshot that ``ingest`` wrote for ``batch_df``. Fails if it is incomplete."""
        spark = batch_df.sparkSession
        num_shards = json.loads(
            Folder(spark, location).read_text(_SNAPSHOT_MARKER_FILE)
        )["shards"]
        members_df = spark.read.schema(_MEMBERS_SCHEMA).parquet(f"{location}/members")
        filters_df = spark.read.schema(_FILTERS_SCHEMA).parquet(f"{location}/filters")
        return cls(documents(batch_df), members_df, filters_df, num_shards)

    def screen(self, digests_df: DataFrame, num_digests: int) -> DataFrame:
        """Probe the filters with ``num_digests`` distinct digests and return the possible matches.

        Digests are shuffled to their shard's filter in chunks of bounded size, so no broadcast is
        needed and a batch can be much larger than the snapshot.
        """
        chunks_per_shard = max(
            math.ceil(num_digests / self.shards / (KEYS_PER_FILTER // 8)), 1
        )
        keyed_df = _with_filter_keys(digests_df, self.shards)
        chunked_df = keyed_df.groupBy(
            "shard", pmod(xxhash64("key"), lit(chunks_per_shard))
        ).agg(collect_list(struct("key", "digest")).alias("parcel"))
        probes_df = chunked_df.select("shard", "parcel").join(self.filters, "shard")
        return map_partitions(probes_df, _probe_filters, "digest binary")

    def buckets(self, digests_df: DataFrame) -> DataFrame:
        """Look up distinct texts by digest, returning ``digest``, ``content`` and ``group_id``.

        ``digests_df`` should already be materialized. Only the buckets for these digests are read,
        and the text scan is limited to the id ranges found in them.
        """
        (shard_ids,) = (
            _with_filter_keys(digests_df, self.shards).agg(collect_set("shard")).first()
        )
        entries_df = _select_canonical_members(
            self.members.filter(col("shard").isin(shard_ids))
        )
        entries_df = entries_df.select("doc_id", "digest").join(
            digests_df, "digest", "left_semi"
        )
        entries_df, id_metrics = observe_metrics(
            entries_df, first=F.min("doc_id"), last=F.max("doc_id")
        )
        entries_df = materialize(entries_df, "bucket-entries")
        id_bounds = [
            lit(id_metrics.get[metric]).cast("double") for metric in ("first", "last")
        ]
        id_ranges = entries_df.groupBy(
            width_bucket("doc_id", *id_bounds, lit(_ID_RANGES - 1))
        )
        id_ranges = id_ranges.agg(F.min("doc_id"), F.max("doc_id")).collect()
        range_predicates = [
            col("doc_id").between(low, high) for _, low, high in id_ranges
        ]
        texts_df = self.texts.filter(reduce(operator.or_, range_predicates, lit(False)))
        return _join_content(texts_df, entries_df).withColumnRenamed(
            "doc_id", "group_id"
        )


def ingest(
    batch_df: DataFrame,
    previous_snapshots: Sequence[Snapshot],
    location: str,
    *,
    keys_per_filter: int = KEYS_PER_FILTER,
    digest: Digest = sha256,
) -> Snapshot:
    """Find duplicates within a batch and in previous snapshots, then commit it to ``location``.

    Batches must have disjoint ids and use the same ``digest`` function.
    """
    return _write_snapshot(
        documents(batch_df), previous_snapshots, location, keys_per_filter, digest
    )


def copy_groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and digest for each document in the snapshots.

    The document with the highest id in each duplicate group is kept.
    """
    members_df = reduce(
        DataFrame.unionByName, [snapshot.members for snapshot in snapshots]
    )
    aggregations = F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    groups_df = (
        members_df.groupBy("group_id").agg(*aggregations).filter(col("group_size") > 1)
    )
    keep_id = coalesce("keep_id", "doc_id")
    return members_df.join(
        materialize(groups_df, "copy-groups"), "group_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "digest",
    )


def deduplicate(
    docs_df: DataFrame,
    *,
    batches: int = 2,
    keys_per_filter: int = KEYS_PER_FILTER,
    digest: Digest = sha256,
) -> DataFrame:
    """Ingest a whole table in ``batches`` id ranges and return its ``copy_groups``.

    The result does not depend on ``batches``; more batches reduce peak shuffle storage. Empty input
    produces empty output.
    """
    if batches < 1:
        raise ValueError("at least one batch is needed")
    texts_df = documents(docs_df)
    min_id, max_id = (
        bound or 0 for bound in texts_df.agg(F.min("doc_id"), F.max("doc_id")).first()
    )
    range_width = (max_id - min_id) // batches + 1
    with ScratchTables(docs_df.sparkSession, "snapshots") as scratch:
        snapshots: list[Snapshot] = []
        for start in range(min_id, max_id + 1, range_width):
            batch_df = texts_df.filter(
                col("doc_id").between(start, min(start + range_width - 1, max_id))
            )
            location = f"{scratch.location}/snapshot-{len(snapshots)}"
            snapshots.append(
                _write_snapshot(batch_df, snapshots, location, keys_per_filter, digest)
            )
        return materialize(copy_groups(snapshots), "exact-copies")


def _write_snapshot(
    texts_df: DataFrame,
    previous_snapshots: Sequence[Snapshot],
    location: str,
    keys_per_filter: int,
    digest: Digest,
) -> Snapshot:
    spark = texts_df.sparkSession
    with ScratchTables(spark, "ingest") as scratch:
        hashed_df = map_text_chunks(
            texts_df, partial(_compute_digests, digest), "doc_id long, digest binary"
        )
        hashed_df = scratch.table(hashed_df, "digests")
        num_docs = hashed_df.count()
        num_shards = max(math.ceil(num_docs / keys_per_filter), 1)
        counts_df = hashed_df.groupBy("digest").count()
        filter_hits = [
            scratch.table(snapshot.screen(counts_df, num_docs), "positives")
            for snapshot in previous_snapshots
        ]
        duplicate_digests_df = counts_df.filter(col("count") > 1).select("digest")
        # Materialize both lookups below first so that AQE can split partitions skewed by a hot key.
        candidate_digests_df = scratch.table(
            reduce(DataFrame.union, filter_hits, duplicate_digests_df), "doubtful"
        )
        candidates_df = scratch.table(
            hashed_df.join(candidate_digests_df, "digest", "left_semi"), "suspect-ids"
        )
        candidates_df = scratch.table(
            _join_content(texts_df, candidates_df), "suspects"
        )

        existing_groups = [
            snapshot.buckets(digests_df)
            for snapshot, digests_df in zip(previous_snapshots, filter_hits)
        ]
        groups_df = scratch.table(
            _group_by_content(candidates_df, existing_groups), "groups"
        )
        assignments_df = candidates_df.join(groups_df, ["digest", "content"]).select(
            "doc_id", "group_id"
        )
        members_df = hashed_df.join(assignments_df, "doc_id", "left").select(
            "doc_id", "digest", coalesce("group_id", "doc_id").alias("group_id")
        )
        members_df = (
            _with_filter_keys(members_df, num_shards)
            .drop("key")
            .hint("rebalance", "shard")
        )
        members_df = write_table(
            members_df, f"{location}/members", partition_by="shard"
        )

    keys_df = _with_filter_keys(
        _select_canonical_members(members_df), num_shards
    ).select("shard", "key")
    filters_df = map_groups(keys_df, ["shard"], _build_filters, _FILTERS_SCHEMA)
    filters_df = write_table(filters_df, f"{location}/filters")
    Folder(spark, location).write_text(
        _SNAPSHOT_MARKER_FILE, json.dumps({"shards": num_shards})
    )
    return Snapshot(texts_df, members_df, filters_df, num_shards)


def _group_by_content(
    candidates_df: DataFrame, existing_groups: list[DataFrame]
) -> DataFrame:
    """Return one row per distinct content, reusing its existing group id or assigning a new one."""
    groups_df = candidates_df.groupBy("digest", "content").agg(
        F.min("doc_id").alias("new_id")
    )
    if not existing_groups:
        return groups_df.withColumnRenamed("new_id", "group_id")
    joined_df = groups_df.join(
        reduce(DataFrame.union, existing_groups), ["digest", "content"], "left"
    )
    return joined_df.select(
        "digest", "content", coalesce("group_id", "new_id").alias("group_id")
    )


def _select_canonical_members(members_df: DataFrame) -> DataFrame:
    return members_df.filter(col("doc_id") == col("group_id"))


def _with_filter_keys(digests_df: DataFrame, num_shards: int) -> DataFrame:
    key = xxhash64("digest")
    return digests_df.withColumns({"key": key, "shard": pmod(key, lit(num_shards))})


def _join_content(texts_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add normalized ``content`` to materialized entries, dropping other texts before shuffling."""

    def normalize_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "digest": chunk["digest"],
            "content": _normalize_content(chunk),
        }

    matched_df = prefilter_by_keys(texts_df, entries_df, ["doc_id"]).join(
        entries_df, "doc_id"
    )
    return map_text_chunks(
        matched_df, normalize_chunk, "doc_id long, digest binary, content binary"
    )


def _normalize_content(chunk: pa.RecordBatch) -> pa.Array:
    return pc.ascii_lower(chunk["text"]).cast(pa.binary())


def _compute_digests(digest: Digest, chunk: pa.RecordBatch) -> Columns:
    return {
        "doc_id": chunk["doc_id"],
        "digest": list(map(digest, _normalize_content(chunk).to_pylist())),
    }


def _build_filters(keys: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
    for start, shard_keys in zip(
        offsets, np.split(keys["key"].to_numpy(), offsets[1:-1])
    ):
        fuse_filter = FuseFilter.build(shard_keys)
        yield {
            "shard": keys["shard"][start : start + 1],
            "seed": [fuse_filter.seed],
            "segment_length": [fuse_filter.segment_length],
            "cells": [fuse_filter.cells.tobytes()],
        }


def _probe_filters(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for row in batch.to_struct_array():
            cells = np.frombuffer(row["cells"].as_buffer(), np.uint8)
            fuse_filter = FuseFilter(
                row["seed"].as_py(), row["segment_length"].as_py(), cells
            )
            keys, digests = row["parcel"].values.flatten()
            yield {"digest": digests.filter(fuse_filter.may_contain(keys.to_numpy()))}
