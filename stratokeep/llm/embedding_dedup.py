"""Near-duplicate embedding detection by collision counting on sorted one-dimensional projections.

``collisions`` generates candidate pairs, which are verified by cosine similarity in double
precision. Its windows cover a fixed fraction of all points, so collision counting alone would be
quadratic in the number of vectors per label. Large labels are therefore bucketed with
random-hyperplane LSH, using enough hash tables to reach the target recall, and collisions are
counted within each bucket. A pair is counted only in the first bucket it shares. Oversized buckets
are split into tiles that together cover every pair.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    greatest,
    lit,
    log,
    log2,
    posexplode,
    size,
    when,
    xxhash64,
)

from stratokeep.llm.arrays import to_list_array
from stratokeep.llm.batches import Batches, Columns, map_groups, map_partitions
from stratokeep.llm.collisions import CollisionCounter
from stratokeep.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    merge_edge_summaries,
    summarize_edges,
)
from stratokeep.llm.rows import deduplicate_by_key, salt_groups, replicate_to_tiles
from stratokeep.operators.key_filter import prefilter_by_keys
from stratokeep.storage import ScratchTables, materialize

# Each hash table shuffles a copy of the vectors, so limit how many are processed at once.
_HASH_TABLES_PER_PASS = 8
_VERIFY_BATCH_ELEMENTS = 1 << 20


def near_duplicate_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.93,
    recall: float = 0.999,
    projections: int = 32,
    cell_size: int = 2048,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    Returns one row per vector with ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its
    connected component) and ``kept`` (whether the two ids match). A pair at the threshold is found
    with probability ``recall`` regardless of table size, and more similar pairs with a higher
    probability. Pairs below the threshold are never linked.

    A row gets no links if its label is null, or if its vector is null, zero, or has a null or
    non-finite component. Vectors of different dimensions are not compared. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored. Empty input produces empty
    output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    deduped_df = deduplicate_by_key(
        vectors.select("vec_id", "label", "embedding"), "vec_id", "embedding"
    )
    valid_df = deduped_df.filter(_is_valid_embedding())
    stage_recall = math.sqrt(recall)
    counter = CollisionCounter.calibrated(threshold, stage_recall, projections)
    with ScratchTables(vectors.sparkSession, "vectors") as scratch:
        grouped = valid_df.groupBy("label", "embedding")
        classes_df = grouped.agg(
            F.min("vec_id").cast("long").alias("id"), count("*").alias("copies")
        )
        classes_df = scratch.table(
            classes_df.withColumn("length", size("embedding")), "classes"
        )
        plans_df = scratch.table(
            _plan_hash_tables(classes_df, threshold, stage_recall, cell_size), "plans"
        )
        bucketed_df = scratch.table(
            _assign_buckets(classes_df.join(plans_df, ["label", "length"])), "cells"
        )
        num_tables = plans_df.agg(F.max("cuttings")).first()[0] or 1
        pass_summaries = [
            _run_search_pass(
                scratch,
                bucketed_df,
                first_table,
                cell_size,
                partial(_link_similar_vectors, counter, threshold),
            )
            for first_table in range(0, num_tables, _HASH_TABLES_PER_PASS)
        ]
        links_df = merge_edge_summaries(
            scratch, reduce(DataFrame.union, pass_summaries)
        )
        joined_df = _assign_duplicate_classes(valid_df, classes_df).join(
            links_df, "id", "left"
        )
        components_df = joined_df.select(
            "vec_id",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "id").alias("component_id"),
        )
        result_df = components_df.union(
            deduped_df.filter(~_is_valid_embedding()).select("vec_id", lit(0), "vec_id")
        )
        is_canonical = col("vec_id") == col("component_id")
        return materialize(
            result_df.withColumn("kept", is_canonical), "near-duplicate-vectors"
        )


def _assign_duplicate_classes(valid_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Map each vec_id to its class's ``id`` and ``copies``, shuffling only exact duplicates."""
    join_keys = ["label", "embedding"]
    has_duplicates = col("copies") > 1
    duplicates_df = prefilter_by_keys(
        valid_df, classes_df.filter(has_duplicates), join_keys
    ).join(classes_df.filter(has_duplicates), join_keys)
    singletons_df = classes_df.filter(~has_duplicates).select("id", "id", "copies")
    return duplicates_df.select("vec_id", "id", "copies").union(singletons_df)


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    return coalesce(col("label").isNotNull() & is_finite & is_nonzero, lit(False))


def _plan_hash_tables(
    classes_df: DataFrame, threshold: float, recall: float, bucket_size: int
) -> DataFrame:
    """Compute the ``group`` id, hyperplanes per table and table count for each label and length."""
    num_planes = greatest(ceil(log2(count("*") / bucket_size)), lit(0))
    miss_probability = 1 - F.pow(lit(1 - math.acos(threshold) / math.pi), num_planes)
    num_tables = when(
        num_planes > 0, ceil(math.log(1 - recall) / log(miss_probability))
    ).otherwise(1)
    return classes_df.groupBy("label", "length").agg(
        F.min("id").alias("group"),
        num_planes.alias("planes"),
        num_tables.alias("cuttings"),
    )


def _assign_buckets(planned_df: DataFrame) -> DataFrame:
    """Assign each vector to one bucket in every hash table of its group."""
    passthrough_cols = ["group", "id", "copies", "embedding"]

    def hash_vectors(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            plans = np.column_stack(
                [batch[name] for name in ("length", "cuttings", "planes")]
            )
            for plan in np.unique(plans, axis=0):
                plan_rows = batch.filter((plans == plan).all(axis=1))
                vectors, (dimension, num_tables, num_planes) = (
                    _normalize_vectors(plan_rows),
                    plan,
                )
                normals = np.random.default_rng(1).standard_normal(
                    (num_tables, dimension, num_planes)
                )
                buckets = [
                    (vectors @ table_normals > 0) @ (1 << np.arange(num_planes))
                    for table_normals in normals
                ]
                offsets = np.arange(len(plan_rows) + 1) * num_tables
                columns = {name: plan_rows[name] for name in passthrough_cols}
                yield columns | {
                    "cells": to_list_array(np.column_stack(buckets).ravel(), offsets)
                }

    schema = f"{planned_df.select(*passthrough_cols).schema.toNullable().toDDL()}, cells array<long>"
    return map_partitions(planned_df.drop("label"), hash_vectors, schema)


def _run_search_pass(
    scratch: ScratchTables,
    bucketed_df: DataFrame,
    first_table: int,
    bucket_size: int,
    link_fn,
) -> DataFrame:
    """Return the edge summaries for one pass over the hash tables starting at ``first_table``."""
    exploded_df = bucketed_df.select("*", posexplode("cells").alias("cutting", "cell"))
    exploded_df = exploded_df.filter(
        col("cutting").between(first_table, first_table + _HASH_TABLES_PER_PASS - 1)
    )
    exploded_df = exploded_df.withColumn("cells", F.slice("cells", 1, col("cutting")))
    bucket_keys = ["group", "cutting", "cell"]
    num_salts = ceil(count("*") / bucket_size)
    tiles_df = replicate_to_tiles(
        salt_groups(scratch, exploded_df, bucket_keys, num_salts, xxhash64("id"))
    )
    summaries_df = map_groups(
        tiles_df, [*bucket_keys, "low_part", "high_part"], link_fn, EDGE_SUMMARY_SCHEMA
    )
    return scratch.table(summaries_df, "pass")


def _link_similar_vectors(
    counter: CollisionCounter,
    threshold: float,
    batch: pa.RecordBatch,
    groups: np.ndarray,
) -> Iterator[Columns]:
    for start, end in pairwise(groups):
        tile = batch[start:end]
        vectors = _normalize_vectors(tile)
        salts = tile["part"].to_numpy()
        low_salt = tile["low_part"][0].as_py()
        high_salt = tile["high_part"][0].as_py()
        query_indices = np.flatnonzero(salts == low_salt)
        point_indices = np.flatnonzero(salts == high_salt)
        left, right = counter.candidates(
            vectors[query_indices],
            vectors[point_indices] if low_salt < high_salt else None,
        )
        left = query_indices[left]
        right = point_indices[right]
        is_new_pair = np.ones(len(left), bool)
        for previous_buckets in (
            tile["cells"].flatten().to_numpy().reshape(len(tile), -1).T
        ):
            is_new_pair &= previous_buckets[left] != previous_buckets[right]
        left = left[is_new_pair]
        right = right[is_new_pair]
        is_similar = _cosine_similarities(vectors, left, right) >= threshold
        ids = tile["id"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        yield summarize_edges(ids, copy_counts, left[is_similar], right[is_similar])


def _normalize_vectors(batch: pa.RecordBatch) -> np.ndarray:
    vectors = (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    num_chunks = len(left) * vectors.shape[1] // _VERIFY_BATCH_ELEMENTS + 1
    pair_chunks = zip(
        np.array_split(left, num_chunks), np.array_split(right, num_chunks)
    )
    return np.concatenate(
        [np.einsum("ij,ij->i", vectors[a], vectors[b]) for a, b in pair_chunks]
    )
