"""Exact Jaccard self-join on word shingles, using set relations to avoid redundant work.

Based on "Leveraging Set Relations in Exact Set Similarity Join" (Wang et al., 2017):

1. Sort each set's shingles from rare to common, and deduplicate identical sets, keeping a count.
2. Group highly similar sets into families of bounded size around a pivot.
3. Build an inverted index of set prefixes. A shingle's posting list has one block per set size,
   sorted by the shingle's position in the set, so a probe can skip the rest of a block once the
   position is too late to reach the threshold. The remaining entries give candidate family pairs.
4. Verify each candidate pair by computing the pivot's overlaps and deriving each member's from them.

Set pairs exist only within a task, which reduces them to a link count and an anchor per set.

When link counts are not needed, large groups of near-duplicates are clustered before step 3. Each
large family whose sets are all connected (``is_crowd``) is compared with a few others that have a
similar pivot, and linked families form a cluster (``clan``). A cluster lies within one connected
component, so its families do not need to be compared again.
"""

from collections.abc import Iterator
from dataclasses import fields
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from stratokeep.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    find_run_starts,
    to_list_array,
)
from stratokeep.llm.batches import Batches, Columns, map_groups, map_partitions
from stratokeep.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    find_component_roots,
    label_components,
    merge_edge_summaries,
    summarize_edges,
)
from stratokeep.llm.families import FAMILY_SCHEMA, Family, group_into_families
from stratokeep.llm.rows import documents, salt_groups, replicate_to_tiles
from stratokeep.llm.shingles import build_ordered_shingle_sets
from stratokeep.storage import ScratchTables, materialize

_FAMILY_FIELDS = [field.name for field in fields(Family)]
_FAMILIES_SCHEMA = f"""family long, is_crowd boolean, {FAMILY_SCHEMA},
    entries array<struct<shingle long, size long, position long>>"""
_PAIRS_SCHEMA = "first long, second long"
_MINHASHES_PER_LARGE_FAMILY = 8
_SHINGLES_PER_FAMILY = 1 << 18
_EDGES_PER_SUMMARY = 1 << 19


def jaccard_components(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    count_links: bool = True,
    parcel_bytes: int = 4 << 20,
    tile_size: int = 256,
) -> DataFrame:
    """Find connected components of near-duplicate documents.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent``. Returns one row per document with ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in its component) and ``n_links`` (the number of other
    documents it is linked to).

    Only ASCII letters are lowercased. A text shorter than ``width`` words forms a single shingle,
    and a text with no words has no links. Other edge cases are handled as described in
    ``rows.documents``. Empty input returns no rows, and other columns are ignored. Texts are never
    truncated, so one worker must hold all of a document's shingles in memory.

    Counting a group's links is quadratic in its number of distinct texts. With ``count_links``
    disabled, ``n_links`` is omitted and the same components are computed in near-linear time.

    A task processes ``parcel_bytes`` of text, or two tiles of ``tile_size`` sets or index entries,
    at a time. Neither setting affects the result; scale ``parcel_bytes`` with executor memory.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be 1 to 100 percent"
        )
    with ScratchTables(docs.sparkSession, "jaccard") as scratch:
        shingle_sets = build_ordered_shingle_sets(
            scratch, documents(docs), width, percent, parcel_bytes
        )
        distinct_sets = scratch.table(_deduplicate_sets(shingle_sets), "classes")
        crowd_size = None if count_links else max(tile_size // 8, 2)
        families = _build_families(
            scratch, distinct_sets, percent, tile_size, crowd_size
        )
        clusters = (
            None if count_links else _cluster_large_families(scratch, families, percent)
        )
        candidates = _find_candidate_pairs(
            scratch, _build_prefix_index(families, clusters), percent, tile_size
        )
        family_pairs = _join_family_pairs(families, candidates).union(
            _build_self_pairs(families)
        )
        summaries = map_partitions(
            family_pairs, partial(_verify_pairs, percent), EDGE_SUMMARY_SCHEMA
        )
        if clusters is not None:
            summaries = summaries.union(clusters.withColumn("links", lit(0)))
        result = _assign_document_components(
            shingle_sets, distinct_sets, merge_edge_summaries(scratch, summaries)
        )
        return materialize(
            result if count_links else result.drop("n_links"), "jaccard-components"
        )


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    first_values = [first(name).alias(name) for name in ("size", "shingles", "counts")]
    by_fingerprint = shingle_sets.where(col("fingerprint").isNotNull()).groupBy(
        "fingerprint"
    )
    return by_fingerprint.agg(
        F.min("doc_id").alias("id"), count("*").alias("copies"), *first_values
    )


def _build_families(
    scratch: ScratchTables,
    distinct_sets: DataFrame,
    percent: int,
    tile_size: int,
    crowd_size: int | None,
) -> DataFrame:
    # A MinHash of the middle half is robust to both document-specific edits and boilerplate.
    length = F.size("shingles")
    middle_half = F.slice(
        "shingles", (length / 4).cast("int") + 1, (length / 2).cast("int") + 1
    )
    with_signature = distinct_sets.drop("fingerprint").withColumn(
        "signature", array_min(middle_half)
    )
    num_parts = ceil(
        greatest(count("*") / tile_size, F.sum("size") / _SHINGLES_PER_FAMILY)
    )
    salted = salt_groups(
        scratch, with_signature, ["signature"], num_parts, xxhash64("id")
    )
    form_families = partial(_form_families, percent, crowd_size)
    return scratch.table(
        map_groups(salted, ["signature", "part"], form_families, _FAMILIES_SCHEMA),
        "families",
    )


def _cluster_large_families(
    scratch: ScratchTables, families: DataFrame, percent: int
) -> DataFrame | None:
    """Map each merged ``family`` to its cluster (``clan``), or return None if there are no candidates.

    For each MinHash of its pivot, a large family is compared with the largest one sharing that hash.
    """
    large_families = families.where("is_crowd")
    min_hash = explode(F.slice("pivot", 1, _MINHASHES_PER_LARGE_FAMILY)).alias(
        "min_hash"
    )
    signatures = large_families.select(
        col("family").alias("second"), F.size("ids").alias("sets"), min_hash
    )
    largest_family = max_by("second", struct("sets", "second")).alias("first")
    pairs = signatures.join(
        signatures.groupBy("min_hash").agg(largest_family), "min_hash"
    )
    pairs = pairs.select("first", "second").where("first != second").distinct()
    pairs = scratch.table(pairs, "similar-crowds")
    if pairs.isEmpty():
        return None
    edges = map_partitions(
        _join_family_pairs(large_families, pairs),
        partial(_find_linked_families, percent),
        _PAIRS_SCHEMA,
    )
    return find_component_roots(scratch, edges).toDF("family", "clan")


def _build_prefix_index(families: DataFrame, clusters: DataFrame | None) -> DataFrame:
    """Return all index entries with their ``family`` and cluster (``clan``).

    An unclustered family uses its own id as the cluster id.
    """
    family = col("family")
    if clusters is None:
        return families.select(family, family.alias("clan"), inline("entries"))
    cluster = coalesce("clan", family).alias("clan")
    return families.join(clusters, "family", "left").select(
        family, cluster, inline("entries")
    )


def _find_candidate_pairs(
    scratch: ScratchTables, index: DataFrame, percent: int, tile_size: int
) -> DataFrame:
    """Return candidate pairs (``first``, ``second``) of families from different clusters."""
    posting_lists = replicate_to_tiles(_split_posting_lists(scratch, index, tile_size))
    group_keys = ["shingle", "low_part", "high_part"]
    pairs = map_groups(
        posting_lists, group_keys, partial(_probe_posting_lists, percent), _PAIRS_SCHEMA
    )
    return scratch.table(pairs.distinct(), "candidates")


def _split_posting_lists(
    scratch: ScratchTables, index: DataFrame, tile_size: int
) -> DataFrame:
    """Assign each entry a ``part`` of its posting list and the number of leading ``parts`` to probe.

    Lists that contain only one cluster are dropped. If a list's largest cluster exceeds one part,
    it gets dedicated trailing parts, which are compared only with the other clusters' parts.
    """
    cluster_counts = index.groupBy("shingle", "clan").count().groupBy("shingle")
    inner_count = when(F.max("count") > tile_size, F.max("count")).otherwise(0)
    list_stats = cluster_counts.agg(
        count("*").alias("clans"),
        when(inner_count > 0, max_by("clan", "count")).alias("biggest"),
        ceil(inner_count / tile_size).alias("inner"),
        ceil((F.sum("count") - inner_count) / tile_size).alias("outer"),
    )
    list_stats = scratch.table(list_stats.where("clans > 1").drop("clans"), "parts")
    in_largest_cluster = col("clan") == col("biggest")
    salt = xxhash64("family")
    inner_parts = col("inner")
    outer_parts = col("outer")
    part = when(in_largest_cluster, outer_parts + pmod(salt, inner_parts)).otherwise(
        pmod(salt, outer_parts)
    )
    num_parts = when(in_largest_cluster, outer_parts).otherwise(
        outer_parts + inner_parts
    )
    return index.join(list_stats, "shingle").select(
        *index.columns,
        part.cast("int").alias("part"),
        num_parts.cast("int").alias("parts"),
    )


def _join_family_pairs(families: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each pair to both families' sets, returned as ``left`` and ``right``."""
    family_sets = families.select("family", struct(*_FAMILY_FIELDS).alias("sets"))
    with_left = pairs.join(family_sets.toDF("first", "left"), "first")
    return with_left.join(family_sets.toDF("second", "right"), "second").select(
        "left", "right"
    )


def _build_self_pairs(families: DataFrame) -> DataFrame:
    """Pair each family that has more than one set with itself."""
    family_struct = struct(*_FAMILY_FIELDS)
    return families.where(F.size("ids") > 1).select(
        family_struct.alias("left"), family_struct.alias("right")
    )


def _assign_document_components(
    shingle_sets: DataFrame, distinct_sets: DataFrame, links: DataFrame
) -> DataFrame:
    set_components = distinct_sets.join(links, "id", "left").select(
        "fingerprint",
        coalesce("component", "id").alias("component_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    nonempty_docs = shingle_sets.join(set_components, "fingerprint")
    empty_docs = shingle_sets.where(col("fingerprint").isNull())
    columns = "doc_id", col("size").alias("n_shingles")
    return nonempty_docs.select(*columns, "component_id", "n_links").union(
        empty_docs.select(*columns, "doc_id", lit(0))
    )


def _form_families(
    percent: int, crowd_size: int | None, batch: pa.RecordBatch, groups: np.ndarray
) -> Iterator[Columns]:
    ids, copies, sizes = (batch[name].to_numpy() for name in ("id", "copies", "size"))
    shingles, offsets = from_list_array(batch["shingles"])
    shingle_sets = np.split(shingles, offsets[1:-1])
    # Prefer pivots with many duplicates and few unique shingles.
    order = np.lexsort(
        (ids, sizes - np.diff(offsets), -copies, offsets_to_row_indices(groups))
    )
    family_rows = [
        rows
        for start, end in pairwise(groups)
        for rows in group_into_families(shingle_sets, order[start:end])
    ]

    def build_family(rows: np.ndarray) -> Family:
        return Family.of(
            ids[rows], copies[rows], sizes[rows], [shingle_sets[row] for row in rows]
        )

    def split_large_components(rows: np.ndarray) -> Iterator[tuple[np.ndarray, bool]]:
        if crowd_size and len(rows) >= crowd_size:
            family = build_family(rows)
            roots = label_components(
                len(rows), *np.nonzero(family.links(family, percent))
            )
            is_large_component = np.bincount(roots) >= crowd_size
            yield from (
                (rows[roots == root], True)
                for root in np.flatnonzero(is_large_component)
            )
            rows = rows[~is_large_component[roots]]
        if len(rows):
            yield rows, False

    family_rows, is_large_family = zip(
        *(split for rows in family_rows for split in split_large_components(rows))
    )
    families = list(map(build_family, family_rows))
    row_to_family = np.empty(len(batch), np.int64)
    row_to_family[np.concatenate(family_rows)] = offsets_to_row_indices(
        lengths_to_offsets([len(rows) for rows in family_rows])
    )
    yield {
        "family": [family.ids[0] for family in families],
        "is_crowd": list(is_large_family),
        **{
            name: [getattr(family, name) for family in families]
            for name in _FAMILY_FIELDS
        },
        "entries": _build_index_entries(batch, row_to_family, percent),
    }


def _build_index_entries(
    batch: pa.RecordBatch, row_to_family: np.ndarray, percent: int
) -> pa.ListArray:
    """Build each family's index entries, keeping the earliest position per prefix shingle and set size."""
    (shingles, offsets), (doc_counts, _) = from_list_array(
        batch["shingles"]
    ), from_list_array(batch["counts"])
    sizes = batch["size"].to_numpy()
    rows, flat_indices = expand_ranges(
        offsets[:-1], offsets[1:] - _ceil_div(percent * sizes, 100) + 1
    )
    positions = flat_indices - offsets[1:][rows] + sizes[rows]
    order = np.lexsort(
        (positions, sizes[rows], shingles[flat_indices], row_to_family[rows])
    )
    rows = rows[order]
    flat_indices = flat_indices[order]
    positions = positions[order]
    family = row_to_family[rows]
    shingle = shingles[flat_indices]
    size = sizes[rows]

    # Skip shingles whose documents are all in one family, since they cannot produce candidate pairs.
    run_offsets = np.append(find_run_starts(family, shingle), len(rows))
    family_doc_counts = np.diff(
        lengths_to_offsets(batch["copies"].to_numpy()[rows])[run_offsets]
    )[offsets_to_row_indices(run_offsets)]
    earliest = find_run_starts(family, shingle, size)
    selected = earliest[
        family_doc_counts[earliest] != doc_counts[flat_indices[earliest]]
    ]
    entries = pa.StructArray.from_arrays(
        [shingle[selected], size[selected], positions[selected]],
        ["shingle", "size", "position"],
    )
    return to_list_array(
        entries, np.searchsorted(family[selected], np.arange(row_to_family.max() + 2))
    )


def _probe_posting_lists(
    percent: int, batch: pa.RecordBatch, groups: np.ndarray
) -> Iterator[Columns]:
    """Yield candidate pairs by probing each entry's posting list for equal or slightly smaller sets."""
    list_ids = offsets_to_row_indices(groups)
    family, size, position = (
        batch[name].to_numpy() for name in ("family", "size", "position")
    )
    order = np.lexsort((position, size, list_ids))
    family = family[order]
    size = size[order]
    position = position[order]
    cluster = batch["clan"].to_numpy()[order]
    block_starts = find_run_starts(list_ids, size)
    block_keys = list_ids[block_starts] << 32 | size[block_starts]
    entry_keys = (
        offsets_to_row_indices(np.append(block_starts, len(size))) << 32 | position
    )
    first_blocks = block_keys.searchsorted(
        list_ids << 32 | _ceil_div(percent * size, 100)
    )
    last_blocks = block_keys.searchsorted(list_ids << 32 | size, "right")

    for chunk in np.array_split(np.arange(len(size)), _ceil_div(len(size), 2048)):
        probe_indices, blocks = expand_ranges(first_blocks[chunk], last_blocks[chunk])
        probes = chunk[probe_indices]
        block_set_sizes = size[block_starts[blocks]]
        min_overlap = _ceil_div(
            percent * (size[probes] + block_set_sizes), 100 + percent
        )
        scan_ends = entry_keys.searchsorted(
            blocks << 32 | block_set_sizes - min_overlap, "right"
        )
        scan_ends[size[probes] - position[probes] < min_overlap] = 0
        probe_indices, entries = expand_ranges(block_starts[blocks], scan_ends)
        endpoints = family[probes[probe_indices]], family[entries]
        pairs = pd.DataFrame(
            {"first": np.minimum(*endpoints), "second": np.maximum(*endpoints)}
        )
        yield dict(
            pairs[cluster[probes[probe_indices]] != cluster[entries]]
            .drop_duplicates()
            .items()
        )


def _find_linked_families(percent: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        family_pairs = zip(Family.read(batch["left"]), Family.read(batch["right"]))
        edges = [
            (left.ids[0], right.ids[0])
            for left, right in family_pairs
            if left.links(right, percent).any()
        ]
        yield {
            "first": [edge[0] for edge in edges],
            "second": [edge[1] for edge in edges],
        }


def _verify_pairs(percent: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        buffer, node_offset, num_edges = [], 0, 0
        for left, right in zip(Family.read(batch["left"]), Family.read(batch["right"])):
            adjacency = left.links(right, percent)
            left_indices, right_indices = np.nonzero(
                np.triu(adjacency, 1) if left.ids[0] == right.ids[0] else adjacency
            )
            ids = np.append(left.ids, right.ids)
            copies = np.append(left.copies, right.copies)
            buffer.append(
                (
                    ids,
                    copies,
                    node_offset + left_indices,
                    node_offset + len(left.ids) + right_indices,
                )
            )
            node_offset = node_offset + len(ids)
            num_edges = num_edges + len(left_indices)
            if num_edges >= _EDGES_PER_SUMMARY:
                yield summarize_edges(*map(np.concatenate, zip(*buffer)))
                buffer, node_offset, num_edges = [], 0, 0
        if buffer:
            yield summarize_edges(*map(np.concatenate, zip(*buffer)))


def _ceil_div(numerator, denominator: int):
    return -(-numerator // denominator)
