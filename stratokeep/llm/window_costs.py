"""Sum the costs of each text's byte windows using a lookup table too large to broadcast.

Costs for the most frequent windows are broadcast. The rest are looked up in batches, which avoids
exploding to one row per byte:

1. Each task groups its texts into lookup batches, keyed by ``parcel``. A batch deduplicates its
   rare windows into one request array per hash bucket, and its texts keep only indices into
   those arrays.
2. Each bucket of the cost table resolves its requests. Requests are salted by ``lane``, and buckets
   are replicated across enough salt values to bound the number of requests per group.
3. Responses are shuffled back to their batch, where each text looks up its costs by index.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stratokeep.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    row_sums,
    find_run_starts,
    to_list_array,
)
from stratokeep.llm.batches import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    iter_text_chunks,
)
from stratokeep.llm.counting import select_most_frequent
from stratokeep.storage import ScratchTables, observe_metrics

type WindowsOf = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_TOTALS_SCHEMA = "doc_id long, n_bytes long, cost long"
# Each row of a lookup batch is either a text or a request to one bucket.
_BATCH_SCHEMA = (
    f"parcel long, {_TOTALS_SCHEMA}, places array<int>, bucket long, asked array<long>"
)
_TEXT = ["doc_id", "n_bytes", "cost", "places"]
_QUESTION = ["bucket", "asked"]
_MIN_BUCKETS = 16
_LOOKUPS_PER_REPLICATED_COST = 4
# Reduce modulo a prime first so that every byte of a window affects its bucket.
_PRIME = 1_000_000_007


def sum_costs(
    scratch: ScratchTables,
    texts: DataFrame,
    windows_of: WindowsOf,
    costs: DataFrame,
    max_broadcast_windows: int,
    parcel_windows: int,
) -> DataFrame:
    """Return each text's doc_id, n_bytes and total ``cost`` over the windows from ``windows_of``.

    ``costs`` must be a materialized table containing every such window as ``item``, with its
    ``count`` and ``cost``. At most ``max_broadcast_windows`` are broadcast. Each lookup batch and
    each bucket holds about ``parcel_windows`` windows.
    """
    common = select_most_frequent(costs, max_broadcast_windows, lit(1)).toArrow()
    if len(common):
        costs = costs.where(col("count") < pc.min(common["count"]).as_py())
    buckets = max(math.ceil(costs.count() / parcel_windows), _MIN_BUCKETS)
    common = texts.sparkSession.sparkContext.broadcast(common.drop_columns("count"))

    build_batches = partial(
        _build_lookup_batches, windows_of, common, buckets, parcel_windows
    )
    lookup_batches, metrics = observe_metrics(
        map_partitions(texts, build_batches, _BATCH_SCHEMA),
        asked=F.sum(array_size("asked")),
    )
    lookup_batches = scratch.table(lookup_batches, "parcels")
    resolved_df = lookup_batches.where(array_size("places") == 0).select(
        "doc_id", "n_bytes", "cost"
    )
    if not metrics.get["asked"]:
        return resolved_df

    n_salts = math.ceil(
        metrics.get["asked"] / (buckets * parcel_windows * _LOOKUPS_PER_REPLICATED_COST)
    )
    requests = lookup_batches.where(col("bucket").isNotNull()).select(
        "parcel", *_QUESTION
    )
    pending_df = lookup_batches.where(array_size("places") > 0).select("parcel", *_TEXT)
    combined_df = pending_df.unionByName(
        _lookup_costs(requests, costs, buckets, n_salts), allowMissingColumns=True
    )
    return resolved_df.union(
        map_groups(combined_df, ["parcel"], _add_resolved_costs, _TOTALS_SCHEMA)
    )


def _lookup_costs(
    requests: DataFrame, costs: DataFrame, buckets: int, n_salts: int
) -> DataFrame:
    all_salts = explode(sequence(lit(0), lit(n_salts - 1))).alias("lane")
    bucket = (col("item") % _PRIME % buckets).alias("bucket")
    combined_df = requests.withColumn(
        "lane", pmod(xxhash64("parcel"), lit(n_salts))
    ).unionByName(
        costs.select("item", "cost", bucket, all_salts), allowMissingColumns=True
    )
    schema = "parcel long, bucket long, answers array<long>"
    return map_groups(combined_df, ["bucket", "lane"], _resolve_cost_requests, schema)


def _build_lookup_batches(
    windows_of: WindowsOf,
    common: Broadcast,
    buckets: int,
    parcel_windows: int,
    batches: Batches,
) -> Iterator[Columns]:
    """Sum the costs of each text's common windows and buffer the rest into lookup batches."""
    common_index = pd.Index(common.value["item"].to_numpy())
    # get_indexer returns -1 for a missing window, which selects this trailing 0.
    costs = np.append(common.value["cost"].to_numpy(), 0)
    buffer, buffer_size = [], 0
    for chunk in iter_text_chunks(batches, 1 << 19):
        windows, offsets = windows_of(chunk["text"])
        indices = common_index.get_indexer(windows)
        rare_indices = np.flatnonzero(indices < 0)
        common_costs = row_sums(costs.take(indices), offsets, np.int64)
        # Copy the ids so that they do not keep the whole batch of texts in memory.
        doc_ids = chunk["doc_id"].to_numpy().copy()
        rare_counts = np.diff(rare_indices.searchsorted(offsets))
        buffer.append(
            (
                doc_ids,
                np.diff(offsets),
                common_costs,
                rare_counts,
                windows[rare_indices],
            )
        )
        buffer_size += len(rare_indices) + len(doc_ids)
        if buffer_size >= parcel_windows:
            yield from _build_batch_rows(buckets, *map(np.concatenate, zip(*buffer)))
            buffer, buffer_size = [], 0
    if buffer:
        yield from _build_batch_rows(buckets, *map(np.concatenate, zip(*buffer)))


def _build_batch_rows(
    buckets: int,
    doc_ids: np.ndarray,
    n_bytes: np.ndarray,
    common_costs: np.ndarray,
    rare_counts: np.ndarray,
    rare_windows: np.ndarray,
) -> Iterator[Columns]:
    """Yield the text and request rows of one lookup batch, keyed by its first doc_id."""

    def build_rows(names: list[str], *columns: np.ndarray | pa.Array) -> Columns:
        n_rows = len(columns[0])
        null_cols = dict.fromkeys(_TEXT + _QUESTION, pa.nulls(n_rows))
        return {
            "parcel": np.full(n_rows, doc_ids[0]),
            **null_cols,
            **dict(zip(names, columns)),
        }

    codes, distinct_windows = pd.factorize(rare_windows)
    bucket_ids = distinct_windows % _PRIME % buckets
    order = np.argsort(bucket_ids, kind="stable")
    indices = np.empty(len(order), np.int32)
    indices[order] = np.arange(len(order))
    yield build_rows(
        _TEXT,
        doc_ids,
        n_bytes,
        common_costs,
        to_list_array(indices[codes], lengths_to_offsets(rare_counts)),
    )
    if len(rare_windows):
        bucket_starts = find_run_starts(bucket_ids[order])
        requested_windows = to_list_array(
            distinct_windows[order], np.append(bucket_starts, len(order))
        )
        yield build_rows(_QUESTION, bucket_ids[order[bucket_starts]], requested_windows)


def _resolve_cost_requests(
    batch: pa.RecordBatch, groups: np.ndarray
) -> Iterator[Columns]:
    for costs, requests in _split_groups_by_row_type(batch, groups, "item", "asked"):
        requested_windows, offsets = from_list_array(requests["asked"])
        indices = pd.Index(costs["item"].to_numpy()).get_indexer(requested_windows)
        if (indices < 0).any():
            raise RuntimeError("the texts changed while they were being scored")
        resolved_costs = to_list_array(costs["cost"].to_numpy()[indices], offsets)
        yield {
            "parcel": requests["parcel"],
            "bucket": requests["bucket"],
            "answers": resolved_costs,
        }


def _add_resolved_costs(batch: pa.RecordBatch, groups: np.ndarray) -> Iterator[Columns]:
    for texts, responses in _split_groups_by_row_type(
        batch, groups, "places", "answers"
    ):
        resolved_costs, _ = from_list_array(responses.sort_by("bucket")["answers"])
        indices, offsets = from_list_array(texts["places"])
        total_costs = texts["cost"].to_numpy() + row_sums(
            resolved_costs[indices], offsets, np.int64
        )
        yield {
            "doc_id": texts["doc_id"],
            "n_bytes": texts["n_bytes"],
            "cost": total_costs,
        }


def _split_groups_by_row_type(
    batch: pa.RecordBatch, groups: np.ndarray, *marker_cols: str
) -> Iterator[list]:
    """Split each group by row type, where a non-null marker column identifies each type.

    Groups that are missing any row type are skipped.
    """
    for start, end in pairwise(groups):
        group = batch[start:end]
        rows_by_type = [group.filter(group[name].is_valid()) for name in marker_cols]
        if all(map(len, rows_by_type)):
            yield rows_by_type
