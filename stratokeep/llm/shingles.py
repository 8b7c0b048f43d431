"""Build per-document shingle sets, each sorted by ascending document frequency.

Most shingles occur once, so they are counted in packed arrays instead of one row each. Documents are
hash-partitioned into batches of bounded size (the ``parcel`` column). Each batch sends its distinct
shingles and their counts to buckets, which sum the counts and return totals only for shared
shingles. Even a very frequent shingle therefore adds just one entry per batch to its bucket.

Shingles are represented by 64-bit hashes and counted under shorter keys. Key collisions can only
overestimate a count, and do so consistently across documents.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from stratokeep.llm.arrays import (
    from_list_array,
    mix,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_starts,
    to_list_array,
)
from stratokeep.llm.batches import Columns, map_groups
from stratokeep.llm.words import split_lowercase_words
from stratokeep.storage import ScratchTables

_BATCHES_PER_BUCKET = 2
_COUNTS_SCHEMA = "bucket long, parcel long, keys array<int>, counts array<int>"
_SETS_SCHEMA = "doc_id long, size long, fingerprint binary, shingles array<long>, counts array<int>"
_MAX_COUNT = np.iinfo(np.int32).max


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as a ragged array of sorted hashes.

    A shorter text produces one shingle of all its words, and a text without words produces none.
    """
    words = split_lowercase_words(texts)
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    shingles = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for i in range(width):
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += hashes[i : i + len(shingles)]
    shingles = mix(shingles).view(np.int64)
    counts = np.maximum(lengths + padding - width + 1, 0)
    starts = lengths_to_offsets(lengths + padding)
    shingles = np.concatenate(
        [
            np.sort(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]
    )
    offsets = lengths_to_offsets(counts)
    distinct_indices = find_run_starts(shingles, offsets_to_row_indices(offsets))
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def build_ordered_shingle_sets(
    scratch: ScratchTables, docs: DataFrame, width: int, percent: int, batch_bytes: int
) -> DataFrame:
    """Return each document's ``doc_id`` and set ``size``, plus the set for near-duplicate candidates.

    A set is a candidate if at least ``percent`` percent of its shingles occur elsewhere. Candidates
    get a ``fingerprint``, their shared ``shingles`` in global order, and document frequencies in
    ``counts``. Shingles unique to the document are omitted but would sort first.
    """
    estimated_bytes = docs.agg(F.sum(octet_length("text") + 100)).first()[0] or 1
    num_batches = math.ceil(estimated_bytes / batch_bytes)
    buckets = math.ceil(num_batches / _BATCHES_PER_BUCKET)
    batched_docs = docs.withColumn("parcel", pmod(xxhash64("doc_id"), lit(num_batches)))
    requests = map_groups(
        batched_docs,
        ["parcel"],
        partial(_build_count_requests, width, buckets),
        _COUNTS_SCHEMA,
    )
    responses = scratch.table(
        map_groups(requests, ["bucket"], _resolve_count_requests, _COUNTS_SCHEMA),
        "shingle-counts",
    )
    docs_and_counts = batched_docs.unionByName(responses, allowMissingColumns=True)
    sets = map_groups(
        docs_and_counts,
        ["parcel"],
        partial(_order_shingles_by_frequency, width, buckets, percent),
        _SETS_SCHEMA,
    )
    sets = scratch.table(sets, "sets")
    scratch.release(responses)
    return sets


def _encode_count_keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Pack each shingle's bucket into the high 32 bits and its bucket-local key into the low 32."""
    return (shingles >> 32) % buckets << 32 | shingles & 0x7FFFFFFF


def _build_count_requests(
    width: int, buckets: int, batch: pa.RecordBatch, groups: np.ndarray
) -> Iterator[Columns]:
    for start, end in pairwise(groups):
        shingles, _ = build_shingle_sets(batch["text"][start:end], width)
        keys, counts = np.unique(
            _encode_count_keys(shingles, buckets), return_counts=True
        )
        offsets = np.append(find_run_starts(keys >> 32), len(keys))
        yield {
            "bucket": keys[offsets[:-1]] >> 32,
            "parcel": np.full(len(offsets) - 1, batch["parcel"][start].as_py()),
            "keys": to_list_array(keys.astype(np.int32), offsets),
            "counts": to_list_array(counts.astype(np.int32), offsets),
        }


def _resolve_count_requests(
    batch: pa.RecordBatch, groups: np.ndarray
) -> Iterator[Columns]:
    for start, end in pairwise(groups):
        requests = batch[start:end]
        keys, offsets = from_list_array(requests["keys"])
        codes, _ = pd.factorize(keys)
        totals = np.bincount(codes, from_list_array(requests["counts"])[0])[codes]
        is_shared = totals > 1
        offsets = lengths_to_offsets(is_shared)[offsets]
        yield {
            "bucket": requests["bucket"],
            "parcel": requests["parcel"],
            "keys": to_list_array(keys[is_shared], offsets),
            "counts": to_list_array(
                totals[is_shared].clip(max=_MAX_COUNT).astype(np.int32), offsets
            ),
        }


def _order_shingles_by_frequency(
    width: int, buckets: int, percent: int, batch: pa.RecordBatch, groups: np.ndarray
) -> Iterator[Columns]:
    for start, end in pairwise(groups):
        docs = batch[start:end].select(["doc_id", "text"]).drop_null()
        responses = batch[start:end].select(["bucket", "keys", "counts"]).drop_null()
        keys, key_offsets = from_list_array(responses["keys"])
        keys = (
            responses["bucket"].to_numpy()[offsets_to_row_indices(key_offsets)] << 32
            | keys
        )

        shingles, offsets = build_shingle_sets(docs["text"], width)
        key_indices = pd.Index(keys).get_indexer(_encode_count_keys(shingles, buckets))
        sizes = np.diff(offsets)
        shared_sizes = np.diff(lengths_to_offsets(key_indices >= 0)[offsets])
        is_candidate = (sizes > 0) & (100 * shared_sizes >= percent * sizes)

        row_indices = offsets_to_row_indices(offsets)
        selected_indices = np.flatnonzero(
            (key_indices >= 0) & is_candidate[row_indices]
        )
        counts = from_list_array(responses["counts"])[0][key_indices[selected_indices]]
        order = np.argsort(row_indices[selected_indices] << 32 | counts, kind="stable")
        selected_offsets = lengths_to_offsets(shared_sizes * is_candidate)
        yield {
            "doc_id": docs["doc_id"],
            "size": sizes,
            "fingerprint": [
                (
                    xxhash.xxh3_128_digest(shingles[set_start:set_end])
                    if needs_fingerprint
                    else None
                )
                for needs_fingerprint, (set_start, set_end) in zip(
                    is_candidate, pairwise(offsets)
                )
            ],
            "shingles": to_list_array(
                shingles[selected_indices[order]], selected_offsets
            ),
            "counts": to_list_array(counts[order], selected_offsets),
        }
