"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Bin packing shuffles only piece lengths, not token ids. Pieces are hash-partitioned into groups of
bounded size, so every group has the corpus's length distribution regardless of source. Each group
is packed independently by ``bins``, which leaves about one partially filled sequence per group.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stratokeep.llm import bins
from stratokeep.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    to_list_array,
)
from stratokeep.llm.batches import Columns, map_groups, map_text_chunks
from stratokeep.llm.bpe import ENCODING_CHUNK_BYTES, BytePairCodec
from stratokeep.llm.rows import documents
from stratokeep.storage import materialize

PIECES_PER_GROUP = 8192

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def split_into_pieces(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int,
    eos_id: int,
    *,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it every ``capacity`` tokens.

    Each output row has ``doc_id``, ``piece`` (its index), ``start`` (its offset in the document),
    ``length``, ``ids_crc32`` (a checksum of its ids as little-endian 32-bit integers) and, if
    ``with_ids`` is set, ``ids``. See ``rows.documents`` for how invalid rows are handled. An empty
    text yields a single-token piece. Other columns are ignored. Each text is tokenized in full on
    one worker before it is split, regardless of its length.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_and_split(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = from_list_array(broadcast_codec.value.encode(chunk["text"]))
        ids = np.insert(ids, offsets[1:], eos_id).astype("<i4", copy=False)
        offsets = offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // capacity)
        row_indices, piece_indices = expand_ranges(
            np.zeros_like(piece_counts), piece_counts
        )
        piece_offsets = np.append(
            offsets[row_indices] + piece_indices * capacity, len(ids)
        )
        return {
            "doc_id": chunk["doc_id"].take(row_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in pairwise(piece_offsets)
            ],
            "ids": to_list_array(ids, piece_offsets),
        }

    schema = f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA
    return map_text_chunks(
        documents(docs), encode_and_split, schema, ENCODING_CHUNK_BYTES
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, *, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to each row from ``split_into_pieces``.

    Ties are broken by id, so the result does not depend on row order or partitioning. Empty input
    returns an empty DataFrame.
    """
    pieces = materialize(
        pieces.select("doc_id", "piece", "start", "length", "ids_crc32"), "pieces"
    )
    num_pieces, max_length = pieces.agg(count("*"), F.max("length")).first()
    if num_pieces and max_length > capacity:
        raise ValueError(f"a piece of {max_length} tokens does not fit into {capacity}")
    num_groups = max(math.ceil(num_pieces / pieces_per_group), 1)
    grouped_pieces = pieces.withColumn(
        "group", pmod(xxhash64("doc_id", "piece"), lit(num_groups))
    )
    pack_groups = partial(_pack_groups, capacity, num_groups)
    return map_groups(
        grouped_pieces,
        ["group"],
        pack_groups,
        f"{_PIECES_SCHEMA}, sequence_id long, offset long",
    )


def pack_sequences(
    docs: DataFrame, codec: BytePairCodec, capacity: int, eos_id: int
) -> DataFrame:
    """Build training sequences: ``sequence_id``, ``ids``, per-piece ``doc_ids`` and ``offsets``."""
    pieces = materialize(
        split_into_pieces(docs, codec, capacity, eos_id), "encoded-pieces"
    )
    assignments = assign_pieces_to_sequences(pieces, capacity).select(
        "doc_id", "piece", "sequence_id", "offset"
    )
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = (
        pieces.join(assignments, ["doc_id", "piece"]).groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _pack_groups(
    capacity: int, groups: int, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    sort_keys = [(name, "ascending") for name in ("length", "doc_id", "piece")]
    for start, end in pairwise(offsets):
        pieces = batch[start:end].sort_by(sort_keys)
        packed_bins = bins.best_fit_decreasing(pieces["length"].to_pylist(), capacity)
        packed_bins = bins.improve_packing(packed_bins, capacity)
        lengths = np.concatenate(packed_bins)
        bin_offsets = lengths_to_offsets([len(items) for items in packed_bins])
        bin_indices = offsets_to_row_indices(bin_offsets)
        token_offsets = lengths_to_offsets(lengths)
        # Bins store only lengths, so match the n-th shortest slot to the n-th shortest piece.
        length_order = np.argsort(lengths, kind="stable")
        yield {
            **dict(zip(pieces.column_names, pieces.columns)),
            "sequence_id": bin_indices[length_order] * groups
            + pieces["group"].to_numpy(),
            "offset": (token_offsets[:-1] - token_offsets[bin_offsets[bin_indices]])[
                length_order
            ],
        }
