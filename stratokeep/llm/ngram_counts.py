"""Exact per-language word n-gram counts for a corpus, using counting quotient filters.

1. Read the texts once, in blocks (identified by the ``parcel`` column). Each block is
   dictionary-encoded: it stores a small local vocabulary, and its documents as indices into it.
2. Assign ids to words that are frequent across the corpus; a frequent n-gram can only contain
   frequent words. Blocks look up the ids through a join with one row per distinct word, which
   avoids broadcasting anything that grows with the corpus.
3. Count each block's n-grams as permuted keys and emit one filter per key shard. This
   pre-aggregation limits an n-gram to one entry per block, however frequent it is.
4. Merge the filters of each shard. Large shard counts take several rounds with bounded fan-out,
   so filters stay large and no task holds more than one shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from stratokeep.llm.arrays import (
    from_string_array,
    mix,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_list_array,
)
from stratokeep.llm.batches import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    iter_text_chunks,
)
from stratokeep.llm.quotient_filter import (
    FILTER_SCHEMA,
    Permutation,
    QuotientFilter,
    KeyCounts,
)
from stratokeep.operators.keyed import join_on
from stratokeep.storage import ScratchTables

# Blanks only separate words. Phrase delimiters also end a segment; n-grams never span segments.
_BLANKS = b" \t"
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_SEPARATOR_TRANSLATION = bytes.maketrans(
    _BLANKS + _PHRASE_DELIMITERS, b" " * len(_BLANKS) + b"\n" * len(_PHRASE_DELIMITERS)
)

# A stored block has one row per distinct word, plus one row of ``codes`` per document.
_BLOCK_SCHEMA = (
    "parcel long, code int, lang string, word string, count long, codes binary"
)
# Filters with the same routing keys are merged. ``prefix`` holds the leading bits their keys omit.
_ROUTING_KEYS = ["length", "prefix", "lane"]
_ROUTED_SCHEMA = f"length int, prefix long, lane long, {FILTER_SCHEMA}"
_NUM_ID_BUCKETS = 4096


@dataclass(frozen=True)
class PartitionSizes:
    """Partitioning settings. They do not affect the resulting counts.

    A task holds either one block of ``parcel_bytes`` of text (about 25 times that in memory) or
    about ``shard_keys`` keys. Each round splits a filter into at most ``2 ** fan_bits`` parts.
    """

    parcel_bytes: int = 8 << 20
    shard_keys: int = 1 << 21
    fan_bits: int = 8


class NgramCounts(NamedTuple):
    """Materialized count tables. A word has a different id in each language."""

    totals: DataFrame  # lang, n
    words: DataFrame  # id, lang, word, count
    ngrams: DataFrame  # ids, count


def count_ngrams(
    scratch: ScratchTables,
    texts: DataFrame,
    max_words: int,
    min_count: int,
    sizes: PartitionSizes = PartitionSizes(),
) -> NgramCounts:
    """Count words and n-grams of up to ``max_words`` words that occur at least ``min_count`` times.

    ``texts`` must have non-null ``lang`` and ``text`` columns. Only ASCII letters are lowercased.
    """
    indexed_texts = texts.select(
        monotonically_increasing_id().alias("row"), "lang", "text"
    )
    blocks = map_partitions(
        indexed_texts, partial(_build_blocks, sizes.parcel_bytes), _BLOCK_SCHEMA
    )
    blocks = scratch.table(blocks, "parcels")
    vocabularies = blocks.filter(col("code").isNotNull())
    word_counts = vocabularies.groupBy("lang", "word").agg(
        F.sum("count").alias("count")
    )
    word_counts = scratch.table(word_counts, "word-counts")
    words = scratch.table(
        _assign_word_ids(word_counts.filter(col("count") >= min_count)), "words"
    )
    max_id, occurrences = words.agg(F.max("id"), F.sum("count")).first()

    shard_bits = ((occurrences or 0) // sizes.shard_keys).bit_length()
    id_bits = max((max_id or 0).bit_length(), shard_bits // 2 + 1)
    if max_words * id_bits > 128:
        raise ValueError(
            f"{max_words} word ids of {id_bits} bits do not fit a key of 128 bits"
        )
    full_rounds, remaining_bits = divmod(shard_bits, sizes.fan_bits)
    fans = [sizes.fan_bits] * full_rounds + [remaining_bits] * (
        remaining_bits > 0 or not full_rounds
    )

    id_lookup = join_on(vocabularies, words, ["lang", "word"]).select(
        "parcel", "code", "id"
    )
    encoded_docs = blocks.filter(col("codes").isNotNull()).select("parcel", "codes")
    permutations = [Permutation(length, id_bits) for length in range(2, max_words + 1)]
    filters = map_groups(
        encoded_docs.unionByName(id_lookup, allowMissingColumns=True),
        ["parcel"],
        partial(_count_block_ngrams, permutations, fans),
        _ROUTED_SCHEMA,
    )
    for fan in fans[1:]:
        filters = map_groups(
            filters, _ROUTING_KEYS, partial(_merge_and_split, fan), _ROUTED_SCHEMA
        )
    finalize_counts = partial(_merge_and_decode, id_bits, min_count)
    ngrams = map_groups(
        filters, _ROUTING_KEYS, finalize_counts, "ids array<long>, count long"
    )
    ngrams = scratch.table(ngrams, "ngrams")
    scratch.release(blocks)
    return NgramCounts(
        word_counts.groupBy("lang").agg(F.sum("count").alias("n")), words, ngrams
    )


def _assign_word_ids(words: DataFrame) -> DataFrame:
    """Assign nearly contiguous ids by interleaving row numbers from evenly sized hash buckets."""
    bucket = pmod(xxhash64("lang", "word"), lit(_NUM_ID_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy("lang", "word"))
        .cast("long")
    )
    return words.withColumn("id", (row_number - 1) * _NUM_ID_BUCKETS + bucket)


def _build_blocks(parcel_bytes: int, batches: Batches) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches, parcel_bytes):
        words, continues_segment, offsets = _tokenize_segments(chunk["text"])
        langs = chunk["lang"].dictionary_encode()
        words = words.dictionary_encode()
        lang_codes = langs.indices.to_numpy().astype(np.int64)[
            offsets_to_row_indices(offsets)
        ]
        encoded_pairs = pa.array(
            lang_codes << 32 | words.indices.to_numpy()
        ).dictionary_encode()
        vocabulary = encoded_pairs.dictionary.to_numpy()
        codes = encoded_pairs.indices.to_numpy()
        block_id = chunk["row"][0].as_py()
        yield _build_block_rows(
            block_id,
            code=np.arange(len(vocabulary)),
            lang=langs.dictionary.take(vocabulary >> 32),
            word=words.dictionary.take(vocabulary & 0xFFFFFFFF),
            count=np.bincount(codes),
        )
        packed_codes = (codes.astype("<u4") << 1 | continues_segment).view(np.uint8)
        yield _build_block_rows(
            block_id,
            codes=_array_from_buffers(pa.large_binary(), packed_codes, 4 * offsets),
        )


def _build_block_rows(block_id: int, **columns) -> Columns:
    num_rows = len(next(iter(columns.values())))
    null_columns = dict.fromkeys(
        ["code", "lang", "word", "count", "codes"], pa.nulls(num_rows)
    )
    return {"parcel": np.full(num_rows, block_id)} | null_columns | columns


def _tokenize_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all words, a mask of those that continue a segment, and per-text word offsets."""
    lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    content = np.frombuffer(
        b"\n".join([b"", *lowercased, b""]).translate(_SEPARATOR_TRANSLATION), np.uint8
    )
    is_break = content == ord("\n")
    in_word = ~is_break & (content != ord(" "))
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    continues_segment = np.ones(len(starts) + 1, bool)
    continues_segment[starts.searchsorted(np.flatnonzero(is_break))] = False
    words = _array_from_buffers(
        pa.large_string(), content[in_word], lengths_to_offsets(ends - starts)
    )
    text_starts = lengths_to_offsets([len(text) + 1 for text in lowercased])
    return words, continues_segment[:-1], starts.searchsorted(text_starts)


def _array_from_buffers(
    data_type: pa.DataType, content: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def _count_block_ngrams(
    permutations: list[Permutation],
    fans: list[int],
    batch: pa.RecordBatch,
    offsets: np.ndarray,
) -> Iterator[Columns]:
    for start, end in pairwise(offsets):
        rows = batch[start:end]
        # ``lane`` is a salt hashed from the block id. Each round replaces salt bits with key bits.
        lane = int(mix(rows["parcel"][:1].to_numpy().view(np.uint64))[0]) % (
            1 << sum(fans)
        )
        packed_codes = from_string_array(rows["codes"].drop_null())[0].view("<u4")
        codes = packed_codes >> 1
        continues_segment = (packed_codes & 1).astype(bool)
        code_to_id = np.full(codes.max(initial=0) + 1, -1, np.int64)
        code_to_id[rows["code"].drop_null().to_numpy()] = (
            rows["id"].drop_null().to_numpy()
        )
        ids = code_to_id[codes]
        # Track which positions start an n-gram of the current length with only frequent words.
        starts_ngram, extends_ngram = ids >= 0, continues_segment & (ids >= 0)
        for permutation in permutations:
            length = permutation.length
            starts_ngram = starts_ngram[:-1] & extends_ngram[length - 1 :]
            columns = [
                ids[pos : pos + len(starts_ngram)][starts_ngram]
                for pos in range(length)
            ]
            key_counts = KeyCounts.of(*permutation.keys(columns))
            bit_widths = permutation.head_bits, permutation.tail_bits
            yield from _partition_counts(
                key_counts, *bit_widths, fans[0], length=length, prefix=0, lane=lane
            )


def _partition_counts(
    key_counts: KeyCounts,
    head_bits: int,
    tail_bits: int,
    fan: int,
    length: int,
    prefix: int,
    lane: int,
) -> Iterator[Columns]:
    """Partition counts by the leading ``fan`` key bits and yield filters with routing keys."""
    filters = [
        (length, prefix << fan | leading_bits, lane >> fan)
        + QuotientFilter.of(partition, head_bits - fan, tail_bits)
        for leading_bits, partition in key_counts.split(head_bits - fan)
    ]
    if filters:
        yield dict(
            zip([*_ROUTING_KEYS, *QuotientFilter._fields], map(list, zip(*filters)))
        )


def _merged(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[KeyCounts, dict]]:
    """Merge each group's filters and yield the counts with their routing keys and bit widths."""
    for start, end in pairwise(offsets):
        filters = batch[start:end].select(QuotientFilter._fields).to_pylist()
        (metadata,) = (
            batch[start : start + 1]
            .select([*_ROUTING_KEYS, "head_bits", "tail_bits"])
            .to_pylist()
        )
        yield KeyCounts.merge(
            QuotientFilter(**fields).tally() for fields in filters
        ), metadata


def _merge_and_split(
    fan: int, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    for key_counts, metadata in _merged(batch, offsets):
        yield from _partition_counts(key_counts, fan=fan, **metadata)


def _merge_and_decode(
    id_bits: int, min_count: int, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[Columns]:
    for key_counts, metadata in _merged(batch, offsets):
        is_frequent = key_counts.counts >= min_count
        heads = key_counts.heads[is_frequent] | np.uint64(
            metadata["prefix"] << metadata["head_bits"]
        )
        ids = Permutation(metadata["length"], id_bits).ids(
            heads, key_counts.tails[is_frequent]
        )
        ngram_offsets = np.arange(len(ids) + 1) * metadata["length"]
        yield {
            "ids": to_list_array(ids.ravel(), ngram_offsets),
            "count": key_counts.counts[is_frequent],
        }
