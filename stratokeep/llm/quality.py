"""A quality classifier: a factorization machine over word, structure and metadata features.

Pairwise feature interactions let the model learn, for example, that low lexical diversity is normal
in a long text but signals low quality in a short one. The model is trained on a bounded sample of
the labelled rows and scores full texts within their partitions, without a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    floor,
    length,
    lit,
    log2,
    octet_length,
    pmod,
    xxhash64,
)

from stratokeep.llm.arrays import (
    from_list_array,
    from_string_array,
    mix,
    offsets_to_row_indices,
    to_list_array,
)
from stratokeep.llm.batches import (
    Columns,
    map_columns,
    map_text_chunks,
    ship_package,
    iter_text_chunks,
)
from stratokeep.llm.factorization import FactorizationMachine, SparseRows
from stratokeep.llm.rows import documents, sanitize_text
from stratokeep.llm.words import TokenizedTexts, split_lowercase_words
from stratokeep.storage import ScratchTables

_BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
]
# One ratio per byte class plus five other statistics, each encoded as a raw value and knot weights.
_NUM_STATISTICS = len(_BYTE_CLASSES) + 5
_NUM_KNOTS = 12
_NUM_WORD_FEATURES = 1 << 14
_NUM_METADATA_FEATURES = 1 << 10
_STATISTICS_OFFSET = _NUM_WORD_FEATURES + _NUM_METADATA_FEATURES
NUM_FEATURES = _STATISTICS_OFFSET + _NUM_STATISTICS * (1 + _NUM_KNOTS)


@dataclass(frozen=True)
class QualityModel:
    """A trained, fixed-size factorization machine and the metadata columns used to train it."""

    machine: FactorizationMachine
    metadata: Sequence[Column]


def text_metadata() -> list[Column]:
    """Return metadata derived from the text alone: its log2 size bucket and an ASCII-only flag."""
    n_bytes = octet_length(sanitize_text())
    return [floor(log2(n_bytes + 1)), length(sanitize_text()) == n_bytes]


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[Column] | None = None,
    max_training_rows: int = 10_000,
) -> QualityModel:
    """Train a model on ``labels``, which has a ``doc_id`` and a ``quality`` of 0 or 1.

    ``metadata`` lists categorical columns of ``docs`` and defaults to ``text_metadata``. At most
    ``max_training_rows`` documents are sampled by id hash, and only their features are collected
    to the driver. Labels other than 0 and 1 are ignored; if a document has several, the minimum is
    used. See ``rows.documents`` for how invalid rows are handled. Other columns are ignored. Each
    text is processed in full on one worker, regardless of its length.
    """
    metadata = text_metadata() if metadata is None else metadata
    texts = documents(docs, metadata=_hash_metadata(metadata))
    valid_labels = labels.filter(col("quality").isin(0, 1)).join(
        texts, "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    with ScratchTables(docs.sparkSession, "quality") as scratch:
        sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_training_rows
        )
        sample = texts.join(
            broadcast(scratch.table(sampled_labels, "sample")), "doc_id"
        )
        schema = "doc_id long, label int, features array<int>, values array<float>"
        examples = (
            map_text_chunks(sample, _build_training_examples, schema)
            .toArrow()
            .sort_by("doc_id")
        )
    features, offsets = from_list_array(examples["features"].combine_chunks())
    rows = SparseRows(
        features, from_list_array(examples["values"].combine_chunks())[0], offsets
    )
    classifier = FactorizationMachine.fit(
        rows, examples["label"].to_numpy(), NUM_FEATURES
    )
    return QualityModel(classifier, metadata)


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """Return a column with the predicted probability of label 1 for each row of ``docs``.

    The score depends only on a row's text and metadata, so duplicate rows get the same score. Null
    text is treated as empty, and null metadata as a separate category. A model trained without
    labels predicts 0.5.
    """
    ship_package(docs.sparkSession)
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(model.machine)

    def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(
            [pa.record_batch({"text": texts, "metadata": metadata})], 1 << 20
        )
        scores = [
            broadcast_classifier.value.probabilities(extract_features(chunk))
            for chunk in chunks
        ]
        return pa.array(np.concatenate([[], *scores]))

    return map_columns(
        score_batch, "double", sanitize_text(), _hash_metadata(model.metadata)
    )


def extract_features(chunk: pa.RecordBatch) -> SparseRows:
    """Extract sparse features from each row's ``text`` and list of hashed ``metadata``."""
    words = split_lowercase_words(chunk["text"])
    hashes = words.hashes()
    row_indices = offsets_to_row_indices(words.offsets)
    rows, buckets, counts = _count_keys_per_row(
        row_indices, hashes % _NUM_WORD_FEATURES
    )
    word_features = rows, buckets, np.sqrt(counts / np.diff(words.offsets)[rows])
    categories, offsets = from_list_array(chunk["metadata"])
    metadata_features = (
        offsets_to_row_indices(offsets),
        _NUM_WORD_FEATURES + categories,
        np.ones(len(categories)),
    )
    structure_features = _encode_piecewise_linear(
        _compute_text_statistics(chunk["text"], words, hashes, row_indices)
    )
    rows, features, values = map(
        np.concatenate, zip(word_features, metadata_features, structure_features)
    )
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(len(chunk) + 1))
    return SparseRows(
        features[order].astype(np.int32), values[order].astype(np.float32), offsets
    )


def _compute_text_statistics(
    texts: pa.Array, words: TokenizedTexts, hashes: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return one row of ``_NUM_STATISTICS`` values in [0, 1] per text."""
    content, offsets = from_string_array(texts)
    byte_counts = np.stack(
        [
            np.bincount(content[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(np.diff(words.offsets), 1)
    word_rows, _, word_counts = _count_keys_per_row(row_indices, words.codes)
    max_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_counts, word_rows, word_counts)
    same_row = row_indices[1:] == row_indices[:-1]
    bigram_rows, _, bigram_counts = _count_keys_per_row(
        row_indices[1:][same_row], (mix(hashes[1:]) ^ hashes[:-1])[same_row]
    )
    columns = [
        *(
            np.sqrt(byte_counts[:, list(byte_class.encode())].sum(axis=1) / n_bytes)
            for byte_class in _BYTE_CLASSES
        ),
        np.log2(n_bytes) / 18,
        n_bytes / n_words / 16,
        np.bincount(word_rows, minlength=len(texts)) / n_words,
        np.sqrt(max_word_counts / n_words),
        np.bincount(bigram_rows, bigram_counts - 1, len(texts)) / n_words,
    ]
    return np.column_stack(columns).clip(0, 1)


def _encode_piecewise_linear(
    statistics: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode each statistic as its raw value plus interpolation weights for its two nearest knots.

    Return row indices, feature indices and values.
    """
    fraction, knot = np.modf(statistics * (_NUM_KNOTS - 2))
    raw_indices = np.broadcast_to(
        _STATISTICS_OFFSET + np.arange(_NUM_STATISTICS) * (1 + _NUM_KNOTS), knot.shape
    )
    lower_knot_indices = raw_indices + 1 + knot.astype(int)
    rows = np.repeat(np.arange(len(statistics)), 3 * _NUM_STATISTICS)
    features = np.hstack([raw_indices, lower_knot_indices, lower_knot_indices + 1])
    return (
        rows,
        features.ravel(),
        np.hstack([statistics, 1 - fraction, fraction]).ravel(),
    )


def _count_keys_per_row(
    row_indices: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row index, key) pairs and their counts, using each key's low 32 bits."""
    pairs, counts = np.unique_counts(row_indices << 32 | keys.astype(np.uint32))
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = [xxhash64(lit(index), column) for index, column in enumerate(metadata)]
    features = [pmod(value, lit(_NUM_METADATA_FEATURES)) for value in hashes]
    return array(*features).cast("array<int>")


def _build_training_examples(chunk: pa.RecordBatch) -> Columns:
    rows = extract_features(chunk)
    return {
        "doc_id": chunk["doc_id"],
        "label": chunk["label"],
        "features": to_list_array(rows.features, rows.offsets),
        "values": to_list_array(rows.values, rows.offsets),
    }
