"""Language-model scoring by logistic context mixing, as in the PAQ family of compressors.

Each text is normalised to ASCII-lowercased, space-separated words plus an end marker, then modelled
bit by bit (see ``bit_mixer``). Training and scoring both cover every byte. A byte's cost depends
only on its window, so identical windows are aggregated in training and evaluated once in scoring.

1. Count the windows in all training texts and aggregate them into a table of context counts.
2. Train the mixer online on each shard of windows, then average the parameters weighted by usage.
3. Score with the model frozen, so a text's score is independent of the other scored texts.

Context counts and window costs are Spark tables that grow with the corpus. Only a bounded set of
the most frequent rows in each is broadcast; the remaining rows are fetched through a shuffle.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    shiftright,
    size,
    xxhash64,
)

from stratokeep.llm.arrays import from_list_array, from_string_array, is_in, mix
from stratokeep.llm.batches import Batches, Columns, map_groups
from stratokeep.llm.bit_mixer import (
    CONTEXT_BYTES,
    ORDERS,
    BitMixer,
    ContextCounts,
    extract_contexts,
    initial_parameters,
)
from stratokeep.llm.counting import select_most_frequent, count_items
from stratokeep.llm.rows import documents
from stratokeep.llm.window_costs import sum_costs
from stratokeep.storage import ScratchTables, materialize

# Normalised text has no whitespace other than spaces, so these are safe start and end markers.
_START, _END = "\t", "\n"
_WINDOW_BATCH_SIZE = 4096
_WINDOWS_PER_SHARD = 100_000
_MAX_COMMON_COUNTS = 1 << 18
_MAX_COMMON_WINDOWS = 1 << 20
_WINDOWS_PER_BLOCK = 1 << 18
# Costs are summed as fixed-point integers, so totals do not depend on which terms were broadcast.
_UNITS_PER_BIT = 1 << 24


@dataclass(frozen=True)
class MixingModel:
    """A trained model: the ``counts`` table, its broadcast ``common`` rows and mixer parameters.

    Each row has a ``context``, its ``count`` and its ``followers``, which holds one
    ``256 * frequency + byte`` entry for each byte observed after the context.
    """

    counts: DataFrame
    common: Broadcast
    parameters: np.ndarray


def train_model(
    training_docs: DataFrame,
    *,
    common_counts: int = _MAX_COMMON_COUNTS,
    windows_per_shard: int = _WINDOWS_PER_SHARD,
) -> MixingModel:
    """Train a model on all texts in ``training_docs``. With no texts, every bit costs one bit.

    Counts are exact for every context. The most frequent contexts are broadcast, up to a total of
    ``common_counts`` follower entries. This limit does not affect what the model learns.
    """
    with ScratchTables(training_docs.sparkSession, "context-mixing") as scratch:
        windows = scratch.table(
            _aggregate_window_counts(documents(training_docs)), "windows"
        )
        return _train_from_windows(windows, common_counts, windows_per_shard)


def score_documents(
    docs: DataFrame,
    model: MixingModel,
    *,
    common_windows: int = _MAX_COMMON_WINDOWS,
    windows_per_block: int = _WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Return doc_id, n_bytes, bits, bits_per_byte and score (log10 probability) per document.

    Invalid and duplicate rows are handled by ``rows.documents``. A text with no words has one byte,
    its end marker. Empty input returns no rows, and other columns are ignored. Each text is scored
    in full on a single worker, using tens of bytes of memory per byte of text.

    Costs for the ``common_windows`` most frequent windows are broadcast. The rest are looked up in
    blocks of ``windows_per_block`` (see ``window_costs``). Neither limit affects the scores.
    """
    texts = documents(docs)
    with ScratchTables(docs.sparkSession, "context-scoring") as scratch:
        windows = scratch.table(_aggregate_window_counts(texts), "windows")
        return _score_texts(
            scratch, texts, windows, model, common_windows, windows_per_block
        )


def train_and_score(docs: DataFrame, is_training: Column) -> DataFrame:
    """Train on the rows matching ``is_training``, then score all rows as in ``score_documents``.

    A null ``is_training`` counts as false. Training windows are counted once and reused in scoring.
    """
    flagged_docs = documents(docs, learnt=coalesce(is_training, lit(False)))
    with ScratchTables(docs.sparkSession, "context-mixing") as scratch:
        training_windows = scratch.table(
            _aggregate_window_counts(flagged_docs.where("learnt")), "training-windows"
        )
        model = _train_from_windows(
            training_windows, _MAX_COMMON_COUNTS, _WINDOWS_PER_SHARD
        )
        windows = training_windows.union(
            _aggregate_window_counts(flagged_docs.where("NOT learnt"))
        ).groupBy("item")
        windows = scratch.table(windows.agg(F.sum("count").alias("count")), "windows")
        texts = flagged_docs.drop("learnt")
        return _score_texts(
            scratch, texts, windows, model, _MAX_COMMON_WINDOWS, _WINDOWS_PER_BLOCK
        )


def _train_from_windows(
    windows: DataFrame, common_counts: int, windows_per_shard: int
) -> MixingModel:
    counts = materialize(_count_contexts(windows), "context-counts")
    common_contexts = (
        select_most_frequent(counts, common_counts, size("followers"))
        .drop("count")
        .toArrow()
    )
    common_contexts = windows.sparkSession.sparkContext.broadcast(common_contexts)
    model = MixingModel(counts, common_contexts, initial_parameters())

    schema = "place long, value double, usage double"
    shard_parameters = _map_shards(
        windows, model, windows_per_shard, _train_shard, schema
    )
    weighted_mean = F.sum(col("value") * col("usage")) / F.sum("usage")
    averaged = (
        shard_parameters.groupBy("place").agg(weighted_mean.alias("value")).toArrow()
    )
    model.parameters[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
    return model


def _score_texts(
    scratch: ScratchTables,
    texts: DataFrame,
    windows: DataFrame,
    model: MixingModel,
    common_windows: int,
    windows_per_block: int,
) -> DataFrame:
    schema = "item long, count long, cost long"
    costs = scratch.table(
        _map_shards(windows, model, _WINDOWS_PER_SHARD, _compute_window_costs, schema),
        "costs",
    )
    totals = sum_costs(
        scratch, texts, text_windows, costs, common_windows, windows_per_block
    )
    code_lengths = totals.select(
        "doc_id", "n_bytes", (col("cost") / _UNITS_PER_BIT).alias("bits")
    )
    bits = col("bits")
    score_columns = {
        "bits_per_byte": bits / col("n_bytes"),
        "score": -bits * math.log10(2),
    }
    return materialize(code_lengths, "mixing-scores").withColumns(score_columns)


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the window for every modelled byte of each text, as a ragged array."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    normalized = pc.binary_join(pc.ascii_split_whitespace(trimmed), " ")
    content, offsets = from_string_array(
        pc.binary_join_element_wise(_START * 7, normalized, _END, "")
    )
    sliding_view = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    windows = (sliding_view >> 8 * (7 - CONTEXT_BYTES))[content[7:] != ord(_START)]
    return windows.view(np.int64), offsets - 7 * np.arange(len(offsets))


def _aggregate_window_counts(texts: DataFrame) -> DataFrame:
    return count_items(texts, _count_chunk_windows, "long")


def _count_chunk_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.unique_counts(text_windows(texts)[0])


def _count_contexts(windows: DataFrame) -> DataFrame:
    """Build the model's counts table, with contexts packed as in ``extract_contexts``."""
    history = col("item") % (1 << 8 * CONTEXT_BYTES)
    contexts = [shiftright(history, 8 * (CONTEXT_BYTES - n)) * 256 + n for n in ORDERS]
    next_byte = shiftright("item", 8 * CONTEXT_BYTES).alias("byte")
    exploded = windows.select(
        explode(array(*contexts)).alias("context"), next_byte, "count"
    )
    total = F.sum("count").alias("count")
    followers = collect_list(col("count") * 256 + col("byte")).alias("followers")
    return (
        exploded.groupBy("context", "byte")
        .agg(total)
        .groupBy("context")
        .agg(total, followers)
    )


def _map_shards(
    windows: DataFrame,
    model: MixingModel,
    windows_per_shard: int,
    shard_fn: Callable[[BitMixer, np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Call ``shard_fn`` per shard with a mixer for its contexts, its windows and their counts."""
    common_contexts = model.common
    parameters = model.parameters

    def find_rare_contexts(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[Columns]:
        for start, end in pairwise(group_offsets):
            contexts = pd.unique(
                extract_contexts(batch["item"][start:end].to_numpy()).ravel()
            )
            rare = contexts[
                ~is_in(contexts, common_contexts.value["context"].to_numpy())
            ]
            yield {
                "shard": np.full(len(rare), batch["shard"][start].as_py()),
                "context": rare,
            }

    def process_shards(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Iterator[Columns]:
        for start, end in pairwise(group_offsets):
            shard = batch[start:end]
            window_rows, context_rows = (
                shard.filter(shard[name].is_valid()) for name in ("item", "context")
            )
            counts = _unpack_counts([context_rows, *common_contexts.value.to_batches()])
            mixer = BitMixer(counts, parameters.copy())
            yield shard_fn(
                mixer, window_rows["item"].to_numpy(), window_rows["count"].to_numpy()
            )

    num_shards = max(math.ceil(windows.count() / windows_per_shard), 1)
    sharded = windows.withColumn("shard", pmod(xxhash64("item"), lit(num_shards)))
    # Contexts are deduplicated within each shard, so the join has no hot keys.
    lookup_keys = map_groups(
        sharded.drop("count"), ["shard"], find_rare_contexts, "shard long, context long"
    )
    rare_counts = lookup_keys.join(model.counts.drop("count"), "context")
    return map_groups(
        sharded.unionByName(rare_counts, allowMissingColumns=True),
        ["shard"],
        process_shards,
        schema,
    )


def _unpack_counts(batches: Batches) -> ContextCounts:
    keys, counts = [], []
    for batch in batches:
        followers, offsets = from_list_array(batch["followers"])
        keys.append(
            np.repeat(batch["context"].to_numpy(), np.diff(offsets)) << 8
            | followers & 255
        )
        counts.append(followers >> 8)
    return ContextCounts(np.concatenate(keys), np.concatenate(counts))


def _train_shard(mixer: BitMixer, windows: np.ndarray, uses: np.ndarray) -> Columns:
    order = np.argsort(mix(windows.view(np.uint64)))
    usage = mixer.learn(windows[order], uses[order])
    used_indices = np.flatnonzero(usage)
    return {
        "place": used_indices,
        "value": mixer.parameters[used_indices],
        "usage": usage[used_indices],
    }


def _compute_window_costs(
    mixer: BitMixer, windows: np.ndarray, uses: np.ndarray
) -> Columns:
    # Sort so that adjacent windows share lower-order contexts, which are then looked up only once.
    order = np.argsort(windows % (1 << 8 * CONTEXT_BYTES))
    batches = np.array_split(windows[order], len(windows) // _WINDOW_BATCH_SIZE + 1)
    costs = np.rint(
        np.concatenate([mixer.cost(batch) for batch in batches]) * _UNITS_PER_BIT
    )
    return {
        "item": windows[order],
        "count": uses[order],
        "cost": costs.astype(np.int64),
    }
