"""Smoothed word unigram model, used as a baseline for the scores of richer models."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log10,
    octet_length,
    when,
)

from stratokeep.llm.arrays import lengths_to_offsets, row_sums, to_list_array
from stratokeep.llm.batches import Columns, map_text_chunks
from stratokeep.llm.counting import select_most_frequent, count_items
from stratokeep.llm.rows import documents
from stratokeep.llm.words import split_lowercase_words
from stratokeep.storage import ScratchTables, materialize

# End-of-text token. It is whitespace, so it cannot collide with a word.
_END_TOKEN = "\n"
_MAX_COMMON_WORD_LENGTH = 32


def unigram_scores(
    docs: DataFrame,
    train_df: DataFrame,
    *,
    smoothing: float = 0.1,
    common_words: int = 1 << 17
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, train_tokens and base_score for each document.

    Each text is tokenized into ASCII-lowercased words plus one end token. ``base_score`` is the
    log10 probability of those tokens given their counts in ``train_df``, with ``smoothing`` added
    to every count, including that of a single unknown token. See ``rows.documents`` for how
    invalid rows are handled. With no training rows, every token is unknown and every score is 0.

    Counts for the ``common_words`` most frequent short words are broadcast, and the rest are looked
    up with a join. This bounds the broadcast size and avoids join skew without dropping any counts.
    """
    spark = docs.sparkSession
    with ScratchTables(spark, "unigram") as scratch:
        counts = scratch.table(
            count_items(documents(train_df), _count_tokens, "string"), "counts"
        )
        end_count = F.sum(when(col("item") == _END_TOKEN, col("count")))
        totals = counts.agg(F.sum("count"), count("*"), end_count).first()
        train_tokens, vocab_size, n_end_tokens = (total or 0 for total in totals)
        short_words = counts.filter(octet_length("item") <= _MAX_COMMON_WORD_LENGTH)
        common_bc = spark.sparkContext.broadcast(
            select_most_frequent(short_words, common_words, lit(1)).toArrow()
        )

        def score_common_words(chunk: pa.RecordBatch) -> Columns:
            words = split_lowercase_words(chunk["text"])
            word_counts = common_bc.value["count"].take(
                pc.index_in(words.vocabulary, common_bc.value["item"])
            )
            word_counts = word_counts.fill_null(0).to_numpy()
            log_counts = np.where(word_counts > 0, np.log10(word_counts + smoothing), 0)
            is_rare = (word_counts == 0)[words.codes]
            rare_words = words.vocabulary.take(words.codes[is_rare])
            return {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(words.offsets) + 1,
                "logs": row_sums(log_counts[words.codes], words.offsets)
                + math.log10(n_end_tokens + smoothing),
                "rare": to_list_array(
                    rare_words, lengths_to_offsets(is_rare)[words.offsets]
                ),
            }

        schema = "doc_id long, n_tokens long, logs double, rare array<string>"
        partial_scores = scratch.table(
            map_text_chunks(documents(docs), score_common_words, schema), "scores"
        )
        rare_counts = partial_scores.select(
            "doc_id", explode("rare").alias("item")
        ).join(counts, "item", "left")
        rare_log_count = log10(coalesce("count", lit(0)) + smoothing)
        terms = partial_scores.select(
            "doc_id", "n_tokens", "logs", lit(n_end_tokens == 0).alias("unknown")
        ).union(
            rare_counts.select("doc_id", lit(0), rare_log_count, col("count").isNull())
        )
        n_tokens = F.sum("n_tokens")
        log_total = math.log10(train_tokens + smoothing * (vocab_size + 1))
        scores = terms.groupBy("doc_id").agg(
            n_tokens.alias("n_tokens"),
            (n_tokens - count_if("unknown")).alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (F.sum("logs") - n_tokens * log_total).alias("base_score"),
        )
        return materialize(scores, "unigram-scores")


def _count_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = split_lowercase_words(texts)
    tokens = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    return tokens, np.append(np.bincount(words.codes), len(texts))
