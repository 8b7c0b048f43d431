"""Tests for unigram scores against SQL, and context-mixing probabilities and held-out cost."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from stratokeep.llm import queries, queries_sql
from stratokeep.llm.bit_mixer import BitMixer, ContextCounts, initial_parameters
from stratokeep.llm.context_mixing import (
    score_documents,
    text_windows,
    train_and_score,
    train_model,
)
from stratokeep.llm.rows import deduplicate_by_key
from stratokeep.llm.unigram import unigram_scores
from stratokeep.llm.window_costs import sum_costs
from stratokeep.storage import ScratchTables
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, run_corpus_sql, prose
from tests.support import rows


def assert_close(actual, expected) -> None:
    actual, expected = sorted(actual.elements()), sorted(expected.elements())
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-9
    )


def get_context_counts(model) -> ContextCounts:
    table = model.counts.selectExpr(
        "context", "explode(followers) AS follower"
    ).toArrow()
    contexts, followers = (column.to_numpy() for column in table.columns)
    return ContextCounts(contexts * 256 + followers % 256, followers // 256)


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    return train_model(docs.where("doc_id % 10 != 0"))


@pytest.fixture(scope="module")
def held_out_text(sample_texts) -> str:
    return " ".join(text for doc_id, text in sample_texts.items() if doc_id % 10 == 0)


def test_language_model_query_matches_unigram_sql(spark, sample_dir, sample_texts):
    training_ids = [
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 10
    ]
    training = pa.table({"doc_id": training_ids})
    columns, expected = run_corpus_sql(
        queries_sql.UNIGRAM_SCORES, sample_dir, training=training
    )
    scores_df = queries.language_model_scores(spark, sample_dir)
    assert_close(rows(scores_df, *columns), expected)
    actual = rows(scores_df, "doc_id", "held_out", "score")
    assert sorted(doc_id for doc_id, held_out, _ in actual if not held_out) == sorted(
        training_ids
    )
    assert all(-math.inf < score < 0 for _, _, score in actual)


@pytest.mark.parametrize(("common_words", "learnt"), [(5, "doc_id > 3"), (0, "false")])
def test_unigram_scores_handle_rare_words_and_edge_cases(
    make_docs, tmp_path, common_words, learnt
):
    rng = Random(1)
    texts = {10 + i: prose(rng, size) for i, size in enumerate([1, 30, 30, 200_000])}
    clean_df = make_docs((EDGE_CASE_TEXTS | texts).items())
    clean_df.toArrow().to_pandas().to_parquet(tmp_path / "documents.parquet")
    training = clean_df.where(learnt).toArrow()
    _, expected = run_corpus_sql(
        queries_sql.UNIGRAM_SCORES, str(tmp_path), training=training
    )
    docs = make_docs(EDGE_CASE_ROWS + list(texts.items()), clashing=True)
    scores_df = unigram_scores(docs, docs.where(learnt), common_words=common_words)
    assert_close(rows(scores_df), expected)


def test_empty_input_returns_no_unigram_scores(make_docs):
    assert not rows(unigram_scores(make_docs([]), make_docs([])))


def test_context_counts_include_every_training_bit(make_docs):
    docs = make_docs([*EDGE_CASE_ROWS, (9, prose(Random(2), 100_000))], clashing=True)
    counts = get_context_counts(train_model(docs))
    texts = [*EDGE_CASE_TEXTS.values(), prose(Random(2), 100_000)]
    windows, frequencies = np.unique_counts(text_windows(pa.array(texts))[0])
    bit_strings = [
        "".join(f"{byte:08b}" for byte in int(w).to_bytes(6, "little")) for w in windows
    ]
    starts = range(40, -1, -8)
    positions = range(40, 48)
    seen = Counter()
    for bits, frequency in zip(bit_strings, frequencies.tolist()):
        seen.update(
            {bits[start : pos + 1]: frequency for start in starts for pos in positions}
        )
    for bit, actual in zip("01", counts.of(windows)):
        expected = [
            seen[bits[a:b] + bit]
            for a in starts
            for bits in bit_strings
            for b in positions
        ]
        assert np.array_equal(actual.ravel(), expected)


def test_scores_match_bitwise_reference_implementation(make_docs):
    rng = Random(6)
    texts = [prose(rng, 150) for _ in range(6)] + ["Never  learnt: é", ""]
    model = train_model(make_docs(texts[:4]))
    weights, offsets = np.split(model.parameters, [6 * 192])
    weights, offsets = weights.reshape(6, 192), offsets.reshape(256, 26)

    def iter_bits(text: str):
        """Yield each bit with its position, partial-byte prefix and contexts of 0 to 5 bytes."""
        content = b"\t" * 5 + b" ".join(text.encode().lower().split()) + b"\n"
        for i in range(5, len(content)):
            for position, bit in enumerate(f"{content[i]:08b}"):
                node = (content[i] + 256) >> 8 - position
                yield int(bit), position, node, [
                    (content[i - n : i], node) for n in range(6)
                ]

    seen = Counter(
        (c, bit)
        for text in texts[:4]
        for bit, *_, ctxs in iter_bits(text)
        for c in ctxs
    )

    def log_prob(bit: int, position: int, node: int, contexts: list) -> float:
        totals = [seen[context, 0] + seen[context, 1] for context in contexts]
        weight_set = (
            2 * min(int(math.log2(totals[5] + 1)), 11) + (totals[4] > 2)
        ) * 8 + position
        log_odds = [math.log((seen[c, 1] + 0.3) / (seen[c, 0] + 0.3)) for c in contexts]
        logit = min(max(np.dot(weights[:, weight_set], log_odds), -12), 12)
        logit += np.interp(logit, range(-12, 14), offsets[node])
        return -math.log10(1 + math.exp(-logit if bit else logit))

    scores = dict(
        rows(score_documents(make_docs(texts), model), "doc_id", "score").keys()
    )
    expected = {
        i: sum(log_prob(*step) for step in iter_bits(text))
        for i, text in enumerate(texts)
    }
    assert scores == pytest.approx(expected, rel=1e-4)


def test_unseen_contexts_have_no_counts_in_large_model(make_docs):
    # Train on synthetic random letters so that nearly every window is unique.
    rng = Random(4)
    model = train_model(
        make_docs(["".join(rng.choices("abcdefghijklmnopqrst", k=400_000))])
    )
    # Training has no digits, so only the empty context has counts and digit order is irrelevant.
    texts = ["0" + "".join(rng.sample("123456789", 9)) for _ in range(20)]
    assert len(rows(score_documents(make_docs(texts), model), "bits")) == 1


def test_join_and_broadcast_lookups_produce_same_scores(make_docs):
    rng = Random(5)
    docs = make_docs([prose(rng, 200) for _ in range(10)] + ["never learnt: ✓"])
    training_df = docs.where("doc_id < 8")
    broadcast_model = train_model(training_df, windows_per_shard=500)
    expected = rows(score_documents(docs, broadcast_model))
    for limit in (0, 200):
        join_model = train_model(
            training_df, common_counts=limit, windows_per_shard=500
        )
        assert (
            sum(map(len, join_model.common.value["followers"]))
            <= limit
            < join_model.counts.count()
        )
        assert rows(score_documents(docs, join_model, common_windows=limit)) == expected


def test_train_and_score_matches_separate_training_and_scoring(make_docs):
    docs = make_docs([*EDGE_CASE_ROWS, (9, prose(Random(8), 300))], clashing=True)
    is_training = col("text") > "m"
    expected_df = score_documents(
        docs, train_model(deduplicate_by_key(docs).where(is_training))
    )
    assert rows(train_and_score(docs, is_training)) == rows(expected_df)


@pytest.mark.parametrize("common_windows", [0, 2000, 10**6])
def test_sums_document_costs_across_many_buckets(spark, common_windows):
    # Use synthetic text from a small alphabet so every batch looks up nearly the same windows.
    rng = Random(7)
    texts = [
        "".join(rng.choices("abcd", k=size)) for size in [0, 1, 600_000, *[9000] * 20]
    ]
    items, counts = np.unique_counts(text_windows(pa.array(texts))[0])
    costs = spark.createDataFrame(
        pa.table({"item": items, "count": counts, "cost": items % 9973})
    )
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    with ScratchTables(spark, "test") as scratch:
        actual = rows(
            sum_costs(scratch, docs, text_windows, costs, common_windows, 100)
        )
    windows_per_doc = [text_windows(pa.array([text]))[0] for text in texts]
    assert actual == Counter(
        (i, len(w), (w % 9973).sum()) for i, w in enumerate(windows_per_doc)
    )


def test_next_byte_probabilities_sum_to_one(model):
    mixer = BitMixer(get_context_counts(model), model.parameters)
    for window in text_windows(pa.array(["the thing of ✓"]))[0]:
        continuations = window % 2**40 | np.arange(256) << 40
        assert np.exp2(-mixer.cost(continuations)).sum() == pytest.approx(1, abs=1e-4)


def test_trained_mixer_outperforms_averaging_and_deflate_on_held_out_text(
    model, held_out_text
):
    windows, _ = text_windows(pa.array([held_out_text]))
    trained_bits = (
        BitMixer(get_context_counts(model), model.parameters).cost(windows).sum()
    )
    averaged_bits = (
        BitMixer(get_context_counts(model), initial_parameters()).cost(windows).sum()
    )
    deflate_bits = 8 * len(zlib.compress(held_out_text.encode().lower(), 9))
    assert trained_bits < 0.98 * averaged_bits
    assert trained_bits < 0.9 * deflate_bits


def test_batch_scores_match_per_document_cost_sums(make_docs, model, held_out_text):
    shuffled = "".join(Random(3).sample(held_out_text[:3000], 3000))
    texts = {10: held_out_text, 11: shuffled, 12: "  TWICE\tthe\n same "}
    docs = make_docs(EDGE_CASE_ROWS + list(texts.items()), clashing=True)
    scores = {row.doc_id: row for row in score_documents(docs, model).collect()}
    mixer = BitMixer(get_context_counts(model), model.parameters)
    assert scores.keys() == (EDGE_CASE_TEXTS | texts).keys()
    for doc_id, text in (EDGE_CASE_TEXTS | texts).items():
        bits = mixer.cost(text_windows(pa.array([text]))[0]).sum(dtype=float)
        assert scores[doc_id].n_bytes == len(b" ".join(text.encode().split())) + 1
        assert scores[doc_id].score == pytest.approx(-bits * math.log10(2))
    assert scores[12].score == scores[4].score
    assert scores[11].bits_per_byte > 2 * scores[10].bits_per_byte


def test_untrained_model_costs_eight_bits_per_byte(make_docs):
    untrained = train_model(make_docs([]))
    ((bits_per_byte,),) = rows(
        score_documents(make_docs(["any text"]), untrained), "bits_per_byte"
    )
    assert bits_per_byte == pytest.approx(8)
    assert not rows(score_documents(make_docs([]), untrained))
