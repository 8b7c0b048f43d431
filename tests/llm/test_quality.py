"""Tests for factorization machine correctness and quality classifier held-out accuracy."""

import zlib
from itertools import combinations
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from stratokeep.llm import queries
from stratokeep.llm.factorization import FactorizationMachine, SparseRows
from stratokeep.llm.quality import quality_score, train_classifier
from tests.llm.corpus import EDGE_CASE_ROWS, prose
from tests.support import rows

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def machine() -> FactorizationMachine:
    rng = np.random.default_rng(1)
    return FactorizationMachine(0.3, rng.normal(size=6), rng.normal(0, 0.5, (6, 3)))


def test_linear_time_score_matches_pairwise_sum(machine):
    row = {0: 0.5, 2: -1.0, 3: 2.0, 5: 0.1}
    logit = machine.bias + sum(machine.weights[i] * x for i, x in row.items())
    for (i, x), (j, y) in combinations(row.items(), 2):
        logit += machine.factors[i] @ machine.factors[j] * x * y
    sparse = SparseRows(
        np.array(list(row)), np.array(list(row.values())), np.array([0, 0, 4])
    )
    assert machine.probabilities(sparse) == pytest.approx(
        1 / (1 + np.exp([-0.3, -logit]))
    )


def test_gradient_matches_finite_difference(machine):
    sparse = SparseRows(
        np.array([0, 2, 3]), np.array([0.5, -1.0, 2.0]), np.array([0, 3])
    )
    gradient = machine.gradient(sparse, np.array([1]))
    base_prob = machine.probabilities(sparse)[0]
    machine.factors[2, 1] += 1e-6
    loss_delta = np.log(base_prob / machine.probabilities(sparse)[0])
    assert gradient[2, 2] == pytest.approx(loss_delta / 1e-6, rel=1e-3)


def test_learns_word_and_metadata_interactions(spark, make_docs):
    # Neither word nor source is predictive alone (XOR), so a linear model cannot learn this.
    cases = [(i, ["yes", "nay"][i % 2], ["a", "b"][i // 2 % 2]) for i in range(400)]
    y_true = {i: int(i % 4 in (0, 3)) for i in range(400)}
    docs = make_docs(cases)
    labels = spark.createDataFrame(list(y_true.items())[:300], LABELS_SCHEMA)
    model = train_classifier(
        docs, labels, metadata=[col("source")], max_training_rows=200
    )
    scores = rows(docs.select("doc_id", quality_score(docs, model)))
    assert {doc_id: round(score) for doc_id, score in scores} == y_true


def test_classifier_handles_edge_case_rows_and_labels(spark, make_docs):
    rng = Random(2)
    texts = {i: prose(rng, 80) if i % 3 else "BUY!! " * i for i in range(10, 130)}
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in texts]
    label_rows += [(None, 1), (10, None), (11, 7), (12, 1), (5000, 0), (1, 0)]
    texts |= {200: prose(rng, 400_000), 201: "BUY!! " * 400_000}
    docs = make_docs(EDGE_CASE_ROWS + list(texts.items()), clashing=True)
    model = train_classifier(docs, spark.createDataFrame(label_rows, LABELS_SCHEMA))
    scored_rows = rows(docs.select("doc_id", quality_score(docs, model)))
    scores = dict(scored_rows.keys())
    assert scored_rows.total() == docs.count()
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[1] == scores[2]
    assert scores[201] < 0.3 < scores[200]


def test_scores_default_to_one_half_without_labels(spark, make_docs):
    model = train_classifier(make_docs([]), spark.createDataFrame([], LABELS_SCHEMA))
    for texts in (["some text", None], []):
        docs = make_docs(texts)
        scores = rows(docs.select(quality_score(docs, model)))
        assert list(scores.elements()) == [(0.5,)] * len(texts)


def test_quality_query_is_accurate_on_held_out_labels(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    y_true = dict(zip(labels.doc_id[held_out], labels.quality[held_out]))
    scores = rows(queries.quality_scores(spark, sample_dir))
    correct = [
        is_test and pred == y_true[i] for i, is_test, _, pred in scores if i in y_true
    ]
    assert np.mean(correct) >= 0.95

    labels.loc[held_out, "quality"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pandas()
    docs.assign(lang="xx", source="other").to_parquet(tmp_path / "documents.parquet")
    assert rows(queries.quality_scores(spark, str(tmp_path))) == scores
