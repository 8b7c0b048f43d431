"""Tests that each corpus pipeline stage removes only the data it targets."""

from random import Random

import pytest

import corpus_pipeline
from stratokeep.storage import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, apply_random_edits, prose
from tests.support import read_published_table, rows

# Fake credential used only for testing.
SECRET = "password=n0tR3al4Test"


@pytest.fixture
def corpus(spark, make_docs, tmp_path):
    """Return a directory with 60 clean documents, 20 low-quality ones and duplicates (IDs 100+)."""
    rng = Random(1)
    texts = {doc_id: prose(rng, 200) for doc_id in range(60)}
    texts |= {
        doc_id: prose(rng, 90).upper().replace(" ", "!! ") for doc_id in range(60, 80)
    }
    texts[3] += f" {SECRET}"
    texts |= {
        100: texts[1].capitalize(),
        101: apply_random_edits(rng, texts[2], 3) + " more",
    }
    make_docs(texts.items(), clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = spark.range(0, 80, 2).selectExpr("id AS doc_id", "int(id < 60) AS quality")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, corpus, monkeypatch):
    inputs = {}

    def make_spy(name, stage):
        def run(spark, docs, sf_dir):
            inputs[name] = docs.dtypes, dict(rows(docs, "doc_id", "text").keys())
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_spy(*s) for s in corpus_pipeline.STAGES]
    )
    pieces = corpus_pipeline.run(spark, corpus)
    assert all(dtypes == inputs["quality"][0] for dtypes, _ in inputs.values())
    raw, filtered, exact_deduped, near_deduped, masked = (
        texts for _, texts in inputs.values()
    )
    assert raw.keys() - filtered.keys() == set(range(60, 80))
    assert filtered.keys() - exact_deduped.keys() == {1}
    assert exact_deduped.keys() - near_deduped.keys() == {101}
    assert masked == near_deduped | {3: raw[3].replace(SECRET, "password=[SECRET]")}
    assert {doc_id for (doc_id,) in rows(pieces, "doc_id")} == masked.keys()


@pytest.mark.parametrize(
    ("name", "dropped"),
    list(zip(dict(corpus_pipeline.STAGES), [[], [1, 4], [5], [], []], strict=True)),
)
def test_each_stage_handles_edge_case_rows(spark, make_docs, tmp_path, name, dropped):
    empty_labels = spark.createDataFrame([], "doc_id long, quality int")
    empty_labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = make_docs([*EDGE_CASE_ROWS, (9, "long " * 100_000)], clashing=True)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    expected = {(doc_id,): 1 for doc_id in EDGE_CASE_TEXTS if doc_id not in dropped}
    expected[9,] = 25 if name == "packing" else 1
    assert rows(materialize(result, "test"), "doc_id") == expected


def test_published_sequences_contain_masked_documents(
    spark, corpus, tokenizer, output, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    corpus_pipeline.publish_corpus(spark, corpus, output)
    texts = [
        text
        for (text,) in rows(read_published_table(spark, output, "documents"), "text")
    ]
    assert not any(SECRET in text for text in texts)
    sequences = read_published_table(spark, output, "sequences").collect()
    expected = [token for text in texts for token in [*tokenizer.encode(text).ids, 1]]
    assert sorted(token for sequence in sequences for token in sequence.ids) == sorted(
        expected
    )


def test_empty_corpus_returns_no_pieces(spark, make_docs, tmp_path):
    make_docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.sql("SELECT 1L AS doc_id, 1 AS quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert not rows(corpus_pipeline.run(spark, str(tmp_path)))
