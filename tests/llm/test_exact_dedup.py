"""Tests for exact deduplication: fuse filters, byte comparison and incremental ingestion."""

import hashlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest

from stratokeep.llm import queries, queries_sql
from stratokeep.llm.exact_dedup import Snapshot, copy_groups, deduplicate, ingest
from stratokeep.llm.fuse_filter import FuseFilter
from stratokeep.storage import write_table
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, run_corpus_sql
from tests.plan_metrics import get_executed_plan, scanned_rows, shuffled_rows
from tests.support import multiset, rows


def reference_exact_dedup(texts: dict[int, str]):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text.encode().lower()].append(doc_id)
    return multiset(
        *[
            (member_id, max(ids), len(ids), member_id == max(ids))
            for ids in groups.values()
            for member_id in ids
        ]
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 11, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    rng = np.random.default_rng(size)
    keys, absent_keys = (
        rng.integers(-(2**63), 2**63, count) for count in (size, 100_000)
    )
    fuse_filter = FuseFilter.build(np.append(keys, keys[:5]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() == pytest.approx(
        1 / 256, rel=0.25
    )
    assert 8 * fuse_filter.cells.nbytes <= 9.6 * size + 2000


def test_handles_edge_case_rows_and_long_texts(make_docs):
    long_text = "word " * 600_000
    texts = {
        10: long_text + "a",
        11: long_text + "b",
        -12: long_text.upper() + "A",
        13: " ",
    }
    result = deduplicate(make_docs(EDGE_CASE_ROWS + list(texts.items()), clashing=True))
    assert rows(result.drop("digest")) == reference_exact_dedup(EDGE_CASE_TEXTS | texts)
    assert (1, hashlib.sha256().digest()) in rows(result, "doc_id", "digest")


def test_resolves_hash_collisions_by_comparing_bytes(make_docs):
    rng = Random(1)
    texts = [
        rng.choice(["hot", "HOT", f"text {rng.randrange(300)}"]) for _ in range(900)
    ]
    result = deduplicate(
        make_docs(texts),
        batches=3,
        keys_per_filter=40,
        digest=lambda content: content[-1:],
    )
    assert rows(result.drop("digest")) == reference_exact_dedup(dict(enumerate(texts)))


def test_deduplicates_new_batch_against_reopened_snapshot(spark, make_docs, output):
    old_texts = {doc_id: f"text {doc_id}" for doc_id in range(1000, 3000)}
    new_texts = {doc_id: f"fresh {doc_id // 2}" for doc_id in range(3000, 9000)}
    new_texts |= {1: "Text 1500", 9999: "TEXT 1500", 9998: "text 2999"}
    ingest(make_docs(old_texts.items()), [], f"{output}/old", keys_per_filter=500)
    old_snapshot = Snapshot.open(make_docs(old_texts.items()), f"{output}/old")
    new_snapshot = ingest(make_docs(new_texts.items()), [old_snapshot], f"{output}/new")
    assert rows(
        copy_groups([old_snapshot, new_snapshot]).drop("digest")
    ) == reference_exact_dedup(old_texts | new_texts)
    assert (
        2
        <= old_snapshot.screen(
            new_snapshot.members.select("digest").distinct(), len(new_texts)
        ).count()
        < 40
    )


def test_lookup_prunes_partitions_and_shuffles_only_matching_texts(
    spark, settings, output
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.range(0, 20_000, 1, 10).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text"
    )
    lookup_digests = docs.filter("doc_id IN (7, 19000)").selectExpr(
        "unhex(sha2(text, 256)) AS digest"
    )
    docs = write_table(docs, f"{output}/texts")
    snapshot = ingest(docs, [], f"{output}/old", keys_per_filter=1000)
    result = snapshot.buckets(lookup_digests)
    assert rows(result, "group_id", "content") == multiset(
        (7, b"text 7"), (19_000, b"text 19000")
    )
    plan = get_executed_plan(result)
    assert shuffled_rows(plan) < 20
    assert scanned_rows(plan) < 20_000 / 4

    required_partitions = {
        f"shard={row.shard}"
        for row in snapshot.members.join(lookup_digests, "digest").collect()
    }
    for part_file in Path(output, "old/members").glob("*/*.parquet"):
        if part_file.parent.name not in required_partitions:
            part_file.write_bytes(b"corrupted on purpose")
    assert snapshot.buckets(lookup_digests).count() == 2


def test_empty_input_returns_no_rows(make_docs):
    assert not rows(deduplicate(make_docs([])))


def test_exact_copies_query_matches_reference_sql(spark, sample_dir):
    result = queries.exact_copies(spark, sample_dir)
    assert (result.columns, rows(result)) == run_corpus_sql(
        queries_sql.EXACT_COPIES, sample_dir
    )
