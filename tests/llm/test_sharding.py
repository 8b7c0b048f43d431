"""Tests for slot table balance and stability, and JVM-only, shuffle-free shard assignment."""

import hashlib
from collections import Counter
from pathlib import Path

import pytest
import xxhash

from stratokeep.llm import queries
from stratokeep.llm.sharding import (
    assign_shards,
    build_slot_table,
    generate_shard_names,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import multiset, rows


@pytest.mark.parametrize(("shards", "size"), [(1, 2), (7, 7), (3, 101), (256, 65_537)])
def test_shard_slot_counts_differ_by_at_most_one(shards, size):
    names = generate_shard_names(shards)
    table = build_slot_table(names, size)
    assert len(table) == size
    assert set(table) == set(names)
    assert set(Counter(table).values()) <= {size // shards, size // shards + 1}
    assert build_slot_table(names[::-1], size) == table


def test_removing_shard_reassigns_few_unrelated_slots():
    names = generate_shard_names(50)
    before = build_slot_table(names)
    after = build_slot_table(names[:20] + names[21:])
    extra_reassignments = sum(
        old != new and old != names[20] for old, new in zip(before, after)
    )
    assert extra_reassignments < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"),
    [([], 7), (["a", "a"], 7), (["a"], 9), (list("abc"), 2), (["a"], 2**31 - 1)],
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError, match="shard|prime"):
        build_slot_table(shards, size)


def test_assigns_rows_to_shards_by_slot(make_docs):
    docs = make_docs(EDGE_CASE_ROWS + [(7, "long " * 500_000)])
    conflicting_df = docs.selectExpr("*", "'x' AS slot", "0 AS shard")
    sharded_df = assign_shards(conflicting_df, list("cab"), table_size=11)
    table = build_slot_table("abc", 11)
    assert sharded_df.columns == [*docs.columns, "slot", "shard"]
    assert rows(sharded_df, *docs.columns) == rows(docs)
    assignments = rows(sharded_df, "doc_id", "slot", "shard")
    assert all(shard == table[slot] for _, slot, shard in assignments)
    assert len(assignments) == len(rows(docs, "doc_id"))
    assert not rows(assign_shards(make_docs([]), ["a"]))


def test_shard_assignment_matches_reference_implementation(spark):
    names, size = generate_shard_names(7), 101
    preferences = {}
    for name in names:
        digest = hashlib.sha256(name.encode()).hexdigest()
        offset, stride = int(digest[:16], 16), int(digest[16:32], 16) % (size - 1) + 1
        preferences[name] = [(offset + i * stride) % size for i in range(size)]
    owners = [None] * size
    for i in range(size):
        name = names[i % len(names)]
        owners[[slot for slot in preferences[name] if owners[slot] is None][0]] = name

    def get_slot(doc_id: int) -> int:
        # Spark's xxhash64 uses seed 42 and returns a signed value.
        return (
            int.from_bytes(xxhash.xxh64_digest(str(doc_id).encode(), 42), signed=True)
            % size
        )

    sharded_df = assign_shards(
        spark.range(-500, 500).toDF("doc_id"), names, table_size=size
    )
    assert rows(sharded_df) == multiset(
        *[(key, get_slot(key), owners[get_slot(key)]) for key in range(-500, 500)]
    )


def test_skewed_source_is_distributed_evenly_across_written_shards(spark, output):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "'hot' AS source")
    write_shards(assign_shards(docs, generate_shard_names(4)), output)
    assert len(list(Path(output).glob("shard=*"))) == 4
    written_df = spark.read.parquet(output)
    assert rows(written_df, "doc_id") == multiset(
        *[(doc_id,) for doc_id in range(40_000)]
    )
    assert all(abs(size - 10_000) < 400 for size in rows(written_df, "shard").values())


def test_sharding_query_runs_in_jvm_without_shuffle(spark, sample_dir, sample_texts):
    sharded_df = queries.sharded_documents(spark, sample_dir)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "RDD", "partitioning")
    )
    assert sharded_df.count() == len(sample_texts)
