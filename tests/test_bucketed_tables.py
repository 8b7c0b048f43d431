"""Tests for bucketed tables and the item jobs that rewrite only the affected buckets."""

from dataclasses import replace
from pathlib import Path

import pytest

from stratokeep.operators.items import explode_attributes
from stratokeep.plans import items
from stratokeep.sinks.bucketed_table import BucketedTable
from stratokeep.sources.item_copies import get_item_copy_table
from stratokeep.sources.lake import Lake
from stratokeep.storage import Folder
from tests.support import multiset, file_lines, rows


@pytest.fixture
def scores(spark, output) -> BucketedTable:
    return BucketedTable(
        spark, output, "name string, rank int", ["name"], ["rank"], key_buckets=4
    )


def upsert(table: BucketedTable, batch: int, *changes: tuple) -> bool:
    return table.upsert(
        table.spark.createDataFrame(changes, table.schema).coalesce(1), batch
    )


def test_keeps_highest_ranked_row_per_key_and_reads_without_shuffle(scores):
    assert not rows(scores.read())
    for batch in range(4):
        upsert(
            scores, batch, ("rising", batch), ("falling", -batch), (f"only{batch}", 0)
        )
    upsert(scores, 4)
    insert_only_rows = [(f"only{batch}", 0) for batch in range(4)]
    assert rows(scores.read()) == multiset(
        ("rising", 3), ("falling", 0), *insert_only_rows
    )
    assert (
        "Exchange" not in scores.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_replayed_batch_is_ignored(scores):
    assert upsert(scores, 0, ("a", 1))
    assert not upsert(scores, 0, ("a", 2))
    assert rows(scores.read()) == multiset(("a", 1))


def test_upsert_without_order_columns_replaces_all_rows_for_matching_keys(scores):
    table = replace(scores, order=[])
    batches = [
        [("a", 1), ("a", 2), ("b", 1), ("b", 2)],
        [("a", 0)],
        [("c", 1)],
        [("c", 2)],
    ]
    for batch_id, batch in enumerate(batches):
        upsert(table, batch_id, *batch)
    assert rows(table.read()) == multiset(("a", 0), ("b", 1), ("b", 2), ("c", 2))
    assert rows(table.rows_of(table.spark.sql("SELECT 'b' AS name"))) == multiset(
        ("b", 1), ("b", 2)
    )


def test_increased_bucket_count_persists_across_upserts(scores):
    names = [f"n{i}" for i in range(40)]
    upsert(scores, 0, *[(name, 0) for name in names])
    upsert(replace(scores, key_buckets=7), 1, ("n0", 1))
    upsert(replace(scores, key_buckets=None), 2, ("n1", 1))
    assert rows(scores.read()) == multiset(
        *[(name, int(name in ("n0", "n1"))) for name in names]
    )
    assert len(scores.read().inputFiles()) == 7


def item(table: str, item_id: str, value: str) -> dict:
    return {
        "table_name": table,
        "item_id": item_id,
        "attributes": [{"name": "v", "s": value}],
    }


def values(table) -> dict[str, str]:
    attribute_rows = rows(explode_attributes(table), "item_id", "attr_value")
    assert attribute_rows.total() == len(dict(attribute_rows.keys()))
    return dict(attribute_rows.keys())


def test_incremental_import_rewrites_only_affected_buckets_after_failed_run(
    spark, make_lake, output, monkeypatch
):
    scanned = {f"i{i}": "scanned" for i in range(2000)}

    def run_import(*lines: str, **options):
        lake = make_lake(
            table_items=[item("t", *pair) for pair in scanned.items()],
            input_lines=file_lines("item_csv", "file", ["id,v", *lines]),
        )
        return items.import_items(lake, output, table="t", **options)

    initial_files = set(run_import("i1,first", key_buckets=24).inputFiles())
    assert len(initial_files) == 24

    def fail_write(*args) -> None:
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "write_text", fail_write)
        run_import("i3,lost")
    assert set(get_item_copy_table(spark, output).read().inputFiles()) == initial_files

    items_df = run_import("i2,second", "new,second")
    assert values(items_df) == scanned | {
        "i1": "first",
        "i2": "second",
        "new": "second",
    }
    (batch,) = {
        Path(name).parents[1].parent.name
        for name in set(items_df.inputFiles()) - initial_files
    }
    assert 1 <= len(list(Path(output, "items", batch).rglob("*.parquet"))) <= 2
    assert values(run_import("i2,third", from_scan=True)) == scanned | {"i2": "third"}


def test_item_copy_overrides_only_its_destination_table(
    spark, make_lake, output, tmp_path
):
    source_items = [item("live", "a", "new")] * 2
    destination_items = [item("spare", key, "old") for key in "ab"]
    lake = make_lake(table_items=source_items + destination_items)
    items.copy_table(lake, output, source="live", destination="spare")
    updated_lake = Lake(spark, lake.root, {"item_copies": output})
    drift_df = items.compare_tables(
        updated_lake, str(tmp_path / "drift"), source="live", destination="spare"
    )
    assert rows(drift_df, "item_id", "status") == multiset(("b", "only_destination"))
    with pytest.raises(ValueError, match="holds table spare"):
        items.copy_table(lake, output, source="spare", destination="live")
