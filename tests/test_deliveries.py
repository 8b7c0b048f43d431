"""Test that only the latest complete weekly inventory delivery is read for each bucket."""

import gzip
import hashlib
import json
from datetime import date
from pathlib import Path

import pytest

from stratokeep.plans.inventory import load_deliveries
from stratokeep.plans.recovery import recover_from_inventory
from stratokeep.sources.inventory import read_inventory
from stratokeep.sources.lake import Lake
from tests.support import (
    AFTER,
    BEFORE,
    EARLY,
    SNAPSHOT,
    multiset,
    published,
    read_published_table,
    rows,
)

# Intentionally malformed so that any job that reads it fails.
TRUNCATED_CSV = b'b,"half a li'


def report(
    bucket: str, version: str, time: str = BEFORE, latest: str = "true"
) -> bytes:
    return f"{bucket},k,{version},{latest},false,{time},1\n".encode()


@pytest.fixture
def prefix(tmp_path) -> Path:
    # The date in the prefix must not be parsed as a delivery date.
    return tmp_path / "2030-01-01" / "inventory"


@pytest.fixture
def deliver(prefix):
    """Return a function that writes a delivery's files and, by default, generates its manifest."""

    def write_delivery(
        folder: str, files: dict[str, bytes], manifest: list | str | None = ""
    ) -> None:
        if manifest == "":
            manifest = [
                {"key": name, "size": len(content)} for name, content in files.items()
            ]
        if manifest is not None:
            manifest_json = (
                manifest
                if isinstance(manifest, str)
                else json.dumps({"files": manifest})
            )
            files = files | {"manifest.json": manifest_json.encode()}
        for name, content in files.items():
            (prefix / folder / name).parent.mkdir(parents=True, exist_ok=True)
            (prefix / folder / name).write_bytes(content)

    return write_delivery


def test_incomplete_deliveries_are_reported_and_skipped(spark, prefix, deliver, output):
    deliver("a/2024-01-07", {"1.csv": TRUNCATED_CSV})
    files = {"1.csv": report("a", "v1"), "[2]*.csv": report("a", "v2"), "3.csv": b""}
    deliver("a/2024-01-14", files)
    deliver("a/2024-01-14", {"unnamed.csv": TRUNCATED_CSV}, None)
    deliver("a/2024-01-21", {"1.csv": TRUNCATED_CSV}, None)
    deliver(
        "a/2024-01-28", {"2.csv": TRUNCATED_CSV}, [{"key": "1.csv"}, {"key": "2.csv"}]
    )
    deliver("b/2024-01-21", {"1.csv": TRUNCATED_CSV}, '{"files": [{"key": "1.csv"}')
    deliver("b/2024-01-28", {"1.csv": TRUNCATED_CSV}, [{"key": "1.csv", "size": 500}])
    deliver("c/2024-01-28", {"data/1.csv": report("c", "v1")})
    deliver("d/data", {"1.csv": TRUNCATED_CSV}, None)
    deliver("emptied/2024-01-21", {"1.csv": report("emptied", "v1")})
    deliver("emptied/2024-01-28", {})

    listing_df = load_deliveries(spark, str(prefix), output)
    assert rows(listing_df, "bucketname", "version_id", "delivered_on") == multiset(
        ("a", "v1", date(2024, 1, 14)),
        ("a", "v2", date(2024, 1, 14)),
        ("c", "v1", date(2024, 1, 28)),
    )
    incomplete_df = read_published_table(spark, output, "incomplete_deliveries")
    assert rows(incomplete_df, "folder", "problem", "problem_file") == multiset(
        ("a/2024-01-21", "no_manifest", None),
        ("a/2024-01-28", "missing_file", "1.csv"),
        ("b/2024-01-21", "unreadable_manifest", None),
        ("b/2024-01-28", "wrong_size", "1.csv"),
    )
    assert rows(
        read_published_table(spark, output, "buckets_without_delivery")
    ) == multiset(("b",), ("d",))


def test_delivery_validation_does_not_load_entire_report_files(
    spark, prefix, deliver, settings
):
    settings({"spark.sql.sources.binaryFile.maxLength": "1000"})
    deliver("b/2024-01-28", {"1.csv": report("b", "v1") * 100})
    assert read_inventory(spark, str(prefix)).count() == 100


def test_checksum_mismatch_falls_back_to_previous_delivery(
    spark, prefix, deliver, output, settings
):
    def deliver_with_checksum(
        folder: str, content: bytes, checksum_content: bytes | None = None
    ) -> None:
        checksum = hashlib.md5(checksum_content or content).hexdigest().upper()
        manifest_entry = {
            "key": "[1] %41.csv",
            "size": len(content),
            "MD5checksum": checksum,
        }
        deliver(folder, {manifest_entry["key"]: content}, [manifest_entry])

    # The oldest delivery is not needed; hashing it would exceed this limit.
    settings({"spark.sql.sources.binaryFile.maxLength": "1000"})
    deliver_with_checksum("a/2024-01-14", report("a", "v0") * 100)
    deliver_with_checksum("a/2024-01-21", report("a", "v1"))
    deliver_with_checksum(
        "a/2024-01-28", report("a", "v9"), checksum_content=report("a", "v2")
    )
    deliver_with_checksum(
        "b/2024-01-28", report("b", "v9"), checksum_content=report("b", "v2")
    )

    listing_df = load_deliveries(spark, str(prefix), output)
    assert rows(listing_df, "bucketname", "version_id") == multiset(("a", "v1"))
    incomplete_df = read_published_table(spark, output, "incomplete_deliveries")
    assert rows(incomplete_df, "folder", "problem") == multiset(
        ("a/2024-01-28", "wrong_checksum"), ("b/2024-01-28", "wrong_checksum")
    )
    assert rows(
        read_published_table(spark, output, "buckets_without_delivery")
    ) == multiset(("b",))


def test_reads_latest_delivery_in_native_inventory_layout(spark, prefix, deliver):
    reports_by_day = {
        "14": report("b", "old"),
        "21": report("b", "v1", latest="false") + report("b", "v2"),
    }
    for day, content in reports_by_day.items():
        deliver("b/b/weekly/data", {f"{day}.csv.gz": gzip.compress(content)}, None)
        manifest = [{"key": f"inventory/b/b/weekly/data/{day}.csv.gz"}]
        deliver(
            f"b/b/weekly/2024-01-{day}T01-00Z", {"manifest.checksum": b"0"}, manifest
        )
    assert rows(read_inventory(spark, str(prefix)), "version_id") == multiset(
        ("v1",), ("v2",)
    )
    assert rows(
        read_inventory(spark, str(prefix), "Current"), "version_id"
    ) == multiset(("v2",))


def test_recovery_does_not_copy_version_expired_since_previous_delivery(
    spark, make_lake, prefix, deliver, output, tmp_path
):
    root = make_lake(
        storage_buckets=[{"bucketname": "b", "versioning_status": "Enabled"}]
    ).root

    def get_planned_versions(input_name: str, location: Path):
        lake = Lake(spark, root, {input_name: str(location)})
        return rows(
            recover_from_inventory(lake, SNAPSHOT, str(tmp_path / "plan")), "version"
        )

    latest_version_row = report("b", "v2", AFTER)
    deliver(
        "b/2024-01-21",
        {"1.csv": report("b", "v1", EARLY, "false") + latest_version_row},
    )
    load_deliveries(spark, str(prefix), output)
    assert get_planned_versions(
        "object_versions", published(spark, output, "listing")
    ) == multiset(("v1",))

    deliver("b/2024-01-28", {"1.csv": latest_version_row})
    assert rows(load_deliveries(spark, str(prefix), output), "version_id") == multiset(
        ("v2",)
    )
    assert get_planned_versions(
        "object_versions", published(spark, output, "listing")
    ) == multiset((None,))
    assert get_planned_versions("inventory_reports", prefix) == multiset((None,))


def test_recovery_reports_buckets_with_stale_or_missing_deliveries(
    spark, make_lake, prefix, deliver, output
):
    deliver("fresh/2024-01-21", {"1.csv": report("fresh", "v1", AFTER)})
    deliver("stale/2024-01-20", {"1.csv": report("stale", "v1")})
    deliver("stale/2024-01-27", {"1.csv": TRUNCATED_CSV}, None)
    deliver("none/2024-01-27", {"1.csv": TRUNCATED_CSV}, None)
    root = make_lake(
        storage_buckets=[{"bucketname": "fresh", "versioning_status": "Enabled"}]
    ).root
    lake = Lake(spark, root, {"inventory_reports": str(prefix)})
    recover_from_inventory(
        lake, SNAPSHOT, output, batch_role="role", delete_function="remove"
    )

    def read_bucket_names(table_name: str):
        return rows(read_published_table(spark, output, table_name), "bucketname")

    assert read_bucket_names("batch_jobs") == multiset(("fresh",))
    assert read_bucket_names("stale_deliveries") == multiset(("stale",))
    assert read_bucket_names("buckets_without_delivery") == multiset(("none",))
