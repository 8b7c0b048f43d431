"""Tests for the predefined queries, using hand-written rows that each exercise one rule."""

import json

import pytest

from stratokeep.queries import (
    backups,
    buckets,
    cdn,
    compute,
    disks,
    items,
    object_state,
    recovery,
    resources,
)
from tests.support import (
    AFTER,
    BEFORE,
    CREATED,
    DELETED,
    EARLY,
    LATE,
    SNAPSHOT,
    TAGGED,
    multiset,
    event,
    file_lines,
    instant,
    page,
    rows,
    tags,
    version,
)

BUCKETS = [
    {"bucketname": "b", "versioning_status": "Enabled"},
    {"bucketname": "off", "versioning_status": "Suspended"},
]

OBJECT_EVENTS = [
    *[event("new", AFTER)] * 2,
    event("new", EARLY, bucket="other"),
    event("on the second", SNAPSHOT),
    *[event("overwritten", BEFORE), event("overwritten", AFTER)],
    *[event("recreated", BEFORE, name=DELETED), event("recreated", AFTER)],
    *[event("deleted", BEFORE), event("deleted", AFTER, name=DELETED)],
    *[event("came and went", AFTER), event("came and went", LATE, name=DELETED)],
    *[event("tagged since", AFTER), event("tagged since", LATE, name=TAGGED)],
    *[
        event("tagged then", BEFORE, name=TAGGED),
        event("tagged then", AFTER, name=DELETED),
    ],
    *[
        event("by number", AFTER, sequencer="10"),
        event("by number", AFTER, "z", DELETED, "00F"),
    ],
    *[event("by version", AFTER, "v"), event("by version", AFTER, None, DELETED)],
    *[event("by name", AFTER), event("by name", AFTER, name=DELETED)],
    *[event("", AFTER), event(None, AFTER)],
]


@pytest.fixture
def run(spark, make_lake):
    """Return a function that runs a query against the given tables and collects its rows."""
    return lambda query, **tables: rows(query(spark, make_lake(**tables).root))


def test_deletes_only_objects_absent_at_snapshot_whose_latest_event_is_create(run):
    expected = [("b", key) for key in ["new", "recreated", "by number", "by version"]]
    assert run(object_state.files_to_delete, object_events=OBJECT_EVENTS) == multiset(
        *expected
    )
    assert run(object_state.snapshot_diff, object_events=OBJECT_EVENTS) == multiset(
        ("b", "deleted", "DELETED_SINCE_SNAPSHOT"),
        *[(*row, "NEWLY_CREATED_SINCE_SNAPSHOT") for row in expected],
    )


def test_legacy_delete_rule_matches_keys_across_buckets(run):
    events = [
        *[event("moved", EARLY, name=DELETED), event("moved", BEFORE)],
        event("moved", AFTER, bucket="other"),
        *[event("known", SNAPSHOT, name=TAGGED, bucket="other"), event("known", AFTER)],
        *[event("came and went", AFTER), event("came and went", LATE, name=DELETED)],
        *[
            event("stays gone", BEFORE, name=DELETED),
            event("stays gone", AFTER, name=TAGGED),
        ],
        *[event("only tagged", AFTER, name=TAGGED), event("", AFTER)],
    ]
    actual = run(object_state.files_to_delete_legacy, object_events=events * 2)
    assert actual == multiset(("b", "moved"), ("b", "came and went"))


def test_last_event_times_and_latest_rows_with_ties(run):
    events = [
        event("k", EARLY, name=DELETED),
        *[
            event("k", SNAPSHOT, "v", sequencer=sequencer)
            for sequencer in (None, None, "")
        ],
        event("k", LATE, name=DELETED),
        *[event("late", AFTER), event("early", EARLY), event("", LATE)],
    ]
    assert run(object_state.last_event_time, object_events=events) == multiset(
        ("b", "k", LATE, SNAPSHOT, EARLY),
        ("b", "late", AFTER, None, None),
        ("b", "early", EARLY, EARLY, None),
    )
    assert run(object_state.latest_rows_with_ties, object_events=events) == multiset(
        ("snapshot", "b", "k", "v", CREATED, SNAPSHOT, None),
        ("snapshot", "b", "k", "v", CREATED, SNAPSHOT, ""),
        ("now", "b", "k", None, DELETED, LATE, None),
        ("now", "b", "late", None, CREATED, AFTER, None),
        *[
            (view, "b", "early", None, CREATED, EARLY, None)
            for view in ("snapshot", "now")
        ],
    )


def test_sweep_counts_each_snapshot_time_independently(run):
    def format_midnight(day: int) -> str:
        return f"2024-01-0{day}T00:00:00Z"

    events = [
        *[
            event("k", format_midnight(2), "v1"),
            event("k", format_midnight(4), "v2"),
            event("k", format_midnight(4), "v3"),
        ],
        event("k", format_midnight(5), "v4"),
        *[
            event("back", format_midnight(1), "v1"),
            event("back", format_midnight(3), "v2"),
            event("back", format_midnight(4), "v1"),
        ],
    ]
    counts_by_day = {1: (0, 0, 1), 2: (1, 0, 0), 3: (2, 0, 0), 4: (0, 1, 0)}
    expected = [
        (format_midnight(day), "b", *counts) for day, counts in counts_by_day.items()
    ]
    assert run(recovery.recovery_time_sweep, object_events=events * 2) == multiset(
        *expected
    )


def test_readiness_requires_versioning_notifications_and_full_log_coverage(run):
    settings = {"b": ("Enabled", True), "gap": ("Enabled", True)}
    settings |= {"mute": ("Enabled", None), "plain": (None, True)}
    actual = run(
        recovery.recovery_readiness,
        storage_buckets=[
            {
                "bucketname": name,
                "versioning_status": status,
                "notifications_on": notifications_on,
            }
            for name, (status, notifications_on) in settings.items()
        ],
        object_versions=[
            *[version("k", "v1"), version("k", "v2"), version("k", "v", bucket="gap")]
            * 2,
            *[version("gone", "v", EARLY), version("gone", "m", marker=True)],
        ],
        object_events=[event("k", EARLY), event(None, LATE)],
    )
    assert actual == multiset(
        ("b", True, True, 1, 0, LATE, True),
        ("gap", True, True, 1, 1, None, False),
        ("mute", True, False, 0, 0, None, False),
        ("plain", False, True, 0, 0, None, False),
    )


def test_reconciles_log_and_listing_by_current_version(run):
    events = [event(key, BEFORE, "v1") for key in ("same", "differs", "hidden", "")]
    events += [event("no id", BEFORE), event("deleted", BEFORE, "m", DELETED)]
    listing = [version("same", "v1", EARLY, latest=True), version("same", "v2")]
    listing += [version("differs", "v2"), version("hidden", "m", marker=True)]
    listing += [version("no id", "null"), version("deleted", None)]
    actual = run(
        recovery.reconcile_log_with_listing,
        object_events=events,
        object_versions=listing,
    )
    assert actual == multiset(
        ("b", "differs", "version_differs", "v1", "v2"),
        ("b", "hidden", "only_in_log", "v1", None),
        ("b", "deleted", "only_in_listing", None, "null"),
    )


def test_inventory_recovery_truncates_timestamps_to_seconds(run):
    listing = [
        version("within the second", "v1", "2024-01-20T00:00:00.999999"),
        *[version("overwritten", version_id, BEFORE) for version_id in (None, "v1")],
        version("overwritten", "v0", AFTER),
        *[version("deleted", None), version("deleted", "m", AFTER, marker=True)],
        *[version("recreated", "m", marker=True), version("recreated", "v", AFTER)],
        *[
            version("flagged old", "v1", latest=True),
            version("flagged old", "v2", AFTER),
        ],
        *[
            version("came and went", "v", AFTER),
            version("came and went", "m", LATE, marker=True),
        ],
        *[version("new", "v", AFTER, bucket=name) for name in ("b", "off", "unknown")],
        version("", "v", AFTER),
    ]
    tables = {"object_versions": listing * 2, "storage_buckets": BUCKETS}
    assert run(recovery.recovery_from_inventory, **tables) == multiset(
        ("b", "overwritten", "copy", "v1", False),
        ("b", "deleted", "copy", "null", False),
        ("b", "recreated", "delete", None, False),
        ("b", "new", "delete", None, True),
    )


def test_undelete_targets_current_markers_and_restores_only_if_next_entry_is_version(
    run,
):
    listing = [
        *[version("hidden", "v1", EARLY), version("hidden", "v2")],
        version("hidden", "m", LATE, marker=True),
        version("twice", "v", EARLY),
        *[version("twice", version_id, marker=True) for version_id in ("m1", "m2")],
        version("alone", None, marker=True),
        *[
            version("visible", "m", LATE, marker=True),
            version("visible", "v", latest=True),
        ],
        version("hidden", "m", marker=True, bucket="off"),
    ]
    empty_bucket = {"bucketname": "empty", "versioning_status": "Enabled"}
    tables = {
        "object_versions": listing * 2,
        "storage_buckets": [*BUCKETS, empty_bucket],
    }
    assert run(buckets.undelete_current_only, **tables) == multiset(
        ("b", "hidden", "m", True, "v2"),
        ("b", "twice", "m2", False, None),
        ("b", "alone", None, False, None),
    )
    assert run(buckets.undelete_summary, **tables) == multiset(
        ("b", 5, 4, 2), ("empty", 0, 0, 0)
    )


def test_versioned_buckets_excludes_unversioned_and_code_buckets(run):
    statuses = dict.fromkeys(["Data", "my-WebSite", "a-src", "resources"], "Enabled")
    statuses |= {"lower": "enabled", "paused": "Suspended", "never": None}
    records = [
        {"bucketname": name, "versioning_status": status}
        for name, status in statuses.items()
    ]
    assert run(buckets.versioned_buckets, storage_buckets=records) == multiset(
        ("Data",)
    )


def test_bucket_settings_plans_match_exact_tag_and_include_unchanged_buckets(run):
    columns = "bucketname", "versioning_status", "notifications_on", "tags"
    records = [
        ("on", "Enabled", True, tags(Recovery="enabled")),
        ("to on", None, None, tags(Team="x", Recovery="enabled")),
        ("to off", "Enabled", True, tags(Recovery="disabled")),
        ("off", "Suspended", False, tags(Recovery="disabled")),
        ("case", None, None, tags(Recovery="Enabled", recovery="enabled")),
        ("untagged", None, None, None),
    ]
    records = [dict(zip(columns, row)) for row in records]
    assert run(buckets.bucket_versioning_plan, storage_buckets=records) == multiset(
        ("on", "Enabled", "Enabled", False),
        ("to on", "NotEnabled", "Enabled", True),
        ("to off", "Enabled", "Suspended", True),
        ("off", "Suspended", "Suspended", False),
    )
    eventbridge_config = '{"EventBridgeConfiguration":{}}'
    assert run(buckets.bucket_notification_plan, storage_buckets=records) == multiset(
        ("on", "enable", eventbridge_config, True, False),
        ("to on", "enable", eventbridge_config, False, True),
        ("to off", "disable", "{}", True, True),
        ("off", "disable", "{}", False, False),
    )


def test_resources_must_match_type_and_all_tag_filters(run):
    records = [
        (
            "instance",
            "ec2:instance",
            tags(Environment="prod", Team="payments", More="x"),
        ),
        (
            "files",
            "elasticfilesystem:file-system",
            tags(Environment="staging", Team="platform"),
        ),
        ("image", "ec2:image", tags(Environment="prod", Team="platform")),
        ("one tag", "ec2:instance", tags(Environment="prod")),
        ("case", "ec2:instance", tags(Environment="Prod", Team="platform")),
        ("untagged", "ec2:instance", None),
    ]
    records = [
        dict(zip(("resource_arn", "resource_type", "tags"), row)) for row in records * 2
    ]
    assert run(resources.resources_by_tags, cloud_resources=records) == multiset(
        ("instance",), ("files",)
    )


def test_stale_job_detection_uses_first_entry_and_utc_offset(run):
    def make_job(job_id, created_at, status="Suspended") -> dict:
        return {"JobId": job_id, "Status": status, "CreationTime": created_at}

    first_page = [
        make_job("offset", "2024-01-15T01:00:00+02:00"),
        make_job("cutoff", "2024-01-15T00:00:00Z"),
    ]
    first_page += [
        make_job("bad time", "long ago"),
        make_job("done", EARLY, "Complete"),
        make_job(None, EARLY),
    ]
    pages = [
        page("batch_jobs", "a", 9, Jobs=first_page),
        page("batch_jobs", "a", 10, Jobs=[make_job("done", EARLY)]),
        page("batch_jobs", "lost", 1, Error="SlowDown"),
    ]
    actual = run(resources.stale_batch_job_summary, listing_pages=pages * 2)
    assert actual == multiset(("a", 3, 1, 0), ("lost", 0, 0, 1))


def test_restorable_indices_lists_visible_indices_of_first_entry_in_order(run):
    first_page = [
        {"snapshot": "s", "indices": ["z", ".hidden", "a.b", "z"]},
        {"snapshot": "bare"},
    ]
    next_page = [{"snapshot": "s", "indices": ["later"]}, {"indices": ["nameless"]}]
    pages = [
        page("index_snapshots", "r", n, snapshots=s)
        for n, s in [(10, next_page), (9, first_page)]
    ]
    actual = run(backups.restorable_indices, listing_pages=pages * 2)
    assert actual == multiset(("r", "s", "z,a.b,z", 1), ("r", "bare", "", 0))


def test_cleanup_retains_snapshots_with_existing_image_or_protected_keyword(run):
    prefix = "Created by CreateImage(i-1) for ami-"
    descriptions = {
        "backs": f"note\n{prefix}live from vol-1",
        "backup": f"{prefix}gone Nightly BACKUP",
        "copied": "[Copied]",
        "orphan": f"{prefix}gone\n{prefix}live",
        "wrong type": f"{prefix}other",
        "indented": f" {prefix}live",
        "blank": None,
    }
    defaults = {"account_id": "1", "region_name": "r", "size_gb": 10}
    volumes = [
        ("available", None),
        ("available", "gone"),
        ("available", "blank"),
        ("in-use", ""),
    ]
    tables = {
        "disk_snapshots": [
            defaults | {"snapshot_id": snapshot_id, "description": description}
            for snapshot_id, description in [*descriptions.items()] * 2
        ],
        "cloud_resources": [
            {"resource_id": "ami-live", "resource_type": "ec2:image"},
            {"resource_id": "ami-other", "resource_type": "ec2:instance"},
            {"resource_id": "i-1", "resource_type": "ec2:instance"},
        ],
        "disk_volumes": [
            defaults
            | {"volume_id": f"vol-{i}", "state": state, "snapshot_id": snapshot_id}
            for i, (state, snapshot_id) in enumerate(volumes)
        ],
    }
    tables["disk_volumes"].append(
        defaults | {"volume_id": "far", "state": "in-use", "account_id": "2"}
    )
    images = {
        "orphan": "ami-gone",
        "wrong type": "ami-other",
        "indented": None,
        "blank": None,
    }
    expected = [
        (snapshot_id, "1", "r", image_id, 10)
        for snapshot_id, image_id in images.items()
    ]
    assert run(disks.snapshot_cleanup, **tables) == multiset(*expected)
    assert run(disks.reclaimable_disk_storage, **tables) == multiset(
        ("1", "r", 4, 40, 2, 20), ("2", "r", 0, 0, 0, 0)
    )


def test_lineage_stops_at_missing_parent_and_has_no_root_for_cycles(run):
    source_volumes = {
        "a": "v0",
        "b": "v1",
        "c": "v2",
        "loop": "v3",
        "lost": "gone",
        "blank": "",
    }
    source_snapshots = {"v0": "vanished", "v1": "a", "v2": "b", "v3": "loop", "": "a"}
    actual = run(
        disks.snapshot_lineage_roots,
        disk_snapshots=[
            {"snapshot_id": s, "volume_id": v} for s, v in source_volumes.items()
        ]
        * 2,
        disk_volumes=[
            {"volume_id": v, "snapshot_id": s} for v, s in source_snapshots.items()
        ]
        * 2,
    )
    assert actual == multiset(
        *[(snapshot_id, "a", depth) for depth, snapshot_id in enumerate("abc")],
        *[("loop", None, None), ("lost", "lost", 0), ("blank", "blank", 0)],
    )


def test_private_origin_reports_first_behavior_and_first_issue(run):
    def make_behavior(origin_id, methods=None, **trust_settings) -> dict:
        return {
            "target_origin_id": origin_id,
            "allowed_methods": methods,
            **trust_settings,
        }

    names = ["public", "wild", "put", "delete", "open", "none", "signed", "keyed"]
    distribution = {
        "distribution_id": "E",
        "aliases": ["z", "a"],
        "origins": [
            {
                "origin_id": name,
                "domain_name": f"{name}.s3.x",
                "access_identity": "id" * bool(i),
            }
            for i, name in enumerate(names)
        ],
        "default_behavior": make_behavior(
            "signed", ["GET", "put"], trusted_signers=True
        ),
        "cache_behaviors": [
            *[
                make_behavior(name, ["GET", "PUT"])
                for name in ("signed", "wild", "put")
            ],
            make_behavior("delete", ["DELETE"], trusted_signers=True),
            make_behavior("open", trusted_signers=False),
            make_behavior("keyed", trusted_key_groups=True),
            make_behavior("keyed", ["PUT"]),
        ],
    }
    policies = {
        "wild": '{"Statement": {"Effect": "Deny", "Action": ["s3:Get", "s3:Put*"]}}',
        "signed": '{"Statement": [{"Action": "s3:Get", "Resource": "*"}]}',
        # Intentionally truncated JSON.
        "keyed": '{"Statement": [{"Action": "*"}',
    }
    tables = {
        "cdn_distributions": [distribution],
        "storage_buckets": [
            {"bucketname": b, "policy_json": text} for b, text in policies.items()
        ],
    }
    behaviors = [
        (2, "GET,PUT", False),
        (3, "GET,PUT", False),
        (4, "DELETE", True),
        (5, "", False),
    ]
    behaviors += [(None, None, None), (0, "GET,put", True), (6, "", True)]
    assert run(cdn.cdn_identity_origins, **tables) == multiset(
        *[
            ("E", i + 1, names[i], names[i], *behavior)
            for i, behavior in enumerate(behaviors, start=1)
        ]
    )
    issues = ["policy", "method", "method", "access_viewer", "access_viewer"]
    assert run(cdn.cdn_origin_security_audit, **tables) == multiset(
        *[
            ("E", i + 1, names[i], "z,a", f"insecure_{issue}")
            for i, issue in enumerate(issues, start=1)
        ]
    )


def test_failover_round_trip_reports_only_unrestored_origins(run):
    def make_s3_domain(bucket: str, region: str = "west") -> str:
        return f"{bucket}.s3.xa-{region}-1.cloud.example"

    domains = [
        make_s3_domain(name)
        for name in ("web-prod-1", "web-prod-2", "web-logs-prod-2", "x-prod")
    ]
    domains += [
        make_s3_domain("web-dr-5", "south"),
        "api.elb.x",
        cdn.PRIMARY_BACKEND,
        "other.x",
        None,
    ]
    names = [
        "web-prod-1",
        "web-prod-2",
        "web-dr-5",
        "web-dr-6",
        "web-logs-dr-1",
        "web-logs-prod-1",
    ]
    actual = run(
        cdn.cdn_failover_round_trip,
        cdn_distributions=[
            {
                "distribution_id": "E",
                "origins": [{"domain_name": name} for name in domains],
            }
        ],
        storage_buckets=[{"bucketname": name} for name in names],
    )
    assert actual == multiset(
        ("E", 2, domains[1], domains[4], domains[0]),
        ("E", 5, domains[4], domains[4], domains[0]),
        ("E", 6, "api.elb.x", cdn.STANDBY_BACKEND, cdn.PRIMARY_BACKEND),
    )


def test_invalid_overrides_report_rejection_reason(run):
    entries = [
        {"distribution_id": "E", "a": "fine", "b": "", "c": None, "A": ""},
        {"distribution_id": None, "a": "x"},
        {"distribution_id": "e", "a": ""},
    ]
    texts = {
        "sound": json.dumps(entries, indent=1),
        "empty": " [\n] ",
        "number": '[{"a": 1}]',
    }
    actual = run(
        cdn.origin_override_rejects,
        input_lines=[
            line
            for name, text in texts.items()
            for line in file_lines("origin_overrides", name, text.split("\n"))
        ],
        cdn_distributions=[
            {"distribution_id": "E", "origins": [{"origin_id": o} for o in "abc"]}
        ],
    )
    well_formed_file, empty_file, numeric_file = (
        f"origin_overrides/{name}" for name in texts
    )
    assert actual == multiset(
        *[(well_formed_file, 1, "E", origin, "empty_domain") for origin in "bc"],
        (well_formed_file, 1, "E", "A", "unknown_origin"),
        (well_formed_file, 2, None, None, "missing_id"),
        (well_formed_file, 3, "e", None, "unknown_distribution"),
        (empty_file, None, None, None, "empty_file"),
        (numeric_file, None, None, None, "unreadable_file"),
    )


def test_item_drift_compares_name_type_and_value_ignoring_order(run):
    size = ("size", "1", None)
    note = ("note", None, "x")
    blank = ("blank", None, None)
    attribute_pairs = {
        "equal": ([size, note, blank], [blank, note, ("size", "1", "ignored")]),
        "bare": (None, []),
        "drifted": ([size, note], [("size", None, "1"), ("note", None, "X"), blank]),
        "source": ([size, note], ...),
        "destination": (..., []),
    }
    records = [
        {"table_name": name, "item_id": item_id, "attributes": attributes}
        for item_id, pair in attribute_pairs.items()
        for name, attributes in zip(("catalog_live", "catalog_standby"), pair)
        if attributes is not ...
    ]
    assert run(items.item_table_drift, table_items=records * 2) == multiset(
        ("drifted", "different", 3),
        ("source", "only_source", 2),
        ("destination", "only_destination", 0),
    )


def point(name: str | None, arn: str = "p", position: int = 1, **fields) -> dict:
    defaults = {
        "vault_name": "vault-main",
        "status": "COMPLETED",
        "resource_type": "S3",
    }
    identifiers = {
        "resource_name": name,
        "recovery_point_arn": arn,
        "listing_pos": position,
    }
    return defaults | identifiers | fields


def test_selects_first_listed_completed_recovery_point_in_vault(run):
    recovery_points = [
        point("r", "other vault", 1, vault_name="other"),
        point("r", "partial", 2, status="PARTIAL"),
        point("r", "chosen", 3, created_at=instant(EARLY)),
        point("r", "tied", 3, created_at=instant(LATE)),
        point("r", "a later one", 10, created_at=instant(LATE)),
        point(None),
    ]
    actual = run(backups.select_recovery_point, recovery_points=recovery_points)
    assert actual == multiset(("r", "S3", "chosen", instant(EARLY)))


def test_restore_metadata_preserves_s3_and_efs_encryption(run):
    s3_metadata = {
        "DestinationBucketName": "D",
        "NewBucket": "false",
        "CreationToken": "bucket-restore",
    }
    efs_metadata = {"newFileSystem": "false", "file-system-id": "D"}
    encrypted = {"Encrypted": "true"}
    unencrypted = {"Encrypted": "false"}
    cases = {
        ("S3", "CUSTOMER", True): s3_metadata
        | encrypted
        | {"EncryptionType": "SSE-KMS", "KMSKey": "K"},
        ("S3", "PROVIDER", True): s3_metadata
        | encrypted
        | {"EncryptionType": "SSE-S3"},
        ("S3", "CUSTOMER", False): s3_metadata | unencrypted,
        ("EFS", "CUSTOMER", True): efs_metadata | encrypted | {"KmsKeyId": "K"},
        ("EFS", "PROVIDER", True): efs_metadata | encrypted,
        ("EFS", "CUSTOMER", None): efs_metadata | unencrypted,
    }
    defaults = {
        "encryption_key_arn": "K",
        "restore_metadata": tags(Encrypted="old", Kept="yes"),
    }
    columns = "resource_type", "key_manager", "is_encrypted"
    lines = ["source_resource,dst_resource", *[f"{i},D" for i in range(len(cases))]]
    actual = run(
        backups.restore_metadata,
        recovery_points=[
            point(str(i), **defaults, **dict(zip(columns, case)))
            for i, case in enumerate(cases)
        ],
        input_lines=file_lines("resource_map", "map", lines),
    )
    expected = [metadata | {"Kept": "yes"} for metadata in cases.values()]
    assert actual == multiset(
        *[
            (str(i), *entry)
            for i, metadata in enumerate(expected)
            for entry in metadata.items()
        ]
    )


def test_tag_resolves_to_latest_image_per_region(run):
    records = [
        ("xa-west-1", "old", ["latest", "v1", ""], EARLY),
        ("xa-west-1", "a", ["latest", "latest"], LATE),
        ("xa-west-1", "b", ["latest", "V1"], LATE),
        ("xa-west-1", "untagged", None, LATE),
        ("xa-south-1", "old", ["latest", "v1", "replica only"], EARLY),
        ("xa-north-1", "b", ["V1"], LATE),
    ]
    images = [
        {"account_id": "1", "repository": "r", "region_name": region, "digest": digest}
        | {
            "image_tags": image_tags,
            "pushed_at": instant(pushed_at),
            "size_bytes": len(digest),
        }
        for region, digest, image_tags, pushed_at in records * 2
    ]
    assert run(compute.image_replication_plan, container_images=images) == multiset(
        ("1", "r", "latest", "b", 1, "old", "differs"),
        ("1", "r", "v1", "old", 3, "old", "replicated"),
        ("1", "r", "V1", "b", 1, None, "missing"),
    )


def test_instance_token_plan_uses_only_latest_scan(run):
    hardened = {"http_tokens": "required", "http_endpoint": "enabled"}
    scans = [
        (instance_id, EARLY, hardened) for instance_id in ("done", "blank", "image")
    ]
    scans += [
        ("blank", LATE, None),
        ("off", LATE, hardened | {"http_endpoint": "disabled"}),
    ]
    resource_types = dict.fromkeys(["done", "blank", "off", "new"], "instance") | {
        "image": "image"
    }
    instance_ids = [
        "done",
        " done\t",
        "",
        " ",
        "blank",
        "off",
        "new",
        "new\xa0",
        "image",
    ]
    actual = run(
        compute.instance_token_plan,
        setup_lines=file_lines("instance_list", "ids", instance_ids),
        cloud_resources=[
            {"resource_id": n, "resource_type": f"ec2:{resource_types[n]}"}
            for n in resource_types
        ]
        * 2,
        instance_options=[
            {
                "instance_id": instance_id,
                "scanned_at": instant(scanned_at),
                "options": options,
            }
            for instance_id, scanned_at, options in scans * 2
        ],
    )
    target_options = ("required", "enabled")
    null_options = (None, None)
    assert actual == multiset(
        ("done", "unchanged", *target_options, *null_options),
        ("blank", "modify", *null_options, *target_options),
        ("new", "modify", *null_options, *target_options),
        ("off", "modify", "required", "disabled", *target_options),
        ("new\xa0", "unknown", *null_options, *null_options),
        ("image", "unknown", *target_options, *null_options),
    )
