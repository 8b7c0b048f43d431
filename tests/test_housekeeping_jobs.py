"""Tests for the options and outputs of the bucket, disk, DNS, backup, item and access jobs."""

import json
from pathlib import Path

import pytest

from stratokeep.operators.items import explode_attributes
from stratokeep.operators.resources import filter_resources_by_tags
from stratokeep.plans import (
    access,
    backups,
    buckets,
    compute,
    disks,
    dns,
    imports,
    items,
    lists,
    resources,
)
from stratokeep.sources.lake import Lake
from tests.support import (
    BEFORE,
    multiset,
    list_data_files,
    file_lines,
    instant,
    page,
    published,
    read_published_table,
    read_csv,
    rows,
    read_run_summary,
    tags,
    version,
)

KEEP_TAG = {"tag_key": "Keep", "tag_value": "yes"}


@pytest.fixture
def written(spark, output):
    """Return a function that reads the rows of a table published by the job."""
    return lambda name, *columns: rows(
        read_published_table(spark, output, name), *columns
    )


def read_output_text(path: Path) -> str:
    return "".join(part.read_text(encoding="utf-8") for part in list_data_files(path))


def test_bucket_jobs_reject_invalid_commands_and_modes(make_lake, output):
    lake = make_lake()
    for job in [buckets.set_versioning, buckets.set_notifications]:
        with pytest.raises(ValueError, match="enable, disable"):
            job(lake, output, command="on", **KEEP_TAG)
    with pytest.raises(ValueError, match="All, Current"):
        buckets.add_inventory(
            lake, output, inventory_id="i", destination="d", mode="Some", **KEEP_TAG
        )


def test_inventory_skips_destination_bucket_and_lists_grants(
    make_lake, output, written
):
    owners = {"a": "1", "b": "1", "reports": "2"}
    lake = make_lake(
        storage_buckets=[
            {"bucketname": name, "account_id": owners[name], "tags": tags(Keep="yes")}
            for name in owners
        ]
    )
    buckets.add_inventory(
        lake,
        output,
        inventory_id="i",
        destination="reports",
        prefix="p",
        mode="Current",
        **KEEP_TAG,
    )
    assert written("plan", "report_prefix", "included_versions") == multiset(
        ("p/a", "Current"), ("p/b", "Current")
    )
    assert written("destination_grants") == multiset(
        ("reports", "1", "s3:PutObject", 2)
    )
    ((bucket, policy),) = written("destination_policy")
    (statement,) = json.loads(policy)["Statement"]
    assert (bucket, statement["Resource"]) == ("reports", "arn:aws:s3:::reports/*")
    assert (statement["Effect"], statement["Action"]) == ("Allow", "s3:PutObject")
    assert statement["Condition"]["StringEquals"] == {"aws:SourceAccount": ["1"]}


def test_undelete_filters_by_name_and_rejects_unversioned_buckets(
    make_lake, output, written
):
    statuses = {"a": "Enabled", "b": "Enabled", "c": "Suspended", "d": None}
    lake = make_lake(
        storage_buckets=[
            {"bucketname": b, "versioning_status": s} for b, s in statuses.items()
        ],
        object_versions=[
            version("k", "m", marker=True, bucket=name) for name in "abcde"
        ],
    )
    buckets.undelete(lake, output, bucket_names="a,c,d,e")
    assert written("plan") == multiset(("a", "k", "m"))
    assert written("refused_buckets") == multiset(
        ("c", "Suspended"), ("d", "NotEnabled"), ("e", "NotEnabled")
    )


def test_cancel_stale_batch_jobs_writes_nothing_in_dry_run(make_lake, output, written):
    jobs = [
        {
            "JobId": "old",
            "Status": "Suspended",
            "CreationTime": "2024-01-15T01:59:59+02:00",
        },
        {
            "JobId": "new",
            "Status": "Suspended",
            "CreationTime": "2024-01-14T19:00:00-05:00",
        },
    ]
    pages = [
        page("batch_jobs", "1", 1, Jobs=jobs),
        page("batch_jobs", "1", 2, Error="SlowDown"),
    ]
    lake = make_lake(listing_pages=pages * 2)
    plan_df = resources.cancel_stale_batch_jobs(
        lake, output, cutoff_date="2024-01-15", dry_run=True
    )
    assert rows(plan_df, "job_id") == multiset(("old",))
    assert not Path(output).exists()
    resources.cancel_stale_batch_jobs(lake, output, cutoff_date="2024-01-15")
    assert written("plan") == rows(plan_df)
    assert written("unreadable_batch_jobs") == multiset(("1", 2))


@pytest.mark.parametrize(
    ("path", "exact_only", "expected"),
    [
        ("/app", False, ["/app/a", "/app/b/c"]),
        ("/app/", True, ["/app/a"]),
        ("/ap", False, []),
    ],
)
def test_find_parameters_filters_by_path_and_value(
    make_lake, output, path, exact_only, expected
):
    values = {"/app/a": "host", "/app/b/c": "host:80", "/apple": "host", "/app": "host"}
    entries = [{"Name": name, "Value": value} for name, value in values.items()]
    lake = make_lake(listing_pages=[page("parameters", "1", 1, Parameters=entries)])
    matched_df = resources.find_parameters(
        lake, output, path=path, value="host", exact_only=exact_only
    )
    assert sorted(name for (name,) in rows(matched_df, "name")) == expected


@pytest.mark.parametrize(
    ("filters", "types"), [({"a": 1}, "t"), ({"a": [1]}, "t"), ({}, None)]
)
def test_tag_filters_and_types_must_be_strings_or_lists(make_lake, filters, types):
    with pytest.raises(ValueError, match="text or a list"):
        filter_resources_by_tags(make_lake().table("cloud_resources"), filters, types)


def test_snapshot_report_uses_minimal_quoting(spark, make_lake, output):
    snapshot = {
        "snapshot_id": "snap-1",
        "volume_id": "vol-1",
        "description": 'keep, "please"\nCreated by CreateImage(i-1) for ami-1 from vol-1',
        "start_time": instant(BEFORE),
        "size_gb": 8,
    }
    image = {"resource_id": "ami-1", "resource_type": "ec2:image"}
    disks.report_snapshots(
        make_lake(disk_snapshots=[snapshot], cloud_resources=[image]), output
    )
    assert read_output_text(published(spark, output, "report.csv")) == (
        "id,volume_id,volume_exists,ami_id,ami_exists,instance_id,instance_exists,size,"
        "start_time,description\n"
        "snap-1,vol-1,false,ami-1,true,i-1,false,8gb,2024-01-19T12:00:00.000000Z,"
        '"keep, ""please""\nCreated by CreateImage(i-1) for ami-1 from vol-1"\n'
    )


def test_cleanup_selects_only_volumes_without_source_snapshot(
    make_lake, output, written
):
    snapshot_ids = {"kept": "snap-1", "orphan": "snap-2", "blank": ""}
    lake = make_lake(
        disk_volumes=[
            {
                "volume_id": volume_id,
                "state": "available",
                "snapshot_id": snapshot_ids[volume_id],
            }
            for volume_id in snapshot_ids
        ],
        disk_snapshots=[{"snapshot_id": "snap-1"}],
    )
    disks.clean_up_volumes(lake, output)
    assert written("plan", "volume_id") == multiset(("orphan",), ("blank",))


@pytest.fixture
def gp2_lake(make_lake) -> Lake:
    return make_lake(
        disk_volumes=[
            {
                "volume_id": volume_id,
                "volume_type": "gp2",
                "iops": iops,
                "attachments": attachments,
            }
            for volume_id, iops, attachments in [
                ("fast", 16000, [{"instance_id": "i-1"}, {"instance_id": "gone"}]),
                ("slow", 500, [{"instance_id": "i-1"}]),
                ("loose", 100, []),
            ]
        ],
        cloud_resources=[
            {
                "resource_id": "i-1",
                "resource_type": "ec2:instance",
                "tags": tags(Environment="Dev"),
            }
        ],
    )


def test_gp2_report_is_semicolon_delimited(spark, gp2_lake, output):
    disks.report_gp2_volumes(gp2_lake, output)
    lines = read_output_text(published(spark, output, "gp2_volumes.csv")).splitlines()
    assert sorted(lines) == ["fast;16000;gone", "fast;16000;i-1", "slow;500;i-1"]


@pytest.mark.parametrize(
    ("environment", "untagged"), [("DEV", ("skip", None)), ("All", ("migrate", 16000))]
)
def test_migration_by_environment_preserves_high_iops(
    gp2_lake, output, environment, untagged
):
    plan_df = disks.migrate_to_gp3(gp2_lake, output, environment=environment)
    expected = multiset(("migrate", 16000), ("migrate", None), untagged)
    assert rows(plan_df, "action", "target_iops") == expected


def test_export_zones_writes_one_ordered_file_per_zone(
    spark, make_lake, output, written
):
    mx_record = {
        "Name": "a.",
        "Type": "MX",
        "TTL": 0,
        "ResourceRecords": [{"Value": ' "x" '}, {}],
    }
    alias_record = {"Name": "w.a.", "Type": "A", "AliasTarget": {"DNSName": "cdn."}}
    pages = [
        page("dns_records", "Z1", 1, Error="SlowDown"),
        page(
            "dns_records",
            "Z1",
            100_000,
            ZoneName="later.",
            ResourceRecordSets=[alias_record],
        ),
        page("dns_records", "Z1", 9, ZoneName="a.", ResourceRecordSets=[mx_record]),
        page("dns_records", "/hostedzone/Z2", 1, ResourceRecordSets=[]),
    ]
    dns.export_zones(
        make_lake(listing_pages=pages * 2), output, export_time="2024-02-01T10:00:00"
    )
    partition_dirs = list(published(spark, output, "zones").glob("zone_id=*"))
    assert [len(list_data_files(path)) for path in partition_dirs] == [1, 1]
    zone_files = {path.name: read_output_text(path) for path in partition_dirs}
    export_header = "; Exported on 2024-02-01T10:00:00 UTC\n\n"
    assert zone_files == {
        "zone_id=Z1": f"; Zone file for a.\n{export_header}"
        'a.\t0s\tIN\tMX\t "x" \na.\t0s\tIN\tMX\t\nw.a.\t300s\tIN\tA\tcdn. ; Alias\n',
        "zone_id=%2Fhostedzone%2FZ2": f"; Zone file for \n{export_header}",
    }
    assert written("unreadable_dns_records") == multiset(("Z1", 1))


def test_restore_includes_metadata_and_reports_skipped_sources(
    spark, make_lake, output, written
):
    def make_recovery_point(name: str, service: str, **overrides) -> dict:
        return {
            "recovery_point_arn": f"point of {name}",
            "vault_name": "vault",
            "resource_name": name,
            "resource_type": service,
            "status": "COMPLETED",
            "iam_role_arn": "role",
        } | overrides

    encryption = {
        "is_encrypted": True,
        "encryption_key_arn": "key",
        "key_manager": "CUSTOMER",
    }
    stored_metadata = tags(encryptionType="Default", a="b")
    mapping = [
        "dst_resource,source_resource",
        "old,table",
        "new,table",
        "x,sql",
        "x,running",
    ]
    lake = make_lake(
        input_lines=file_lines("resource_map", "a", mapping),
        recovery_points=[
            make_recovery_point(
                "table", "DynamoDB", **encryption, restore_metadata=stored_metadata
            ),
            make_recovery_point("sql", "RDS"),
            make_recovery_point("running", "S3", status="RUNNING"),
        ],
    )
    backups.restore_backups(lake, output, vault="vault")
    (request,) = read_published_table(spark, output, "restore_requests").collect()
    settings = {
        "targetTableName": "new",
        "encryptionType": "KMS",
        "kmsMasterKeyArn": "key",
    }
    assert tuple(request) == ("point of table", "role", {"a": "b", **settings})
    assert written("unsupported_services") == multiset(("sql", "RDS"))
    assert written("sources_without_point") == multiset(
        ("running", "x", "not_completed")
    )


def test_backup_bucket_with_only_deleted_dumps_reports_error(
    spark, make_lake, output, caplog
):
    lake = make_lake(object_versions=[version("dump", "m", marker=True)])
    assert not rows(backups.select_database_dumps(lake, output, bucket="b"))
    error = "the backup bucket b is empty"
    assert read_run_summary(spark, output) == {"unusable_lines": 0, "error": error}
    assert error in caplog.text


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, ("new", "b")),
        ({"keep_hidden": True}, ("new", ".ui,b")),
        ({"snapshot": "old"}, ("old", "a")),
    ],
)
def test_index_restore_uses_latest_or_named_snapshot(
    make_lake, output, written, options, expected
):
    snapshots = [
        {"snapshot": "old", "end_time_in_millis": 1, "indices": ["a"]},
        {"snapshot": "new", "end_time_in_millis": 2, "indices": [".ui", "b"]},
        {"snapshot": "tied", "end_time_in_millis": 2, "indices": ["c"]},
    ]
    pages = [
        page("index_snapshots", name, 1, snapshots=snapshots)
        for name in ["logs", "other"]
    ]
    backups.restore_indices(
        make_lake(listing_pages=pages), output, repositories="logs", **options
    )
    assert written("restore_requests", "snapshot", "indices") == multiset(expected)


def item(table: str, item_id: str, **string_attributes: str) -> dict:
    attributes = [
        {"name": name, "s": value} for name, value in string_attributes.items()
    ]
    return {"table_name": table, "item_id": item_id, "attributes": attributes}


def test_import_replaces_entire_items_and_is_idempotent(
    spark, make_lake, output, written
):
    lake = make_lake(
        table_items=[
            item("t", "a", old="x"),
            item("t", "b", kept="y"),
            item("other", "c"),
        ],
        input_lines=[
            *file_lines("item_csv", "good", ["id,n", "a,1", ",2", 'z,"3', ""]),
            *file_lines("item_csv", "bad", ["ID", "q"]),
        ],
    )
    expected = multiset(
        ("a", "n", "N", "1", "t", True), ("b", "kept", "S", "y", "t", False)
    )
    assert (
        rows(explode_attributes(items.import_items(lake, output, table="t")))
        == expected
    )
    assert written("unusable_lines", "line", "reason") == multiset(
        (",2", "missing_id"),
        ('z,"3', "broken_line"),
        ("ID", "rejected_file"),
        ("q", "rejected_file"),
    )
    updated_lake = Lake(spark, lake.root, {"item_copies": output})
    assert (
        rows(explode_attributes(items.import_items(updated_lake, output, table="t")))
        == expected
    )


# These are dummy credentials for testing.
USERS = [
    {
        "user_name": name,
        "has_login_profile": True,
        "access_keys": [{"credential_id": f"key of {name}"}],
        "mfa_serials": ["arn:mfa/phone", "hardware"],
    }
    for name in ["ada", "bo"]
]


def test_offboarding_continues_after_unknown_users_and_rejected_files(
    make_lake, output, written
):
    lines = [
        *file_lines("user_list", "good", ["username", "nobody", "ada"]),
        *file_lines("user_list", "ambiguous", ["user,username", "bo,bo"]),
    ]
    access.offboard_users(
        make_lake(iam_users=USERS, input_lines=lines), output, delete=True
    )
    assert written("plan") == multiset(
        ("nobody", 0, "unknown_user", None),
        ("ada", 1, "deactivate_access_key", "key of ada"),
        ("ada", 2, "delete_access_key", "key of ada"),
        ("ada", 3, "delete_login_profile", None),
        ("ada", 8, "deactivate_mfa", "arn:mfa/phone"),
        ("ada", 8, "deactivate_mfa", "hardware"),
        ("ada", 9, "delete_virtual_mfa", "arn:mfa/phone"),
        ("ada", 13, "delete_user", None),
    )
    assert written("unusable_lines", "line", "reason") == multiset(
        ("user,username", "rejected_file"), ("bo,bo", "rejected_file")
    )


def test_revoke_credentials_for_single_user_deactivates_by_default(make_lake, output):
    lake = make_lake(iam_users=USERS)
    plan_df = access.revoke_credentials(
        lake, output, command="access_key", user_name="bo"
    )
    assert rows(plan_df) == multiset(
        ("access_key", "bo", "access_key", "key of bo", "deactivate")
    )
    with pytest.raises(ValueError, match="command"):
        access.revoke_credentials(lake, output, command="mfa")


def test_remove_user_assignments_reports_unreadable_pages(make_lake, output, written):
    grant = {"PermissionSetArn": "admin", "PrincipalType": "USER", "PrincipalId": "ada"}
    pages = [
        page("account_assignments", scope, 1, AccountAssignments=[grant])
        for scope in "12"
    ]
    lake = make_lake(
        listing_pages=[*pages, page("account_assignments", "1", 2, Error="SlowDown")]
    )
    access.remove_user_assignments(
        lake, output, permission_sets="admin,billing", accounts="1"
    )
    assert written("plan") == multiset(("1", "admin", "ada"))
    assert written("unreadable_account_assignments") == multiset(("1", 2))


def test_import_lists_support_column_delimiter_and_group_options(
    spark, make_lake, output
):
    member = {"MembershipId": "m1", "MemberId": {"UserId": "u1"}}
    lake = make_lake(
        input_lines=file_lines(
            "sso_user_list", "a", ["team;login", "x,y;ada", "x;nobody"]
        ),
        listing_pages=[
            page(
                "identity_users",
                "store",
                1,
                Users=[{"UserName": "ada", "UserId": "u1"}],
            ),
            *[
                page("group_memberships", group, 1, GroupMemberships=[member])
                for group in "gh"
            ],
        ],
    )
    options = {"resource": "r.all", "name_column": 1, "delimiter": ";"}
    imports.import_directory_users(lake, output, **options)
    import_rows = read_csv(published(spark, output, imports.IMPORT_LIST))
    assert import_rows == [("address", "import_id"), ('r.all["ada"]', "store/u1")]
    imports.import_group_memberships(lake, output, groups="g", **options)
    import_rows = read_csv(published(spark, output, imports.IMPORT_LIST))
    assert import_rows[1:] == [("g", 'r.all["ada"]', "store/m1")]


def test_valid_and_invalid_rules_are_written_separately(
    spark, make_lake, output, written
):
    rules = [
        "security_group,start_port,cidr",
        "sg-1,65536,10.0.0.0/8",
        "sg-1,0443,10.0.0.0/8",
    ]
    lake = make_lake(input_lines=file_lines("sg_rules", "a", rules))
    imports.import_security_group_rules(lake, output, resource="rule.all")
    import_rows = read_csv(published(spark, output, imports.IMPORT_LIST))
    import_id = "sg-1_ingress_tcp_443_443_10.0.0.0/8"
    assert import_rows == [
        ("address", "import_id"),
        (f'rule.all["{import_id}"]', import_id),
    ]
    assert written("invalid_rules") == multiset(("sg_rules/a", 2, "start_port"))


def test_validation_quarantines_raw_lines(make_lake, output, written):
    lines = [
        *file_lines("distribution_list", "a", ['"E1', "E2"]),
        *file_lines("db_list", "b", ["db_name,host", "x,y"]),
        *file_lines("user_list", "c", ["not checked"]),
    ]
    lists.validate_lists(
        make_lake(input_lines=lines), output, kinds="db_list,distribution_list"
    )
    assert written("quarantine", "line", "reason") == multiset(
        ('"E1', "broken_line"),
        ("db_name,host", "rejected_file"),
        ("x,y", "rejected_file"),
    )


def test_import_list_combines_resource_types_and_reports_rejects(
    spark, make_lake, output, written
):
    member = {"MembershipId": "m", "MemberId": {"UserId": "u"}}
    rules = ["security_group,start_port,cidr", "sg,080,net", "sg,80,net", "sg,80,"]
    lake = make_lake(
        input_lines=file_lines("sso_user_list", "a", ["login", "ada", "ada", "nobody"])
        + file_lines("sg_rules", "b", rules),
        listing_pages=[
            page("identity_users", "s", 1, Users=[{"UserName": "ada", "UserId": "u"}]),
            *[
                page("group_memberships", group, 1, GroupMemberships=[member])
                for group in "gh"
            ],
        ],
    )
    resource_names = {
        f"{kind}_resource": kind for kind in ("user", "membership", "rule")
    }
    imports.import_everything(lake, output, **resource_names)
    assert set(read_csv(published(spark, output, imports.IMPORT_LIST))) == {
        ("address", "import_id"),
        ('user["ada"]', "s/u"),
        *[(f'membership_{group}["ada"]', "s/m") for group in "gh"],
        ('rule["sg_ingress_tcp_80_80_net"]', "sg_ingress_tcp_80_80_net"),
    }
    assert written("plan").total() == 4
    assert written("unknown_users") == multiset(("nobody", "unknown_user"))
    assert written("invalid_rules") == multiset(("sg_rules/b", 4, "no_source"))


def test_create_database_users_deduplicates_and_omits_passwords(
    spark, make_lake, output, written
):
    # This is a dummy password for testing.
    users = [
        "db,username,pwd",
        "shop,ada,",
        "shop,ada,hush",
        "new,ada,hush",
        'new,"bo,hush',
    ]
    lake = make_lake(
        setup_lines=file_lines("db_users", "a", [*users, "new,Ada,hush"])
        + file_lines("db_users", "b", ["user,pwd", "cy,hush"]),
        input_lines=file_lines("db_list", "c", ["db_name,db_host", "shop,h", "new,"]),
    )
    backups.create_database_users(lake, output)
    assert written("users", "line_no", "username", "role", "db_listed") == multiset(
        (3, "ada", "readWrite", True), (6, "Ada", "readWrite", False)
    )
    assert written("refused_records", "line_no", "status") == multiset(
        (2, "invalid"), (4, "duplicate")
    )
    assert written("unusable_lines", "file_name", "line_no", "reason") == multiset(
        ("db_users/a", 5, "broken_line"),
        *[("db_users/b", line_no, "rejected_file") for line_no in (1, 2)],
    )
    tables = [path.name for path in published(spark, output).iterdir() if path.is_dir()]
    assert "hush" not in repr([written(name) for name in tables])


def test_session_token_plan_includes_only_known_instances(make_lake, output, written):
    lake = make_lake(
        setup_lines=file_lines("instance_list", "ids", ["i-1", "i-404"]),
        cloud_resources=[{"resource_id": "i-1", "resource_type": "ec2:instance"}],
    )
    compute.require_session_tokens(lake, output)
    assert written("plan", "instance_id", "target_tokens") == multiset(
        ("i-1", "required")
    )
    assert written("unknown_ids") == multiset(("i-404",))


def test_replicate_images_plans_ordered_steps_for_requested_tags_only(
    make_lake, output, written
):
    image = {
        "account_id": "1",
        "repository": "r",
        "digest": "d",
        "pushed_at": instant(BEFORE),
    }
    tags_by_region = {"here": ["latest", "v1", "v2"], "there": ["v2"]}
    lake = make_lake(
        container_images=[
            image | {"region_name": region, "image_tags": tags_by_region[region]}
            for region in tags_by_region
        ]
    )
    regions = {"source_region": "here", "replica_region": "there"}
    compute.replicate_images(lake, output, **regions)
    assert written("actions", "image_tag", "step", "action") == multiset(
        ("latest", 1, "pull"), ("latest", 2, "delete_tag"), ("latest", 3, "push")
    )
    compute.replicate_images(lake, output, **regions, all_tags=True)
    assert written("actions", "image_tag") == {("latest",): 3, ("v1",): 3}
    with pytest.raises(ValueError, match="source region"):
        compute.replicate_images(lake, output, source_region="", replica_region="there")
