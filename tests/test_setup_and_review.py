"""Tests for the bucket recovery setup plan and the SSO access review."""

import json
from random import Random

from stratokeep.plans import access, buckets
from stratokeep.queries import access as queries
from stratokeep.queries.access_sql import SSO_EFFECTIVE_ACCESS
from tests.support import (
    AFTER,
    BEFORE,
    CREATED,
    multiset,
    list_data_files,
    event,
    page,
    published,
    rows,
    run_sql,
    read_run_summary,
    tags,
    version,
)

SETUP_OPTIONS = {
    "tag_key": "Keep",
    "tag_value": "yes",
    "inventory_id": "weekly",
    "destination": "reports",
}
READY_BUCKET_SETTINGS = {"versioning_status": "Enabled", "notifications_on": True}


def bucket(name: str, account_id: str, **settings) -> dict:
    return {
        "bucketname": name,
        "account_id": account_id,
        "tags": tags(Keep="yes"),
    } | settings


def test_setup_plans_only_missing_steps_per_bucket(spark, make_lake, output):
    lake = make_lake(
        storage_buckets=[
            bucket("bare", "1"),
            bucket("ready", "1", **READY_BUCKET_SETTINGS, inventory_ids=["weekly"]),
            bucket("other", "2", **READY_BUCKET_SETTINGS, inventory_ids=["Weekly"]),
            bucket(
                "reports", "3", versioning_status="Suspended", notifications_on=True
            ),
            bucket("untagged", "4", tags=tags(Keep="Yes")),
        ],
        object_versions=[
            *[version("old", None, bucket="bare")] * 2,
            version("logged", "v1", bucket="bare"),
            version("gone", "m", marker=True, bucket="bare"),
            version("old", "v1", bucket="untagged"),
        ],
        object_events=[event("logged", AFTER, bucket="bare")],
    )
    assert rows(buckets.set_up_recovery(lake, output, **SETUP_OPTIONS)) == multiset(
        (1, "enable_versioning", "bare", "1", None),
        (1, "enable_versioning", "reports", "3", None),
        (2, "enable_notifications", "bare", "1", None),
        (3, "seed_log", "bare", "1", 1),
        (4, "grant_delivery", "reports", "1", 2),
        (4, "grant_delivery", "reports", "2", 1),
        (5, "add_inventory", "bare", "1", None),
        (5, "add_inventory", "other", "2", None),
    )
    part_files = list_data_files(published(spark, output, "seed_events"))
    seed_json = "".join(part_file.read_text() for part_file in part_files)
    expected_seed = {
        "eventTime": BEFORE,
        "bucketName": "bare",
        "key": "old",
        "version": "null",
    }
    assert json.loads(seed_json) == expected_seed | {"eventName": CREATED}
    policy = json.loads(published(spark, output, "destination_policy.json").read_text())
    (statement,) = policy["Statement"]
    assert (policy["Version"], statement["Sid"]) == ("2012-10-17", "S3InventoryPolicy")
    assert statement["Action"] == "s3:PutObject"
    assert statement["Resource"] == "arn:aws:s3:::reports/*"
    assert statement["Condition"]["StringEquals"] == {"aws:SourceAccount": ["1", "2"]}


def test_setup_writes_no_policy_without_grants(spark, make_lake, output):
    lake = make_lake(storage_buckets=[bucket("reports", "3", **READY_BUCKET_SETTINGS)])
    assert not rows(buckets.set_up_recovery(lake, output, **SETUP_OPTIONS))
    assert not published(spark, output, "destination_policy.json").exists()


def assignments(account_id: str, *entries: tuple) -> dict:
    field_names = ["PermissionSetArn", "PrincipalType", "PrincipalId"]
    records = [dict(zip(field_names, entry)) for entry in entries]
    return page("account_assignments", account_id, 1, AccountAssignments=records)


def members(group_id: str, *user_ids: str | None) -> dict:
    memberships = [{"MemberId": {"UserId": user_id}} for user_id in user_ids]
    return page("group_memberships", group_id, 1, GroupMemberships=memberships)


def make_identity_users_page(store_id: str, **names_by_id: str | None) -> dict:
    users = [
        {"UserId": user_id, "UserName": name} for user_id, name in names_by_id.items()
    ]
    return page("identity_users", store_id, 1, Users=users)


def test_access_review_reports_kept_and_lost_permission_sets(spark, make_lake, output):
    user_grants = [("admin", "USER", user_id) for user_id in ["u1", "u2", "u2", ""]]
    group_grants = [("admin", "GROUP", group_id) for group_id in ["g1", "g2", "empty"]]
    other_grants = [("read", "USER", "u1"), ("admin", "user", "u4"), ("", "USER", "u1")]
    pages = [
        *[assignments("1", *user_grants, *group_grants, *other_grants)] * 2,
        members("g1", "u1", "u3", "u3", "", None),
        members("g2", "u1"),
        make_identity_users_page("s1", u1="zoe", u2=None),
        make_identity_users_page("s2", u1="Zoe"),
        {"listing": "group_memberships", "scope_id": "g2", "page_no": 2, "body": None},
    ]
    review_df = access.review_access(
        make_lake(listing_pages=pages), output, permission_sets="admin"
    )
    assert rows(review_df.drop("account_id")) == multiset(
        ("admin", "u1", "Zoe", True, 2, "kept"),
        ("admin", "u2", None, True, 0, "lost"),
        ("admin", "u3", None, False, 1, "unaffected"),
        ("read", "u1", "Zoe", True, 0, "unaffected"),
    )
    assert read_run_summary(spark, output)["unreadable_group_memberships"] == 1


def test_access_review_matches_sql_with_skewed_group(spark, make_lake, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = Random(2)
    users = [f"u{i}" for i in range(600)]
    groups = {f"g{i}": rng.sample(users, 5) for i in range(50)} | {"all": users}
    principals = [("GROUP", name) for name in groups] + [
        ("USER", name) for name in users[:80]
    ]
    entries = [
        (name, *principal)
        for name in [*queries.PRIVILEGED_SETS, "read"]
        for principal in principals
    ]
    pages = [members(name, *member_ids) for name, member_ids in groups.items()]
    pages += [
        assignments(account_id, *rng.sample(entries, 300)) for account_id in "123"
    ]
    data_dir = make_lake(listing_pages=pages).root
    review_df = queries.sso_effective_access(spark, data_dir)
    assert (review_df.columns, rows(review_df)) == run_sql(
        SSO_EFFECTIVE_ACCESS, data_dir
    )
