"""Test that CDN distribution jobs update the targeted settings and preserve all others."""

from copy import deepcopy

import pytest
from pyspark.sql.functions import lit

from stratokeep.plans import cdn as jobs
from stratokeep.sources.lake import Lake
from tests.support import (
    multiset,
    file_lines,
    published,
    read_published_table,
    rows,
    tags,
)

SITES = {
    "primary_region": "west",
    "standby_region": "south",
    "primary_environment": "prod",
    "standby_environment": "dr",
}
DOMAINS = {
    "site": "site-prod-7.s3.west.example",
    "api": "api-prod.elb.example",
    "orphan": "gone-prod-1.s3.west.example",
    "partner": "partner.example",
}
DISTRIBUTIONS = [
    {
        "distribution_id": "E1",
        "etag": "one",
        "aliases": ["www.example"],
        "web_acl_id": "old-acl",
        "tls_version": "TLSv1",
        "origins": [
            {
                "origin_id": name,
                "domain_name": domain,
                "access_identity": f"identity of {name}",
            }
            for name, domain in DOMAINS.items()
        ],
        "default_behavior": {"target_origin_id": "site", "allowed_methods": ["GET"]},
        "tags": tags(WebACL="standard", Team="web"),
    },
    {"distribution_id": "E2", "etag": "two"},
]
BUCKETS = [{"bucketname": name} for name in ["site-prod-7", "site-dr-9", "site-dr-10"]]


@pytest.fixture
def lake(make_lake) -> Lake:
    # The truncated override file is synthetic test data.
    lines = [
        *file_lines("distribution_list", "ids", ["E1", '"E1",again', "E404"]),
        *file_lines(
            "origin_overrides", "1", ['[{"distribution_id": "E1", "api": "first"}, {}]']
        ),
        *file_lines(
            "origin_overrides",
            "2",
            ["[{", '"api": "last",', '"distribution_id":"E1"}]'],
        ),
        *file_lines(
            "origin_overrides", "3", ['[{"distribution_id": "E1", "api": "cut off"},']
        ),
        *file_lines("origin_overrides", "4", ["[]"]),
    ]
    return make_lake(
        cdn_distributions=DISTRIBUTIONS, storage_buckets=BUCKETS, input_lines=lines
    )


def collect_distribution_configs(lake: Lake) -> dict[str, dict]:
    distributions_df = lake.table("cdn_distributions")
    return {
        row.distribution_id: row.asDict(recursive=True)
        for row in distributions_df.collect()
    }


def after(lake: Lake, output_dir: str) -> Lake:
    updated_path = str(published(lake.spark, output_dir, "distributions"))
    return Lake(lake.spark, lake.root, {"cdn_distributions": updated_path})


def test_failover_repoints_origins_and_failback_restores_them(spark, lake, output):
    original = collect_distribution_configs(lake)
    jobs.fail_over(lake, output, **SITES, backend="api-dr.elb.example")
    standby_lake = after(lake, output)
    expected = deepcopy(original)
    expected["E1"]["origins"][0]["domain_name"] = "site-dr-10.s3.south.example"
    expected["E1"]["origins"][1]["domain_name"] = "api-dr.elb.example"
    assert collect_distribution_configs(standby_lake) == expected
    unmatched_df = read_published_table(spark, output, "origins_without_bucket")
    assert rows(unmatched_df, "origin_id") == multiset(("orphan",))

    jobs.fail_back(standby_lake, output, **SITES, backend=DOMAINS["api"])
    assert collect_distribution_configs(after(lake, output)) == original


@pytest.mark.parametrize(
    "lists", [{"exclude": "x,site-"}, {"include": "gone-"}, {"include": ""}]
)
def test_failover_respects_bucket_include_and_exclude_lists(lake, output, lists):
    origins_df = jobs.fail_over(
        lake, output, **SITES, backend="api-dr.elb.example", **lists
    )
    assert ("site", "kept") in rows(origins_df, "origin_id", "outcome")


def test_overrides_apply_in_order_and_invalid_input_is_reported(spark, lake, output):
    jobs.apply_overrides(lake, output)
    expected = collect_distribution_configs(lake)
    expected["E1"]["origins"][1]["domain_name"] = "last"
    assert collect_distribution_configs(after(lake, output)) == expected
    assert rows(read_published_table(spark, output, "unusable_files")) == multiset(
        ("origin_overrides/3", "unreadable_file"), ("origin_overrides/4", "empty_file")
    )
    missing_id_df = read_published_table(spark, output, "entries_without_id")
    assert rows(missing_id_df, "file_name", "entry_pos") == multiset(
        ("origin_overrides/1", 2)
    )


def test_set_tls_version_is_idempotent(spark, lake, output):
    jobs.set_tls_version(lake, output, version="TLSv1.2_2019")
    expected = collect_distribution_configs(lake)
    expected["E1"]["tls_version"] = "TLSv1.2_2019"
    assert collect_distribution_configs(after(lake, output)) == expected
    assert rows(
        read_published_table(spark, output, "distributions_without_version")
    ) == multiset(("E2",))
    assert not rows(
        jobs.set_tls_version(after(lake, output), output, version="TLSv1.2_2019")
    )
    with pytest.raises(ValueError, match="TLS version"):
        jobs.set_tls_version(lake, output, version="TLSv1.3")


def test_unknown_columns_are_preserved(spark, lake, tmp_path, output):
    extended_path = str(tmp_path / "wider")
    lake.table("cdn_distributions").withColumn("price_class", lit("all")).write.parquet(
        extended_path
    )
    extended_lake = Lake(spark, locations={"cdn_distributions": extended_path})
    jobs.set_maintenance(
        extended_lake, output, tag_key="WebACL", tag_value="x", off=True
    )
    assert (
        collect_distribution_configs(after(lake, output))["E2"]["price_class"] == "all"
    )


def test_maintenance_replaces_web_acl_and_removes_its_tag(lake, output):
    jobs.set_maintenance(
        lake, output, tag_key="WebACL", tag_value="x", on=True, acl_id="closed"
    )
    expected = collect_distribution_configs(lake)
    expected["E1"] |= {"web_acl_id": "closed", "tags": tags(Team="web")}
    expected["E2"] |= {"web_acl_id": "closed"}
    assert collect_distribution_configs(after(lake, output)) == expected


@pytest.mark.parametrize(
    "switches", [{}, {"on": True, "off": True, "acl_id": "x"}, {"on": True}]
)
def test_maintenance_rejects_missing_or_conflicting_options(lake, output, switches):
    with pytest.raises(ValueError):
        jobs.set_maintenance(lake, output, tag_key="WebACL", tag_value="x", **switches)


@pytest.mark.parametrize(
    ("choice", "taken"),
    [
        ({}, ["E1", "E2"]),
        ({"force": False}, ["E2"]),
        ({"listed_only": True}, ["E1"]),
        ({"listed_only": True, "force": False}, []),
    ],
)
def test_assigns_firewall_to_selected_distributions(spark, lake, output, choice, taken):
    jobs.assign_firewall(lake, output, acl_id="new-acl", **choice)
    expected = collect_distribution_configs(lake)
    for distribution_id in taken:
        expected[distribution_id]["web_acl_id"] = "new-acl"
    assert collect_distribution_configs(after(lake, output)) == expected
    if choice.get("listed_only"):
        assert rows(read_published_table(spark, output, "unknown_ids")) == multiset(
            ("E404",)
        )
