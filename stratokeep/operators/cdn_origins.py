"""Update CDN distribution origins for failover, failback and overrides."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    posexplode,
    regexp_replace,
    replace,
    struct,
    substring_index,
    transform,
    when,
)

from stratokeep.arguments import Names, parse_name_list
from stratokeep.functions.text import contains_any, null_string, null_if_empty
from stratokeep.operators.keyed import last_per_key
from stratokeep.operators.text_joins import get_min_by_prefix

# Substrings that identify bucket and load balancer domains.
STORAGE_DOMAIN_MARKERS = (".s3.", ".s3-")
LOAD_BALANCER_DOMAIN_MARKER = ".elb."


@dataclass(frozen=True)
class SiteSwitch:
    """Source and target sites of a failover or failback, and the target's backend domain."""

    from_region: str
    to_region: str
    from_environment: str
    to_environment: str
    backend: str


def explode_origins(distributions: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode origins to distribution_id, origin_pos (1-based), their fields and ``extra_cols``."""
    origins = posexplode("origins").alias("index", "origin")
    return distributions.select("distribution_id", *extra_cols, origins).select(
        "distribution_id",
        (col("index") + 1).alias("origin_pos"),
        "origin.*",
        *extra_cols,
    )


def get_origin_domains(distributions: DataFrame) -> DataFrame:
    """Return one row per origin: distribution_id, origin_pos, origin_id and old_domain."""
    return explode_origins(distributions).select(
        "distribution_id",
        "origin_pos",
        "origin_id",
        col("domain_name").alias("old_domain"),
    )


def fail_over(
    origins: DataFrame,
    buckets: DataFrame,
    switch: SiteSwitch,
    include: Names = STORAGE_DOMAIN_MARKERS,
    exclude: Names = "",
) -> DataFrame:
    """Add the ``new_domain`` and ``outcome`` of a failover to the standby site.

    Origins already on the standby site are skipped. A domain is treated as a bucket domain if it
    contains any ``include`` substring and no ``exclude`` substring.
    """
    domain = col("old_domain")
    is_storage = contains_any(domain, parse_name_list(include)) & ~contains_any(
        domain, parse_name_list(exclude)
    )
    return _switch_origins(
        origins,
        buckets,
        switch,
        contains_any(domain, [switch.to_environment]),
        is_storage,
    )


def fail_back(
    origins: DataFrame, buckets: DataFrame, switch: SiteSwitch, skip_domains: Names = ""
) -> DataFrame:
    """Add the ``new_domain`` and ``outcome`` of a failback from the standby site.

    Origins not on the standby site are skipped. Bucket domains in ``skip_domains`` are unchanged.
    """
    domain = col("old_domain")
    is_storage = contains_any(domain, list(STORAGE_DOMAIN_MARKERS)) & ~domain.isin(
        parse_name_list(skip_domains)
    )
    not_on_standby = ~contains_any(domain, [switch.from_environment])
    return _switch_origins(origins, buckets, switch, not_on_standby, is_storage)


def _switch_origins(
    origins: DataFrame,
    buckets: DataFrame,
    switch: SiteSwitch,
    skip: Column,
    is_storage: Column,
) -> DataFrame:
    """Map each origin to its domain at the target site.

    Paired bucket names differ in environment and digits, so the target bucket is matched by prefix.
    """
    domain = col("old_domain")
    target_bucket = col("smallest")
    source_bucket = when(
        domain.contains("."), null_if_empty(substring_index(domain, ".", 1))
    )
    prefix = replace(
        regexp_replace(source_bucket, "[0-9]", ""),
        lit(switch.from_environment),
        lit(switch.to_environment),
    )
    outcome = (
        when(skip, "skipped")
        .when(is_storage & target_bucket.isNotNull(), "bucket")
        .when(is_storage, "no_match")
        .when(domain.contains(LOAD_BALANCER_DOMAIN_MARKER), "backend")
        .otherwise("kept")
    )
    target_region_domain = replace(
        domain, lit(switch.from_region), lit(switch.to_region)
    )
    new_domain = (
        when(
            col("outcome") == "bucket",
            replace(target_region_domain, source_bucket, target_bucket),
        )
        .when(col("outcome") == "backend", switch.backend)
        .otherwise(domain)
    )
    return (
        origins.withColumn("prefix", prefix)
        .join(get_min_by_prefix(buckets.select("bucketname")), "prefix", "left")
        .withColumn("outcome", outcome)
        .select(*origins.columns, new_domain.alias("new_domain"), "outcome")
    )


def find_round_trip_drift(
    distributions: DataFrame,
    buckets: DataFrame,
    out: SiteSwitch,
    back: SiteSwitch,
    exclude: Names = "",
) -> DataFrame:
    """Find origins that would not return to their original domain after failover and failback."""
    key_cols = ["distribution_id", "origin_pos"]
    on_standby = fail_over(
        get_origin_domains(distributions), buckets, out, exclude=exclude
    ).select(
        *key_cols,
        col("old_domain").alias("home"),
        col("new_domain").alias("old_domain"),
    )
    return (
        fail_back(on_standby, buckets, back)
        .filter(col("new_domain") != col("home"))
        .select(*key_cols, "home", "old_domain", "new_domain")
        .toDF(*key_cols, "old_domain", "standby_domain", "final_domain")
    )


def apply_overrides(distributions: DataFrame, entries: DataFrame) -> DataFrame:
    """Return every origin of the distributions in the override entries, with its ``new_domain``.

    If an origin has multiple overrides, the last one applies, ordered by file name and position.
    """
    origin_keys = ["distribution_id", "origin_id"]
    order_cols = ["file_name", "entry_pos"]
    settings = entries.select("distribution_id", *order_cols, inline("settings"))
    overrides = last_per_key(
        settings.filter(col("domain") != ""), origin_keys, order_cols
    )
    target_ids = entries.select("distribution_id").distinct()
    origins = get_origin_domains(
        distributions.join(target_ids, "distribution_id", "left_semi")
    )
    new_domain = coalesce("domain", "old_domain")
    return origins.join(overrides, origin_keys, "left").select(
        *origins.columns,
        new_domain.alias("new_domain"),
        (~new_domain.eqNullSafe(col("old_domain"))).alias("changed"),
    )


def find_rejected_overrides(
    distributions: DataFrame, entries: DataFrame, invalid_files: DataFrame
) -> DataFrame:
    """Return override files, entries and settings that cannot be applied, with the ``reason``."""
    origin_ids = col("origin_ids")

    def reject(origin_id: Column, reason: Column) -> Column:
        return struct(origin_id.alias("origin_id"), reason.alias("reason"))

    def validate_setting(setting: Column) -> Column:
        is_unknown_origin = array_position(origin_ids, setting.origin_id) == 0
        is_empty_domain = null_if_empty(setting.domain).isNull()
        reason = when(is_unknown_origin, "unknown_origin").when(
            is_empty_domain, "empty_domain"
        )
        return reject(setting.origin_id, reason)

    checks = (
        when(
            col("distribution_id").isNull(),
            array(reject(null_string(), lit("missing_id"))),
        )
        .when(
            origin_ids.isNull(),
            array(reject(null_string(), lit("unknown_distribution"))),
        )
        .otherwise(transform("settings", validate_setting))
    )
    known_origins = distributions.select(
        "distribution_id", coalesce("origins.origin_id", array()).alias("origin_ids")
    )
    return (
        entries.join(known_origins, "distribution_id", "left")
        .select("file_name", "entry_pos", "distribution_id", inline(checks))
        .filter(col("reason").isNotNull())
        .unionByName(invalid_files, allowMissingColumns=True)
    )


def with_new_domains(distributions: DataFrame, origins: DataFrame) -> DataFrame:
    """Return all distributions, setting each origin to its ``new_domain`` from ``origins``."""
    # collect_list is bounded: it holds one distribution's changed origins, which came from one row.
    domains_by_position = map_from_entries(
        collect_list(struct("origin_pos", "new_domain"))
    )
    changes = (
        origins.filter(~col("new_domain").eqNullSafe(col("old_domain")))
        .groupBy("distribution_id")
        .agg(domains_by_position.alias("_new_domains"))
    )

    def update_domain(origin: Column, index: Column) -> Column:
        domain = coalesce(col("_new_domains")[index + 1], origin.domain_name)
        return origin.withField("domain_name", domain)

    return (
        distributions.join(changes, "distribution_id", "left")
        .withColumn("origins", transform("origins", update_domain))
        .select(distributions.columns)
    )
