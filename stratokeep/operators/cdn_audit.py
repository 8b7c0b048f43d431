"""Security audit of the private buckets that distributions serve through an access identity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    col,
    get,
    lit,
    struct,
    substring_index,
    when,
)

from stratokeep.functions.policies import has_wildcard_action
from stratokeep.functions.text import join_with_commas
from stratokeep.operators.cdn_origins import explode_origins

# HTTP methods that could let viewers modify a bucket.
WRITE_METHODS = ["DELETE", "PUT"]


def flag_wildcard_policies(buckets: DataFrame) -> DataFrame:
    """Return ``has_wildcard`` for each bucket with a policy; null if it cannot be parsed."""
    policy = col("policy_json")
    return buckets.filter(policy.isNotNull()).select(
        "bucketname", has_wildcard_action(policy).alias("has_wildcard")
    )


def _get_private_origins(distributions: DataFrame) -> DataFrame:
    """Return origins that have an access identity, with their matching ``behavior``, if any.

    The default behavior (position 0) takes precedence over the cache behaviors.
    """
    origin_id = col("origin_id")
    default = col("default_behavior")
    cache_pos = array_position("cache_behaviors.target_origin_id", origin_id).cast(
        "int"
    )
    position = when(default.target_origin_id == origin_id, 0).when(
        cache_pos > 0, cache_pos
    )

    def summarize_behavior(behavior: Column) -> Column:
        restricted = (
            behavior.trusted_signers | behavior.trusted_key_groups
        ).eqNullSafe(True)
        return struct(
            behavior.allowed_methods.alias("methods"), restricted.alias("restricted")
        )

    behavior_pos = col("behavior_pos")
    behavior = when(behavior_pos == 0, summarize_behavior(default)).when(
        behavior_pos > 0, summarize_behavior(get("cache_behaviors", behavior_pos - 1))
    )
    return (
        explode_origins(distributions, "aliases", "default_behavior", "cache_behaviors")
        .filter(col("access_identity") != "")
        .withColumns(
            {
                "bucketname": substring_index("domain_name", ".", 1),
                "behavior_pos": position,
            }
        )
        .withColumn("behavior", behavior)
    )


def get_access_identity_origins(distributions: DataFrame) -> DataFrame:
    """Return private bucket origins with their allowed methods and viewer restriction."""
    behavior = col("behavior")
    return _get_private_origins(distributions).select(
        "distribution_id",
        "origin_pos",
        "origin_id",
        "bucketname",
        "behavior_pos",
        when(behavior.isNotNull(), join_with_commas(behavior.methods)).alias(
            "allowed_methods"
        ),
        behavior.restricted.alias("viewers_restricted"),
    )


def find_origin_security_issues(
    distributions: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Return the most severe security ``issue`` for each affected private origin."""
    behavior = col("behavior")
    issue = (
        when(col("has_wildcard"), "insecure_policy")
        .when(arrays_overlap(behavior.methods, lit(WRITE_METHODS)), "insecure_method")
        .when(behavior.isNull() | ~behavior.restricted, "insecure_access_viewer")
    )
    return (
        _get_private_origins(distributions)
        .join(flag_wildcard_policies(buckets), "bucketname", "left")
        .select(
            "distribution_id",
            "origin_pos",
            "bucketname",
            join_with_commas("aliases").alias("aliases"),
            issue.alias("issue"),
        )
        .filter(col("issue").isNotNull())
    )
