"""Fleet-wide distribution settings: minimum TLS version, firewall and maintenance mode."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from stratokeep.arguments import validate_choice
from stratokeep.functions.tags import tags_text, upsert_tag, remove_tag
from stratokeep.functions.text import null_if_empty

# Valid values for a distribution's minimum protocol version.
TLS_VERSIONS = [
    "SSLv3",
    "TLSv1",
    "TLSv1_2016",
    "TLSv1.1_2016",
    "TLSv1.2_2018",
    "TLSv1.2_2019",
    "TLSv1.2_2021",
]


def plan_tls_changes(distributions: DataFrame, version: str) -> DataFrame:
    """Return distributions whose minimum TLS version is set and differs from ``version``."""
    validate_choice("the TLS version", version, TLS_VERSIONS)
    return distributions.filter(col("tls_version") != version).select(
        "distribution_id",
        "etag",
        col("tls_version").alias("current_version"),
        lit(version).alias("target_version"),
    )


def with_tls_version(distributions: DataFrame, version: str) -> DataFrame:
    """Return all distributions with ``plan_tls_changes`` applied; null versions stay null."""
    validate_choice("the TLS version", version, TLS_VERSIONS)
    has_version = col("tls_version").isNotNull()
    return distributions.withColumn("tls_version", when(has_version, version))


def plan_firewall_changes(
    distributions: DataFrame,
    acl_id: str,
    *,
    force: bool = True,
    only: DataFrame | None = None
) -> DataFrame:
    """Plan to attach firewall ``acl_id`` to distributions without one, or to all if ``force``.

    ``only`` restricts the plan to a DataFrame of distribution IDs.
    """
    if only is not None:
        distributions = distributions.join(only, "distribution_id", "left_semi")
    if not force:
        distributions = distributions.filter(null_if_empty("web_acl_id").isNull())
    return distributions.select(
        "distribution_id",
        "etag",
        col("web_acl_id").alias("old_acl_id"),
        lit(acl_id).alias("new_acl_id"),
    )


def with_firewalls(distributions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all distributions with the changes from ``plan_firewall_changes`` applied."""
    new_firewalls = changes.select("distribution_id", "new_acl_id")
    return (
        distributions.join(new_firewalls, "distribution_id", "left")
        .withColumn("web_acl_id", coalesce("new_acl_id", "web_acl_id"))
        .select(distributions.columns)
    )


def enter_maintenance(distributions: DataFrame, acl_id: str, tag_key: str) -> DataFrame:
    """Attach the maintenance firewall and remove the tag that would cause it to be replaced."""
    return distributions.withColumns(
        {"web_acl_id": lit(acl_id), "tags": remove_tag(col("tags"), tag_key)}
    )


def leave_maintenance(
    distributions: DataFrame, tag_key: str, tag_value: str
) -> DataFrame:
    """Re-tag all distributions so that the firewall manager restores the standard firewall."""
    return distributions.withColumn("tags", upsert_tag(col("tags"), tag_key, tag_value))


def build_firewall_overview(distributions: DataFrame, mode: str) -> DataFrame:
    """Return each distribution's firewall and tags, labelled with the maintenance ``mode``."""
    return distributions.select(
        "distribution_id",
        lit(mode).alias("mode"),
        "etag",
        "web_acl_id",
        tags_text(col("tags")).alias("tags_text"),
    )
