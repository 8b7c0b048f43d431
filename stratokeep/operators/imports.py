"""Build addresses and IDs for importing existing resources into infrastructure-as-code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    when,
)

from stratokeep.functions.text import null_string, null_if_empty
from stratokeep.operators.keyed import first_per_key, salted_join_key
from stratokeep.sources.csv_lists import LINE_ORDER, field, field_at
from stratokeep.sources.listings import LISTING_ORDER, explode_page_entries

RULE_TYPES = ["ingress", "egress"]
PROTOCOLS = ["all", "tcp", "udp"]
MAX_PORT = 65535
# Suffix appended to the group ID to form the import ID of the allow-all egress rule.
DEFAULT_EGRESS = "_egress_all_0_0_0.0.0.0/0_::/0"

# Rule list columns and their defaults for missing or empty values.
_RULE_DEFAULTS = {
    "security_group": None,
    "rule_type": "ingress",
    "protocol": "tcp",
    "start_port": "0",
    "end_port": "0",
    "source_security_group": None,
    "cidr": None,
    "ipv6_cidr": None,
    "import_default_egress": None,
}


def parse_user_names(records_df: DataFrame, column_index: int = 0) -> DataFrame:
    """Return the distinct user names in the CSV column at zero-based ``column_index``."""
    if column_index < 0:
        raise ValueError(f"the name column counts from 0; got {column_index}")
    names_df = records_df.select(field_at(column_index).alias("user_name"))
    return names_df.filter(col("user_name") != "").distinct()


def _with_directory_user(names_df: DataFrame, user_pages_df: DataFrame) -> DataFrame:
    """Add store_id and user_id from each name's first directory entry, or nulls if unmatched."""
    users_df = explode_page_entries(user_pages_df).select(
        col("UserName").alias("user_name"),
        col("scope_id").alias("store_id"),
        *LISTING_ORDER,
        col("UserId").alias("user_id"),
    )
    deduplicated_df = first_per_key(
        users_df.dropna(), ["user_name"], ["store_id", *LISTING_ORDER]
    )
    return names_df.join(deduplicated_df.drop(*LISTING_ORDER), "user_name", "left")


def _build_resource_address(
    resource: Column | str, index_col: str = "user_name"
) -> Column:
    return concat(lit(resource), lit('["'), index_col, lit('"]'))


def _build_import_id(id_col: str) -> Column:
    return concat("store_id", lit("/"), id_col).alias("import_id")


def build_user_import_ids(
    names_df: DataFrame, user_pages_df: DataFrame, resource: str
) -> DataFrame:
    """Flag each name as ``found`` in the directory or not; add address and import_id if found."""
    is_found = col("user_id").isNotNull()
    return _with_directory_user(names_df, user_pages_df).select(
        "user_name",
        is_found.alias("found"),
        when(is_found, _build_resource_address(resource)).alias("address"),
        _build_import_id("user_id"),
    )


def build_membership_import_ids(
    names_df: DataFrame,
    user_pages_df: DataFrame,
    membership_pages_df: DataFrame,
    resource: str,
) -> DataFrame:
    """Return the address and import_id of each named user's first membership in each group.

    ``status`` is 'ok' for memberships. A name not in the directory gets one 'unknown_user' row.
    """
    entries_df = explode_page_entries(membership_pages_df).select(
        col("scope_id").alias("group_id"),
        col("MemberId.UserId").alias("user_id"),
        *LISTING_ORDER,
        col("MembershipId").alias("membership_id"),
    )
    memberships_df = first_per_key(
        entries_df, ["group_id", "user_id"], LISTING_ORDER
    ).filter(col("membership_id") != "")
    is_member = col("membership_id").isNotNull()
    join_condition = salted_join_key(
        col("user_id"), col("user_name")
    ) == salted_join_key(col("member_id"))
    return (
        _with_directory_user(names_df, user_pages_df)
        .join(
            memberships_df.withColumnRenamed("user_id", "member_id"),
            join_condition,
            "left",
        )
        .filter(is_member | col("user_id").isNull())
        .select(
            "user_name",
            "group_id",
            when(is_member, "ok").otherwise("unknown_user").alias("status"),
            when(is_member, _build_resource_address(resource)).alias("address"),
            _build_import_id("membership_id"),
        )
    )


def build_rule_import_ids(records_df: DataFrame) -> DataFrame:
    """Return an ``import_id`` or a validation ``error`` for each security group rule."""
    rules_df = records_df.select(
        *LINE_ORDER,
        *[
            coalesce(null_if_empty(field(name)), lit(default)).alias(name)
            for name, default in _RULE_DEFAULTS.items()
        ],
    ).withColumns({name: _parse_port(col(name)) for name in ["start_port", "end_port"]})

    group = col("security_group")
    start_port = col("start_port")
    end_port = col("end_port")
    is_default_egress = col("import_default_egress") == "true"
    has_source_group = col("source_security_group").isNotNull()
    has_cidr = coalesce("cidr", "ipv6_cidr").isNotNull()
    error = (
        when(group.isNull(), "security_group")
        .when(is_default_egress, null_string())
        .when(has_source_group & has_cidr, "both_sources")
        .when(~has_source_group & ~has_cidr, "no_source")
        .when(~col("rule_type").isin(RULE_TYPES), "rule_type")
        .when(~col("protocol").isin(PROTOCOLS), "protocol")
        .when(start_port.isNull(), "start_port")
        .when(end_port.isNull(), "end_port")
    )
    ports = [start_port, when(end_port == 0, start_port).otherwise(end_port)]
    source_cols = ["source_security_group", "cidr", "ipv6_cidr"]
    import_id = when(is_default_egress, concat(group, lit(DEFAULT_EGRESS))).otherwise(
        concat_ws("_", group, "rule_type", "protocol", *ports, *source_cols)
    )
    return rules_df.withColumn("error", error).select(
        *LINE_ORDER, when(col("error").isNull(), import_id).alias("import_id"), "error"
    )


def rule_imports(rules_df: DataFrame, resource: str) -> DataFrame:
    """Return address and import_id for each distinct valid rule from ``build_rule_import_ids``."""
    valid_df = rules_df.select("import_id").dropna().distinct()
    return valid_df.select(
        _build_resource_address(resource, "import_id").alias("address"), "import_id"
    )


def build_membership_imports_by_group(
    memberships_df: DataFrame, resource: str
) -> DataFrame:
    """Map 'ok' rows from ``build_membership_import_ids`` to ``{resource}_{group}`` addresses."""
    address = _build_resource_address(concat(lit(f"{resource}_"), "group_id")).alias(
        "address"
    )
    return (
        memberships_df.filter(col("status") == "ok")
        .select(address, "import_id")
        .distinct()
    )


def _parse_port(text: Column) -> Column:
    """Parse ASCII digits as a port number, returning null if invalid or out of range."""
    port = regexp_extract(text, r"\A0*([0-9]{1,5})\z", 1).try_cast("int")
    return when(port <= MAX_PORT, port)
