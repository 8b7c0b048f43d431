"""Render zone files and resolve alias chains from DNS record listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    lit,
    lower,
    posexplode,
    regexp_replace,
    transform,
    when,
)

from stratokeep.functions.text import empty_if_null
from stratokeep.operators.chains import trace_roots
from stratokeep.operators.keyed import (
    aggregate_by,
    first_per_key,
    salted_join_key,
    with_preceding_total,
)
from stratokeep.sources.listings import explode_page_entries
from stratokeep.storage import ScratchTables, materialize, observe_metrics

DEFAULT_TTL = 300


def render_zone_lines(pages_df: DataFrame, export_time: str) -> DataFrame:
    """Render each zone with a readable page as rows of zone_id, line_no (1-based) and line."""
    lines = flatten(transform("entries", _render_record_lines))
    rendered_df = pages_df.select(
        "scope_id", "page_no", "ZoneName", lines.alias("lines")
    )
    rendered_df = materialize(
        rendered_df.withColumn("size", array_size("lines")), "zone-pages"
    )
    readable_df = rendered_df.filter(col("size").isNotNull())

    header = [
        concat(lit("; Zone file for "), empty_if_null("ZoneName")),
        lit(f"; Exported on {export_time} UTC"),
        lit(""),
    ]
    first_pages_df = first_per_key(
        readable_df.select("scope_id", "page_no", "ZoneName"), ["scope_id"], ["page_no"]
    )
    headers_df = first_pages_df.select(
        "scope_id", lit(0).alias("lines_before"), array(*header).alias("lines")
    )
    # Only the line counts are shuffled by zone. The rendered text is shuffled once, by page.
    page_keys = ["scope_id", "page_no"]
    sizes_df = readable_df.select(*page_keys, "size").distinct()
    offsets_df = with_preceding_total(sizes_df, *page_keys, "size", "records_before")
    records_df = readable_df.dropDuplicates(page_keys).join(offsets_df, page_keys)
    records_df = records_df.select(
        "scope_id", (col("records_before") + len(header)).alias("lines_before"), "lines"
    )
    return (
        headers_df.unionByName(records_df)
        .select("scope_id", "lines_before", posexplode("lines").alias("index", "line"))
        .select(
            col("scope_id").alias("zone_id"),
            (col("lines_before") + col("index") + 1).alias("line_no"),
            "line",
        )
    )


def _render_record_lines(record: Column) -> Column:
    """Render a record set as one line per value, followed by one for its alias target, if any."""
    ttl = concat(coalesce(record.TTL, lit(DEFAULT_TTL)), lit("s"))
    alias = concat(empty_if_null(record.AliasTarget.DNSName), lit(" ; Alias"))
    values = concat(
        coalesce(record.ResourceRecords["Value"], array()),
        array_repeat(alias, record.AliasTarget.isNotNull().cast("int")),
    )
    prefix = [empty_if_null(record.Name), ttl, lit("IN"), empty_if_null(record.Type)]
    return transform(
        values, lambda value: concat_ws("\t", *prefix, empty_if_null(value))
    )


def normalize_dns_name(name: Column) -> Column:
    """Lowercase a DNS name and strip its trailing dot."""
    return regexp_replace(lower(name), r"\.\z", "")


def extract_alias_edges(pages_df: DataFrame) -> DataFrame:
    """Return the distinct (name, target) pairs from all alias and CNAME records."""
    cname_values = when(col("Type") == "CNAME", col("ResourceRecords.Value"))
    targets = concat(array("AliasTarget.DNSName"), coalesce(cname_values, array()))
    return (
        explode_page_entries(pages_df)
        .select("Name", explode(targets).alias("target"))
        .dropna()
        .select(
            normalize_dns_name(col("Name")).alias("name"),
            normalize_dns_name(col("target")).alias("target"),
        )
        .distinct()
    )


def resolve_aliases(edges_df: DataFrame) -> DataFrame:
    """Resolve each alias to every reachable ``endpoint``, with the minimum number of ``hops``.

    An alias with no reachable endpoint gets one row with a null endpoint and hop count. Most names
    have a single target, so their chains are collapsed first, in a logarithmic number of
    iterations. Only forks (names with multiple targets) are then traversed one step at a time.
    """
    edges_df = materialize(edges_df, "pointers")
    nodes_df = edges_df.groupBy("name").agg(
        (count("*") > 1).alias("is_fork"), F.min("target").alias("target")
    )
    # A chain's root ("stop") is the endpoint or fork that ends it. A fork is its own root.
    parents_df = nodes_df.select(
        col("name").alias("node"), when(~col("is_fork"), col("target")).alias("parent")
    )
    roots_df = trace_roots(parents_df).toDF("name", "stop", "distance")
    forks_df = roots_df.filter(col("distance") == 0).select(col("name").alias("fork"))

    branches_df = (
        edges_df.toDF("fork", "name")
        .join(forks_df, "fork", "left_semi")
        .join(roots_df.withColumn("points_on", lit(True)), "name", "left")
        .select(
            "fork",
            when(col("points_on"), col("stop")).otherwise(col("name")).alias("stop"),
            (coalesce("distance", lit(0)) + 1).alias("distance"),
        )
        .filter(col("stop").isNotNull())
    )
    paths_df = _find_shortest_paths(branches_df, forks_df)
    unresolved_forks_df = forks_df.join(
        paths_df.select("fork").distinct(), "fork", "left_anti"
    )
    fork_paths_df = paths_df.unionByName(unresolved_forks_df, allowMissingColumns=True)
    ends_at_fork = col("fork").isNotNull()
    join_condition = salted_join_key(col("stop"), col("name")) == salted_join_key(
        col("fork")
    )
    return roots_df.join(fork_paths_df, join_condition, "left").select(
        "name",
        when(ends_at_fork, col("endpoint")).otherwise(col("stop")).alias("endpoint"),
        (col("distance") + when(ends_at_fork, col("hops")).otherwise(0))
        .cast("int")
        .alias("hops"),
    )


def _find_shortest_paths(branches_df: DataFrame, forks_df: DataFrame) -> DataFrame:
    """Compute the minimum hops from each fork to each endpoint over (fork, stop, distance) edges.

    Each iteration extends the newly improved paths back by one fork, compares them with the known
    paths to the same endpoints, and writes only those that are new or shorter.
    """
    fork_flags_df = forks_df.select(
        col("fork").alias("stop"), lit(True).alias("to_fork")
    )
    branches_df, metrics = observe_metrics(
        branches_df.join(fork_flags_df, "stop", "left"), leads=count("to_fork")
    )
    branches_df = materialize(branches_df, "branches")
    path_keys = ["fork", "endpoint"]
    min_hops = F.min("hops").alias("hops")

    paths_df = branches_df.filter(col("to_fork").isNull()).select(
        "fork", col("stop").alias("endpoint"), col("distance").alias("hops")
    )
    paths_df = paths_df.groupBy(path_keys).agg(min_hops)
    if not metrics.get["leads"]:
        return paths_df
    reader = paths_df.sparkSession.read.schema(paths_df.schema).option(
        "recursiveFileLookup", True
    )
    with ScratchTables(paths_df.sparkSession, "routes") as scratch:
        frontier_df = scratch.table(paths_df, "pass")
        while metrics.get["leads"]:
            known_df = reader.parquet(scratch.location)
            relevant_df = known_df.join(
                frontier_df.select("endpoint").distinct(), "endpoint", "left_semi"
            )
            candidates_df = (
                branches_df.filter("to_fork")
                .join(frontier_df.withColumnRenamed("fork", "stop"), "stop")
                .select(*path_keys, (col("distance") + col("hops")).alias("hops"))
            )
            improved_df = (
                relevant_df.withColumn("known_hops", col("hops"))
                .unionByName(candidates_df, allowMissingColumns=True)
                .groupBy(path_keys)
                .agg(min_hops, F.min("known_hops").alias("known_hops"))
                .filter(~col("known_hops").eqNullSafe(col("hops")))
            )
            improved_df, metrics = observe_metrics(
                improved_df.drop("known_hops"), leads=count("*")
            )
            frontier_df = scratch.table(improved_df, "pass")
        return materialize(known_df.groupBy(path_keys).agg(min_hops), "routes")


def with_distributions(
    resolved_df: DataFrame, distributions_df: DataFrame
) -> DataFrame:
    """Add the ``distribution_id`` serving each endpoint, using the smallest ID if several match."""
    domains_df = distributions_df.select(
        normalize_dns_name(col("domain_name")).alias("domain"), "distribution_id"
    )
    lookup_df = aggregate_by(
        domains_df, ["domain"], F.min("distribution_id").alias("distribution_id")
    )
    join_condition = salted_join_key(col("endpoint"), col("name")) == salted_join_key(
        col("domain")
    )
    return resolved_df.join(lookup_df, join_condition, "left").select(
        *resolved_df.columns, "distribution_id"
    )
