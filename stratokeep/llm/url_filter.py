"""Classify URLs against allowlists and blocklists of any size, without joining to the pages.

A rule's key is its host concatenated with its path. A URL's candidate keys combine the host
suffixes and path prefixes that a rule could have, and the candidate keys of all URLs in the corpus
form the key universe. One Bloom filter cascade determines exactly which keys in the universe are
rules, and a second determines which of those are block rules.
"""

import math
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from stratokeep.arguments import validate_choice
from stratokeep.llm.arrays import to_list_array
from stratokeep.llm.batches import map_columns, ship_package
from stratokeep.llm.bloom_cascade import build_cascade, digest
from stratokeep.llm.rows import sanitize_text
from stratokeep.storage import materialize

ALLOW, BLOCK = "allow", "block"
VERDICTS = [ALLOW, BLOCK]

# Cascades for this many rules take at most 80 MB, and typically a fifth of that.
RULES_PER_PASS = 4_000_000
# Upper bound on (label count, path length) pairs for 127-label hosts and 2,048-character paths.
_MAX_RULE_SHAPES = 1 << 18

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    columns = ["verdict", "host", "path"]
    schema = pa.schema(dict.fromkeys(columns, pa.string()))
    records = [dict(zip(columns, rule, strict=True)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(1)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?``, ``#`` or the end, and
    is ASCII-lowercased. The path continues to the next ``?``, ``#`` or the end. A rule (verdict,
    host, path) matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest rule takes precedence, with ties broken by the longer host. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    Every row is classified and returned regardless of its id, including duplicates. A URL that is
    null, empty or missing ``://`` gets an empty host and path and matches no rule. URLs are never
    truncated, and each has one candidate key per distinct (label count, path length) in the rules.
    The four output columns replace any existing columns of the same name; other columns are
    unchanged. Empty input returns no rows.

    Duplicate rules are accepted, and block takes precedence when their verdicts conflict. A null
    path is treated as empty. Rules that lack a verdict or host, or can never match, are ignored; an
    unknown verdict raises an error. More than ``rules_per_pass`` rules require multiple passes with
    the pages materialized in between, so select only the columns you need.
    """
    validate_choice("the default verdict", default, VERDICTS)
    ship_package(pages.sparkSession)
    rules = _filter_valid_rules(rules)
    n_rules, shapes = _collect_rule_stats(rules)
    host, path = (
        regexp_extract(sanitize_text("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    classified_df = pages.select(
        struct("*").alias("page"),
        _lowercase_host(host).alias("host"),
        path.alias("path"),
        lit(None)
        .cast("struct<size int, host int, rule string, mark tinyint>")
        .alias("best"),
    )
    candidate_keys = _keys(shapes)
    key_universe = classified_df.select(
        explode(transform(candidate_keys, digest)).alias("digest")
    )

    n_passes = math.ceil(n_rules / rules_per_pass)
    for pass_index in range(n_passes):
        pass_rules = rules.filter(pmod(xxhash64("digest"), lit(n_passes)) == pass_index)
        rule_cascade = build_cascade(pass_rules, key_universe)
        block_cascade = build_cascade(
            pass_rules.filter(col("verdict") == BLOCK), pass_rules
        )
        cascades = pages.sparkSession.sparkContext.broadcast(
            (rule_cascade, block_cascade)
        )
        classified_df = _with_best_rule(
            classified_df.withColumn("keys", candidate_keys), cascades
        )
        if pass_index < n_passes - 1:
            classified_df = materialize(classified_df, "judged-urls")
            cascades.destroy()

    best_match = col("best")
    verdict = lit([default, *VERDICTS])[coalesce(best_match["mark"], lit(0))]
    added_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": best_match["rule"],
        "verdict": verdict,
    }
    passthrough_cols = {
        name: col("page")[name]
        for name in pages.columns
        if name.lower() not in added_cols
    }
    return classified_df.select(
        *[
            column.alias(name)
            for name, column in (passthrough_cols | added_cols).items()
        ]
    )


def _lowercase_host(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Return rules that can match a URL. Their hosts contain no slash, so keys are unambiguous."""
    host = _lowercase_host(sanitize_text("host"))
    path = sanitize_text("path")
    is_valid = host.rlike(r"\A[^/?#]++\z") & path.rlike(r"\A(?:/[^?#]*+)?\z")
    return rules.filter(is_valid & col("verdict").isNotNull()).select(
        "verdict",
        digest(concat(host, path)).alias("digest"),
        (regexp_count(host, lit(r"\.")) + 1).alias("labels"),
        length(path).alias("length"),
    )


def _collect_rule_stats(rules: DataFrame) -> tuple[int, list[tuple[int, int]]]:
    """Return the rule count and the distinct rule shapes, as (label count, path length) pairs."""
    groups = (
        rules.groupBy("verdict", "labels", "length").count().take(_MAX_RULE_SHAPES + 1)
    )
    for verdict in {group.verdict for group in groups}:
        validate_choice("a rule's verdict", verdict, VERDICTS)
    if len(groups) > _MAX_RULE_SHAPES:
        raise ValueError(
            "the rules have more different lengths than hosts and paths can have"
        )
    shapes = {(group.labels, group.length) for group in groups}
    return sum(group["count"] for group in groups), sorted(shapes)


def _keys(shapes: list[tuple[int, int]]) -> Column:
    """Build the array of distinct candidate keys for a URL.

    A shape longer than the host or path selects the whole value, which is still a valid match.
    """
    shapes_json = ",".join(
        f"[{n_labels},{path_length}]" for n_labels, path_length in shapes
    )
    key_expr = "concat(substring_index(host, '.', -shape[0]), left(path, shape[1]))"
    shapes_expr = f"from_json('[{shapes_json}]', 'array<array<int>>')"
    return expr(f"array_distinct(transform({shapes_expr}, shape -> {key_expr}))")


def _with_best_rule(df: DataFrame, cascades: Broadcast) -> DataFrame:
    """Update ``best`` if any of a row's ``keys`` matches a rule with higher precedence."""

    def build_match(key: Column, verdict_code: Column) -> Column:
        key_length = length(key)
        host_length = length(substring_index(key, "/", 1))
        fields = (
            key_length.alias("size"),
            host_length.alias("host"),
            key.alias("rule"),
            verdict_code.alias("mark"),
        )
        return when(verdict_code > 0, struct(*fields))

    verdict_codes = map_columns(
        partial(_lookup_verdict_codes, cascades),
        "array<tinyint>",
        transform("keys", digest),
    )
    best_match = greatest("best", array_max(zip_with("keys", "marks", build_match)))
    return (
        df.withColumn("marks", verdict_codes)
        .withColumn("best", best_match)
        .drop("keys", "marks")
    )


def _lookup_verdict_codes(cascades: Broadcast, digests: pa.ListArray) -> pa.ListArray:
    """Return each key's 1-based index into ``VERDICTS``, or 0 if the key matches no rule."""
    (rule_cascade, block_cascade), keys = cascades.value, digests.flatten()
    is_rule = rule_cascade.contains(keys)
    verdict_codes = is_rule.astype(np.int8)
    verdict_codes[is_rule] += block_cascade.contains(keys.filter(is_rule))
    offsets = digests.offsets.to_numpy()
    return to_list_array(verdict_codes, offsets - offsets[0])
