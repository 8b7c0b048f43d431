"""Tests that URL verdicts match a full rule scan and Bloom cascades are exact on known keys.

All hosts and rules are synthetic.
"""

import re
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from stratokeep.llm import queries, queries_sql
from stratokeep.llm.bloom_cascade import build_cascade, digest
from stratokeep.llm.url_filter import classify_urls, create_rule_table
from tests.llm.corpus import run_corpus_sql
from tests.support import multiset, rows


def reference_url_filter(url: str | None, rules, default: str = "allow") -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return url, host, path, rule, verdict


@pytest.fixture
def make_pages(spark):
    return lambda urls: spark.createDataFrame(
        pa.table({"url": pa.array(urls, pa.string())})
    )


def test_bloom_cascade_is_exact_and_compact(spark):
    keys = spark.range(0, 300_000, 1, 4).withColumn(
        "digest", digest(col("id").cast("string"))
    )
    cascade = build_cascade(
        keys.filter("id % 15 = 0"), keys.union(keys.filter("id < 1000"))
    )
    table = keys.toArrow()
    is_member = cascade.contains(table["digest"].combine_chunks())
    assert (is_member == (table["id"].to_numpy() % 15 == 0)).all()
    assert len(cascade.levels) > 3
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 20_000


@pytest.mark.parametrize(
    ("rules_per_pass", "default"), [(10_000, "allow"), (300, "block")]
)
def test_verdicts_match_full_rule_scan(spark, make_pages, rules_per_pass, default):
    rng = Random(3)

    def make_host(min_labels: int) -> str:
        return ".".join(
            rng.choices([*"abcdefg", "ab", "é"], k=rng.randint(min_labels, 4))
        )

    def make_path() -> str:
        return "/".join(
            ["", *rng.choices(["x", "xy", "X", "", "😀"], k=rng.randrange(4))]
        )

    rules = [
        (rng.choice(["allow", "block"]), make_host(2), make_path()) for _ in range(500)
    ]
    urls = [
        f"https://{make_host(1)}{make_path()}{rng.choice(['', '?x', '#x'])}"
        for _ in range(4000)
    ]
    options = {"default": default, "rules_per_pass": rules_per_pass}
    actual = rows(
        classify_urls(make_pages(urls), create_rule_table(spark, rules), **options)
    )
    assert actual == multiset(
        *[reference_url_filter(url, rules, default) for url in urls]
    )
    assert len({(rule is None, verdict) for *_, rule, verdict in actual}) == 3


def test_handles_edge_case_urls_and_column_name_conflicts(spark, make_pages):
    urls = [
        *[
            None,
            "",
            "example.com/en/",
            "://",
            "x://com",
            "x://com/",
            "x://telecom/",
            "x://.com/",
        ],
        *[
            "HTTP://WWW.Example.COM/en/a",
            "http://wwww.example.com/en/",
            "http://example.com/EN/",
        ],
        *[
            "http://example.com/en",
            "http://example.com?/en/",
            "http://example.com:80/en/",
        ],
        *[
            "a://İ.net/es/\n#x",
            "a://b.org/?c://d.net/fr/",
            "a?b://c.net/fr/",
            "a://b.net./fr/",
        ],
        *["http://" + "a." * 200_000 + "net/fr/" + "b" * 1_000_000] * 2,
    ]
    extra_cols = ["page", "best", "keys", "marks", "digest", "shape", "a.b"]
    conflicts = [
        lit("x").alias(name)
        for name in [*extra_cols, "host", "PATH", "rule", "verdict"]
    ]
    pages = make_pages(urls).select(
        "*", lit(None).cast("long").alias("page_id"), *conflicts
    )
    classified_df = classify_urls(pages, create_rule_table(spark, queries.URL_RULES))
    assert classified_df.columns == [
        "url",
        "page_id",
        *extra_cols,
        "host",
        "path",
        "rule",
        "verdict",
    ]
    expected = [reference_url_filter(url, queries.URL_RULES) for url in urls]
    assert rows(classified_df) == multiset(
        *[(url, None, *"x" * len(extra_cols), *rest) for url, *rest in expected]
    )


def test_handles_conflicting_and_malformed_rules(spark, make_pages):
    rules = [
        *[("allow", "both", "/"), ("block", "both", "/"), ("allow", "both", "/")],
        *[("block", "WHOLE", None), ("allow", "a.tie", "/"), ("block", "tie", "/xy")],
        *[
            (None, "org", "/"),
            ("block", None, "/"),
            ("block", "", ""),
            ("block", "or", "g/"),
        ],
    ]
    pages = make_pages(["x://both/", "x://whole", "x://a.tie/xy", "x://org/", None])
    assert rows(
        classify_urls(pages, create_rule_table(spark, rules)), "rule", "verdict"
    ) == multiset(
        ("both/", "block"),
        ("whole", "block"),
        ("a.tie/", "allow"),
        *[(None, "allow")] * 2,
    )
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages, create_rule_table(spark, [("deny", "org", "/")]))


def test_handles_empty_pages_or_rules(spark, make_pages):
    assert not rows(
        classify_urls(make_pages([]), create_rule_table(spark, queries.URL_RULES[:1]))
    )
    classified_df = classify_urls(make_pages(["x://a/b"]), create_rule_table(spark, []))
    assert rows(classified_df) == multiset(("x://a/b", "a", "/b", None, "allow"))


def test_url_verdicts_query_matches_sql_without_join_or_shuffle(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert (result.columns, rows(result)) == run_corpus_sql(
        queries_sql.URL_VERDICTS, sample_dir
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Join|Exchange|html", plan)
