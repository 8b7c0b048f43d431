"""Test the chain, alias graph, text join and running total operators against brute force."""

from collections import defaultdict
from itertools import accumulate
from random import Random

import pytest

from stratokeep.operators.chains import trace_roots
from stratokeep.operators.disks import plan_cleanup_cascade
from stratokeep.operators.dns import resolve_aliases
from stratokeep.operators.keyed import with_preceding_total
from stratokeep.operators.text_joins import join_on_substring, get_min_by_prefix
from tests.support import multiset, rows


@pytest.mark.parametrize("length", [0, 3, 4, 15, 16, 5000])
def test_traces_chain_to_root_in_graph_with_cycles(spark, length):
    chain_edges = [(0, None), *[(node, node - 1) for node in range(1, length + 1)]]
    cycle_edges = [(-1, -1), (-2, -3), (-3, -2), (-4, -2)]
    roots_df = trace_roots(
        spark.createDataFrame(chain_edges + cycle_edges, "node int, parent int")
    )
    assert rows(roots_df) == multiset(
        *[(node, 0, node) for node, _ in chain_edges],
        *[(node, None, None) for node, _ in cycle_edges],
    )


def test_missing_parent_is_treated_as_root(spark):
    roots_df = trace_roots(
        spark.createDataFrame([(1, 9), (2, 1)], "node int, parent int")
    )
    assert rows(roots_df) == multiset((1, 9, 1), (2, 9, 2))


def resolve_breadth_first(graph: dict[str, set[str]], name: str) -> list[tuple]:
    endpoints, visited, frontier, hops = [], {name}, {name}, 0
    while frontier:
        frontier = {
            target for node in frontier for target in graph.get(node, ())
        } - visited
        visited |= frontier
        hops += 1
        endpoints += [(name, node, hops) for node in frontier if node not in graph]
    return endpoints or [(name, None, None)]


def test_alias_resolution_matches_breadth_first_search(spark):
    rng, graph = Random(5), defaultdict(set)
    for subgraph in range(30):
        for _ in range(rng.randint(10, 24)):
            graph[f"{subgraph}.{rng.randrange(16)}"].add(
                f"{subgraph}.{rng.randrange(18)}"
            )
    # The non-branching path is found first but is longer than the path via a second branching node.
    graph |= {f"c{step}": {f"c{step + 1}"} for step in range(40)}
    graph |= {"outer": {"c0", "inner"}, "inner": {"c39", "outer"}}
    edges = [(name, target) for name in graph for target in graph[name]]
    resolved_df = resolve_aliases(
        spark.createDataFrame(edges, "name string, target string")
    )
    assert rows(resolved_df) == multiset(
        *[row for name in graph for row in resolve_breadth_first(graph, name)]
    )


def test_cleanup_cascade_matches_iterative_simulation(make_lake):
    rng = Random(9)
    source_kind = {"volume": "snapshot", "snapshot": "volume"}
    # Volumes and snapshots share IDs. Most reference a nearby earlier ID, producing long chains.
    sources = {
        (kind, str(i)): rng.choice([None, "", *[str(i - rng.randint(-1, 3))] * 60])
        for kind in source_kind
        for i in range(300)
    }
    retained = set(rng.sample(sorted(sources), 15))

    expected, remaining, wave = [], set(sources), 0
    while deletable := {
        (kind, resource_id)
        for kind, resource_id in remaining - retained
        if (source_kind[kind], sources[kind, resource_id]) not in remaining
    }:
        remaining -= deletable
        wave += 1
        expected += [(*resource, wave, 1) for resource in deletable]

    def build_rows(kind: str) -> list[dict]:
        return [
            {
                f"{kind}_id": resource_id,
                f"{source_kind[kind]}_id": source_id,
                "size_gb": 1,
                "state": "in-use" if (kind, resource_id) in retained else "available",
                "description": "Copied" if (kind, resource_id) in retained else None,
            }
            for (resource_kind, resource_id), source_id in sources.items()
            if resource_kind == kind
        ]

    lake = make_lake(
        disk_volumes=build_rows("volume") * 2, disk_snapshots=build_rows("snapshot")
    )
    tables = [
        lake.table(name)
        for name in ["disk_snapshots", "disk_volumes", "cloud_resources"]
    ]
    assert wave > 16
    assert rows(plan_cleanup_cascade(*tables)) == multiset(*expected)


def random_words(
    seed: int, count: int, min_length: int, max_length: int
) -> list[tuple[str]]:
    rng = Random(seed)
    lengths = [rng.randint(min_length, max_length) for _ in range(count)]
    words = {"".join(rng.choices("ab%😀", k=length)) for length in lengths}
    return [(word,) for word in sorted(words)]


@pytest.mark.parametrize("shortest", [0, 3])
def test_substring_join_matches_pairwise_comparison(spark, shortest):
    texts = random_words(1, 300, 0, 14)
    terms = random_words(2, 80, shortest, 6)
    joined_df = join_on_substring(
        spark.createDataFrame(texts, "text string"),
        "text",
        spark.createDataFrame(terms, "term string"),
        "term",
    )
    expected = [
        (text, term) for (text,) in texts for (term,) in terms if term and term in text
    ]
    assert rows(joined_df, "text", "term") == multiset(*expected)


def test_prefix_table_has_min_name_for_each_prefix(spark):
    names = random_words(3, 60, 1, 5)
    expected = {
        name[:size]: name
        for (name,) in reversed(names)
        for size in range(len(name) + 1)
    }
    prefixes_df = get_min_by_prefix(spark.createDataFrame(names, "name string"))
    assert rows(prefixes_df) == multiset(*expected.items())


def test_preceding_totals_accumulate_across_blocks(spark):
    rng, expected = Random(4), []
    for group in ["a", "b"]:
        positions = sorted(rng.sample(range(-50_000, 200_000), 500))
        amounts = [rng.randrange(4) for _ in positions]
        expected += [
            (group, *row) for row in zip(positions, amounts, accumulate([0, *amounts]))
        ]
    df = spark.createDataFrame(
        [row[:3] for row in expected], "g string, at bigint, amount int"
    )
    totals_df = with_preceding_total(df, "g", "at", "amount", "total")
    assert rows(totals_df, "g", "at", "amount", "total") == multiset(*expected)
