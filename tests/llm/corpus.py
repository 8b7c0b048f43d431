"""Synthetic texts and brute-force reference implementations for testing the corpus operators."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from random import Random

import duckdb

# Null and blank texts, a duplicate row, conflicting texts for one ID, a null ID and int64 limits.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "Twice The Same"),
    (4, "Twice The Same"),
    (5, "loses"),
    (5, "twice the same"),
    (None, "twice the same"),
    (-(2**63), "é\x00😀\xa0İ"),
    (2**63 - 1, "É\x00😀\xa0İ"),
]
# Expected text per document ID after null handling and deduplication.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def prose(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text whose word frequencies roughly follow Zipf's law."""
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "ve", "du"]
    ranks = (str(int(vocab_size ** rng.random())) for _ in range(num_words))
    return " ".join("".join(syllables[int(digit)] for digit in rank) for rank in ranks)


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"x{rng.randrange(50)}"] * rng.randrange(
            2
        )
    return " ".join(words)


def compute_components_and_degrees(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple]:
    """Map each node to (minimum ID in its connected component, degree) by depth-first search."""
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(node_ids):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = root
                frontier += neighbours[node]
    return {node: (root, len(neighbours[node])) for node, root in roots.items()}


def run_corpus_sql(query: str, data_dir: str, **tables) -> tuple[list[str], Counter]:
    """Run a DuckDB query on the corpus and given tables; return its columns and row multiset."""
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "pages"):
            if name in query:
                conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            conn.register(name, table)
        result = conn.sql(query)
        return result.columns, Counter(result.fetchall())
