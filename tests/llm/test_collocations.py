"""Tests that collocations match a pure-Python reference and that quotient filters are lossless."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stratokeep.llm import queries, queries_sql
from stratokeep.llm.collocations import split_score, mine_collocations
from stratokeep.llm.ngram_counts import PartitionSizes
from stratokeep.llm.quotient_filter import Permutation, QuotientFilter, KeyCounts
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, run_corpus_sql, prose
from tests.support import multiset, rows


def brute_force_collocations(
    texts, max_words=3, min_count=10, nested_percent=50, top=2000
) -> Counter:
    """Compute the expected collocations for (lang, text) pairs directly from the definition."""
    counts = {lang: Counter() for lang, _ in texts}
    for lang, text in texts:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text.encode().lower().decode()):
            words = tuple(re.findall(r"[^ \t]+", segment))
            for size in range(1, max_words + 1):
                counts[lang].update(
                    words[i : i + size] for i in range(len(words) - size + 1)
                )
    result = []
    for lang, freqs in counts.items():
        total_words = sum(count for words, count in freqs.items() if len(words) == 1)
        candidates = {
            words
            for words, freq in freqs.items()
            if len(words) > 1 and freq >= min_count
        }
        nested = {
            words[i : i + size]
            for words in candidates
            for size in range(2, len(words))
            for i in range(len(words) - size + 1)
            if 100 * freqs[words] >= nested_percent * freqs[words[i : i + size]]
        }
        scored = []
        for words in candidates - nested:
            freq, split_freqs = freqs[words], [
                (freqs[words[:k]], freqs[words[k:]]) for k in range(1, len(words))
            ]
            scores = [
                10**6 * freq * freq // (left * right) for left, right in split_freqs
            ]
            scored.append(
                (
                    " ".join(words),
                    freq,
                    *split_freqs[scores.index(min(scores))],
                    total_words,
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], start=1)]
    return multiset(*result)


@pytest.mark.parametrize(
    ("length", "id_bits"), [(2, 1), (3, 21), (2, 32), (3, 29), (4, 32)]
)
def test_quotient_filters_round_trip_ngrams_and_counts(length, id_bits):
    rng = np.random.default_rng(id_bits)
    permutation = Permutation(length, id_bits)
    vocabulary = np.append(rng.integers(0, 1 << id_bits, 12), [0, (1 << id_bits) - 1])
    shards = [
        vocabulary[rng.zipf(1.6, (size, length)) % 14] for size in (1, 2, 700, 60_000)
    ]
    bits = permutation.head_bits, permutation.tail_bits
    filters = [
        QuotientFilter.of(KeyCounts.of(*permutation.keys(ids.T)), *bits)
        for ids in shards
    ]
    merged = KeyCounts.merge(quotient_filter.tally() for quotient_filter in filters)
    actual = zip(
        map(tuple, permutation.ids(merged.heads, merged.tails).tolist()), merged.counts
    )
    expected = Counter(map(tuple, np.concatenate(shards).tolist()))
    assert sorted(actual) == sorted(expected.items())


def test_quotient_filter_is_smaller_than_raw_keys_and_shards_are_balanced():
    permutation = Permutation(3, 18)
    ids = np.arange(200_000)
    key_counts = KeyCounts.of(*permutation.keys([ids * 0, ids * 0 + 1, ids]))
    quotient_filter = QuotientFilter.of(
        key_counts, permutation.head_bits, permutation.tail_bits
    )
    assert 8 * sum(map(len, quotient_filter[3:])) / len(ids) < 41
    sizes = [
        len(shard.heads) for _, shard in key_counts.split(permutation.head_bits - 6)
    ]
    assert len(sizes) == 64
    assert max(sizes) < 1.2 * min(sizes)


def test_quotient_filter_preserves_counts_up_to_int64_max():
    counts = np.array([1, 2, 127, 128, 16_383, 16_384, 2**32, 2**63 - 1])
    keys = np.arange(len(counts), dtype=np.uint64)
    assert list(
        QuotientFilter.of(KeyCounts(keys, keys * 0, counts), 9, 0).tally().counts
    ) == [*counts]


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15, 10**15, 10**15),
        (10**15, 10**15, 10**15 + 1),
        (3 * 10**9, 2**53 + 1, 2**32),
    ]
    counts_df = spark.createDataFrame(counts, "a long, l long, r long")
    scores = [
        score for (score,) in counts_df.select(split_score("a", "l", "r")).collect()
    ]
    assert scores == [
        10**6 * freq * freq // (left * right) for freq, left, right in counts
    ]


@pytest.mark.parametrize(
    ("options", "sizes"),
    [
        ({"min_count": 3}, PartitionSizes()),
        (
            {"min_count": 2, "top": 3},
            PartitionSizes(parcel_bytes=3000, shard_keys=1000, fan_bits=2),
        ),
        (
            {"min_count": 2, "max_words": 6, "nested_percent": 90},
            PartitionSizes(shard_keys=4000),
        ),
    ],
    ids=["one shard", "several merging rounds", "keys over 64 bits"],
)
def test_collocations_match_brute_force(make_docs, options, sizes):
    rng = Random(4)
    edge_cases = ["É", "é", "😀", "\uffff", "\xa0", "\x00", "A", "a a a a", "New York"]
    tokens = [*edge_cases, *".,;:!?\n\v\f\r\t", *prose(rng, 200, 60).split()]
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(300))) for _ in range(150)]
    langs = ["en", "", None, "und", "EN"]
    docs = make_docs(texts).withColumn(
        "lang", lit(langs)[(col("doc_id") % 5).cast("int")]
    )
    lang_texts = [
        (["en", "", "und", "und", "EN"][i % 5], text) for i, text in enumerate(texts)
    ]
    assert rows(
        mine_collocations(docs, **options, sizes=sizes)
    ) == brute_force_collocations(lang_texts, **options)


def test_collocations_match_worked_example(make_docs):
    texts = [
        "Rio de Janeiro. " * 10,
        "rio de oro, " * 9,
        "de de de " * 4,
        "new",
        "york",
    ]
    assert rows(mine_collocations(make_docs(texts)).drop("lang", "n")) == multiset(
        (1, "rio de janeiro", 10, 19, 10, 526315), (2, "de de de", 10, 31, 11, 293255)
    )


def test_handles_edge_case_rows_long_texts_and_column_name_collisions(make_docs):
    long_texts = {8: "far too long " * 400_000, 9: "x" * 3_000_000}
    docs = make_docs([*EDGE_CASE_ROWS, *long_texts.items()], clashing=True)
    texts = [("und", text) for text in (EDGE_CASE_TEXTS | long_texts).values()]
    assert rows(mine_collocations(docs, min_count=2)) == brute_force_collocations(
        texts, min_count=2
    )


@pytest.mark.parametrize("texts", [[], [None, "", "..."], ["one. " * 20]])
def test_returns_no_rows_without_candidates(make_docs, texts):
    result = mine_collocations(make_docs(texts))
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert not rows(result)


def test_collocations_query_matches_reference_sql(spark, sample_dir):
    result = queries.collocations(spark, sample_dir)
    assert (result.columns, rows(result)) == run_corpus_sql(
        queries_sql.COLLOCATIONS, sample_dir
    )
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
