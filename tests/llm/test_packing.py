"""Tests for sequence packing: token coverage, contiguous offsets and local search efficiency."""

import math
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratokeep.llm import bins, queries
from stratokeep.llm.packing import (
    split_into_pieces,
    pack_sequences,
    assign_pieces_to_sequences,
)
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, prose
from tests.support import multiset, rows


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30) | st.integers(7, 14), max_size=60))
def test_local_search_preserves_items_and_never_worsens_packing(sizes):
    best_fit = bins.best_fit_decreasing(sizes, 30)
    improved = bins.improve_packing(best_fit, 30)
    assert sorted(size for items in improved for size in items) == sorted(sizes)
    assert all(0 < sum(items) <= 30 for items in improved)
    assert len(improved) <= len(best_fit)
    assert sum(sum(items) ** 2 for items in improved) >= sum(
        sum(items) ** 2 for items in best_fit
    )


@pytest.mark.parametrize(
    "start",
    [[[6], [4]], [[6, 3], [4, 4], [3]], [[4, 4], [3, 3, 3], [3]]],
    ids=["move", "one for one", "two for one"],
)
def test_each_exchange_type_eliminates_a_bin(start):
    assert [sum(items) for items in bins.improve_packing(start, 10)] == [10] * (
        len(start) - 1
    )


def test_local_search_narrows_best_fit_gap_to_lower_bound():
    rng = Random(1)
    sizes = [rng.randint(600, 2000) for _ in range(2000)]
    best_fit = bins.best_fit_decreasing(sizes, 4096)
    bound = sum(sizes) / 4096
    assert len(bins.improve_packing(best_fit, 4096)) - bound < 0.6 * (
        len(best_fit) - bound
    )


def brute_force_min_bins(sizes: list[int], capacity: int, bin_loads: tuple = ()) -> int:
    """Return the minimum number of bins by trying every item in every bin."""
    if not sizes:
        return len(bin_loads)
    size, *remaining = sizes
    candidates = {(*bin_loads, size)} | {
        tuple(sorted((*bin_loads[:i], load + size, *bin_loads[i + 1 :])))
        for i, load in enumerate(bin_loads)
        if load + size <= capacity
    }
    return min(
        brute_force_min_bins(remaining, capacity, candidate) for candidate in candidates
    )


def test_local_search_almost_always_matches_brute_force_optimum():
    rng, excess = Random(3), []
    for _ in range(400):
        sizes = [rng.randint(6, 16) for _ in range(8)]
        best_fit = bins.best_fit_decreasing(sizes, 30)
        optimum = brute_force_min_bins(sizes, 30)
        excess.append(
            (len(best_fit) - optimum, len(bins.improve_packing(best_fit, 30)) - optimum)
        )
    before, after = zip(*excess)
    assert set(after) <= {0, 1}
    assert sum(after) <= len(after) / 100 < sum(before)


def test_local_search_runs_to_convergence(spark):
    rng = Random(1)
    pieces = [(doc_id, 0, 0, rng.randint(1000, 1800), 0) for doc_id in range(2000)]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    sequences = defaultdict(list)
    for piece in assign_pieces_to_sequences(
        spark.createDataFrame(pieces, schema), 4096
    ).collect():
        sequences[piece.sequence_id].append(piece.length)
    packed = [sequences[sequence_id] for sequence_id in sorted(sequences)]
    assert len(packed) <= 721
    assert bins.improve_packing(packed, 4096) == packed


def check_plan(plan, texts: dict[int, str], tokenizer, capacity: int) -> list[int]:
    """Validate a packing plan against the reference tokenizer and return the sequence lengths."""
    expected = []
    placements = rows(plan)
    sequence_lengths = defaultdict(int)
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            expected.append((doc_id, piece, start, len(chunk), zlib.crc32(chunk)))
    assert multiset(*[row[:5] for row in placements.elements()]) == multiset(*expected)
    for *_, length, _, sequence_id, offset in sorted(
        placements, key=lambda row: row[-1]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_packs_edge_case_rows_ties_and_exact_fits_across_groups(
    make_docs, codec, tokenizer
):
    texts = {10 + size: "a " * size for size in (15, 16, 31, 32, 5000)}
    texts |= {doc_id: "same old text" for doc_id in range(100, 200)}
    docs = make_docs(EDGE_CASE_ROWS + list(texts.items()), clashing=True)
    pieces = split_into_pieces(docs, codec, 16, 1, with_ids=False)
    plan = assign_pieces_to_sequences(pieces, 16, pieces_per_group=100)
    check_plan(plan, EDGE_CASE_TEXTS | texts, tokenizer, 16)
    assert rows(
        assign_pieces_to_sequences(pieces.repartition(5), 16, pieces_per_group=100)
    ) == rows(plan)
    with pytest.raises(ValueError, match="does not fit"):
        assign_pieces_to_sequences(pieces, 15)


def test_sequences_preserve_document_token_ids(make_docs, codec, tokenizer):
    rng = Random(2)
    texts = [prose(rng, rng.randrange(20)) for _ in range(80)]
    actual = {}
    for sequence in pack_sequences(make_docs(texts), codec, 128, 1).collect():
        chunks = np.split(np.array(sequence.ids), sequence.offsets[1:])
        actual |= {
            doc_id: chunk.tolist() for doc_id, chunk in zip(sequence.doc_ids, chunks)
        }
    assert actual == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in enumerate(texts)
    }
    assert not pack_sequences(make_docs([]), codec, 128, 1).collect()


def test_packing_query_uses_minimum_sequence_count(
    spark, sample_dir, sample_texts, tokenizer
):
    lengths = check_plan(
        queries.packed_pieces(spark, sample_dir), sample_texts, tokenizer, 4096
    )
    assert len(lengths) == math.ceil(sum(lengths) / 4096)
