"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stratokeep.llm import queries
from stratokeep.llm.arrays import from_string_array
from stratokeep.llm.bpe import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    round_trip_documents,
)
from stratokeep.llm.merges import MergeTable
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS
from tests.support import multiset, rows

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x1c\x85\xa0\u2028\u3000\u0301İΣſß½ª'😀中",
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "e",
        "12",
        "!!",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def agrees(request, tokenizer_dir):
    path = str(tokenizer_dir / request.param)
    codec = BytePairCodec.from_file(path)
    reference = Tokenizer.from_file(path)

    def assert_matches_reference(texts: list[str]) -> None:
        expected_ids = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        encoded = codec.encode(pa.array(["sliced off", *texts])[1:])
        assert encoded.to_pylist() == expected_ids
        expected_texts = [
            reference.decode(ids, skip_special_tokens=False) for ids in expected_ids
        ]
        assert codec.decode(encoded).to_pylist() == expected_texts

    return assert_matches_reference


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_arbitrary_text_matches_reference(agrees, texts):
    agrees(texts)


def test_latin_characters_in_varied_contexts_match_reference(agrees):
    agrees([f"{c} a{c}b A{c} 1{c}2 !{c}? '{c}" for c in map(chr, range(0x250))])


def test_long_runs_without_forced_boundaries_match_reference(agrees):
    rng = Random(1)
    long_words = [
        "".join(rng.choices("aeinrst", k=size)) for size in (47, 48, 49, 20_000)
    ]
    agrees([*long_words, "a" * 4097, "!" * 333, "é" * 100])


def test_splits_pre_tokens_at_unmergeable_byte_pairs():
    ids = list(range(256))
    table = MergeTable(ids, ids, {(97, 98): 256, (256, 99): 257}, [b"ab", b"abc"])
    pre_tokens = pa.array(["abcabxbc", "bc"])
    assert table.fragment_starts(*from_string_array(pre_tokens)).tolist() == [
        0,
        3,
        5,
        6,
        8,
    ]
    assert table.encode(pre_tokens).to_pylist() == [[257, 256, 120, 98, 99], [98, 99]]


def test_encodes_and_decodes_edge_case_rows_in_spark(make_docs, codec, tokenizer):
    encoded = encode_documents(make_docs(EDGE_CASE_ROWS, clashing=True), codec)
    ids = {
        doc_id: tokenizer.encode(text).ids for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert sorted(encoded.collect()) == sorted(ids.items())
    decoded = rows(decode_documents(encoded, codec))
    assert decoded == multiset(
        *[(doc_id, tokenizer.decode(ids[doc_id])) for doc_id in ids]
    )
    assert not rows(decode_documents(encode_documents(make_docs([]), codec), codec))


def test_round_trip_handles_edge_case_rows_long_texts_and_empty_input(
    make_docs, codec, tokenizer
):
    long_texts = {8: "A rather long text, é. " * 30_000}
    expected = []
    for doc_id, text in (EDGE_CASE_TEXTS | long_texts).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (doc_id, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False))
        )
    docs = make_docs([*EDGE_CASE_ROWS, *long_texts.items()], clashing=True)
    assert rows(round_trip_documents(docs, codec)) == multiset(*expected)
    assert not rows(round_trip_documents(make_docs([]), codec))


def test_decode_skips_null_and_unknown_ids(spark, codec):
    encoded = spark.createDataFrame(
        [(1, None), (2, [None, -1, 0, 10**6, 1])], "doc_id long, ids array<int>"
    )
    assert rows(decode_documents(encoded, codec)) == multiset((1, ""), (2, '! "'))


def test_rejects_non_byte_level_tokenizer(tokenizer):
    spec = json.loads(tokenizer.to_str()) | {"pre_tokenizer": {"type": "Whitespace"}}
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(json.dumps(spec))


def test_token_round_trip_query_matches_reference_digests(
    spark, sample_dir, sample_texts, tokenizer
):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *[hashlib.sha256(c).hexdigest() for c in contents])
        )
    assert rows(queries.token_round_trip(spark, sample_dir)) == multiset(*expected)
