"""Byte-pair encoding and decoding of whole texts, matching the tokenizers library's output.

The vocabulary comes from that library's files, and its normaliser and pre-tokeniser split any text
the fast path cannot handle. ``merges`` applies the BPE merges once per distinct piece in a chunk.
Special tokens are recognised in the input but never added, and nothing is truncated or padded.
"""

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stratokeep.llm.arrays import from_list_array, lengths_to_offsets, to_list_array
from stratokeep.llm.batches import Batches, Columns, map_partitions, map_text_chunks
from stratokeep.llm.merges import MergeTable
from stratokeep.llm.rows import documents
from stratokeep.llm.words import split_words

# Larger chunks benefit more from word deduplication but use more memory.
ENCODING_CHUNK_BYTES = 6 << 20

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)

# Tokenizer settings that discard whitespace, which allows each word to be encoded independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin text is already NFC, and its casing and character classes match across Unicode versions.
_LATIN_WORD = r"\A[\x21-\x7E\xA1-\x{17F}]+\z"
_PIECE_OR_SPACE = regex.compile(f"{_WORD_PATTERN}| ")


class BytePairCodec:
    """A byte-level BPE tokenizer for Arrow arrays, comparable in size to its definition file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        _validate_tokenizer_spec(spec)
        self._merges = _build_merge_table(spec["model"])
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._word_by_word = (
            (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and spec["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and all(token.split() == [token] for token in self._special_ids)
        )
        self._decodes_bytes = spec["decoder"] is not None
        to_bytes = _token_to_bytes if self._decodes_bytes else str.encode
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        tokens |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._tokens = pa.array(
            [tokens[token_id] for token_id in range(len(tokens))], pa.binary()
        )

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a tokenizer from a JSON file. Only the driver needs access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must not be null."""
        if not self._word_by_word:
            return self._encode_any(texts)
        words = split_words(texts)
        is_latin = pc.match_substring_regex(words.vocabulary, _LATIN_WORD)
        for token in self._special_ids:
            is_latin = pc.and_not(is_latin, pc.match_substring(words.vocabulary, token))
        is_latin = is_latin.to_numpy(zero_copy_only=False)
        encoded = [
            self._encode_latin(words.vocabulary.filter(is_latin)),
            self._encode_any(words.vocabulary.filter(~is_latin)),
        ]
        indices = (
            np.where(
                is_latin, np.cumsum(is_latin), is_latin.sum() + np.cumsum(~is_latin)
            )
            - 1
        )
        return _gather_and_concat(
            pa.concat_arrays(encoded), indices[words.codes], words.offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        if not in_vocab.all():
            flat_ids = flat_ids[in_vocab]
            offsets = lengths_to_offsets(in_vocab)[offsets]
        tokens = to_list_array(self._tokens.take(flat_ids), offsets)
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in joined], pa.string()
        )

    def _encode_latin(self, words: pa.Array) -> pa.ListArray:
        joined = " ".join([*words.to_numpy(zero_copy_only=False), ""]).lower()
        matches = pa.array(_PIECE_OR_SPACE.findall(joined), pa.string())
        is_space = pc.equal(matches, " ").to_numpy(zero_copy_only=False)
        pieces = matches.filter(~is_space).dictionary_encode()
        offsets = np.append(0, np.cumsum(~is_space)[is_space])
        return _gather_and_concat(
            self._merges.encode(pieces.dictionary), pieces.indices, offsets
        )

    def _encode_any(self, texts: pa.Array) -> pa.ListArray:
        piece_to_index: dict[str | bytes, int] = {
            token: i for i, token in enumerate(self._special_ids)
        }
        rows = [
            [
                piece_to_index.setdefault(piece, len(piece_to_index))
                for piece in self._pieces(text)
            ]
            for text in texts.to_pylist()
        ]
        encoded = self._merges.encode(
            pa.array(list(piece_to_index)[len(self._special_ids) :], pa.binary())
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._special_ids.values()], encoded.type
        )
        indices = np.fromiter(chain.from_iterable(rows), np.int64)
        offsets = lengths_to_offsets([len(row) for row in rows])
        return _gather_and_concat(
            pa.concat_arrays([special_ids, encoded]), indices, offsets
        )

    def _pieces(self, text: str) -> Iterator[str | bytes]:
        """Yield special tokens as strings and the pre-tokenised pieces between them as bytes."""
        for segment in filter(None, self._special.split(text)):
            if segment in self._special_ids:
                yield segment
                continue
            normalized = (
                self._normalizer.normalize_str(segment) if self._normalizer else segment
            )
            for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                yield _token_to_bytes(piece)


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, without shuffling the texts.

    Invalid and duplicate rows are handled by ``rows.documents``. Empty text produces no ids, other
    columns are ignored, and empty input returns no rows. Each text is encoded in full on a single
    worker, regardless of length.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "ids": broadcast_codec.value.encode(chunk["text"]),
        }

    return map_text_chunks(
        documents(docs), encode, "doc_id long, ids array<int>", ENCODING_CHUNK_BYTES
    )


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``. Null ``ids`` decode to an empty string."""
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(codec)

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "doc_id": batch["doc_id"],
                "text": broadcast_codec.value.decode(batch["ids"]),
            }

    return map_partitions(
        encoded.select("doc_id", "ids"), decode, "doc_id long, text string"
    )


def round_trip_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode in one pass to show each document as a model will see it.

    Returns ``doc_id``, ``packed_ids`` (little-endian 32-bit integers, as stored in token files)
    and the ``decoded`` text. Edge cases are handled as in ``encode_documents``: null text is
    treated as empty, other columns are ignored, and empty input returns no rows. A single worker
    holds each full text and its ids in memory, regardless of length.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def round_trip(chunk: pa.RecordBatch) -> Columns:
        encoded = broadcast_codec.value.encode(chunk["text"])
        ids, offsets = from_list_array(encoded)
        return {
            "doc_id": chunk["doc_id"],
            "packed_ids": [
                token_ids.astype("<u4").tobytes()
                for token_ids in np.split(ids, offsets[1:-1])
            ],
            "decoded": broadcast_codec.value.decode(encoded),
        }

    schema = "doc_id long, packed_ids binary, decoded string"
    return map_text_chunks(documents(docs), round_trip, schema, ENCODING_CHUNK_BYTES)


def _gather_and_concat(
    lists: pa.ListArray, indices, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by each row of the ragged array ``indices``."""
    gathered = lists.take(indices)
    return to_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def _build_merge_table(model: dict) -> MergeTable:
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    byte_to_char = {
        byte: chr(codepoint) for codepoint, byte in _CODEPOINT_TO_BYTE.items()
    }
    alphabet = [byte_to_char.get(byte, chr(byte)) for byte in range(256)]
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    # Build each token's bytes from its parts, since the suffix can also appear literally in text.
    token_bytes = {
        char + ending: _token_to_bytes(char)
        for char in alphabet
        for ending in ("", suffix)
    }
    for left, right in sorted(pairs, key=lambda pair: len(pair[0] + pair[1])):
        token_bytes[left + right] = token_bytes[left] + token_bytes[right]
    return MergeTable(
        [vocab[char] for char in alphabet],
        [vocab[char + suffix] for char in alphabet],
        {(vocab[left], vocab[right]): vocab[left + right] for left, right in pairs},
        list(token_bytes.values()),
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
        or (spec["decoder"] is not None and spec["decoder"]["type"] != "ByteLevel")
        or any(model.get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE tokenizers with plain special tokens are supported"
        )
