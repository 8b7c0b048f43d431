"""Piece tables as columns: a text is a list of descriptors over two buffers that never change.

A descriptor has ``added``, which picks the buffer of added strings instead of the row's original
text, and a ``start`` and ``length`` in bytes. Edits touch only descriptors.
"""

import hashlib
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    when,
)

from stratokeep.llm.arrays import from_string_array
from stratokeep.llm.batches import map_columns


def piece_descriptor(
    start: Column | int, length: Column | int, added: Column | bool = False
) -> Column:
    """A stretch of one of the buffers."""
    fields = {"added": added, "start": start, "length": length}
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def whole(original: Column) -> Column:
    """The descriptor of an unedited text."""
    return piece_descriptor(0, octet_length(original))


def split(piece: Column, *cuts: Column) -> list[Column]:
    """The descriptors into which rising byte offsets part one."""
    return [
        piece_descriptor(piece["start"] + start, end - start, piece["added"])
        for start, end in pairwise([lit(0), *cuts, piece["length"]])
    ]


def permute_pieces(pieces: Sequence[Column], order: Sequence[int]) -> list[Column]:
    """The descriptors with the one at ``order[place]`` in each place."""
    return [pieces[source] for source in order]


def invert_permutation(order: Sequence[int]) -> list[int]:
    """The permutation that undoes ``order``."""
    return sorted(range(len(order)), key=order.__getitem__)


def assemble_text(pieces: Column, original: Column, added: bytes) -> Column:
    """The text that a list of descriptors stands for."""

    def content(piece: Column) -> Column:
        buffer = when(piece["added"], lit(added)).otherwise(original.cast("binary"))
        return substring(buffer, piece["start"] + 1, piece["length"]).cast("string")

    return concat_ws("", transform(pieces, content))


def sha256(pieces: Column, original: Column, added: bytes) -> Column:
    """The hexadecimal SHA-256 of that text, which is never put together. Needs ``ship_package``."""
    return map_columns(partial(_stream_hashes, added), "string", pieces, original)


def _stream_hashes(added: bytes, tables: pa.ListArray, originals: pa.Array) -> pa.Array:
    content, offsets = from_string_array(originals)
    content, digests = memoryview(content), []
    for pieces, start in zip(tables.to_pylist(), offsets.tolist()):
        state = hashlib.sha256()
        for piece in pieces:
            buffer = added if piece["added"] else content[start:]
            state.update(buffer[piece["start"] : piece["start"] + piece["length"]])
        digests.append(state.hexdigest())
    return pa.array(digests, pa.string())
