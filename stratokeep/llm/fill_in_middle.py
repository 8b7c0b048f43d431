"""Fill-in-the-middle (FIM): move a random span of each text to the end to train for infilling.

Each document is represented as a piece table over its text and a sentinel buffer. Its descriptor is
split at two offsets and the resulting descriptors are permuted according to the FIM form. The
inverse permutation restores the original text.
"""

from dataclasses import dataclass
from itertools import accumulate, permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    conv,
    greatest,
    least,
    length,
    lit,
    octet_length,
    sha2,
    substring,
    substring_index,
    when,
)

from stratokeep.functions.text import contains_any
from stratokeep.llm import piece_table
from stratokeep.llm.batches import ship_package
from stratokeep.llm.rows import documents, sanitize_text

PLAIN = "plain"
# Segment order for each form: prefix (0), middle (1) and suffix (2).
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for the FIM transform. Sampling is deterministic given ``seed`` and a doc_id.

    ``percent`` of the documents are transformed, and ``suffix_first_percent`` of those use the
    'spm' form instead of 'psm'. The ``sentinels`` precede the prefix, middle and suffix,
    respectively. No sentinel may contain another or end with the start of any sentinel, since
    parsing the output would then be ambiguous.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        nested = any(left in right for left, right in permutations(self.sentinels, 2))
        overlapping = any(
            right.startswith(left[start:])
            for left, right in product(self.sentinels, repeat=2)
            for start in range(1, len(left))
        )
        if len(self.sentinels) != 3 or nested or overlapping:
            raise ValueError(
                f"need three sentinels that cannot overlap; got {self.sentinels}"
            )

    @property
    def buffer(self) -> bytes:
        """The byte buffer referenced by the sentinel descriptors."""
        return "".join(self.sentinels).encode()

    @property
    def lengths(self) -> list[int]:
        """The length of each sentinel in bytes."""
        return [len(sentinel.encode()) for sentinel in self.sentinels]


def apply_infilling(
    docs_df: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transform to each document.

    Returns doc_id, text, n, form, prefix_chars, middle_chars, pieces and output.

    A text of ``n`` code points is split at two uniformly sampled positions; equal positions produce
    an empty middle. ``pieces`` is the piece table for ``output``. Texts that are empty, contain a
    sentinel or are not sampled pass through unchanged, with form 'plain' and null segment lengths.

    Null texts are treated as empty. Rows with a null id are dropped, rows with the same id are
    deduplicated by keeping the maximum text, and other columns are ignored regardless of name.
    Empty input produces empty output. Texts of any length are processed in full, using a few times
    their size in memory.
    """
    text = col("text")
    n = col("n")
    form = col("form")
    seeded_hash = sha2(
        concat(lit(f"{config.seed}:"), col("doc_id").cast("string")), 256
    )
    df = documents(docs_df).withColumns(
        {"n": length(text).cast("long"), "draws": seeded_hash}
    )
    first_split_hash, second_split_hash, sample_hash, form_hash = (
        conv(substring("draws", start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    )
    split_points = first_split_hash % (n + 1), second_split_hash % (n + 1)
    is_plain = (
        (n == 0)
        | (sample_hash % 100 >= config.percent)
        | contains_any(text, config.sentinels)
    )
    is_suffix_first = form_hash % 100 < config.suffix_first_percent
    df = df.withColumn(
        "form", when(is_plain, PLAIN).when(is_suffix_first, "spm").otherwise("psm")
    )
    df = df.withColumns(
        {
            "prefix_chars": when(form != PLAIN, least(*split_points)),
            "middle_chars": when(
                form != PLAIN, F.abs(split_points[0] - split_points[1])
            ),
            "middle_start": octet_length(
                F.left(text, least(*split_points).cast("int"))
            ),
            "middle_end": octet_length(
                F.left(text, greatest(*split_points).cast("int"))
            ),
        }
    )

    text_piece = piece_table.whole(text)
    segments = piece_table.split(text_piece, col("middle_start"), col("middle_end"))
    buffer_piece = piece_table.piece_descriptor(0, len(config.buffer), added=True)
    sentinels = piece_table.split(
        buffer_piece, *map(lit, accumulate(config.lengths[:-1]))
    )
    tagged_segments = [
        array(sentinel, segment)
        for sentinel, segment in zip(sentinels, segments, strict=True)
    ]
    pieces = when(form == PLAIN, array(text_piece))
    for name, permutation in FORMS.items():
        pieces = pieces.when(
            form == name,
            concat(*piece_table.permute_pieces(tagged_segments, permutation)),
        )
    df = df.withColumn("pieces", pieces).drop("draws", "middle_start", "middle_end")
    return df.withColumn(
        "output", piece_table.assemble_text(col("pieces"), text, config.buffer)
    )


def build_inverse_piece_table(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Build the piece table that restores the original text from just ``output`` and ``form``.

    Returns null if the form is unknown or the output lacks the sentinels in that form's order.
    """
    output_piece = piece_table.whole(output)
    lengths = config.lengths
    starts = [
        octet_length(substring_index(output, sentinel, 1))
        for sentinel in config.sentinels
    ]
    pieces = when(form == PLAIN, array(output_piece))
    for name, permutation in FORMS.items():
        split_points = [
            offset
            for index in permutation
            for offset in (starts[index], starts[index] + lengths[index])
        ]
        segments = piece_table.split(output_piece, *split_points)[2::2]
        first_start, second_start, third_start = split_points[::2]
        is_valid = (
            (first_start == 0)
            & (second_start < third_start)
            & (third_start < output_piece["length"])
        )
        restored = array(
            *piece_table.permute_pieces(
                segments, piece_table.invert_permutation(permutation)
            )
        )
        pieces = pieces.when((form == name) & is_valid, restored)
    return pieces


def restore(df: DataFrame, config: InfillingConfig = InfillingConfig()) -> DataFrame:
    """Add or replace ``restored``, the original text reconstructed from ``output`` and ``form``.

    A null output is treated as empty. ``restored`` is null where ``build_inverse_piece_table``
    returns null. All rows and all other columns are preserved.
    """
    output = sanitize_text("output")
    pieces = build_inverse_piece_table(output, col("form"), config)
    restored = when(
        pieces.isNotNull(), piece_table.assemble_text(pieces, output, config.buffer)
    )
    return df.withColumn("restored", restored)


def with_digests(
    transformed_df: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add ``output_sha256`` and round-trip ``restored_sha256`` to ``apply_infilling`` results."""
    ship_package(transformed_df.sparkSession)
    output, buffer = col("output"), config.buffer
    inverse_pieces = build_inverse_piece_table(output, col("form"), config)
    return transformed_df.withColumns(
        {
            "output_sha256": piece_table.sha256(col("pieces"), col("text"), buffer),
            "restored_sha256": piece_table.sha256(inverse_pieces, output, buffer),
        }
    )
