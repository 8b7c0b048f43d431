"""Secret scanning that rates candidates using corpus-wide ownership counts.

Regexes find candidates, whose values leave the task only as hashes. Distinct owners and
repositories are counted per hash. A value shared by many owners is a copied ``example``; a
high-entropy value with few owners is ``live``; the rest, such as placeholders, are ``weak``.

Matches of the three fixed rules are always reported with their rating. Any other high-entropy
token is reported, as kind ``owned``, only if it is rated ``live``.
"""

import hashlib
import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from stratokeep.llm.batches import Columns, map_columns, map_text_chunks, ship_package
from stratokeep.llm.rows import documents, deduplicate_by_key, sanitize_text
from stratokeep.storage import materialize

# Maps each kind to (regex that captures the secret, minimum secret length).
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
OWNED = "owned"
SECRET_KINDS = [*RULES, OWNED]

# Replacement text for each rating. No rule matches these masks.
MASKS = {"live": "[SECRET]", "weak": "[SECRET]", "example": "[EXAMPLE]"}

_TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
_LONG_TOKEN = re.compile(f"[{_TOKEN_CHARACTERS}]{{20,}}")
_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in RULES.items()
}
_CANDIDATE_PATTERN = "|".join(
    pattern.pattern for pattern in [*_PATTERNS.values(), _LONG_TOKEN]
)
_CANDIDATES_SCHEMA = """doc_id long, owner string, repository string, kind string, start long, end long,
    match_start long, value_hash binary, looks_random boolean"""
_SPAN_COLUMNS = [
    "doc_id",
    "kind",
    "start",
    "end",
    "value_hash",
    "owners",
    "repositories",
    "rating",
]


def find_secrets(
    docs: DataFrame,
    *,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return one row per span: doc_id, kind, start, end, value_hash, owners, repositories, rating.

    ``start`` and ``end`` delimit the secret itself. A final column, ``match_start``, is the offset
    of the full match: the key name for an 'assign' match, and ``start`` otherwise.

    ``owner`` and ``repository`` are column names. A value is rated an example if it has at least
    ``example_owners`` owners and ``example_repositories`` repositories. Offsets are zero-based,
    end-exclusive and in code points. Only matches of different kinds can overlap.

    Nulls and duplicate ids are handled by ``rows.documents``. Null counts as a distinct owner, and
    as a distinct repository within its owner. Empty texts and tables produce no rows. Other columns
    are ignored, and each text is scanned in full by a single worker regardless of length.
    """
    ownership_cols = {
        "owner": col(owner).cast("string"),
        "repository": col(repository).cast("string"),
    }
    candidates = map_text_chunks(
        documents(docs, **ownership_cols), _scan, _CANDIDATES_SCHEMA
    )
    candidates = materialize(candidates, "secret-candidates")
    is_example = (col("owners") >= example_owners) & (
        col("repositories") >= example_repositories
    )
    rating = (
        when(is_example, "example").when(col("looks_random"), "live").otherwise("weak")
    )
    return (
        candidates.join(
            materialize(_count_owners_and_repositories(candidates), "ownership"),
            "value_hash",
        )
        .withColumn("rating", rating)
        .filter((col("kind") != OWNED) | (col("rating") == "live"))
        .select(*_SPAN_COLUMNS, "match_start")
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by id and mask the spans from ``find_secrets`` in ``text``.

    Overlapping spans share one mask. Texts without spans, including nulls, are unchanged. If
    present, ``n_chars`` is recomputed for redacted texts; all other columns pass through.

    Only texts that match a pattern are shuffled for the join and sent to Python. ``find_secrets``
    cannot produce spans for the rest, so spans from another detector are not applied to them.
    """
    ship_package(docs.sparkSession)
    docs = deduplicate_by_key(docs)
    has_candidate = _may_contain_secret(sanitize_text())
    return docs.filter(~has_candidate).union(
        _redact_rows(docs.filter(has_candidate), spans)
    )


def _may_contain_secret(text: Column) -> Column:
    """Return whether any pattern matches. The long-token pattern also covers access and hex keys."""
    has_assignment = (text.contains(":") | text.contains("=")) & text.rlike(
        RULES["assign"][0]
    )
    # Anchor on the preceding delimiter so the regex tries each word once, not at every character.
    long_token_pattern = f"[^{_TOKEN_CHARACTERS}]{_LONG_TOKEN.pattern}"
    return concat(lit(" "), text).rlike(long_token_pattern) | has_assignment


def _redact_rows(docs: DataFrame, spans: DataFrame) -> DataFrame:
    sorted_spans = sort_array(collect_list(struct("start", "end", "rating")))
    spans_by_doc = spans.groupBy("doc_id").agg(sorted_spans.alias("spans"))
    rows = docs.select("doc_id", struct("*").alias("row"))
    masked = map_columns(_mask_batch, "string", sanitize_text("row.text"), col("spans"))
    redacted_row = col("row").withField("text", col("masked"))
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", length)
    row = when(col("masked").isNull(), col("row")).otherwise(redacted_row)
    joined = rows.join(spans_by_doc, "doc_id", "left").withColumn("masked", masked)
    return joined.select(row.alias("row")).select("row.*")


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Compute exact distinct counts in three stages, each with map-side partial aggregation."""
    ownership = candidates.select("value_hash", "owner", "repository").distinct()
    counts_by_owner = ownership.groupBy("value_hash", "owner").count()
    return counts_by_owner.groupBy("value_hash").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def _matches_any_pattern(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _CANDIDATE_PATTERN)


def _scan(chunk: pa.RecordBatch) -> Columns:
    chunk = chunk.filter(_matches_any_pattern(chunk["text"]))
    candidates = [
        (row_index, kind, match_start, start, end, text[start:end])
        for row_index, text in enumerate(chunk["text"].to_pylist())
        for kind, match_start, start, end in _find_candidates(text)
    ]
    fields = ([span[field] for span in candidates] for field in range(6))
    row_indices, kinds, match_starts, starts, ends, values = fields
    row_indices = pa.array(row_indices, pa.int64())
    return {
        **{
            name: chunk[name].take(row_indices)
            for name in ("doc_id", "owner", "repository")
        },
        "kind": kinds,
        "start": starts,
        "end": ends,
        "match_start": match_starts,
        "value_hash": [hashlib.sha256(value.encode()).digest() for value in values],
        "looks_random": [_has_high_entropy(value) for value in values],
    }


def _find_candidates(text: str) -> Iterator[tuple[str, int, int, int]]:
    covered = bytearray(len(text))
    for kind, (_, min_length) in RULES.items():
        for match in _PATTERNS[kind].finditer(text):
            start, end = match.span(1)
            if end - start >= min_length:
                covered[start:end] = b"\1" * (end - start)
                yield kind, match.start(), start, end
    for match in _LONG_TOKEN.finditer(text):
        if covered.find(1, *match.span()) < 0 and _has_frequent_char_class_changes(
            match[0]
        ):
            yield OWNED, match.start(), *match.span()


def _has_high_entropy(value: str) -> bool:
    """Check for Shannon entropy near or above that of random digits, excluding lowercase words."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    is_lowercase_word = value.isalpha() and value.islower()
    return not is_lowercase_word and entropy >= min(3.0, 0.7 * math.log2(len(value)))


def _has_frequent_char_class_changes(token: str) -> bool:
    """Return whether digits and letter cases alternate more often than in names, paths and dates."""
    classes = [
        "digit" if char.isdigit() else "upper" if char.isupper() else "lower"
        for char in token
        if char.isalnum()
    ]
    transitions = sum(
        pair[0] != pair[1] and pair != ("upper", "lower") for pair in pairwise(classes)
    )
    separators = len(token) - len(classes)
    return (
        "digit" in classes
        and transitions >= 0.25 * len(token)
        and separators <= 0.1 * len(token)
    )


def _mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            _mask_spans(text, doc_spans) if doc_spans else None
            for text, doc_spans in pairs
        ],
        pa.string(),
    )


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], MASKS[span["rating"]]]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
