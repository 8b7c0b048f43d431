"""Prefix and substring matching implemented as equi-joins to avoid cross joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    left,
    lit,
    sequence,
    substring,
    when,
)

from stratokeep.operators.keyed import aggregate_by
from stratokeep.storage import materialize, observe_metrics

_SELECTIVE_ANCHOR_LENGTH = 4


def get_min_by_prefix(names: DataFrame) -> DataFrame:
    """Return the minimum string (``smallest``) for each ``prefix`` in a single-column DataFrame."""
    name = col("name")
    prefixes = (
        names.toDF("name")
        .select(name, explode(sequence(lit(0), F.length(name))).alias("size"))
        .select(name, left(name, col("size")).alias("prefix"))
    )
    return aggregate_by(prefixes, ["prefix"], F.min(name).alias("smallest"))


def join_on_substring(
    texts: DataFrame, text_col: str, terms: DataFrame, term_col: str
) -> DataFrame:
    """Join distinct ``texts`` to ``terms`` where a non-empty ``term_col`` occurs in ``text_col``.

    Each position in a text is first joined on an anchor: a term prefix as long as the shortest
    term. A match gives the lengths of the terms with that prefix, and only substrings of those
    lengths are joined to the terms. Cost scales with total text length and the number of matches
    rather than with the Cartesian product. Very short terms use a separate anchor length so that
    the anchors of longer terms stay selective.
    """
    term_length = F.length(term_col)
    is_short = term_length < _SELECTIVE_ANCHOR_LENGTH
    terms, min_lengths = observe_metrics(
        terms.filter(col(term_col) != ""),
        short=F.min(when(is_short, term_length)),
        other=F.min(when(~is_short, term_length)),
    )
    terms = materialize(terms, "terms")
    anchor_lengths = sorted(filter(None, min_lengths.get.values())) or [1]

    anchor = substring(
        term_col, 1, when(is_short, anchor_lengths[0]).otherwise(anchor_lengths[-1])
    )
    anchors = terms.select(
        anchor.alias("_anchor"), term_length.alias("_length")
    ).distinct()
    start_positions = sequence(lit(1), F.length(text_col) - anchor_lengths[0] + 1)
    candidate_anchors = array(
        *[substring(text_col, col("_start"), length) for length in anchor_lengths]
    )
    return (
        texts.filter(F.length(text_col) >= anchor_lengths[0])
        .withColumn("_start", explode(start_positions))
        .withColumn("_anchor", explode(candidate_anchors))
        .join(anchors, "_anchor")
        .select(
            *texts.columns,
            substring(text_col, col("_start"), col("_length")).alias(term_col)
        )
        .join(terms, term_col)
        .distinct()
    )
