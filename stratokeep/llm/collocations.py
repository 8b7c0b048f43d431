"""Collocation mining: find phrases whose words occur together far more often than separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    make_valid_utf8,
    size,
    struct,
    when,
)

from stratokeep.llm.ngram_counts import NgramCounts, PartitionSizes, count_ngrams
from stratokeep.llm.rows import documents
from stratokeep.operators.keyed import aggregate_by, join_on, with_position
from stratokeep.operators.salting import HotKeys
from stratokeep.storage import ScratchTables, materialize

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    *,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    top: int = 2000,
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Return the ``top`` phrases per language as lang, rank, phrase, a, l, r, n and score.

    Texts are ASCII-lowercased, split into segments on ``.,;:!?`` and line breaks, then into words
    on spaces and tabs. ``n`` is the language's total word count. A candidate is an n-gram of two to
    ``max_words`` words that occurs ``a >= min_count`` times within segments, including overlaps.
    Each split of a candidate gives two subphrases with counts ``l`` and ``r``, and scores exactly
    ``10**6 * a * a // (l * r)``. The lowest-scoring split is used, taking the first on a tie. A
    candidate is dropped if a longer one containing it has at least ``nested_percent`` percent of
    its count. Equal scores are ranked by ``a`` descending, then by phrase in byte order.

    Null ``lang`` defaults to 'und' and null text is treated as empty. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored regardless of name.
    Identical texts with different ids are all counted. The result is empty if there are no
    documents or candidates. Texts are never truncated; one that exceeds the block size needs about
    25 times its size in worker memory.
    """
    if max_words < 2 or min_count < 1 or top < 1:
        raise ValueError(
            "max_words must be at least 2, and min_count and top at least 1"
        )
    lang = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    with ScratchTables(docs.sparkSession, "collocations") as scratch:
        counts = count_ngrams(
            scratch, documents(docs, lang=lang), max_words, min_count, sizes
        )
        subphrases = scratch.table(_join_subphrase_counts(counts, max_words), "parts")
        nested = subphrases.filter(
            (size("part") > 1)
            & (100 * _to_decimal("a") >= nested_percent * _to_decimal("count"))
        )
        nested = nested.select(col("part").alias("ids")).distinct()
        phrases = _score_candidates(
            join_on(subphrases, nested, ["ids"], "left_anti"), max_words
        )
        top_phrases = _rank_top_phrases(scratch.table(phrases, "phrases"), top).join(
            counts.totals, "lang"
        )
        columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        return materialize(top_phrases.select(columns), "collocations")


def split_score(a: Column | str, left: Column | str, right: Column | str) -> Column:
    """Compute ``SCORE_SCALE * a * a // (left * right)``, exact for counts of up to 16 digits."""
    return call_function(
        "div",
        SCORE_SCALE * _to_decimal(a) * _to_decimal(a),
        _to_decimal(left) * _to_decimal(right),
    )


def _to_decimal(count: Column | str) -> Column:
    return (col(count) if isinstance(count, str) else count).cast("decimal(38, 0)")


def _join_subphrase_counts(counts: NgramCounts, max_words: int) -> DataFrame:
    """Return a row per candidate and subphrase (``part``), with its ``start`` index and ``count``.

    A subphrase is at least as frequent as its candidate, so its count always exists. Unigram rows
    also have ``word`` and ``lang``. The join is salted because common words cause key skew.
    """
    spans = [
        struct(lit(start).alias("start"), lit(width).alias("width"))
        for width in range(1, max_words)
        for start in range(max_words - width + 1)
    ]
    start = col("start")
    width = col("width")
    length = size("ids")
    subphrases = (
        counts.ngrams.select("ids", col("count").alias("a"), inline(array(*spans)))
        .filter((width < length) & (start + width <= length))
        .select("ids", "a", "start", F.slice("ids", start + 1, width).alias("part"))
    )
    unigrams = counts.words.select(array("id").alias("known"), "count", "word", "lang")
    shorter_ngrams = counts.ngrams.filter(length < max_words).withColumnRenamed(
        "ids", "known"
    )
    count_lookup = unigrams.unionByName(shorter_ngrams, allowMissingColumns=True)
    return HotKeys.find(subphrases, "part").join(
        subphrases, count_lookup, "part", "known", "ids"
    )


def _score_candidates(subphrases: DataFrame, max_words: int) -> DataFrame:
    """Return each candidate's text and its lowest-scoring split's ``score``, ``l`` and ``r``."""
    start = col("start")
    end = col("start") + size("part")

    def get_span_value(
        col_name: str, span_start: int, span_end: Column | int
    ) -> Column:
        return F.max(when((start == span_start) & (end == span_end), col(col_name)))

    def score_split_at(position: int) -> Column:
        left = get_span_value("count", 0, position)
        right = get_span_value("count", position, size("ids"))
        fields = split_score("a", left, right).alias("score"), lit(position).alias(
            "place"
        )
        return when(
            right.isNotNull(), struct(*fields, left.alias("l"), right.alias("r"))
        )

    words = [
        get_span_value("word", position, position + 1) for position in range(max_words)
    ]
    return aggregate_by(
        subphrases,
        ["ids", "a"],
        F.max("lang").alias("lang"),
        concat_ws(" ", *words).alias("phrase"),
        array_min(array(*map(score_split_at, range(1, max_words)))).alias("cut"),
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _rank_top_phrases(phrases: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` phrases per language, distributing each ranking across tasks."""
    phrases = phrases.withColumn("order", struct(-col("score"), -col("a"), "phrase"))
    ranked = with_position(phrases, "lang", "order", "rank").withColumn(
        "rank", col("rank") + 1
    )
    return ranked.filter(col("rank") <= top)
