"""Standard queries that run each corpus operator over a full table with default settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    length,
    lit,
    lower,
    sha2,
    sort_array,
    struct,
    when,
)

from stratokeep.llm import (
    context_mixing,
    exact_dedup,
    fill_in_middle,
    packing,
    quality,
    secret_scan,
    sharding,
)
from stratokeep.llm.bpe import BytePairCodec, round_trip_documents
from stratokeep.llm.collocations import mine_collocations
from stratokeep.llm.embedding_dedup import near_duplicate_vectors
from stratokeep.llm.html_extraction import extract_main_text
from stratokeep.llm.jaccard import jaccard_components
from stratokeep.llm.rows import is_held_out, deduplicate_by_key
from stratokeep.llm.unigram import unigram_scores
from stratokeep.llm.url_filter import classify_urls, create_rule_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 256
LANGUAGE_MODEL_FOLDS = 10
QUALITY_FOLDS = 5
QUALITY_THRESHOLD = 0.3
# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, pages or embeddings."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the tokenizer from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env var."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return BytePairCodec.from_file(os.path.join(tokenizer_dir, TOKENIZER_FILE))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Split documents into pieces and assign each a position in the default training sequences."""
    codec = load_default_codec()
    pieces = packing.split_into_pieces(
        docs, codec, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, with_ids=False
    )
    return packing.assign_pieces_to_sequences(pieces, SEQUENCE_TOKENS)


def default_quality_score(docs: DataFrame, data_dir: str) -> Column:
    """Train a quality classifier, excluding held-out labels, and return its score column."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        ~is_held_out(QUALITY_FOLDS)
    )
    return quality.quality_score(docs, quality.train_classifier(docs, labels))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and an 80% Jaccard threshold."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the context-mixing model and the unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    mixing_scores = context_mixing.train_and_score(docs, ~held_out)
    scores = unigram_scores(docs, docs.filter(~held_out)).join(
        mixing_scores.drop("bits"), "doc_id"
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "n_bytes",
            "bits_per_byte",
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    docs = deduplicate_by_key(read_table(spark, data_dir, "documents"))
    score = default_quality_score(docs, data_dir).alias("score")
    scored = docs.select("doc_id", is_held_out(QUALITY_FOLDS).alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its training sequence and position in that sequence."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return round_trip_documents(
        read_table(spark, data_dir, "documents"), load_default_codec()
    ).select(
        "doc_id",
        (length("packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts by rule and rating, and serialized full-match spans."""
    docs = read_table(spark, data_dir, "documents")
    kind, rating = col("kind"), col("rating")
    span = struct(
        "match_start",
        array_position(lit(secret_scan.SECRET_KINDS), kind),
        concat_ws(":", "kind", "match_start", "end").alias("label"),
    )

    def format_spans(condition: Column) -> Column:
        return array_join(sort_array(collect_list(when(condition, span)))["label"], ",")

    doc_ids = docs.select("doc_id").dropna().distinct()
    return (
        doc_ids.join(secret_scan.find_secrets(docs), "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *[count_if(kind == name).alias(f"n_{name}") for name in secret_scan.RULES],
            sha2(format_spans(kind != secret_scan.OWNED), 256).alias("base_sha256"),
            format_spans(kind.isNotNull()).alias("spans"),
            count_if(rating == "live").alias("n_live"),
            count_if(rating == "example").alias("n_example"),
        )
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    groups = exact_dedup.deduplicate(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a lookup table slot and a shard."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.assign_shards(docs, sharding.generate_shard_names(NUM_SHARDS))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching URL rule and verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, create_rule_table(spark, URL_RULES)).drop("url")


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling split, format, and output and restored text digests."""
    transformed = fill_in_middle.apply_infilling(
        read_table(spark, data_dir, "documents")
    )
    return fill_in_middle.with_digests(transformed).drop("text", "pieces", "output")
