"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
Every stage except the last returns document rows and preserves the input columns, whatever their
names. All stages drop rows with a null id, deduplicate by id, treat null text as empty and return
no rows for empty input. Texts are never split or truncated for processing, so a worker needs
memory of a few tens of times the size of the longest text.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stratokeep.llm import queries
from stratokeep.llm.exact_dedup import deduplicate
from stratokeep.llm.jaccard import jaccard_components
from stratokeep.llm.packing import pack_sequences
from stratokeep.llm.rows import deduplicate_by_key
from stratokeep.llm.secret_scan import find_secrets, redact
from stratokeep.llm.sharding import assign_shards, generate_shard_names, write_shards
from stratokeep.session import build_session
from stratokeep.sinks.runs import Run
from stratokeep.storage import ScratchTables, materialize


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier, or all of them if there are no labels."""
    docs = deduplicate_by_key(docs)
    return docs.filter(
        queries.default_quality_score(docs, sf_dir) >= queries.QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the highest id."""
    return _exclude_duplicates(docs, deduplicate(docs).filter(~col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each connected component."""
    components = jaccard_components(docs, count_links=False)
    return _exclude_duplicates(
        docs, components.filter(col("doc_id") != col("component_id"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and copied example keys without dropping any documents."""
    return redact(docs, find_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality", drop_poor_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet for the next."""
    last_name, last_stage = STAGES[-1]
    with ScratchTables(spark, "pipeline") as scratch:
        docs = _clean_documents(spark, sf_dir, scratch)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def publish_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Publish the cleaned ``documents`` and their token id ``sequences``, one folder per shard."""
    pack_args = (
        queries.load_default_codec(),
        queries.SEQUENCE_TOKENS,
        queries.END_OF_DOCUMENT_ID,
    )
    with ScratchTables(spark, "pipeline") as scratch, Run(spark, output_dir) as output:
        docs = output.table("documents", _clean_documents(spark, sf_dir, scratch))
        sequences = pack_sequences(docs, *pack_args)
        shards = generate_shard_names(queries.NUM_SHARDS)
        sharded = assign_shards(sequences, shards, key="sequence_id")
        write_shards(sharded, output.path("sequences"), key="sequence_id")


def _clean_documents(
    spark: SparkSession, sf_dir: str, scratch: ScratchTables
) -> DataFrame:
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_tables = []
    for name, stage in STAGES[:-1]:
        docs = scratch.table(stage(spark, docs, sf_dir), name)
        scratch.release(*previous_tables)
        previous_tables = [docs]
    return docs


def _exclude_duplicates(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove duplicates with an anti join on their materialized ids.

    Duplicates are a minority, so no text is shuffled as long as their ids can be broadcast.
    """
    docs = deduplicate_by_key(docs)
    ids = materialize(duplicates.select("doc_id"), "dropped")
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds the documents and their labels"
    )
    parser.add_argument("output_dir", help="where the run's folder is published")
    arguments = parser.parse_args()
    publish_corpus(
        build_session("corpus pipeline"), arguments.data_dir, arguments.output_dir
    )
