"""Fixtures for the corpus tests: document tables and public tokenizers."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stratokeep.llm.queries import TOKENIZER_FILE, load_default_codec

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """id count size part parcel digest content group_id keep_id kept component_id
    score label metadata row spans masked owner kind start item piece offset host winner"""


@pytest.fixture
def make_docs(spark):
    """Build a DataFrame from texts (assigned IDs from 0) or (doc_id, text[, source]) tuples."""

    def build_docs(items, clashing: bool = False):
        items = [
            item if isinstance(item, tuple) else (i, item)
            for i, item in enumerate(items)
        ]
        records = [
            dict(
                zip(("doc_id", "text", "source"), item),
                n_chars=item[1] and len(item[1]) or None,
            )
            for item in items
        ]
        docs = spark.createDataFrame(
            pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
        ).coalesce(3)
        extra_columns = [f"'x' AS `{name}`" for name in CLASHING_NAMES.split()]
        return docs.selectExpr("*", *extra_columns) if clashing else docs

    return build_docs


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def codec(tokenizer_dir):
    return load_default_codec(str(tokenizer_dir))


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
