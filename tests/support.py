"""Helpers for building test data and reading results for comparison."""

import csv
import json
from collections import Counter
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratokeep.sinks.runs import get_current_output_dir, list_finished_runs
from stratokeep.sources.schemas import SCHEMAS

SNAPSHOT = "2024-01-20T00:00:00Z"
EARLY = "2024-01-05T08:00:00Z"
BEFORE = "2024-01-19T12:00:00Z"
AFTER = "2024-01-20T00:00:01Z"
LATE = "2024-01-25T09:30:00Z"
CREATED = "Object Created"
DELETED = "Object Deleted"
TAGGED = "Object Tags Added"


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def event(
    key, time, version=None, name=CREATED, sequencer=None, bucket="b", received=None
) -> dict:
    return {
        "bucketname": bucket,
        "key": key,
        "version": version,
        "eventname": name,
        "eventtime": time,
        "sequencer": sequencer,
        "received_at": instant(received or time),
    }


def version(
    key, version_id, time=BEFORE, latest=None, marker=False, bucket="b", size=1
) -> dict:
    return {
        "bucketname": bucket,
        "key": key,
        "version_id": version_id,
        "is_latest": latest,
        "is_delete_marker": marker,
        "last_modified": instant(time),
        "size_bytes": None if marker else size,
    }


def tags(**pairs) -> list[dict]:
    return [{"key": key, "value": value} for key, value in pairs.items()]


def file_lines(kind: str, name: str, lines: list[str], step: int = 1) -> list[dict]:
    return [
        {
            "file_name": f"{kind}/{name}",
            "kind": kind,
            "line_no": 1 + index * step,
            "line": line,
        }
        for index, line in enumerate(lines)
    ]


def page(listing: str, scope_id: str, page_no: int, **body) -> dict:
    return {
        "listing": listing,
        "scope_id": scope_id,
        "page_no": page_no,
        "body": json.dumps(body),
    }


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def write_rows(path: Path, table: str, table_rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(table_rows, _arrow_schema(table)), path)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> None:
    assert set(tables) <= set(SCHEMAS)
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))


def _table_to_multiset(table: pa.Table) -> Counter:
    def normalize_value(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    columns = [column.to_pylist() for column in table.columns]
    return Counter(
        tuple(map(normalize_value, row)) for row in zip(*columns, strict=True)
    )


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the DataFrame's rows as a multiset of tuples."""
    return _table_to_multiset((df.select(*columns) if columns else df).toArrow())


def multiset(*expected: tuple) -> Counter:
    return Counter(expected)


def run_sql(statement: str, data_dir: Path | str) -> tuple[list[str], Counter]:
    """Run a DuckDB query against the lake's tables and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(statement).to_arrow_table()
    return result.column_names, _table_to_multiset(result)


def published(spark: SparkSession, output_dir: str, name: str = "") -> Path:
    """Return the local path of one of a job's currently published outputs."""
    return Path(get_current_output_dir(spark, output_dir), name)


def read_run_summary(spark: SparkSession, output_dir: str) -> dict:
    return list_finished_runs(spark, output_dir)[-1].summary(spark)


def read_published_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(str(published(spark, output_dir, name)))


def list_data_files(path: Path) -> list[Path]:
    """Return a dataset's sorted part files, or ``[path]`` if it is a single file."""
    return [path] if path.is_file() else sorted(path.glob("part-*"))


def read_csv(path: Path, delimiter: str = ",") -> list[tuple]:
    """Read the records of a CSV file or dataset with Python's ``csv`` module."""
    records = []
    for part in list_data_files(path):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += map(tuple, csv.reader(csv_file, delimiter=delimiter))
    return records
