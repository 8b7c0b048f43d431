"""Helpers for running vectorized code on bounded-size Arrow batches inside Spark tasks."""

import ctypes
import io
import sys
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratokeep.llm.arrays import find_run_starts
from stratokeep.storage import Folder, new_folder

CHUNK_BYTES = 2 << 20

type Batches = Iterable[pa.RecordBatch]
type Columns = dict[str, pa.Array | np.ndarray | list]

_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    if spark.sparkContext in _contexts_with_package:
        return
    package = Path(__file__).resolve().parents[1]
    # If the package was imported from an archive, --py-files has already distributed it.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(package.parent)), source.read_bytes()
                )
        folder = Folder(spark, new_folder(spark, "package"))
        name = f"{package.name}-tasks.zip"
        folder.write_bytes(name, buffer.getvalue())
        folder.system.deleteOnExit(folder.root)
        spark.sparkContext.addPyFile(folder.path(name).toUri().toString())
    _contexts_with_package.add(spark.sparkContext)


def release_memory() -> None:
    """Release unused allocator memory to the operating system.

    Spark keeps idle Python workers alive. Their allocators would otherwise retain the peak memory
    of any task while later stages fill the executor heap.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        trim(0)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches and cast its named columns to ``schema``."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    def process_and_release(batches: Batches) -> Batches:
        yield from process_partition(batches)
        release_memory()

    return df.mapInArrow(process_and_release, schema)


def map_columns(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF. Call ``ship_package`` first."""

    def run(*arrays: pa.Array) -> pa.Array:
        result = func(*arrays)
        release_memory()
        return result

    return arrow_udf(run, result_type)(*columns)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows containing about ``chunk_bytes`` of ``text``."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each batch of complete groups and the group offsets within it.

    Unlike ``applyInArrow``, this batches small groups into one call. Keys must be non-null
    integers, and the caller is responsible for bounding the group size.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            starts = find_run_starts(*(batch[key].to_numpy() for key in keys))
            if len(starts) > 1:
                yield from func(batch[: starts[-1]], starts)
            if len(starts):
                pending_group = batch[starts[-1] :]
        if pending_group is not None:
            yield from func(pending_group, np.array([0, len(pending_group)]))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries; a chunk exceeds ``chunk_bytes`` by at most one text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        for start, end in pairwise([*find_run_starts(ends // chunk_bytes), len(batch)]):
            yield batch[start:end]
