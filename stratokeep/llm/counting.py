"""Item frequency counts for a corpus, with map-side aggregation before the shuffle."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2

from stratokeep.llm.batches import Batches, Columns, map_partitions, iter_text_chunks

_MAX_BUFFERED_COUNTS = 1 << 20


def count_items(
    texts: DataFrame, count_chunk: Callable[[pa.Array], tuple], item_type: str
) -> DataFrame:
    """Return the total ``count`` per ``item``; ``count_chunk`` computes both for a text chunk."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        buffer: list[pa.Table] = []
        for chunk in iter_text_chunks(batches):
            buffer.append(pa.table(list(count_chunk(chunk["text"])), ["item", "count"]))
            if sum(map(len, buffer)) > 2 * _MAX_BUFFERED_COUNTS:
                buffer = [pa.table(totals := _merge_counts(buffer))]
                if len(buffer[0]) > _MAX_BUFFERED_COUNTS:
                    buffer = []
                    yield totals
        if buffer:
            yield _merge_counts(buffer)

    partial_counts = map_partitions(
        texts.select("text"), count_partition, f"item {item_type}, count long"
    )
    return partial_counts.groupBy("item").agg(F.sum("count").alias("count"))


def select_most_frequent(
    df: DataFrame, max_total_size: int, row_size: Column
) -> DataFrame:
    """Select the highest-``count`` rows whose combined size is at most ``max_total_size``.

    The cutoff comes from a histogram, which avoids a sort and keeps or drops tied rows together.
    """
    bucket = floor(4 * log2("count"))
    histogram = sorted(df.groupBy(bucket).agg(F.sum(row_size)).collect(), reverse=True)
    num_buckets = np.searchsorted(
        np.cumsum([total for _, total in histogram]), max_total_size, "right"
    )
    return (
        df.filter(bucket >= histogram[num_buckets - 1][0])
        if num_buckets
        else df.limit(0)
    )


def _merge_counts(tables: list[pa.Table]) -> Columns:
    groups = pa.concat_tables(tables).group_by("item", use_threads=False)
    totals = groups.aggregate([("count", "sum")])
    return {
        "item": totals["item"].combine_chunks(),
        "count": totals["count_sum"].combine_chunks(),
    }
