"""Extract the main text of web pages using wrappers (page templates) inferred per host.

Wrappers can be aligned just like pages, so a host's pages never need to be collected in one place.
Each task merges its pages that share a skeleton, and the partial wrappers are then aligned in a
tree reduction with a fixed fan-in. The alignment order depends only on the skeletons, so the result
is independent of the input partitioning.

A wrapper that reaches its size limit leaves the reduction and becomes an additional wrapper for its
host, so every page contributes to exactly one wrapper. Pages of the same family are merged first
to keep their statistics in the same wrapper.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from stratokeep.llm.batches import (
    Batches,
    Columns,
    map_columns,
    map_partitions,
    map_text_chunks,
    ship_package,
)
from stratokeep.llm.main_text import extract_article_text
from stratokeep.llm.markup import parse_page
from stratokeep.llm.rows import sanitize_text
from stratokeep.llm.wrappers import Node, generalize
from stratokeep.storage import ScratchTables, materialize

# Buckets for a host's families, and for each family's skeletons, at the first merge level.
_NUM_BUCKETS = 4096
_FAN_IN = 64
_MERGE_LEVELS = 5
# An element found on fewer pages, such as one named after a page's slug, cannot define a family.
_MIN_PAGES_PER_FAMILY = 3
_PARTIAL_WRAPPERS_SCHEMA = (
    "host string, layout long, pages long, largest long, wrapper string"
)
_HOST_PATTERN = r"\A\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"


def infer_wrappers(pages: DataFrame, *, max_nodes: int = 2000) -> DataFrame:
    """Infer and materialize wrappers from the pages' ``html`` for each ``host`` in their ``url``.

    A wrapper may have up to ``max_nodes`` more nodes than its largest page; any overflow goes into
    an additional wrapper. Returns one row per wrapper with its ``layout``, number of ``pages`` and
    serialized ``wrapper``. Hosts with multiple wrappers also get one row per ``skeleton``, mapping
    it to the ``layout`` it was merged into.
    """
    host_pages = pages.select(
        _extract_host().alias("host"), sanitize_text("html").alias("text")
    ).dropna()
    with ScratchTables(pages.sparkSession, "wrappers") as scratch:
        schema = f"{_PARTIAL_WRAPPERS_SCHEMA}, paths array<long>"
        skeletons = scratch.table(
            map_text_chunks(host_pages, _build_skeleton_wrappers, schema, 8 << 20),
            "skeletons",
        )
        active_wrappers, levels = _assign_buckets(skeletons), []
        for _ in range(_MERGE_LEVELS):
            partitioned = active_wrappers.repartition("host", "lane")
            ordered = partitioned.sortWithinPartitions(
                "host", "lane", "family", "layout"
            )
            schema = (
                f"{_PARTIAL_WRAPPERS_SCHEMA}, family long, lane long, merged_into long"
            )
            aligned = map_partitions(
                ordered, partial(_align_buckets, max_nodes), schema
            )
            levels.append(scratch.table(aligned, "level"))
            active_wrappers = levels[-1].dropna(subset="lane")

        all_levels = reduce(DataFrame.union, levels)
        full_wrappers = all_levels.filter(
            col("lane").isNull() & col("wrapper").isNotNull()
        )
        null_skeleton = lit(None).cast("long").alias("skeleton")
        wrappers = active_wrappers.union(full_wrappers).select(
            "host", "layout", "pages", "wrapper", null_skeleton
        )
        if full_wrappers.count():
            skeleton_layouts = _resolve_layouts(
                skeletons.join(full_wrappers, "host", "left_semi"), levels
            )
            wrappers = wrappers.unionByName(skeleton_layouts, allowMissingColumns=True)
        return materialize(wrappers, "wrappers")


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    *,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``n_chars`` for each row of ``pages``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. By default, ``wrappers`` is inferred from the input pages.
    Wrappers are broadcast up to a size of ``broadcast_bytes``; above that, a shuffle join is used.
    Each page uses the wrapper its skeleton was merged into, falling back to the host's wrapper
    with the most pages.

    Null or empty HTML, or HTML without an article, yields an empty string. A page with no known
    host is extracted using only its own structure. Every input row produces one output row, even
    with a null or duplicate id, and other columns are ignored. Pages are never truncated by length
    or depth; a worker holds the whole tree in memory, at a few hundred bytes per element.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    stored_wrappers = wrappers.dropna(subset="wrapper").drop("skeleton")
    skeleton_layouts = wrappers.dropna(subset="skeleton").select(
        "host", "skeleton", "layout"
    )
    default_layouts = stored_wrappers.groupBy("host").agg(
        F.max(struct("pages", "layout"))["layout"].alias("usual")
    )
    key_bytes = octet_length("host") + 16
    wrapper_bytes, default_bytes, skeleton_bytes = wrappers.agg(
        F.sum(key_bytes + octet_length("wrapper")),
        *[
            F.sum(when(col(name).isNotNull(), key_bytes))
            for name in ("wrapper", "skeleton")
        ],
    ).first()

    def broadcast_if_small(df: DataFrame, size_bytes: int | None) -> DataFrame:
        return broadcast(df) if (size_bytes or 0) <= broadcast_bytes else df

    # Salt missing hosts with join keys that match nothing, to avoid skew from a single hot key.
    salted_host = concat(lit("/"), xxhash64("page_id", "url"))
    df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce(_extract_host(), salted_host).alias("host"),
        sanitize_text("html").alias("text"),
    )
    df, layout = df.join(
        broadcast_if_small(default_layouts, default_bytes), "host", "left"
    ), col("usual")
    if skeleton_bytes:
        ship_package(pages.sparkSession)
        multi_wrapper_hosts = skeleton_layouts.select(
            "host", lit(True).alias("divided")
        ).distinct()
        df = df.join(
            broadcast_if_small(multi_wrapper_hosts, min(default_bytes, skeleton_bytes)),
            "host",
            "left",
        )
        skeleton = map_columns(
            _hash_skeletons, "long", when(col("divided"), col("text"))
        )
        df = df.withColumn("skeleton", skeleton)
        df = df.join(
            broadcast_if_small(skeleton_layouts, skeleton_bytes),
            ["host", "skeleton"],
            "left",
        )
        layout = coalesce("layout", "usual")
    df = df.select("page_id", "url", "host", "text", layout.alias("layout"))
    df = df.join(
        broadcast_if_small(stored_wrappers.drop("pages"), wrapper_bytes),
        ["host", "layout"],
        "left",
    )
    extracted = map_text_chunks(
        df, _extract_chunk_text, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _extract_host() -> Column:
    return nullif(
        regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1), lit("")
    )


def _hash_text(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _hash_skeletons(texts: pa.Array) -> pa.Array:
    pages = (None if html is None else parse_page(html) for html in texts.to_pylist())
    return pa.array(
        [page and _hash_text(page.skeleton()) for page in pages], pa.int64()
    )


def _iter_path_hashes(root: Node) -> Iterator[int]:
    """Yield a hash of the label path from the root to each node."""
    stack = [(root, 0)]
    while stack:
        node, parent_hash = stack.pop()
        yield (
            path_hash := (
                parent_hash if node.is_group else _hash_text(node.label, parent_hash)
            )
        )
        stack += [(child, path_hash) for child in node.parts]


def _build_skeleton_wrappers(chunk: pa.RecordBatch) -> Columns:
    wrappers: dict[tuple[str, int], Node] = {}
    for host, html in zip(chunk["host"].to_pylist(), chunk["text"].to_pylist()):
        page = parse_page(html)
        key = host, _hash_text(page.skeleton())
        wrappers[key] = generalize(wrappers[key], page) if key in wrappers else page
    return {
        "host": [host for host, _ in wrappers],
        "layout": [skeleton for _, skeleton in wrappers],
        "pages": [wrapper.pages for wrapper in wrappers.values()],
        "largest": [wrapper.size() for wrapper in wrappers.values()],
        "wrapper": [wrapper.to_json() for wrapper in wrappers.values()],
        "paths": [
            list(set(_iter_path_hashes(wrapper))) for wrapper in wrappers.values()
        ],
    }


def _assign_buckets(skeletons: DataFrame) -> DataFrame:
    """Add each skeleton's ``family`` (its rarest path shared by enough pages) and bucket (``lane``)."""
    paths = skeletons.select("host", "layout", "pages", explode("paths").alias("path"))
    path_counts = paths.groupBy("host", "path").agg(F.sum("pages").alias("users"))
    shared_paths = paths.join(
        path_counts.filter(col("users") >= _MIN_PAGES_PER_FAMILY), ["host", "path"]
    )
    rarest_path = F.min(struct("users", "path"))["path"].alias("family")
    families = shared_paths.groupBy("host", "layout").agg(rarest_path)
    with_family = (
        skeletons.drop("paths")
        .join(families, ["host", "layout"], "left")
        .fillna(0, "family")
    )
    return with_family.withColumn(
        "lane",
        col("family") % _NUM_BUCKETS * _NUM_BUCKETS + col("layout") % _NUM_BUCKETS,
    )


class _PartialWrapper(NamedTuple):
    """A partially merged wrapper, identified by its first skeleton, with the size of its largest page."""

    layout: int
    family: int
    largest: int
    node: Node


def _align_buckets(max_nodes: int, batches: Batches) -> Iterator[Columns]:
    rows = (row for batch in batches for row in batch.to_pylist())
    buffer, buffer_bytes = [], 0
    for (host, bucket), group in groupby(rows, itemgetter("host", "lane")):
        for row in _align_bucket(max_nodes, host, bucket, group):
            if buffer_bytes > 1 << 20:
                yield _rows_to_columns(buffer)
                buffer, buffer_bytes = [], 0
            buffer.append(row)
            buffer_bytes += 64 + len(row["wrapper"] or "")
    if buffer:
        yield _rows_to_columns(buffer)


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _align_bucket(
    max_nodes: int, host: str, bucket: int, rows: Iterable[dict]
) -> Iterator[dict]:
    """Merge the wrappers in a bucket and yield one row per layout.

    A row has ``merged_into`` set if it was merged into another layout, ``lane`` set if it continues
    to the next level, or neither if its wrapper is full.
    """

    def merge_layout_rows(layout_rows: Iterator[dict]) -> _PartialWrapper:
        first_row = next(layout_rows)
        remaining_nodes = (Node.from_json(row["wrapper"]) for row in layout_rows)
        node = reduce(generalize, remaining_nodes, Node.from_json(first_row["wrapper"]))
        return _PartialWrapper(
            first_row["layout"], first_row["family"], first_row["largest"], node
        )

    def build_row(
        wrapper: _PartialWrapper,
        next_bucket: int | None = None,
        merged_into: int | None = None,
    ) -> dict:
        return {
            "host": host,
            "layout": wrapper.layout,
            "pages": wrapper.node.pages,
            "largest": wrapper.largest,
            "wrapper": wrapper.node.to_json() if merged_into is None else None,
            "family": wrapper.family,
            "lane": next_bucket,
            "merged_into": merged_into,
        }

    candidates = (
        merge_layout_rows(layout_rows)
        for _, layout_rows in groupby(rows, itemgetter("layout"))
    )
    active = next(candidates)
    for candidate in candidates:
        merged = generalize(active.node, candidate.node)
        max_page_size = max(active.largest, candidate.largest)
        if merged.size() <= max_page_size + max_nodes:
            yield build_row(candidate, merged_into=active.layout)
            active = active._replace(largest=max_page_size, node=merged)
        else:
            # Keep merging into the wrapper with fewer pages, since it benefits most from more samples.
            active, finalized = sorted(
                [active, candidate], key=lambda wrapper: wrapper.node.pages
            )
            yield build_row(finalized)
    yield build_row(active, next_bucket=bucket // _FAN_IN)


def _resolve_layouts(skeletons: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Map each ``skeleton`` to its final ``layout`` by following the merges at each level."""
    skeleton_layouts = skeletons.select(
        "host", "layout", col("layout").alias("skeleton")
    ).distinct()
    for level in levels:
        merges = level.select("host", "layout", "merged_into").dropna()
        layout = coalesce("merged_into", "layout").alias("layout")
        skeleton_layouts = skeleton_layouts.join(
            merges, ["host", "layout"], "left"
        ).select("host", layout, "skeleton")
    return skeleton_layouts


def _extract_chunk_text(chunk: pa.RecordBatch) -> Columns:
    parse_wrapper = lru_cache(maxsize=64)(Node.from_json)

    def extract_text(html: str, wrapper_json: str | None) -> str:
        page = parse_page(html)
        return extract_article_text(
            generalize(parse_wrapper(wrapper_json), page) if wrapper_json else page
        )

    texts = list(
        map(extract_text, chunk["text"].to_pylist(), chunk["wrapper"].to_pylist())
    )
    return {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}
