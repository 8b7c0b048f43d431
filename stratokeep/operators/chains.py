"""Follow parent links to their roots, for chains of any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from stratokeep.storage import ScratchTables, materialize, observe_metrics

# Number of joins per pass. They use the same lookup table, so its shuffle is reused.
_JUMPS_PER_PASS = 3


def trace_roots(edges: DataFrame) -> DataFrame:
    """Resolve (node, parent) rows, one per node, to (node, root, depth).

    A root is a node whose parent is null, or a parent that has no row. Root and depth are null
    for nodes whose ancestor chain reaches a cycle.

    Uses pointer jumping: each node's furthest known ancestor is replaced with that ancestor's own,
    so the distance covered grows fourfold per pass and a million-edge chain takes ten passes.
    Only unresolved nodes are rejoined and rewritten. Intermediate tables are deleted at the end.
    """
    with ScratchTables(edges.sparkSession, "chains") as scratch:
        return materialize(_resolve_roots(scratch, edges), "roots")


def _resolve_roots(scratch: ScratchTables, edges: DataFrame) -> DataFrame:
    parent, done = col("parent"), col("done")
    paths = scratch.table(edges, "links").select(
        "node",
        coalesce(parent, "node").alias("ancestor"),
        parent.isNotNull().cast("bigint").alias("depth"),
        parent.isNull().alias("done"),
    )
    roots = paths.filter(done)
    resolved = paths.filter("false")
    unresolved = paths.filter(~done)
    stride = 1
    while True:
        lookup = resolved.unionByName(unresolved).toDF(
            "ancestor", "further", "distance", "ends"
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved = _advance_ancestors(unresolved, lookup)
        stride *= _JUMPS_PER_PASS + 1
        unresolved, metrics = observe_metrics(
            unresolved,
            unfinished=count_if(~done),
            deepest=F.max(when(done, col("depth"))),
        )
        paths = scratch.table(unresolved, "walks")
        resolved = resolved.unionByName(paths.filter(done))
        unresolved = paths.filter(~done)
        # All nodes with depth < stride are now resolved. A deeper node would have an ancestor at
        # depth stride - 1; if there is none, every unresolved node leads to a cycle.
        if not metrics.get["unfinished"] or metrics.get["deepest"] != stride - 1:
            break
    return (
        roots.unionByName(resolved)
        .unionByName(unresolved)
        .select(
            "node",
            when(done, col("ancestor")).alias("root"),
            when(done, col("depth")).alias("depth"),
        )
    )


def _advance_ancestors(paths: DataFrame, lookup: DataFrame) -> DataFrame:
    return paths.join(lookup, "ancestor", "left").select(
        "node",
        coalesce("further", "ancestor").alias("ancestor"),
        (col("depth") + coalesce("distance", lit(0))).alias("depth"),
        coalesce("ends", lit(True)).alias("done"),
    )
