"""Helpers for extracting scan and shuffle metrics from executed physical plans."""

from pyspark.sql import DataFrame


def get_executed_plan(df: DataFrame):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    plan = execution.executedPlan()
    return plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def get_shuffle_read_sizes(node) -> list[list[int]]:
    """Return the bytes read per task for each shuffle under a plan node."""
    if node.nodeName() == "AQEShuffleRead" and node.hasSkewedPartition():
        sizes = [spec.dataSize() for spec in elements(node.partitionSpecs())]
        sizes = [size if isinstance(size, int) else size.get() for size in sizes]
        return [sizes, *get_shuffle_read_sizes(node.child().plan())]
    if node.nodeName() == "ShuffleQueryStage":
        return [
            list(node.mapStats().get().bytesByPartitionId()),
            *get_shuffle_read_sizes(node.plan()),
        ]
    if node.nodeName().endswith("QueryStage"):
        return get_shuffle_read_sizes(node.plan())
    return [
        sizes
        for child in elements(node.children())
        for sizes in get_shuffle_read_sizes(child)
    ]


def elements(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def shuffled_rows(node) -> int:
    """Return the total number of shuffle records written under a plan node."""
    metric = (
        node.metrics().get("shuffleRecordsWritten")
        if node.nodeName() == "Exchange"
        else None
    )
    children = (
        [node.plan()]
        if node.nodeName().endswith("QueryStage")
        else elements(node.children())
    )
    return (metric.get().value() if metric else 0) + sum(map(shuffled_rows, children))


def scanned_rows(node) -> int:
    if node.nodeName().startswith("Scan parquet"):
        return node.metrics().apply("numOutputRows").value()
    is_query_stage = node.nodeName().endswith("QueryStage")
    return sum(
        map(
            scanned_rows, [node.plan()] if is_query_stage else elements(node.children())
        )
    )
