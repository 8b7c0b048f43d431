"""Shared streaming setup: file source, checkpointing and a disk-backed state store."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from stratokeep.session import changed_settings

# Late events must never be dropped, so state grows with the log and must be kept off-heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader, limited to ``files_per_batch`` files per micro-batch if set."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    interval: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``output_dir`` and resumes from that checkpoint.

    With a trigger ``interval`` such as '1 minute', the query runs indefinitely; otherwise it
    processes the available files and stops. ``state_partitions`` defaults to the session's shuffle
    partition count and cannot be changed after the first run.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{output_dir}/progress"
    )
    settings = {
        name: spark.conf.get(name, value)
        for name, value in _STATE_STORE_SETTINGS.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    # The query copies the session configuration at startup, so the overrides can then be reverted.
    with changed_settings(spark, settings):
        return writer.start()
