"""Spark session creation, default job settings and temporary setting overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# Let AQE split skewed join partitions at runtime, even if that requires an extra shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Per-file overhead dominates when writing many small files, so spread the write across all cores.
MANY_FILES_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    **SKEW_SETTINGS,
    # Prefer a shuffled hash join to sort-merge if all partitions are within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming and iterative jobs rerun plans whose classes overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of an expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, setting name) to the original value, followed by the active overrides in order.
_setting_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_setting_overrides_lock = threading.Lock()


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``DEFAULT_SETTINGS``, extended or overridden by ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap partition discovery parallelism to avoid one task per directory."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to a session, restoring the previous values on exit.

    Contexts may overlap across threads; the original value is restored when the last one exits.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, value))
        yield


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    override_token = object()
    with _setting_overrides_lock:
        values = _setting_overrides.get((spark, name)) or {
            None: spark.conf.get(name, None)
        }
        spark.conf.set(name, value)
        _setting_overrides[spark, name] = values | {override_token: value}
    try:
        yield
    finally:
        with _setting_overrides_lock:
            values = _setting_overrides.pop((spark, name))
            del values[override_token]
            if len(values) > 1:
                _setting_overrides[spark, name] = values
            if (value_to_restore := next(reversed(values.values()))) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value_to_restore)
