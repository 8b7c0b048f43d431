"""A Parquet table partitioned by key hash, where a batch rewrites only the affected partitions."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stratokeep.operators.key_filter import should_prefilter
from stratokeep.operators.keyed import last_per_key
from stratokeep.session import MANY_FILES_SETTINGS, changed_settings
from stratokeep.sinks.runs import MARKER, Run, list_finished_runs
from stratokeep.storage import ScratchTables

KEY_BUCKET = "key_bucket"
DEFAULT_KEY_BUCKETS = 16


@dataclass(frozen=True)
class BucketedTable:
    """A table that upserts on non-null ``keys`` into partitions ``key_bucket=0``, ``1``, etc.

    Each batch is written as a run that contains the rewritten partitions for its changed keys and
    records which run now stores each partition. A read is a plain scan of those partitions.

    Without ``order``, a batch replaces all existing rows with matching keys. With it, a batch has
    one row per key, which replaces the existing row only if its ``order`` values are greater.
    ``key_buckets`` defaults to the current bucket count; changing it triggers a full rewrite.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: list[str]
    order: list[str] = field(default_factory=list)
    key_buckets: int | None = None

    def __post_init__(self) -> None:
        if self.key_buckets is not None and self.key_buckets < 1:
            raise ValueError(
                f"a table needs at least one key bucket; got {self.key_buckets}"
            )

    def last_notes(self) -> dict:
        """Return the latest batch's metadata, with its ID under 'batch', or {} if there is none."""
        runs = list_finished_runs(self.spark, self.location)
        return runs[-1].summary(self.spark) if runs else {}

    def history(self, schema: StructType) -> DataFrame:
        """Return one row per committed batch, with the metadata fields listed in ``schema``."""
        marker_paths = [
            f"{run.folder}/{MARKER}"
            for run in list_finished_runs(self.spark, self.location)
        ]
        return self.spark.read.schema(schema).json(marker_paths)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        bucket_runs = self._homes()
        return self._scan(bucket_runs, range(len(bucket_runs)))

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, scanning only their partitions."""
        bucket_runs = self._homes()
        existing_df = self._scan(
            bucket_runs, self._touched(keys_df, len(bucket_runs)) if bucket_runs else []
        )
        return existing_df.join(self._keys_of(keys_df), self.keys, "left_semi")

    def upsert(
        self, changes_df: DataFrame, batch: int, *, anew: bool = False, **metadata
    ) -> bool:
        """Atomically upsert ``changes_df`` and record ``metadata``; ``anew`` overwrites the table.

        The keys of ``changes_df`` are read in an extra pass to find the affected buckets. Batch IDs
        must increase. An already committed batch is skipped, so retrying after a failure is
        idempotent. Returns whether the batch was applied.
        """
        last_metadata = self.last_notes()
        if last_metadata and batch <= last_metadata["batch"]:
            return False
        bucket_runs = self._homes()
        num_buckets = self.key_buckets or len(bucket_runs) or DEFAULT_KEY_BUCKETS
        affected_buckets = range(num_buckets)
        if bucket_runs and not anew:
            if num_buckets == len(bucket_runs):
                affected_buckets = self._touched(changes_df, num_buckets)
            existing_df = (
                self._scan(bucket_runs, affected_buckets)
                if num_buckets == len(bucket_runs)
                else self.read()
            )
            changes_df = self._merged(existing_df, changes_df)
        bucket_runs = [
            None if bucket in affected_buckets else bucket_runs[bucket]
            for bucket in range(num_buckets)
        ]
        bucketed_df = changes_df.withColumn(KEY_BUCKET, self._bucket(num_buckets)).hint(
            "rebalance", KEY_BUCKET
        )
        with Run(self.spark, self.location) as run:
            with changed_settings(bucketed_df.sparkSession, MANY_FILES_SETTINGS):
                run.table("rows", bucketed_df, KEY_BUCKET)
            for bucket in map(int, run.partitions("rows", KEY_BUCKET)):
                if bucket not in affected_buckets:
                    raise RuntimeError(
                        "the keys of a batch changed while it was being applied"
                    )
                bucket_runs[bucket] = run.name
            run.summary.update(metadata, batch=batch, homes=bucket_runs)
        return True

    def revise(
        self,
        incoming_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: int,
        **metadata,
    ) -> bool:
        """Apply ``transform`` to the current rows for the incoming keys and upsert the result.

        ``transform`` must process each key independently and return at least one row per key. It
        receives the full table if ``incoming_df`` affects every bucket and is too large to
        broadcast: every partition is rewritten anyway, and separating the incoming keys from the
        rest would shuffle the table two more times.
        """
        num_buckets = len(self._homes())
        too_large_to_broadcast = should_prefilter(incoming_df)
        if not num_buckets or (
            too_large_to_broadcast
            and len(self._touched(incoming_df, num_buckets)) == num_buckets
        ):
            return self.upsert(transform(self.read()), batch, anew=True, **metadata)
        with ScratchTables(self.spark, "revised") as scratch:
            changes_df = scratch.table(transform(self.rows_of(incoming_df)), "changes")
            return self.upsert(changes_df, batch, **metadata)

    def _homes(self) -> list[str | None]:
        """Return the name of the run that stores each bucket, or None for an empty bucket."""
        metadata = self.last_notes()
        if metadata and "homes" not in metadata:
            raise ValueError(
                f"{self.location} holds no table in key buckets; use another folder"
            )
        return metadata.get("homes", [])

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(num_buckets)).cast("int")

    def _touched(self, df: DataFrame, num_buckets: int) -> set[int]:
        return set(df.agg(collect_set(self._bucket(num_buckets))).first()[0])

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return df.select(self.keys).distinct()

    def _scan(self, homes: list[str | None], buckets: Iterable[int]) -> DataFrame:
        partition_paths = [
            f"{self.location}/{homes[n]}/rows/{KEY_BUCKET}={n}"
            for n in buckets
            if homes[n]
        ]
        return self.spark.read.schema(self.schema).parquet(*partition_paths)

    def _merged(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if self.order:
            return last_per_key(
                existing_df.unionByName(changes_df), self.keys, self.order
            )
        return existing_df.join(
            self._keys_of(changes_df), self.keys, "left_anti"
        ).unionByName(changes_df)
