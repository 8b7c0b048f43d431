"""Derive the state of recovery tasks from the results reported by batch jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from stratokeep.functions.events import OBJECT_KEY_COLUMNS
from stratokeep.functions.text import null_if_empty, empty_if_null
from stratokeep.operators.keyed import aggregate_by, join_on

SUCCEEDED, FAILED, RETRYABLE, PENDING = STATES = (
    "succeeded",
    "failed",
    "retryable",
    "pending",
)
UNPLANNED = "unplanned"

# These error codes and HTTP statuses are treated as transient, as are all 5xx responses.
_TRANSIENT_ERRORS = [
    "InternalError",
    "RequestTimeout",
    "ServiceUnavailable",
    "SlowDown",
    "TemporaryFailure",
]
_TRANSIENT_STATUS_CODES = [408, 429]
_TASK_KEYS = [*OBJECT_KEY_COLUMNS, "named_version"]


def compute_task_outcomes(
    plan: DataFrame, results: DataFrame, extra_retryable_errors: Sequence[str] = ()
) -> DataFrame:
    """Return the action, bucketname, key, version, state and error_code of each planned task.

    A task is 'succeeded' if any attempt succeeded. Otherwise it is 'failed' if any attempt hit a
    permanent error, 'retryable' if all errors were transient or in ``extra_retryable_errors``, and
    'pending' if it has no results. Result order and duplicates do not affect the outcome. If
    several errors determine the state, the lexicographically greatest code is reported. Results
    that match no task produce 'unplanned' rows with a null action; unparseable results are ignored.
    """
    http_status = col("http_status")
    error_code = col("error_code")
    is_retryable = error_code.isin(
        *_TRANSIENT_ERRORS, *extra_retryable_errors
    ) | http_status.isin(_TRANSIENT_STATUS_CODES)
    is_permanent = ~coalesce(is_retryable | (http_status >= 500), lit(False))
    # Delete tasks have no version, so use an empty string in the join key.
    version_join_key = {"named_version": empty_if_null("version")}
    attempts = aggregate_by(
        results.filter(col("succeeded").isNotNull()).withColumns(version_join_key),
        _TASK_KEYS,
        F.max("succeeded").alias("succeeded"),
        F.max(struct(is_permanent.alias("lasting"), error_code)).alias("worst"),
    )
    succeeded = col("succeeded")
    state = (
        when(col("action").isNull(), UNPLANNED)
        .when(succeeded.isNull(), PENDING)
        .when(succeeded, SUCCEEDED)
        .when(col("worst.lasting"), FAILED)
        .otherwise(RETRYABLE)
    )
    return join_on(
        plan.withColumns(version_join_key), attempts, _TASK_KEYS, "full"
    ).select(
        "action",
        *OBJECT_KEY_COLUMNS,
        coalesce("version", null_if_empty("named_version")).alias("version"),
        state.alias("state"),
        when(~succeeded, col("worst.error_code")).alias("error_code"),
    )


def summarize_progress_by_bucket(outcomes: DataFrame) -> DataFrame:
    """Count tasks per bucket and action, both in total (``planned``) and by state."""
    state_counts = [count_if(col("state") == state).alias(state) for state in STATES]
    planned_tasks = outcomes.filter(col("state") != UNPLANNED)
    return planned_tasks.groupBy("bucketname", "action").agg(
        count("*").alias("planned"), *state_counts
    )
