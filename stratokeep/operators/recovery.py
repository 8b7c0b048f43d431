"""Point-in-time recovery: plan the copies and deletes that restore buckets to a snapshot.

An object's restore candidates are the events in its last second up to the snapshot, excluding
deletions, events without a version and versions that are still current. The candidate with the
highest sequencer determines the version to restore; a tie between versions is a conflict. An
object is deleted if it was absent at the snapshot and has been created since.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    last,
    lit,
    rank,
    sequence,
    struct,
    when,
    xxhash64,
)

from stratokeep.arguments import check_time
from stratokeep.functions.aggregates import unique_string_at_max
from stratokeep.functions.events import (
    OBJECT_DELETED,
    EVENT_COLUMNS,
    OBJECT_KEY_COLUMNS,
    VERSION_KEY_COLUMNS,
    is_newly_created,
    sequencer_sort_key,
    sequencer_key_to_hex,
)
from stratokeep.operators.keyed import aggregate_by, join_on, window_by
from stratokeep.operators.object_state import (
    get_deciding_events,
    join_events_on_seconds,
    hot_objects,
    get_latest_rows_with_ties,
    object_events,
    is_at_or_before,
    prune_hot_object_events,
)
from stratokeep.storage import ScratchTables, materialize, observe_metrics

# Columns of a persisted decision; see ``resolve_candidates``.
DECISION_COLUMNS = [*VERSION_KEY_COLUMNS, "conflict", "delete"]


def _is_restorable() -> Column:
    """Return whether an event produces a version that could be restored."""
    return (col("eventname") != OBJECT_DELETED) & col("version").isNotNull()


def aggregate_version_candidates(
    deciding_events: DataFrame, snapshot_time: str
) -> DataFrame:
    """Aggregate the output of ``get_deciding_events`` by object and version.

    ``claim`` is the version's highest sequencer as a restore candidate, or null if it is not one.
    ``then`` and ``now`` are its latest events up to and after the snapshot, respectively.
    """
    is_before = is_at_or_before(snapshot_time)
    sequencer = col("sequencer")
    event = struct(sequencer, "eventname")
    latest_event = F.max(when(~is_before, event))
    return aggregate_by(
        deciding_events.withColumn("sequencer", sequencer_sort_key(sequencer)),
        VERSION_KEY_COLUMNS,
        when(
            latest_event.isNull(), F.max(when(is_before & _is_restorable(), sequencer))
        ).alias("claim"),
        F.max(when(is_before, event)).alias("then"),
        latest_event.alias("now"),
    )


def get_recovery_candidates(events: DataFrame, snapshot_time: str) -> DataFrame:
    """Apply ``aggregate_version_candidates`` to the objects with events after the snapshot."""
    return aggregate_version_candidates(
        get_deciding_events(events, snapshot_time, changed_only=True), snapshot_time
    )


def resolve_candidates(candidates: DataFrame) -> DataFrame:
    """Resolve the output of ``aggregate_version_candidates`` to one decision per object.

    ``version`` is the version to restore, if any. ``conflict`` flags a tie for the highest candidate
    sequencer, and ``delete`` flags an object to delete. ``then`` and ``now`` are the object's latest
    events up to and after the snapshot, respectively.
    """

    def get_max_event(event_column: str) -> Column:
        sort_key = struct(
            f"{event_column}.sequencer", "version", f"{event_column}.eventname"
        )
        return F.max(when(col(event_column).isNotNull(), sort_key))

    version = unique_string_at_max("version", col("claim"))
    snapshot_event = get_max_event("then")
    latest_event = get_max_event("now")
    needs_restore = latest_event.isNotNull() & (count("claim") > 0)
    return aggregate_by(
        candidates,
        OBJECT_KEY_COLUMNS,
        when(needs_restore, version).alias("version"),
        (needs_restore & version.isNull()).alias("conflict"),
        is_newly_created(snapshot_event, latest_event).alias("delete"),
        snapshot_event.alias("then"),
        latest_event.alias("now"),
    )


def compute_recovery_decisions(events: DataFrame, snapshot_time: str) -> DataFrame:
    """Return one ``resolve_candidates`` decision per object with events after the snapshot."""
    return resolve_candidates(get_recovery_candidates(events, snapshot_time))


def compute_decisions_with_events(
    scratch: ScratchTables,
    events: DataFrame,
    snapshot_time: str,
    previous_events: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct ``get_deciding_events`` rows plus a row per copy, delete or conflict.

    Each such object has one decision row, with ``DECISION_COLUMNS`` and a null ``eventtime``.
    ``previous_events`` contains the deciding events of the batches before ``events``.

    A first pass detects hot objects. Once they are pruned to their last seconds, all objects are
    processed in one scan and one shuffle. Hot objects' events stay distributed across tasks only
    if a single second has too many events for that.
    """

    def union_with_previous(new_events: DataFrame) -> DataFrame:
        return object_events(
            new_events
            if previous_events is None
            else previous_events.unionByName(new_events.select(EVENT_COLUMNS))
        )

    def get_distinct_deciding_events(df: DataFrame, **options: bool) -> DataFrame:
        return get_deciding_events(df, snapshot_time, **options).distinct()

    def append_decisions(deciding_events: DataFrame) -> DataFrame:
        decisions = resolve_candidates(
            aggregate_version_candidates(deciding_events, snapshot_time)
        ).select(DECISION_COLUMNS)
        decisions = decisions.filter("version IS NOT NULL OR conflict OR `delete`")
        return deciding_events.unionByName(decisions, allowMissingColumns=True)

    all_events = union_with_previous(events)
    object_key = struct(*OBJECT_KEY_COLUMNS)
    hot_keys, has_hot_second = hot_objects(all_events)
    if not hot_keys.salts:
        return append_decisions(get_distinct_deciding_events(all_events, gather=True))
    if not has_hot_second:
        pruned_events = prune_hot_object_events(events, hot_keys, snapshot_time)
        return append_decisions(
            get_distinct_deciding_events(
                union_with_previous(pruned_events), gather=True
            )
        )
    unskewed_events = get_distinct_deciding_events(
        all_events.filter(~hot_keys.holds(object_key)), gather=True
    )
    skewed_events = scratch.table(
        get_distinct_deciding_events(
            all_events.filter(hot_keys.holds(object_key)), few_objects=True
        ),
        "deciding",
    )
    return append_decisions(unskewed_events).union(append_decisions(skewed_events))


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count copy, conflict and delete decisions."""
    return [
        count("version").alias("copies"),
        count_if("conflict").alias("conflicts"),
        count_if("delete").alias("deletes"),
    ]


def get_planned_actions(decisions: DataFrame) -> DataFrame:
    """Return one row (action, bucketname, key, version) per planned 'copy' or 'delete'."""
    unpivot_expr = (
        "stack(2, version IS NOT NULL, 'copy', version, `delete`, 'delete', NULL)"
    )
    return (
        decisions.selectExpr(
            *OBJECT_KEY_COLUMNS, f"{unpivot_expr} AS (planned, action, version)"
        )
        .filter("planned")
        .select("action", *VERSION_KEY_COLUMNS)
    )


def get_planned_copies(decisions: DataFrame) -> DataFrame:
    """Return the version to restore for each object whose sequencers identify a single version."""
    return decisions.filter("version IS NOT NULL").select(VERSION_KEY_COLUMNS)


def select_conflicting_versions(candidates: DataFrame) -> DataFrame:
    """Return the candidate versions tied for an object's highest ``sequencer``, with that value.

    ``candidates`` is read twice, so it should be materialized.
    """
    candidates = candidates.filter("claim IS NOT NULL")
    max_sequencers = aggregate_by(
        candidates,
        OBJECT_KEY_COLUMNS,
        F.max("claim").alias("claim"),
        unique_string_at_max("version", col("claim")).alias("settled"),
    )
    return candidates.join(
        max_sequencers.filter("settled IS NULL"),
        [*OBJECT_KEY_COLUMNS, "claim"],
        "left_semi",
    ).select(
        *VERSION_KEY_COLUMNS, sequencer_key_to_hex(col("claim")).alias("sequencer")
    )


def find_version_conflicts(events: DataFrame, snapshot_time: str) -> DataFrame:
    """Return the ``select_conflicting_versions`` rows for a recovery to ``snapshot_time``."""
    candidates = get_recovery_candidates(events, snapshot_time).filter(
        "claim IS NOT NULL"
    )
    return select_conflicting_versions(
        materialize(candidates.select(*VERSION_KEY_COLUMNS, "claim"), "claims")
    )


def files_to_restore(events: DataFrame, snapshot_time: str) -> DataFrame:
    """Return all distinct restore candidates, before tie-breaking by sequencer."""
    deciding_events = get_deciding_events(events, snapshot_time, changed_only=True)
    is_before = is_at_or_before(snapshot_time)
    # Each current version aggregates to one row. Both sides of the join reuse the same shuffle.
    versions = (
        deciding_events.filter(~is_before | _is_restorable())
        .groupBy(
            *VERSION_KEY_COLUMNS, when(is_before, col("sequencer")).alias("sequencer")
        )
        .agg(bool_or(~is_before).alias("current"))
    )
    candidates = join_on(
        versions.filter("NOT current"),
        versions.filter("current"),
        VERSION_KEY_COLUMNS,
        "anti",
    )
    return candidates.drop("current")


def find_files_to_restore_by_version(
    events: DataFrame, snapshot_time: str
) -> DataFrame:
    """Find restore candidates using the legacy rule, for comparison with ``files_to_restore``.

    The legacy rule is SQL's ``version NOT IN (current versions of all objects)``: a shared version
    ID excludes other objects' candidates, and a single null current version excludes them all.
    Spark would broadcast the whole list for ``NOT IN``, so this uses a null count and an anti join.
    """
    is_current = col("as_of") == "now"
    latest_rows, null_counts = observe_metrics(
        get_latest_rows_with_ties(events, snapshot_time),
        current=count_if(is_current & col("version").isNull()),
    )
    latest_rows = materialize(latest_rows, "latest-rows")
    candidates = latest_rows.filter(~is_current & _is_restorable()).select(
        *VERSION_KEY_COLUMNS, "sequencer"
    )
    if null_counts.get["current"]:
        return candidates.filter("false")
    current_versions = latest_rows.filter(is_current).select("version").distinct()
    return (
        join_on(candidates, current_versions, ["version"], "anti")
        .select(candidates.columns)
        .distinct()
    )


def sweep_snapshot_times(events: DataFrame, snapshot_times: Sequence[str]) -> DataFrame:
    """Count a recovery's copies, conflicts and deletes for each snapshot time and bucket.

    To avoid one scan per snapshot, the log is split into time slots bounded by the snapshot times.
    The decision derived from an object's slot applies to all snapshots until its next non-empty
    slot. An event's ``slot`` is the index of the first snapshot time at or after the event.

    Each object is resolved in one task, using the last second of each of its slots. If a first pass
    finds a second with too many events for that, hot objects are processed separately across tasks.
    """
    times = sorted({check_time(time) for time in snapshot_times})
    if not times:
        raise ValueError("give at least one snapshot time")
    slot = when(is_at_or_before(times[0]), 0)
    for index, time in enumerate(times[1:], start=1):
        slot = slot.when(is_at_or_before(time), index)
    events = (
        object_events(events)
        .select(EVENT_COLUMNS)
        .dropna(subset=[*OBJECT_KEY_COLUMNS, "eventtime"])
    )
    slotted_events = events.withColumn("slot", slot.otherwise(len(times)))

    hot_keys, has_hot_second = hot_objects(events)
    is_skewed = hot_keys.holds(struct(*OBJECT_KEY_COLUMNS)) & lit(has_hot_second)
    skewed_events = slotted_events.filter(is_skewed)
    if has_hot_second:
        skewed_events = materialize(skewed_events, "hot-objects")
    intervals = _compute_unskewed_intervals(slotted_events.filter(~is_skewed))
    intervals = intervals.union(
        _compute_decision_intervals(
            _compute_hot_slot_outcomes(skewed_events), window_by(*OBJECT_KEY_COLUMNS)
        )
    )
    count_columns = ["copies", "conflicts", "deletes"]
    return (
        intervals.filter("last_index >= 0")
        .groupBy("bucketname", "first_index", "last_index")
        .agg(*outcome_counts())
        .filter(greatest(*count_columns) > 0)
        .withColumn("index", explode(sequence("first_index", "last_index")))
        .groupBy(lit(times)[col("index")].alias("snapshot_time"), "bucketname")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )


def _compute_unskewed_intervals(slotted_events: DataFrame) -> DataFrame:
    """Compute decision intervals for objects without a hot second, in two shuffles."""
    # The rank limit is also pushed down before the shuffle, so each task emits little more than
    # one second of events per object and slot, even for a hot object.
    recency_rank = rank().over(
        window_by(*OBJECT_KEY_COLUMNS, "slot").orderBy(desc("eventtime"))
    )
    last_second_events = slotted_events.withColumn("recency", recency_rank).filter(
        "recency = 1"
    )
    # Every step uses the object hash as its leading key so that the sort order is reused.
    object_window = Window.partitionBy("_hash", *OBJECT_KEY_COLUMNS)
    version_window = Window.partitionBy("_hash", *VERSION_KEY_COLUMNS)
    sort_key = struct("sequencer", "version", "eventname")
    candidate_sequencer = when(_is_restorable() & ~col("current"), col("sequencer"))
    outcomes = (
        last_second_events.repartition(*OBJECT_KEY_COLUMNS)
        .withColumn("_hash", xxhash64(*OBJECT_KEY_COLUMNS))
        .sortWithinPartitions("_hash", *VERSION_KEY_COLUMNS)
        .withColumn("last_seen", F.max("slot").over(version_window))
        .withColumn("current", col("last_seen") == F.max("slot").over(object_window))
        .withColumn("sequencer", sequencer_sort_key(col("sequencer")))
        .groupBy("_hash", *OBJECT_KEY_COLUMNS, "slot")
        .agg(*_slot_outcome_aggregates(sort_key, candidate_sequencer))
    )
    return _compute_decision_intervals(outcomes, object_window)


def _compute_hot_slot_outcomes(slotted_events: DataFrame) -> DataFrame:
    """Compute ``_slot_outcome_aggregates`` per hot object and slot, distributing even hot seconds.

    There are few hot objects regardless of log size, so their last event times are broadcast.
    """
    last_times = aggregate_by(
        slotted_events,
        [*OBJECT_KEY_COLUMNS, "slot"],
        F.max("eventtime").alias("eventtime"),
    )
    # In both windows, each partition has at most one row per slot.
    is_last_slot = col("slot") == F.max("slot").over(window_by(*OBJECT_KEY_COLUMNS))
    sequencer = sequencer_sort_key(col("sequencer"))
    versions = aggregate_by(
        join_events_on_seconds(
            slotted_events.drop("slot"),
            broadcast(last_times.withColumn("is_last", is_last_slot)),
        ),
        [*VERSION_KEY_COLUMNS, "slot", "is_last"],
        F.max(struct(sequencer, "version", "eventname")).alias("top"),
        F.max(when(_is_restorable(), sequencer)).alias("claim"),
    )
    is_current = bool_or("is_last").over(window_by(*VERSION_KEY_COLUMNS))
    return aggregate_by(
        versions.withColumn("claim", when(~is_current, col("claim"))),
        [*OBJECT_KEY_COLUMNS, "slot"],
        *_slot_outcome_aggregates(col("top"), col("claim")),
    )


def _slot_outcome_aggregates(
    sort_key: Column, candidate_sequencer: Column
) -> list[Column]:
    """Return aggregates for a slot's latest event (``top``), restore ``version`` and ``conflict``."""
    version = unique_string_at_max("version", candidate_sequencer)
    return [
        struct(F.max(sort_key).eventname.alias("eventname")).alias("top"),
        version.alias("version"),
        ((count(candidate_sequencer) > 0) & version.isNull()).alias("conflict"),
    ]


def _compute_decision_intervals(
    outcomes: DataFrame, object_window: WindowSpec
) -> DataFrame:
    """Return, per object and slot, the decision for snapshot indexes in [previous slot, slot)."""
    ordered_window = object_window.orderBy("slot")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    snapshot_event = lag("top").over(ordered_window)
    latest_event = last("top").over(unbounded_window)
    return outcomes.select(
        "bucketname",
        lag("slot", default=0).over(ordered_window).alias("first_index"),
        (col("slot") - 1).alias("last_index"),
        lag("version").over(ordered_window).alias("version"),
        lag("conflict").over(ordered_window).alias("conflict"),
        is_newly_created(snapshot_event, latest_event).alias("delete"),
    )
