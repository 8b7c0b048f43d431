"""Detect mass overwrites and deletions in the event log and suggest recovery points."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lag,
    last,
    least,
    lit,
    log,
    max_by,
    pmod,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    timestamp_seconds,
    transform,
    try_divide,
    unix_seconds,
    when,
)

from stratokeep.functions.events import OBJECT_DELETED, OBJECT_KEY_COLUMNS
from stratokeep.functions.times import (
    SECONDS_PER_HOUR,
    format_event_time,
    hour_of_day,
    hour_start,
    parse_event_time,
)
from stratokeep.operators.activity import changes, deduplicate_changes
from stratokeep.operators.keyed import aggregate_by, window_by
from stratokeep.storage import materialize, observe_metrics

# Minimum number of changes for an hour to be flagged as anomalous.
MIN_CHANGES = 10

# Weight, in days, of the prior that shrinks each hour-of-day rate toward the bucket's overall rate.
_PRIOR_DAYS = 7
# A rate is baseline if this many other days reach it, and one day in eight (covers weekly jobs).
_ROUTINE_DAYS, _ROUTINE_DAY_SHARE = 3, 1 / 8
# A rate is also baseline if this many other hours reach it, and half of all hours.
_ROUTINE_HOURS, _ROUTINE_HOUR_SHARE = 12, 1 / 2
# Once a bucket has this much history, a long run is compared only with the period before it.
_OBSERVATION_HOURS = 7 * 24
# Losing at least this share and this number of a bucket's objects is an incident, however slow.
_LOSS_SHARE, _LOSS_OBJECTS = 1 / 2, 100
# If bursts account for this share of such a loss, report the bursts instead.
_EXPLAINED_SHARE = 0.9
# An hour with more than this many additions per overwritten or deleted object is a bulk upload.
_UPLOAD_RATIO = 4
# The onset is the earliest second whose log-likelihood is within this tolerance of the maximum.
_ONSET_TOLERANCE = 3.0
# Snapshot margin, in mean inter-arrival times, as the first notifications may be lost or late.
_SAFETY_GAPS = 5


def count_hourly_changes(events_df: DataFrame) -> DataFrame:
    """Count distinct ``changes`` per bucket and UTC hour."""
    hour = hour_start(col("instant")).alias("hour_start")
    return (
        deduplicate_changes(events_df)
        .groupBy("bucketname", hour)
        .agg(F.count("*").alias("changes"))
    )


def learn_baseline(hourly_df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Fit an hourly baseline for each bucket from the full UTC days in [start, end).

    ``profile`` holds the expected changes for each hour of the day. ``threshold`` is the peak
    hourly count in training plus three standard deviations, capped at three times that peak.
    """
    num_days = (end - start) / timedelta(days=1)
    if num_days < 1:
        raise ValueError("the training period must hold at least one day")
    count = col("changes")
    hour = col("hour_start")
    hourly_sums = [
        F.sum(when(col("clock") == h, count).otherwise(0)) for h in range(24)
    ]
    # Integer sums are independent of row order, so the results are deterministic.
    stats_df = (
        hourly_df.filter((hour >= start) & (hour < end))
        .withColumn("clock", hour_of_day(hour))
        .groupBy("bucketname")
        .agg(
            array(*hourly_sums).alias("by_hour"),
            F.count("*").alias("active_hours"),
            F.sum(count).alias("total"),
            F.sum(count.cast("decimal(18)") * count).cast("double").alias("squares"),
            F.max(count).alias("peak"),
        )
    )
    total = col("total")
    peak = col("peak")
    active_hours = col("active_hours")
    prior = total / (num_days * 24) * _PRIOR_DAYS
    profile = transform(
        "by_hour", lambda observed: (observed + prior) / (num_days + _PRIOR_DAYS)
    )
    # Floor the variance at that of a Poisson distribution whose mean is the peak count.
    variance = greatest(
        col("squares") / active_hours - (total / active_hours) ** 2, peak
    )
    threshold = least(peak + 3 * sqrt(variance), 3 * peak)
    return stats_df.select(
        "bucketname", profile.alias("profile"), threshold.alias("threshold")
    )


def score_hours(hourly_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Add each hour's ``expected`` change count and whether it is ``flagged`` as anomalous."""
    count = col("changes")
    expected = coalesce(get("profile", hour_of_day(col("hour_start"))), lit(0.0))
    is_anomalous = (count >= MIN_CHANGES) & (count > coalesce("threshold", lit(0.0)))
    return hourly_df.join(baseline_df, "bucketname", "left").select(
        "bucketname",
        "hour_start",
        count,
        expected.alias("expected"),
        is_anomalous.alias("flagged"),
    )


def suggest_snapshot_times(events_df: DataFrame, factor: float = 3.0) -> DataFrame:
    """Detect each bucket's incidents and return the last safe ``snapshot_time`` before each.

    A hit is an overwrite or deletion of an existing object. An incident is a run of hours whose
    hits each exceed ``factor`` times the bucket's baseline. New objects are not hits, so populating
    a bucket is never an incident. A run longer than twelve hours is compared only with the prior
    baseline, so that it cannot inflate its own. Losing half of the objects is also an incident,
    however slowly it happens. Either pattern is treated as a scheduled job if it keeps recurring.

    The onset is estimated to the second by a Poisson change point test over the first hour and the
    preceding hour. The estimate is biased early: an early snapshot rolls back a few valid changes,
    whereas a late one preserves the damage.
    """
    if factor <= 1:
        raise ValueError(f"the factor must be above 1; got {factor}")
    first_hit_hour = F.min(when(col("hits") > 0, col("hour")))
    per_second_df, metrics = observe_metrics(
        _count_changes_by_second(events_df), first_hour=first_hit_hour
    )
    per_second_df = materialize(per_second_df, "hits")
    sums = [
        F.sum(name).alias(name) for name in ("hits", "deletes", "additions", "growth")
    ]
    hourly_df = per_second_df.groupBy("bucketname", "hour").agg(*sums)
    log_start = metrics.get["first_hour"] or 0
    hourly_df = _with_baseline(
        hourly_df,
        log_start,
        min(log_start, _get_logging_start_hour(events_df) or log_start),
    )
    hourly_df = _with_slow_losses(_with_bursts(hourly_df, factor))
    incidents_df = materialize(_aggregate_incidents(hourly_df), "incidents")
    incident_no = row_number().over(
        Window.partitionBy("bucketname").orderBy("first_hour")
    )
    return incidents_df.join(
        _find_onsets(per_second_df, incidents_df), ["bucketname", "first_hour"]
    ).select(
        "bucketname",
        incident_no.alias("incident_no"),
        format_event_time(timestamp_seconds("safe_second")).alias("snapshot_time"),
        timestamp_seconds("onset").alias("incident_start"),
        col("kind").alias("incident_kind"),
        col("hours").alias("incident_hours"),
        col("hits").alias("objects_hit"),
        col("routine").alias("routine_per_hour"),
    )


def _count_changes_by_second(events_df: DataFrame) -> DataFrame:
    """Count ``hits``, the ``deletes`` among them, and ``additions`` per bucket and epoch second.

    Each object counts once per hour, at its first change, so repeated rewrites of one object are
    not a burst. If an object's first logged event is its creation, it counts as an addition in that
    hour. ``growth`` is the net change in the number of objects known to exist.
    """
    second = col("second")
    is_delete = col("eventname") == OBJECT_DELETED
    event_time = parse_event_time(col("eventtime"))
    changes_df = changes(events_df).withColumn("second", unix_seconds(event_time))
    object_hours_df = aggregate_by(
        changes_df.filter(second.isNotNull()).withColumn(
            "hour", floor(second / SECONDS_PER_HOUR)
        ),
        [*OBJECT_KEY_COLUMNS, "hour"],
        F.min(second).alias("second"),
        F.min(when(~is_delete, second)).alias("created_at"),
        bool_or(is_delete).alias("deleted"),
        pmod(F.max(2 * second + (~is_delete).cast("int")), lit(2)).alias("exists"),
    )
    object_window = window_by(*OBJECT_KEY_COLUMNS).orderBy("hour")
    is_addition = col("created_at").eqNullSafe(F.min(second).over(object_window))
    growth = col("exists") - lag("exists", default=0).over(object_window)
    return (
        object_hours_df.withColumns({"hit": ~is_addition, "growth": growth})
        .groupBy("bucketname", "hour", "second")
        .agg(
            count_if("hit").alias("hits"),
            count_if(col("hit") & col("deleted")).alias("deletes"),
            count_if(~col("hit")).alias("additions"),
            F.sum("growth").alias("growth"),
        )
    )


def _get_logging_start_hour(events_df: DataFrame) -> int | None:
    """Return the epoch hour when logging began, or None if unknown. Imported events predate it."""
    if "received_at" not in events_df.columns:
        return None
    return events_df.agg(
        floor(unix_seconds(F.min("received_at")) / SECONDS_PER_HOUR)
    ).first()[0]


def _with_baseline(
    hourly_df: DataFrame, first_hit_hour: int, observation_start: int
) -> DataFrame:
    """Add each bucket's overall (``routine``) and prior (``before``) baseline of hits per hour.

    Both are order statistics of the bucket's daily peaks or hourly counts that exclude the highest
    values. ``before`` uses only preceding days and is null until there is enough history. Idle time
    counts from the bucket's first change or the start of the log, whichever is later. The input
    has one row per bucket and hour.
    """
    hourly_df = hourly_df.withColumn("day", floor(col("hour") / 24))
    daily_df = hourly_df.groupBy("bucketname", "day").agg(
        collect_list("hits").alias("hits"),
        F.min("hour").alias("first"),
        F.max("hour").alias("last"),
    )
    daily_peaks = collect_list(array_max("hits"))
    hourly_hits = flatten(collect_list("hits"))

    def get_nth_largest(counts: Column, min_rank: int, target_rank: Column) -> Column:
        rank = greatest(lit(min_rank), target_rank.cast("int"))
        return greatest(get(sort_array(counts, asc=False), rank), lit(1))

    span_hours = F.max("last") - greatest(F.min("first"), lit(first_hit_hour)) + 1
    baseline = greatest(
        get_nth_largest(
            daily_peaks, _ROUTINE_DAYS, span_hours / 24 * _ROUTINE_DAY_SHARE
        ),
        get_nth_largest(hourly_hits, _ROUTINE_HOURS, span_hours * _ROUTINE_HOUR_SHARE),
    )
    baseline = daily_df.groupBy("bucketname").agg(baseline.alias("routine"))

    day_window = Window.partitionBy("bucketname").orderBy("day")
    observed_hours = col("first") - greatest(
        F.min("first").over(day_window), lit(observation_start)
    )
    prior_peaks = daily_peaks.over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_baseline = when(
        observed_hours >= _OBSERVATION_HOURS,
        get_nth_largest(prior_peaks, _ROUTINE_DAYS, lit(0)),
    )
    prior_baseline = daily_df.select(
        "bucketname", "day", prior_baseline.alias("before")
    )
    return hourly_df.join(baseline, "bucketname").join(
        prior_baseline, ["bucketname", "day"]
    )


def _bucket_hour_window() -> WindowSpec:
    return Window.partitionBy("bucketname").orderBy("hour")


def _streak_id(flag: Column) -> Column:
    """Assign a gaps-and-islands ID to a bucket's consecutive flagged hours; null for the rest."""
    return when(flag, col("hour") - count_if(flag).over(_bucket_hour_window()))


def _with_bursts(hourly_df: DataFrame, factor: float) -> DataFrame:
    """Add a ``burst`` ID to each run of anomalous hours, using the prior baseline for long runs."""
    hits = col("hits")

    def exceeds_baseline(baseline_col: str) -> Column:
        is_anomalous = (hits >= MIN_CHANGES) & (hits > col(baseline_col) * factor)
        return is_anomalous & (col("additions") <= hits * _UPLOAD_RATIO)

    def is_long_run(streak_col: str) -> Column:
        return (
            F.count(streak_col).over(Window.partitionBy("bucketname", streak_col))
            > _ROUTINE_HOURS
        )

    # A long run inflates ``before`` after a few days, so forward-fill the baseline from its start.
    filled_baseline = last(when(col("long"), col("before")), ignorenulls=True).over(
        _bucket_hour_window()
    )
    long_run_ids = collect_set(when(col("long"), col("run"))).over(
        Window.partitionBy("bucketname")
    )
    is_rare_run = col("long") & (size(long_run_ids) < _ROUTINE_DAYS)
    return (
        hourly_df.withColumn("rise", _streak_id(exceeds_baseline("before")))
        .withColumn("long", is_long_run("rise"))
        .withColumn("held", filled_baseline)
        .withColumn("run", _streak_id(exceeds_baseline("held")))
        .withColumn("long", is_long_run("run"))
        .withColumn("routine", least("routine", when(is_rare_run, col("held"))))
        .withColumn("burst", _streak_id(exceeds_baseline("routine")))
        .drop("rise", "long", "held", "run")
    )


def _with_slow_losses(hourly_df: DataFrame) -> DataFrame:
    """Add a ``loss`` ID to the hours of each large drop in object count not explained by bursts.

    A drawdown (``slump``) spans from one peak in the object count to the next. The loss starts
    where the decline reaches half of its mean rate and ends at the trough.
    """
    hour, growth, object_count, peak = map(col, ["hour", "growth", "stock", "peak"])
    drawdown_window = Window.partitionBy("bucketname", "slump")
    threshold = peak * (1 - _LOSS_SHARE)
    drop_count = count_if(
        (object_count <= threshold) & (object_count - growth > threshold)
    )
    objects_lost = peak - col("low.stock")
    trough_hour = col("low.hour")
    loss_rate = try_divide(objects_lost, trough_hour - col("slump"))
    knee_score = when(
        (growth < 0) & (hour <= trough_hour),
        object_count - growth + hour * loss_rate / 2,
    )
    lost_in_bursts = F.sum(
        when(col("burst").isNotNull() & (hour <= trough_hour), -growth).otherwise(0)
    )
    is_large = (col("low.stock") <= threshold) & (objects_lost >= _LOSS_OBJECTS)
    is_slow = (trough_hour - col("knee") >= _ROUTINE_HOURS) & (
        col("in_bursts") < objects_lost * _EXPLAINED_SHARE
    )
    is_loss_hour = (
        is_large
        & is_slow
        & (col("drops") <= _ROUTINE_DAYS)
        & hour.between(col("knee"), trough_hour)
    )
    return (
        hourly_df.withColumn("stock", F.sum(growth).over(_bucket_hour_window()))
        .withColumn("peak", F.max(object_count).over(_bucket_hour_window()))
        .withColumn(
            "slump", F.max(when(object_count == peak, hour)).over(_bucket_hour_window())
        )
        .withColumn("drops", drop_count.over(Window.partitionBy("bucketname")))
        .withColumn("low", F.min(struct(object_count, hour)).over(drawdown_window))
        .withColumn("knee", max_by(hour, knee_score).over(drawdown_window))
        .withColumn("in_bursts", lost_in_bursts.over(drawdown_window))
        .select(*hourly_df.columns, when(is_loss_hour, col("slump")).alias("loss"))
    )


def _aggregate_incidents(hourly_df: DataFrame) -> DataFrame:
    """Aggregate to one row per slow loss and one per burst outside a slow loss."""
    hits, loss_id = col("hits"), col("loss")
    is_mostly_deletes = F.sum("deletes") * 2 > F.sum(hits)
    return (
        hourly_df.filter(coalesce(loss_id, "burst").isNotNull())
        .groupBy(
            "bucketname", loss_id, when(loss_id.isNull(), col("burst")).alias("burst")
        )
        .agg(
            F.min("hour").alias("first_hour"),
            (F.max("hour") - F.min("hour") + 1).alias("hours"),
            F.min(least("routine", when(loss_id.isNotNull(), col("before")))).alias(
                "routine"
            ),
            when(is_mostly_deletes, "mass_delete")
            .otherwise("mass_overwrite")
            .alias("kind"),
            F.sum(hits).alias("hits"),
            F.max(hits).alias("peak"),
        )
    )


def _find_onsets(per_second_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Estimate each incident's ``onset`` and a preceding ``safe_second``, both in epoch seconds."""
    # Cap the baseline at half the peak, since a slow loss may never exceed the baseline rate.
    baseline_rate = least(col("routine"), col("peak") / 2)
    excess_rate = (col("peak") - baseline_rate) / SECONDS_PER_HOUR
    search_hours_df = incidents_df.select(
        "bucketname",
        "first_hour",
        explode(array(col("first_hour") - 1, "first_hour")).alias("hour"),
        log(col("peak") / baseline_rate).alias("gain"),
        excess_rate.alias("extra_rate"),
        ceil(_SAFETY_GAPS / excess_rate).alias("margin"),
    )
    # Window partitions are bounded at 7,200 rows per incident.
    incident_window = Window.partitionBy("bucketname", "first_hour")
    remaining_hits = F.sum("hits").over(incident_window.orderBy(desc("second")))
    remaining_seconds = F.max("second").over(incident_window) - col("second")
    log_likelihood = remaining_hits * col("gain") - remaining_seconds * col(
        "extra_rate"
    )
    # Clamp the margin at the last normal change to avoid rolling back valid changes.
    previous_change = lag("second").over(incident_window.orderBy("second"))
    safe_second = greatest(previous_change, col("second") - col("margin"))
    return (
        per_second_df.join(search_hours_df, ["bucketname", "hour"])
        .withColumns({"likelihood": log_likelihood, "safe_second": safe_second})
        .filter(col("hits") > 0)
        .withColumn("best", F.max("likelihood").over(incident_window))
        .filter(col("likelihood") >= col("best") - _ONSET_TOLERANCE)
        .groupBy("bucketname", "first_hour")
        .agg(F.min("second").alias("onset"), F.min("safe_second").alias("safe_second"))
    )
