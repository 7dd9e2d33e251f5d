"""Streaming jobs that monitor ingestion volume, outages and throttled requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.operators.joins import lookup_join, spread
from threadmart.operators.merge import insert_if_absent, apply_diff, revise, upsert
from threadmart.operators.ranking import deduplicate_by_key
from threadmart.quality.freshness import MAX_AGE, MAX_AGE_HOURS
from threadmart.schemas import BRONZE, LISTING_RESPONSES, select_fields
from threadmart.sources.inputs import input_path
from threadmart.sources.listings import FETCH_KEY, child_count, is_refusal
from threadmart.storage.scratch import scratch_space
from threadmart.storage.table import CommitMarkers, Table, in_partitions
from threadmart.storage.warehouse import Warehouse, partition_by_day, partition_by_week
from threadmart.streaming.ledger import merge_exactly_once
from threadmart.streaming.runner import MicroBatch, StreamJob, replay_to_temp_warehouse

SLIDE_HOURS = 2
RECOVERY_WITHIN = timedelta(seconds=60)


def _extract_arrivals(envelopes: DataFrame) -> DataFrame:
    return envelopes.dropna(subset=["ingested_at", "community"]).withColumn(
        "community", F.lower("community")
    )


def freshness_windows_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live/freshness_windows", partition_by_week("window_start"))


def _sum_window_counts(window_counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("envelopes", "children")]
    return window_counts.groupBy("window_start", "window_end", "community").agg(*sums)


def _count_by_window(arrivals: DataFrame) -> DataFrame:
    """Count envelopes and entries per window, pre-aggregating by slide to avoid copying each envelope into 13 windows."""
    slide = timedelta(hours=SLIDE_HOURS)
    slide_start = times.period_start(times.period_number("ingested_at", slide), slide)
    slide_counts = arrivals.groupBy(slide_start.alias("slide"), "community").agg(
        F.count("*").alias("envelopes"),
        F.coalesce(F.sum("children"), F.lit(0)).alias("children"),
    )
    windowed = slide_counts.withColumn(
        "window", F.window("slide", f"{MAX_AGE_HOURS} hours", f"{SLIDE_HOURS} hours")
    )
    return _sum_window_counts(
        windowed.withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )


def _upsert_window_counts(
    target: Table, arrivals: DataFrame, marks: CommitMarkers
) -> None:
    keys = ["window_start", "community"]
    upsert(
        target,
        _count_by_window(arrivals),
        keys,
        lambda existing, incoming: _sum_window_counts(existing.unionByName(incoming)),
        marks,
    )


def _merge_freshness_windows(warehouse: Warehouse, batch: MicroBatch) -> None:
    entry_count = child_count("raw_response").alias("children")
    merge_exactly_once(
        batch,
        _extract_arrivals(spread(batch.rows)).select(
            "run_id", "ingested_at", "community", entry_count
        ),
        row_id="run_id",
        ledger=warehouse.table(
            "live/freshness_windows_ledger", partition_by_week("ingested_at")
        ),
        target=freshness_windows_table(warehouse),
        merge=_upsert_window_counts,
    )


def fresh_intervals_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "live/fresh_stretches", partition_by_week("last_ingested_at")
    )


def _build_daily_intervals(arrivals: DataFrame) -> DataFrame:
    """Build one interval per community and day. A day is shorter than ``MAX_AGE``, so none can span an outage."""
    daily_groups = arrivals.groupBy(
        "community", times.utc_day("ingested_at").alias("day")
    )
    return daily_groups.agg(
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count("*").alias("envelopes"),
    ).drop("day")


def _coalesce_intervals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge intervals that overlap or are within ``MAX_AGE`` of each other. The input has at most two per community and day."""
    community_window = Window.partitionBy("community").orderBy(
        "first_ingested_at", "last_ingested_at", "envelopes"
    )
    max_previous_end = F.max("last_ingested_at").over(
        community_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        existing.unionByName(incoming)
        .withColumn(
            "after_outage",
            F.col("first_ingested_at") > times.add_interval(max_previous_end, MAX_AGE),
        )
        .withColumn("stretch", F.count_if("after_outage").over(community_window))
        .groupBy("community", "stretch")
        .agg(
            F.min("first_ingested_at").alias("first_ingested_at"),
            F.max("last_ingested_at").alias("last_ingested_at"),
            F.sum("envelopes").alias("envelopes"),
        )
        .drop("stretch")
    )


def _upsert_intervals(target: Table, arrivals: DataFrame, marks: CommitMarkers) -> None:
    """Upsert freshness intervals, merging and rewriting only those within ``MAX_AGE`` of a community's arrivals."""
    daily_intervals = _build_daily_intervals(arrivals)
    if not target.exists():
        target.replace(
            _coalesce_intervals(daily_intervals.limit(0), daily_intervals), marks
        )
        return
    lower_bound = times.add_interval(F.min("first_ingested_at"), -MAX_AGE)
    upper_bound = times.add_interval(F.max("last_ingested_at"), MAX_AGE)
    with scratch_space() as scratch:
        daily_intervals, metrics = scratch.keep_measured(
            daily_intervals, week=times.week_start(times.utc_day(lower_bound))
        )
        recent_intervals = target.revisable().filter(
            F.col(target.partitioning.name) >= metrics["week"]
        )
        community_bounds = daily_intervals.groupBy("community").agg(
            lower_bound.alias("since"), upper_bound.alias("until")
        )
        overlaps_bounds = (F.col("last_ingested_at") >= F.col("since")) & (
            F.col("first_ingested_at") <= F.col("until")
        )
        affected_intervals = scratch.keep(
            lookup_join(recent_intervals, community_bounds, ["community"]).filter(
                overlaps_bounds
            )
        )
        merged_intervals = _coalesce_intervals(
            affected_intervals.select(*daily_intervals.columns), daily_intervals
        )
        revise(
            target,
            ["community", "first_ingested_at"],
            affected_intervals,
            merged_intervals,
            marks,
        )


def _merge_fresh_intervals(warehouse: Warehouse, batch: MicroBatch) -> None:
    merge_exactly_once(
        batch,
        _extract_arrivals(batch.rows),
        row_id="run_id",
        ledger=warehouse.table(
            "live/fresh_stretches_ledger", partition_by_week("ingested_at")
        ),
        target=fresh_intervals_table(warehouse),
        merge=_upsert_intervals,
    )


def match_throttle_recoveries(responses: DataFrame) -> DataFrame:
    """Match each throttled request to the next success for the same fetch key, if it occurs within a minute.

    Matching runs on distinct timestamps, partitioned by fetch key and one-minute bucket. Successes are
    also replicated into the previous bucket, the earliest one that can contain a matching request.
    """
    success_id = F.min(F.when(~F.col("is_refusal"), F.col("fetch_id"))).alias(
        "success_id"
    )
    fetch_timestamps = responses.groupBy(*FETCH_KEY, "fetched_at").agg(success_id)
    minute_bucket = times.period_number("fetched_at", RECOVERY_WITHIN)
    buckets = F.when(F.col("success_id").isNull(), F.array(minute_bucket)).otherwise(
        F.array(minute_bucket, minute_bucket - 1)
    )
    descending_window = Window.partitionBy(*FETCH_KEY, "minute").orderBy(
        F.desc("fetched_at")
    )
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    success = F.when(
        F.col("success_id").isNotNull(),
        F.struct("success_id", F.col("fetched_at").alias("at")),
    )
    recoveries = (
        fetch_timestamps.withColumn("minute", F.explode(buckets))
        .withColumn(
            "recovery", F.last(success, ignorenulls=True).over(lookahead_window)
        )
        .filter(
            (F.col("minute") == minute_bucket)
            & (
                F.col("recovery.at")
                <= times.add_interval("fetched_at", RECOVERY_WITHIN)
            )
        )
        .select(*FETCH_KEY, "fetched_at", "recovery")
    )
    return lookup_join(
        responses.filter("is_refusal"), recoveries, [*FETCH_KEY, "fetched_at"], "left"
    ).select(
        "fetch_id",
        *FETCH_KEY,
        F.col("fetched_at").alias("refused_at"),
        F.col("recovery.success_id").alias("recovered_fetch_id"),
        F.col("recovery.at").alias("recovered_at"),
    )


def throttle_recoveries_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live/throttle_recoveries", partition_by_day("refused_at"))


def _merge_throttle_recoveries(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Store throttled and successful responses, then recompute matches for the days the batch can affect."""
    responses_table = warehouse.table(
        "live/throttle_responses", partition_by_day("fetched_at")
    )
    target = throttle_recoveries_table(warehouse)
    responses = batch.rows.filter(
        is_refusal() | (F.col("http_status") == 200)
    ).withColumn("is_refusal", is_refusal())
    lookback_bounds = F.explode(
        F.array("fetched_at", times.add_interval("fetched_at", -RECOVERY_WITHIN))
    )
    affected_days = responses_table.partitions_of(
        responses.select(lookback_bounds.alias("fetched_at"))
    )
    insert_if_absent(
        responses_table, deduplicate_by_key(responses, "fetch_id"), ["fetch_id"]
    )
    candidate_responses = responses_table.read(
        affected_days | {day + timedelta(days=1) for day in affected_days}
    )
    matches = match_throttle_recoveries(candidate_responses).filter(
        in_partitions(target.partitioning.value(), affected_days)
    )
    if target.exists():
        apply_diff(target, matches, ["fetch_id"], target.revisable(affected_days))
    else:
        target.replace(matches)


_ARRIVAL_COLUMNS = ("run_id", "ingested_at", "community")
_RESPONSE_COLUMNS = ("fetch_id", *FETCH_KEY, "fetched_at", "http_status")

FRESHNESS_WINDOWS = StreamJob(
    "freshness_windows",
    select_fields(BRONZE, *_ARRIVAL_COLUMNS, "raw_response"),
    _merge_freshness_windows,
)
FRESH_INTERVALS = StreamJob(
    "fresh_stretches", select_fields(BRONZE, *_ARRIVAL_COLUMNS), _merge_fresh_intervals
)
THROTTLE_RECOVERIES = StreamJob(
    "throttle_recoveries",
    select_fields(LISTING_RESPONSES, *_RESPONSE_COLUMNS),
    _merge_throttle_recoveries,
)


def read_windows(warehouse: Warehouse) -> DataFrame:
    """Return the current envelope and entry counts per community and sliding window."""
    return (
        freshness_windows_table(warehouse)
        .read()
        .select("window_start", "window_end", "community", "envelopes", "children")
    )


def read_stretches(warehouse: Warehouse) -> DataFrame:
    """Return the freshness intervals, each with the time it becomes stale unless more data arrives."""
    fresh_until = times.add_interval("last_ingested_at", MAX_AGE).alias("fresh_until")
    intervals = fresh_intervals_table(warehouse).read()
    return intervals.select(
        "community", "first_ingested_at", "last_ingested_at", fresh_until, "envelopes"
    )


def read_recoveries(warehouse: Warehouse) -> DataFrame:
    """Return throttled requests with their recoveries. A later batch may still supply a missing recovery."""
    table = throttle_recoveries_table(warehouse)
    return table.read().drop(table.partitioning.name)


def stream_freshness_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into counts of envelopes and entries per community and sliding 26-hour window."""
    return read_windows(
        replay_to_temp_warehouse(
            spark, FRESHNESS_WINDOWS, input_path(data_dir, "posts_raw"), "ingested_at"
        )
    )


def stream_ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into continuous freshness intervals per community. Gaps between intervals are outages."""
    return read_stretches(
        replay_to_temp_warehouse(
            spark, FRESH_INTERVALS, input_path(data_dir, "posts_raw"), "ingested_at"
        )
    )


def stream_throttle_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into one row per throttled request, with the success that followed it, if any."""
    responses_path = input_path(data_dir, "listing_responses")
    return read_recoveries(
        replay_to_temp_warehouse(
            spark, THROTTLE_RECOVERIES, responses_path, "fetched_at"
        )
    )
