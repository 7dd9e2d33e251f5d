"""Live metrics computed from a stream of post snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.models import archive, gold
from threadmart.operators.merge import sync_from_source, upsert, upsert_newer
from threadmart.schemas import POST_ARCHIVE, select_fields
from threadmart.sources.inputs import input_path
from threadmart.storage.table import CommitMarkers, Table
from threadmart.storage.warehouse import BY_WEEK, Warehouse, partition_by_week
from threadmart.streaming.ledger import merge_exactly_once
from threadmart.streaming.runner import MicroBatch, StreamJob, replay_to_temp_warehouse


def daily_activity_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live/daily_activity", BY_WEEK)


def _merge_daily_activity(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Add new snapshots to the daily totals and subtract superseded ones, since a post's day or community can change."""
    latest_posts_table = warehouse.table(
        "live/latest_visits", partition_by_week("created_ts")
    )
    target = daily_activity_table(warehouse)

    def apply_changes(changes: DataFrame, marks: CommitMarkers) -> None:
        deltas = gold.signed_sums(archive.filter_with_created_time(changes))
        upsert(
            target,
            deltas,
            gold.FACT_KEY,
            lambda existing, incoming: gold.net_sums(existing.unionByName(incoming)),
            marks,
        )

    upsert_newer(
        latest_posts_table,
        archive.get_latest_posts(batch.rows),
        ["post_id"],
        archive.VISIT_ORDER,
    )
    sync_from_source(
        latest_posts_table,
        target,
        lambda posts: gold.signed_sums(
            archive.filter_with_created_time(posts), sign="1"
        ),
        apply_changes,
    )


def post_tracker_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live/post_tracker", partition_by_week("first_seen_at"))


def _combine_post_summaries(summaries: DataFrame) -> DataFrame:
    """Aggregate partial summaries into one row per post. A partial summary may cover a single snapshot."""
    return summaries.groupBy("post_id").agg(
        F.sum("visits").alias("visits"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("peak").alias("peak"),
        F.min("taken_down_at").alias("taken_down_at"),
    )


def _summarize_snapshots(visits: DataFrame) -> DataFrame:
    snapshot = F.struct(*archive.VISIT_ORDER, "score")
    # Negate the timestamp so that max() picks the highest score and breaks ties by earliest time.
    peak = F.struct(
        "score", (-F.unix_micros("ingested_at")).alias("earliness"), "ingested_at"
    )
    return _combine_post_summaries(
        visits.select(
            "post_id",
            F.lit(1).alias("visits"),
            F.col("ingested_at").alias("first_seen_at"),
            snapshot.alias("first"),
            snapshot.alias("last"),
            F.when(F.col("score").isNotNull(), peak).alias("peak"),
            F.when(F.col("is_taken_down"), F.col("ingested_at")).alias("taken_down_at"),
        )
    )


def _upsert_post_summaries(
    target: Table, visits: DataFrame, marks: CommitMarkers
) -> None:
    upsert(
        target,
        _summarize_snapshots(visits),
        ["post_id"],
        lambda existing, incoming: _combine_post_summaries(
            existing.unionByName(incoming)
        ),
        marks,
    )


def _merge_post_tracker(warehouse: Warehouse, batch: MicroBatch) -> None:
    is_taken_down = (
        F.col("selftext").isin(*archive.TAKEN_DOWN_TEXTS).alias("is_taken_down")
    )
    merge_exactly_once(
        batch,
        archive.filter_with_post_id(batch.rows).select(
            "post_id", *archive.VISIT_ORDER, "score", is_taken_down
        ),
        row_id="snapshot_id",
        ledger=warehouse.table(
            "live/post_tracker_ledger", partition_by_week("ingested_at")
        ),
        target=post_tracker_table(warehouse),
        merge=_upsert_post_summaries,
    )


_SNAPSHOT_COLUMNS = ("post_id", *archive.VISIT_ORDER, "score")

DAILY_ACTIVITY = StreamJob(
    "daily_activity",
    select_fields(
        POST_ARCHIVE, *_SNAPSHOT_COLUMNS, "num_comments", "community", "created_ts"
    ),
    _merge_daily_activity,
)
POST_TRACKER = StreamJob(
    "post_tracker",
    select_fields(POST_ARCHIVE, *_SNAPSHOT_COLUMNS, "selftext"),
    _merge_post_tracker,
)


def read_daily_activity(warehouse: Warehouse) -> DataFrame:
    """Return the daily activity metrics as of the latest batch."""
    return gold.compute_daily_measures(
        gold.totals_from_net_sums(daily_activity_table(warehouse).read())
    )


def read_tracker(warehouse: Warehouse) -> DataFrame:
    """Return each post's summary as of the latest batch."""
    summaries = post_tracker_table(warehouse).read()
    return summaries.select(
        "post_id",
        "visits",
        "first_seen_at",
        F.col("last.ingested_at").alias("last_seen_at"),
        F.col("first.score").alias("first_score"),
        F.col("last.score").alias("latest_score"),
        F.col("peak.score").alias("peak_score"),
        F.col("peak.ingested_at").alias("peak_at"),
        "taken_down_at",
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshots into daily activity metrics, using only the latest snapshot of each post."""
    return read_daily_activity(
        replay_to_temp_warehouse(
            spark, DAILY_ACTIVITY, input_path(data_dir, "post_archive"), "ingested_at"
        )
    )


def stream_post_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream snapshots into one row per post with its first, peak and latest scores and its takedown time."""
    return read_tracker(
        replay_to_temp_warehouse(
            spark, POST_TRACKER, input_path(data_dir, "post_archive"), "ingested_at"
        )
    )
