"""Data volume checks. A single envelope passes the freshness check, so a drop in volume would otherwise go undetected."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.quality.freshness import AFTER_LAST_LOAD
from threadmart.sources.inputs import read_posts_raw

_DAILY_RESULTS_SCHEMA = "array<struct<ingest_day: date, envelopes: long, usual_envelopes: double, passed: boolean>>"


def check_daily_volume(
    bronze_df: DataFrame,
    clock: datetime | None = None,
    baseline_days: int = 7,
    min_ratio: float = 0.5,
) -> DataFrame:
    """Compare each calendar day's distinct envelope count with the median of the most recent passing days.

    Failed days are excluded from the baseline, so an outage or low-volume period fails for its full duration, and an
    empty day always fails. Results extend through the last complete day at ``clock`` (default: now), so ongoing
    outages are reported. The first day has no baseline and passes.
    """

    def evaluate_day(acc: Column, day: Column) -> Column:
        passing_counts = F.reverse(
            F.filter(acc, lambda result: result["passed"])["envelopes"]
        )
        baseline = _median(F.sort_array(F.slice(passing_counts, 1, baseline_days)))
        envelope_count = day["envelopes"]
        passed = (envelope_count > 0) & F.coalesce(
            envelope_count >= baseline * min_ratio, F.lit(True)
        )
        return F.concat(
            acc,
            F.array(F.struct(day["day"], envelope_count, baseline, passed)).cast(
                _DAILY_RESULTS_SCHEMA
            ),
        )

    ingested_df = bronze_df.select(times.utc_day("ingested_at").alias("day"), "run_id")
    counts_df = ingested_df.groupBy("day").agg(
        F.count_distinct("run_id").alias("envelopes")
    )
    yesterday = F.date_sub(
        times.utc_day(times.timestamp_literal(clock or times.now())), 1
    )
    calendar_df = ingested_df.agg(
        times.date_range(F.min("day"), F.greatest(F.max("day"), yesterday)).alias(
            "days"
        )
    )
    daily_df = (
        calendar_df.select(F.explode("days").alias("day"))
        .join(counts_df, "day", "left")
        .fillna(0)
    )
    # Each result depends on earlier results. The array is bounded by the number of days, regardless of data volume.
    collected_df = daily_df.agg(
        F.sort_array(F.collect_list(F.struct("day", "envelopes"))).alias("days")
    )
    return collected_df.select(
        F.inline(
            F.aggregate("days", F.array().cast(_DAILY_RESULTS_SCHEMA), evaluate_day)
        )
    )


def _median(sorted_values: Column) -> Column:
    midpoint = (F.size(sorted_values) - 1) / 2
    return (
        F.get(sorted_values, F.floor(midpoint).cast("int"))
        + F.get(sorted_values, F.ceil(midpoint).cast("int"))
    ) / 2


def bronze_volume_check(
    spark: SparkSession, data_dir: str, clock: datetime = AFTER_LAST_LOAD
) -> DataFrame:
    """Check whether bronze received at least half its baseline envelope count on each day up to ``clock``."""
    return check_daily_volume(read_posts_raw(spark, data_dir), clock)
