"""Detect null rate drift. A renamed or dropped source field becomes null in staging without causing a cast failure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.models.staging import ENVELOPE_COLUMNS, STAGED_COLUMNS, stage
from threadmart.sources.inputs import read_posts_raw

POST_COLUMNS = tuple(name for name in STAGED_COLUMNS if name not in ENVELOPE_COLUMNS)


def check_null_drift(
    df: DataFrame,
    columns: Sequence[str],
    baseline_days: int = 7,
    min_increase: float = 0.1,
    z_threshold: float = 4.0,
) -> DataFrame:
    """Compare each column's null rate per ingestion day with its baseline over the preceding calendar days.

    A day fails if the rate increases by more than both ``min_increase`` and ``z_threshold`` standard
    errors. The first threshold ignores negligible changes on high-volume days, and the second ignores
    sampling noise on low-volume days. A day without a baseline passes.
    """
    null_count_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.col(name).isNull()).alias("null_values"),
        )
        for name in columns
    ]
    daily_counts_df = (
        df.filter(F.col("ingested_at").isNotNull())
        .groupBy(times.utc_day("ingested_at").alias("ingest_day"))
        .agg(
            F.count("*").alias("sightings"), F.array(*null_count_exprs).alias("columns")
        )
        .select("ingest_day", F.inline("columns"), "sightings")
    )
    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy(F.unix_date("ingest_day"))
        .rangeBetween(-baseline_days, -1)
    )
    null_count = F.col("null_values")
    row_count = F.col("sightings")
    baseline_nulls = F.sum(null_count).over(baseline_window)
    baseline_rows = F.sum(row_count).over(baseline_window)
    null_rate = null_count / row_count
    baseline_rate = baseline_nulls / baseline_rows
    pooled_rate = (null_count + baseline_nulls) / (row_count + baseline_rows)
    std_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / row_count + 1 / baseline_rows)
    )
    passed = F.coalesce(
        null_rate - baseline_rate
        <= F.greatest(std_error * z_threshold, F.lit(min_increase)),
        F.lit(True),
    )
    return daily_counts_df.withColumns(
        {"null_share": null_rate, "usual_share": baseline_rate, "passed": passed}
    )


def staging_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each staging column's daily null rate for a significant increase over the preceding week."""
    return check_null_drift(stage(read_posts_raw(spark, data_dir)), POST_COLUMNS)
