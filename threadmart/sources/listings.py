"""Convert the site's listing responses to bronze envelopes.

A fetch requests one community's latest posts within one batch. The fetcher retries throttled
requests and lands every attempt; this module selects each fetch's final response from the landed data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions import json_values
from threadmart.operators.joins import lookup_join
from threadmart.operators.ranking import first_per_key
from threadmart.sources.inputs import read_listing_responses
from threadmart.storage.scratch import materialize

SITE = "https://www.forum.example"
SOURCE = "forum"
CHILDREN_PATH = ".data.children"
FETCH_KEY = ("batch_id", "community")

# Retry policy: retry these statuses up to MAX_ATTEMPTS attempts, with exponential backoff of 1, 2 and 4 seconds.
RETRYABLE_STATUSES = (429, 403)
MAX_ATTEMPTS = 3


def child_count(payload: Column | str) -> Column:
    """Return the number of entries in a listing, or null if the payload is not a listing."""
    return json_values.array_length(json_values.parse(payload), CHILDREN_PATH)


def is_refusal() -> Column:
    return F.coalesce(F.col("http_status").isin(*RETRYABLE_STATUSES), F.lit(False))


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add each response's ``outcome``. Retryable statuses and attempts past the limit are labeled 'throttled'."""
    status = F.col("http_status")
    return responses.withColumn(
        "outcome",
        F.when(is_refusal() | (F.col("attempt") > MAX_ATTEMPTS), "throttled")
        .when(status.isNull(), "timeout")
        .when(~status.between(200, 399), "http_error")
        .when(~json_values.is_valid("body"), "bad_body")
        .otherwise("ok"),
    )


def get_final_responses(responses: DataFrame) -> DataFrame:
    """Return the first response per fetch, preferring non-throttled ones, with its ``outcome`` and without the body."""
    classified_df = with_outcome(responses).drop("body")
    return first_per_key(
        classified_df,
        FETCH_KEY,
        [F.col("outcome") == "throttled", "attempt", "fetch_id"],
    )


def find_failed_batches(final_responses: DataFrame) -> DataFrame:
    """Return the IDs of batches with at least one unsuccessful fetch."""
    return (
        final_responses.filter(F.col("outcome") != "ok").select("batch_id").distinct()
    )


def envelopes(responses: DataFrame) -> DataFrame:
    """Build a bronze envelope for each response. The input must have one response per fetch.

    ``run_id`` is derived from the batch and community rather than generated randomly, so a retried
    task produces the same rows.
    """
    return responses.select(
        F.concat_ws("/", *FETCH_KEY).alias("run_id"),
        F.col("fetched_at").alias("ingested_at"),
        F.lit(SOURCE).alias("source"),
        "community",
        "params",
        F.col("body").alias("raw_response"),
        F.col("batch_id").alias("origin"),
    )


def summarize_retries(responses: DataFrame) -> DataFrame:
    """Return each fetch's outcome, throttled attempt count, backoff time and whether its whole batch succeeded."""
    final_responses = materialize(
        get_final_responses(responses).select(
            *FETCH_KEY, "outcome", "attempt", "fetch_id"
        )
    )
    attempt_order = F.struct("attempt", "fetch_id")
    throttled_attempts = responses.filter(
        is_refusal() & (F.col("attempt") <= MAX_ATTEMPTS)
    ).select(*FETCH_KEY, "attempt", "fetch_id")
    final_attempts = final_responses.select(
        *FETCH_KEY,
        F.when(F.col("outcome") != "throttled", attempt_order).alias("decider"),
    )
    throttle_counts_df = (
        lookup_join(throttled_attempts.distinct(), final_attempts, FETCH_KEY)
        .filter(F.col("decider").isNull() | (attempt_order < F.col("decider")))
        .groupBy(*FETCH_KEY)
        .agg(F.count("*").alias("refusals"))
    )
    failed_batches = find_failed_batches(final_responses).withColumn(
        "failed", F.lit(True)
    )
    throttle_count = F.coalesce("refusals", F.lit(0))
    return lookup_join(
        final_responses.join(throttle_counts_df, list(FETCH_KEY), "left"),
        failed_batches,
        ["batch_id"],
        "left",
    ).select(
        *FETCH_KEY,
        "outcome",
        F.when(F.col("outcome") != "throttled", F.col("fetch_id")).alias(
            "deciding_fetch_id"
        ),
        throttle_count.alias("refusals"),
        (F.pow(2, F.least(throttle_count, F.lit(MAX_ATTEMPTS))) - 1)
        .cast("long")
        .alias("backoff_seconds"),
        F.col("failed").isNull().alias("batch_ok"),
    )


def fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fetch's outcome, its total backoff time and whether its batch can be loaded."""
    return summarize_retries(read_listing_responses(spark, data_dir))
