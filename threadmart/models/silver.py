"""Silver layer: the current state of every post."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.models.payload_columns import get_payload_columns
from threadmart.models.staging import (
    ENVELOPE_COLUMNS,
    ID_ONLY,
    filter_castable,
    is_uncastable,
    sightings,
    stage,
)
from threadmart.operators.ranking import first_per_key
from threadmart.sources.inputs import read_posts_raw

SILVER_COLUMNS = (
    "run_id",
    "post_id",
    "community",
    "created_ts",
    "ingested_at",
    "title",
    "selftext",
    "score",
    "num_comments",
    "author",
    "post_url",
)

OBSERVATION_KEY = ("run_id", "child_index")
# Sort key for observations: greater values are newer, and null sorts lowest.
OBSERVATION_ORDER = ("ingested_at", "run_id")
TEXT_COLUMNS = ("title", "selftext", "author", "post_url")

# An observation with a null in any of these cannot be loaded into the star schema.
REQUIRED_COLUMNS = ("post_id", "community", "ingested_at", "created_ts")


def _newest_first() -> list[Column]:
    return [F.desc_nulls_last(name) for name in OBSERVATION_ORDER]


def select_silver_columns(staged: DataFrame) -> DataFrame:
    """Select the silver columns present in ``staged``, followed by any user-defined payload columns."""
    payload_names = [column.name for column in get_payload_columns(staged.schema)]
    return staged.select(
        *[name for name in SILVER_COLUMNS if name in staged.columns], *payload_names
    )


def get_latest_observations(staged: DataFrame) -> DataFrame:
    """Return the latest observation of each post, breaking ties so that rebuilds are deterministic."""
    return select_silver_columns(
        first_per_key(staged, ["post_id"], [*_newest_first(), "child_index"])
    )


def deduplicate_and_flag_invalid(
    cleaned: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Return each post's latest valid observation, plus each distinct invalid one with its ``reason``.

    An observation is invalid if it has a cast error or a null in any of ``required_columns``.
    Valid and invalid rows are deduplicated in a single shuffle.
    """
    reason = F.when(is_uncastable(), "uncastable")
    for name in required_columns:
        reason = reason.when(F.col(name).isNull(), f"missing_{name}")
    invalid_row_key = F.when(F.col("reason").isNotNull(), F.struct(*OBSERVATION_KEY))
    flagged = cleaned.withColumn("reason", reason).withColumn(
        "_set_aside", invalid_row_key
    )
    return first_per_key(
        flagged, ["post_id", "_set_aside"], [*_newest_first(), "child_index"]
    ).drop("_set_aside")


def keep_newer(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the newer of each post's existing and incoming rows, preferring the existing row on a tie."""
    combined = existing.withColumn("_incoming", F.lit(False)).unionByName(
        incoming.withColumn("_incoming", F.lit(True))
    )
    return first_per_key(combined, ["post_id"], [*_newest_first(), "_incoming"]).drop(
        "_incoming"
    )


def current_posts(
    spark: SparkSession, data_dir: str, texts: tuple[str, ...] = ID_ONLY
) -> DataFrame:
    """Compute silver directly from bronze in ``data_dir``, with only the text columns listed in ``texts``."""
    return get_latest_observations(stage(read_posts_raw(spark, data_dir), texts))


def build_legacy_posts(bronze: DataFrame) -> DataFrame:
    """Return every castable observation in the legacy silver schema, without text cleaning."""
    return filter_castable(sightings(bronze)).select(
        *ENVELOPE_COLUMNS,
        "post_id",
        "title",
        "selftext",
        "score",
        "num_comments",
        "author",
        "permalink",
        "url",
        "is_self",
        F.col("created_ts").alias("created_at_utc"),
    )
