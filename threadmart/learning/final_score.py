"""Predict a post's final score from its first observation, which is captured while the post is still new."""

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.learning.split import TRAINING_END, is_training
from threadmart.models.archive import VISIT_ORDER, filter_with_post_id
from threadmart.sources.inputs import read_post_archive
from threadmart.storage.scratch import materialize

# A small L2 penalty keeps the regression solvable when a feature is constant or there are few posts.
RIDGE_PENALTY = 1e-3


def log_count(count: Column | str) -> Column:
    """Apply log(1 + n) to a heavy-tailed score or comment count, treating negatives and nulls as zero."""
    return F.log1p(F.greatest(count, F.lit(0)))


def get_first_and_final_scores(visits: DataFrame) -> DataFrame:
    """Return the first and final scores of posts seen at two distinct times, requiring both and a creation time."""
    visit = F.struct(*VISIT_ORDER, "score", "num_comments", "created_ts")
    first_and_final = (
        filter_with_post_id(visits)
        .groupBy("post_id")
        .agg(F.min(visit).alias("first"), F.max(visit).alias("final"))
    )
    posts = first_and_final.filter(
        F.col("first.ingested_at") < F.col("final.ingested_at")
    ).select(
        "post_id",
        "final.created_ts",
        F.col("first.ingested_at").alias("first_seen_at"),
        F.col("first.score").alias("first_score"),
        F.col("first.num_comments").alias("first_comments"),
        F.col("final.score").alias("final_score"),
    )
    return posts.dropna(subset=["created_ts", "first_score", "final_score"])


def _build_features() -> dict[str, Column]:
    """Build the feature columns, with age interaction terms because the same score means more on a newer post."""
    age_hours = times.micros_between("created_ts", "first_seen_at") / times.to_micros(
        timedelta(hours=1)
    )
    log_age = F.log(F.least(F.greatest(age_hours, F.lit(1 / 60)), F.lit(24.0 * 30)))
    log_score = log_count("first_score")
    log_comments = log_count("first_comments")
    return {
        "log_score": log_score,
        "log_comments": log_comments,
        "log_age": log_age,
        "log_age_squared": log_age * log_age,
        "score_by_age": log_score * log_age,
        "comments_by_age": log_comments * log_age,
        "has_no_score": (F.col("first_score") <= 0).cast("double"),
        "comments_unknown": F.col("first_comments").isNull().cast("double"),
    }


def predict_final_scores(visits: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict final log scores by linear regression. The normal equation solver needs only one training pass."""
    features = _build_features()
    posts = materialize(get_first_and_final_scores(visits)).withColumns(
        {**features, "label": log_count("final_score")}
    )
    posts = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        posts
    )
    train_df = posts.filter(is_training(cutoff))
    test_df = posts.filter(~is_training(cutoff))
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", F.col("log_score"))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
            .fit(train_df)
            .transform(test_df)
        )
    return predictions.select(
        "post_id",
        "first_score",
        "final_score",
        F.greatest("prediction", F.lit(0.0)).alias("predicted_log_score"),
    )


def final_score_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return the predicted final log score and actual first and final scores for each post at or after the cutoff."""
    return predict_final_scores(read_post_archive(spark, data_dir), cutoff)
