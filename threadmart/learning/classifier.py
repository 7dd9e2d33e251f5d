"""Post topic classification, trained on titles from communities with a known topic."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions.text import terms
from threadmart.learning.split import TRAINING_END, is_training
from threadmart.models.archive import archived_posts, filter_with_created_time
from threadmart.models.watchlist import get_community_topics
from threadmart.operators.joins import lookup_join
from threadmart.sources.inputs import read_watchlist
from threadmart.storage.scratch import materialize

# Terms are hashed into this many features, so the model's size does not grow with the vocabulary.
NUM_FEATURES = 1 << 16
SMOOTHING = 0.1


def _with_terms(posts: DataFrame) -> DataFrame:
    # Uppercase first so that variants such as 'ß' and 'SS' normalize to the same term.
    return posts.withColumn("terms", terms(F.upper(F.coalesce("title", F.lit("")))))


def fit_topic_model(train_df: DataFrame) -> PipelineModel:
    """Fit multinomial naive Bayes on (title, topic). Training is one aggregation, and prediction needs no shuffle."""
    indexer = StringIndexer(
        inputCol="topic", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING, probabilityCol="", rawPredictionCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted_topic", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(_with_terms(train_df)))


def predict_topics(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Add a ``predicted_topic`` column based only on the title."""
    return model.transform(_with_terms(posts)).select(*posts.columns, "predicted_topic")


def classify_posts_from_cutoff(
    posts: DataFrame, watchlist: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on labelled posts before ``cutoff`` and classify the rest. Predictions are null without training data."""
    titles = filter_with_created_time(posts).select(
        "post_id", "community", "title", is_training(cutoff).alias("is_training")
    )
    titles = materialize(
        lookup_join(titles, get_community_topics(watchlist), ["community"], "left")
    )
    train_df = titles.filter(F.col("is_training") & F.col("topic").isNotNull())
    test_df = titles.filter(~F.col("is_training"))
    if train_df.isEmpty():
        predictions = test_df.withColumn("predicted_topic", F.lit(None).cast("string"))
    else:
        predictions = predict_topics(fit_topic_model(train_df), test_df)
    return predictions.select("post_id", "community", "topic", "predicted_topic")


def post_topic_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return the predicted topic and the community's topic, if any, for each post at or after the cutoff."""
    return classify_posts_from_cutoff(
        archived_posts(spark, data_dir), read_watchlist(spark, data_dir), cutoff
    )
