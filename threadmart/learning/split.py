"""Time-based train/test split: models are trained on posts before a cutoff and evaluated on the rest."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmart.functions import times

TRAINING_END = times.utc_midnight(2024, 11, 11)


def is_training(cutoff: datetime) -> Column:
    """Check whether a post predates ``cutoff``. A null ``created_ts`` yields null, excluding it from both sets."""
    return F.col("created_ts") < times.timestamp_literal(cutoff)
