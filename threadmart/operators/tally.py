"""Row counts collected as observed metrics during a job, to avoid a second pass over the data."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a task.
_ROWS_PER_TASK = 1 << 33


class Tally:
    """Row counter that detects task retries, since Spark sums metrics from every attempt of a pre-shuffle task."""

    def __init__(self) -> None:
        self._observation = Observation()

    def counting(self, df: DataFrame, condition: Column) -> DataFrame:
        first_row_ids = F.collect_list(
            F.when(F.col("_position") % _ROWS_PER_TASK == 0, F.col("_position"))
        )
        count = F.when(
            F.size(first_row_ids) == F.size(F.array_distinct(first_row_ids)),
            F.count_if(condition),
        )
        indexed_df = df.withColumn("_position", F.monotonically_increasing_id())
        return indexed_df.observe(self._observation, count.alias("count")).drop(
            "_position"
        )

    def result(self) -> int | None:
        """Return the matching row count from the finished job, or None if a recount is needed."""
        return self._observation.get["count"]
