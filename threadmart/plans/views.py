"""Catalog registration and temporary views for querying warehouse tables by name in SQL."""

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions.times import utc_day
from threadmart.models import staging
from threadmart.plans.builds import CastErrorPolicy
from threadmart.plans.incremental import (
    INCREMENT_START,
    ingested_before,
    ingested_since,
    run_increment,
)
from threadmart.sources.inputs import read_posts_raw
from threadmart.storage.scratch import materialize
from threadmart.storage.warehouse import BRONZE_NAME, Warehouse

# Maps each model to its date and score columns.
_DAY_AND_SCORE_COLUMNS = {
    staging.VIEW: ("created_ts", "score"),
    "posts_clean": ("created_ts", "score"),
    "dim_date": ("date_day", None),
    "dim_community": ("last_seen_date", None),
    "fct_daily_activity": ("date_day", "total_score"),
}


def publish(warehouse: Warehouse, database: str) -> None:
    """Register staging, bronze and every model in ``database``, visible to all sessions that share the session catalog.

    Staging is computed from bronze at query time. The other entries point to the files of the latest completed
    build and are updated by each subsequent build.
    """
    warehouse.publish(database)
    warehouse.define_name(staging.VIEW, staging.view_sql(f"`{database}`.{BRONZE_NAME}"))


def register_temp_views(warehouse: Warehouse) -> None:
    """Register staging and every built table as session-scoped temporary views of their current snapshots."""
    if warehouse.bronze.exists():
        bronze = warehouse.bronze.read()
        bronze.createOrReplaceTempView(BRONZE_NAME)
        staging.publish_view(bronze)
    for name, table in warehouse.models().items():
        if table.exists():
            table.read().createOrReplaceTempView(name)


def summarize_published_models(spark: SparkSession, database: str) -> DataFrame:
    """Return each model's row count, latest date and total score, queried by name through the catalog."""

    def summarize_model(model: str, date_col: str, score_col: str | None) -> DataFrame:
        return spark.table(f"{database}.{model}").select(
            F.lit(model).alias("model"),
            F.count("*").alias("row_count"),
            F.max(utc_day(date_col) if date_col == "created_ts" else date_col).alias(
                "last_day"
            ),
            (
                F.coalesce(F.sum(score_col), F.lit(0))
                if score_col
                else F.lit(None).cast("long")
            ).alias("total_score"),
        )

    return reduce(
        DataFrame.union,
        [
            summarize_model(model, *columns)
            for model, columns in _DAY_AND_SCORE_COLUMNS.items()
        ],
    )


def warehouse_publish_by_name(
    spark: SparkSession, data_dir: str, since: datetime = INCREMENT_START
) -> DataFrame:
    """Summarize the published models from another session after a first build, a bronze append and a second build."""
    bronze = read_posts_raw(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    database = f"forum_{uuid.uuid4().hex}"
    reader_session = spark.newSession()

    def capture_summary(phase: str) -> DataFrame:
        summary = materialize(
            summarize_published_models(reader_session, database).select(
                F.lit(phase).alias("moment"), "*"
            )
        )
        return spark.read.schema(summary.schema).parquet(*summary.inputFiles())

    warehouse.bronze.append(bronze.filter(ingested_before(since)))
    publish(warehouse, database)
    run_increment(warehouse, CastErrorPolicy.DROP)
    after_first_build = capture_summary("first_build")
    warehouse.bronze.append(bronze.filter(ingested_since(since)))
    after_append = capture_summary("bronze_appended")
    run_increment(warehouse, CastErrorPolicy.DROP)
    return after_first_build.union(after_append).union(capture_summary("second_build"))
