"""Readers for the raw input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadmart import schemas
from threadmart.session import apply_required_settings
from threadmart.storage.warehouse import Warehouse


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    apply_required_settings(spark)
    return spark.read.schema(schema).parquet(path)


def read_posts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, input_path(data_dir, "posts_raw"), schemas.BRONZE)


def read_listing_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(
        spark, input_path(data_dir, "listing_responses"), schemas.LISTING_RESPONSES
    )


def read_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, input_path(data_dir, "batch_lines"), schemas.BATCH_LINES)


def read_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(
        spark, input_path(data_dir, "post_archive"), schemas.POST_ARCHIVE
    )


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, input_path(data_dir, "watchlist"), schemas.WATCHLIST)


def create_temp_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with bronze seeded from ``posts_raw``. The source data is never modified."""
    warehouse = Warehouse.temporary(spark)
    warehouse.adopt_bronze(input_path(data_dir, "posts_raw"))
    return warehouse
