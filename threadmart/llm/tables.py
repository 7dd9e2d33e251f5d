"""Read corpus tables from a data directory. Each is a Parquet file or directory named ``<table>.parquet``.

The tables are ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession

from threadmart.sources.inputs import input_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table))
