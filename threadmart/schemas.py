"""Explicit schemas for the raw inputs. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(source_schema: StructType, *names: str) -> StructType:
    return StructType([source_schema[name] for name in names])


# One envelope per fetched page. ``params`` and ``raw_response`` hold JSON strings.
BRONZE = schema(
    run_id=STRING,
    ingested_at=TIMESTAMP,
    source=STRING,
    community=STRING,
    params=STRING,
    raw_response=STRING,
)
BRONZE_JSON_COLUMNS = ("params", "raw_response")

# One row per request attempt, as landed by the fetcher.
LISTING_RESPONSES = schema(
    fetch_id=LONG,
    batch_id=STRING,
    community=STRING,
    params=STRING,
    attempt=LONG,
    fetched_at=TIMESTAMP,
    http_status=LONG,
    body=STRING,
)

# One row per line of a newline-delimited JSON file pending ingestion.
BATCH_LINES = schema(file_name=STRING, line_no=LONG, line_text=STRING)

# One row per post snapshot, from the historical export.
POST_ARCHIVE = schema(
    snapshot_id=LONG,
    ingested_at=TIMESTAMP,
    community=STRING,
    post_id=STRING,
    title=STRING,
    selftext=STRING,
    score=LONG,
    num_comments=LONG,
    author=STRING,
    permalink=STRING,
    url=STRING,
    is_self=BOOLEAN,
    created_ts=TIMESTAMP,
)

# The manually maintained list of communities to fetch.
WATCHLIST = schema(
    community=STRING, topic=STRING, page_limit=LONG, added_on=DATE, is_active=BOOLEAN
)
