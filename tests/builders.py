"""Builders for small test inputs. All posts, authors and malformed payloads are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmart import schemas
from threadmart.session import create_local_df

SCHEMAS = {
    "posts_raw": schemas.BRONZE,
    "listing_responses": schemas.LISTING_RESPONSES,
    "batch_lines": schemas.BATCH_LINES,
    "post_archive": schemas.POST_ARCHIVE,
    "watchlist": schemas.WATCHLIST,
}


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def make_post(post_id: str | None, created: str = "2025-01-10", **fields) -> dict:
    defaults = {
        "title": "Title",
        "score": 1,
        "num_comments": 0,
        "created_utc": at(created).timestamp(),
    }
    return {"id": post_id, **defaults, **fields}


def make_listing(*posts: dict) -> str:
    return json.dumps(
        {"data": {"children": [{"data": post} for post in posts]}}, ensure_ascii=False
    )


def envelope(
    run_id: str,
    payload: str | None,
    ingested: str | None = "2025-01-19",
    community: str | None = "News",
) -> dict:
    return {
        "run_id": run_id,
        "ingested_at": ingested and at(ingested),
        "source": "forum",
        "community": community,
        "params": '{"limit": 5}',
        "raw_response": payload,
    }


def make_response(
    fetch_id: int,
    batch_id: str,
    community: str,
    status: int | None,
    body: str | None,
    **fields,
) -> dict:
    return {
        "fetch_id": fetch_id,
        "batch_id": batch_id,
        "community": community,
        "params": '{"limit": 5}',
        "attempt": 1,
        "fetched_at": at("2025-01-20"),
        "http_status": status,
        "body": body,
        **fields,
    }


def make_batch_lines(file_name: str, *lines: str | dict) -> list[dict]:
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line if isinstance(line, str) else json.dumps(line),
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def visit(
    snapshot_id: int,
    post_id: str | None,
    ingested: str = "2024-12-01",
    created: str | None = "2024-11-01",
    **fields,
) -> dict:
    timestamps = {"ingested_at": at(ingested), "created_ts": created and at(created)}
    return {
        "snapshot_id": snapshot_id,
        "post_id": post_id,
        "community": "News",
        **timestamps,
        **fields,
    }


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[table])


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Tuples under a layout such as 'key string, value long'."""
    schema = StructType.fromDDL(schema_ddl)
    return create_local_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def write_parquet(path: Path, table: str, rows: list[dict]) -> str:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)
    return str(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_parquet(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)
