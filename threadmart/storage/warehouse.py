"""Warehouse table definitions, storage locations and partitioning."""

from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from threadmart.functions.times import month_start, utc_day, week_start
from threadmart.schemas import BRONZE, STRING
from threadmart.session import apply_required_settings
from threadmart.storage.folder import Folder
from threadmart.storage.scratch import scratch_folder
from threadmart.storage.table import Partitioning, Table

TABLE_AREAS = ("bronze", "silver", "gold", "live", "quarantine", "reports", "exports")

# The stored bronze table also records the source batch or file of each envelope.
STORED_BRONZE_SCHEMA = StructType(list(BRONZE)).add("origin", STRING)

BRONZE_NAME = "posts_raw"
_PUBLISHED_FILE = "published.json"


def partition_by_day(timestamp_col: str, name: str = "day") -> Partitioning:
    return Partitioning(name, timestamp_col, utc_day)


def partition_by_week(timestamp_col: str, name: str = "week") -> Partitioning:
    return Partitioning(name, timestamp_col, lambda column: week_start(utc_day(column)))


BY_INGEST_DAY = partition_by_day("ingested_at", "ingest_day")
# A post on a listing page today was also there at the previous fetch, regardless of its age.
# Partitioning by last-seen week therefore limits an incremental load to the latest partitions.
BY_SEEN_WEEK = partition_by_week("ingested_at", "seen_week")
BY_WEEK = Partitioning("week_start", "date_day", week_start)
BY_MONTH = Partitioning("month_start", "date_day", month_start)


class Warehouse:
    """A collection of tables under one root directory. Nothing is created until a table is written."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        apply_required_settings(spark)
        self.spark = spark
        self.folder = Folder(spark, path)
        self.bronze = self._named("bronze", BRONZE_NAME, BY_INGEST_DAY)
        self.envelope_ids = self.table("bronze/envelope_ids")
        self.posts_clean = self._named("silver", "posts_clean", BY_SEEN_WEEK)
        self.daily_totals = self.table("silver/daily_sums")
        self.dim_date = self._named("gold", "dim_date")
        self.dim_community = self._named("gold", "dim_community")
        self.fct_daily_activity = self._named("gold", "fct_daily_activity", BY_MONTH)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space that lasts for the lifetime of the application."""
        return cls(spark, scratch_folder(spark).path)

    def adopt_bronze(self, path: str) -> None:
        """Register existing Parquet files of envelopes in the bronze table without copying them."""
        self.bronze.adopt(path, STORED_BRONZE_SCHEMA)

    def table(
        self,
        name: str,
        partitioning: Partitioning | None = None,
        file_format: str = "parquet",
    ) -> Table:
        return Table(self.folder / name, partitioning, file_format)

    def models(self) -> dict[str, Table]:
        """Return the silver and gold tables, keyed by name."""
        return {
            "posts_clean": self.posts_clean,
            "dim_date": self.dim_date,
            "dim_community": self.dim_community,
            "fct_daily_activity": self.fct_daily_activity,
        }

    def model(self, name: str) -> Table:
        return self.models()[name]

    def quarantine(self, name: str) -> Table:
        return self.table(f"quarantine/{name}")

    def obsolete_paths(self) -> list[str]:
        """Return the directories that are not referenced by the latest version of any table."""
        table_names = [
            f"{area}/{name}"
            for area in TABLE_AREAS
            for name in (self.folder / area).names()
        ]
        return [
            path for name in table_names for path in self.table(name).obsolete_paths()
        ]

    def database(self) -> str | None:
        """Return the session catalog database the warehouse is published to, or None if it is unpublished."""
        return (
            self.folder.read_json(_PUBLISHED_FILE)["database"]
            if (self.folder / _PUBLISHED_FILE).exists()
            else None
        )

    def publish(self, database: str) -> None:
        """Publish bronze and the models as views in ``database``. Later commits from any job update the views."""
        if not database.isidentifier() or self.database() not in (None, database):
            raise ValueError(
                f"{database!r} is no plain name, or the warehouse is published under another"
            )
        if not self.database():
            self.folder.publish_json(_PUBLISHED_FILE, {"database": database})
        for name, table in {BRONZE_NAME: self.bronze, **self.models()}.items():
            if table.exists():
                self._move_name(name, table)

    def define_name(self, name: str, query: str) -> None:
        """Atomically create or update the published view ``name`` with ``query`` as its definition.

        Stored tables are also published as views. A session caches a catalog table's file listing until it is
        explicitly refreshed, whereas it resolves a view on every query.
        """
        database = self.database()
        location = (self.folder / "catalog").qualified_path().replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'"
        )
        ddl_command = (
            "ALTER"
            if self.spark.catalog.tableExists(f"`{database}`.{name}")
            else "CREATE"
        )
        self.spark.sql(f"{ddl_command} VIEW `{database}`.{name} AS {query}")

    def _named(
        self, area: str, name: str, partitioning: Partitioning | None = None
    ) -> Table:
        return replace(
            self.table(f"{area}/{name}", partitioning),
            on_commit=partial(self._move_name, name),
        )

    def _move_name(self, name: str, table: Table) -> None:
        if self.database():
            self.define_name(
                name,
                table.as_sql(
                    BRONZE.names if name == BRONZE_NAME else table.schema().names
                ),
            )
