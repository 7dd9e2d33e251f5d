"""Reporting job: write the star schema reports from stored silver and gold, without reading bronze or modifying models."""

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.analytics import star
from threadmart.plans.daily import run_on_folder
from threadmart.schemas import DOUBLE, STRING, LONG, schema
from threadmart.session import run_concurrently, create_local_df
from threadmart.sources.inputs import read_watchlist
from threadmart.storage.table import Table
from threadmart.storage.warehouse import Warehouse

_FACT = "fct_daily_activity"
WATCHLIST = "watchlist"
_COLUMN_TOTALS_SCHEMA = schema(
    report=STRING,
    column_name=STRING,
    row_count=LONG,
    filled_rows=LONG,
    abs_total=DOUBLE,
)

# Maps each report name to its builder function and input tables.
REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "fct_calendar_trend": (star.calendar_trend, (_FACT,)),
    "daily_site_activity": (star.site_activity, (_FACT, "dim_date")),
    "star_weekend_profile": (
        star.weekend_profile,
        (_FACT, "dim_date", "dim_community"),
    ),
    "star_monthly_rollup": (star.monthly_rollup, (_FACT, WATCHLIST)),
    "star_weekly_growth": (star.weekly_growth, (_FACT,)),
    "trending_communities": (
        partial(star.trending, places=star.TRENDING_TOP_N),
        (_FACT,),
    ),
    "top_posts_per_day": (
        partial(star.top_posts, places=star.TOP_POSTS),
        ("posts_clean",),
    ),
}


def report_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(f"reports/{name}")


def write_reports(
    warehouse: Warehouse, watchlist: DataFrame, names: Collection[str] = tuple(REPORTS)
) -> None:
    """Overwrite the named reports concurrently. All of them read the same table versions."""
    if unknown_reports := set(names) - set(REPORTS):
        raise ValueError(f"Unknown reports: {sorted(unknown_reports)}")
    required_tables = {table for name in names for table in REPORTS[name][1]}
    tables = {
        table: watchlist if table == WATCHLIST else warehouse.model(table).read()
        for table in required_tables
    }

    def write_report(name: str) -> None:
        build_report, input_tables = REPORTS[name]
        report_table(warehouse, name).replace(
            build_report(*[tables[table] for table in input_tables])
        )

    run_concurrently(
        warehouse.spark, [partial(write_report, name) for name in set(names)]
    )


def compute_column_totals(report: DataFrame) -> DataFrame:
    """Return the row count, non-null count and sum of absolute values for each long or double column."""
    totals = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(field.name).alias("filled_rows"),
            F.coalesce(
                F.sum(F.abs(F.col(field.name).cast("double"))), F.lit(0.0)
            ).alias("abs_total"),
        )
        for field in report.schema
        if field.dataType in (LONG, DOUBLE)
    ]
    return report.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def stored_warehouse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline, write all reports and return their column totals, or no rows if bronze is stale."""
    warehouse = run_on_folder(spark, data_dir)
    if not warehouse.fct_daily_activity.exists():
        return create_local_df(spark, [], _COLUMN_TOTALS_SCHEMA)
    write_reports(warehouse, read_watchlist(spark, data_dir))
    totals = {
        name: compute_column_totals(report_table(warehouse, name).read())
        for name in REPORTS
    }
    return reduce(
        DataFrame.union,
        [df.select(F.lit(name).alias("report"), "*") for name, df in totals.items()],
    )
