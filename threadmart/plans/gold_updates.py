"""Incremental refresh of gold, shuffling only the data affected by changes in silver.

Each gold table is derived from the daily totals. The deltas appended to the totals since its last
refresh identify the affected communities and the earliest changed date of each.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmart.models import gold
from threadmart.operators.joins import lookup_join
from threadmart.operators.merge import apply_diff, sync_from_source
from threadmart.operators.ranking import top_n_per_key
from threadmart.plans.builds import GOLD_MODELS, update_totals
from threadmart.session import run_concurrently
from threadmart.storage.scratch import scratch_space
from threadmart.storage.table import CommitMarkers, Table
from threadmart.storage.warehouse import Warehouse


def find_affected_communities(deltas: DataFrame) -> DataFrame:
    """Return each community with changed totals and its ``first_change``, a struct so that a null date sorts first."""
    return (
        gold.net_sums(deltas)
        .groupBy("community")
        .agg(F.min(F.struct("date_day")).alias("first_change"))
    )


def _update_calendar(
    calendar: Table,
    sums: DataFrame,
    affected_communities: DataFrame,
    marks: CommitMarkers,
) -> None:
    """Rebuild the date dimension in full, since it has only one row per day."""
    calendar.replace(gold.calendar(gold.totals_from_signed_sums(sums)), marks)


def _update_dimension(
    dimension: Table,
    sums: DataFrame,
    affected_communities: DataFrame,
    marks: CommitMarkers,
) -> None:
    def filter_affected(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, affected_communities, ["community"], "semi", match_nulls=True
        )

    recomputed_df = gold.community_dimension(
        gold.totals_from_signed_sums(filter_affected(sums))
    )
    apply_diff(
        dimension,
        recomputed_df,
        ["community"],
        filter_affected(dimension.revisable()),
        marks,
    )


def _update_fact(
    fact: Table, sums: DataFrame, affected_communities: DataFrame, marks: CommitMarkers
) -> None:
    """Recompute each community from its earliest changed date, using the preceding rows as trend window lookback."""
    existing_df, sums = (
        lookup_join(df, affected_communities, ["community"], match_nulls=True)
        for df in (fact.revisable(), sums)
    )
    is_affected = F.struct("date_day") >= F.col("first_change")
    measures = gold.compute_daily_measures(
        gold.totals_from_signed_sums(sums.filter(is_affected))
    )
    preceding_df = existing_df.filter(~is_affected).select(*measures.columns)
    lookback_df = top_n_per_key(
        preceding_df,
        ["community"],
        [F.desc_nulls_last("date_day")],
        gold.TREND_WINDOW_ROWS - 1,
        "rows_back",
    )
    trends_df = gold.with_trends(
        measures.unionByName(lookback_df, allowMissingColumns=True)
    )
    recomputed_df = trends_df.filter(F.col("rows_back").isNull()).select(
        *gold.FACT_COLUMNS
    )
    apply_diff(
        fact, recomputed_df, gold.FACT_KEY, existing_df.filter(is_affected), marks
    )


_MODEL_UPDATERS = {
    "dim_date": _update_calendar,
    "dim_community": _update_dimension,
    "fct_daily_activity": _update_fact,
}


def _refresh_model(warehouse: Warehouse, model: str) -> None:
    table = warehouse.model(model)
    totals = warehouse.daily_totals

    def apply_deltas(deltas: DataFrame, marks: CommitMarkers) -> None:
        with scratch_space() as scratch:
            _MODEL_UPDATERS[model](
                table,
                totals.read(),
                scratch.keep(find_affected_communities(deltas)),
                marks,
            )

    sync_from_source(
        totals,
        table,
        lambda sums: GOLD_MODELS[model](gold.totals_from_signed_sums(sums)),
        apply_deltas,
    )


def refresh_gold(
    warehouse: Warehouse, models: Collection[str] = tuple(GOLD_MODELS)
) -> None:
    """Insert, update and delete the gold rows affected by changes in silver."""
    update_totals(warehouse)
    run_concurrently(
        warehouse.spark, [partial(_refresh_model, warehouse, model) for model in models]
    )
