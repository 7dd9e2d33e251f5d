"""The daily pipeline: from landed responses to validated gold tables, with a quality gate after each layer."""

from collections.abc import Collection, Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmart.functions import times
from threadmart.models import gold
from threadmart.plans import stages
from threadmart.plans.builds import GOLD_MODELS, CastErrorPolicy
from threadmart.plans.incremental import run_increment
from threadmart.plans.journal import QualityGateError, Stage, read_journals, run_stages
from threadmart.quality.freshness import AFTER_LAST_LOAD, TWO_DAYS_LATER
from threadmart.quality.suites import (
    GOLD_CHECKS,
    SILVER_CHECKS,
    Check,
    get_layer_checks,
)
from threadmart.schemas import TIMESTAMP, STRING, LONG, schema
from threadmart.session import run_concurrently, create_local_df
from threadmart.sources.inputs import read_listing_responses, create_temp_warehouse
from threadmart.storage.warehouse import Warehouse

LAYERS = ("bronze", "silver", "gold")


def run_daily(
    warehouse: Warehouse,
    responses: DataFrame | str | None = None,
    clock: datetime | None = None,
    layers: Collection[str] = LAYERS,
    run_id: str | None = None,
    on_fault: CastErrorPolicy = CastErrorPolicy.QUARANTINE,
    stop_after: str | None = None,
    incremental: bool = False,
    declared: Sequence[Check] = (),
) -> str:
    """Run the selected layers and return the run ID, which defaults to the formatted ``clock`` timestamp.

    ``responses`` is a DataFrame or the path of a landing folder, from which only days not yet fully
    processed are read. Calling again with the same ID resumes the run. A failed quality gate raises
    ``QualityGateError``, and no later stages run. An ``incremental`` run parses only the new envelopes
    and merges them into silver and gold, with the same gates and the same result as a full rebuild. The
    ``declared`` checks are added to the quality gates of their models' layers.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(f"Unknown layers: {sorted(unknown_layers)}")
    clock = clock or times.now()
    run_id = run_id or times.format_compact_timestamp(clock)
    plan = []
    if "bronze" in layers:
        if responses is not None:
            plan.append(
                Stage("load_bronze", partial(stages.load_stage, warehouse, responses))
            )
        plan.append(
            Stage("freshness", partial(stages.freshness_gate, warehouse, clock))
        )
    if "silver" in layers:
        plan.append(
            Stage(
                "build_silver",
                partial(stages.silver_stage, warehouse, on_fault, incremental),
            )
        )
        plan.append(
            Stage(
                "test_silver",
                partial(
                    stages.checks_gate, warehouse, get_layer_checks("silver", declared)
                ),
            )
        )
    if "gold" in layers:
        for model in GOLD_MODELS:
            plan.append(
                Stage(
                    f"build_{model}",
                    partial(stages.gold_model_stage, warehouse, model, incremental),
                )
            )
        plan.append(
            Stage(
                "test_gold",
                partial(
                    stages.checks_gate, warehouse, get_layer_checks("gold", declared)
                ),
            )
        )
    run_stages(warehouse, run_id, plan, stop_after)
    return run_id


def _latest_fetch_time(responses: DataFrame) -> datetime:
    latest_micros = responses.agg(F.unix_micros(F.max("fetched_at"))).first()[0]
    return times.now() if latest_micros is None else times.from_micros(latest_micros)


def run_on_folder(
    spark: SparkSession, data_dir: str, stops: Collection[str | None] = (None,)
) -> Warehouse:
    """Run as of the latest fetch time. Each entry in ``stops`` is one attempt, resumed from persisted state only."""
    warehouse = create_temp_warehouse(spark, data_dir)
    responses = read_listing_responses(spark, data_dir)
    clock = _latest_fetch_time(responses)
    with suppress(stages.StaleBronzeError):
        for stop_after in stops:
            run_daily(
                Warehouse(spark, warehouse.folder.path),
                responses,
                clock,
                stop_after=stop_after,
            )
    return warehouse


def _read_outputs_or_empty(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the silver and fact tables, substituting an empty DataFrame if a quality gate blocked the build."""
    posts_schema = schema(
        community=STRING, created_ts=TIMESTAMP, score=LONG, num_comments=LONG
    )
    empty_df = create_local_df(warehouse.spark, [], posts_schema)
    posts = warehouse.posts_clean
    fact = warehouse.fct_daily_activity
    return (
        posts.read() if posts.exists() else empty_df,
        (
            fact.read().select(*gold.FACT_COLUMNS)
            if fact.exists()
            else gold.daily_fact(gold.daily_totals(empty_df))
        ),
    )


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline and return the fact table, empty if bronze is stale. Raises if a check fails."""
    _, fact = _read_outputs_or_empty(run_on_folder(spark, data_dir))
    return fact


def daily_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from existing bronze data, then ingest the landed responses incrementally.

    Returns the fact table, or an empty DataFrame if bronze is stale. Raises if a check fails.
    """
    warehouse = create_temp_warehouse(spark, data_dir)
    responses = read_listing_responses(spark, data_dir)
    run_increment(warehouse)
    succeeded = False
    with suppress(stages.StaleBronzeError):
        run_daily(warehouse, responses, _latest_fetch_time(responses), incremental=True)
        succeeded = True
    return (
        warehouse.fct_daily_activity.read()
        .select(*gold.FACT_COLUMNS)
        .filter(F.lit(succeeded))
    )


def warehouse_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by stopping and resuming the daily run twice, then count rows per community in every layer."""
    warehouse = run_on_folder(
        spark, data_dir, stops=["load_bronze", "build_dim_date", None]
    )
    posts, fact = _read_outputs_or_empty(warehouse)
    layers = [
        warehouse.bronze.read().select(
            F.lower("community").alias("community"), F.lit(1).alias("bronze_rows")
        ),
        posts.select("community", F.lit(1).alias("silver_posts")),
        fact.select(
            "community",
            F.lit(1).alias("fact_days"),
            F.col("posts_count").alias("fact_posts"),
        ),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), layers
    )
    return combined_df.groupBy("community").agg(
        *[
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in combined_df.drop("community").columns
        ]
    )


def run_transforms(
    warehouse: Warehouse, run_id: str, clock: datetime, on_fault: CastErrorPolicy
) -> None:
    """Run the quality-gated pipeline on existing bronze data, building gold in a single stage."""
    plan = [
        Stage("freshness", partial(stages.freshness_gate, warehouse, clock)),
        Stage("build_silver", partial(stages.silver_stage, warehouse, on_fault)),
        Stage("test_silver", partial(stages.checks_gate, warehouse, SILVER_CHECKS)),
        Stage("build_gold", partial(stages.gold_stage, warehouse)),
        Stage("test_gold", partial(stages.checks_gate, warehouse, GOLD_CHECKS)),
    ]
    run_stages(warehouse, run_id, plan)


def gated_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each stage for a run on stale bronze and for a run under each cast error policy."""

    def run_scenario(
        run_id: str, clock: datetime, on_fault: CastErrorPolicy
    ) -> DataFrame:
        warehouse = create_temp_warehouse(spark, data_dir)
        with suppress(QualityGateError):
            run_transforms(warehouse, run_id, clock, on_fault)
        return read_journals(warehouse)

    scenarios = [
        partial(run_scenario, "stale", TWO_DAYS_LATER, CastErrorPolicy.DROP),
        partial(run_scenario, "strict", AFTER_LAST_LOAD, CastErrorPolicy.FAIL),
        partial(run_scenario, "lenient", AFTER_LAST_LOAD, CastErrorPolicy.DROP),
        partial(
            run_scenario, "quarantine", AFTER_LAST_LOAD, CastErrorPolicy.QUARANTINE
        ),
    ]
    journals = reduce(DataFrame.unionByName, run_concurrently(spark, scenarios))
    return journals.select(
        F.col("run_id").alias("run_name"), "stage_no", "stage", "status", "figure"
    )
