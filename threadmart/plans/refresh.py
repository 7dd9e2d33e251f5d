"""Scheduled transformation job: build all models, then run all tests and persist a report."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from threadmart.models import staging
from threadmart.operators.tally import Tally
from threadmart.plans.builds import (
    GOLD_MODELS,
    CastErrorPolicy,
    build_gold,
    build_silver,
)
from threadmart.quality.suites import Check, check_stored_tables, get_layer_checks
from threadmart.schemas import BOOLEAN, STRING, LONG, schema
from threadmart.session import create_local_df
from threadmart.sources.inputs import create_temp_warehouse
from threadmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_LAYERS = {staging.VIEW: "staging", "posts_clean": "silver"} | dict.fromkeys(
    GOLD_MODELS, "gold"
)

MODEL_REPORT_SCHEMA = schema(
    model=STRING,
    layer=STRING,
    materialized=STRING,
    row_count=LONG,
    tests_run=LONG,
    tests_failed=LONG,
    failures=LONG,
    run_passed=BOOLEAN,
)


@dataclass(frozen=True)
class RefreshReport:
    """The overall test status and the stored reports, with one row per model and one per test."""

    passed: bool
    models: DataFrame
    tests: DataFrame


def _model_report_row(
    model: str, layer: str, row_count: int, results: list[Row]
) -> dict:
    model_results = [result for result in results if result.model == model]
    return {
        "model": model,
        "layer": layer,
        "materialized": "view" if layer == "staging" else "table",
        "row_count": row_count,
        "tests_run": len(model_results),
        "tests_failed": sum(not result.passed for result in model_results),
        "failures": sum(result.failures for result in model_results),
        "run_passed": all(result.passed for result in results),
    }


def full_refresh(
    warehouse: Warehouse,
    on_fault: CastErrorPolicy = CastErrorPolicy.DROP,
    declared: Sequence[Check] = (),
) -> RefreshReport:
    """Rebuild and test all models.

    Unlike the daily run, this has no quality gates: failed tests are reported, but the tables stay published.
    """
    spark, staged_counter = warehouse.spark, Tally()
    staging_view = staging.publish_view(warehouse.bronze.read())
    build_silver(warehouse, on_fault, staged_counter)
    build_gold(warehouse)

    results_df = check_stored_tables(
        warehouse,
        get_layer_checks("silver", declared) + get_layer_checks("gold", declared),
    )
    results = results_df.collect()
    # Spark prunes the stages upstream of an empty result from its plan, which also drops their row count metric.
    staged_row_count = (
        warehouse.posts_clean.row_count() and staged_counter.result()
    ) or staging_view.count()
    passed = all(result.passed for result in results)
    row_counts = {staging.VIEW: staged_row_count} | {
        result.model: result.rows_tested for result in results
    }
    summary = [
        _model_report_row(model, layer, row_counts[model], results)
        for model, layer in MODEL_LAYERS.items()
    ]

    model_report = warehouse.table("reports/models")
    test_report = warehouse.table("reports/tests")
    model_report.replace(
        create_local_df(spark, summary, MODEL_REPORT_SCHEMA).coalesce(1)
    )
    test_report.replace(
        create_local_df(
            spark, [result.asDict() for result in results], results_df.schema
        ).coalesce(1)
    )
    if not passed:
        log.warning("The refresh has failed tests; see %s", test_report.folder.path)
    return RefreshReport(passed, model_report.read(), test_report.read())


def scheduled_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and test all models, and return the stored report with one row per model."""
    return full_refresh(create_temp_warehouse(spark, data_dir)).models
