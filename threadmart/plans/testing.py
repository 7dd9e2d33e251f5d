"""Data quality tests for stored silver and gold tables. The tests are read-only and do not scan bronze."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadmart.plans.builds import build_gold_model
from threadmart.plans.incremental import (
    INCREMENT_START,
    ingested_before,
    ingested_since,
    merge_bronze,
)
from threadmart.quality.suites import (
    LAYER_CHECKS,
    Check,
    check_stored_tables,
    get_layer_checks,
)
from threadmart.schemas import BOOLEAN, STRING, LONG, schema
from threadmart.session import run_concurrently, create_local_df
from threadmart.sources.inputs import read_posts_raw
from threadmart.storage.warehouse import Warehouse

CHECK_RESULT_SCHEMA = schema(
    model=STRING,
    test_name=STRING,
    column_name=STRING,
    origin=STRING,
    rows_tested=LONG,
    failures=LONG,
    passed=BOOLEAN,
)

# Common analyst assumptions that the standard tests do not guarantee.
ANALYST_CHECKS = (
    Check("posts_clean", "not_null", ("author",)),
    Check("posts_clean", "unique", ("post_url",)),
    Check("posts_clean", "unique_combination", ("community", "title")),
    Check("posts_clean", "relationships", ("community",), parent="dim_community"),
    Check("fct_daily_activity", "not_null", ("total_score",)),
)


@dataclass(frozen=True)
class LayerResults:
    """The overall test status and one result row per test."""

    passed: bool
    results: DataFrame


def check_layers(
    warehouse: Warehouse,
    layers: Collection[str] = tuple(LAYER_CHECKS),
    declared: Sequence[Check] = (),
) -> LayerResults:
    """Run the standard and ``declared`` tests for the models in ``layers``, without stopping on failure."""
    checks = [
        check
        for layer in dict.fromkeys(layers)
        for check in get_layer_checks(layer, declared)
    ]
    standard_labels = {check.label for layer in layers for check in LAYER_CHECKS[layer]}
    results = [
        result.asDict()
        | {"origin": "standard" if result[:3] in standard_labels else "declared"}
        for result in check_stored_tables(warehouse, checks).collect()
    ]
    return LayerResults(
        all(result["passed"] for result in results),
        create_local_df(warehouse.spark, results, CHECK_RESULT_SCHEMA),
    )


def stored_layer_tests(
    spark: SparkSession, data_dir: str, since: datetime = INCREMENT_START
) -> DataFrame:
    """Return all test results for a warehouse whose dimensions are missing the data ingested at or after ``since``."""
    bronze = read_posts_raw(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    merge_bronze(warehouse, bronze.filter(ingested_before(since)))
    run_concurrently(
        spark,
        [
            partial(build_gold_model, warehouse, model)
            for model in ("dim_date", "dim_community")
        ],
    )
    merge_bronze(warehouse, bronze.filter(ingested_since(since)))
    build_gold_model(warehouse, "fct_daily_activity")
    return check_layers(warehouse, declared=ANALYST_CHECKS).results
