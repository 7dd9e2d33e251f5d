"""Declarative data quality checks for stored models, evaluated in a single Spark job."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmart.quality.checks import (
    find_orphan_keys,
    find_duplicate_combinations,
    find_duplicate_values,
)
from threadmart.storage.warehouse import Warehouse

TEST_NAMES = ("not_null", "unique", "unique_combination", "relationships")


@dataclass(frozen=True)
class Check:
    """A check on ``model``. For 'relationships', ``parent`` is the referenced model, which must have the same column."""

    model: str
    test_name: str
    columns: tuple[str, ...]
    parent: str | None = None

    def __post_init__(self) -> None:
        has_valid_columns = len(self.columns) == 1 or (
            self.test_name == "unique_combination" and self.columns
        )
        has_valid_parent = (self.test_name == "relationships") == bool(self.parent)
        if not (
            self.test_name in TEST_NAMES and has_valid_columns and has_valid_parent
        ):
            raise ValueError(f"{self} is not a test")

    @property
    def label(self) -> tuple[str, str, str]:
        """The model, test name and columns that identify this check in the results."""
        return self.model, self.test_name, ",".join(self.columns)


SILVER_CHECKS = (
    Check("posts_clean", "not_null", ("post_id",)),
    Check("posts_clean", "not_null", ("community",)),
    Check("posts_clean", "not_null", ("ingested_at",)),
    Check("posts_clean", "unique", ("post_id",)),
)

GOLD_CHECKS = (
    Check("dim_date", "not_null", ("date_day",)),
    Check("dim_date", "unique", ("date_day",)),
    Check("dim_community", "not_null", ("community",)),
    Check("dim_community", "unique", ("community",)),
    Check("fct_daily_activity", "not_null", ("date_day",)),
    Check("fct_daily_activity", "not_null", ("community",)),
    Check("fct_daily_activity", "not_null", ("posts_count",)),
    Check("fct_daily_activity", "unique_combination", ("date_day", "community")),
    Check("fct_daily_activity", "relationships", ("date_day",), parent="dim_date"),
    Check(
        "fct_daily_activity", "relationships", ("community",), parent="dim_community"
    ),
)

LAYER_CHECKS = {"silver": SILVER_CHECKS, "gold": GOLD_CHECKS}


def parse_checks(checks_json: str) -> tuple[Check, ...]:
    """Parse checks from a JSON list of objects with ``model``, ``test``, ``columns`` and, for relationships, ``parent``."""
    specs = json.loads(checks_json)
    return tuple(
        Check(spec["model"], spec["test"], tuple(spec["columns"]), spec.get("parent"))
        for spec in specs
    )


def get_layer_checks(
    layer: str, custom_checks: Sequence[Check] = ()
) -> tuple[Check, ...]:
    """Return the layer's standard checks followed by the ``custom_checks`` for its models, without duplicates."""
    model_layers = {
        check.model: name for name, checks in LAYER_CHECKS.items() for check in checks
    }
    if unknown := {
        name for check in custom_checks for name in (check.model, check.parent) if name
    } - set(model_layers):
        raise ValueError(f"Unknown models: {sorted(unknown)}")
    return tuple(
        dict.fromkeys(
            [
                *LAYER_CHECKS[layer],
                *(
                    check
                    for check in custom_checks
                    if model_layers[check.model] == layer
                ),
            ]
        )
    )


def _find_failing_keys(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    """Return a failure count for each key that violates a uniqueness or referential integrity check."""
    df, column = tables[check.model], check.columns[0]
    match check.test_name:
        case "unique":
            return find_duplicate_values(df, column).select(F.lit(1).alias("count"))
        case "unique_combination":
            return find_duplicate_combinations(df, check.columns).select(
                F.lit(1).alias("count")
            )
        case "relationships":
            return find_orphan_keys(df, column, tables[check.parent], column).select(
                F.col("n_rows").alias("count")
            )
    raise ValueError(f"Unknown test: {check.test_name}")


def _result_struct(check: Check, failure_count: Column) -> Column:
    return F.struct(
        F.lit(check.model).alias("model"),
        F.lit(check.test_name).alias("test_name"),
        F.lit(",".join(check.columns)).alias("column_name"),
        F.coalesce(failure_count, F.lit(0)).cast("long").alias("failures"),
    )


def _evaluate_model(checks: Sequence[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate one model's checks. Row and null counts share one scan; other checks run as scalar subqueries."""
    not_null_columns = [
        check.columns[0] for check in checks if check.test_name == "not_null"
    ]
    counts_df = tables[checks[0].model].agg(
        F.count("*").alias("rows_tested"),
        *[F.count(name).alias(f"filled_{name}") for name in not_null_columns],
    )
    result_exprs = [
        (
            _result_struct(
                check, F.col("rows_tested") - F.col(f"filled_{check.columns[0]}")
            )
            if check.test_name == "not_null"
            else _result_struct(
                check, _find_failing_keys(check, tables).agg(F.sum("count")).scalar()
            )
        )
        for check in checks
    ]
    results_df = counts_df.select(
        "rows_tested", F.array(*result_exprs).alias("results")
    )
    return results_df.select("rows_tested", F.inline_outer("results"))


def evaluate_checks(checks: Sequence[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """Return one result row per check, whether it passes or fails."""
    models = dict.fromkeys(check.model for check in checks)
    result_dfs = [
        _evaluate_model([check for check in checks if check.model == model], tables)
        for model in models
    ]
    return reduce(DataFrame.unionByName, result_dfs).select(
        "model",
        "test_name",
        "column_name",
        "rows_tested",
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def check_stored_tables(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` against the tables stored in the warehouse."""
    model_names = {
        name for check in checks for name in (check.model, check.parent) if name
    }
    return evaluate_checks(
        checks, {name: warehouse.model(name).read() for name in model_names}
    )
