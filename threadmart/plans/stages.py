"""Pipeline stages. Each returns a summary metric or raises ``QualityGateError``."""

from collections.abc import Sequence
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from threadmart.models.staging import UNCASTABLE_MESSAGE
from threadmart.plans import builds
from threadmart.plans.gold_updates import refresh_gold
from threadmart.plans.incremental import merge_new_bronze
from threadmart.plans.journal import QualityGateError
from threadmart.plans.loading import load_landing, load_responses
from threadmart.quality.freshness import MAX_AGE_HOURS, recent_rows
from threadmart.quality.suites import Check, check_stored_tables
from threadmart.storage.warehouse import Warehouse


class StaleBronzeError(QualityGateError):
    """Raised when bronze has no recent data to build from."""


def load_stage(warehouse: Warehouse, responses: DataFrame | str) -> int:
    """Load responses from a DataFrame or landing folder and return the number of new envelopes."""
    if isinstance(responses, str):
        return load_landing(warehouse, responses)
    return load_responses(warehouse, responses).rows_loaded


def freshness_gate(warehouse: Warehouse, clock: datetime | None = None) -> int:
    """Return the number of recent bronze rows as of ``clock`` (default: now). Raise if there are none."""
    recent_count = (
        recent_rows(warehouse.bronze.read(), clock) if warehouse.bronze.exists() else 0
    )
    if not recent_count:
        raise StaleBronzeError(
            f"Bronze received nothing in the last {MAX_AGE_HOURS} hours", figure=0
        )
    return recent_count


def silver_stage(
    warehouse: Warehouse, on_fault: builds.CastErrorPolicy, incremental: bool = False
) -> int:
    """Rebuild silver, or merge the new envelopes into it, and return its row count."""
    update_silver = merge_new_bronze if incremental else builds.build_silver
    try:
        update_silver(warehouse, on_fault)
    except (PySparkException, Py4JJavaError) as error:
        _, marker, details = str(error).partition(UNCASTABLE_MESSAGE)
        if not marker:
            raise
        raise QualityGateError(marker + details.partition("\n")[0]) from error
    return warehouse.posts_clean.row_count()


def gold_model_stage(
    warehouse: Warehouse, model: str, incremental: bool = False
) -> int:
    """Rebuild or update one gold table and return its row count. The first such stage aggregates silver for all models."""
    if incremental:
        refresh_gold(warehouse, [model])
    else:
        builds.update_totals(warehouse)
        builds.build_from_totals(warehouse, model)
    return warehouse.model(model).row_count()


def gold_stage(warehouse: Warehouse) -> int:
    """Build all gold tables and return the fact table's row count."""
    builds.build_gold(warehouse)
    return warehouse.fct_daily_activity.row_count()


def checks_gate(warehouse: Warehouse, checks: Sequence[Check]) -> int:
    """Run all ``checks`` and raise if any fail. The stage metric is the number of failed checks."""
    failed_checks = [
        result
        for result in check_stored_tables(warehouse, checks).collect()
        if not result.passed
    ]
    if failed_checks:
        names = ", ".join(
            f"{result.model}.{result.test_name}({result.column_name})"
            for result in failed_checks
        )
        raise QualityGateError(f"Failed tests: {names}", figure=len(failed_checks))
    return 0
