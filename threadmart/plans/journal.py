"""Sequential stage execution, with a persistent journal for resuming interrupted runs."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from threadmart.functions import times
from threadmart.schemas import TIMESTAMP, STRING, LONG, schema
from threadmart.session import create_local_df
from threadmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

JOURNAL_ENTRY_SCHEMA = schema(
    run_id=STRING,
    entry_no=LONG,
    stage_no=LONG,
    stage=STRING,
    status=STRING,
    figure=LONG,
    detail=STRING,
    recorded_at=TIMESTAMP,
)


@dataclass(frozen=True)
class Stage:
    """An idempotent pipeline step. Its action returns a summary metric, such as a row count."""

    name: str
    action: Callable[[], int]


class QualityGateError(Exception):
    """Raised when data fails a quality gate and must not reach the next stage."""

    def __init__(self, message: str, figure: int | None = None) -> None:
        super().__init__(message)
        self.figure = figure


class Journal:
    """A chronological log of one run's stage outcomes, stored as one small file per entry."""

    def __init__(self, warehouse: Warehouse, run_id: str) -> None:
        self.run_id = run_id
        self.folder = warehouse.folder / "runs" / run_id
        self.entries = [self.folder.read_json(name) for name in self.folder.names()]

    def has_passed(self, stage: Stage) -> bool:
        return any(
            entry["stage"] == stage.name and entry["status"] == PASSED
            for entry in self.entries
        )

    def record(
        self,
        stage_no: int,
        stage: Stage,
        status: str,
        figure: int | None = None,
        detail: str | None = None,
    ) -> None:
        entry = {
            "run_id": self.run_id,
            "entry_no": len(self.entries) + 1,
            "stage_no": stage_no,
            "stage": stage.name,
            "status": status,
            "figure": figure,
            "detail": detail,
            "recorded_at": times.now().isoformat(),
        }
        self.folder.publish_json(f"{entry['entry_no']:06}.json", entry)
        self.entries.append(entry)
        log.info(
            "Run %s: %s %s (%s)", self.run_id, stage.name, status, detail or figure
        )


def run_stages(
    warehouse: Warehouse,
    run_id: str,
    stages: Sequence[Stage],
    stop_after: str | None = None,
) -> None:
    """Run the stages that have not passed under ``run_id`` yet, up to and including ``stop_after``.

    On failure, record the error, mark the downstream stages as skipped and re-raise.
    """
    if stop_after and stop_after not in [stage.name for stage in stages]:
        raise ValueError(f"This run has no stage named {stop_after}")
    journal = Journal(warehouse, run_id)
    for stage_no, stage in enumerate(stages, start=1):
        if not journal.has_passed(stage):
            try:
                metric = stage.action()
            except Exception as error:
                journal.record(
                    stage_no,
                    stage,
                    FAILED,
                    getattr(error, "figure", None),
                    str(error).partition("\n")[0],
                )
                for skipped_stage_no, skipped_stage in enumerate(
                    stages[stage_no:], start=stage_no + 1
                ):
                    journal.record(skipped_stage_no, skipped_stage, SKIPPED)
                raise
            journal.record(stage_no, stage, PASSED, metric)
        if stage.name == stop_after:
            return


def read_journals(warehouse: Warehouse) -> DataFrame:
    """Read the journal entries for all runs in the warehouse."""
    runs_folder = warehouse.folder / "runs"
    if not runs_folder.exists():
        return create_local_df(warehouse.spark, [], JOURNAL_ENTRY_SCHEMA)
    return (
        warehouse.spark.read.schema(JOURNAL_ENTRY_SCHEMA)
        .option("recursiveFileLookup", "true")
        .json(runs_folder.path)
    )
