"""Materialize intermediate results in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage, and gives the planner accurate size
statistics. Each application creates its own folder under ``spark.checkpoint.dir``; only that
folder is ever cleaned up, at the latest when the application exits.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from threadmart.storage.folder import Folder

_application_folders: dict[str, str] = {}
_lock = threading.Lock()


def shared_path(spark: SparkSession) -> str:
    """Return a folder path that all executors can access."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique, not yet created path under this application's scratch folder."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            folder = (
                Folder(spark, shared_path(spark)) / f"threadmart-{uuid.uuid4().hex}"
            ).create()
            fs, path = folder.hadoop()
            fs.deleteOnExit(path)
            _application_folders[app_id] = folder.path
    return Folder(spark, _application_folders[app_id]) / uuid.uuid4().hex


class ScratchSpace:
    """A group of scratch tables that are released together once they are no longer needed."""

    def __init__(self) -> None:
        self._folders: list[Folder] = []

    def folder(self, spark: SparkSession) -> Folder:
        self._folders.append(scratch_folder(spark).claim())
        return self._folders[-1]

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a scan of the result."""
        path = self.folder(rows.sparkSession).path
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def keep_measured(
        self, rows: DataFrame, /, **metric_exprs: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize ``rows`` like ``keep`` and collect aggregate metrics during the write."""
        observation = Observation()
        materialized_df = self.keep(
            rows.observe(
                observation, *[expr.alias(name) for name, expr in metric_exprs.items()]
            )
        )
        return materialized_df, observation.get

    def advance(
        self, rows: DataFrame, /, **metric_exprs: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize the next state of an iteration, collect its metrics and release earlier states."""
        state_df, metrics = self.keep_measured(rows, **metric_exprs)
        self.release(spare=1)
        return state_df, metrics

    def release(self, spare: int = 0) -> None:
        """Delete all scratch tables except the ``spare`` most recent."""
        while len(self._folders) > spare:
            self._folders.pop(0).remove_if_own()


@contextmanager
def scratch_space() -> Iterator[ScratchSpace]:
    """Yield a scratch space whose tables are deleted when the ``with`` block exits."""
    scratch = ScratchSpace()
    try:
        yield scratch
    finally:
        scratch.release()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and keep the result until the application exits."""
    return ScratchSpace().keep(rows)
