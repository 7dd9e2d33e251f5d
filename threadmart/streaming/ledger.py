"""Exactly-once processing for streams whose source may redeliver a row at any later time."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from threadmart.operators.merge import MOST_WRITES, Batch, filter_new_rows
from threadmart.operators.ranking import deduplicate_by_key
from threadmart.storage.scratch import scratch_space
from threadmart.storage.table import CommitMarkers, Table
from threadmart.streaming.runner import MicroBatch


def merge_exactly_once(
    batch: MicroBatch,
    df: DataFrame,
    row_id: str,
    ledger: Table,
    target: Table,
    merge: Callable[[Table, DataFrame, CommitMarkers], None],
) -> None:
    """Call ``merge`` to commit the unprocessed rows of ``df`` to ``target`` with the batch's commit markers.

    ``ledger`` stores the ID and timestamp of every processed row. Duplicates share a timestamp, so only
    the ledger partitions covering the batch's timestamps are scanned. The target is committed first, with
    the batch ID, so a retried batch finds either that ID in the target or its rows in the ledger.
    """
    with scratch_space() as scratch:
        incoming = Batch.of(scratch, deduplicate_by_key(df, row_id), [row_id], ledger)
        new_rows = (
            scratch.keep(filter_new_rows(incoming, ledger))
            if incoming.partitions & ledger.partitions()
            else incoming.rows
        )
        if batch.is_new_to(target):
            merge(target, new_rows, batch.marks)
        ledger.append(new_rows.select(row_id, ledger.partitioning.source))
    ledger.compact(MOST_WRITES)
