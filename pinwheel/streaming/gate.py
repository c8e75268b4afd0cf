"""Gating the stream leg on the record model: failing messages go to a quarantine, the rest go on."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pinwheel.operators.records import validate_records
from pinwheel.schema import MESSAGE_ID
from pinwheel.streaming.delivery import foreach_batch


def gate_batch_writer(
    accept: Callable[[DataFrame, int], None], quarantine: str
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink: check each message, pass valid records to `accept`, quarantine the rest.

    Quarantined rows (topic, partition, offset, value, errors) are written to
    `quarantine/batch_id=N`, replaced if the batch runs again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = validate_records(batch, "value", keep=(*MESSAGE_ID, "value")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            failed = checked.filter(F.size("errors") > 0).select(*MESSAGE_ID, "value", "errors")
            failed.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
            accept(checked.filter(F.size("errors") == 0).drop("value", "errors"), batch_id)
        finally:
            checked.unpersist()

    return write


def start_gate(
    messages: DataFrame,
    accept: Callable[[DataFrame, int], None],
    quarantine: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Check every topic message against the record model without stopping on a bad one."""
    return foreach_batch(messages, gate_batch_writer(accept, quarantine), checkpoint, trigger)
