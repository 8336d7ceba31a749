"""Continuous ingest of raw insert batches with Structured Streaming.

Raw batches arrive as files of rows (see ``tagseries.sources.batches``) and
are read as a stream in arrival order. Each micro-batch is validated exactly
as the batch ingest does: whole batches are quarantined on one invalid row,
new series are registered before their readings, and valid readings are
appended to the series table.

Exactly once, also across restarts and redeliveries:

* the streaming checkpoint records which files were consumed;
* every write of a micro-batch is tagged with its id and replaces only its
  own partitions, so a micro-batch re-run after a crash replaces itself;
* a ledger of the rows handled by earlier micro-batches drops rows that are
  delivered again later, and completes batches that span several files (see
  ``ingest_batches``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tagseries.operators.joins import DEFAULT_BROADCAST_ROWS
from tagseries.sources.batches import RAW_BATCH_SCHEMA, ingest_batches
from tagseries.spec import METER_SPEC, TableSpec
from tagseries.streaming.topics import stream_path


def ingest_batch_stream(
    spark: SparkSession,
    source_path: str,
    table: str,
    state_root: str,
    spec: TableSpec = METER_SPEC,
    timeout_s: float = 900.0,
    max_files_per_trigger: int | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> str:
    """Ingest every raw batch file present at ``source_path`` into series
    table ``table``, then stop; restarting with the same ``state_root``
    continues with files that arrived since. Returns the quarantine folder.

    Raises ``TimeoutError`` when the files are not ingested within
    ``timeout_s``, and re-raises a failure of the stream.
    """
    root = state_root.rstrip("/")
    ledger, quarantine, checkpoint = f"{root}/ledger", f"{root}/quarantine", f"{root}/checkpoint"
    # Streams with other state write under other ids, whatever their folder's name.
    stream_name = f"stream-{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    reader = spark.readStream.schema(RAW_BATCH_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(stream_path(source_path))

    def process(batch: DataFrame, epoch_id: int) -> None:
        ingest_batches(
            batch.sparkSession,
            batch,
            table,
            f"{stream_name}-{epoch_id}",
            quarantine,
            ledger,
            spec,
            max_broadcast_rows,
        )

    query = (
        raw.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        if not query.awaitTermination(timeout_s):
            raise TimeoutError(f"batches not ingested within {timeout_s} s")
    finally:
        query.stop()
    return quarantine
