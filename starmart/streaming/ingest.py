"""Incremental ingest of address drops with Structured Streaming.

The drop folder is a ``binaryFile`` stream source: Spark's checkpoint keeps
the lasting record of files already taken, so each file is taken exactly
once across stops and restarts, whatever its name order. A run with
``availableNow`` takes every file not yet taken and stops; a run with no new
file adds nothing.

Each micro-batch is handled by ``foreachBatch``: candidate files are parsed
and validated like the batch ingest, rejected files are reported, and the
accepted records are appended to staging under a label made of the query's
checkpoint and the batch id. A batch replayed after a failure rewrites the
same label, so no record is added twice.

:func:`start_dimension_refresh` also refreshes the customer dimension, with the
rows that a load after every accepted file, in modification-time order (ties by
path), would give.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.pipeline import replay_dimension_loads
from starmart.sources.drops import (
    ADDRESS_COLUMNS,
    DROP_FILE_PATTERN,
    candidate_files,
    records_with_verdicts,
    utc_wall_clock,
)
from starmart.sources.tables import CUSTOMER_ADDRESSES, TableStore, conform

# Text that one micro-batch takes. A bound on the bytes keeps its memory in hand
# and, unlike one on the number of files, makes no batches of a few small files.
BYTES_PER_TRIGGER = 512 * 1024 * 1024

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def drop_stream(
    spark: SparkSession, folder: str, pattern: str = DROP_FILE_PATTERN, files_per_trigger: int | None = None
) -> DataFrame:
    """New files under a drop folder (and its sub-folders, one per branch)
    as a stream of ``(path, modified_at, body)``, oldest modification time
    first. A micro-batch takes ``files_per_trigger`` files, or without it files of
    up to :data:`BYTES_PER_TRIGGER` together."""
    limit = ("maxBytesPerTrigger", BYTES_PER_TRIGGER) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .option(*limit)
        # Files may carry old modification times (copied or touched drops);
        # keep every unseen file eligible whatever its age.
        .option("maxFileAge", "100000d")
        .load(folder)
    )
    return stream.select(
        "path",
        utc_wall_clock(F.col("modificationTime")).alias("modified_at"),
        F.decode("content", "UTF-8").alias("body"),
    )


def _label(checkpoint: str, batch_id: int) -> str:
    tag = hashlib.sha1(checkpoint.encode()).hexdigest()[:10]
    return f"stream-{tag}-{batch_id:09d}"


def _record_rejected(store: TableStore, verdicts: DataFrame, label: str) -> None:
    rejected = verdicts.where("NOT accepted")
    store.append("rejected_drops", rejected, batch=label)


def ingest_batch(store: TableStore, files: DataFrame, label: str, table: str = "customer_addresses") -> None:
    """Append the accepted candidate files of one batch to staging as
    ``label`` and record the rejected ones."""
    records, verdicts = records_with_verdicts(candidate_files(files))
    verdicts = verdicts.checkpoint(eager=True)
    accepted = verdicts.where("accepted").select("path")
    rows = records.join(accepted, "path", "left_semi").select(*ADDRESS_COLUMNS)
    store.append(table, conform(rows, CUSTOMER_ADDRESSES), batch=label)
    _record_rejected(store, verdicts, label)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_incremental_ingest(
    spark: SparkSession,
    drop_folder: str,
    store: TableStore,
    checkpoint: str,
    table: str = "customer_addresses",
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start streaming new drop files of ``drop_folder`` into staging."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(store, batch, _label(checkpoint, batch_id), table)

    return _run(drop_stream(spark, drop_folder), handle, checkpoint, available_now, name)


def start_dimension_refresh(
    spark: SparkSession,
    drop_folder: str,
    store: TableStore,
    customers_raw: DataFrame,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start streaming drop files into staging and refreshing the customer
    dimension, as if it were loaded after every accepted file. New rows carry
    their file's modification time as ``dw_inserted_at``.

    A micro-batch is one load whatever its number of files; both its staged
    records and its new versions are written under the batch's label, so a batch
    that Spark replays after a stop writes the same rows again.

    The first micro-batch after a start compares all customers and addresses with
    the dimension. Later ones take only addresses that arrived since, so their cost
    follows the new files, not the tables."""
    loaded: set[str] = set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = candidate_files(batch).select("path", "modified_at", "body")
        label = _label(checkpoint, batch_id)
        records, verdicts = records_with_verdicts(files)
        verdicts = verdicts.checkpoint(eager=True)
        _record_rejected(store, verdicts, label)
        accepted = files.select("path", "modified_at").join(verdicts.where("accepted").select("path"), "path", "left_semi")
        # One row per file, without its text, so one window over all of them stays small.
        step = F.row_number().over(Window.orderBy("modified_at", "path"))
        steps = accepted.select("path", step.alias("step"), F.col("modified_at").alias("step_time")).checkpoint(eager=True)
        if steps.isEmpty():
            return
        before = set(store.batches("customer_addresses")) - {label}
        staged = store.read("customer_addresses", CUSTOMER_ADDRESSES, batches=sorted(before - loaded))
        arrived = records.join(F.broadcast(steps), "path").select(*ADDRESS_COLUMNS, "step").checkpoint(eager=True)
        store.append("customer_addresses", conform(arrived, CUSTOMER_ADDRESSES), batch=label)
        replay_dimension_loads(
            store, customers_raw, staged, arrived, steps.select("step", "step_time"), label, continued=bool(loaded)
        )
        loaded.update(before, {label})

    return _run(drop_stream(spark, drop_folder), handle, checkpoint, available_now, name)
