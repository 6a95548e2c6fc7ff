"""Streaming sinks: checkpointed table appends, previews and running counts."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import delete_own_path, list_names, move_finished, new_work_root, path_exists

COMPACT_EVERY = 20  # batches of running counts between two summaries


def append_to_table(df: DataFrame, table: str, path: str, checkpoint: str, fmt: str = "parquet",
                    processing_time: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a catalog table stored at ``path``, under ``checkpoint``.

    The table is external (it has a path), so a new session resumes appending
    to the same files.  The default trigger takes everything available and
    stops; ``processing_time`` (such as ``"1 minute"``) keeps the query running.
    """
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(processingTime=processing_time) if processing_time \
        else writer.trigger(availableNow=True)
    return writer.toTable(table)


def append_batches(df: DataFrame, change: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                   processing_time: str | None = None) -> StreamingQuery:
    """Append what ``change`` makes of each micro-batch to the Parquet files below ``path``.

    ``change`` gets the micro-batch as a batch, so it may join it to itself,
    which a stream can't.  Each micro-batch has a folder of its own, which is
    there whole or not at all, and is left as it is when the micro-batch comes
    again after a failure.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, target = batch.sparkSession, f"{path}/batch-{batch_id:012d}"
        if not path_exists(spark, target):
            unfinished = f"{path}/_unfinished-{uuid.uuid4().hex[:8]}"  # readers skip names like this
            change(batch).write.parquet(unfinished)
            move_finished(spark, unfinished, target)

    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(processingTime=processing_time) if processing_time \
        else writer.trigger(availableNow=True)
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait until an available-now query has taken all input; raise its error if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def preview_stream(spark: SparkSession, stream: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows of a stream, leaving no table, view or checkpoint behind.

    The stream stops itself as soon as it has enough rows.  How much it reads
    until then depends on the size of its micro-batches, so give the source a
    small limit (such as ``maxFilesPerTrigger``).  The checkpoint is a
    throw-away one, so later queries on the same source see all of it.
    """
    rows: list = []
    enough = threading.Event()
    root = new_work_root(spark, "preview")

    def take(batch: DataFrame, batch_id: int) -> None:
        if len(rows) < n:
            rows.extend(batch.limit(n - len(rows)).collect())
        if len(rows) >= n:
            enough.set()

    query = (stream.writeStream.foreachBatch(take).option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    try:
        while query.isActive and not enough.wait(0.05):
            pass
        if enough.is_set():
            query.stop()
        else:
            drain(query)
    finally:
        delete_own_path(spark, root)
    return spark.createDataFrame(rows, stream.schema)


def running_counts_to_table(counts: DataFrame, keys: list[str], path: str, checkpoint: str,
                            processing_time: str | None = None) -> StreamingQuery:
    """Keep a streaming aggregation's current values, one row per ``keys``, in a table of changes.

    The aggregation runs in update mode, so each micro-batch carries only the
    groups it changed.  Each batch is written under its batch id with overwrite,
    so a batch replayed after a failure replaces its own output and nothing is
    counted twice.  Every twentieth batch also writes a summary, the latest
    values of all groups so far; :func:`current_counts` reads the newest summary
    and the few batches after it, however long the stream has run.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/changes/batch_id={batch_id}")
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            summary = _latest(batch.sparkSession, path, keys, before=batch_id)
            summary.write.mode("overwrite").parquet(f"{path}/summaries/{batch_id:012d}")

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(processingTime=processing_time) if processing_time \
        else writer.trigger(availableNow=True)
    return writer.start()


def _latest(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The latest row of each group with its batch_id, from the newest summary (older than ``before``) and later changes."""
    summaries = [int(name) for name in list_names(spark, f"{path}/summaries")
                 if (before is None or int(name) < before) and path_exists(spark, f"{path}/summaries/{name}/_SUCCESS")]
    newest = max(summaries, default=-1)
    rows = spark.read.parquet(f"{path}/changes").filter(F.col("batch_id") > newest)
    if summaries:
        rows = rows.unionByName(spark.read.parquet(f"{path}/summaries/{newest:012d}"))
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), F.col("batch_id")).alias("_latest")).select("_latest.*")


def current_counts(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest values of each group from a table of changes."""
    return _latest(spark, path, keys).select(*keys, *values)
