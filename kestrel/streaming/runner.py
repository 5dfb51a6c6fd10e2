"""Starting and finishing streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kestrel.sources.sinks import append_batch
from kestrel.sources.versions import publish


def start_update_log(updates: DataFrame, table: str, checkpoint: str,
                     trigger: str | None = None, output_mode: str = "update",
                     prepare: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Start a query that writes each micro-batch's changed rows to an update
    log at ``table`` (see :func:`kestrel.sources.sinks.latest_rows`).

    Progress lives in ``checkpoint``; with no ``trigger`` the query processes
    what is available and stops (``availableNow``), otherwise it runs on a
    processing-time trigger such as ``"2 seconds"``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(prepare(batch) if prepare else batch, table, batch_id)

    writer = (updates.writeStream.outputMode(output_mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def start_snapshots(totals: DataFrame, folder: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start a query that keeps the present result of an aggregation without a
    watermark in ``folder``, as table ``rows`` (see :mod:`kestrel.sources.versions`).

    Each micro-batch replaces the whole result in one step, so the folder stays in
    proportion to the number of groups however long the stream runs, and a batch
    that is run again changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch.sparkSession, folder, {"rows": batch})

    return _start(totals.writeStream.outputMode("complete").foreachBatch(write)
                  .option("checkpointLocation", checkpoint), trigger)


def _start(writer, trigger: str | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_table_append(rows: DataFrame, table: str, checkpoint: str,
                       trigger: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table.  The file sink commits each batch
    in its own log, so readers never see a batch twice, even after a restart."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", table))
    return _start(writer, trigger)


def start_sink(rows: DataFrame, format: str, checkpoint: str | None = None,
               trigger: str | None = None, output_mode: str = "append", **options: str) -> StreamingQuery:
    """Any built-in sink: ``console`` (untruncated, for watching a stream),
    ``memory`` (a queryable table named by ``queryName``), ``parquet`` and
    the other file formats (``path=...``).  File sinks need ``checkpoint``."""
    writer = rows.writeStream.outputMode(output_mode).format(format)
    if format == "console":
        writer = writer.option("truncate", "false")
    if "queryName" in options:
        writer = writer.queryName(options.pop("queryName"))
    for key, value in options.items():
        writer = writer.option(key, value)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def finish(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to end, however long its backlog takes;
    raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
