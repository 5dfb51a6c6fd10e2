"""Runnable streaming jobs taking ``(spark, data_dir)``.

Each run streams the table's files from ``data_dir`` until everything
available is processed (``availableNow``), then returns the job's current
result.  Progress is kept under the session work folder.  A job called again
with the same name for ``run`` goes on where that run ended or stopped; without
a name it starts anew.  The
same stream functions run indefinitely with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.functions.frames import FRAME_SCHEMA
from kestrel.session import job_dir
from kestrel.sources.streams import appended, table_stream, text_line_stream
from kestrel.sources.tables import table_path
from kestrel.streaming import jobs as streams
from kestrel.streaming.runner import finish


# Files that one micro-batch takes, so that a backlog is worked off in steps.
FILES_PER_BATCH = 500


def _paths(spark: SparkSession, job: str, run: str | None) -> tuple[str, str, str]:
    base = job_dir(spark, job, run)
    return base, os.path.join(base, "table"), os.path.join(base, "checkpoint")


def load_rating_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load the rating text files of ``folder`` that earlier runs with the same
    ``out_dir`` have not loaded, and return the whole ratings table."""
    table = os.path.join(out_dir, "ratings")
    lines = text_line_stream(spark, folder, FILES_PER_BATCH)
    finish(streams.start_rating_files(lines, table, os.path.join(out_dir, "checkpoint")))
    return appended(spark, table, "shard string, user_id bigint, movie_id bigint, rating double, rated_at bigint")


def receive_camera_feed(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Append the frames in new text files of ``folder`` to the frame table under
    ``out_dir``, and return all of it."""
    table = os.path.join(out_dir, "frames")
    lines = text_line_stream(spark, folder, FILES_PER_BATCH)
    finish(streams.start_camera_feed(lines, table, os.path.join(out_dir, "checkpoint")))
    return appended(spark, table, FRAME_SCHEMA)


def ratings_stream_movie_stats(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    _, table, checkpoint = _paths(spark, "ratings_stream_movie_stats", run)
    lines = table_stream(spark, table_path(data_dir, "rating_lines"), max_files_per_trigger=FILES_PER_BATCH)
    finish(streams.start_movie_stats(lines, table, checkpoint))
    return streams.current(spark, table, ["movie_id"],
                           "movie_id bigint, total_ratings bigint, avg_rating double")


def ratings_stream_daily_counts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    _, table, checkpoint = _paths(spark, "ratings_stream_daily_counts", run)
    lines = table_stream(spark, table_path(data_dir, "rating_lines"), max_files_per_trigger=FILES_PER_BATCH)
    finish(streams.start_daily_ratings(lines, table, checkpoint))
    return streams.current(spark, table, ["day"], "day date, ratings bigint")


def orders_stream_month_counts(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    _, table, checkpoint = _paths(spark, "orders_stream_month_counts", run)
    orders = table_stream(spark, table_path(data_dir, "shop_orders"), max_files_per_trigger=FILES_PER_BATCH)
    finish(streams.start_month_orders(orders, table, checkpoint))
    return streams.current(spark, table, ["year", "month"],
                           "year int, month int, total_orders bigint")


def frame_stream_to_table(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    _, table, checkpoint = _paths(spark, "frame_stream_to_table", run)
    messages = table_stream(spark, table_path(data_dir, "frame_messages"), max_files_per_trigger=FILES_PER_BATCH)
    finish(streams.start_frame_table(messages, table, checkpoint))
    return spark.read.parquet(table)


def frames_per_camera_minute_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    _, table, checkpoint = _paths(spark, "frames_per_camera_minute_stream", run)
    messages = table_stream(spark, table_path(data_dir, "frame_messages"), max_files_per_trigger=FILES_PER_BATCH)
    finish(streams.start_camera_minutes(messages, table, checkpoint))
    return streams.current(spark, table, ["camera_id", "window_start"],
                           "camera_id int, window_start timestamp_ntz, frames bigint")


def frame_background_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    base, table, checkpoint = _paths(spark, "frame_background_stream", run)
    messages = table_stream(spark, table_path(data_dir, "frame_messages"), max_files_per_trigger=FILES_PER_BATCH)
    finish(streams.start_background_removal(messages, os.path.join(base, "frames"), table,
                                            checkpoint))
    return streams.logged(spark, table, "msg_id bigint, timestamp double, output_path string, "
                                        "painted_pixels bigint, error string")


def frame_rate_limit_stream(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    _, table, checkpoint = _paths(spark, "frame_rate_limit_stream", run)
    messages = table_stream(spark, table_path(data_dir, "frame_messages"), max_files_per_trigger=FILES_PER_BATCH)
    finish(streams.start_rate_limit(messages, table, checkpoint))
    return streams.current(spark, table, ["camera_id", "slot"],
                           "camera_id int, slot bigint, msg_id bigint, timestamp double")
