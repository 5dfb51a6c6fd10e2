"""Streaming analyses.

Each job turns a streaming DataFrame of raw rows into a running result:
stateful aggregations keep their state in the checkpoint (RocksDB-backed when
the session uses the recommended settings).  Counters that never end are written
as a snapshot that each micro-batch replaces; results whose groups close after a
while write changed rows to an update log, whose latest row per key counts.  A
restart on the same checkpoint resumes after the last committed batch, and a
replayed batch replaces what it wrote before, so no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.dates import epoch_seconds_to_date, utc_date, utc_wall_clock
from kestrel.functions.frames import frame_bytes, frame_file_name, parse_frame_messages, with_parsed_frame
from kestrel.functions.numeric import round_exact
from kestrel.functions.parsing import parse_rating_lines
from kestrel.functions.pixels import BACKGROUND_COLOR, MASK_THRESHOLD
from kestrel.operators.images import StoreFrameKernel, make_folder, map_images
from kestrel.operators.segmenters import ColorKeySegmenter
from kestrel.sources.sinks import append_batch, latest_rows
from kestrel.sources.versions import published
from kestrel.streaming.runner import start_snapshots, start_table_append, start_update_log

# How far capture times may lag the newest capture seen before a frame is
# too late to be counted in its minute.
FRAME_LATENESS = "15 minutes"


def movie_stats_updates(lines: DataFrame) -> DataFrame:
    """Running count and mean per movie over lines whose movie and rating parse."""
    parsed = parse_rating_lines(lines).filter(
        F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    return parsed.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("total_ratings"),
        round_exact(F.avg("rating")).alias("avg_rating"))


def start_movie_stats(lines: DataFrame, table: str, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    return start_snapshots(movie_stats_updates(lines), table, checkpoint, trigger)


def daily_rating_updates(lines: DataFrame) -> DataFrame:
    """Running count of accepted ratings per UTC day of their rating time.

    No watermark: a line that arrives years late still updates its own day.
    The state is one counter per calendar day, so it stays small.
    """
    parsed = parse_rating_lines(lines).filter(F.col("outcome") == "ok")
    dated = parsed.select(epoch_seconds_to_date(F.col("rated_at")).alias("day")).filter(
        F.col("day").isNotNull())
    return dated.groupBy("day").agg(F.count(F.lit(1)).alias("ratings"))


def start_daily_ratings(lines: DataFrame, table: str, checkpoint: str,
                        trigger: str | None = None) -> StreamingQuery:
    return start_snapshots(daily_rating_updates(lines), table, checkpoint, trigger)


def month_order_updates(orders: DataFrame) -> DataFrame:
    """Running order count per UTC purchase month (NULL purchase: one group)."""
    day = utc_date(F.col("order_purchase_timestamp"),
                   orders.schema["order_purchase_timestamp"].dataType)
    return (orders.select(F.year(day).cast("int").alias("year"), F.month(day).cast("int").alias("month"))
            .groupBy("year", "month").agg(F.count(F.lit(1)).alias("total_orders")))


def start_month_orders(orders: DataFrame, table: str, checkpoint: str,
                       trigger: str | None = None) -> StreamingQuery:
    return start_snapshots(month_order_updates(orders), table, checkpoint, trigger)


def start_frame_table(messages: DataFrame, table: str, checkpoint: str,
                      trigger: str | None = None) -> StreamingQuery:
    """Append parsed frame rows to a Parquet table."""
    return start_table_append(parse_frame_messages(messages), table, checkpoint, trigger)


def start_rating_files(lines: DataFrame, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append the accepted ratings of new text files to a Parquet table, as ``shard``
    (the file's name), ``user_id, movie_id, rating, rated_at``.

    ``lines`` come from :func:`kestrel.sources.streams.text_line_stream`.  The
    checkpoint remembers the loaded files and the table's own log its complete
    batches, so a run that failed can be repeated: it neither loses nor doubles rows.
    """
    parsed = parse_rating_lines(lines.withColumnRenamed("file", "shard"), "value")
    return start_table_append(parsed.filter(F.col("outcome") == "ok").select(
        "shard", "user_id", "movie_id", "rating", "rated_at"), table, checkpoint, trigger)


def start_camera_feed(lines: DataFrame, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append the frames of a feed of JSON lines to a Parquet table.

    Kept are lines that are JSON objects with ``frame_data``; missing fields are NULL."""
    frames = with_parsed_frame(lines).filter(F.col("is_object") & F.col("frame_data").isNotNull())
    return start_table_append(frames.select("timestamp", "frame_width", "frame_height", "camera_id", "frame_data"),
                              table, checkpoint, trigger)


def camera_minute_updates(messages: DataFrame, lateness: str = FRAME_LATENESS) -> DataFrame:
    """Running frame count per camera and UTC minute of capture time
    (``window_start`` is a ``timestamp_ntz`` in UTC).

    The watermark trails the newest capture time by ``lateness``: frames up
    to that late are counted, and minutes behind it are finalised and their
    state dropped, which bounds the state however long the stream runs.
    """
    frames = parse_frame_messages(messages).filter(F.col("timestamp").isNotNull())
    timed = frames.withColumn("captured_at", F.timestamp_seconds(F.col("timestamp")))
    counted = (timed.withWatermark("captured_at", lateness)
               .groupBy("camera_id", F.window("captured_at", "1 minute"))
               .agg(F.count(F.lit(1)).alias("frames")))
    zone = messages.sparkSession.conf.get("spark.sql.session.timeZone")
    return counted.select("camera_id", utc_wall_clock(F.col("window.start"), zone).alias("window_start"),
                          "frames")


def start_camera_minutes(messages: DataFrame, table: str, checkpoint: str,
                         trigger: str | None = None, lateness: str = FRAME_LATENESS) -> StreamingQuery:
    return start_update_log(camera_minute_updates(messages, lateness), table, checkpoint, trigger)


def rate_limit_updates(messages: DataFrame, fps: float = 10, keys: tuple[str, ...] = ("camera_id",),
                       lateness: str = FRAME_LATENESS) -> DataFrame:
    """Running earliest frame (then smallest msg_id) per key and 1/fps slot.

    The slot's start time is the watermarked event-time column, so a slot
    more than ``lateness`` behind the newest capture is finalised and leaves
    the state store; until then late frames still compete for their slot.
    """
    frames = parse_frame_messages(messages).filter(F.col("timestamp").isNotNull())
    slot = F.floor(F.col("timestamp") * F.lit(fps)).cast("long")
    slotted = frames.withColumn("slot", slot).withColumn(
        "slot_start", F.timestamp_seconds(F.col("slot") / F.lit(fps)))
    first = (slotted.withWatermark("slot_start", lateness)
             .groupBy(*keys, "slot", "slot_start")
             .agg(F.min(F.struct("timestamp", "msg_id")).alias("_first")))
    return first.select(*keys, "slot", F.col("_first.msg_id").alias("msg_id"),
                        F.col("_first.timestamp").alias("timestamp"))


def start_rate_limit(messages: DataFrame, table: str, checkpoint: str, fps: float = 10,
                     trigger: str | None = None, lateness: str = FRAME_LATENESS) -> StreamingQuery:
    return start_update_log(rate_limit_updates(messages, fps, lateness=lateness), table, checkpoint,
                            trigger)


def start_background_removal(messages: DataFrame, out_dir: str, table: str, checkpoint: str,
                             segmenter=None, color=BACKGROUND_COLOR,
                             threshold: float = MASK_THRESHOLD,
                             trigger: str | None = None) -> StreamingQuery:
    """Paint the background of every streamed frame, store one PNG per good
    frame in ``out_dir`` and log ``msg_id, timestamp, output_path,
    painted_pixels, error`` per kept message to ``table``.

    The segmenter and the folder are checked before the query starts.  Files are named
    ``frame_<ms>_<msg_id>.png`` and written atomically, so a replayed batch
    rewrites the same files and replaces its own log partition.
    """
    segmenter = segmenter or ColorKeySegmenter()
    segmenter.check()
    kernel = StoreFrameKernel(segmenter, out_dir, color, threshold)
    frames = parse_frame_messages(messages).select(
        "msg_id", "timestamp", frame_file_name(F.col("timestamp"), F.col("msg_id")).alias("file_name"),
        frame_bytes(F.col("frame_data")).alias("image"))

    def process(batch: DataFrame, batch_id: int) -> None:
        stored = map_images(batch, kernel, "image", ["msg_id", "timestamp", "file_name"],
                            kernel.outputs)
        append_batch(stored.select("msg_id", "timestamp", "output_path", "painted_pixels", "error"),
                     table, batch_id)

    make_folder(out_dir)
    writer = (frames.writeStream.outputMode("append").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def current(spark: SparkSession, table: str, keys: list[str], schema: str) -> DataFrame:
    """The current result of a job: its snapshot, or the latest row per key of its
    update log.  Before the first batch has been written the result is empty."""
    snapshot = published(spark, table, "rows")
    if snapshot is not None:
        return snapshot
    try:
        return latest_rows(spark, table, keys)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def logged(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows of an update log whose keys never change, or none before the first batch."""
    try:
        return spark.read.parquet(table).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)
