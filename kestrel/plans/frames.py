"""Camera-frame analyses: parsing, auditing, image jobs and timing reports.

Parsing, filtering, grouping and windows are JVM plans; only image work
runs in Python, through :func:`kestrel.operators.images.map_images`, after
the messages have been filtered and projected to (key, image bytes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import timestamp_seconds
from kestrel.functions.frames import (
    MESSAGE_OUTCOMES,
    frame_bytes,
    parse_frame_messages,
    with_parsed_frame,
)
from kestrel.functions.pixels import BACKGROUND_COLOR, MASK_THRESHOLD
from kestrel.operators.aggregates import labelled_counts
from kestrel.operators.images import (
    BackgroundKernel,
    MaskKernel,
    ResizeKernel,
    SizeKernel,
    StoreFrameKernel,
    SwapChannelsKernel,
    make_folder,
    map_images,
)
from kestrel.operators.segmenters import ColorKeySegmenter


def frame_message_parse(messages: DataFrame) -> DataFrame:
    """Typed frame rows, dropping messages that are not JSON objects or have
    no ``frame_data``."""
    return parse_frame_messages(messages)


def _with_image(messages: DataFrame, *extra: str) -> DataFrame:
    frames = parse_frame_messages(messages)
    return frames.select("msg_id", *extra, frame_bytes(F.col("frame_data")).alias("image"))


def decode_frames(messages: DataFrame) -> DataFrame:
    """Decoded width, height and channels of every kept frame, and whether the
    declared size matches; frames that do not decode get ``error``."""
    sized = map_images(_with_image(messages, "frame_width", "frame_height"), SizeKernel(), "image",
                       ["msg_id", "frame_width", "frame_height"], SizeKernel.outputs)
    ok = F.col("width").isNotNull()
    matches = F.coalesce((F.col("frame_width") == F.col("width"))
                         & (F.col("frame_height") == F.col("height")), F.lit(False))
    return sized.select("msg_id", "width", "height",
                        F.when(ok, F.lit(3)).alias("channels"),
                        F.when(ok, matches).alias("size_matches"), "error")


def remove_backgrounds(messages: DataFrame, segmenter=None, color=BACKGROUND_COLOR,
                       threshold: float = MASK_THRESHOLD) -> DataFrame:
    """Paint each frame's background (mask above ``threshold``) a flat colour:
    decoded size, painted pixels and the painted image's channel sum."""
    segmenter = segmenter or ColorKeySegmenter()
    segmenter.check()
    kernel = BackgroundKernel(segmenter, color, threshold)
    return map_images(_with_image(messages), kernel, "image", ["msg_id"], kernel.outputs)


def segment_frames(messages: DataFrame, segmenter=None,
                   threshold: float = MASK_THRESHOLD) -> DataFrame:
    """Run a segmentation model over every frame: its mask (grey PNG bytes)
    and the number of background pixels."""
    segmenter = segmenter or ColorKeySegmenter()
    segmenter.check()
    kernel = MaskKernel(segmenter, threshold)
    return map_images(_with_image(messages), kernel, "image", ["msg_id"], kernel.outputs)


def store_file_backgrounds(files: DataFrame, segmenter, out_dir: str, color=BACKGROUND_COLOR,
                           threshold: float = MASK_THRESHOLD) -> DataFrame:
    """Paint the background of image files (``path, content``) and store each result
    as a file of the same name in ``out_dir``: ``file, width, height, painted_pixels,
    pixel_sum, error``.  Files that are no image have an error and nothing else.

    Images are stored whenever the result is computed, so write it once.
    """
    segmenter.check()
    make_folder(out_dir)
    kernel = StoreFrameKernel(segmenter, out_dir, color, threshold)
    named = files.select(F.substring_index("path", "/", -1).alias("file_name"), F.col("content").alias("image"))
    stored = map_images(named, kernel, "image", ["file_name"], kernel.outputs)
    return stored.select(F.col("file_name").alias("file"), "width", "height", "painted_pixels", "pixel_sum", "error")


def resize_frames(messages: DataFrame, width: int = 640, height: int = 480) -> DataFrame:
    """Every decodable frame resized bilinearly to ``width`` x ``height``,
    with the resized image's channel means."""
    kernel = ResizeKernel(width, height)
    resized = map_images(_with_image(messages), kernel, "image", ["msg_id"], kernel.outputs)
    return resized.filter(F.col("error").isNull()).drop("error")


def transcode_frames(messages: DataFrame) -> DataFrame:
    """Each frame re-encoded losslessly with red and blue exchanged."""
    kernel = SwapChannelsKernel()
    return map_images(_with_image(messages), kernel, "image", ["msg_id"], kernel.outputs)


def frame_payloads(messages: DataFrame, width: int = 640, height: int = 480) -> DataFrame:
    """Decodable frames resized and wrapped as JSON frame messages
    (``timestamp, frame_width, frame_height, frame_data, camera_id``), the
    input format of the frame stream job."""
    kernel = ResizeKernel(width, height, encode="base64")
    resized = map_images(_with_image(messages, "timestamp", "camera_id"), kernel, "image",
                         ["msg_id", "timestamp", "camera_id"], kernel.outputs)
    body = F.struct(F.col("timestamp"), F.col("width").alias("frame_width"),
                    F.col("height").alias("frame_height"), F.col("frame_data"),
                    F.col("camera_id"))
    return resized.filter(F.col("error").isNull()).select("msg_id", F.to_json(body).alias("value"))


def frame_message_audit(messages: DataFrame) -> DataFrame:
    """Messages per outcome: not_json, no_data, empty_data, not_image,
    no_timestamp, ok; all six rows are always present."""
    parsed = with_parsed_frame(messages)
    candidates = parsed.select(
        "msg_id", "is_object", "timestamp", "frame_data",
        F.when(F.col("is_object") & (F.col("frame_data") != ""),
               frame_bytes(F.col("frame_data"))).alias("image"))
    checked = map_images(candidates, SizeKernel(), "image",
                         ["msg_id", "is_object", "timestamp", "frame_data"], SizeKernel.outputs)
    outcome = (F.when(~F.col("is_object"), "not_json")
               .when(F.col("frame_data").isNull(), "no_data")
               .when(F.col("frame_data") == "", "empty_data")
               .when(F.col("error").isNotNull(), "not_image")
               .when(F.col("timestamp").isNull(), "no_timestamp")
               .otherwise("ok"))
    labelled = checked.select(outcome.alias("outcome"))
    return labelled_counts(labelled, {o: F.col("outcome") == o for o in MESSAGE_OUTCOMES},
                           "outcome", "messages")


# ---------------------------------------------------------------- timing

def frame_rate_limit(messages: DataFrame, fps: float = 10,
                     keys: Sequence[str] = ("camera_id",)) -> DataFrame:
    """Keep the earliest frame (then smallest msg_id) in each 1/fps slot per
    key; NULL keys form one group.  A ``min`` of a struct is a mergeable
    aggregate, so a busy camera is reduced map-side before the shuffle."""
    frames = parse_frame_messages(messages).filter(F.col("timestamp").isNotNull())
    slotted = frames.withColumn("slot", F.floor(F.col("timestamp") * F.lit(fps)).cast("long"))
    first = slotted.groupBy(*keys, "slot").agg(
        F.min(F.struct("timestamp", "msg_id")).alias("_first"))
    return first.select(*keys, "slot", F.col("_first.msg_id").alias("msg_id"),
                        F.col("_first.timestamp").alias("timestamp"))


def frame_arrival_delay(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per camera: frames, approximate median and 95th percentile of the
    arrival delay (received minus captured, seconds) and the exact maximum."""
    frames = parse_frame_messages(messages).filter(F.col("timestamp").isNotNull())
    delay = timestamp_seconds(F.col("received_at"), frames.schema["received_at"].dataType) \
        - F.col("timestamp")
    timed = frames.select("camera_id", delay.alias("delay"))
    agg = timed.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.percentile_approx("delay", [0.5, 0.95], accuracy).alias("_p"),
        F.max("delay").alias("max_delay"))
    return agg.select("camera_id", "frames", F.col("_p")[0].alias("p50_delay"),
                      F.col("_p")[1].alias("p95_delay"), "max_delay")


def frame_gap_report(messages: DataFrame, gap_seconds: float = 300,
                     bucket_seconds: float = 3600) -> DataFrame:
    """Stretches longer than ``gap_seconds`` in which a camera sent no frame.

    Distinct capture times are bucketed into ``bucket_seconds`` slices.  Gaps
    inside a slice come from a window over (camera, slice), which bounds the
    rows any one task sorts; gaps across slices come from each slice's first
    and last time, a handful of rows per camera and slice.
    """
    frames = parse_frame_messages(messages).filter(
        F.col("timestamp").isNotNull() & F.col("camera_id").isNotNull())
    times = (frames.select("camera_id", "timestamp").distinct()
             .withColumn("bucket", F.floor(F.col("timestamp") / F.lit(bucket_seconds))))
    inner_w = Window.partitionBy("camera_id", "bucket").orderBy("timestamp")
    inner = (times.withColumn("gap_start", F.lag("timestamp").over(inner_w))
             .select("camera_id", "gap_start", F.col("timestamp").alias("gap_end")))
    edges = times.groupBy("camera_id", "bucket").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    edge_w = Window.partitionBy("camera_id").orderBy("bucket")
    across = (edges.withColumn("gap_end", F.lead("first").over(edge_w))
              .select("camera_id", F.col("last").alias("gap_start"), "gap_end"))
    gaps = inner.unionByName(across).filter(F.col("gap_start").isNotNull() & F.col("gap_end").isNotNull())
    gaps = gaps.withColumn("gap", F.col("gap_end") - F.col("gap_start"))
    return gaps.filter(F.col("gap") > gap_seconds).select("camera_id", "gap_start", "gap_end", "gap")


def duplicate_frame_messages(messages: DataFrame) -> DataFrame:
    """Messages whose exact value already arrived with a smaller msg_id, with
    the first such msg_id and the delay since it arrived.

    The first copy of each repeated value is found by a mergeable ``min``
    (map-side combined, so a value with many copies stays one row per task)
    and joined back on the value.
    """
    seconds = timestamp_seconds(F.col("received_at"), messages.schema["received_at"].dataType)
    timed = messages.select("msg_id", "value", seconds.alias("_received"))
    firsts = (timed.groupBy("value")
              .agg(F.min(F.struct("msg_id", "_received")).alias("_first"),
                   F.count(F.lit(1)).alias("_copies"))
              .filter(F.col("_copies") > 1)
              .select("value", F.col("_first.msg_id").alias("first_msg_id"),
                      F.col("_first._received").alias("_first_received")))
    repeats = timed.join(firsts, "value").filter(F.col("msg_id") != F.col("first_msg_id"))
    return repeats.select("msg_id", "first_msg_id",
                          (F.col("_received") - F.col("_first_received")).alias("delay_seconds"))
