"""Camera frame messages: JSON parsing and outcome classification.

A message is one JSON object with ``timestamp`` (epoch seconds, double),
``frame_width``, ``frame_height``, ``camera_id`` (int) and ``frame_data``
(base64 of an image).  Parsing and base64 decoding are JVM expressions; only
the image bytes of kept messages reach Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRAME_SCHEMA = ("timestamp double, frame_width int, frame_height int, "
                "camera_id int, frame_data string")
FRAME_COLUMNS = ("msg_id", "received_at", "timestamp", "frame_width", "frame_height",
                 "camera_id", "frame_data")
# Outcomes of a frame message, in the order they are checked.
MESSAGE_OUTCOMES = ("not_json", "no_data", "empty_data", "not_image", "no_timestamp", "ok")


def with_parsed_frame(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed fields and ``is_object`` (the value is a JSON object).

    The JSON is parsed inside a generator (``inline`` of a one-element
    array), so filters on the parsed fields stay above it and each message
    is parsed once rather than once per pushed-down predicate.
    """
    value = F.col(value_col)
    parsed = F.struct(F.from_json(value, FRAME_SCHEMA).alias("_frame"),
                      F.json_object_keys(value).isNotNull().alias("is_object"))
    out = messages.select("*", F.inline(F.array(parsed)))
    return out.select(*[F.col(f"`{c}`") for c in messages.columns], "is_object",
                      *[F.col(f"_frame.{c}").alias(c) for c in
                        ("timestamp", "frame_width", "frame_height", "camera_id", "frame_data")])


def parse_frame_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed frame rows of messages that are JSON objects with non-NULL
    ``frame_data`` (empty strings kept); all other messages are dropped."""
    parsed = with_parsed_frame(messages, value_col)
    kept = parsed.filter(F.col("is_object") & F.col("frame_data").isNotNull())
    return kept.select(*FRAME_COLUMNS)


def frame_bytes(frame_data: Column) -> Column:
    """The decoded base64 payload; NULL when it is not valid base64."""
    return F.try_to_binary(frame_data, F.lit("base64"))


def frame_file_name(timestamp: Column, msg_id: Column, ext: str = "png") -> Column:
    """``frame_<ms>_<msg_id>.<ext>`` with ms the capture time in whole
    milliseconds (floored); NULL without a timestamp."""
    ms = F.floor(timestamp * F.lit(1000)).cast("long")
    return F.concat(F.lit("frame_"), ms.cast("string"), F.lit("_"), msg_id.cast("string"),
                    F.lit(f".{ext}"))
