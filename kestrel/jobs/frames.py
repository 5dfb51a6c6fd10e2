"""Runnable frame jobs taking ``(spark, data_dir)``."""

from __future__ import annotations

import base64
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.segmenters import OnnxSegmenter, share_model
from kestrel.plans import frames as plans
from kestrel.sources.images import read_image_files
from kestrel.sources.sinks import write_table
from kestrel.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "frame_messages", ["msg_id", "received_at", "value"])


def frame_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.frame_message_parse(_messages(spark, data_dir))


def frame_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.frame_message_audit(_messages(spark, data_dir))


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.decode_frames(_messages(spark, data_dir))


def remove_backgrounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.remove_backgrounds(_messages(spark, data_dir))


def supplied_segmenter(spark: SparkSession, data_dir: str, name: str = "background_mask") -> OnnxSegmenter:
    """The segmentation model of that name in table ``segmentation_models``."""
    models = read_table(spark, data_dir, "segmentation_models", ["name", "onnx_base64"])
    row = models.filter(F.col("name") == name).first()
    if row is None:
        raise LookupError(f"no segmentation model is named {name}")
    return share_model(spark, base64.b64decode(row["onnx_base64"]))


def segment_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.segment_frames(_messages(spark, data_dir), supplied_segmenter(spark, data_dir))


def replace_file_backgrounds(spark: SparkSession, folder: str, segmenter, out_dir: str) -> DataFrame:
    """Replace the background of every PNG file in ``folder`` and write the results to
    ``out_dir/images``, with a table of what was done in ``out_dir/log``."""
    files = read_image_files(spark, folder, recursive=False)
    done = plans.store_file_backgrounds(files, segmenter, os.path.join(out_dir, "images"))
    return spark.read.parquet(write_table(done, os.path.join(out_dir, "log")))


def resize_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.resize_frames(_messages(spark, data_dir))


def transcode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.transcode_frames(_messages(spark, data_dir))


def frame_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.frame_payloads(_messages(spark, data_dir))


def frame_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.frame_rate_limit(_messages(spark, data_dir))


def frame_arrival_delay_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.frame_arrival_delay(_messages(spark, data_dir))


def frame_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.frame_gap_report(_messages(spark, data_dir))


def duplicate_frame_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.duplicate_frame_messages(_messages(spark, data_dir))
