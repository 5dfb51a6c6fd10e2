"""Image files as rows: ``path, modified_at, length, content`` (raw bytes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_image_files(spark: SparkSession, path: str, pattern: str = "*.png",
                     recursive: bool = True) -> DataFrame:
    """Scan image files without decoding them on the JVM.

    The bytes go to :func:`kestrel.operators.images.map_images` kernels, the
    same code path as frames that arrive base64-encoded in messages.
    """
    df = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
          .option("recursiveFileLookup", recursive).load(path))
    return df.select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
