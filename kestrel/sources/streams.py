"""Streaming sources.

A table is streamed with Spark's file source, which records the files each
micro-batch consumed in the checkpoint, so a restarted query resumes with the
files it has not read yet.  New data arrives as new files in the folder.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, path: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table.

    ``path`` is a folder of part files, or a single Parquet file (then its
    folder is watched for that file name only).  ``max_files_per_trigger``
    bounds each micro-batch.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(os.path.abspath(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def text_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of the text files in a folder, as ``file`` (its name) and ``value``.

    Each file is read once, when it has appeared under a new path.  It counts whatever
    its time stamp says, so files that were copied with an old one are not passed over.
    Files must appear complete, for example by renaming.  Lines end at line feeds only.
    """
    reader = spark.readStream.option("lineSep", "\n").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).select(F.col("_metadata.file_name").alias("file"), "value")


def appended(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """What a stream has appended to a Parquet table; no rows before its first batch."""
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (testing only: not replayable, so not fault tolerant)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
