"""Readers for headerless delimited text files, such as rating shards.

``read_text_lines`` keeps every line with its file name and a line id that
increases in file order; ``read_delimited`` types the fields by position.
Both are plain ``read.text`` scans, split across tasks by file block.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parsing import strip_edges


def read_text_lines(spark: SparkSession, paths: str | Sequence[str],
                    line_sep: str = "\n") -> DataFrame:
    """One row per line of the text files: ``line_id, shard, line``.

    ``shard`` is the file name; ``line_id`` is unique and increases in file
    and line order (partition index in the high bits, position in the low).
    All shards are read as one input.  Lines end at ``line_sep`` only, so a
    stray carriage return stays part of its line.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.option("lineSep", line_sep).text(paths)
    return raw.select(F.monotonically_increasing_id().alias("line_id"),
                      F.col("_metadata.file_name").alias("shard"),
                      F.col("value").alias("line"))


def split_fields(line, sep: str = ","):
    """Strip space/tab/CR/LF around a line, then split on a literal separator."""
    return F.split(strip_edges(line), re.escape(sep), -1)


def read_delimited(spark: SparkSession, paths: str | Sequence[str],
                   fields: Sequence[tuple[str, str]], sep: str = ",") -> DataFrame:
    """Headerless delimited text typed by position, with no quoting.

    ``fields`` lists (name, Spark type) for positions 1..n.  A missing or
    malformed field is NULL (``try_cast``), extra fields are ignored, and
    ``n_fields`` tells how many fields the line had; use
    :func:`kestrel.functions.parsing.require_fields` to drop or reject rows.
    """
    lines = read_text_lines(spark, paths)
    parts = split_fields(F.col("line"), sep)
    typed = [F.get(parts, i).try_cast(t).alias(name) for i, (name, t) in enumerate(fields)]
    return lines.select("line_id", "shard", *typed,
                        F.when(strip_edges(F.col("line")) == "", F.lit(0))
                        .otherwise(F.size(parts)).alias("n_fields"))
