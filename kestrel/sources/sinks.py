"""Writers: tables, single-file text reports and replayable update logs.

Every writer replaces its target on rerun (``overwrite``), so rerunning a
job never duplicates output.  Text reports are one UTF-8 file written from
already-aggregated rows.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_text_report(lines: DataFrame, path: str, line_col: str, order_by: list[Column]) -> str:
    """Write one text line per row, in ``order_by`` order, as one UTF-8 file.

    The rows are aggregated results; they are brought together and sorted there.
    Returns the path of the written ``part-*`` file.
    """
    (lines.repartition(1).sortWithinPartitions(*order_by).select(F.col(line_col).cast("string"))
     .write.mode("overwrite").option("encoding", "UTF-8").text(path))
    return report_file(path)


def report_file(path: str) -> str:
    """The single ``part-*`` file inside a report folder written above."""
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    return parts[0] if parts else path


def write_result_report(df: DataFrame, path: str, order_by: list[Column] | None = None,
                        sep: str = "\t") -> str:
    """Write a small result table as a UTF-8 text report: a header line with
    the column names, then one ``sep``-separated line per row in ``order_by``
    order, ``NA`` for NULL.  Meant for aggregated results (one row per
    status, score, country...), whose numbering window is cheap."""
    columns = df.columns
    text = F.concat_ws(sep, *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("NA"))
                              for c in columns])
    rank = F.row_number().over(Window.orderBy(*order_by)) if order_by else F.lit(1)
    body = df.select(text.alias("line"), rank.alias("_rank"))
    header = df.sparkSession.createDataFrame([(sep.join(columns), 0)], "line string, _rank int")
    return write_text_report(header.unionByName(body), path, "line", [F.col("_rank")])


# ---------------------------------------------------------------- update log

def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's updated rows under ``batch_id=<n>``.

    Overwriting only that batch's partition makes a replayed batch (after a
    failure or restart) replace its earlier attempt instead of adding to it.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current state of an update log: per key, the row of the latest batch."""
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return (log.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn", "batch_id"))
