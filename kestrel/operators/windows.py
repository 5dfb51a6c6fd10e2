"""Window building blocks.

Unpartitioned windows run in one task, so these are meant for results that
are already aggregated (a handful of statuses, scores or months).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.numeric import percent


def share_of_total(df: DataFrame, count_col: str, name: str = "pct",
                   places: int = 2) -> DataFrame:
    """``count / sum(count) * 100`` over all rows, rounded exactly."""
    total = F.sum(F.col(count_col)).over(Window.partitionBy())
    return df.withColumn(name, percent(F.col(count_col), total, places))


def rank_rows(df: DataFrame, order_by: list[Column], name: str = "rank") -> DataFrame:
    """Position from 1 in the given order; ties get different numbers."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))


def group_starts(df: DataFrame, key: str, order_by: list[Column],
                 name: str = "is_first") -> DataFrame:
    """Flag the rows where ``key`` differs from the previous row's."""
    w = Window.orderBy(*order_by)
    return df.withColumn(name, ~F.col(key).eqNullSafe(F.lag(key).over(w)))


def number_rows(df: DataFrame, order_by: list[Column], name: str, staging: str) -> DataFrame:
    """1-based position of every row in ``order_by`` order, computed without
    gathering the rows into one task (unlike ``row_number`` over an
    unpartitioned window).

    The rows are range-partitioned and sorted, and each row's partition index
    and position inside its partition are written to ``staging`` (a table
    under the job's work folder, which also fixes the partitioning for the
    second pass).  Per-partition counts, one row per partition, give each
    partition's offset; that tiny table is broadcast back.  ``order_by`` must
    be a total order (end it with a unique key) for the numbering to be
    deterministic.
    """
    from kestrel.sources.sinks import write_table

    ranked = df.orderBy(*order_by).withColumns({
        "_part": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    })
    staged = df.sparkSession.read.parquet(write_table(ranked, staging))
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the shuffle partition count.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = staged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + local + F.lit(1)).cast("long")).drop(
        "_part", "_id", "_offset")
