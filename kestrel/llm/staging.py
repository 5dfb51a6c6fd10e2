"""Intermediate tables, and joins against tables of a checked size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.images import ship_package
from kestrel.session import work_root

# A table of at most this many rows of a few numbers is broadcast (64 MB or less);
# a larger one is joined by shuffling.
BROADCAST_ROWS = 2_000_000


class Staging:
    """Tables written to the shared work folder during one run of an operator.

    They cut the lineage, so that a lost executor costs one stage and not the
    whole job.  Tables that the operator's result still reads stay in place;
    :meth:`drop` removes one that is no longer needed.
    """

    def __init__(self, spark: SparkSession, job: str):
        ship_package(spark)
        self.spark = spark
        self.folder = f"{work_root(spark)}/{job}-{uuid.uuid4().hex}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that :meth:`save` wrote in this run."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS, items: str | None = None) -> DataFrame:
    """Mark a stored table of narrow rows for broadcasting if it has at most
    ``max_rows`` rows; leave the join strategy to Spark otherwise.  If ``items``
    names an array, its elements count as rows too."""
    if items:
        small = (df.agg(F.sum(F.size(items) + 1)).first()[0] or 0) <= max_rows
    else:
        small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df
