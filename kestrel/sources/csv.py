"""CSV files with a header line, such as a shop export."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, sep: str = ";", infer: bool = False) -> DataFrame:
    """Read CSV with a header.  By default every column is a string (the
    safe way for dirty exports: cast with ``try_cast`` afterwards); with
    ``infer`` Spark scans the data to infer column types."""
    return (spark.read.option("header", True).option("sep", sep)
            .option("inferSchema", infer).option("mode", "PERMISSIVE").csv(path))


def read_csv_tables(spark: SparkSession, paths: Mapping[str, str], sep: str = ";",
                    infer: bool = True) -> dict[str, DataFrame]:
    """Several CSV files by name, e.g. for :func:`kestrel.plans.commerce.schema_report`."""
    return {name: read_csv(spark, path, sep, infer) for name, path in paths.items()}
