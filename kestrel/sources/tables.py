"""Readers for the Parquet tables the jobs consume.

Every reader selects only the columns a job needs, so the scan's
``ReadSchema`` stays narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RATING_TABLES = ("rating_lines", "movies", "users", "occupations")
SHOP_TABLES = ("customer_list", "shop_orders", "order_items", "order_reviews", "products")
FRAME_TABLES = ("frame_messages",)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read one table, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df
