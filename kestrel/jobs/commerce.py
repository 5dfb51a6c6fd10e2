"""Runnable shop-export jobs taking ``(spark, data_dir)``.

Jobs whose result is also a text report first write the result table under
the session work folder, then render the report from that table and return
it, so the analysis runs once however many outputs it feeds.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans import commerce as plans
from kestrel.plans import csv_files, purchases
from kestrel.session import job_dir
from kestrel.sources.sinks import write_result_report, write_table, write_text_report
from kestrel.sources.tables import SHOP_TABLES, read_table
from kestrel.sources.versions import publish, published


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders")


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_items")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_reviews")


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_list")


def materialize_with_report(spark: SparkSession, df: DataFrame, job: str,
                            order_by: list[Column] | None = None) -> DataFrame:
    """Write ``df`` as the job's result table, write its text report, and
    return the table (in ``order_by`` order when given)."""
    base = job_dir(spark, job)
    table = write_table(df, os.path.join(base, "result"))
    result = spark.read.parquet(table)
    write_result_report(result, os.path.join(base, "report"), order_by)
    return result.orderBy(*order_by) if order_by else result


def commerce_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {name: read_table(spark, data_dir, name) for name in SHOP_TABLES}
    return plans.schema_report(tables)


def commerce_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    df = plans.commerce_overview(_orders(spark, data_dir), _customers(spark, data_dir),
                                 _items(spark, data_dir))
    return materialize_with_report(spark, df, "commerce_overview")


def orders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    df = plans.orders_by_country(_orders(spark, data_dir), _customers(spark, data_dir))
    return materialize_with_report(spark, df, "orders_by_country", plans.country_order())


def top_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return plans.top_countries(_orders(spark, data_dir), _customers(spark, data_dir), k)


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.orders_by_month(_orders(spark, data_dir))


def orders_by_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered month lines; also written as a text file with year headings."""
    base = job_dir(spark, "orders_by_month_report")
    lines = plans.orders_by_month_lines(plans.orders_by_month(_orders(spark, data_dir)))
    table = write_table(lines, os.path.join(base, "lines"))
    result = spark.read.parquet(table)
    write_text_report(plans.orders_by_month_text(result), os.path.join(base, "text"), "text",
                      [F.col("line_no"), F.col("sub")])
    return result.orderBy("line_no")


def review_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = plans.review_score_summary(_reviews(spark, data_dir))
    return materialize_with_report(spark, df, "review_score_summary")


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    df = plans.review_score_distribution(_reviews(spark, data_dir))
    return materialize_with_report(spark, df, "review_score_distribution", [F.col("score")])


def review_score_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.review_score_chart(_reviews(spark, data_dir))


def delivery_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    df = plans.delivery_status_distribution(_orders(spark, data_dir), _items(spark, data_dir))
    return materialize_with_report(spark, df, "delivery_status_distribution",
                                   [plans.status_rank(F.col("status"))])


def delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    df = plans.delivery_scorecard(_orders(spark, data_dir), _items(spark, data_dir))
    return materialize_with_report(spark, df, "delivery_scorecard")


def delivery_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.delivery_input_audit(_orders(spark, data_dir), _items(spark, data_dir))


def ingest_reviews(reviews: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the typed reviews table and the quarantine of invalid scores
    under ``out_dir``, plus a one-row ``metrics`` table (rows read, distinct
    rows, valid, quarantined) counted from the input and the written tables.
    All outputs are replaced on rerun."""
    spark = reviews.sparkSession
    typed, quarantine = plans.review_ingest_split(reviews)
    typed_path = write_table(typed, os.path.join(out_dir, "reviews"))
    quarantine_path = write_table(quarantine, os.path.join(out_dir, "quarantine"))
    valid = spark.read.parquet(typed_path).count()
    invalid = spark.read.parquet(quarantine_path).count()
    write_table(spark.createDataFrame([(reviews.count(), valid + invalid, valid, invalid)],
                                      "rows bigint, distinct_rows bigint, valid bigint, quarantined bigint"),
                os.path.join(out_dir, "metrics"))
    return typed_path, quarantine_path


def reviews_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    typed_path, _ = ingest_reviews(_reviews(spark, data_dir), job_dir(spark, "reviews_ingest"))
    return spark.read.parquet(typed_path)


def customers_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    path = write_table(plans.customers_dedup(_customers(spark, data_dir)),
                       os.path.join(job_dir(spark, "customers_dedup"), "customers"))
    return spark.read.parquet(path)


def seller_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.seller_delivery_scorecard(_orders(spark, data_dir), _items(spark, data_dir))


def delivery_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.delivery_status_by_month(_orders(spark, data_dir), _items(spark, data_dir))


def review_score_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.review_score_by_country(_reviews(spark, data_dir), _orders(spark, data_dir),
                                         _customers(spark, data_dir))


def country_distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.distinct_customers_by_country(_customers(spark, data_dir))


def order_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.order_reference_audit(_orders(spark, data_dir), _items(spark, data_dir),
                                       _reviews(spark, data_dir), _customers(spark, data_dir))


def item_handover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    path = write_table(plans.item_handover_days(_orders(spark, data_dir), _items(spark, data_dir)),
                       os.path.join(job_dir(spark, "item_handover_days"), "items"))
    return spark.read.parquet(path)


def seller_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.seller_monthly_revenue(_orders(spark, data_dir), _items(spark, data_dir))


def category_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.category_delivery_status(_orders(spark, data_dir), _items(spark, data_dir),
                                          read_table(spark, data_dir, "products"))


def review_response_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.review_response_days(_reviews(spark, data_dir))


def ingest_export(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load the lines of CSV export files into one typed table per kind of file.

    Under ``out_dir``, published together: ``customer_list``, ``shop_orders``,
    ``order_items``, ``order_reviews``, ``products``, ``rejected_lines`` (``file,
    line_id, line, reason``) and ``files``, the counts per file, which are returned.
    Lines are parsed once, into a table that all others are made from.
    """
    spark = lines.sparkSession
    publish(spark, os.path.join(out_dir, "parsed"), {"rows": csv_files.parse_export(lines)})
    parsed = published(spark, os.path.join(out_dir, "parsed"), "rows")
    rejected = parsed.filter("reason is not null").select("file", "line_id", "line", "reason")
    publish(spark, out_dir, {name: csv_files.typed_rows(parsed, name) for name in csv_files.SHOP_TABLES}
            | {"rejected_lines": rejected, "files": csv_files.load_counts(lines, parsed)})
    return published(spark, out_dir, "files")


def shop_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_export(read_table(spark, data_dir, "export_lines"), job_dir(spark, "shop_csv_ingest"))


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.csv_schema_report(read_table(spark, data_dir, "export_lines"))


def build_sales_table(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                      reviews: DataFrame, out_dir: str) -> DataFrame:
    """Write the tables ``sales`` and ``unknown_orders`` (items set aside) under
    ``out_dir``, both replaced together, and return the first."""
    spark = items.sparkSession
    publish(spark, out_dir, {"sales": plans.sales_table(items, orders, customers, products, reviews),
                             "unknown_orders": plans.items_without_order(items, orders)})
    return published(spark, out_dir, "sales")


def sales_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_sales_table(_items(spark, data_dir), _orders(spark, data_dir), _customers(spark, data_dir),
                             read_table(spark, data_dir, "products"), _reviews(spark, data_dir),
                             job_dir(spark, "sales_table_build"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.products_bought_together(_items(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.customer_cohort_retention(_orders(spark, data_dir), _customers(spark, data_dir))


def review_score_by_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.review_score_by_delivery_delay(_reviews(spark, data_dir), _orders(spark, data_dir))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.customer_value_scores(_orders(spark, data_dir), _items(spark, data_dir), _customers(spark, data_dir),
                                           job_dir(spark, "customer_value_scores"))


def complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.complaint_phrases(_reviews(spark, data_dir))
