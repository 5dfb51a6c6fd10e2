"""Physical-plan checks: the relational jobs stay in the JVM, read only the
columns they use and push filters into the Parquet scan."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from kestrel.jobs.registry import QUERIES
from kestrel.plans import commerce
from kestrel.sources.tables import read_table

RELATIONAL = ["movie_rating_summary", "genre_ratings", "ratings_by_gender", "ratings_by_age_band",
              "ratings_by_occupation", "ratings_by_year", "rating_line_audit", "orders_by_country",
              "orders_by_month", "review_score_summary", "delivery_status_distribution",
              "delivery_scorecard", "seller_delivery_scorecard", "review_score_by_country",
              "frame_rate_limit", "frame_gap_report", "duplicate_frame_messages"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", RELATIONAL)
def test_no_python_in_relational_plans(spark, sf_tiny, name):
    text = plan_text(QUERIES[name](spark, sf_tiny))
    assert "PythonUDF" not in text and "EvalPython" not in text and "MapInArrow" not in text


def test_rating_scan_reads_only_the_line(spark, sf_tiny):
    text = plan_text(QUERIES["ratings_by_year"](spark, sf_tiny))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<line:string>"]


def test_delivery_pushes_null_filters_and_prunes(spark, sf_tiny):
    orders = read_table(spark, sf_tiny, "shop_orders")
    items = read_table(spark, sf_tiny, "order_items")
    text = plan_text(commerce.delivery_scorecard(orders, items))
    assert "IsNotNull(order_delivered_carrier_date)" in text
    assert "IsNotNull(shipping_limit_date)" in text
    for schema in re.findall(r"ReadSchema: (struct<[^\n]*>)", text):
        assert "price" not in schema and "order_status" not in schema


def test_occupations_are_broadcast(spark, sf_tiny):
    text = plan_text(QUERIES["ratings_by_occupation"](spark, sf_tiny))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_entries_of_raters_are_not_broadcast(spark, sf_tiny):
    text = plan_text(QUERIES["movie_recommendations"](spark, sf_tiny))
    joins = re.findall(r"\) (\w+Join)\b[^\n]*\nLeft keys \[3\]: \[taste#\w+, position#\w+, salt#\w+\]", text)
    assert joins and set(joins) == {"SortMergeJoin"}


def test_image_jobs_ship_only_keys_and_bytes(spark, sf_tiny):
    text = plan_text(QUERIES["remove_backgrounds"](spark, sf_tiny))
    assert "MapInArrow" in text
    assert re.findall(r"ReadSchema: (struct<[^\n]*>)", text) == ["struct<msg_id:bigint,value:string>"]


@pytest.mark.parametrize("build,scans", [
    (lambda s, d: commerce.review_score_summary(read_table(s, d, "order_reviews")), 1),
    (lambda s, d: commerce.delivery_scorecard(read_table(s, d, "shop_orders"),
                                              read_table(s, d, "order_items")), 2),
    (lambda s, d: commerce.delivery_input_audit(read_table(s, d, "shop_orders"),
                                                read_table(s, d, "order_items")), 2),
])
def test_one_row_summaries_scan_each_input_once(spark, sf_tiny, build, scans):
    text = plan_text(build(spark, sf_tiny))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == scans


def test_hot_rater_join_is_split_at_runtime(spark):
    """One rater holding a third of all lines: with the dimension too large to
    broadcast, adaptive execution splits the hot join partition."""
    from kestrel.plans import ratings

    # Made-up ratings: user 1 rates a third of all lines.
    lines = spark.range(60000).select(
        F.col("id").alias("line_id"), F.lit("s.txt").alias("shard"),
        F.concat_ws(",", F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 5000 + 2),
                    F.col("id") % 97, ((F.col("id") % 10) / 2 + 0.5).cast("string"),
                    F.lit("1500000000")).alias("line"))
    users = spark.range(1, 5002).select(F.col("id").alias("user_id"),
                                        F.when(F.col("id") % 2 == 0, "M").otherwise("F").alias("gender"))
    movies = spark.range(0, 97).select(F.col("id").alias("movie_id"), F.lit("t").alias("title"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    before = {k: spark.conf.get(k) for k in settings}
    baseline = sorted(tuple(r) for r in ratings.ratings_by_gender(lines, users, movies).collect())
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = ratings.ratings_by_gender(lines, users, movies)
        got = sorted(tuple(r) for r in df.collect())
        final = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == baseline
    assert "SortMergeJoin(skew=true)" in final
