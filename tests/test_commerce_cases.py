"""Shop-export analyses on small hand-made tables that hit each edge case."""

import datetime as dt
import glob
import os

import pytest

from kestrel.plans import commerce as plans
from kestrel.sources.sinks import write_result_report, write_text_report


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M") if text else None


@pytest.fixture(scope="module")
def shop(spark):
    customers = spark.createDataFrame(
        [("c1", "Norway"), ("c2", "Chile"), ("c2", "Chile"), (None, "Peru")],
        "customer_trx_id string, customer_country string")
    orders = spark.createDataFrame(
        [("o1", "c1", ts("2023-11-05 10:00"), ts("2023-11-08 00:01")),
         ("o2", "c2", ts("2023-12-01 09:00"), None),
         ("o3", "c9", ts("2024-01-10 08:00"), ts("2024-01-11 12:00"))],
        "order_id string, customer_trx_id string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz")
    items = spark.createDataFrame(
        [("o1", 1, "s1", ts("2023-11-07 23:59")), ("o1", 2, "s2", ts("2023-11-08 00:00")),
         ("o2", 1, "s1", ts("2023-12-05 00:00")), ("o3", 1, None, ts("2024-01-15 00:00"))],
        "order_id string, order_item_id int, seller_id string, shipping_limit_date timestamp_ntz")
    reviews = spark.createDataFrame(
        [(f"r{i}", f"o{i}", s) for i, s in
         enumerate(["5", "5", "4", "1", "0", "6", "4.5", "abc", ""], start=1)],
        "review_id string, order_id string, review_score string")
    return customers, orders, items, reviews


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_overview_counts_distinct_rows_and_sellers(shop):
    customers, orders, items, _ = shop
    assert rows(plans.commerce_overview(orders, customers, items),
                "total_orders", "total_customers", "total_sellers") == [(3, 3, 2)]


def test_orders_by_country_multiplies_repeated_customers(shop):
    customers, orders, _, _ = shop
    assert rows(plans.orders_by_country(orders, customers), "country", "total_orders") == [
        ("Chile", 2), ("Norway", 1)]


def test_top_countries_ranks_consecutively(shop):
    customers, orders, _, _ = shop
    assert rows(plans.top_countries(orders, customers, 1), "rank", "country") == [(1, "Chile")]


def test_orders_by_month_sorts_year_up_month_down(shop):
    _, orders, _, _ = shop
    assert rows(plans.orders_by_month(orders), "year", "month", "total_orders") == [
        (2023, 12, 1), (2023, 11, 1), (2024, 1, 1)]


def test_month_report_lines_and_headings(shop):
    _, orders, _, _ = shop
    lines = plans.orders_by_month_lines(plans.orders_by_month(orders))
    assert rows(lines.orderBy("line_no"), "line_no", "year_start", "line") == [
        (1, True, "2023-12: 1 orders"), (2, False, "2023-11: 1 orders"), (3, True, "2024-01: 1 orders")]
    text = plans.orders_by_month_text(lines).orderBy("line_no", "sub")
    assert [r["text"] for r in text.collect()] == [
        "2023", "2023-12: 1 orders", "2023-11: 1 orders", "2024", "2024-01: 1 orders"]


def test_thousands_separator(spark):
    by_month = spark.createDataFrame([(2022, 3, 1234567)], "year int, month int, total_orders bigint")
    assert plans.orders_by_month_lines(by_month).first()["line"] == "2022-03: 1,234,567 orders"


def test_review_summary_rejects_non_integer_scores(shop):
    *_, reviews = shop
    assert rows(plans.review_score_summary(reviews), "avg_score", "total", "valid", "rejected") == [
        (3.75, 9, 4, 5)]


def test_review_distribution_shares_of_valid_rows(shop):
    *_, reviews = shop
    assert rows(plans.review_score_chart(reviews), "score", "total_reviews", "pct", "bar") == [
        (1, 1, 25.0, "************"), (4, 1, 25.0, "************"),
        (5, 2, 50.0, "*" * 25)]


@pytest.mark.parametrize("raw,valid", [(" 4", 4), ("5 ", 5), ("+3", 3), ("-1", None), ("10", None),
                                       ("3.0", None), ("", None), (None, None), ("05", 5)])
def test_score_validation(spark, raw, valid):
    df = spark.createDataFrame([(raw,)], "review_score string")
    assert plans.scored_reviews(df).first()["score"] == valid


def test_delivery_status_is_per_item_and_calendar_day(shop):
    _, orders, items, _ = shop
    assert rows(plans.delivery_status_distribution(orders, items), "status", "total_items", "pct") == [
        ("on_time", 1, 33.33), ("early", 1, 33.33), ("late", 1, 33.33)]


def test_delivery_scorecard_grade_needs_on_time_rows(shop):
    _, orders, items, _ = shop
    assert rows(plans.delivery_scorecard(orders, items), "total_items", "avg_days_late",
                "avg_days_early", "on_time_pct", "grade") == [(3, 1.0, 4.0, 33.33, "needs_improvement")]


def test_scorecard_without_on_time_rows_has_no_grade(spark):
    orders = spark.createDataFrame([("o1", ts("2023-01-05 00:00"))],
                                   "order_id string, order_delivered_carrier_date timestamp_ntz")
    items = spark.createDataFrame([("o1", ts("2023-01-01 00:00"))],
                                  "order_id string, shipping_limit_date timestamp_ntz")
    assert rows(plans.delivery_scorecard(orders, items), "avg_days_late", "avg_days_early",
                "on_time_pct", "grade") == [(4.0, None, 0.0, None)]


def test_delivery_audit_counts_add_up(shop):
    _, orders, items, _ = shop
    assert rows(plans.delivery_input_audit(orders, items), "joined_rows", "no_carrier_date",
                "no_shipping_limit", "kept_rows") == [(4, 1, 0, 3)]


def test_seller_scorecard_skips_null_sellers(shop):
    _, orders, items, _ = shop
    out = sorted(rows(plans.seller_delivery_scorecard(orders, items), "seller_id", "early",
                      "on_time", "late", "on_time_pct", "avg_days_late"))
    assert out == [("s1", 0, 0, 1, 0.0, 1.0), ("s2", 0, 1, 0, 100.0, None)]


def test_reference_audit_has_five_checks(spark, shop):
    customers, orders, items, _ = shop
    reviews = spark.createDataFrame([("r1", "o1"), ("r2", "o9")], "review_id string, order_id string")
    orders2 = orders.unionByName(spark.createDataFrame(
        [("o4", "c1", ts("2023-05-02 00:00"), ts("2023-05-01 00:00"))], orders.schema))
    out = dict(rows(plans.order_reference_audit(orders2, items, reviews, customers), "check", "rows"))
    assert out == {"orders_unknown_customer": 1, "carrier_before_purchase": 1,
                   "items_unknown_order": 0, "items_null_seller": 1, "reviews_unknown_order": 1}


def test_review_ingest_parses_both_date_formats(spark):
    reviews = spark.createDataFrame(
        [("r1", "o1", "5", None, "great", "2022-06-20 00:00:00", None),
         ("r1", "o1", "5", None, "great", "2022-06-20 00:00:00", None),
         ("r2", "o2", "4", "t", "ok", "21/07/2023", None),
         ("r3", "o3", "3", None, "hmm", "yesterday", None),
         ("r4", "o4", "4.5", None, "meh", None, None)],
        "review_id string, order_id string, review_score string, review_comment_title_en string, "
        "review_comment_message_en string, review_creation_date string, "
        "review_answer_timestamp timestamp_ntz")
    typed, quarantine = plans.review_ingest_split(reviews)
    assert sorted(rows(typed, "review_id", "score", "created_on")) == [
        ("r1", 5, dt.date(2022, 6, 20)), ("r2", 4, dt.date(2023, 7, 21)), ("r3", 3, None)]
    assert rows(quarantine, "review_id", "review_score") == [("r4", "4.5")]


def test_reports_are_single_ordered_utf8_files(spark, tmp_path):
    df = spark.createDataFrame([(3, "Zoë"), (1, None), (2, "Ærø")], "n int, name string")
    from pyspark.sql import functions as F

    path = write_result_report(df, str(tmp_path / "report"), [F.col("n")])
    assert len(glob.glob(os.path.join(tmp_path, "report", "part-*"))) == 1
    with open(path, encoding="utf-8") as handle:
        assert handle.read().splitlines() == ["n\tname", "1\tNA", "2\tÆrø", "3\tZoë"]
    lines = spark.createDataFrame([(i, f"line {i}") for i in range(50, 0, -1)], "k int, t string")
    path = write_text_report(lines.repartition(7), str(tmp_path / "text"), "t", [F.col("k")])
    with open(path, encoding="utf-8") as handle:
        assert handle.read().splitlines() == [f"line {i}" for i in range(1, 51)]


def test_review_ingest_metrics(spark, sf_small, tmp_path):
    from kestrel.jobs.commerce import ingest_reviews
    from kestrel.sources.tables import read_table

    reviews = read_table(spark, sf_small, "order_reviews")
    typed, quarantine = ingest_reviews(reviews, str(tmp_path / "reviews"))
    m = spark.read.parquet(str(tmp_path / "reviews" / "metrics")).first()
    assert m["rows"] == reviews.count()
    assert m["distinct_rows"] == reviews.distinct().count()
    assert m["valid"] == spark.read.parquet(typed).count()
    assert m["quarantined"] == spark.read.parquet(quarantine).count()
