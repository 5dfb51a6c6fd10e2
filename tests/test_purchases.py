"""Products bought together, when one order is very large, and the laws of customer cohorts."""

import os
from itertools import combinations

from pyspark.sql import functions as F

from kestrel.plans import purchases
from kestrel.sources.tables import read_table
from tests.conftest import data_root


def test_pairs_match_plain_counts_for_any_block_size(spark):
    # Made-up orders: one with 90 products, repeated rows, a single product and missing ids.
    orders = {"big": range(90), "small": [3, 5, 5, 7], "two": [5, 3], "one": [4]}
    rows = [(o, f"p{p}") for o, products in orders.items() for p in products] + [(None, "p1"), ("two", None)]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    sets = [{f"p{p}" for p in products} for products in orders.values()]
    want = {}
    for pair in {p for s in sets for p in combinations(sorted(s), 2)}:
        a, b = ({i for i, s in enumerate(sets) if x in s} for x in pair)
        want[pair] = (len(a & b), len(a & b) * 4 / (len(a) * len(b)))
    for block in (200, 7, 1):
        got = purchases.products_bought_together(items, block).collect()
        assert len(got) == len(want)
        assert {(r["product_a"], r["product_b"]): (r["orders"], r["lift"]) for r in got} == want


def test_a_large_order_is_spread_over_groups(spark):
    items = spark.range(3000).select(F.lit("o").alias("order_id"), F.col("id").cast("string").alias("product_id"))
    assert purchases.products_bought_together(items).count() == 3000 * 2999 // 2


def test_laws_of_cohorts(spark):
    folder = os.path.join(data_root(), "odd")
    orders, customers = read_table(spark, folder, "shop_orders"), read_table(spark, folder, "customer_list")
    rows = purchases.customer_cohort_retention(orders, customers).collect()
    assert rows and all(r["retention"] <= 1 and (r["months_since"] > 0 or r["retention"] == 1) for r in rows)
    twice = purchases.customer_cohort_retention(orders.unionAll(orders), customers.unionAll(customers)).collect()
    assert sorted(rows) == sorted(twice)


def test_complaints_ignore_case_and_punctuation(spark):
    # Made-up comments.
    rows = [("1", "Late, LATE again!"), ("2", "late again"), ("5", "never late"), ("5", None), ("x", "late"), ("5", "...")]
    reviews = spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)],
                                    "review_id string, review_score string, review_comment_message_en string")
    got = {r["phrase"]: (r["reviews"], r["bad_reviews"], r["lift"]) for r in purchases.complaint_phrases(reviews).collect()}
    assert got == {"late": (3, 2, 4 / 3), "again": (2, 2, 2.0), "late late": (1, 1, 2.0), "late again": (2, 2, 2.0),
                   "late late again": (1, 1, 2.0), "never": (1, 0, 0.0), "never late": (1, 0, 0.0)}


def test_equal_customers_have_equal_scores(spark, tmp_path):
    customers = spark.range(7).selectExpr("'c' || id as customer_trx_id", "'s' || id as subscriber_id")
    orders = spark.range(7).selectExpr("'o' || id as order_id", "'c' || id as customer_trx_id",
                                       "timestamp'2022-01-01' + make_dt_interval(cast(id div 2 as int)) as order_purchase_timestamp")
    items = spark.range(7).selectExpr("'o' || id as order_id", "id as order_item_id", "cast(id as double) as price")
    got = purchases.customer_value_scores(orders, items, customers, str(tmp_path)).orderBy("subscriber_id").collect()
    assert [r["frequency"] for r in got] == [1] * 7
    assert [r["monetary"] for r in got] == [1 + 5 * w // 7 for w in range(7)]
    assert [r["recency"] for r in got] == [1 + 5 * w // 7 for w in (0, 0, 2, 2, 4, 4, 6)]
    none = purchases.customer_value_scores(orders.limit(0), items, customers, str(tmp_path / "none"))
    assert none.count() == 0
