"""What customers buy together, whether they come back, what they are worth, and what
their reviews complain about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import utc_date
from kestrel.functions.parsing import valid_score
from kestrel.operators.windows import number_rows
from kestrel.sources.sinks import write_table

# Products of one order that are paired within one join group.  A larger order is cut
# into blocks of about this many, and every two blocks form a group.
BLOCK = 200


def products_bought_together(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """``product_a, product_b, orders, lift`` for every two products of one order.

    ``lift`` tells how much more often they meet than if orders were filled by chance.
    The pairs of an order are spread over as many groups as its size asks for, so that
    an order with thousands of products is no task of its own.
    """
    inside = items.filter("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    products = inside.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = items.agg(F.count_distinct("order_id").alias("total"))

    sizes = inside.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"),
                                           F.count(F.lit(1)).alias("size")).filter("size > 1")
    placed = inside.join(sizes.select("order_id", "blocks"), "order_id").withColumn(
        "own", F.pmod(F.hash("product_id"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = placed.select("order_id", F.col("own").alias("i"), every.alias("j"), F.col("product_id").alias("product_a"))
    second = placed.select("order_id", every.alias("i"), F.col("own").alias("j"), F.col("product_id").alias("product_b"))
    # Each pair meets once: in the group of its products' own blocks.
    pairs = first.join(second, ["order_id", "i", "j"]).filter("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))

    a, b = (products.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    lift = F.col("orders").cast("double") * F.col("total") / (F.col("n_a").cast("double") * F.col("n_b"))
    return (counted.join(a, "product_a").join(b, "product_b").join(F.broadcast(total))  # one row
            .select("product_a", "product_b", "orders", lift.alias("lift")))


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``cohort_month, months_since, customers, retention``: of the customers whose first
    purchase fell into a month, how many bought again each number of months later.

    A customer is a subscriber, whatever the number of their customer ids.  Repeated
    rows in either table change nothing.
    """
    at = utc_date(F.col("order_purchase_timestamp"), orders.schema["order_purchase_timestamp"].dataType)
    bought = orders.select("customer_trx_id", F.trunc(at, "month").alias("month")).filter("month is not null").distinct()
    ids = customers.select("customer_trx_id", "subscriber_id").filter("subscriber_id is not null").distinct()
    # A customer has at most one entry per calendar month.
    months = bought.join(ids, "customer_trx_id").groupBy("subscriber_id").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    counted = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("retention", F.col("customers") / size)


def review_score_by_delivery_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """``delay_days, reviews, avg_score``: valid review scores by the calendar days
    between the promised and the actual delivery, negative if early."""
    def day(column: str):
        return utc_date(F.col(column), orders.schema[column].dataType)

    delay = F.datediff(day("order_delivered_customer_date"), day("order_estimated_delivery_date"))
    delivered = orders.distinct().select("order_id", delay.alias("delay_days")).filter("delay_days is not null")
    scored = reviews.distinct().select("order_id", valid_score(F.col("review_score")).alias("score")).filter("score is not null")
    return scored.join(delivered, "order_id").groupBy("delay_days").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("avg_score"))


def customer_values(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """``subscriber_id, days_since, orders, spent`` of every customer with an order:
    days from their last purchase to the latest of all, and what they paid for items."""
    at = utc_date(F.col("order_purchase_timestamp"), orders.schema["order_purchase_timestamp"].dataType)
    bought = orders.select("order_id", "customer_trx_id", at.alias("day")).filter("day is not null").distinct()
    ids = customers.select("customer_trx_id", "subscriber_id").filter("subscriber_id is not null").distinct()
    paid = items.distinct().groupBy("order_id").agg(F.sum(F.col("price").cast("decimal(18,2)")).alias("paid"))
    owned = bought.join(ids, "customer_trx_id").groupBy("subscriber_id", "order_id").agg(F.max("day").alias("day"))
    latest = bought.agg(F.max("day").alias("latest"))
    found = owned.join(paid, "order_id", "left").groupBy("subscriber_id").agg(
        F.max("day").alias("day"), F.count("order_id").alias("orders"),
        F.coalesce(F.sum("paid").cast("double"), F.lit(0.0)).alias("spent"))
    return found.join(F.broadcast(latest)).select(  # one row
        "subscriber_id", F.datediff("latest", "day").alias("days_since"), "orders", "spent")


def customer_value_scores(orders: DataFrame, items: DataFrame, customers: DataFrame, work_dir: str) -> DataFrame:
    """:func:`customer_values` with ``recency, frequency, monetary``, scores from 1 to 5
    by the fifths of all customers that are strictly worse; 5 is best.

    The four customers at the edges of the fifths decide, so only their values are
    fetched.  ``work_dir`` takes intermediate tables.
    """
    spark = orders.sparkSession
    values = spark.read.parquet(write_table(customer_values(orders, items, customers), f"{work_dir}/values"))
    total = values.count()
    edges = [-(-total * fifth // 5) for fifth in range(1, 5)]

    def score(worth: Column, name: str) -> Column:
        numbered = number_rows(values.select(worth.alias("worth")), [F.col("worth")], "position", f"{work_dir}/{name}")
        at = {r["position"]: r["worth"] for r in numbered.filter(F.col("position").isin(edges)).collect()}
        return sum(((worth > at[e]).cast("int") for e in edges if e in at), F.lit(1)).alias(name)

    return values.select("*", score(-F.col("days_since"), "recency"), score(F.col("orders"), "frequency"),
                         score(F.col("spent"), "monetary"))


def complaint_phrases(reviews: DataFrame, longest: int = 3) -> DataFrame:
    """``phrase, reviews, bad_reviews, lift`` for all runs of up to ``longest`` words in
    review comments.  Reviews with a score of 1 or 2 are bad; ``lift`` tells how much
    more of the reviews with the phrase are bad than of all reviews."""
    used = reviews.distinct().select(
        (valid_score(F.col("review_score")) <= 2).cast("int").alias("bad"),
        F.lower("review_comment_message_en").alias("text")).filter("bad is not null and text is not null")
    # Letters and decimal digits, with the marks that combine with them.
    words = used.select("bad", F.regexp_extract_all("text", F.lit(r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"), F.lit(0)).alias("words"))

    def runs(n: int) -> Column:
        return F.transform("words", lambda _, i: F.when(
            i + n <= F.size("words"), F.array_join(F.slice("words", i + 1, F.lit(n)), " ")))

    every = F.array_compact(F.concat(*map(runs, range(1, longest + 1))))
    phrases = words.select("bad", F.explode(F.array_distinct(every)).alias("phrase"))
    counted = phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("reviews"), F.sum("bad").alias("bad_reviews"))
    share = F.broadcast(used.agg(F.avg("bad").alias("share")))  # one row
    return counted.join(share).select("phrase", "reviews", "bad_reviews", F.try_divide(
        F.col("bad_reviews") / F.col("reviews"), F.col("share")).alias("lift"))
