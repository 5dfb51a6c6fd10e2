"""Shop-export analyses: entity counts, order volumes, review scores and
carrier-handover timeliness.

Joins are plain equi-joins on the stored keys.  Orders join items on
``order_id`` (at most a few items per order, so no hot key); the skewed
columns (country, seller) are only grouped on, where partial aggregation
collapses a hot value to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.dates import utc_date
from kestrel.functions.numeric import percent, round_exact
from kestrel.functions.parsing import valid_score
from kestrel.operators.aggregates import distinct_count, union_all, unpivot_one_row
from kestrel.operators.windows import group_starts, rank_rows, share_of_total
from kestrel.plans.csv_files import inferred_types

# Delivery statuses in report order, and the grade cut-offs on the on-time
# share (percent, unrounded): excellent, good, average, else needs_improvement.
STATUS_ORDER = ("on_time", "early", "late")
GRADE_CUTOFFS = ((90, "excellent"), (80, "good"), (70, "average"))


# ---------------------------------------------------------------- schema

def schema_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every column of every table: ``file, position, column, type,
    non_null_rows``.  The type is the narrowest that the text of all values fits,
    whatever type is stored, so identifiers kept as text but made of digits show up
    as numbers.  Each table is read once."""
    parts = []
    for name, df in tables.items():
        texts = F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns])
        types = inferred_types(df.select(F.posexplode(texts).alias("at", "value")), ["at"])
        columns = df.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, df.columns))).alias("at", "column"))
        parts.append(columns.join(types, "at", "left").select(
            F.lit(name).alias("file"), (F.col("at") + 1).alias("position"), "column",
            F.coalesce("type", F.lit("string")).alias("type"), F.coalesce("non_null_rows", F.lit(0)).alias("non_null_rows")))
    return union_all(*parts)


# ---------------------------------------------------------------- counts

def commerce_overview(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """One row: distinct whole order rows, distinct whole customer rows (NULLs
    equal) and distinct non-NULL seller ids."""
    counts = (orders.distinct().agg(F.count(F.lit(1)).alias("n")).select(F.lit("total_orders").alias("k"), "n")
              .unionByName(customers.distinct().agg(F.count(F.lit(1)).alias("n"))
                           .select(F.lit("total_customers").alias("k"), "n"))
              .unionByName(items.agg(F.count_distinct("seller_id").alias("n"))
                           .select(F.lit("total_sellers").alias("k"), "n")))
    return counts.agg(*[F.max(F.when(F.col("k") == k, F.col("n"))).cast("long").alias(k)
                        for k in ("total_orders", "total_customers", "total_sellers")])


def orders_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Joined order rows per stored customer country, most first (NULL country
    last among ties).  No de-duplication: repeated rows multiply.

    Orders are counted per customer id first (map-side combined), so the join
    sees one row per customer however many orders a customer has; each
    matching customer row then adds that count to its country.
    """
    per_customer = orders.groupBy("customer_trx_id").agg(F.count(F.lit(1)).alias("_orders"))
    joined = per_customer.join(
        customers.select("customer_trx_id", F.col("customer_country").alias("country")),
        "customer_trx_id")
    counted = joined.groupBy("country").agg(F.sum("_orders").cast("long").alias("total_orders"))
    return counted.orderBy(*country_order())


def country_order() -> list[Column]:
    return [F.desc("total_orders"), F.asc_nulls_last("country")]


def top_countries(orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` countries of :func:`orders_by_country`, ranked 1..k."""
    top = orders_by_country(orders, customers).limit(k)
    ranked = rank_rows(top, country_order())
    return ranked.select(F.col("rank").cast("int"), "country", "total_orders")


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Order rows per UTC calendar month of purchase; year ascending, month
    descending, the NULL-purchase group last."""
    day = utc_date(F.col("order_purchase_timestamp"),
                   orders.schema["order_purchase_timestamp"].dataType)
    counted = (orders.select(F.year(day).alias("year"), F.month(day).alias("month"))
               .groupBy("year", "month").agg(F.count(F.lit(1)).alias("total_orders")))
    return counted.select(F.col("year").cast("int"), F.col("month").cast("int"), "total_orders") \
        .orderBy(*month_order())


def month_order() -> list[Column]:
    return [F.asc_nulls_last("year"), F.desc_nulls_last("month")]


def orders_by_month_lines(by_month: DataFrame) -> DataFrame:
    """Numbered report rows for the dated months: ``<yyyy>-<mm>: <n> orders``
    with thousands separators, flagging the first month listed per year."""
    dated = by_month.filter(F.col("year").isNotNull())
    numbered = dated.withColumn("line_no", F.row_number().over(Window.orderBy(*month_order())))
    flagged = group_starts(numbered, "year", [F.col("line_no")], "year_start")
    line = F.format_string("%04d-%02d: %s orders", F.col("year"), F.col("month"),
                           F.format_number(F.col("total_orders"), 0))
    return flagged.select(F.col("line_no").cast("int"), "year", "month", "total_orders",
                          "year_start", line.alias("line"))


def orders_by_month_text(lines: DataFrame) -> DataFrame:
    """Lines of the text file: a heading per year, then its month lines."""
    heading = F.format_string("%04d", F.col("year"))
    texts = F.when(F.col("year_start"), F.array(heading, F.col("line"))).otherwise(F.array(F.col("line")))
    return lines.select("line_no", F.posexplode(texts).alias("sub", "text"))


# ---------------------------------------------------------------- reviews

def scored_reviews(reviews: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Reviews with ``score``: the valid integer score or NULL."""
    return reviews.withColumn("score", valid_score(F.col("review_score"), lo, hi))


def review_score_summary(reviews: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """One row: mean valid score (4 places), total, valid and rejected rows."""
    scored = scored_reviews(reviews.select("review_score"), lo, hi)
    out = scored.agg(
        round_exact(F.avg("score"), 4).alias("avg_score"),
        F.count(F.lit(1)).alias("total"),
        F.count("score").alias("valid"))
    return out.withColumn("rejected", F.col("total") - F.col("valid"))


def review_score_distribution(reviews: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Rows and share (of valid rows) per valid score, by score."""
    scored = scored_reviews(reviews.select("review_score"), lo, hi).filter(F.col("score").isNotNull())
    counted = scored.groupBy("score").agg(F.count(F.lit(1)).alias("total_reviews"))
    return share_of_total(counted, "total_reviews").orderBy("score")


def review_score_chart(reviews: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """The distribution plus a bar of one ``*`` per two whole percent."""
    dist = review_score_distribution(reviews, lo, hi)
    return dist.withColumn("bar", pct_bar(F.col("pct"))).orderBy("score")


def pct_bar(pct: Column, char: str = "*") -> Column:
    return F.repeat(F.lit(char), F.floor(pct / F.lit(2)).cast("int"))


def review_score_by_country(reviews: DataFrame, orders: DataFrame, customers: DataFrame,
                            lo: int = 1, hi: int = 5) -> DataFrame:
    """Valid-score review rows and their mean (4 places) per customer country,
    after removing exact repeated rows of all three tables.

    Whole-row de-duplication hashes every column, so a hot id does not land
    in one task.  Scores are then summed per order, and per customer after
    the order join, so each join sees one row per key; integer sums keep
    the mean exact.
    """
    scored = reviews.distinct().select("order_id", valid_score(F.col("review_score"), lo, hi).alias("s"))
    per_order = scored.groupBy("order_id").agg(F.count("s").alias("_n"), F.sum("s").alias("_sum"))
    o = orders.distinct().select("order_id", "customer_trx_id")
    per_customer = (per_order.join(o, "order_id").groupBy("customer_trx_id")
                    .agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum")))
    c = customers.distinct().select("customer_trx_id", F.col("customer_country").alias("country"))
    joined = per_customer.join(c, "customer_trx_id")
    out = joined.groupBy("country").agg(F.sum("_n").cast("long").alias("reviews"),
                                        F.sum("_sum").alias("_sum"))
    return out.select("country", "reviews",
                      round_exact(F.try_divide(F.col("_sum").cast("double"), F.col("reviews")), 4)
                      .alias("avg_score"))


def review_ingest_split(reviews: DataFrame, lo: int = 1, hi: int = 5) -> tuple[DataFrame, DataFrame]:
    """Typed reviews with a valid score, and the rest for quarantine.

    Exact repeated rows are kept once.  ``created_on`` reads
    ``yyyy-MM-dd HH:mm:ss`` or ``dd/MM/yyyy`` and is NULL otherwise.
    """
    unique = reviews.distinct().withColumn("score", valid_score(F.col("review_score"), lo, hi))
    raw_date = F.col("review_creation_date")
    created = F.coalesce(F.try_to_timestamp(raw_date, F.lit("yyyy-MM-dd HH:mm:ss")),
                         F.try_to_timestamp(raw_date, F.lit("dd/MM/yyyy"))).cast("date")
    typed = unique.filter(F.col("score").isNotNull()).select(
        "review_id", "order_id", "score", created.alias("created_on"),
        F.col("review_answer_timestamp").alias("answered_at"),
        F.col("review_comment_title_en").alias("title"),
        F.col("review_comment_message_en").alias("message"))
    quarantine = unique.filter(F.col("score").isNull()).drop("score")
    return typed, quarantine


def review_response_days(reviews: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Per valid score: distinct reviews with both a parsable creation date
    and an answer time, and the mean UTC calendar days from creation to
    answer (2 places), by score."""
    typed, _ = review_ingest_split(reviews, lo, hi)
    answered = typed.filter(F.col("created_on").isNotNull() & F.col("answered_at").isNotNull())
    days = F.datediff(_date_of(answered, "answered_at"), F.col("created_on"))
    return (answered.groupBy("score").agg(F.count(F.lit(1)).alias("reviews"),
                                          round_exact(F.avg(days)).alias("avg_days"))
            .orderBy("score"))


def distinct_customers_by_country(customers: DataFrame,
                                  relative_error: float | None = None) -> DataFrame:
    """Distinct customer ids per stored country.

    Exact by default (a de-duplication of (country, id) pairs, map-side
    first); pass ``relative_error`` (e.g. 0.005 for a 2% band) for a
    HyperLogLog++ sketch, see :func:`kestrel.operators.aggregates.distinct_count`.
    """
    return (customers.filter(F.col("customer_trx_id").isNotNull())
            .groupBy(F.col("customer_country").alias("country"))
            .agg(distinct_count("customer_trx_id", relative_error).alias("approx_customers")))


# ---------------------------------------------------------------- delivery

def _date_of(df: DataFrame, col: str) -> Column:
    return utc_date(F.col(col), df.schema[col].dataType)


def order_items_joined(orders: DataFrame, items: DataFrame,
                       order_cols: tuple[str, ...] = (), item_cols: tuple[str, ...] = ()) -> DataFrame:
    """Orders inner-joined to their items on ``order_id`` as stored."""
    o = orders.select("order_id", "order_delivered_carrier_date", *order_cols)
    i = items.select("order_id", "shipping_limit_date", *item_cols)
    return o.join(i, "order_id")


def handover_days(orders: DataFrame, items: DataFrame,
                  order_cols: tuple[str, ...] = (), item_cols: tuple[str, ...] = ()) -> DataFrame:
    """Joined rows with both dates, with ``days`` (UTC calendar date of the
    carrier handover minus that of the shipping limit) and ``status``."""
    joined = order_items_joined(orders, items, order_cols, item_cols)
    kept = joined.filter(F.col("order_delivered_carrier_date").isNotNull()
                         & F.col("shipping_limit_date").isNotNull())
    days = F.datediff(_date_of(kept, "order_delivered_carrier_date"),
                      _date_of(kept, "shipping_limit_date"))
    status = F.when(F.col("days") < 0, "early").when(F.col("days") == 0, "on_time").otherwise("late")
    return kept.withColumn("days", days).withColumn("status", status)


def item_handover_days(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per kept joined order-item row with its handover days and status."""
    rows = handover_days(orders, items, item_cols=("order_item_id", "seller_id"))
    return rows.select("order_id", "order_item_id", "seller_id",
                       F.col("order_delivered_carrier_date").alias("carrier_at"),
                       F.col("shipping_limit_date").alias("ship_by"),
                       F.col("days").cast("int"), "status")


def status_rank(status: Column) -> Column:
    expr = None
    for i, s in enumerate(STATUS_ORDER):
        expr = F.when(status == s, F.lit(i)) if expr is None else expr.when(status == s, F.lit(i))
    return expr


def handover_groups(orders: DataFrame, items: DataFrame, order_keys: dict[str, Column] | None = None,
                    item_keys: tuple[str, ...] = ()) -> DataFrame:
    """Kept order-item combinations, counted instead of listed.

    Items are counted per (order, UTC shipping-limit day, ``item_keys``) and
    orders per (order, UTC carrier day, ``order_keys``) before the join, so
    each side reaches the join with one row per distinct combination however
    many copies or items a hot order has.  ``n`` is the number of joined rows
    a combination stands for (item count times order count); ``days`` and
    ``status`` are those of every such row.  Only rows with both dates are
    kept, as in :func:`handover_days`.
    """
    order_keys = order_keys or {}
    i = (items.filter(F.col("shipping_limit_date").isNotNull())
         .select("order_id", _date_of(items, "shipping_limit_date").alias("_limit_day"), *item_keys)
         .groupBy("order_id", "_limit_day", *item_keys).agg(F.count(F.lit(1)).alias("_items")))
    o = (orders.filter(F.col("order_delivered_carrier_date").isNotNull())
         .select("order_id", _date_of(orders, "order_delivered_carrier_date").alias("_carrier_day"),
                 *[c.alias(k) for k, c in order_keys.items()])
         .groupBy("order_id", "_carrier_day", *order_keys).agg(F.count(F.lit(1)).alias("_orders")))
    joined = i.join(o, "order_id")
    days = F.datediff(F.col("_carrier_day"), F.col("_limit_day"))
    status = F.when(F.col("days") < 0, "early").when(F.col("days") == 0, "on_time").otherwise("late")
    return (joined.withColumn("days", days).withColumn("status", status)
            .withColumn("n", F.col("_items") * F.col("_orders")))


def _weighted(cond: Column) -> Column:
    """Joined rows (sum of ``n``) of the combinations meeting ``cond``."""
    return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")


def _weighted_mean(value: Column, cond: Column) -> Column:
    """Mean of ``value`` over the joined rows meeting ``cond`` (NULL if none);
    integer sums, so equal to the mean over the rows themselves."""
    total = F.sum(F.when(cond, value.cast("long") * F.col("n")))
    return F.try_divide(total.cast("double"), F.sum(F.when(cond, F.col("n"))))


def delivery_status_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows and share per status, ordered on_time, early, late."""
    groups = handover_groups(orders, items)
    counted = groups.groupBy("status").agg(F.sum("n").cast("long").alias("total_items"))
    return share_of_total(counted, "total_items").orderBy(status_rank(F.col("status")))


def grade(on_time_share: Column) -> Column:
    """Grade of an unrounded on-time percentage; NULL stays NULL."""
    expr = None
    for cut, label in GRADE_CUTOFFS:
        cond = on_time_share >= cut
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(on_time_share.isNotNull(), F.lit("needs_improvement"))


def delivery_scorecard(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row: items, mean days late (late rows), mean days early (early
    rows, positive), on-time share and grade (NULL with no on-time row)."""
    groups = handover_groups(orders, items)
    status = F.col("status")
    agg = groups.agg(
        _weighted(F.lit(True)).alias("total_items"),
        _weighted_mean(F.col("days"), status == "late").alias("_late"),
        _weighted_mean(-F.col("days"), status == "early").alias("_early"),
        _weighted(status == "on_time").alias("_on_time"))
    share = F.try_divide(F.col("_on_time").cast("double"), F.col("total_items")) * F.lit(100.0)
    return agg.select(
        "total_items",
        round_exact(F.col("_late")).alias("avg_days_late"),
        round_exact(F.col("_early")).alias("avg_days_early"),
        round_exact(share).alias("on_time_pct"),
        F.when(F.col("_on_time") > 0, grade(share)).alias("grade"))


def delivery_input_audit(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Joined rows, those lacking a carrier date or a shipping limit, and kept
    rows.  Both sides are counted per (order, date present) first, so the
    join sees at most two rows per order and side."""
    i = (items.groupBy("order_id", F.col("shipping_limit_date").isNull().alias("_no_limit"))
         .agg(F.count(F.lit(1)).alias("_items")))
    o = (orders.groupBy("order_id", F.col("order_delivered_carrier_date").isNull().alias("_no_carrier"))
         .agg(F.count(F.lit(1)).alias("_orders")))
    joined = i.join(o, "order_id").withColumn("n", F.col("_items") * F.col("_orders"))
    carrier, limit = F.col("_no_carrier"), F.col("_no_limit")
    return joined.agg(
        _weighted(F.lit(True)).alias("joined_rows"),
        _weighted(carrier).alias("no_carrier_date"),
        _weighted(limit).alias("no_shipping_limit"),
        _weighted(~carrier & ~limit).alias("kept_rows"))


def seller_delivery_scorecard(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: items handed over early, on the limit day and late, the
    on-time share and the mean days late."""
    groups = handover_groups(orders, items.filter(F.col("seller_id").isNotNull()),
                             item_keys=("seller_id",))
    status = F.col("status")
    agg = groups.groupBy("seller_id").agg(
        _weighted(F.lit(True)).alias("total_items"),
        _weighted(status == "early").alias("early"),
        _weighted(status == "on_time").alias("on_time"),
        _weighted(status == "late").alias("late"),
        _weighted_mean(F.col("days"), status == "late").alias("_late"))
    return agg.select("seller_id", "total_items", "early", "on_time", "late",
                      percent(F.col("on_time"), F.col("total_items")).alias("on_time_pct"),
                      round_exact(F.col("_late")).alias("avg_days_late"))


def delivery_status_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows per UTC purchase month and status (NULL purchase left out)."""
    dated = orders.filter(F.col("order_purchase_timestamp").isNotNull())
    day = _date_of(dated, "order_purchase_timestamp")
    groups = handover_groups(dated, items, order_keys={
        "year": F.year(day).cast("int"), "month": F.month(day).cast("int")})
    return groups.groupBy("year", "month", "status").agg(F.sum("n").cast("long").alias("items"))


# ---------------------------------------------------------------- audits

def order_reference_audit(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                          customers: DataFrame) -> DataFrame:
    """Rows whose references are missing or inconsistent, five named checks.

    Each table is first counted per (reference, flag), so the lookups of
    known ids see one row per reference, and checked with a left join to
    the distinct referenced ids."""
    def known(df: DataFrame, key: str) -> DataFrame:
        return df.select(key).distinct().withColumn("_known", F.lit(True))

    order_ids = known(orders, "order_id")
    o = (orders.groupBy("customer_trx_id", (F.col("order_delivered_carrier_date")
                                              < F.col("order_purchase_timestamp")).alias("_early"))
         .agg(F.count(F.lit(1)).alias("n"))
         .join(known(customers, "customer_trx_id"), "customer_trx_id", "left"))
    i = (items.groupBy("order_id", F.col("seller_id").isNull().alias("_no_seller"))
         .agg(F.count(F.lit(1)).alias("n")).join(order_ids, "order_id", "left"))
    r = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).join(order_ids, "order_id", "left")
    checks = [
        o.agg(_weighted(F.col("_known").isNull()).alias("c0"),
              _weighted(F.coalesce(F.col("_early"), F.lit(False))).alias("c1")),
        i.agg(_weighted(F.col("_known").isNull()).alias("c0"), _weighted(F.col("_no_seller")).alias("c1")),
        r.agg(_weighted(F.col("_known").isNull()).alias("c0")),
    ]
    names = [["orders_unknown_customer", "carrier_before_purchase"],
             ["items_unknown_order", "items_null_seller"], ["reviews_unknown_order"]]
    parts = [unpivot_one_row(df, n, "check", "rows") for df, n in zip(checks, names)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def seller_monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller and UTC purchase month: items sold, item revenue and freight.

    Orders join their items on ``order_id`` as stored.  Money is summed as
    ``decimal(18,2)``, so totals are exact and independent of summation
    order.  NULL sellers and NULL purchase times are left out.
    """
    o = orders.select("order_id", "order_purchase_timestamp").filter(
        F.col("order_purchase_timestamp").isNotNull())
    i = items.select("order_id", "seller_id", "price", "freight_value").filter(
        F.col("seller_id").isNotNull())
    joined = o.join(i, "order_id")
    day = _date_of(joined, "order_purchase_timestamp")
    money = "decimal(18,2)"
    return (joined.select("seller_id", F.year(day).cast("int").alias("year"),
                          F.month(day).cast("int").alias("month"),
                          F.col("price").cast(money).alias("price"),
                          F.col("freight_value").cast(money).alias("freight"))
            .groupBy("seller_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.sum("price").cast(money).alias("revenue"),
                 F.sum("freight").cast(money).alias("freight")))


def category_delivery_status(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category (NULL: one group): items handed over early, on
    the limit day and late, with the on-time share (2 places).

    The handover combinations are first counted per product, so the join to
    ``products`` sees one row per product, not per item.
    """
    groups = handover_groups(orders, items, item_keys=("product_id",))
    status = F.col("status")
    per_product = groups.groupBy("product_id").agg(
        _weighted(status == "early").alias("early"),
        _weighted(status == "on_time").alias("on_time"),
        _weighted(status == "late").alias("late"))
    labelled = per_product.join(
        products.select("product_id", F.col("product_category_name").alias("category")),
        "product_id", "left")
    agg = labelled.groupBy("category").agg(
        F.sum("early").alias("early"), F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
    total = F.col("early") + F.col("on_time") + F.col("late")
    return agg.select("category", total.alias("total_items"), "early", "on_time", "late",
                      percent(F.col("on_time"), total).alias("on_time_pct"))


def customers_dedup(customers: DataFrame) -> DataFrame:
    """The customer list without exact repeated rows (NULLs compare equal)."""
    return customers.distinct()


# ---------------------------------------------------------------- sales table

def single_values(df: DataFrame, key: str, column: str, alias: str) -> DataFrame:
    """``key, alias``: the value of ``column`` per key, NULL for keys with several."""
    low, high = F.min(column), F.max(column)
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.when(low == high, low).alias(alias))


def sales_table(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                reviews: DataFrame) -> DataFrame:
    """One row per distinct order item whose order is known: its own columns with the
    order's status and purchase time, the customer's country, the product's category
    and the mean of the order's valid review scores.

    The country is NULL if the customer is unknown or has different ones, and the other
    columns if there is nothing to fill them.  Every side is reduced to one row per
    key before it is joined, so no item is lost or repeated.
    """
    bought = orders.groupBy("order_id").agg(F.min(F.struct(
        "order_status", F.col("order_purchase_timestamp").alias("purchased_at"), "customer_trx_id")).alias("o"))
    bought = bought.select("order_id", "o.*")
    countries = single_values(customers, "customer_trx_id", "customer_country", "country")
    scores = (reviews.distinct().select("order_id", valid_score(F.col("review_score")).alias("score"))
              .groupBy("order_id").agg(F.avg("score").alias("review_score")))
    known = bought.join(countries, "customer_trx_id", "left").join(scores, "order_id", "left")
    sold = items.distinct().join(known, "order_id").join(
        single_values(products, "product_id", "product_category_name", "category"), "product_id", "left")
    return sold.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "order_status",
                       "purchased_at", "country", "category", "review_score")


def items_without_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    """The distinct order items whose order is unknown."""
    return items.distinct().join(orders.select("order_id"), "order_id", "left_anti")
