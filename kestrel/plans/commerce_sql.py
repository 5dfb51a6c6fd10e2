"""Reference SQL (DuckDB dialect) for the shop-export analyses.

Views are named after the tables: ``shop_orders``, ``order_items``,
``order_reviews``, ``customer_list``.  Rounding uses ``printf``, which
rounds the exact binary value half-to-even like the Spark side, and shares
are computed as ``part / whole * 100`` in that order on both sides.
"""

# A review score is valid when the stripped text is [+-]digits within 1..5.
SCORED_REVIEWS = r"""
with stripped as (
  select *, regexp_replace(review_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') as s
  from order_reviews
), scored as (
  select *, case when regexp_full_match(s, '[+-]?[0-9]+') and try_cast(s as bigint) between 1 and 5
                 then cast(try_cast(s as bigint) as integer) end as score
  from stripped
)
"""

HANDOVER = """
with joined as (
  select o.order_id, o.order_purchase_timestamp, o.order_delivered_carrier_date,
         i.order_item_id, i.seller_id, i.product_id, i.shipping_limit_date
  from shop_orders o join order_items i on o.order_id = i.order_id
), kept as (
  select *, cast(date_diff('day', cast(shipping_limit_date as date),
                           cast(order_delivered_carrier_date as date)) as integer) as days
  from joined
  where order_delivered_carrier_date is not null and shipping_limit_date is not null
), rows as (
  select *, case when days < 0 then 'early' when days = 0 then 'on_time' else 'late' end as status
  from kept
)
"""

COMMERCE_OVERVIEW = """
select (select count(*) from (select distinct * from shop_orders)) as total_orders,
       (select count(*) from (select distinct * from customer_list)) as total_customers,
       (select count(distinct seller_id) from order_items) as total_sellers
"""

ORDERS_BY_COUNTRY = """
select c.customer_country as country, count(*) as total_orders
from shop_orders o join customer_list c on o.customer_trx_id = c.customer_trx_id
group by 1 order by total_orders desc, country asc nulls last
"""

TOP_COUNTRIES = "with by_country as (" + ORDERS_BY_COUNTRY + """)
select cast(row_number() over (order by total_orders desc, country asc nulls last) as integer) as rank,
       country, total_orders
from by_country order by rank limit 10
"""

ORDERS_BY_MONTH = """
select cast(year(order_purchase_timestamp) as integer) as year,
       cast(month(order_purchase_timestamp) as integer) as month, count(*) as total_orders
from shop_orders group by 1, 2 order by year asc nulls last, month desc nulls last
"""

ORDERS_BY_MONTH_REPORT = "with m as (" + ORDERS_BY_MONTH + """), numbered as (
  select *, cast(row_number() over (order by year, month desc) as integer) as line_no
  from m where year is not null
)
select line_no, year, month, total_orders,
       (lag(year) over (order by line_no)) is distinct from year as year_start,
       printf('%04d-%02d: %s orders', year, month, format('{:,}', total_orders)) as line
from numbered order by line_no
"""

REVIEW_SCORE_SUMMARY = SCORED_REVIEWS + """
select cast(printf('%.4f', avg(score)) as double) as avg_score, count(*) as total,
       count(score) as valid, count(*) - count(score) as rejected
from scored
"""

REVIEW_SCORE_DISTRIBUTION = SCORED_REVIEWS + """
, counted as (select score, count(*) as total_reviews from scored where score is not null group by score)
select score, total_reviews,
       cast(printf('%.2f', (total_reviews::double / sum(total_reviews) over ()) * 100) as double) as pct
from counted order by score
"""

REVIEW_SCORE_CHART = "with d as (" + REVIEW_SCORE_DISTRIBUTION + """)
select score, total_reviews, pct, repeat('*', cast(floor(pct / 2) as integer)) as bar
from d order by score
"""

DELIVERY_STATUS_DISTRIBUTION = HANDOVER + """
, counted as (select status, count(*) as total_items from rows group by status)
select status, total_items,
       cast(printf('%.2f', (total_items::double / sum(total_items) over ()) * 100) as double) as pct
from counted
order by case status when 'on_time' then 0 when 'early' then 1 else 2 end
"""

DELIVERY_SCORECARD = HANDOVER + """
, agg as (
  select count(*) as total_items,
         avg(case when status = 'late' then days end) as late,
         avg(case when status = 'early' then -days end) as early,
         count(*) filter (where status = 'on_time') as on_time
  from rows
)
select total_items,
       cast(printf('%.2f', late) as double) as avg_days_late,
       cast(printf('%.2f', early) as double) as avg_days_early,
       cast(printf('%.2f', (on_time::double / nullif(total_items, 0)) * 100) as double) as on_time_pct,
       case when on_time = 0 then null
            when (on_time::double / total_items) * 100 >= 90 then 'excellent'
            when (on_time::double / total_items) * 100 >= 80 then 'good'
            when (on_time::double / total_items) * 100 >= 70 then 'average'
            else 'needs_improvement' end as grade
from agg
"""

DELIVERY_INPUT_AUDIT = """
select count(*) as joined_rows,
       count(*) filter (where o.order_delivered_carrier_date is null) as no_carrier_date,
       count(*) filter (where i.shipping_limit_date is null) as no_shipping_limit,
       count(*) filter (where o.order_delivered_carrier_date is not null
                        and i.shipping_limit_date is not null) as kept_rows
from shop_orders o join order_items i on o.order_id = i.order_id
"""

SELLER_DELIVERY_SCORECARD = HANDOVER + """
select seller_id, count(*) as total_items,
       count(*) filter (where status = 'early') as early,
       count(*) filter (where status = 'on_time') as on_time,
       count(*) filter (where status = 'late') as late,
       cast(printf('%.2f', ((count(*) filter (where status = 'on_time'))::double / count(*)) * 100)
            as double) as on_time_pct,
       cast(printf('%.2f', avg(case when status = 'late' then days end)) as double) as avg_days_late
from rows where seller_id is not null group by seller_id
"""

DELIVERY_STATUS_BY_MONTH = HANDOVER + """
select cast(year(order_purchase_timestamp) as integer) as year,
       cast(month(order_purchase_timestamp) as integer) as month, status, count(*) as items
from rows where order_purchase_timestamp is not null group by 1, 2, 3
"""

ITEM_HANDOVER_DAYS = HANDOVER + """
select order_id, order_item_id, seller_id, order_delivered_carrier_date as carrier_at,
       shipping_limit_date as ship_by, days, status
from rows
"""

REVIEW_SCORE_BY_COUNTRY = SCORED_REVIEWS + """
, r as (select distinct order_id, score, review_id, review_score, review_comment_title_en,
               review_comment_message_en, review_creation_date, review_answer_timestamp from scored)
, o as (select distinct * from shop_orders)
, c as (select distinct * from customer_list)
select c.customer_country as country, count(r.score) as reviews,
       cast(printf('%.4f', avg(r.score)) as double) as avg_score
from r join o on r.order_id = o.order_id join c on o.customer_trx_id = c.customer_trx_id
group by 1
"""

REVIEWS_INGEST = SCORED_REVIEWS + """
, u as (select distinct review_id, order_id, review_score, review_comment_title_en,
               review_comment_message_en, review_creation_date, review_answer_timestamp, score
        from scored)
select review_id, order_id, score,
       cast(coalesce(try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S'),
                     try_strptime(review_creation_date, '%d/%m/%Y')) as date) as created_on,
       review_answer_timestamp as answered_at, review_comment_title_en as title,
       review_comment_message_en as message
from u where score is not null
"""

CUSTOMERS_DEDUP = "select distinct * from customer_list"

ORDER_REFERENCE_AUDIT = """
select 'orders_unknown_customer' as "check", count(*) as rows from shop_orders o
where not exists (select 1 from customer_list c where c.customer_trx_id = o.customer_trx_id)
union all
select 'items_unknown_order', count(*) from order_items i
where not exists (select 1 from shop_orders o where o.order_id = i.order_id)
union all
select 'reviews_unknown_order', count(*) from order_reviews r
where not exists (select 1 from shop_orders o where o.order_id = r.order_id)
union all
select 'items_null_seller', count(*) from order_items where seller_id is null
union all
select 'carrier_before_purchase', count(*) from shop_orders
where order_delivered_carrier_date < order_purchase_timestamp
"""

SELLER_MONTHLY_REVENUE = """
select i.seller_id, cast(year(o.order_purchase_timestamp) as integer) as year,
       cast(month(o.order_purchase_timestamp) as integer) as month, count(*) as items,
       cast(sum(cast(i.price as decimal(18,2))) as decimal(18,2)) as revenue,
       cast(sum(cast(i.freight_value as decimal(18,2))) as decimal(18,2)) as freight
from shop_orders o join order_items i on o.order_id = i.order_id
where o.order_purchase_timestamp is not null and i.seller_id is not null
group by 1, 2, 3
"""

CATEGORY_DELIVERY_STATUS = HANDOVER + """
select p.product_category_name as category, count(*) as total_items,
       count(*) filter (where status = 'early') as early,
       count(*) filter (where status = 'on_time') as on_time,
       count(*) filter (where status = 'late') as late,
       cast(printf('%.2f', ((count(*) filter (where status = 'on_time'))::double / count(*)) * 100)
            as double) as on_time_pct
from rows left join products p on rows.product_id = p.product_id
group by 1
"""

REVIEW_RESPONSE_DAYS = SCORED_REVIEWS + """
, u as (select distinct review_id, order_id, review_score, review_comment_title_en,
               review_comment_message_en, review_creation_date, review_answer_timestamp, score
        from scored)
, typed as (
  select score, cast(coalesce(try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S'),
                              try_strptime(review_creation_date, '%d/%m/%Y')) as date) as created_on,
         review_answer_timestamp as answered_at
  from u where score is not null
)
select score, count(*) as reviews,
       cast(printf('%.2f', avg(date_diff('day', created_on, cast(answered_at as date)))) as double)
         as avg_days
from typed where created_on is not null and answered_at is not null
group by score order by score
"""

SALES_TABLE = """
with countries as (
  select customer_trx_id, case when count(distinct customer_country) = 1 then min(customer_country) end as country
  from customer_list group by 1
), scores as (
  select order_id, avg(score) as review_score from (
    select order_id, try_cast(trim(review_score, ' \t\r\n') as integer) as score
    from (select distinct * from order_reviews)
    where regexp_full_match(trim(review_score, ' \t\r\n'), '[+-]?[0-9]+'))
  where score between 1 and 5 group by 1
)
select i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, o.order_status,
       o.order_purchase_timestamp as purchased_at, c.country, p.product_category_name as category, s.review_score
from (select distinct * from order_items) i join (select distinct * from shop_orders) o using (order_id)
left join countries c using (customer_trx_id) left join (select distinct * from products) p using (product_id)
left join scores s using (order_id)
"""

ORACLES = {
    "review_response_days": REVIEW_RESPONSE_DAYS,
    "seller_monthly_revenue": SELLER_MONTHLY_REVENUE,
    "category_delivery_status": CATEGORY_DELIVERY_STATUS,
    "commerce_overview": COMMERCE_OVERVIEW,
    "orders_by_country": ORDERS_BY_COUNTRY,
    "top_countries": TOP_COUNTRIES,
    "orders_by_month": ORDERS_BY_MONTH,
    "orders_by_month_report": ORDERS_BY_MONTH_REPORT,
    "review_score_summary": REVIEW_SCORE_SUMMARY,
    "review_score_distribution": REVIEW_SCORE_DISTRIBUTION,
    "review_score_chart": REVIEW_SCORE_CHART,
    "delivery_status_distribution": DELIVERY_STATUS_DISTRIBUTION,
    "delivery_scorecard": DELIVERY_SCORECARD,
    "delivery_input_audit": DELIVERY_INPUT_AUDIT,
    "seller_delivery_scorecard": SELLER_DELIVERY_SCORECARD,
    "delivery_status_by_month": DELIVERY_STATUS_BY_MONTH,
    "item_handover_days": ITEM_HANDOVER_DAYS,
    "review_score_by_country": REVIEW_SCORE_BY_COUNTRY,
    "reviews_ingest": REVIEWS_INGEST,
    "customers_dedup": CUSTOMERS_DEDUP,
    "sales_table_build": SALES_TABLE,
    "order_reference_audit": ORDER_REFERENCE_AUDIT,
}
