"""Reference SQL (DuckDB dialect) for the analyses of customers' purchases."""

PRODUCTS_BOUGHT_TOGETHER = """
with inside as (
  select distinct order_id, product_id from order_items where order_id is not null and product_id is not null
), sizes as (select product_id, count(*) as n from inside group by 1)
select a.product_id as product_a, b.product_id as product_b, count(*) as orders,
       count(*) * (select count(distinct order_id) from order_items)::double / (any_value(x.n)::double * any_value(y.n)) as lift
from inside a join inside b on a.order_id = b.order_id and a.product_id < b.product_id
join sizes x on x.product_id = a.product_id join sizes y on y.product_id = b.product_id
group by 1, 2
"""

CUSTOMER_COHORT_RETENTION = """
with active as (
  select distinct c.subscriber_id, cast(date_trunc('month', o.order_purchase_timestamp) as date) as month
  from shop_orders o join customer_list c using (customer_trx_id)
  where o.order_purchase_timestamp is not null and c.subscriber_id is not null
), joined as (select *, min(month) over (partition by subscriber_id) as cohort_month from active
), counted as (
  select cohort_month, cast(date_diff('month', cohort_month, month) as integer) as months_since, count(*) as customers
  from joined group by 1, 2
)
select *, customers / first(customers) over (partition by cohort_month order by months_since) as retention from counted
"""

REVIEW_SCORE_BY_DELIVERY_DELAY = r"""
with scored as (
  select order_id, try_cast(regexp_replace(review_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') as bigint) as score
  from (select distinct * from order_reviews)
  where regexp_full_match(regexp_replace(review_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+')
)
select cast(date_diff('day', cast(order_estimated_delivery_date as date), cast(order_delivered_customer_date as date)) as integer)
         as delay_days, count(*) as reviews, avg(score) as avg_score
from scored join (select distinct * from shop_orders) using (order_id)
where score between 1 and 5 and order_estimated_delivery_date is not null and order_delivered_customer_date is not null
group by 1
"""

CUSTOMER_VALUE_SCORES = """
with bought as (
  select distinct order_id, customer_trx_id, cast(order_purchase_timestamp as date) as day
  from shop_orders where order_purchase_timestamp is not null
), owned as (
  select subscriber_id, order_id, max(day) as day from bought
  join (select distinct customer_trx_id, subscriber_id from customer_list where subscriber_id is not null) using (customer_trx_id)
  group by 1, 2
), paid as (
  select order_id, sum(cast(price as decimal(18,2))) as paid from (select distinct * from order_items) group by 1
), found as (
  select subscriber_id, cast(date_diff('day', max(day), (select max(day) from bought)) as integer) as days_since,
         count(*) as orders, coalesce(cast(sum(paid) as double), 0) as spent
  from owned left join paid using (order_id) group by 1
)
select *, cast(1 + 5 * (rank() over (order by days_since desc) - 1) // count(*) over () as integer) as recency,
       cast(1 + 5 * (rank() over (order by orders) - 1) // count(*) over () as integer) as frequency,
       cast(1 + 5 * (rank() over (order by spent) - 1) // count(*) over () as integer) as monetary
from found
"""

COMPLAINT_PHRASES = r"""
with scored as (
  select try_cast(regexp_replace(review_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') as bigint) as score,
         regexp_extract_all(lower(review_comment_message_en), '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*') as w
  from (select distinct * from order_reviews)
  where regexp_full_match(regexp_replace(review_score, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+')
    and review_comment_message_en is not null
), used as (select cast(score <= 2 as integer) as bad, w from scored where score between 1 and 5
), phrases as (
  select bad, unnest(list_distinct(flatten([
    [array_to_string(w[i:i + n - 1], ' ') for i in range(1, len(w) - n + 2)] for n in [1, 2, 3]]))) as phrase from used
)
select phrase, count(*) as reviews, cast(sum(bad) as bigint) as bad_reviews,
       sum(bad) / count(*) / nullif((select avg(bad) from used), 0) as lift
from phrases group by 1
"""

ORACLES = {
    "customer_value_scores": CUSTOMER_VALUE_SCORES,
    "complaint_phrases": COMPLAINT_PHRASES,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION,
    "review_score_by_delivery_delay": REVIEW_SCORE_BY_DELIVERY_DELAY,
}
