"""Reference SQL (DuckDB dialect) for the final results of the streaming
analyses: once every row has streamed in, each equals a batch query."""

from kestrel.plans.frames_sql import PARSED_FRAMES
from kestrel.plans.ratings_sql import PARSED_RATINGS

RATINGS_STREAM_MOVIE_STATS = PARSED_RATINGS + """
select movie_id, count(*) as total_ratings, cast(printf('%.2f', avg(rating)) as double) as avg_rating
from parsed where movie_id is not null and rating is not null group by movie_id
"""

RATINGS_STREAM_DAILY_COUNTS = PARSED_RATINGS + """
, dated as (
  select cast(floor(rated_at / 86400.0) as bigint) as day from outcomes where outcome = 'ok'
)
select date '1970-01-01' + cast(day as integer) as day, count(*) as ratings
from dated where day between -719162 and 2932896 group by 1
"""

ORDERS_STREAM_MONTH_COUNTS = """
select cast(year(order_purchase_timestamp) as integer) as year,
       cast(month(order_purchase_timestamp) as integer) as month, count(*) as total_orders
from shop_orders group by 1, 2
"""

FRAME_STREAM_TO_TABLE = PARSED_FRAMES + """
select msg_id, received_at, timestamp, frame_width, frame_height, camera_id, frame_data from kept
"""

FRAMES_PER_CAMERA_MINUTE_STREAM = PARSED_FRAMES + """
select camera_id,
       cast(date_trunc('minute', make_timestamp(cast(floor(timestamp * 1e6) as bigint))) as timestamp)
         as window_start,
       count(*) as frames
from kept where timestamp is not null group by 1, 2
"""

FRAME_RATE_LIMIT_STREAM = PARSED_FRAMES + """
, slotted as (
  select *, cast(floor(timestamp * 10) as bigint) as slot from kept where timestamp is not null
)
select camera_id, slot, arg_min(msg_id, (timestamp, msg_id)) as msg_id, min(timestamp) as timestamp
from slotted group by camera_id, slot
"""

ORACLES = {
    "frame_rate_limit_stream": FRAME_RATE_LIMIT_STREAM,
    "ratings_stream_movie_stats": RATINGS_STREAM_MOVIE_STATS,
    "ratings_stream_daily_counts": RATINGS_STREAM_DAILY_COUNTS,
    "orders_stream_month_counts": ORDERS_STREAM_MONTH_COUNTS,
    "frame_stream_to_table": FRAME_STREAM_TO_TABLE,
    "frames_per_camera_minute_stream": FRAMES_PER_CAMERA_MINUTE_STREAM,
}
