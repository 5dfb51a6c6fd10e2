"""Reference SQL (DuckDB dialect) for the frame analyses that need no image
decoding, over a view named ``frame_messages``.  A field keeps its value
only when its JSON type fits the declared type, like Spark's JSON reader."""

PARSED_FRAMES = """
with objects as (
  select msg_id, received_at, value from frame_messages
  where json_valid(value) and json_type(value) = 'OBJECT'
), parsed as (
  select msg_id, received_at,
    case when json_type(value, '$.timestamp') in ('DOUBLE', 'BIGINT', 'UBIGINT')
         then cast(json_extract(value, '$.timestamp') as double) end as timestamp,
    case when json_type(value, '$.frame_width') in ('BIGINT', 'UBIGINT')
         then try_cast(json_extract(value, '$.frame_width') as integer) end as frame_width,
    case when json_type(value, '$.frame_height') in ('BIGINT', 'UBIGINT')
         then try_cast(json_extract(value, '$.frame_height') as integer) end as frame_height,
    case when json_type(value, '$.camera_id') in ('BIGINT', 'UBIGINT')
         then try_cast(json_extract(value, '$.camera_id') as integer) end as camera_id,
    value ->> 'frame_data' as frame_data
  from objects
), kept as (select * from parsed where frame_data is not null)
"""

FRAME_MESSAGE_PARSE = PARSED_FRAMES + """
select msg_id, received_at, timestamp, frame_width, frame_height, camera_id, frame_data from kept
"""

FRAME_RATE_LIMIT = PARSED_FRAMES + """
, slotted as (
  select *, cast(floor(timestamp * 10) as bigint) as slot from kept where timestamp is not null
)
select camera_id, slot, arg_min(msg_id, (timestamp, msg_id)) as msg_id, min(timestamp) as timestamp
from slotted group by camera_id, slot
"""

FRAME_GAP_REPORT = PARSED_FRAMES + """
, times as (
  select distinct camera_id, timestamp from kept
  where timestamp is not null and camera_id is not null
), paired as (
  select camera_id, lag(timestamp) over (partition by camera_id order by timestamp) as gap_start,
         timestamp as gap_end
  from times
)
select camera_id, gap_start, gap_end, gap_end - gap_start as gap
from paired where gap_start is not null and gap_end - gap_start > 300
"""

DUPLICATE_FRAME_MESSAGES = """
with timed as (select msg_id, value, epoch_us(received_at) / 1e6 as received from frame_messages),
firsts as (
  select value, min(msg_id) as first_msg_id from timed group by value having count(*) > 1
)
select t.msg_id, f.first_msg_id, t.received - r.received as delay_seconds
from timed t join firsts f on t.value = f.value
     join timed r on r.msg_id = f.first_msg_id
where t.msg_id <> f.first_msg_id
"""

ORACLES = {
    "frame_message_parse": FRAME_MESSAGE_PARSE,
    "frame_rate_limit": FRAME_RATE_LIMIT,
    "frame_gap_report": FRAME_GAP_REPORT,
    "duplicate_frame_messages": DUPLICATE_FRAME_MESSAGES,
}
