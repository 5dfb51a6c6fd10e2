"""Frame-message parsing agrees with the reference SQL for generated JSON
values whose fields have mixed types (made-up messages for the test)."""

import json

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.plans import frames as plans
from kestrel.plans.frames_sql import FRAME_MESSAGE_PARSE
from tests.compare import duck_rows, spark_rows

NUMBER = st.one_of(st.none(), st.integers(-10, 10 ** 6), st.floats(-1e6, 1e10, allow_nan=False),
                   st.sampled_from(["1.5", "abc", True, [], {}]))
DATA = st.one_of(st.none(), st.sampled_from(["", "iVBORw0KGgo=", "x", 5]))
MESSAGE = st.fixed_dictionaries({}, optional={
    "timestamp": NUMBER, "frame_width": NUMBER, "frame_height": NUMBER, "camera_id": NUMBER,
    "frame_data": DATA})
VALUE = st.one_of(MESSAGE.map(json.dumps), st.sampled_from(["", "{", "[1]", "null", "7"]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(VALUE, min_size=1, max_size=25))
def test_parse_matches_reference_sql(spark, values):
    rows = [(i, "2026-03-02 08:00:00", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "msg_id bigint, received_at string, value string").select(
        "msg_id", F.col("received_at").cast("timestamp_ntz"), "value")
    cols, got = spark_rows(plans.frame_message_parse(df))
    con = duckdb.connect()
    con.execute("create table frame_messages (msg_id bigint, received_at timestamp, value varchar)")
    con.executemany("insert into frame_messages values (?, ?, ?)", rows)
    assert got == duck_rows(con, FRAME_MESSAGE_PARSE, cols)
