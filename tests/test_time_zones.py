"""Calendar results must not depend on the session time zone: the inputs
are UTC wall-clock timestamps and epoch seconds."""

import pytest

from kestrel.jobs.registry import QUERIES

ZONED = ["ratings_by_year", "genre_ratings_by_year", "user_rating_activity", "orders_by_month",
         "delivery_status_by_month", "item_handover_days", "frame_arrival_delay_approx",
         "duplicate_frame_messages", "frames_per_camera_minute_stream", "ratings_stream_daily_counts",
         "reviews_ingest", "shard_time_span", "review_response_days"]


def snapshot(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


@pytest.mark.parametrize("name", ZONED)
def test_same_result_in_any_session_zone(spark, sf_tiny, name):
    utc = snapshot(QUERIES[name](spark, sf_tiny))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = snapshot(QUERIES[name](spark, sf_tiny))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
