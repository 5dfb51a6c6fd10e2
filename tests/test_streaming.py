"""Streaming jobs: the final result equals the batch analysis, whatever the
micro-batch split, and a restart on the same checkpoint neither loses nor
repeats rows.  Sources are folders the tests fill file by file."""

import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from kestrel.plans import frames as frame_plans
from kestrel.plans import ratings as rating_plans
from kestrel.plans import commerce as commerce_plans
from kestrel.sources.streams import table_stream
from kestrel.sources.tables import read_table
from kestrel.streaming import jobs as streams
from kestrel.streaming.runner import finish


def write_parts(df, folder, key, parts):
    """Write ``df`` in ``parts`` files ordered by ``key``, one file at a time
    so file times follow the key order."""
    bounds = df.agg(F.min(key), F.max(key)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    names = []
    for i in range(parts):
        chunk = df.filter((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        out = os.path.join(folder, f"part{i:03d}")
        chunk.coalesce(1).write.mode("overwrite").parquet(out)
        names.append(out)
        time.sleep(0.05)
    return names


def add_files(staged, source):
    """Move staged part files into the watched folder (new files appear)."""
    os.makedirs(source, exist_ok=True)
    for path in staged:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(source, f"{os.path.basename(path)}-{name}"))
        time.sleep(0.05)


def as_set(df, cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: [(v is None, v if v is not None else 0) for v in t])


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def test_movie_stats_survive_restart(spark, sf_tiny, scratch):
    lines = read_table(spark, sf_tiny, "rating_lines")
    staged = write_parts(lines, os.path.join(scratch, "staged"), "line_id", 4)
    source = os.path.join(scratch, "source")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    add_files(staged[:2], source)
    stream = table_stream(spark, source, lines.schema, max_files_per_trigger=1)
    finish(streams.start_movie_stats(stream, table, checkpoint))
    add_files(staged[2:], source)
    stream = table_stream(spark, source, lines.schema, max_files_per_trigger=1)
    finish(streams.start_movie_stats(stream, table, checkpoint))
    got = streams.current(spark, table, ["movie_id"], "movie_id bigint, total_ratings bigint, avg_rating double")
    want = rating_plans.movie_rating_summary(lines, read_table(spark, sf_tiny, "movies"))
    cols = ["movie_id", "total_ratings", "avg_rating"]
    assert as_set(got, cols) == as_set(want, cols)
    batches = [name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()]
    assert len(batches) == 4


def test_daily_counts_count_late_lines(spark, sf_tiny, scratch):
    lines = read_table(spark, sf_tiny, "rating_lines")
    staged = write_parts(lines, os.path.join(scratch, "staged"), "line_id", 3)
    source = os.path.join(scratch, "source")
    add_files(staged, source)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    stream = table_stream(spark, source, lines.schema, max_files_per_trigger=1)
    finish(streams.start_daily_ratings(stream, table, checkpoint))
    got = streams.current(spark, table, ["day"], "day date, ratings bigint")
    accepted = rating_plans.accepted_ratings(lines)
    want = (accepted.select(F.expr("date_from_unix_date(cast(floor(rated_at / 86400) as int))").alias("day"))
            .filter(F.year("day").between(1, 9999)).groupBy("day").count())
    assert as_set(got, ["day", "ratings"]) == as_set(want.withColumnRenamed("count", "ratings"),
                                                    ["day", "ratings"])


def test_month_counts_restart(spark, sf_tiny, scratch):
    orders = read_table(spark, sf_tiny, "shop_orders")
    keyed = orders.withColumn("_k", F.xxhash64("order_id") % 1000)
    staged = write_parts(keyed, os.path.join(scratch, "staged"), "_k", 3)
    source = os.path.join(scratch, "source")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    add_files(staged[:1], source)
    finish(streams.start_month_orders(table_stream(spark, source, keyed.schema, 1), table, checkpoint))
    add_files(staged[1:], source)
    finish(streams.start_month_orders(table_stream(spark, source, keyed.schema, 1), table, checkpoint))
    got = streams.current(spark, table, ["year", "month"], "year int, month int, total_orders bigint")
    want = commerce_plans.orders_by_month(orders)
    cols = ["year", "month", "total_orders"]
    assert as_set(got, cols) == as_set(want, cols)


def test_frame_table_restart_has_no_duplicates(spark, sf_small, scratch):
    messages = read_table(spark, sf_small, "frame_messages")
    staged = write_parts(messages, os.path.join(scratch, "staged"), "msg_id", 4)
    source = os.path.join(scratch, "source")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    add_files(staged[:3], source)
    finish(streams.start_frame_table(table_stream(spark, source, messages.schema, 1), table, checkpoint))
    finish(streams.start_frame_table(table_stream(spark, source, messages.schema, 1), table, checkpoint))
    add_files(staged[3:], source)
    finish(streams.start_frame_table(table_stream(spark, source, messages.schema, 1), table, checkpoint))
    got = spark.read.parquet(table)
    want = frame_plans.frame_message_parse(messages)
    assert got.count() == want.count() == got.select("msg_id").distinct().count()
    assert as_set(got, ["msg_id", "timestamp"]) == as_set(want, ["msg_id", "timestamp"])


def test_camera_minutes_match_batch_counts(spark, sf_small, scratch):
    messages = read_table(spark, sf_small, "frame_messages")
    staged = write_parts(messages, os.path.join(scratch, "staged"), "msg_id", 4)
    source = os.path.join(scratch, "source")
    add_files(staged, source)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    finish(streams.start_camera_minutes(table_stream(spark, source, messages.schema, 1), table, checkpoint))
    got = streams.current(spark, table, ["camera_id", "window_start"],
                          "camera_id int, window_start timestamp_ntz, frames bigint")
    frames = frame_plans.frame_message_parse(messages).filter(F.col("timestamp").isNotNull())
    minute = F.floor(F.col("timestamp") / 60) * 60
    want = (frames.groupBy("camera_id", minute.alias("m")).count()
            .select("camera_id",
                    F.to_timestamp_ntz(F.from_unixtime("m", "yyyy-MM-dd HH:mm:ss")).alias("window_start"),
                    F.col("count").alias("frames")))
    cols = ["camera_id", "window_start", "frames"]
    assert as_set(got, cols) == as_set(want, cols)


def test_background_stream_writes_each_good_frame_once(spark, sf_small, scratch):
    messages = read_table(spark, sf_small, "frame_messages")
    staged = write_parts(messages, os.path.join(scratch, "staged"), "msg_id", 2)
    source = os.path.join(scratch, "source")
    out_dir = os.path.join(scratch, "frames")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    add_files(staged[:1], source)
    finish(streams.start_background_removal(table_stream(spark, source, messages.schema, 1),
                                            out_dir, table, checkpoint))
    add_files(staged[1:], source)
    finish(streams.start_background_removal(table_stream(spark, source, messages.schema, 1),
                                            out_dir, table, checkpoint))
    log = streams.current(spark, table, ["msg_id"], "msg_id bigint")
    rows = log.collect()
    kept = frame_plans.frame_message_parse(messages).count()
    assert len(rows) == kept == spark.read.parquet(table).count()
    good = [r for r in rows if r["error"] is None]
    assert all(r["output_path"] and os.path.exists(r["output_path"]) for r in good)
    assert all(r["output_path"] is None and r["painted_pixels"] is None for r in rows if r["error"])
    files = [f for f in os.listdir(out_dir) if f.endswith(".png")]
    assert len(files) == len(good)
    assert not [f for f in os.listdir(out_dir) if f.endswith(".partial")]


def test_a_named_run_resumes(spark, sf_tiny, scratch):
    from kestrel.jobs.streams import ratings_stream_daily_counts

    staged = write_parts(read_table(spark, sf_tiny, "rating_lines"), os.path.join(scratch, "staged"), "line_id", 2)
    # The work folder may outlive a session, so the run needs a name of its own.
    source, run = os.path.join(scratch, "rating_lines.parquet"), f"resumed-{uuid.uuid4().hex}"
    for files in (staged[:1], staged[1:]):
        add_files(files, source)
        resumed = ratings_stream_daily_counts(spark, scratch, run=run)
        anew = ratings_stream_daily_counts(spark, scratch)
        assert as_set(resumed, ["day", "ratings"]) == as_set(anew, ["day", "ratings"]) != set()


def test_background_stream_writes_to_a_uri(spark, sf_tiny, scratch):
    messages = read_table(spark, sf_tiny, "frame_messages")
    stream = table_stream(spark, os.path.join(sf_tiny, "frame_messages.parquet"), messages.schema)
    table = os.path.join(scratch, "table")
    finish(streams.start_background_removal(stream, f"file://{scratch}/frames", table, os.path.join(scratch, "c")))
    good = spark.read.parquet(table).filter("error is null").select("output_path").collect()
    assert good and {r[0] for r in good} == {f"file://{scratch}/frames/{f}" for f in os.listdir(f"{scratch}/frames")}
    blocked = os.path.join(scratch, "blocked")
    with open(blocked, "w"):
        pass
    with pytest.raises(OSError):
        streams.start_background_removal(stream, f"{blocked}/frames", table, os.path.join(scratch, "d"))


def test_background_stream_checks_model_first(spark, sf_small, scratch):
    from kestrel.operators.segmenters import OnnxSegmenter

    messages = read_table(spark, sf_small, "frame_messages")
    stream = table_stream(spark, os.path.join(sf_small, "frame_messages.parquet"), messages.schema)
    with pytest.raises(FileNotFoundError):
        streams.start_background_removal(stream, os.path.join(scratch, "f"), os.path.join(scratch, "t"),
                                         os.path.join(scratch, "c"),
                                         segmenter=OnnxSegmenter(os.path.join(scratch, "missing.onnx")))


def test_background_stream_keeps_running_on_a_trigger(spark, sf_small, scratch):
    messages = read_table(spark, sf_small, "frame_messages")
    staged = write_parts(messages, os.path.join(scratch, "staged"), "msg_id", 3)
    source = os.path.join(scratch, "source")
    add_files(staged[:1], source)
    out_dir = os.path.join(scratch, "frames")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    query = streams.start_background_removal(table_stream(spark, source, messages.schema, 1),
                                             out_dir, table, checkpoint, trigger="1 second")
    try:
        query.processAllAvailable()
        first = spark.read.parquet(table).count()
        add_files(staged[1:], source)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    kept = frame_plans.frame_message_parse(messages).count()
    assert first < kept
    assert spark.read.parquet(table).count() == kept


def test_rate_limit_stream_matches_batch(spark, sf_small, scratch):
    messages = read_table(spark, sf_small, "frame_messages")
    staged = write_parts(messages, os.path.join(scratch, "staged"), "msg_id", 4)
    source = os.path.join(scratch, "source")
    add_files(staged, source)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    finish(streams.start_rate_limit(table_stream(spark, source, messages.schema, 1), table, checkpoint))
    got = streams.current(spark, table, ["camera_id", "slot"],
                          "camera_id int, slot bigint, msg_id bigint, timestamp double")
    cols = ["camera_id", "slot", "msg_id", "timestamp"]
    assert as_set(got, cols) == as_set(frame_plans.frame_rate_limit(messages), cols)


def test_generic_sinks(spark, sf_small, scratch):
    from kestrel.streaming.runner import start_sink

    messages = read_table(spark, sf_small, "frame_messages")
    path = os.path.join(sf_small, "frame_messages.parquet")
    parsed = frame_plans.frame_message_parse(table_stream(spark, path, messages.schema))
    finish(start_sink(parsed.select("msg_id"), "memory", queryName="parsed_frames"))
    assert spark.table("parsed_frames").count() == frame_plans.frame_message_parse(messages).count()
    out = os.path.join(scratch, "json")
    finish(start_sink(parsed.select("msg_id", "timestamp"), "json", os.path.join(scratch, "ckpt"), path=out))
    assert spark.read.json(out).count() == frame_plans.frame_message_parse(messages).count()


def test_camera_minutes_drop_frames_later_than_the_bound(spark, scratch):
    import json

    def batch(path, frames):
        rows = [(m, "2026-03-02 08:00:00", json.dumps({"timestamp": t, "camera_id": 1, "frame_data": "x"}))
                for m, t in frames]
        (spark.createDataFrame(rows, "msg_id bigint, received_at string, value string")
         .select("msg_id", F.col("received_at").cast("timestamp_ntz"), "value")
         .coalesce(1).write.parquet(path))

    source = os.path.join(scratch, "source")
    staged = os.path.join(scratch, "staged")
    # Made-up captures: a first batch up to t = 3000 s, then one frame 700 s
    # behind it (inside the 15-minute bound) and one 2000 s behind (outside).
    batch(os.path.join(staged, "a"), [(1, 1000.0), (2, 3000.0)])
    batch(os.path.join(staged, "b"), [(3, 2300.0), (4, 1000.5), (5, 3001.0)])
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    schema = "msg_id bigint, received_at timestamp_ntz, value string"
    add_files([os.path.join(staged, "a")], source)
    finish(streams.start_camera_minutes(table_stream(spark, source, spark.createDataFrame([], schema).schema, 1),
                                        table, checkpoint))
    add_files([os.path.join(staged, "b")], source)
    finish(streams.start_camera_minutes(table_stream(spark, source, spark.createDataFrame([], schema).schema, 1),
                                        table, checkpoint))
    got = {r["window_start"].minute + 60 * r["window_start"].hour: r["frames"] for r in
           streams.current(spark, table, ["camera_id", "window_start"],
                           "camera_id int, window_start timestamp_ntz, frames bigint").collect()}
    # Minutes since midnight UTC of 1970-01-01: 1000 s -> 16, 2300 s -> 38, 3000 s -> 50.
    assert got == {16: 1, 38: 1, 50: 2}
