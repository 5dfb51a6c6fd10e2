"""Frame parsing, PNG codec and image operators, checked against plain
Python computations on small images the tests build."""

import base64
import json
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.functions.frames import frame_file_name
from kestrel.functions.pixels import paint_background, resize_bilinear
from kestrel.functions.png import ImageError, decode_png, encode_png
from kestrel.plans import frames as plans


# ---------------------------------------------------------------- PNG codec

def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def encode_with_filter(img: np.ndarray, kind: int) -> bytes:
    """Reference PNG writer applying one scanline filter to every row."""
    h, w, c = img.shape
    data = bytearray()
    prev = [0] * (w * c)
    for y in range(h):
        row = img[y].reshape(-1).tolist()
        out = []
        for i, x in enumerate(row):
            a = row[i - c] if i >= c else 0
            b = prev[i]
            cc = prev[i - c] if i >= c else 0
            pred = [0, a, b, (a + b) // 2, _paeth(a, b, cc)][kind]
            out.append((x - pred) % 256)
        data.append(kind)
        data.extend(out)
        prev = row

    def chunk(t, body):
        return struct.pack(">I", len(body)) + t + body + struct.pack(">I", zlib.crc32(t + body))

    colour = {3: 2, 4: 6}[c]
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(bytes(data))) + chunk(b"IEND", b""))


def image(h=6, w=8, seed=0):
    """Deterministic test pattern (made up for the tests)."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, 256, size=(h, w, 3), dtype=np.uint8)


@pytest.mark.parametrize("kind", [0, 1, 2, 3, 4])
def test_decode_every_filter(kind):
    img = image(7, 9, kind)
    assert np.array_equal(decode_png(encode_with_filter(img, kind)), img)


def test_rgba_drops_alpha():
    rgba = np.concatenate([image(), np.full((6, 8, 1), 7, np.uint8)], axis=2)
    assert np.array_equal(decode_png(encode_with_filter(rgba, 4)), rgba[:, :, :3])


def test_round_trip_and_rejects():
    img = image(30, 40, 3)
    assert np.array_equal(decode_png(encode_png(img)), img)
    png = encode_png(img)
    for bad in [b"", b"hello", png[:40], png[:-20] + b"x" * 20, b"\x89PNG\r\n\x1a\n"]:
        with pytest.raises(ImageError):
            decode_png(bad)


# ---------------------------------------------------------------- pixels

def test_mask_threshold_paints_background_only():
    rgb = np.array([[[10, 20, 30], [40, 50, 60]], [[70, 80, 90], [1, 2, 3]]], np.uint8)
    mask = np.array([[0, 255], [0.2, 0.21]], np.float64)
    for m in (mask, mask[:, :, None]):
        out, n = paint_background(rgb, m)
        assert n == 2
        assert out[0, 1].tolist() == [192, 192, 192] and out[1, 1].tolist() == [192, 192, 192]
        assert out[0, 0].tolist() == [10, 20, 30] and out[1, 0].tolist() == [70, 80, 90]


def brute_resize(img, width, height):
    h, w = img.shape[:2]
    out = np.zeros((height, width, 3))
    for y in range(height):
        for x in range(width):
            sx = min(max((x + 0.5) * w / width - 0.5, 0), w - 1)
            sy = min(max((y + 0.5) * h / height - 0.5, 0), h - 1)
            x0, y0 = int(np.floor(sx)), int(np.floor(sy))
            x1, y1 = min(x0 + 1, w - 1), min(y0 + 1, h - 1)
            fx, fy = sx - x0, sy - y0
            for ch in range(3):
                v = (img[y0, x0, ch] * (1 - fx) * (1 - fy) + img[y0, x1, ch] * fx * (1 - fy)
                     + img[y1, x0, ch] * (1 - fx) * fy + img[y1, x1, ch] * fx * fy)
                out[y, x, ch] = np.floor(v + 0.5)
    return out


@pytest.mark.parametrize("size", [(13, 11), (4, 3), (8, 6)])
def test_resize_matches_pointwise_formula(size):
    img = image(6, 8, 5)
    got = resize_bilinear(img, *size)
    assert np.abs(got.astype(float) - brute_resize(img, *size)).max() <= 1


# ---------------------------------------------------------------- Spark jobs

def green_disc(seed=0, h=6, w=8):
    """A made-up frame: green background (G >= 128) with a red-brown square."""
    img = np.zeros((h, w, 3), np.uint8)
    img[:, :] = (30, 200 - seed, 40)
    img[2:4, 3:6] = (150, 60 + seed, 40)
    return img


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode("ascii")


@pytest.fixture(scope="module")
def messages(spark):
    good = [green_disc(i) for i in range(3)]
    values = [
        json.dumps({"timestamp": 100.0, "frame_width": 8, "frame_height": 6,
                    "frame_data": b64(encode_png(good[0])), "camera_id": 1}),
        json.dumps({"timestamp": 100.05, "frame_width": 64, "frame_height": 6,
                    "frame_data": b64(encode_with_filter(good[1], 4)), "camera_id": 1}),
        json.dumps({"timestamp": 12.3459, "frame_data": b64(encode_png(good[2]))}),
        '{"timestamp": 101.0, "frame_data": "iVBO',
        json.dumps({"timestamp": 102.0}),
        json.dumps({"timestamp": 103.0, "frame_data": None}),
        json.dumps({"timestamp": 104.0, "frame_data": ""}),
        json.dumps({"timestamp": 105.0, "frame_data": b64(b"this is not an image")}),
        json.dumps({"timestamp": None, "frame_data": b64(encode_png(good[0])), "camera_id": 2}),
        "[1, 2, 3]",
    ]
    rows = [(i, f"2026-03-02 08:00:{i:02d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "msg_id bigint, received_at string, value string")
    return df.select("msg_id", F.col("received_at").cast("timestamp_ntz"), "value"), good


def test_parse_keeps_objects_with_frame_data(messages):
    df, _ = messages
    kept = sorted(r["msg_id"] for r in plans.frame_message_parse(df).collect())
    assert kept == [0, 1, 2, 6, 7, 8]


def test_audit_outcomes_sum_to_all_messages(messages):
    df, _ = messages
    out = {r["outcome"]: r["messages"] for r in plans.frame_message_audit(df).collect()}
    assert out == {"not_json": 2, "no_data": 2, "empty_data": 1, "not_image": 1,
                   "no_timestamp": 1, "ok": 3}


def test_decode_reports_size_and_declared_match(messages):
    df, _ = messages
    out = {r["msg_id"]: (r["width"], r["height"], r["channels"], r["size_matches"], r["error"] is None)
           for r in plans.decode_frames(df).collect()}
    assert out[0] == (8, 6, 3, True, True)
    assert out[1] == (8, 6, 3, False, True)
    assert out[2] == (8, 6, 3, False, True)
    assert out[6][4] is False and out[6][:4] == (None, None, None, None)
    assert out[7][4] is False


def test_remove_backgrounds_matches_numpy(messages):
    df, good = messages
    out = {r["msg_id"]: r for r in plans.remove_backgrounds(df).collect()}
    for msg_id, img in [(0, good[0]), (1, good[1]), (2, good[2])]:
        background = img[:, :, 1] >= 128
        painted = img.copy()
        painted[background] = 192
        assert out[msg_id]["painted_pixels"] == int(background.sum())
        assert out[msg_id]["pixel_sum"] == int(painted.astype(np.int64).sum())
        assert out[msg_id]["error"] is None
    assert out[6]["error"] is not None and out[6]["pixel_sum"] is None


def test_transcode_swaps_red_and_blue(messages):
    df, good = messages
    out = {r["msg_id"]: r for r in plans.transcode_frames(df).collect()}
    assert np.array_equal(decode_png(out[1]["content"]), good[1][:, :, ::-1])
    assert out[7]["content"] is None and out[7]["error"]


def test_resize_means_and_payload_round_trip(spark, messages):
    df, good = messages
    resized = {r["msg_id"]: r for r in plans.resize_frames(df, 16, 12).collect()}
    assert sorted(resized) == [0, 1, 2, 8]
    ref = brute_resize(good[0], 16, 12).reshape(-1, 3).mean(axis=0)
    assert resized[0]["mean_g"] == pytest.approx(ref[1], rel=0.005)
    payloads = plans.frame_payloads(df, 16, 12)
    again = plans.decode_frames(payloads.withColumn("received_at", F.current_timestamp()))
    sizes = {(r["width"], r["height"], r["size_matches"]) for r in again.collect()}
    assert sizes == {(16, 12, True)}


def test_segment_masks_mark_background(messages):
    df, good = messages
    out = {r["msg_id"]: r for r in plans.segment_frames(df).collect()}
    mask = decode_png(out[0]["mask"])[:, :, 0]
    assert np.array_equal(mask == 255, good[0][:, :, 1] >= 128)


def test_frame_file_name_truncates_to_milliseconds(spark):
    df = spark.createDataFrame([(12.3459, 5), (None, 6)], "t double, m bigint")
    names = [r[0] for r in df.select(frame_file_name(F.col("t"), F.col("m"))).collect()]
    assert names == ["frame_12345_5.png", None]


def test_rate_limit_keeps_earliest_per_slot(spark):
    values = [(1, 100.01, 1), (2, 100.05, 1), (3, 100.05, 2), (4, 100.15, 1), (5, 100.02, None),
              (6, 100.01, 1)]
    rows = [(m, "2026-03-02 08:00:00", json.dumps({"timestamp": t, "camera_id": c, "frame_data": "x"}))
            for m, t, c in values]
    df = spark.createDataFrame(rows, "msg_id bigint, received_at string, value string").select(
        "msg_id", F.col("received_at").cast("timestamp_ntz"), "value")
    out = sorted((r["camera_id"] or -1, r["slot"], r["msg_id"]) for r in plans.frame_rate_limit(df).collect())
    assert out == [(-1, 1000, 5), (1, 1000, 1), (1, 1001, 4), (2, 1000, 3)]


def test_gap_report_crosses_time_buckets(spark):
    times = [0.0, 10.0, 400.0, 400.0, 3590.0, 4000.0, 4100.0, 9000.0]
    rows = [(i, "2026-03-02 08:00:00", json.dumps({"timestamp": t, "camera_id": 1, "frame_data": "x"}))
            for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "msg_id bigint, received_at string, value string").select(
        "msg_id", F.col("received_at").cast("timestamp_ntz"), "value")
    got = sorted((r["gap_start"], r["gap_end"]) for r in plans.frame_gap_report(df, 300, 3600).collect())
    distinct = sorted(set(times))
    want = [(a, b) for a, b in zip(distinct, distinct[1:]) if b - a > 300]
    assert got == want
    small_buckets = sorted((r["gap_start"], r["gap_end"])
                           for r in plans.frame_gap_report(df, 300, 7).collect())
    assert small_buckets == want


def test_duplicates_point_to_first_copy(spark):
    rows = [(1, "2026-03-02 08:00:00", "a"), (2, "2026-03-02 08:00:05", "b"),
            (3, "2026-03-02 08:00:07.5", "a"), (4, "2026-03-02 08:01:00", "a")]
    df = spark.createDataFrame(rows, "msg_id bigint, received_at string, value string").select(
        "msg_id", F.col("received_at").cast("timestamp_ntz"), "value")
    out = sorted(tuple(r) for r in plans.duplicate_frame_messages(df).collect())
    assert out == [(3, 1, 7.5), (4, 1, 60.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_audit_counts_cover_every_message(spark, folder):
    import os

    from kestrel.sources.tables import read_table
    from tests.conftest import data_root

    messages = read_table(spark, os.path.join(data_root(), folder), "frame_messages")
    audit = {r["outcome"]: r["messages"] for r in plans.frame_message_audit(messages).collect()}
    assert len(audit) == 6 and sum(audit.values()) == messages.count()
    kept = plans.frame_message_parse(messages).count()
    assert kept == messages.count() - audit["not_json"] - audit["no_data"]
    decoded = plans.decode_frames(messages)
    assert decoded.filter(F.col("error").isNull()).count() == audit["ok"] + audit["no_timestamp"]


def test_image_operator_chunks_large_outputs(spark):
    from kestrel.operators.images import ResizeKernel, _ImageMapper
    import pyarrow as pa

    pngs = [encode_png(green_disc(i)) for i in range(5)] + [b"junk"]
    batch = pa.RecordBatch.from_arrays([pa.array(list(range(6)), pa.int64()), pa.array(pngs, pa.binary())],
                                       names=["msg_id", "image"])
    kernel = ResizeKernel(64, 48, encode="png")
    mapper = _ImageMapper(kernel, "image", ["msg_id"], kernel.outputs, chunk_rows=4, chunk_bytes=1 << 30)
    out = list(mapper(iter([batch])))
    assert [b.num_rows for b in out] == [4, 2]
    assert pa.Table.from_batches(out).column("msg_id").to_pylist() == list(range(6))
    errors = pa.Table.from_batches(out).column("error").to_pylist()
    assert errors[:5] == [None] * 5 and errors[5]
    tiny_budget = _ImageMapper(kernel, "image", ["msg_id"], kernel.outputs, chunk_rows=64, chunk_bytes=1)
    assert [b.num_rows for b in tiny_budget(iter([batch]))] == [1] * 6


def test_mixed_filters_per_row():
    # Rows cycling through all five filters, as adaptive encoders write them.
    img = image(11, 13, 9)
    h, w, c = img.shape
    data = bytearray()
    prev = [0] * (w * c)
    for y in range(h):
        kind = y % 5
        row = img[y].reshape(-1).tolist()
        out = []
        for i, x in enumerate(row):
            a = row[i - c] if i >= c else 0
            b = prev[i]
            cc = prev[i - c] if i >= c else 0
            pred = [0, a, b, (a + b) // 2, _paeth(a, b, cc)][kind]
            out.append((x - pred) % 256)
        data.append(kind)
        data.extend(out)
        prev = row
    png = bytearray(b"\x89PNG\r\n\x1a\n")

    def chunk(t, body):
        return struct.pack(">I", len(body)) + t + body + struct.pack(">I", zlib.crc32(t + body))

    png += chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
    png += chunk(b"IDAT", zlib.compress(bytes(data))) + chunk(b"IEND", b"")
    assert np.array_equal(decode_png(bytes(png)), img)
