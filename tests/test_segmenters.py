"""ONNX segmentation through the image operator, with a tiny model the test
writes itself (an Identity network; made up for the test, not a real
person-segmentation model)."""

import base64
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.functions.png import encode_png
from kestrel.functions.pixels import paint_background
from kestrel.operators.segmenters import OnnxSegmenter
from kestrel.plans import frames as plans

onnxruntime = pytest.importorskip("onnxruntime")


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        low, n = n & 0x7F, n >> 7
        out.append(low | (0x80 if n else 0))
        if not n:
            return bytes(out)


def _field(number: int, payload, wire: int = 2) -> bytes:
    key = _varint((number << 3) | wire)
    if wire == 0:
        return key + _varint(payload)
    payload = payload.encode() if isinstance(payload, str) else payload
    return key + _varint(len(payload)) + payload


def _value_info(name: str, dims: list[int]) -> bytes:
    shape = b"".join(_field(1, _field(1, d, 0)) for d in dims)
    tensor = _field(1, 1, 0) + _field(2, shape)        # elem_type FLOAT, shape
    return _field(1, name) + _field(2, _field(1, tensor))


def identity_model(height: int, width: int) -> bytes:
    """Serialized ONNX ModelProto: y = Identity(x), x of shape 1 x H x W x 3."""
    node = _field(1, "x") + _field(2, "y") + _field(4, "Identity")
    graph = (_field(1, node) + _field(2, "g") + _field(11, _value_info("x", [1, height, width, 3]))
             + _field(12, _value_info("y", [1, height, width, 3])))
    opset = _field(1, "") + _field(2, 13, 0)
    return _field(1, 7, 0) + _field(2, "kestrel-test") + _field(7, graph) + _field(8, opset)


def frame(seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.integers(0, 256, size=(6, 8, 3), dtype=np.uint8)


def test_onnx_segmenter_runs_on_workers(spark, tmp_path):
    model = tmp_path / "identity.onnx"
    model.write_bytes(identity_model(8, 8))
    segmenter = OnnxSegmenter(str(model), input_size=(8, 8))
    segmenter.check()
    images = [frame(i) for i in range(4)]
    rows = [(i, "2026-03-02 08:00:00", json.dumps({"timestamp": float(i), "frame_data":
            base64.b64encode(encode_png(img)).decode("ascii")})) for i, img in enumerate(images)]
    messages = spark.createDataFrame(rows, "msg_id bigint, received_at string, value string").select(
        "msg_id", F.col("received_at").cast("timestamp_ntz"), "value")
    got = {r["msg_id"]: r for r in plans.remove_backgrounds(messages, segmenter).collect()}
    for i, img in enumerate(images):
        mask = segmenter(img)
        assert mask.shape == (6, 8) and 0.0 <= mask.min() and mask.max() <= 1.0
        painted, count = paint_background(img, mask)
        assert got[i]["error"] is None
        assert got[i]["painted_pixels"] == count
        assert got[i]["pixel_sum"] == int(painted.astype(np.int64).sum())
    inverted = OnnxSegmenter(str(model), input_size=(8, 8), foreground_output=True)
    assert np.allclose(inverted(images[0]), 1.0 - segmenter(images[0]))


def test_missing_model_fails_before_any_work(tmp_path):
    with pytest.raises(FileNotFoundError):
        OnnxSegmenter(str(tmp_path / "absent.onnx")).check()
