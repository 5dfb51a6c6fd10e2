"""Segmenters: per-frame models returning a mask where high means background.

A segmenter is a picklable callable ``rgb (H x W x 3 uint8) -> mask (H x W or
H x W x 1)``, of grey values up to 255 if its numbers are whole and of probabilities
if not, with a ``check()`` method that fails early (on the driver,
before a job starts) when the model cannot be loaded.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from kestrel.functions.pixels import resize_bilinear

_SESSIONS: dict[str, object] = {}


class ColorKeySegmenter:
    """Background is where one channel reaches a cut-off (a colour key, e.g.
    a green screen): mask 255 there, 0 elsewhere."""

    def __init__(self, channel: int = 1, cutoff: int = 128):
        self.channel = channel
        self.cutoff = cutoff

    def check(self) -> None:
        if self.channel not in (0, 1, 2):
            raise ValueError("channel must be 0, 1 or 2")

    def __call__(self, rgb: np.ndarray) -> np.ndarray:
        return np.where(rgb[:, :, self.channel] >= self.cutoff, 255, 0).astype(np.uint8)


class OnnxSegmenter:
    """A segmentation network in ONNX format, run with ONNX Runtime.

    ``model`` is a path that every worker can read, or the model itself as made by
    :func:`share_model`.  It is loaded once per Python worker and reused for every
    frame.  The model tells what it takes: 8-bit pixels or numbers from 0 to 1, the
    channels first or last, and a fixed size or any.  Frames are resized to a fixed
    size (or to ``input_size``, width and height), and the first output is resized
    back.  Whole numbers in it are grey values up to 255, others probabilities.  Set
    ``foreground_output`` for models whose mask marks the subject.
    """

    def __init__(self, model: str | Broadcast, input_size: tuple[int, int] | None = None,
                 foreground_output: bool = False):
        self.model = model
        self.key = model if isinstance(model, str) else uuid.uuid4().hex
        self.input_size = input_size
        self.foreground_output = foreground_output

    def check(self) -> None:
        if isinstance(self.model, str) and not os.path.exists(self.model):
            raise FileNotFoundError(f"segmentation model not found: {self.model}")
        self._session()

    def _session(self):
        session = _SESSIONS.get(self.key)
        if session is None:
            import onnxruntime

            # Spark runs one task per core already.
            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = options.inter_op_num_threads = 1
            source = self.model if isinstance(self.model, str) else self.model.value
            session = onnxruntime.InferenceSession(source, options, providers=["CPUExecutionProvider"])
            _SESSIONS[self.key] = session
        return session

    def __call__(self, rgb: np.ndarray) -> np.ndarray:
        session = self._session()
        taken = session.get_inputs()[0]
        channels_first = taken.shape[1] == 3 and taken.shape[3] != 3
        height, width = taken.shape[2:] if channels_first else taken.shape[1:3]
        width, height = self.input_size or (width if isinstance(width, int) else rgb.shape[1],
                                            height if isinstance(height, int) else rgb.shape[0])
        x = rgb if rgb.shape[:2] == (height, width) else resize_bilinear(rgb, width, height)
        if taken.type != "tensor(uint8)":
            x = x.astype(np.float32) / 255
        if channels_first:
            x = np.ascontiguousarray(np.transpose(x, (2, 0, 1)))
        out = np.asarray(session.run(None, {taken.name: x[None, ...]})[0])[0]
        if out.ndim == 3:
            out = out[0] if channels_first or out.shape[1:] == (height, width) else out[:, :, 0]
        if self.foreground_output:
            out = (1 if np.issubdtype(out.dtype, np.floating) else 255) - out
        # Map the model-sized mask back onto the frame (nearest sample).
        rows, cols = (np.minimum(((np.arange(n) + 0.5) * m / n).astype(np.int64), m - 1)
                      for n, m in zip(rgb.shape, out.shape))
        return out[rows][:, cols]


def share_model(spark: SparkSession, content: bytes, **options) -> OnnxSegmenter:
    """A segmenter whose model is sent to every executor with the job."""
    return OnnxSegmenter(spark.sparkContext.broadcast(content), **options)
