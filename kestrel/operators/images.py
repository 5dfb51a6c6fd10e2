"""Image operators: run a per-frame NumPy kernel over a column of image bytes.

``map_images`` is the one place Python touches pixels.  It runs as
``mapInArrow``: Arrow batches of (key columns, image bytes) stream into a
Python worker, each image is decoded, handed to a kernel and dropped, and
only the kernel's small outputs (counts, sums, re-encoded bytes) return to
the JVM.  Decoded pixels are never shuffled.  A frame that cannot be used, as
it has no data, does not decode or lacks a timestamp, yields a row with ``error``
set.  Any other error, such as full storage or a missing model, fails the task,
which Spark retries.

Callers filter and project before calling, so only the rows and columns the
kernel needs cross into Python.
"""

from __future__ import annotations

import base64
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from kestrel.functions.pixels import (
    BACKGROUND_COLOR,
    MASK_THRESHOLD,
    paint_background,
    resize_bilinear,
    swap_red_blue,
)
from kestrel.functions.png import ImageError, decode_png, encode_png

_SHIPPED: set[str] = set()

# Arrow types of the Spark types kernels may return.
_ARROW_TYPES = {
    "int": "int32",
    "bigint": "int64",
    "long": "int64",
    "double": "float64",
    "string": "string",
    "binary": "binary",
    "boolean": "bool_",
}


class FrameError(ValueError):
    """A frame that cannot be used, whatever the kernel."""


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system of a folder, given as a path or URI, and its path there."""
    return FileSystem.from_uri(uri if ":/" in uri else os.path.abspath(uri))


def make_folder(uri: str) -> None:
    """Create a folder if it is missing, and fail unless files can be written to it."""
    files, path = open_folder(uri)
    files.create_dir(path, recursive=True)
    probe = f"{path}/{uuid.uuid4().hex}.partial"
    with files.open_output_stream(probe) as handle:
        handle.write(b"")
    files.delete_file(probe)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every Python worker (once per app).

    The package is zipped and added with ``addPyFile``; Spark then serves the
    archive to every executor, so workers started from any folder can load
    the kernels.  The archive goes to the work folder when that is a local
    or mounted path, otherwise to a driver-side temporary folder (only the
    driver reads it).  Clusters that install the package on their executors
    can skip this by setting ``kestrel.shipPackage`` to ``false``.
    """
    from kestrel.session import work_root

    if spark.conf.get("kestrel.shipPackage", "true").lower() == "false":
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = work_root(spark)
    folder = os.path.join(root, "python") if "://" not in root else tempfile.mkdtemp(prefix="kestrel-py-")
    os.makedirs(folder, exist_ok=True)
    archive = shutil.make_archive(os.path.join(folder, f"kestrel-{app}"), "zip",
                                  os.path.dirname(package_dir), "kestrel")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


class _ImageMapper:
    """Picklable ``mapInArrow`` function applying ``kernel`` per image.

    Input batches are bounded by Spark (``spark.sql.execution.arrow.
    maxBytesPerBatch``); output is emitted in chunks of at most ``chunk_rows``
    rows or about ``chunk_bytes`` of produced bytes, so kernels that return
    large images (resized or re-encoded frames) never build one huge batch.
    """

    def __init__(self, kernel: Callable[[np.ndarray, dict], dict], image_col: str,
                 keep: Sequence[str], outputs: Sequence[tuple[str, str]],
                 chunk_rows: int = 64, chunk_bytes: int = 32 << 20):
        self.kernel = kernel
        self.image_col = image_col
        self.keep = list(keep)
        self.outputs = list(outputs)
        self.chunk_rows = chunk_rows
        self.chunk_bytes = chunk_bytes

    def _run(self, blob, row: dict) -> tuple[dict | None, str | None]:
        try:
            if blob is None:
                raise FrameError("no image data")
            if len(blob) == 0:
                raise FrameError("empty image data")
            return self.kernel(decode_png(blob), row), None
        except (FrameError, ImageError) as exc:
            return None, f"{type(exc).__name__}: {exc}"

    def __call__(self, batches: Iterator) -> Iterator:
        import pyarrow as pa

        types = [getattr(pa, _ARROW_TYPES[t])() for _, t in self.outputs]
        names = self.keep + [name for name, _ in self.outputs] + ["error"]
        for batch in batches:
            images = batch.column(self.image_col).to_pylist()
            rows = batch.select(self.keep).to_pylist() if self.keep else [{}] * len(images)
            start = 0
            while start < len(images):
                values: dict[str, list] = {name: [] for name, _ in self.outputs}
                errors: list[str | None] = []
                produced = 0
                end = start
                while end < len(images) and end - start < self.chunk_rows and produced < self.chunk_bytes:
                    result, error = self._run(images[end], rows[end])
                    for name, _ in self.outputs:
                        value = result.get(name) if result else None
                        values[name].append(value)
                        if isinstance(value, (bytes, str)):
                            produced += len(value)
                    errors.append(error)
                    end += 1
                chunk = batch.slice(start, end - start)
                arrays = [chunk.column(c) for c in self.keep]
                arrays += [pa.array(values[name], type=t) for (name, _), t in zip(self.outputs, types)]
                arrays.append(pa.array(errors, type=pa.string()))
                yield pa.RecordBatch.from_arrays(arrays, names=names)
                start = end


def map_images(df: DataFrame, kernel: Callable[[np.ndarray, dict], dict], image_col: str,
               keep: Sequence[str], outputs: Sequence[tuple[str, str]]) -> DataFrame:
    """Apply ``kernel(rgb, row) -> dict`` to every image in ``image_col``.

    The result has the ``keep`` columns, one column per ``outputs`` entry
    (name, Spark type) and ``error`` (NULL on success).  ``row`` holds the
    ``keep`` values of the frame.
    """
    ship_package(df.sparkSession)
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = ", ".join([f"`{c}` {fields[c]}" for c in keep]
                       + [f"`{n}` {t}" for n, t in outputs] + ["error string"])
    source = df.select(*keep, image_col) if image_col not in keep else df.select(*keep)
    return source.mapInArrow(_ImageMapper(kernel, image_col, keep, outputs), schema)


# ---------------------------------------------------------------- kernels

class SizeKernel:
    """Decoded width and height."""

    outputs = (("width", "int"), ("height", "int"))

    def __call__(self, rgb: np.ndarray, row: dict) -> dict:
        return {"width": rgb.shape[1], "height": rgb.shape[0]}


class BackgroundKernel:
    """Paint the background grey; report the size, painted pixels, channel sum
    and (optionally) the painted image as PNG bytes."""

    def __init__(self, segmenter, color=BACKGROUND_COLOR, threshold: float = MASK_THRESHOLD,
                 with_content: bool = False):
        self.segmenter = segmenter
        self.color = tuple(color)
        self.threshold = threshold
        self.with_content = with_content
        self.outputs = (("width", "int"), ("height", "int"), ("painted_pixels", "bigint"),
                        ("pixel_sum", "bigint")) + ((("content", "binary"),) if with_content else ())

    def __call__(self, rgb: np.ndarray, row: dict) -> dict:
        painted, count = paint_background(rgb, self.segmenter(rgb), self.color, self.threshold)
        out = {"width": rgb.shape[1], "height": rgb.shape[0], "painted_pixels": count,
               "pixel_sum": int(painted.sum(dtype=np.int64))}
        if self.with_content:
            out["content"] = encode_png(painted)
        return out


class MaskKernel:
    """The segmenter's mask as a grey PNG, with the count of pixels above the
    background threshold."""

    def __init__(self, segmenter, threshold: float = MASK_THRESHOLD):
        self.segmenter = segmenter
        self.threshold = threshold
        self.outputs = (("width", "int"), ("height", "int"), ("background_pixels", "bigint"),
                        ("mask", "binary"))

    def __call__(self, rgb: np.ndarray, row: dict) -> dict:
        from kestrel.functions.pixels import as_mask

        found = np.asarray(self.segmenter(rgb))
        mask = as_mask(found, rgb.shape[0], rgb.shape[1])
        scale = 255 if np.issubdtype(found.dtype, np.floating) else 1  # probabilities, or grey values already
        grey = np.clip(np.rint(mask * scale), 0, 255).astype(np.uint8)
        return {"width": rgb.shape[1], "height": rgb.shape[0],
                "background_pixels": int((mask > self.threshold).sum()),
                "mask": encode_png(grey)}


class ResizeKernel:
    """Bilinear resize; report the new size and channel means, and optionally
    the resized image as PNG bytes or base64 text."""

    def __init__(self, width: int = 640, height: int = 480, encode: str | None = None):
        self.width = width
        self.height = height
        self.encode = encode
        extra = {"png": (("content", "binary"),), "base64": (("frame_data", "string"),)}
        self.outputs = (("width", "int"), ("height", "int"), ("mean_r", "double"),
                        ("mean_g", "double"), ("mean_b", "double")) + extra.get(encode, ())

    def __call__(self, rgb: np.ndarray, row: dict) -> dict:
        small = resize_bilinear(rgb, self.width, self.height)
        sums = small.reshape(self.height, -1).sum(axis=0, dtype=np.int64).reshape(-1, 3).sum(axis=0)
        means = sums / (self.width * self.height)
        out = {"width": self.width, "height": self.height, "mean_r": float(means[0]),
               "mean_g": float(means[1]), "mean_b": float(means[2])}
        if self.encode == "png":
            out["content"] = encode_png(small)
        elif self.encode == "base64":
            out["frame_data"] = base64.b64encode(encode_png(small)).decode("ascii")
        return out


class SwapChannelsKernel:
    """Re-encode with red and blue exchanged, losslessly."""

    outputs = (("content", "binary"),)

    def __call__(self, rgb: np.ndarray, row: dict) -> dict:
        return {"content": encode_png(swap_red_blue(rgb))}


class StoreFrameKernel:
    """Paint the background and store the result as ``<out_dir>/<name>``.

    The file is written under a temporary name and renamed into place, so it
    is complete or absent, never partial; a retried task rewrites the same
    name with the same bytes.  ``name`` comes from the row's ``file_name``.
    ``out_dir`` is a path or URI of storage that every executor can write.
    """

    outputs = (("width", "int"), ("height", "int"), ("painted_pixels", "bigint"), ("pixel_sum", "bigint"),
               ("output_path", "string"))

    def __init__(self, segmenter, out_dir: str, color=BACKGROUND_COLOR,
                 threshold: float = MASK_THRESHOLD):
        self.segmenter = segmenter
        self.out_dir = out_dir
        self.color = tuple(color)
        self.threshold = threshold

    def __call__(self, rgb: np.ndarray, row: dict) -> dict:
        if row.get("file_name") is None:
            raise FrameError("frame has no timestamp")
        painted, count = paint_background(rgb, self.segmenter(rgb), self.color, self.threshold)
        files, folder = open_folder(self.out_dir)
        partial = f"{folder}/{row['file_name']}.{uuid.uuid4().hex}.partial"
        with files.open_output_stream(partial) as handle:
            handle.write(encode_png(painted))
        files.move(partial, f"{folder}/{row['file_name']}")
        return {"width": rgb.shape[1], "height": rgb.shape[0], "painted_pixels": count,
                "pixel_sum": int(painted.sum(dtype=np.int64)),
                "output_path": f"{self.out_dir.rstrip('/')}/{row['file_name']}"}
