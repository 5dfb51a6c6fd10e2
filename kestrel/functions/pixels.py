"""Per-image NumPy steps run inside Spark tasks: background painting,
bilinear resizing and channel swapping."""

from __future__ import annotations

import numpy as np

# Flat grey painted over the background, and the mask level above which a
# pixel counts as background.
BACKGROUND_COLOR = (192, 192, 192)
MASK_THRESHOLD = 0.2
# Rows that are resized at a time.
ROWS = 64


def as_mask(mask: np.ndarray, height: int, width: int) -> np.ndarray:
    """Squeeze a model output (H x W or H x W x 1) to an H x W float array."""
    m = np.asarray(mask)
    if m.ndim == 3 and m.shape[2] == 1:
        m = m[:, :, 0]
    if m.shape != (height, width):
        raise ValueError(f"mask shape {m.shape} does not match image {(height, width)}")
    return m.astype(np.float64)


def paint_background(rgb: np.ndarray, mask: np.ndarray, color=BACKGROUND_COLOR,
                     threshold: float = MASK_THRESHOLD) -> tuple[np.ndarray, int]:
    """Paint pixels whose mask exceeds ``threshold`` with ``color``.
    Returns the new image and the number of painted pixels."""
    background = as_mask(mask, rgb.shape[0], rgb.shape[1]) > threshold
    out = rgb.copy()
    out[background] = np.asarray(color, dtype=np.uint8)
    return out, int(background.sum())


def resize_bilinear(rgb: np.ndarray, width: int, height: int) -> np.ndarray:
    """Resize to ``width`` x ``height`` ignoring aspect ratio.

    Output pixel (x, y) samples the source at ``((x + 0.5) * w / width - 0.5,
    (y + 0.5) * h / height - 0.5)``, clamped to the image, interpolated between
    the four nearest pixels and rounded to an integer.  The interpolation is
    separable: columns first on the source rows, then rows.
    """
    h, w = rgb.shape[:2]
    xs = np.clip((np.arange(width) + 0.5) * w / width - 0.5, 0, w - 1)
    ys = np.clip((np.arange(height) + 0.5) * h / height - 0.5, 0, h - 1)
    x0 = np.floor(xs).astype(np.int64)
    y0 = np.floor(ys).astype(np.int64)
    x1 = np.minimum(x0 + 1, w - 1)
    y1 = np.minimum(y0 + 1, h - 1)
    fx = np.repeat((xs - x0).astype(np.float32), 3)
    fy = (ys - y0).astype(np.float32)[:, None]
    left, right = ((x[:, None] * 3 + np.arange(3)).ravel() for x in (x0, x1))
    src = rgb.reshape(h, -1).astype(np.float32)
    across = src[:, left] * (1 - fx) + src[:, right] * fx
    out = np.empty((height, width * 3), np.uint8)
    for start in range(0, height, ROWS):  # few enough rows to stay in the processor's cache
        part = slice(start, start + ROWS)
        mixed, below = across[y0[part]], across[y1[part]]
        mixed *= 1 - fy[part]
        below *= fy[part]
        mixed += below
        mixed += 0.5
        # Between pixels from 0 to 255, so cutting the fraction rounds to the nearest.
        out[part] = mixed
    return out.reshape(height, width, 3)


def swap_red_blue(rgb: np.ndarray) -> np.ndarray:
    """Exchange channels 1 and 3 (RGB <-> BGR)."""
    return np.ascontiguousarray(rgb[:, :, ::-1])
