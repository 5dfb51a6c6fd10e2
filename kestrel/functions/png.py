"""Minimal PNG codec for 8-bit images, used inside Spark tasks.

Decoding handles every standard scanline filter (None, Sub, Up, Average,
Paeth) for non-interlaced 8-bit grey, grey+alpha, RGB, RGBA and palette
images and always returns an ``H x W x 3`` RGB array.  Encoding writes an
8-bit RGB (or single-channel grey) image with the None filter.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel for each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class ImageError(ValueError):
    """The bytes are not a PNG image this codec can decode."""


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    while pos + 8 <= len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        crc = data[pos + 8 + length:pos + 12 + length]
        if len(body) != length or len(crc) != 4:
            raise ImageError("truncated chunk")
        if zlib.crc32(kind + body) & 0xFFFFFFFF != struct.unpack(">I", crc)[0]:
            raise ImageError("bad chunk checksum")
        yield kind, body
        if kind == b"IEND":
            return
        pos += 12 + length
    raise ImageError("missing IEND")


def _unfilter(raw: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    rows = np.frombuffer(raw, dtype=np.uint8)
    if rows.size != height * (stride + 1):
        raise ImageError("image data has the wrong size")
    rows = rows.reshape(height, stride + 1)
    kinds = rows[:, 0]
    if kinds.max(initial=0) > 4:
        raise ImageError(f"unknown filter {int(kinds.max())}")
    if (kinds >= 3).any():
        return _unfilter_diagonals(rows[:, 1:], kinds, bpp)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        kind = kinds[y]
        line = rows[y, 1:]
        if kind == 0:
            cur = line.copy()
        elif kind == 1:
            cur = np.cumsum(line.reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1)
        else:
            cur = line + prev
        out[y] = cur
        prev = cur
    return out


def _unfilter_diagonals(filtered: np.ndarray, kinds: np.ndarray, bpp: int) -> np.ndarray:
    """Undo any mix of the five filters, one anti-diagonal of pixels at a time.

    Pixel (y, x) depends only on its left, upper and upper-left neighbours,
    which all lie on earlier anti-diagonals, so every pixel of a diagonal is
    decoded in one vectorised step: height + width steps instead of a Python
    loop over every byte (needed for the Average and Paeth filters).  The
    output carries a zero row above and a zero column on the left, which are
    the neighbours the filters assume outside the image.
    """
    height = filtered.shape[0]
    width = filtered.shape[1] // bpp
    data = filtered.reshape(height, width, bpp).astype(np.int16)
    out = np.zeros((height + 1, width + 1, bpp), dtype=np.int16)
    row_kind = kinds.astype(np.int8)[:, None]
    for d in range(height + width - 1):
        ys = np.arange(max(0, d - width + 1), min(height, d + 1))
        xs = d - ys
        a = out[ys + 1, xs]
        b = out[ys, xs + 1]
        c = out[ys, xs]
        kind = row_kind[ys]
        p = a + b - c
        pa, pb, pc = np.abs(p - a), np.abs(p - b), np.abs(p - c)
        paeth = np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))
        pred = np.where(kind == 4, paeth,
                        np.where(kind == 3, (a + b) >> 1,
                                 np.where(kind == 2, b, np.where(kind == 1, a, 0))))
        out[ys + 1, xs + 1] = (data[ys, xs] + pred) & 0xFF
    return out[1:, 1:].astype(np.uint8).reshape(height, width * bpp)


def decode_png(data: bytes | None) -> np.ndarray:
    """Decode PNG bytes to an ``H x W x 3`` uint8 RGB array, or raise ImageError."""
    if not data or not bytes(data[:8]) == SIGNATURE:
        raise ImageError("not a PNG")
    data = bytes(data)
    header = None
    palette = None
    idat = []
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None:
        raise ImageError("missing header")
    width, height, depth, colour, _, _, interlace = header
    if depth != 8 or colour not in CHANNELS or interlace != 0 or width == 0 or height == 0:
        raise ImageError("unsupported PNG layout")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise ImageError(f"bad image data: {exc}") from exc
    channels = CHANNELS[colour]
    pixels = _unfilter(raw, height, width * channels, channels).reshape(height, width, channels)
    if colour == 2:
        return pixels
    if colour == 6:
        return np.ascontiguousarray(pixels[:, :, :3])
    if colour == 3:
        if palette is None:
            raise ImageError("palette image without palette")
        index = pixels[:, :, 0]
        if index.max(initial=0) >= len(palette):
            raise ImageError("palette index out of range")
        return palette[index]
    grey = pixels[:, :, 0]
    return np.repeat(grey[:, :, None], 3, axis=2)


def _chunk(kind: bytes, body: bytes) -> bytes:
    return (struct.pack(">I", len(body)) + kind + body
            + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF))


def encode_png(pixels: np.ndarray, level: int = 1) -> bytes:
    """Encode an ``H x W x 3`` RGB or ``H x W`` grey uint8 array as PNG (lossless).

    Rows are stored as differences to the row above, which the fastest compression
    level makes smaller than the pixels themselves at a higher one."""
    pixels = np.ascontiguousarray(pixels, dtype=np.uint8)
    if pixels.ndim == 2:
        colour, channels = 0, 1
    elif pixels.ndim == 3 and pixels.shape[2] == 3:
        colour, channels = 2, 3
    else:
        raise ValueError("expected H x W x 3 or H x W pixels")
    height, width = pixels.shape[:2]
    flat = pixels.reshape(height, -1)
    rows = np.full((height, width * channels + 1), 2, dtype=np.uint8)
    rows[:1, 1:] = flat[:1]
    np.subtract(flat[1:], flat[:-1], out=rows[1:, 1:])
    header = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    return (SIGNATURE + _chunk(b"IHDR", header)
            + _chunk(b"IDAT", zlib.compress(rows.tobytes(), level)) + _chunk(b"IEND", b""))
