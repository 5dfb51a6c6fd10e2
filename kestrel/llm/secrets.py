"""Passwords, access keys and tokens in texts, also inside of encoded passages.

A text is searched by pattern.  Then every passage in it that is URL-encoded,
written in Unicode escapes, in base64 or compressed is decoded and becomes a layer
of its own, which is searched and decoded in turn, until nothing new appears.  What
is found in a layer is reported at the place in the text that it was decoded from.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.staging import ship_package
from kestrel.llm.words import text_chunks

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# A text without any of these, whatever their case, has no match of ASSIGN.
NAMES = ("passw", "secret", "token", "apikey", "api_key")
LEAST_VALUE = 6

URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"\\(?:u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|x[0-9A-Fa-f]{2})|&#(?:x[0-9A-Fa-f]{1,6}|[0-9]{1,7});")
# The shortest secret, token=abcdef, takes 16 characters of base64.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
URL_SAFE = str.maketrans("-_", "+/")
# Compressed text is read this much at a time.
PIECE = 1 << 20


class Layer:
    """A text with the place in the original text, ``begins`` to ``ends``, that each
    of its characters comes from."""

    def __init__(self, text: str, begins: np.ndarray, ends: np.ndarray):
        self.text, self.begins, self.ends = text, begins, ends

    def digest(self) -> bytes:
        return sha256(self.text.encode("utf-8", "replace") + self.begins[:1].tobytes() + self.ends[-1:].tobytes()).digest()


def matches(text: str) -> list[tuple[int, int, int]]:
    """Secrets written plainly in ``text``, as ``start, kind, end``, in that order."""
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    return sorted(found)


def _percent(m: re.Match) -> str:
    return bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "replace")


def _escape(m: re.Match) -> str:
    digits = m[0].strip("\\uUx&#;")
    code = int(digits, 10 if m[0][:2] == "&#" and m[0][2] != "x" else 16)
    # Halves of a character and numbers without one stay as they are.
    return chr(code) if code < 0xD800 or 0xE000 <= code < 0x110000 else m[0]


def _replaced(layer: Layer, pattern: re.Pattern, decode: Callable[[re.Match], str]) -> Layer | None:
    """The layer with all matches of ``pattern`` decoded, or None if nothing changes.

    In a run of equally long escapes each decoded character has a place of its own;
    if characters take several escapes, all of the run is the place of each."""
    parts: list[tuple[str, np.ndarray, np.ndarray]] = []
    done = 0
    for m in pattern.finditer(layer.text):
        a, b = m.span()
        value = decode(m)
        parts.append((layer.text[done:a], layer.begins[done:a], layer.ends[done:a]))
        if len(value) * 3 == b - a:
            parts.append((value, layer.begins[a:b:3], layer.ends[a + 2:b:3]))
        else:
            parts.append((value, np.full(len(value), layer.begins[a]), np.full(len(value), layer.ends[b - 1])))
        done = b
    if not done:
        return None
    parts.append((layer.text[done:], layer.begins[done:], layer.ends[done:]))
    texts, begins, ends = zip(*parts)
    return Layer("".join(texts), np.concatenate(begins), np.concatenate(ends))


def _unpacked(data: bytes) -> Iterator[str]:
    """The text of compressed bytes, in pieces of about PIECE bytes that end with a
    line; nothing if they are not compressed.  Of damaged data, what can be read."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0:
        reader = zlib.decompressobj(47)
    elif data[:3] == b"BZh":
        reader = bz2.BZ2Decompressor()
    elif data[:6] == b"\xfd7zXZ\x00":
        reader = lzma.LZMADecompressor()
    else:
        return
    held = b""
    while not reader.eof:
        try:
            piece = reader.decompress(data, PIECE)
        except (zlib.error, lzma.LZMAError, OSError):
            break
        data = getattr(reader, "unconsumed_tail", b"")
        if not piece:
            break
        held += piece
        cut = held.rfind(b"\n") + 1 if len(held) >= PIECE else 0
        if cut:
            yield held[:cut].decode("utf-8", "replace")
            held = held[cut:]
    if held:
        yield held.decode("utf-8", "replace")


def _from_base64(layer: Layer, m: re.Match) -> Iterator[Layer]:
    a, b = m.span()
    value = m[0].translate(URL_SAFE)
    if len(value) % 4 == 1:
        return
    data = base64.b64decode(value + "=" * (-len(value) % 4))
    for piece in _unpacked(data):
        yield Layer(piece, np.full(len(piece), layer.begins[a]), np.full(len(piece), layer.ends[b - 1]))
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return
    if text.replace("\n", "").replace("\r", "").replace("\t", "").isprintable():
        # Three bytes take four characters.
        sizes = np.ones(len(text), np.int64) if text.isascii() else np.array([len(c.encode()) for c in text])
        stop = np.cumsum(sizes)
        yield Layer(text, layer.begins[a + (stop - sizes) * 4 // 3], layer.ends[np.minimum(a - (-stop * 4 // 3), b) - 1])


def _layers(layer: Layer) -> Iterator[Layer]:
    """What a layer holds in encoded form, decoded once."""
    if "%" in layer.text and (found := _replaced(layer, URL, _percent)):
        yield found
    if ("\\" in layer.text or "&#" in layer.text) and (found := _replaced(layer, UNICODE, _escape)):
        yield found
    for m in BASE64.finditer(layer.text):
        yield from _from_base64(layer, m)


def find_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Plain secrets of ``text``, and all of them with those of its layers, both as
    ``start, kind, end`` in that order.

    A layer that has been seen is not decoded again, so data that decodes to itself
    comes to an end.  A secret in a layer is left out where it overlaps one of its
    kind that is known already.
    """
    plain = matches(text)
    if not (URL.search(text) or UNICODE.search(text) or BASE64.search(text)):
        return plain, plain
    known = [[(a, b) for a, k, b in plain if k == kind] for kind in range(len(KINDS))]
    places = np.arange(len(text) + 1)
    work, seen = [Layer(text, places[:-1], places[1:])], set()
    while work:
        for layer in _layers(work.pop()):
            digest = layer.digest()
            if digest in seen:
                continue
            seen.add(digest)
            work.append(layer)
            for start, kind, end in matches(layer.text):
                begin, stop = int(layer.begins[start]), int(layer.ends[end - 1])
                at = bisect(known[kind], (begin, begin))
                if known[kind][at:at + 1] < [(stop, 0)] and (not at or known[kind][at - 1][1] <= begin):
                    known[kind].insert(at, (begin, stop))
    return plain, sorted((a, kind, b) for kind, spans in enumerate(known) for a, b in spans)


def scan_secrets(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``plain`` and ``spans``, arrays of ``kind,
    start, end`` with the secrets written plainly and all secrets.

    Positions count code points and ends are exclusive.  A NULL or empty text has no
    secrets; repeated rows get the same each; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def column(found: list[list[tuple[int, int, int]]]) -> pa.Array:
        flat = [s for spans in found for s in spans]
        spans = pa.StructArray.from_arrays([pa.array([KINDS[k] for _, k, _ in flat], pa.string()),
                                            pa.array([a for a, _, _ in flat], pa.int64()),
                                            pa.array([b for _, _, b in flat], pa.int64())], ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), spans)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_chunks(batches):
            plain, spans = zip(*[find_secrets((t or b"").decode()) for t in texts])
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), column(plain), column(spans)],
                                             ["doc_id", "plain", "spans"])

    span = "array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col(doc).cast("long"), F.col(text).cast("binary")).mapInArrow(
        scan, f"doc_id long, plain {span}, spans {span}")
