"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  These are the rules of
``bytes.split`` and ``bytes.lower``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Text handled at a time, which bounds a worker's word lists.
CHUNK_BYTES = 2 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def text_chunks(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[tuple[list, list]]:
    """Ids and binary texts (first and second column), about ``size`` bytes at
    a time; a longer text comes alone."""
    for batch in batches:
        keys, texts = batch.column(0), batch.column(1)
        lengths = np.array([n or 0 for n in pc.binary_length(texts).to_pylist()], np.int64)
        part = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(lengths)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield keys[a:b].to_pylist(), texts[a:b].to_pylist()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more
    entry than there are texts)."""
    words: list[bytes] = []
    starts = [0]
    for text in texts:
        if text:
            words += text.lower().split()
        starts.append(len(words))
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), np.array(starts)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; one of the whole text if it has fewer."""
    if not len(hashes):
        return hashes
    n = min(n, len(hashes))
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        out = out * _FACTOR + hashes[i:len(hashes) - n + 1 + i]
    return mixed(out)


def shingle_sets(texts: list[bytes | None], n: int) -> list[np.ndarray]:
    """Each text's distinct shingles, sorted; empty without words."""
    hashes, starts = word_hashes(texts)
    return [np.unique(shingles(hashes[a:b], n)) for a, b in zip(starts, starts[1:])]
