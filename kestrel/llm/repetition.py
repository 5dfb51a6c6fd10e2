"""Stretches of a text that repeat with a period: stuttering, looping or copied words.

A run is a stretch of words in which words one period apart are equal, at least
two periods and ``least`` words long, that no neighbouring word extends.  They are
found by going through the words in order: each earlier occurrence of a word is a
lag, whose match length grows while the following words match too, and a lag that
ends after a long enough match gives a run at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.staging import ship_package
from kestrel.llm.words import shingles, text_chunks

LEAST = 12


def find_runs(words: list[bytes], least: int = LEAST) -> list[tuple[int, int, int]]:
    """All runs as ``start, length, period``, ordered by start and period.

    Every run matches at least half of ``least`` words in a row at its lag, so only
    occurrences with that many equal words up to them open a lag.  While a lag has
    matched for a whole period, no longer one is opened: one that begins and ends in
    there only repeats this period, and one that goes on is opened when this one ends,
    with the words before counted.
    """
    context = least // 2
    if len(words) < least:
        return []
    number: dict[bytes, int] = {}
    ids = [number.setdefault(w, len(number)) for w in words]
    if len(number) == len(ids):
        return []
    _, code, times = np.unique(shingles(np.array(ids, np.uint64), context), return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(times[code] > 1)
    codes, places = code[repeated].tolist(), (repeated + context - 1).tolist()

    found: list[tuple[int, int, int]] = []
    earlier: dict[int, list[int]] = {}
    active: dict[int, int] = {}
    last, reopened = -1, 0

    def ended(lags: dict[int, int], end: int) -> None:
        for lag, n in lags.items():
            if n >= lag and n + lag >= least and _primitive(ids[end - n - lag:end - n]):
                found.append((end - n - lag, n + lag, lag))

    for i, c in zip(places, codes):
        if i > last + 1:
            ended(active, last + 1)
            active = {}
        going = {lag: n + 1 for lag, n in active.items() if ids[i] == ids[i - lag]}
        over = {lag: n for lag, n in active.items() if lag not in going}
        if over:
            ended(over, i)
            if any(n >= lag for lag, n in over.items()):
                reopened = i + context
        longest = min((lag for lag, n in going.items() if n > lag), default=i) if i >= reopened else i
        for j in reversed(earlier.get(c, ())):
            lag, half = i - j, (i - j) // 2
            if lag > longest:
                break
            # A match of a whole period around here covers one of these two words.
            if lag not in going and (i + half < len(ids) and ids[i + half] == ids[j + half]
                                     or j >= half and ids[i - half] == ids[j - half]):
                n = 0
                while n <= j and ids[i - n] == ids[j - n]:
                    n += 1
                if n >= context:
                    going[lag] = n
        earlier.setdefault(c, []).append(i)
        active, last = going, i
    ended(active, last + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _primitive(root: list[int]) -> bool:
    """Whether a period is not itself a shorter one repeated."""
    n = len(root)
    return not any(n % p == 0 and root[p:] == root[:-p] for p in range(1, n // 2 + 1))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by single spaces, with only the first period of each run."""
    kept, at = [], 0
    for start, length, period in sorted(runs, key=lambda r: r[0] + r[2]):
        if start + length > at:
            kept += words[at:start + period]
            at = start + length
    return b" ".join(kept + words[at:])


def periodic_runs(docs: DataFrame, doc: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``runs`` (``start, length, period`` in words,
    by start and period) and ``collapsed``, the text's words with each run cut to its
    first period.

    Words are separated by space, tab and line breaks and compared as they are.  A
    NULL or empty text has no runs and an empty ``collapsed``; repeated rows get the
    same result each; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_chunks(batches):
            words = [(t or b"").split() for t in texts]
            runs = [find_runs(w, least) for w in words]
            flat = [[r[k] for x in runs for r in x] for k in range(3)]
            ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            spans = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in flat], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.ListArray.from_arrays(ends, spans),
                 pa.array([collapsed(w, r).decode() for w, r in zip(words, runs)])], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col(doc).cast("long"), F.col(text).cast("binary")).mapInArrow(
        search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
