"""Removing byte strings that occur earlier in the corpus.

Every string of ``LENGTH`` bytes that also starts earlier is covered.  Sorting all
suffixes of a corpus is out of reach, so they are grouped first: each such string
belongs to the smallest hash among its short substrings, and neighbours in a text
mostly share it.  Such runs of suffixes are compared as wholes; only where runs
with the same smallest hash differ are their suffixes sorted one by one, by
prefix polynomial hashes, and equal neighbours verified on their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kestrel.llm.staging import Staging, small_side
from kestrel.llm.words import mixed, text_chunks

LENGTH = 100
# Length of the substrings whose smallest hash places a suffix.  Some five words rarely
# recur by chance, however large the corpus.
GRAM = 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Compared suffixes held at a time.
HELD = 2_000_000


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hashes of all substrings of ``length`` bytes, from prefix hashes."""
    n = len(data)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=prefix[1:])
    return mixed((prefix[length:] - prefix[:-length]) * _powers(_INVERSE, n - length + 1))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def _runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with one smallest hash: the text's number,
    that hash, the first start, how many, a hash of all their bytes, and whether
    the substring with the smallest hash recurs, so that suffixes may too."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    grams = substring_hashes(data, GRAM)
    least = _sliding_minimum(grams, LENGTH - GRAM + 1)
    at = np.arange(len(least))
    owner = np.searchsorted(ends, at, "right")
    inside = at + LENGTH <= ends[owner]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new & inside)
    stop = np.append(np.flatnonzero(new | ~inside), len(least))
    many = stop[np.searchsorted(stop, first, "right")] - first
    joined = data.tobytes()
    whole = np.fromiter((xxh3_64_intdigest(joined[a:b]) for a, b in zip(first.tolist(), (first + many + LENGTH - 1).tolist())),
                        np.uint64, len(first))
    begin = ends - [len(t) for t in texts]
    spread = many + LENGTH - GRAM
    before = np.cumsum(spread) - spread
    inner = grams[np.arange(spread.sum()) + np.repeat(first - before, spread)] == np.repeat(least[first], spread)
    recurs = np.add.reduceat(inner, before, dtype=np.int64) > 1 if len(first) else first
    return owner[first], least[first].view(np.int64), first - begin[owner[first]], many, whole.view(np.int64), recurs


def _batch(columns: dict[str, np.ndarray | list], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[k], t) for k, t in kinds.items()], list(kinds))


def _grouped(source: DataFrame) -> DataFrame:
    kinds = {"place": pa.int64(), "whole": pa.int64(), "doc_id": pa.int64(), "version": pa.int64(), "start": pa.int64(),
             "many": pa.int64(), "covered": pa.bool_(), "recurs": pa.bool_()}

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_chunks(batches):
            owner, place, start, many, whole, recurs = _runs([t or b"" for t in texts])
            doc, version = (np.array([k[n] for k in keys], np.int64)[owner] for n in ("doc_id", "version"))
            # Of equal runs met here, only the earliest has to be compared further.
            order = np.lexsort((start, version, doc, whole, place))
            place, whole, doc, version, start, many, recurs = (
                x[order] for x in (place, whole, doc, version, start, many, recurs))
            again = np.zeros(len(place), bool)
            again[1:] = (place[1:] == place[:-1]) & (whole[1:] == whole[:-1])
            yield _batch({"place": place, "whole": whole, "doc_id": doc, "version": version, "start": start, "many": many,
                          "covered": again, "recurs": recurs.astype(bool)}, kinds)

    return source.select(F.struct("doc_id", "version").alias("key"), "text").mapInArrow(
        group, "place long, whole long, doc_id long, version long, start long, many long, covered boolean, recurs boolean")


def _compared(pieces: DataFrame) -> DataFrame:
    """Suffixes that start earlier too, of runs ``place, doc_id, version, start, bytes``."""
    kinds = {"doc_id": pa.int64(), "version": pa.int64(), "start": pa.int64(), "many": pa.int64()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > HELD and row[0] != held[-1][0]:
                    yield _batch(_earlier(held), kinds)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield _batch(_earlier(held), kinds)

    ordered = pieces.repartition("place").sortWithinPartitions("place", "doc_id", "version", "start")
    return ordered.select("place", "doc_id", "version", "start", "bytes").mapInArrow(
        compare, "doc_id long, version long, start long, many long")


def _earlier(rows: list[tuple]) -> dict[str, np.ndarray]:
    """Sort all suffixes of some runs by hash; rows come in the order of the corpus."""
    data = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
    lengths = np.array([len(r[4]) for r in rows])
    begin = np.cumsum(lengths) - lengths
    many = lengths - LENGTH + 1
    run = np.repeat(np.arange(len(rows)), many)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(many) - many, many)
    at = begin[run] + offset
    hashes = substring_hashes(data, LENGTH)[at]
    order = np.argsort(hashes, kind="stable")
    equal = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    same = np.zeros(len(equal), bool)
    for i in range(0, len(equal), 100_000):  # hashes may collide
        part = equal[i:i + 100_000]
        same[i:i + 100_000] = (windows[at[order[part]]] == windows[at[order[part + 1]]]).all(1)
    found = np.sort(order[equal[same] + 1])
    # Neighbouring suffixes of one run are reported together.
    cut = np.ones(len(found), bool)
    cut[1:] = (np.diff(found) != 1) | (np.diff(run[found]) != 0)
    first = np.flatnonzero(cut)
    docs, versions, starts = (np.array([r[i] for r in rows], np.int64) for i in (1, 2, 3))
    head = found[first]
    return {"doc_id": docs[run[head]], "version": versions[run[head]], "start": starts[run[head]] + offset[head],
            "many": np.diff(np.append(first, len(found)))}


def remove_repeated(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept`` (the bytes left) and its ``kept_sha256``.

    A byte is removed if a string of 100 bytes that covers it also starts earlier:
    in a document with a smaller id, or before it in the same one.  Matches never
    cross documents.  Rows with the same id and text are one document and get the
    same result; different texts under one id are documents of their own, in the
    order of a hash.  A NULL text is empty; texts under 100 bytes stay whole; rows
    without an id stay whole too; an empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "repeated-substrings")
    source = docs.select(F.col(doc).cast("long").alias("doc_id"),
                         F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    source = source.withColumn("version", F.xxhash64("text"))
    key = ["doc_id", "version"]
    named = source.filter("doc_id is not null")
    rows = staging.save(named.filter(F.length("text") >= LENGTH).groupBy(*key).agg(
        F.first(F.sha2("text", 256)).alias("d"), F.first(F.length("text")).alias("n"), F.count(F.lit(1)).alias("rows")), "rows")
    # A copy of a whole earlier text is covered from end to end.
    order = F.struct(*key)
    first = rows.groupBy("d").agg(F.min(order).alias("first"), F.max(order).alias("last")).filter("first < last")
    copies = staging.save(rows.join(first, "d").filter(order > F.col("first")).select(
        *key, F.lit(0).cast("long").alias("start"), (F.col("n") - LENGTH + 1).cast("long").alias("many")), "copies")
    single = named.join(small_side(copies.select(*key)), key, "left_anti")
    repeated = small_side(staging.save(rows.filter("rows > 1").select(*key), "repeated"))
    single = single.join(repeated, key, "left_anti").unionByName(
        single.join(repeated, key, "left_semi").dropDuplicates(key))

    # Dealt by place once, for both windows.
    runs = _grouped(single).repartition("place")
    same = Window.partitionBy("place", "whole").orderBy("covered", *key, "start")
    place = Window.partitionBy("place")
    judged = runs.withColumn("turn", F.row_number().over(same)).withColumn(
        "differ", F.min("whole").over(place) != F.max("whole").over(place))
    found = staging.save(judged.withColumn("covered", F.col("covered") | (F.col("turn") > 1))
                         .filter("covered or differ or recurs").select("place", *key, "start", "many", "covered"), "found")

    open_runs = staging.save(found.filter("not covered").groupBy(*key).agg(
        F.collect_list(F.struct("place", "start", "many")).alias("runs")), "open")
    pieces = (single.join(small_side(open_runs, 200_000), key).select(*key, "text", F.inline("runs"))
              .select("place", *key, "start", F.substring("text", F.col("start").cast("int") + 1,
                                                              (F.col("many") + LENGTH - 1).cast("int")).alias("bytes")))
    spans = copies.unionByName(found.filter("covered").select(*key, "start", "many")).unionByName(_compared(pieces))
    spans = staging.save(spans.groupBy(*key).agg(F.collect_list(F.struct("start", "many")).alias("spans")), "spans")

    kinds = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
             "kept": pa.binary(), "kept_sha256": pa.string()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, value, found in zip(*(c.to_pylist() for c in batch.columns)):
                left, at, removed, n = [], 0, 0, 0
                for s in sorted(found or [], key=lambda s: s["start"]):
                    start, end = s["start"], s["start"] + s["many"] + LENGTH - 1
                    if start > at or not n:
                        left.append(value[at:start])
                        n += 1
                        at = start
                    removed += max(0, end - at)
                    at = max(at, end)
                left.append(value[at:])
                kept = b"".join(left)
                rows.append((key, len(value), removed, n, kept, sha256(kept).hexdigest()))
            yield _batch(dict(zip(kinds, zip(*rows))) if rows else {k: [] for k in kinds}, kinds)

    return source.join(small_side(spans, 200_000), key, "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
