"""Selecting documents that resemble a target corpus, by importance resampling.

Two models of hashed word n-grams are counted, one over the target texts and one
over all.  A document's weight is the log of the ratio of its probabilities under
both.  Adding Gumbel noise to the weights and keeping the largest draws a sample
without replacement in proportion to the ratio.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.counters import count_cells
from kestrel.llm.staging import Staging, small_side
from kestrel.llm.words import shingles, text_chunks, word_hashes

FEATURES = 1 << 16
# Sums over n-grams overstate how sure a model is, as neighbours depend on each
# other; weights are divided by this power of their number.
DAMPING = 0.5
# Keys that the search for the smallest kept one may bring to the driver.
COLLECTED = 10_000


def _cells(texts: list[bytes | None]) -> list[np.ndarray]:
    hashes, starts = word_hashes(texts)
    return [(np.concatenate([shingles(hashes[a:b], 1), shingles(hashes[a:b], 2)]) % np.uint64(FEATURES)).astype(np.int64)
            for a, b in zip(starts, starts[1:])]


def _model(source: DataFrame) -> np.ndarray:
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, texts in text_chunks(batches):
            yield np.concatenate(_cells(texts))

    counts = count_cells(source, cells, FEATURES) + 1.0
    return np.log(counts / counts.sum())


def smallest_kept(keys: DataFrame, k: int) -> float:
    """The ``k``-th largest ``key``, found by counting keys in ever narrower cells."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while True:
        inside = keys.filter(F.col("key").between(low, high))
        width = (high - low) / 1000
        if inside.count() <= COLLECTED or low + width == low:
            return sorted((r["key"] for r in inside.collect()), reverse=True)[k - 1]
        cell = F.least(F.floor((F.col("key") - low) / width), F.lit(999))
        for row in sorted(inside.groupBy(cell.alias("cell")).agg(
                F.count(F.lit(1)).alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect(),
                key=lambda r: -r["cell"]):
            if row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
        if low == high:
            return low


def resample(docs: DataFrame, target: DataFrame, share: float, doc: str = "doc_id", text: str = "text",
             seed: int = 7) -> DataFrame:
    """``doc_id, weight, key, kept`` per row of ``docs``: the ``share`` of the rows
    with the largest keys is kept.

    ``target`` has the ``doc_id`` of the documents that show what is wanted.
    Texts without words weigh 0, as do all without a target.  Equal texts with
    equal ids have equal keys and stay or go together; an empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "resampling")
    source = docs.select(F.col(doc).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    wanted = small_side(staging.save(target.select(F.col(doc).cast("long").alias("doc_id")).distinct(), "target"))
    ratio = docs.sparkSession.sparkContext.broadcast(
        _model(source.join(wanted, "doc_id", "left_semi").select("doc_id", "text")) - _model(source))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches):
            weights = [float(ratio.value[c].sum() / max(1, len(c)) ** DAMPING) for c in _cells(texts)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(weights, pa.float64())],
                                             ["doc_id", "weight"])

    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + F.lit(0.5)) / F.lit(float(1 << 40))
    keys = staging.save(source.mapInArrow(weigh, "doc_id long, weight double")
                        .withColumn("key", F.col("weight") - F.log(-F.log(chance))), "keys")
    k = round(share * keys.count())
    least = smallest_kept(keys, k) if k else float("inf")
    return keys.withColumn("kept", F.col("key") >= F.lit(least))
