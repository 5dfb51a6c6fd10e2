"""Scoring texts with a class-based bigram model.

Words are assigned to classes by the exchange algorithm, which moves one word
after another to the class that raises the likelihood of class bigrams most.  A
text's probability is that of its class sequence times that of each word within
its class.

Frequent words are clustered one by one.  The others, unseen ones included, are
clustered by their last letters, so every word has a class while the matrix of
bigram counts that clustering needs keeps its size.  Word counts cover the whole
vocabulary and stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kestrel.llm.counters import count_cells
from kestrel.llm.staging import Staging
from kestrel.llm.words import text_chunks

FREQUENT, ENDINGS = 1536, 512
UNITS = FREQUENT + ENDINGS
CLASSES = 48
ROUNDS = 6
# The end of a text is a token; no word contains a line feed.
END = b"\n"
END_HASH = int(np.uint64(xxh3_64_intdigest(END)).astype(np.int64))
# Distinct words that a task gathers before it sends their counts on.
GATHERED = 1_000_000
SMOOTHING = 5.0


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes (signed), ending slots, and where each text's tokens begin."""
    words: list[bytes] = []
    starts = [0]
    for text in texts:
        if text:
            words += text.lower().split()
        words.append(END)
        starts.append(len(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)
    slots = np.fromiter((xxh3_64_intdigest(w[-3:]) % ENDINGS for w in words), np.int32, len(words))
    return hashes, slots, np.array(starts)


def word_counts(source: DataFrame) -> DataFrame:
    """``word, slot, c``: how often each distinct word occurs."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            words, slots, counts = (np.concatenate(x) for x in zip(*held))
            found, first, inverse = np.unique(words, return_index=True, return_inverse=True)
            return found, slots[first], np.bincount(inverse, counts, len(found)).astype(np.int64)

        for _, texts in text_chunks(batches):
            hashes, slots, _ = _tokens(texts)
            held.append((hashes, slots, np.ones(len(hashes), np.int64)))
            if sum(len(h[0]) for h in held) > GATHERED:
                held = [merged()]
                if len(held[0][0]) > GATHERED // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0]], ["word", "slot", "c"])
                    held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in merged()], ["word", "slot", "c"])

    return source.mapInArrow(gather, "word long, slot int, c long").groupBy("word", "slot").agg(F.sum("c").alias("c"))


class Units:
    """The clustered unit of each word: itself if frequent, else its ending."""

    def __init__(self, frequent: np.ndarray):
        self.words = np.sort(frequent)

    def of(self, hashes: np.ndarray, slots: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, FREQUENT + slots)


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """Class of each unit from the matrix of unit bigram counts.

    Starts with units dealt to classes by frequency and stops early when a round
    moves nothing.  Units that do not occur keep their first class.
    """
    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1.0))

    left, right = bigrams.sum(1), bigrams.sum(0)
    order = np.argsort(-(left + right), kind="stable")
    own = np.zeros(len(bigrams), np.int64)
    own[order] = np.arange(len(order)) % classes
    table = np.zeros((classes, classes))
    np.add.at(table, (own[:, None], own[None, :]), bigrams)
    before, after = np.bincount(own, left, classes), np.bincount(own, right, classes)
    diagonal = np.arange(classes)
    columns = np.ascontiguousarray(bigrams.T)
    for _ in range(rounds):
        moved = 0
        for w in order:
            if not left[w] + right[w]:
                break
            out, into = np.bincount(own, bigrams[w], classes), np.bincount(own, columns[w], classes)
            a, itself = own[w], bigrams[w, w]
            out[a] -= itself
            into[a] -= itself
            table[a] -= out
            table[:, a] -= into
            table[a, a] -= itself
            before[a] -= left[w]
            after[a] -= right[w]
            base = f(table)
            rows, cols = f(table + out) - base, f(table + into[:, None]) - base
            both = f(table[diagonal, diagonal] + out + into + itself) - base[diagonal, diagonal]
            gain = (rows.sum(1) - rows[diagonal, diagonal] + cols.sum(0) - cols[diagonal, diagonal] + both
                    - f(before + left[w]) + f(before) - f(after + right[w]) + f(after))
            b = int(gain.argmax())
            own[w] = b
            table[b] += out
            table[:, b] += into
            table[b, b] += itself
            before[b] += left[w]
            after[b] += right[w]
            moved += a != b
        if not moved:
            break
    return own


def score_texts(docs: DataFrame, held_out: Column, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score``; the scores are log10 probabilities of the whole text with
    its end, by single words with add-one smoothing and by the class model.

    The model learns from the rows where ``held_out`` is not true.  A NULL or
    empty text is its end alone; repeated rows are scored each; without training
    rows all words are unknown; an empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "class-model")
    source = docs.select(F.col(doc).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"),
                         F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = source.filter(~F.col("held_out")).select("doc_id", "text")
    counts = staging.save(word_counts(training), "counts")
    n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()

    top = {r["word"]: r["c"] for r in counts.orderBy(F.desc("c"), "word").limit(FREQUENT - 1).collect()}
    end = counts.filter(F.col("word") == END_HASH).first()
    top[END_HASH] = end["c"] if end else 0
    units = Units(np.array(list(top), np.int64))
    frequent = np.array([top[w] for w in units.words.tolist()], np.int64)
    sizes = np.zeros((2, UNITS))
    sizes[0, :len(frequent)], sizes[1, :len(frequent)] = frequent, frequent > 0
    rare = counts.filter(~F.col("word").isin(list(top))).groupBy("slot").agg(F.sum("c"), F.count(F.lit(1)))
    for slot, tokens, words in rare.collect():
        sizes[:, FREQUENT + slot] = tokens, words

    def bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, texts in text_chunks(batches):
            found = units.of(*_tokens(texts)[:2])
            start = units.of(np.array([END_HASH]), np.zeros(1, np.int32))
            yield np.concatenate([start, found[:-1]]) * UNITS + found

    matrix = count_cells(training, bigrams, UNITS * UNITS).reshape(UNITS, UNITS).astype(float)
    own = exchange_classes(matrix)
    table = np.zeros((CLASSES, CLASSES))
    np.add.at(table, (own[:, None], own[None, :]), matrix)
    single = (table.sum(0) + 1) / (table.sum() + CLASSES)
    moves = np.log10((table + SMOOTHING * single) / (table.sum(1, keepdims=True) + SMOOTHING))
    # Each class keeps room for one unseen word.
    room = np.log10(np.bincount(own, sizes[0], CLASSES) + np.bincount(own, sizes[1], CLASSES) + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 40)
        first = own[units.of(np.array([END_HASH]), np.zeros(1, np.int32))[0]]
        for keys, texts, held in _with_flags(batches):
            hashes, slots, starts = _tokens(texts)
            unit = units.of(hashes, slots)
            kind = own[unit]
            previous = np.concatenate([[first], kind[:-1]])
            previous[starts[:-1]] = first
            known = unit < FREQUENT
            counted = np.where(known, frequent[np.minimum(unit, len(frequent) - 1)], 0)
            by_class = np.add.reduceat(moves[previous, kind] - room[kind], starts[:-1])
            logs = np.add.reduceat(np.where(known, np.log10(counted + 1.0), 0.0), starts[:-1])
            seen = np.add.reduceat((counted > 0).astype(np.int64), starts[:-1])
            words, times = [], []
            for a, b in zip(starts, starts[1:]):
                w, c = np.unique(hashes[a:b][~known[a:b]], return_counts=True)
                words.append(w)
                times.append(c)
            ends = pa.array(np.cumsum([0, *map(len, words)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), t))
                     for x, t in ((words, pa.int64()), (times, pa.int32()))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(numbers) for _ in keys], pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(held, pa.bool_()), pa.array(np.diff(starts)), pa.array(seen), pa.array(logs),
                 pa.array(by_class), *lists],
                ["row", "doc_id", "held_out", "n_tokens", "seen", "logs", "by_class", "words", "times"])

    texts = staging.save(source.mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, seen long, logs double, "
               "by_class double, words array<long>, times array<int>"), "texts")
    rest = (texts.select("row", F.inline(F.arrays_zip("words", "times"))).join(
        counts.select(F.col("word").alias("words"), "c"), "words").groupBy("row").agg(
            F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("c") + 1)).alias("more_logs")))
    total = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return texts.drop("words", "times").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("seen") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (total - F.col("n_tokens") * F.log10(F.lit(float(n + v + 1)))).alias("base_score"),
        (total + F.col("by_class")).alias("score"))


def _with_flags(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list]]:
    """Ids, texts and the third column, a bounded amount of text at a time."""
    for batch in batches:
        at = 0
        for keys, texts in text_chunks(iter([batch])):
            yield keys, texts, batch.column(2)[at:at + len(keys)].to_pylist()
            at += len(keys)
