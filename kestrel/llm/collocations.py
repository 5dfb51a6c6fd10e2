"""Phrases whose words occur together more often than apart.

Counting every run of words of a large corpus would shuffle all of them.  Instead, a
first pass finds the runs that may be frequent: tasks send compact counts of short
hashes, dealt by hash range, and each range is summarised by the Misra-Gries rule in
a table with more places than its total divided by the threshold.  No frequent run
can be pushed out of such a table.  A second pass counts just those runs exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kestrel.llm.staging import Staging, small_side
from kestrel.llm.words import mixed, text_chunks

LONGEST, LEAST = 5, 100
CHUNK_BYTES = 4 << 20
# Runs of words that one table summarises, at most (its places are 1 % of them).
RANGE_MASS = 1 << 28
# The filter for the second pass takes at most 2^29 bits, 64 MB.  It lets other runs
# pass when more are frequent, which costs time but changes no count.
FILTER_BITS = 29
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Pieces of text end at these characters.  The mark for it is no part of any UTF-8 text.
STOPS, STOP = b".,;:!?\n\x0b\x0c\r", b"\xff"
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + STOPS, b"abcdefghijklmnopqrstuvwxyz " + STOP * len(STOPS))


class Runs:
    """All runs of 1 to ``longest`` words within the pieces of some texts.

    ``words`` are those of all texts in order, ``hashes`` their 64-bit hashes.  For
    each length, ``starts`` tells where runs begin and ``codes`` has their hashes,
    which differ by the text's key too."""

    def __init__(self, keys: list, texts: list[bytes | None], longest: int):
        self.words, counts = [], []
        for text in texts:
            found = (text or b"").translate(_CLEAN).replace(STOP, b" \xff ").split()
            self.words += found
            self.words.append(STOP)
            counts.append(len(found) + 1)
        self.hashes = np.fromiter(map(xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        self.owner = np.repeat(np.arange(len(keys)), counts)
        code = np.fromiter((xxh3_64_intdigest(str(k)) for k in keys), np.uint64, len(keys))[self.owner]
        stop = self.hashes == np.uint64(xxh3_64_intdigest(STOP))
        piece = np.cumsum(stop)
        self.starts, self.codes = [], []
        for n in range(1, longest + 1):
            if len(code) < n:
                break
            size = len(self.hashes) - n + 1
            code = code[:size] * _FACTOR + self.hashes[n - 1:]
            inside = np.flatnonzero(~stop[:size] & (piece[:size] == piece[n - 1:]))
            self.starts.append(inside)
            self.codes.append(mixed(code[inside]))


def summarise(codes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Misra-Gries summary: the sums of ``counts`` by code in at most ``capacity``
    places, and what was taken off every one to fit."""
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    codes, counts = codes[first], np.add.reduceat(counts[order], first) if len(first) else counts
    if len(codes) <= capacity:
        return codes, counts, 0
    taken = int(np.partition(counts, -capacity - 1)[-capacity - 1])
    kept = counts > taken
    return codes[kept], counts[kept] - taken, taken


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in the narrowest type, compressed, after the width of that type."""
    width = np.min_scalar_type(int(values.max())).itemsize
    return bytes([width]) + pa.compress(values.astype(f"<u{width}").tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[1:], n * data[0], "zstd", asbytes=True), f"<u{data[0]}").astype(np.int64)


def _candidates(source: DataFrame, longest: int, least: int, bits: int, range_bits: int) -> DataFrame:
    """``part, n, codes``: the first ``bits`` bits of the codes of all runs that may
    occur ``least`` times, for each range of codes."""
    ranges, low = 1 << range_bits, bits - range_bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros(ranges, np.int64)
        for keys, texts in text_chunks(batches, CHUNK_BYTES):
            codes = np.concatenate([np.zeros(0, np.uint64), *Runs(keys, texts, longest).codes])
            codes, counts = np.unique((codes >> np.uint64(64 - bits)).astype(np.int64), return_counts=True)
            cuts = np.searchsorted(codes, np.arange(ranges + 1) << low)
            rows = []
            for part in np.flatnonzero(np.diff(cuts)):
                a, b = cuts[part], cuts[part + 1]
                mass[part] += counts[a:b].sum()
                rows.append((part, None, b - a, _packed(np.diff(codes[a:b], prepend=part << low)), _packed(counts[a:b])))
            yield _rows(rows)
        yield _rows([(part, mass[part], 0, None, None) for part in np.flatnonzero(mass)])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, taken, size = None, 0, 0, 0
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def shrink() -> None:
            nonlocal held, taken, size
            codes, counts, off = summarise(*(np.concatenate(x) for x in zip(*held)), total // least + 1)
            held, taken, size = [(codes, counts)], taken + off, 0

        def result() -> Iterator[pa.RecordBatch]:
            if held:
                shrink()
                codes = held[0][0][held[0][1] + taken >= least]
                if len(codes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), pa.array([len(codes)], pa.int64()),
                         pa.array([_packed(np.diff(codes, prepend=part << low))])], ["part", "n", "codes"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != part:
                    yield from result()
                    part, total, taken, size, held = row[0], 0, 0, 0, []
                if row[1] is not None:
                    total += row[1]
                    continue
                held.append(((part << low) + np.cumsum(_unpacked(row[3], row[2])), _unpacked(row[4], row[2])))
                size += row[2]
                if size > total // least + (1 << 20):
                    shrink()
        yield from result()

    counted = source.mapInArrow(count, "part int, mass long, n long, codes binary, counts binary")
    # The totals of a range come first, as they set the size of its table.
    dealt = counted.repartition("part").sortWithinPartitions("part", F.col("mass").isNull())
    return dealt.mapInArrow(merge, "part int, n long, codes binary")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 5
    types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["part", "mass", "n", "codes", "counts"])


def _filter(candidates: DataFrame, bits: int, range_bits: int) -> tuple[np.ndarray, int]:
    """One bit for each value that a candidate's code begins with, and the number of
    bits that such a value has."""
    n = candidates.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    width = min(bits, FILTER_BITS, max(range_bits + 3, int(n).bit_length() + 6))
    slots = 1 << width - range_bits

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, n, codes in zip(*(c.to_pylist() for c in batch.columns)):
                marks = np.zeros(slots, bool)
                marks[np.cumsum(_unpacked(codes, n)) >> bits - width] = True
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array(
                    [pa.compress(np.packbits(marks).tobytes(), "zstd", asbytes=True)])], ["part", "marks"])

    found = np.zeros((1 << range_bits, slots // 8), np.uint8)
    for row in candidates.mapInArrow(mark, "part int, marks binary").toLocalIterator():
        found[row["part"]] = np.frombuffer(pa.decompress(row["marks"], slots // 8, "zstd", asbytes=True), np.uint8)
    return found.ravel(), width


def frequent_runs(source: DataFrame, staging: Staging, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang, phrase, size, f``: exact counts of all runs of up to ``longest`` words
    that occur at least ``least`` times, and as the empty phrase the count of all words.

    ``source`` has ``lang`` and ``text`` (binary)."""
    spark = source.sparkSession
    # No text has more words than half its bytes, so codes rarely share their first bits.
    mass = longest * (source.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // 2 + 1)
    wanted = max(mass // RANGE_MASS + 1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), mass >> 20))
    range_bits = int(wanted).bit_length()
    bits = min(60, max(range_bits + 3, int(mass).bit_length() + 2))
    candidates = staging.save(_candidates(source, longest, least, bits, range_bits), "candidates")
    marks, width = _filter(candidates, bits, range_bits)
    shared = spark.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for keys, texts in text_chunks(batches, CHUNK_BYTES):
            runs = Runs(keys, texts, longest)
            words = np.bincount(runs.owner[runs.starts[0]], minlength=len(keys))
            rows = [(k, b"", 0, int(n)) for k, n in zip(keys, words) if n]
            for n, (starts, codes) in enumerate(zip(runs.starts, runs.codes), 1):
                slot = (codes >> np.uint64(64 - width)).astype(np.int64)
                known = marks[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1 == 1
                starts = starts[known]
                _, first, inverse, times = np.unique(codes[known], return_index=True, return_inverse=True, return_counts=True)
                # Runs of other words or keys with the same code count apart.
                heads = starts[first][inverse]
                other = runs.owner[starts] != runs.owner[heads]
                other[other] = [keys[a] != keys[b] for a, b in zip(runs.owner[starts[other]], runs.owner[heads[other]])]
                for i in range(n):
                    other |= runs.hashes[starts + i] != runs.hashes[heads + i]
                times = times - np.bincount(inverse[other], minlength=len(times))
                for at, c in [*zip(starts[first].tolist(), times.tolist()), *((at, 1) for at in starts[other].tolist())]:
                    rows.append((keys[runs.owner[at]], b" ".join(runs.words[at:at + n]), n, c))
            langs, phrases, sizes, counts = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                 pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())], ["lang", "phrase", "size", "c"])

    counted = source.mapInArrow(count, "lang string, phrase string, size int, c long")
    return staging.save(counted.groupBy("lang", "phrase", "size").agg(F.sum("c").alias("f")).filter(
        (F.col("size") == 0) | (F.col("f") >= least)), "runs")


def _part(words: Column, first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                 least: int = LEAST, percent: int = 100, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language
    by how much more often their parts meet than by chance.

    Texts are cut at punctuation and line ends and into words at spaces and tabs, A-Z
    counting as a-z.  A phrase has 2 to ``longest`` words and occurs ``a`` times, at
    least ``least``.  Cut in two where that makes the score lowest, its parts occur
    ``l`` and ``r`` times among ``n`` words: the score is 1000 a n / (l r), rounded
    down.  A phrase is left out if a longer one has at least ``percent`` % of its
    occurrences.  Ties go to more frequent and then to alphabetically first phrases.

    A NULL language is ``und``; NULL and empty texts have no words; repeated rows count
    each; without frequent phrases there are no rows.
    """
    staging = Staging(docs.sparkSession, "collocations")
    source = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    runs = frequent_runs(source, staging, longest, least)
    words = F.split("phrase", " ")
    phrases = runs.filter("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"))

    # Of all longer phrases, one with one word more is at least as frequent.
    longer = phrases.filter("size > 2").select("lang", F.explode(F.array(
        _part(words, 1, F.col("size") - 1), _part(words, 2, F.col("size") - 1))).alias("phrase"), F.col("a").alias("longer"))
    covered = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    phrases = phrases.join(covered, ["lang", "phrase"], "left").filter(
        F.coalesce(F.col("longer") * 100 < F.col("a") * percent, F.lit(True)))

    k = F.col("k")
    cuts = phrases.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    parts = cuts.select("lang", "phrase", "a", F.inline(F.array(
        F.struct(k, F.lit(True).alias("left"), _part(words, 1, k).alias("part")),
        F.struct(k, F.lit(False).alias("left"), _part(words, k + 1, F.col("size") - k).alias("part")))))
    counts = runs.filter("size > 0").select("lang", F.col("phrase").alias("part"), "f")
    found = parts.join(counts, ["lang", "part"]).groupBy("lang", "phrase", "a").agg(
        F.collect_list(F.struct("k", "left", "f")).alias("parts")).join(
            small_side(runs.filter("size = 0").select("lang", F.col("f").alias("n"))), "lang")

    def side(k: Column, left: bool) -> Column:
        return F.filter("parts", lambda p: (p["k"] == k) & (p["left"] == F.lit(left)))[0]["f"]

    def score(l: Column, r: Column) -> Column:
        def exact(x: Column) -> Column:
            return x.cast("decimal(18,0)")

        return F.call_function("div", (F.col("a") * 1000).cast("decimal(19,0)") * exact(F.col("n")), exact(l) * exact(r))

    best = F.array_min(F.transform(F.array_distinct(F.transform("parts", lambda p: p["k"])), lambda k: F.struct(
        score(side(k, True), side(k, False)).alias("score"), k.alias("k"), side(k, True).alias("l"), side(k, False).alias("r"))))
    scored = found.select("lang", "phrase", "a", "n", best.alias("best")).select("lang", "phrase", "a", "n", "best.*")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Ranking within shares of each language first keeps the last window small.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).filter(
        F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
