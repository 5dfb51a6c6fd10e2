"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A set-similarity join with rare-first prefix filtering.  All shingles have one
order, rarest first.  Two sets that are similar enough share a shingle in a
short prefix of that order, so documents meet only there.  Pairs that meet must
pass a length filter, a positional filter (what follows the first common shingle
must suffice) and a suffix filter (so must the overlap that the counts of
shingles per hash cell allow); those left are verified once, on their texts.

Only groups are asked for, not all pairs, so a group of n near copies costs about
n comparisons: documents are first compared with one pivot per prefix shingle,
the one with the fewest rarer shingles.  After that, only pairs that the groups
found so far leave apart are compared.  No link is lost that way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kestrel.llm.components import connected_components
from kestrel.llm.counters import count_cells
from kestrel.llm.staging import Staging, small_side
from kestrel.llm.words import shingle_sets, text_chunks

# Counters of the shingle frequencies that give the order.  Counts of rare
# shingles blur together as a corpus grows; frequent ones keep standing out.
FREQUENCY_BITS = 22
# Cells of the suffix filter.
CELLS = 64


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, doc: str = "doc_id",
                      text: str = "text", frequency_bits: int = FREQUENCY_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct runs of
    ``words`` words) and ``component_id``, the smallest id reachable over links.

    Two documents link when 100 x shared >= ``percent`` x all their shingles.  A
    text with fewer words is one shingle.  Texts without words, and NULL, have
    none and link with nothing.  Equal texts always link.  Rows that share an id
    count as one document; rows without one keep a NULL component.  An empty
    table gives no rows, and other columns are ignored.
    """
    staging = Staging(docs.sparkSession, "similar-documents")
    source = docs.select(F.col(doc).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    order = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(source, words, frequency_bits))
    profiles = staging.save(_profiles(source, order, words, percent, frequency_bits), "profiles")

    # Equal sets are represented by their smallest document.
    first = (profiles.filter("n > 0 and doc_id is not null").groupBy("digest")
             .agg(F.min("doc_id").alias("same_as"), F.max("doc_id").alias("last")).filter("same_as < last"))
    copies = staging.save(profiles.join(first, "digest").filter("doc_id > same_as")
                          .select("doc_id", "same_as").distinct(), "copies")
    single = profiles.filter("n > 0 and doc_id is not null").join(
        small_side(copies.select("doc_id").distinct()), "doc_id", "left_anti")

    index = single.select("doc_id", "n", F.posexplode("prefix").alias("position", "shingle"))
    # Ties between pivots are broken by a hash, so that shingles choose alike.
    rank = F.shiftleft(F.col("position").cast("long"), 32) + F.pmod(F.hash("doc_id"), F.lit(2**31 - 1))
    pivots = index.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("found"), F.min_by("doc_id", rank).alias("pivot"),
        F.min_by("n", rank).alias("pivot_n"), F.min(rank).alias("rank")).filter("found > 1")
    shared = staging.save(index.join(pivots, "shingle").select(
        "shingle", "doc_id", "n", "position", "pivot", "pivot_n",
        F.shiftright("rank", 32).cast("int").alias("pivot_position")), "shared")

    stars = shared.filter(F.col("doc_id") != F.col("pivot")).filter(_may_link(
        percent, F.col("n"), F.col("position"), F.col("pivot_n"), F.col("pivot_position")))
    tried = staging.save(_pairs(stars, F.col("doc_id"), F.col("pivot")), "stars")
    links = staging.save(_verified(tried, profiles, source, staging, "star", words, percent), "star-links")
    groups = connected_components(links, staging, "star-groups")

    rest = staging.save(_apart(shared, groups, percent).join(tried, ["a", "b"], "left_anti"), "rest")
    more = staging.save(_verified(rest, profiles, source, staging, "rest", words, percent), "rest-links")
    groups = connected_components(links.unionByName(more), staging, "groups")

    return (profiles.select("doc_id", F.col("n").alias("n_shingles"))
            .join(copies.groupBy("doc_id").agg(F.min("same_as").alias("same_as")), "doc_id", "left")
            .withColumn("node", F.coalesce("same_as", "doc_id")).join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")))


def shingle_frequencies(source: DataFrame, words: int, bits: int) -> np.ndarray:
    """In how many documents the shingles of each of ``2 ** bits`` hash cells occur."""
    shift = np.uint64(64 - bits)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, texts in text_chunks(batches):
            for found in shingle_sets(texts, words):
                yield (found >> shift).astype(np.int64)

    return count_cells(source, cells, 1 << bits).astype(np.float32)


def _profiles(source: DataFrame, order, words: int, percent: int, bits: int) -> DataFrame:
    """Per document: its number of shingles, a digest of their set, its prefix in
    rare-first order and its shingles per cell."""
    shift = np.uint64(64 - bits)
    names = ["doc_id", "n", "digest", "prefix", "cells"]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = order.value
        for keys, texts in text_chunks(batches):
            sizes, digests, prefixes, cells = [], [], [], []
            for found in shingle_sets(texts, words):
                n = len(found)
                sizes.append(n)
                digests.append(xxh3_128_digest(found.tobytes()))
                if n:
                    length = n - -(-percent * n // 100) + 1
                    prefixes.append(found[np.lexsort((found, frequency[found >> shift]))[:length]].view(np.int64))
                    cells.append(np.bincount((found % np.uint64(CELLS)).astype(np.int64), minlength=CELLS))
                else:
                    prefixes.append(np.zeros(0, np.int64))
                    cells.append(np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 _lists(prefixes, pa.int64()), _lists(cells, pa.int32())], names)

    return source.mapInArrow(profile, "doc_id long, n long, digest binary, prefix array<long>, cells array<int>")


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts or [np.zeros(0, np.int64)]), kind))


def _needed(percent: int, n: Column, m: Column) -> Column:
    """Shingles that sets of ``n`` and ``m`` must share to be similar enough."""
    return F.ceil(F.lit(percent) * (n + m) / F.lit(100 + percent) - F.lit(1e-9))


def _may_link(percent: int, n: Column, i: Column, m: Column, j: Column) -> Column:
    """Length and positional filter for sets of ``n`` and ``m`` shingles whose
    first common one is at ``i`` and ``j``.  Every pair that links passes at that
    shingle, though it may fail at later common ones."""
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * percent)
            & (F.least(n - i, m - j) >= _needed(percent, n, m)))


def _pairs(rows: DataFrame, a: Column, b: Column) -> DataFrame:
    return rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _apart(shared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that meet at a prefix shingle and may link but are not in one group.

    At each shingle, the members outside of the pivot's group are compared with
    all others; within the pivot's group, which holds most near copies, nothing is.
    """
    placed = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "shingle", "doc_id", "n", "position", F.coalesce("component", "doc_id").alias("group"))
    mixed = placed.groupBy("shingle").agg(
        F.min("group").alias("low"), F.max("group").alias("high"),
        F.min_by("group", "position").alias("main")).filter("low < high").select("shingle", "main")
    members = placed.join(mixed, "shingle")
    x, y = members.filter("group <> main").alias("x"), members.alias("y")
    once = (F.col("y.group") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id"))
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") != F.col("y.group")) & once
                 & _may_link(percent, F.col("x.n"), F.col("x.position"), F.col("y.n"), F.col("y.position")))
    return _pairs(met, F.col("x.doc_id"), F.col("y.doc_id"))


def _verified(pairs: DataFrame, profiles: DataFrame, source: DataFrame, staging: Staging, name: str,
              words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` that link, by the suffix filter and then their texts."""
    sides = [profiles.select(F.col("doc_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("cells").alias(f"cells_{k}"))
             for k in "ab"]
    possible = F.aggregate(F.zip_with("cells_a", "cells_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    left = staging.save(pairs.join(sides[0], "a").join(sides[1], "b")
                        .filter(possible >= _needed(percent, F.col("n_a"), F.col("n_b")))
                        .select("a", "b").distinct(), f"{name}-candidates")
    wanted = staging.save(left.select(F.col("a").alias("doc_id")).unionByName(
        left.select(F.col("b").alias("doc_id"))).distinct(), f"{name}-wanted")
    texts = source.join(small_side(wanted), "doc_id", "left_semi")
    both = (left.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "text_a", "b", "text_b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            last, last_set = None, None
            for i in range(batch.num_rows):  # one pair at a time, as texts may be long
                a, text_a, b, text_b = (c[i].as_py() for c in batch.columns)
                x = shingle_sets([text_a], words)[0]
                if last != (b, text_b):
                    last, last_set = (b, text_b), shingle_sets([text_b], words)[0]
                common = len(np.intersect1d(x, last_set, assume_unique=True))
                if 100 * common >= percent * (len(x) + len(last_set) - common):
                    found.append((a, b))
            columns = zip(*found) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    return both.mapInArrow(verify, "a long, b long")


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80, doc: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group of near
    duplicates (see :func:`similar_documents`); of rows that share an id, one."""
    staging = Staging(docs.sparkSession, "drop-similar")
    found = staging.save(similar_documents(docs, words, percent, doc, text), "groups")
    dropped = staging.save(found.filter("doc_id <> component_id").select(F.col("doc_id").alias(doc)).distinct(), "dropped")
    repeated = staging.save(found.filter("doc_id = component_id").groupBy("doc_id").count()
                            .filter("count > 1").select(F.col("doc_id").alias(doc)), "repeated")
    left = docs.join(small_side(dropped), doc, "left_anti")
    some = small_side(repeated)
    return left.join(some, doc, "left_anti").select(*docs.columns).unionByName(
        left.join(some, doc, "left_semi").select(*docs.columns).dropDuplicates([doc]))
