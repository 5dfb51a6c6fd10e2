"""Finding benchmark items inside long documents.

A document that contains enough of an item's shingles lacks only a few, so of any
set of more than those few it has at least one.  Each item is marked by so many of
its smallest shingle hashes, and the marks are looked up among all shingles of each
document, which misses no item, however long either text is.  Such pairs are
verified by the exact share of the item's shingles that the document contains.
Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import let, shingles
from kestrel.llm.staging import Staging, small_side

# Candidates (an id and an item's hashes each) that may be broadcast.
CANDIDATE_ROWS = 100_000


def find_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 80, doc: str = "doc_id",
               text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id, item_id, shared, n_shingles`` for each document that contains at
    least ``percent`` % of an item's distinct runs of ``words`` words.

    An item with fewer words is one run.  Items and documents without words
    match nothing, nor do those without an id.  Repeated rows give one result; an
    empty table on either side gives none.
    """
    staging = Staging(docs.sparkSession, "benchmark-items")
    named = items.select(F.col(item).alias("item_id"), F.array_distinct(shingles(F.col(item_text), words)).alias("set"))
    named = staging.save(named.filter("item_id is not null and size(set) > 0"), "items")
    # One more than an item's shingles that may be missing.
    enough = F.floor(F.size("set") * (100 - percent) / 100).cast("int") + 1
    marks = staging.save(named.select("item_id", F.explode(
        F.slice(F.array_sort("set"), F.lit(1), enough)).alias("value")).distinct(), "marks")

    source = docs.select(F.col(doc).alias("doc_id"), F.col(text).alias("_text")).filter("doc_id is not null")
    met = (source.select("doc_id", F.explode(shingles(F.col("_text"), words)).alias("value"))
           .join(small_side(marks), "value").select("doc_id", "item_id").distinct())
    candidates = staging.save(
        met.join(named.select("item_id", "set"), "item_id").distinct()
        .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "set")).alias("items")), "candidates")

    # Each document is hashed once for all its candidates.
    shares = let(shingles(F.col("_text"), words), lambda run: F.transform("items", lambda i: F.struct(
        i["item_id"].alias("item_id"), F.size(F.array_intersect(i["set"], run)).alias("shared"),
        F.size(i["set"]).alias("n_shingles"))))
    checked = source.join(small_side(candidates, CANDIDATE_ROWS), "doc_id").select("doc_id", F.inline(shares))
    return checked.filter(F.col("shared") * 100 >= F.col("n_shingles") * percent).distinct()


def drop_contaminated(docs: DataFrame, items: DataFrame, doc: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that contain no item (see :func:`find_items`)."""
    staging = Staging(docs.sparkSession, "decontamination")
    found = staging.save(find_items(docs, items, doc=doc, **options)
                         .select(F.col("doc_id").alias(doc)).distinct(), "found")
    return docs.join(small_side(found), doc, "left_anti").select(*docs.columns)
