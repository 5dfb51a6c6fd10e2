"""Aggregation building blocks.

All of them are declarative ``groupBy().agg()`` plans, so Spark runs a
partial (map-side) aggregation before the shuffle and a hot key only costs
one partial row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numeric import round_exact


def mean_count_by(df: DataFrame, keys: list[str], value: str,
                  mean_name: str = "avg_rating", count_name: str = "total_ratings",
                  places: int | None = 2) -> DataFrame:
    """Keyed mean (rounded exactly to ``places``, unless None) and row count."""
    mean = F.avg(value)
    if places is not None:
        mean = round_exact(mean, places)
    return df.groupBy(*keys).agg(mean.alias(mean_name), F.count(F.lit(1)).alias(count_name))


def partial_sums(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per-key ``_sum`` and ``_n`` of ``value``: a mergeable pre-aggregate.

    Used to shrink a large fact table before it is joined, so a hot key
    (one very active user) reaches the join as a handful of rows.
    """
    return df.groupBy(*keys).agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_n"))


def mean_from_partials(sum_col: Column, n_col: Column) -> Column:
    """Mean from summed ``_sum`` / ``_n`` partials; NULL over no rows."""
    return F.try_divide(sum_col, n_col)


def mean_of_means(df: DataFrame, inner: list[str], outer: list[str], value: str,
                  name: str = "avg_rating", places: int | None = 2) -> DataFrame:
    """Two-level mean: the mean of ``value`` per inner group, then the
    unweighted mean of those means per outer group."""
    inner_means = df.groupBy(*inner, *[c for c in outer if c not in inner]).agg(
        F.avg(value).alias("_inner_mean"))
    mean = F.avg("_inner_mean")
    if places is not None:
        mean = round_exact(mean, places)
    return inner_means.groupBy(*outer).agg(mean.alias(name))


def conditional_means(df: DataFrame, keys: list[str], value: str,
                      conditions: Mapping[str, Column], places: int | None = 2) -> DataFrame:
    """Several filtered means side by side, one pass: ``avg(when(cond, value))``."""
    aggs = []
    for name, cond in conditions.items():
        mean = F.avg(F.when(cond, F.col(value)))
        if places is not None:
            mean = round_exact(mean, places)
        aggs.append(mean.alias(name))
    return df.groupBy(*keys).agg(*aggs)


def pivot_mean(df: DataFrame, keys: list[str], category: str, labels: Iterable[str],
               value: str, prefix: str = "avg_", places: int | None = 2) -> DataFrame:
    """Mean of ``value`` per category as fixed columns ``<prefix><label>``.

    The labels are given, so every column exists even when a category is
    empty, and Spark needs no extra pass to discover them.
    """
    labels = list(labels)
    pivoted = df.groupBy(*keys).pivot(category, labels).agg(F.avg(value))
    cols = [F.col(k) for k in keys]
    for label in labels:
        c = F.col(f"`{label}`")
        if places is not None:
            c = round_exact(c, places)
        cols.append(c.alias(f"{prefix}{label}"))
    return pivoted.select(*cols)


def count_by(df: DataFrame, keys: list[str], name: str = "total", col: str | None = None) -> DataFrame:
    """Row count per key, or the non-NULL count of ``col``."""
    counted = F.count(F.col(col)) if col else F.count(F.lit(1))
    return df.groupBy(*keys).agg(counted.alias(name))


def count_distinct_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One-row count of whole-row-distinct rows (NULLs compare equal)."""
    return df.distinct().agg(F.count(F.lit(1)).alias(name))


def count_distinct_values(df: DataFrame, col: str, name: str) -> DataFrame:
    """One-row exact count of distinct non-NULL values of ``col``."""
    return df.agg(F.count_distinct(F.col(col)).alias(name))


def validity_audit(df: DataFrame, valid: Column) -> DataFrame:
    """Rows before and after a filter: ``total, valid, rejected`` in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(valid).alias("valid"),
    ).withColumn("rejected", F.col("total") - F.col("valid"))


def labelled_counts(df: DataFrame, checks: Mapping[str, Column],
                    label: str = "check", count: str = "rows") -> DataFrame:
    """Count rows matching each named condition in one pass, one row per name.

    Zero counts are kept, since every name is a column of the single
    aggregate before it is unpivoted.
    """
    names = list(checks)
    wide = df.agg(*[F.count_if(checks[n]).alias(f"c{i}") for i, n in enumerate(names)])
    return unpivot_one_row(wide, names, label, count)


def unpivot_one_row(wide: DataFrame, names: list[str], label: str, count: str) -> DataFrame:
    """Turn a one-row frame with columns ``c0..cN`` into (label, count) rows."""
    pairs = F.array(*[
        F.struct(F.lit(n).alias(label), F.col(f"c{i}").cast("long").alias(count))
        for i, n in enumerate(names)
    ])
    return wide.select(F.inline(pairs))


def stage_counts(stages: Mapping[str, DataFrame], label: str = "stage",
                 count: str = "row_count") -> DataFrame:
    """Row count at each named stage of a pipeline, one row per stage."""
    return union_all(*[df.agg(F.count(F.lit(1)).cast("long").alias(count))
                       .select(F.lit(name).alias(label), F.col(count))
                       for name, df in stages.items()])


def distinct_count(col: str, relative_error: float | None = None) -> Column:
    """Distinct non-NULL values of ``col`` within a group, as a double.

    Exact by default: Spark plans it as a de-duplication of (group, value)
    pairs followed by a count, two shuffles of at most the distinct pairs.
    With ``relative_error`` a HyperLogLog++ sketch is used instead.  Spark's
    sketch keeps a dense array of 2^p registers per group (p = 14 at 1%,
    16 at 0.5%, i.e. 12-48 KB), so it only pays off for few groups with very
    many distinct values; for many groups the exact pairs are smaller.
    """
    if relative_error is None:
        return F.count_distinct(F.col(col)).cast("double")
    return F.approx_count_distinct(col, relative_error).cast("double")


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate DataFrames by column name, keeping duplicates (e.g. rating
    shards read separately); reading all shards in one scan is preferable
    when they share a format."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
