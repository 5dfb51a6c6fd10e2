"""Join building blocks.

No join here forces a broadcast: the planner (with adaptive execution) picks
broadcast or sort-merge from the measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | list[str],
                   how: str = "inner") -> DataFrame:
    """Many-to-one equi-join."""
    return fact.join(dim, on, how)


def join_with_fallback(fact: DataFrame, dim: DataFrame, on: str, label: str,
                       default: Column) -> DataFrame:
    """Left join keeping unmatched fact rows, labelling them with ``default``
    (also used when the dimension's label is NULL)."""
    joined = fact.join(dim.select(on, label), on, "left")
    return joined.withColumn(label, F.coalesce(F.col(label), default))
