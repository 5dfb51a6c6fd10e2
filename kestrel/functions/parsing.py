"""Parsing of rating text lines and review scores as Spark expressions.

A rating line is ``user,movie,rating,epoch_seconds``.  Surrounding white
space (space, tab, CR, LF) is stripped first, then the line is split on
commas; fields past the fourth are ignored.  Whole numbers are an optional
minus and ASCII digits that fit a long; a rating is a whole number or
``digits.digits``.  All work stays in JVM expressions (regex, split, cast),
so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The white space stripped around lines and scores: space, tab, CR, LF.
EDGE_SPACE = " \t\r\n"
WHOLE = r"^-?[0-9]+\z"
DECIMAL = r"^[0-9]+\.[0-9]+\z"

# Parse outcomes of a rating line, in the order they are checked.
REJECT_REASONS = ("blank", "too_few_fields", "bad_user", "bad_movie", "bad_rating", "bad_epoch")
OUTCOMES = REJECT_REASONS + ("ok",)


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing space, tab, CR and LF."""
    return F.btrim(col, F.lit(EDGE_SPACE))


def whole_number(field: Column) -> Column:
    """The field as a long when it is ``-?[0-9]+`` and fits; else NULL."""
    return F.when(field.rlike(WHOLE), field.try_cast("long"))


def rating_number(field: Column) -> Column:
    """The field as a double when it is a whole number or ``digits.digits``."""
    whole = whole_number(field)
    return (F.when(whole.isNotNull(), whole.cast("double"))
            .when(field.rlike(DECIMAL), field.try_cast("double")))


def parse_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed fields and a parse outcome to a DataFrame of rating lines.

    Adds ``user_id``, ``movie_id`` (long), ``rating`` (double), ``rated_at``
    (long epoch seconds), each NULL when its field is missing or malformed,
    ``n_fields`` and ``outcome`` (the first failing reason, or ``ok``).
    Callers filter on the fields they need: e.g. the per-movie means use
    every line whose movie and rating parse.

    The fields are produced by a generator (``inline`` of a one-element
    array).  Filters on generated columns stay above the generator, so the
    optimizer cannot copy the strip/split/regex expressions into each pushed
    predicate: every line is stripped and split exactly once.
    """
    text = strip_edges(F.col(line_col))
    staged = lines.withColumns({"_text": text, "_parts": F.split(text, ",", -1)})
    parts = F.col("_parts")
    fields = F.struct(
        whole_number(F.get(parts, 0)).alias("user_id"),
        whole_number(F.get(parts, 1)).alias("movie_id"),
        rating_number(F.get(parts, 2)).alias("rating"),
        whole_number(F.get(parts, 3)).alias("rated_at"),
        F.when(F.col("_text") == "", F.lit(0)).otherwise(F.size(parts)).alias("n_fields"),
    )
    parsed = staged.select(*[F.col(f"`{c}`") for c in lines.columns], F.inline(F.array(fields)))
    outcome = (F.when(F.col("n_fields") == 0, F.lit("blank"))
               .when(F.col("n_fields") < 4, F.lit("too_few_fields"))
               .when(F.col("user_id").isNull(), F.lit("bad_user"))
               .when(F.col("movie_id").isNull(), F.lit("bad_movie"))
               .when(F.col("rating").isNull(), F.lit("bad_rating"))
               .when(F.col("rated_at").isNull(), F.lit("bad_epoch"))
               .otherwise(F.lit("ok")))
    return parsed.withColumn("outcome", outcome)


def valid_score(raw: Column, lo: int = 1, hi: int = 5) -> Column:
    """Integer review score when the stripped text is ``[+-]?digits`` in lo..hi.

    Anything else (NULL, empty, ``4.5``, ``3.0``, ``five``) gives NULL.
    """
    text = strip_edges(raw)
    value = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))
    return F.when(value.between(lo, hi), value.cast("int"))


def require_fields(df: DataFrame, required: list[str], mode: str = "drop",
                   min_fields: int | None = None) -> DataFrame:
    """Keep rows whose ``required`` columns are non-NULL (and, with
    ``min_fields``, whose ``n_fields`` reaches it).

    ``mode="drop"`` silently drops the other rows; ``mode="fail"`` makes the
    job fail on the first such row (``raise_error``), for pipelines that must
    not run on malformed input.
    """
    ok = F.lit(True)
    for name in required:
        ok = ok & F.col(name).isNotNull()
    if min_fields is not None:
        ok = ok & (F.col("n_fields") >= min_fields)
    if mode == "drop":
        return df.filter(ok)
    if mode == "fail":
        failure = F.raise_error(F.lit(f"malformed row: missing one of {required}"))
        return df.filter(F.when(ok, F.lit(True)).otherwise(failure.cast("boolean")))
    raise ValueError("mode must be 'drop' or 'fail'")
