"""Word rules as Spark column expressions, for operators without Python code.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text; none for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def count_of(text: Column, characters: str) -> Column:
    """How many of a text's characters are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used and
    wherever the optimizer moves the expression."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def runs(hashes: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` elements in order; none if there are fewer.

    Runs of twice the length are made of two neighbouring ones."""
    def longer(found: Column, have: int) -> Column:
        if have == n:
            return F.slice(found, F.lit(1), F.greatest(F.size(hashes) - (n - 1), F.lit(0)))
        step = min(have, n - have)
        return let(F.transform(found, lambda h, i: F.xxhash64(h, F.get(found, i + step))), lambda f: longer(f, have + step))

    return longer(hashes, 1)


def shingles(text: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words in order, A-Z counting as a-z; one of the
    whole text if it has fewer words, none without words."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)
    return let(F.transform(words(lowered), lambda w: F.xxhash64(w)), lambda hashes: F.when(
        F.size(hashes).between(1, n - 1), F.array(F.xxhash64(hashes))).otherwise(runs(hashes, n)))
