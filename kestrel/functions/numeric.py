"""Numeric expressions: exact decimal rounding and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_exact(col: Column | str, places: int = 2) -> Column:
    """Round a double the way printing it with ``places`` decimals does.

    The exact binary value is rounded half-to-even, so 3.125 gives 3.12 and
    2.675 (stored as 2.67499...) gives 2.67.  ``round``/``bround`` work on the
    shortest decimal text instead and differ on such values; Java's decimal
    formatter works on the exact value.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = "0." + "0" * places if places > 0 else "0"
    return format_decimal(c, pattern).try_cast("double")


def format_decimal(col: Column, pattern: str = "0.00") -> Column:
    """Format with a Java decimal pattern (no grouping), exact half-to-even."""
    return F.call_function("format_number", col, F.lit(pattern))


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """``part / whole * 100`` rounded exactly; NULL when ``whole`` is 0."""
    return round_exact(F.try_divide(part.cast("double"), whole) * F.lit(100.0), places)
