"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

# Unix day numbers of 0001-01-01 and 9999-12-31: the calendar years 1-9999.
FIRST_UNIX_DAY = -719162
LAST_UNIX_DAY = 2932896


def epoch_seconds_to_date(seconds: Column) -> Column:
    """UTC calendar date of whole epoch seconds; NULL outside years 1-9999.

    Millisecond epochs (13 digits) land beyond year 9999 and become NULL.
    """
    day = F.floor(seconds / F.lit(86400))
    in_range = day.between(FIRST_UNIX_DAY, LAST_UNIX_DAY)
    return F.when(in_range, F.date_from_unix_date(day.cast("int")))


def utc_date(col: Column, data_type: DataType) -> Column:
    """UTC calendar date of a timestamp column of either timestamp type."""
    if isinstance(data_type, TimestampNTZType):
        return col.cast("date")
    if isinstance(data_type, TimestampType):
        return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
    return col.cast("date")


def days_between(end_date: Column, start_date: Column) -> Column:
    """Signed calendar-day difference ``end - start``."""
    return F.datediff(end_date, start_date)


def epoch_micros(col: Column, data_type: DataType) -> Column:
    """Whole epoch microseconds of a timestamp, reading ``timestamp_ntz``
    values as UTC wall-clock time (independent of the session time zone)."""
    if isinstance(data_type, TimestampType):
        return F.unix_micros(col)
    day_micros = F.unix_date(col.cast("date")).cast("long") * F.lit(86_400_000_000)
    clock = (F.hour(col).cast("long") * F.lit(3_600_000_000)
             + F.minute(col).cast("long") * F.lit(60_000_000)
             + (F.date_part(F.lit("SECOND"), col) * F.lit(1_000_000)).cast("long"))
    return day_micros + clock


def timestamp_seconds(col: Column, data_type: DataType) -> Column:
    """Epoch seconds (double) of a timestamp column of either type."""
    return epoch_micros(col, data_type) / F.lit(1e6)


def utc_wall_clock(col: Column, session_time_zone: str) -> Column:
    """A ``timestamp`` (an instant) as ``timestamp_ntz`` holding its UTC wall
    clock, the convention of the input tables, whatever the session zone."""
    return F.convert_timezone(F.lit(session_time_zone), F.lit("UTC"), col.cast("timestamp_ntz"))
