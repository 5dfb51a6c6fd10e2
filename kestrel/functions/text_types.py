"""Which types a text value fits, and values in a wanted type.

The rules are stricter than Spark's casts, which trim white space, cut fractions and
accept many date formats: a value fits a type only if all of it is written that way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SECOND = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# The pattern of each type, and the type whose cast checks the value itself.
FORMS = {
    "int": (WHOLE, "int"),
    "bigint": (WHOLE, "bigint"),
    "double": (DECIMAL, "double"),
    "date": (DAY, "date"),
    "timestamp": (SECOND, "timestamp_ntz"),
    "boolean": (r"^(?i:true|false)\z", "boolean"),
}
# Inferred types, the narrowest first; every value is a string.
INFERRED = (*FORMS, "string")


def typed(value: Column, type_name: str) -> Column:
    """The value in a type of FORMS, or NULL if it does not fit; a string as it is."""
    if type_name == "string":
        return value
    pattern, cast = FORMS[type_name]
    return F.when(value.rlike(pattern), value.try_cast(cast))


def fitting_types(value: Column) -> Column:
    """A number with one bit for each type of INFERRED that the value fits.  A date
    alone is a timestamp too."""
    def bit(i: int, name: str) -> Column:
        fits = typed(value, name).isNotNull()
        if name == "timestamp":
            fits |= typed(value, "date").isNotNull()
        return F.when(fits, F.lit(1 << i)).otherwise(F.lit(0))

    return reduce(lambda a, b: a.bitwiseOR(b), [bit(i, name) for i, name in enumerate(INFERRED)])


def common_type(fitting: Column) -> Column:
    """The narrowest type among the values whose :func:`fitting_types` are given to
    ``bit_and``; ``string`` if there are none."""
    found = F.lit(INFERRED[-1])
    for i, name in reversed(list(enumerate(INFERRED[:-1]))):
        found = F.when(fitting.bitwiseAND(F.lit(1 << i)) != 0, name).otherwise(found)
    return found
