"""Text to number conversions that return NULL for anything invalid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign, then ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def int_or_null(text: Column) -> Column:
    """A 32-bit integer, or NULL for fractions, overflow, other digits or junk."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def long_or_null(text: Column) -> Column:
    """A 64-bit integer, or NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def decimal_or_null(text: Column) -> Column:
    """A double read from decimal text; ``n/a``, ``NaN`` or ``1,5`` give NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
