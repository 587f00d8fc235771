"""Column expressions that clean, type and format feed fields.

Every expression is a native Spark ``Column``: it stays inside whole-stage
code generation and is safe on any input, returning NULL instead of raising,
so Catalyst may evaluate it in any order.
"""

from feedmart.functions.text import (ASCII_BLANKS, field, split_fields, strip_trailing_commas,
                                     trim_blanks)
from feedmart.functions.numbers import decimal_or_null, int_or_null, long_or_null
from feedmart.functions.dates import (EPOCH_MAX, EPOCH_MIN, date_or_null, days_between,
                                      epoch_to_local_date, month_start)
from feedmart.functions.formats import (customer_line, fact_line, java_double_text,
                                        mart_line, money_text)

__all__ = [
    "ASCII_BLANKS", "field", "split_fields", "strip_trailing_commas", "trim_blanks",
    "decimal_or_null", "int_or_null", "long_or_null",
    "EPOCH_MAX", "EPOCH_MIN", "date_or_null", "days_between", "epoch_to_local_date",
    "month_start", "customer_line", "fact_line", "java_double_text", "mart_line", "money_text",
]
