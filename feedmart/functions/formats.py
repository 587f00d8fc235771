"""Header-less comma-separated text renderings of dimension, fact and mart rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text_or_null(c: Column) -> Column:
    # concat_ws would silently skip NULL fields and shift the later ones.
    return F.coalesce(c.cast("string"), F.lit("null"))


def java_double_text(c: Column) -> Column:
    """Shortest round-trip digits: ``13.1``, ``0.0``, ``1.0E7``, ``1.0E-4``."""
    return c.cast("string")


def money_text(c: Column) -> Column:
    """Exactly two decimals with a point, half up; NULL prints ``0.00``."""
    return F.format_string("%.2f", F.coalesce(c, F.lit(0.0)))


def customer_line(cust_id: Column, reg_date: Column, region_id: Column, sep: str = ",") -> Column:
    """``cust_id,yyyy-MM-dd,region_id``."""
    return F.concat_ws(sep, _text_or_null(cust_id),
                       _text_or_null(F.date_format(reg_date, "yyyy-MM-dd")),
                       _text_or_null(region_id))


def fact_line(cust_id: Column, orders_cnt: Column, payment_sum: Column, sep: str = ",") -> Column:
    """``cust_id,orders_cnt,payment`` with the payment as :func:`money_text`."""
    return F.concat_ws(sep, _text_or_null(cust_id), _text_or_null(orders_cnt),
                       money_text(payment_sum))


def mart_line(cust_id: Column, orders_cnt: Column, payment_sum: Column, days_old: Column,
              region_id: Column, sep: str = ",") -> Column:
    """``cust_id,orders_cnt,payment_sum,days_old,region_id``; NULL prints ``null``."""
    return F.concat_ws(sep, _text_or_null(cust_id), _text_or_null(orders_cnt),
                       _text_or_null(java_double_text(payment_sum)), _text_or_null(days_old),
                       _text_or_null(region_id))
