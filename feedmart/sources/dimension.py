"""The stored customer dimension: text increments parsed into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.functions import date_or_null, field, int_or_null, trim_blanks

# Rows of the customer dimension as stored per client and period.
CUSTOMER_SCHEMA = T.StructType([
    T.StructField("cust_id", T.StringType()),
    T.StructField("reg_date", T.DateType()),
    T.StructField("region_id", T.IntegerType()),
])


def parse_stored_customers(increments: DataFrame) -> DataFrame:
    """Typed rows from ``cust_id,reg_date,region_id`` lines.

    Stored data is trusted: a line with another field count, a bad date or a
    non-integer region stops the job with an error instead of being skipped,
    because skipping would make that customer look new on the next load. The
    check sits on ``cust_id``, which every consumer reads, so column pruning
    cannot remove it. Fields are trimmed of characters up to U+0020; keys keep
    their case.
    """
    fields = F.split(F.col("line"), ",", -1)
    cust_id = trim_blanks(field(fields, 0))
    reg_date = date_or_null(trim_blanks(field(fields, 1)))
    region_id = int_or_null(trim_blanks(field(fields, 2)))
    bad = (F.size(fields) != 3) | reg_date.isNull() | region_id.isNull()
    message = F.concat(F.lit("unparseable stored customer line "), F.col("line_id").cast("string"),
                       F.lit(": "), F.col("line"))
    return increments.select(
        "line_id", "client_code", "period",
        F.when(bad, F.raise_error(message)).otherwise(cust_id).alias("cust_id"),
        reg_date.alias("reg_date"),
        region_id.alias("region_id"),
    )
