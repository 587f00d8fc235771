"""Calendar dates from feed text and epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, one- or two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
EPOCH_MIN = -62135596800
EPOCH_MAX = 253402214399
# Customer registration dates of outlet feeds are local to this zone.
OUTLET_TIME_ZONE = "Europe/Moscow"


def date_or_null(text: Column) -> Column:
    """A real calendar date written ``yyyy-M-d`` with a year from 0001, else NULL.

    The pattern guard keeps signed or five-digit years away from the parser,
    which would otherwise accept or even raise on them.
    """
    guarded = F.when(text.rlike(DATE_PATTERN) & ~text.startswith("0000"), text)
    return guarded.try_cast("date")


def epoch_to_local_date(seconds: Column, zone: str = OUTLET_TIME_ZONE) -> Column:
    """The calendar date in ``zone`` (with its historical offsets) of epoch seconds.

    Works on a zone-free timestamp, so the result does not depend on the
    session time zone. Seconds outside 0001..9999 give NULL.
    """
    in_range = F.when(seconds.between(EPOCH_MIN, EPOCH_MAX), seconds)
    utc = F.timestamp_add("SECOND", in_range, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc).cast("date")


def month_start(period: Column) -> Column:
    """The first day of a ``YYYY-MM`` period."""
    return F.to_date(F.concat(period, F.lit("-01")), "yyyy-MM-dd")


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``; negative when ``start`` is later."""
    return F.datediff(end, start)
