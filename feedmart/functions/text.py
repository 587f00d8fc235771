"""Splitting and trimming of comma-separated feed lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a plain "trim" strips in the feeds' rules.
# Tabs and carriage returns (CRLF files) are stripped; no-break spaces are not.
ASCII_BLANKS = "".join(chr(code) for code in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(ASCII_BLANKS))


def strip_trailing_commas(c: Column | str) -> Column:
    """Remove every comma at the end of the text."""
    return F.rtrim(_col(c), F.lit(","))


def split_fields(line: Column | str) -> Column:
    """Split a feed line into fields.

    The line is trimmed, trailing commas are dropped (so trailing empty fields
    vanish while inner empty fields stay), and the rest is split on every
    comma. There is no quoting: a quoted comma still splits. A blank line gives
    one empty field.
    """
    return F.split(strip_trailing_commas(trim_blanks(line)), ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(fields, index)
