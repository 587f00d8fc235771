"""Inputs shared by the jobs: current content, gated lines and staged rows."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.delivery import current_content
from feedmart.operators.feeds import STAGED_COLUMNS, stage, validate
from feedmart.session import kept
from feedmart.sources.tables import FeedTables

PERIOD_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def tables(spark: SparkSession, folder: str | FeedTables) -> FeedTables:
    """The tables of a folder; a :class:`FeedTables` passes through, so jobs
    accept either."""
    return folder if isinstance(folder, FeedTables) else FeedTables.load(spark, folder)


STAGED_EXTRAS = ("region_key", "feed_format")


def current_validated(t: FeedTables) -> DataFrame:
    """Every data line of current content, gated."""
    if t.validated is not None:
        return t.validated
    return validate(current_content(t.lines, t.files), t.clients)


def current_staged(t: FeedTables, extra: Sequence[str] = ()) -> DataFrame:
    """Every accepted line of current content, staged."""
    if t.staged is not None:
        return t.staged.select(*STAGED_COLUMNS, *extra)
    return stage(current_validated(t), t.regions, t.outlets, extra)


def materialise_current(spark: SparkSession, folder: str | FeedTables) -> FeedTables:
    """Gate and stage current content once and keep both results in the shared
    folder. Pass the returned tables instead of the
    folder to run many reports off one pass over the lines."""
    t = tables(spark, folder)
    validated = kept(validate(current_content(t.lines, t.files), t.clients))
    staged = kept(stage(validated, t.regions, t.outlets, STAGED_EXTRAS))
    return replace(t, validated=validated, staged=staged)


class LineCount:
    """Remembers the rows at a point of a job, to be counted; that reads no line's text."""

    def watch(self, rows: DataFrame) -> DataFrame:
        self.rows = rows
        return rows


def check_complete(received: LineCount, judged: LineCount) -> None:
    """Raise if the gate lost or repeated lines, as a client that is registered twice would
    make it do."""
    n, m = received.rows.count(), judged.rows.count()
    if n != m:
        raise ValueError(f"{n} lines were received, but {m} were accepted or rejected")


def delivered_months(t: FeedTables) -> list[tuple[str, str]]:
    """Every (client, period) that a file was delivered for, header-only files
    included: the leaves that a full rerun replaces or clears."""
    return [(r[0], r[1]) for r in t.files.select("client_code", "period").distinct().collect()]


def check_period(period: str) -> str:
    if not isinstance(period, str) or not re.fullmatch(PERIOD_PATTERN, period):
        raise ValueError(f"period must be YYYY-MM with a month 01-12, got {period!r}")
    return period


def check_client_code(client: str) -> str:
    if not isinstance(client, str) or not re.fullmatch(r"[A-Za-z0-9_-]+", client):
        raise ValueError(f"client code must be letters, digits, '_' or '-', got {client!r}")
    return client


def previous_period(period_col) -> F.Column:
    """The calendar month before a ``YYYY-MM`` period column, as text."""
    return F.date_format(F.add_months(F.to_date(F.concat(period_col, F.lit("-01"))), -1), "yyyy-MM")


def month_number(period) -> F.Column:
    """A running number of the calendar month of a YYYY-MM column."""
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int")


def months_between_periods(later, earlier) -> F.Column:
    """Whole calendar months from ``earlier`` to ``later`` (YYYY-MM columns)."""
    return month_number(later) - month_number(earlier)


def default_client_period(t: FeedTables) -> tuple[str, str]:
    """A default (client, period) for single-load jobs: the client with the most
    current data lines (smallest code on ties) and its latest period with
    current content."""
    content = current_content(t.lines, t.files)
    row = (content.groupBy("client_code").agg(F.count(F.lit(1)).alias("n"),
                                               F.max("period").alias("p"))
           .orderBy(F.col("n").desc(), "client_code").first())
    if row is None:
        raise ValueError("no current feed content")
    return row["client_code"], row["p"]
