"""Delivered file versions: which version is current, and its data lines.

A client may deliver the same file name again as a corrected version that
replaces the earlier one. Versions of a file name are ordered by
``received_at`` and then ``file_id``; the last is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators.sizing import bounded_broadcast


def _version_window(descending: bool = False):
    order = [F.col("received_at"), F.col("file_id")]
    if descending:
        order = [c.desc() for c in order]
    return Window.partitionBy("file_name").orderBy(*order)


def ranked_versions(files: DataFrame) -> DataFrame:
    """File versions with ``version_no`` (1 = first delivered), ``is_current``
    and ``prev_file_id`` (the version it replaces, NULL for the first)."""
    asc = _version_window()
    return (files
            .withColumn("version_no", F.row_number().over(asc))
            .withColumn("prev_file_id", F.lag("file_id").over(asc))
            .withColumn("is_current", F.row_number().over(_version_window(True)) == 1))


def current_files(files: DataFrame) -> DataFrame:
    """The current version of every file name: one partial aggregate per name
    (the latest by received_at, then file_id), no sort of the versions."""
    latest = (files.groupBy("file_name")
              .agg(F.max_by("file_id", F.struct("received_at", "file_id")).alias("file_id")))
    return files.join(latest, ["file_name", "file_id"], "left_semi")


def first_files(files: DataFrame) -> DataFrame:
    """The first delivered version of every file name."""
    return ranked_versions(files).where("version_no = 1").drop("version_no", "prev_file_id",
                                                                "is_current")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header; line 1 is dropped by position whatever it holds."""
    return lines.where(F.col("line_no") > 1)


def content_of(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Data lines of the given file versions, with the file name attached.

    ``versions`` is file metadata (one row per file), joined by broadcast when
    its measured size allows, so the lines are never shuffled for it.
    """
    chosen = bounded_broadcast(versions.select("file_id", "file_name"))
    return (data_lines(lines)
            .join(chosen, "file_id")
            .select("client_code", "period", "file_name", "file_id", "line_no", "line",
                    "received_at"))


def current_content(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines of current versions: the input of every monthly load."""
    return content_of(lines, current_files(files))
