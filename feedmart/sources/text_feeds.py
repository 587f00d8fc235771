"""Delivered feed files read straight from text.

Clients deliver plain comma-separated files. Reading them with
``spark.read.text`` keeps every line verbatim (blank lines, quotes and
carriage returns included); a CSV reader would drop or alter some. Lines are
numbered within their file so that line 1, the header, can be dropped by
position and every line keeps a stable identity.

Numbering is exact without a sort of whole files: each row's position
inside its input split comes from ``monotonically_increasing_id`` (split
number in the upper bits, position in the lower 33 bits). A small per-file,
per-split count table gives each split's starting line, and is joined back
by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.operators.sizing import bounded_broadcast

_LOW_BITS = (1 << 33) - 1


def read_feed_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files as (file_path, line_no, line), ``line_no`` from 1."""
    # Split on LF only, so the carriage return of CRLF files stays in the line.
    raw = (spark.read.option("lineSep", "\n").text(paths)
           .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"),
                   F.monotonically_increasing_id().alias("_id")))
    raw = raw.select("file_path", "line", F.shiftright("_id", 33).alias("_split"),
                     (F.col("_id").bitwiseAND(F.lit(_LOW_BITS))).alias("_pos"))
    per_split = raw.groupBy("file_path", "_split").agg(F.min("_pos").alias("_first"),
                                                      F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_split") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (raw.join(bounded_broadcast(offsets.select("file_path", "_split", "_first", "_offset")),
                     ["file_path", "_split"])
            .select("file_path",
                    (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
                    "line"))


def feed_lines_from_text(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Feed lines in the shape of the ``feed_lines`` table from delivered text
    files. ``files`` lists (file_path, file_id, client_code, period,
    received_at), one row per delivered file version."""
    paths = [r[0] for r in files.select("file_path").distinct().collect()]
    lines = read_feed_text(spark, paths)
    # Spark reports each file as its fully qualified path; qualify the given
    # paths the same way before matching them.
    qualified = spark.createDataFrame([(p, _qualify(spark, p)) for p in paths],
                                      "given string, file_path string")
    meta = bounded_broadcast(
        files.select(F.col("file_path").alias("given"), "file_id", "client_code", "period",
                     "received_at").join(qualified, "given").drop("given"))
    return (lines.join(meta, "file_path")
            .select(F.xxhash64("file_id", "line_no").alias("line_id"), "file_id", "client_code",
                    "period", "line_no", "line", "received_at"))


def _qualify(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()
