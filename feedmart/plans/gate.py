"""Delivery resolution, the quality gate and staging over all current content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions import trim_blanks
from feedmart.operators.delivery import content_of, current_content
from feedmart.operators.feeds import apply_rule, stage_columns, validate
from feedmart.operators.sizing import bounded_broadcast
from feedmart.plans.base import (
    LineCount, check_complete, current_staged, current_validated, delivered_months, tables)
from feedmart.plans.sql_base import CURRENT_CTE, STAGED_CURRENT_WITH, gate_cte, trim_sql
from feedmart.session import new_run_dir
from feedmart.sources.warehouse import Warehouse


def select_current_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of the current version of every delivered file, verbatim.

    The current version of a file name is the last one received (then the
    highest file id); line 1 is the header and is dropped by position.
    """
    t = tables(spark, folder)
    return current_content(t.lines, t.files).select(
        "client_code", "period", "file_name", "file_id", "line_no", "line")


SELECT_CURRENT_DELIVERY_SQL = "WITH " + CURRENT_CTE + """
SELECT client_code, period, file_name, file_id, line_no, line FROM current_content"""


def validate_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Accept or reject every current data line, naming the first failed rule."""
    t = tables(spark, folder)
    return current_validated(t).select("client_code", "period", "file_id", "line_no",
                                       "accepted", "failed_rule")


VALIDATE_FEED_SQL = "WITH " + CURRENT_CTE + gate_cte("current_content") + """
SELECT client_code, period, file_id, line_no, accepted, failed_rule FROM validated"""


def stage_current_content(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted current line in the staging schema: key, region id,
    registration date, order count and payment."""
    return current_staged(tables(spark, folder))


STAGE_CURRENT_CONTENT_SQL = STAGED_CURRENT_WITH + """
SELECT client_code, period, file_id, line_no, cust_id, region_id, reg_date, orders_cnt,
       payment_sum FROM staged"""


def quarantine_rejects(spark: SparkSession, folder: str,
                       warehouse: str | None = None) -> DataFrame:
    """Quarantine every rejected current line and return the stored rows.

    Each client-month's rejects are stored verbatim as text lines (carriage
    returns kept) under ``bad_data_text`` and, with file, line number and
    first failed rule, under ``bad_data``. Every delivered client-month gets
    its leaves replaced, so a rerun with no rejects, or no lines, clears them.

    The feed is gated once: the text lines are written from the rows just stored. The
    job raises if the gate judged more or fewer lines than were received.
    """
    t = tables(spark, folder)
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "warehouse"))
    months, received, judged = delivered_months(t), LineCount(), LineCount()
    validated = t.validated if t.validated is not None else judged.watch(
        validate(received.watch(current_content(t.lines, t.files)), t.clients))
    wh.write_partitions(validated.where(~F.col("accepted")).select(
        "client_code", "period", "file_id", "line_no", "line", "failed_rule"), "bad_data", months)
    if t.validated is None:
        check_complete(received, judged)
    stored = wh.read("bad_data")
    mine = bounded_broadcast(t.files.select("client_code", "period").distinct())
    wh.write_partitions(stored.join(mine, ["client_code", "period"], "left_semi")
                        .select("client_code", "period", F.col("line").alias("value")), "bad_data_text", months)
    return stored.select("client_code", "period", "file_id", "line_no", "line", "failed_rule")


QUARANTINE_REJECTS_SQL = "WITH " + CURRENT_CTE + gate_cte("current_content") + """
SELECT client_code, period, file_id, line_no, line, failed_rule FROM validated
WHERE NOT accepted"""


def reject_reasons_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per client, month and first failed rule, with their share
    of all data lines of that client-month."""
    v = current_validated(tables(spark, folder))
    counts = v.groupBy("client_code", "period", "failed_rule", "accepted").agg(
        F.count(F.lit(1)).alias("lines"))
    month = Window.partitionBy("client_code", "period")  # one row per rule and month
    return (counts.withColumn("share", F.col("lines") / F.sum("lines").over(month))
            .where(~F.col("accepted"))
            .select("client_code", "period", "failed_rule", "lines", "share"))


REJECT_REASONS_REPORT_SQL = "WITH " + CURRENT_CTE + gate_cte("current_content") + """
SELECT client_code, period, failed_rule, count(*)::BIGINT AS lines,
       count(*) / any_value(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY client_code, period) AS total FROM validated)
WHERE NOT accepted GROUP BY client_code, period, failed_rule"""


def default_custom_rule() -> Column:
    """A payment must be present and the order count not negative."""
    return F.col("payment_sum").isNotNull() & (F.col("orders_cnt") >= 0)


def custom_quality_rule(spark: SparkSession, folder: str, rule: Column | None = None,
                        rule_name: str = "custom") -> DataFrame:
    """Gate current content with a caller's extra rule over staged values,
    checked after the standard rules pass."""
    t = tables(spark, folder)
    staged_all = stage_columns(current_validated(t), t.regions, t.outlets)
    judged = apply_rule(staged_all, default_custom_rule() if rule is None else rule, rule_name)
    return judged.select("file_id", "line_no", "accepted", "failed_rule")


CUSTOM_QUALITY_RULE_SQL = STAGED_CURRENT_WITH + """
SELECT v.file_id, v.line_no,
  v.accepted AND coalesce(s.payment_sum IS NOT NULL AND s.orders_cnt >= 0, false) AS accepted,
  CASE WHEN NOT v.accepted THEN v.failed_rule
       WHEN coalesce(s.payment_sum IS NOT NULL AND s.orders_cnt >= 0, false) THEN NULL
       ELSE 'custom' END AS failed_rule
FROM validated v LEFT JOIN staged s ON s.file_id = v.file_id AND s.line_no = v.line_no"""


def file_gate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered file version (superseded and header-only ones too) with
    its data lines, accepted, rejected and blank line counts."""
    t = tables(spark, folder)
    judged = validate(content_of(t.lines, t.files), t.clients)
    counts = judged.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if(trim_blanks(F.col("line")) == "").alias("blank_lines"))
    zero = F.lit(0).cast("bigint")
    return (t.files.select("file_id", "file_name", "client_code", "period")
            .join(counts, "file_id", "left")
            .select("file_id", "file_name", "client_code", "period",
                    *[F.coalesce(c, zero).alias(c) for c in
                      ("data_lines", "accepted", "rejected", "blank_lines")]))


FILE_GATE_SUMMARY_SQL = """WITH all_content AS (
  SELECT l.client_code, l.period, l.file_id, l.line_no, l.line
  FROM feed_lines l WHERE l.line_no > 1
)""" + gate_cte("all_content") + f"""
SELECT ff.file_id, ff.file_name, ff.client_code, ff.period,
  count(v.file_id)::BIGINT AS data_lines,
  count(*) FILTER (WHERE v.accepted)::BIGINT AS accepted,
  count(*) FILTER (WHERE NOT v.accepted)::BIGINT AS rejected,
  count(*) FILTER (WHERE {trim_sql('v.line')} = '')::BIGINT AS blank_lines
FROM feed_files ff LEFT JOIN validated v ON v.file_id = ff.file_id
GROUP BY ff.file_id, ff.file_name, ff.client_code, ff.period"""
