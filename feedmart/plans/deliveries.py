"""Reports on delivered files: missing, late, corrected, duplicated and sampled lines."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions import trim_blanks
from feedmart.operators.delivery import current_files, data_lines, ranked_versions
from feedmart.operators.feeds import FORMATS
from feedmart.operators.sizing import bounded_broadcast
from feedmart.plans.base import tables
from feedmart.plans.sql_base import CURRENT_CTE, VERSIONS_CTE, gate_cte, trim_sql


def missing_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a live client sent no file at all.

    A client's months run from its first period to its last one, or to the
    latest period of any delivered file when it is still sending. Header-only
    versions count as delivered.
    """
    return missing_deliveries_frame(tables(spark, folder))


MISSING_DELIVERIES_SQL = """
WITH bounds AS (
  SELECT c.client_code, c.first_period,
         coalesce(c.last_period, (SELECT max(period) FROM feed_files)) AS last_p
  FROM feed_clients c),
months AS (
  SELECT client_code, strftime(m, '%Y-%m') AS period
  FROM bounds, LATERAL (SELECT unnest(generate_series(CAST(first_period || '-01' AS DATE),
                                  CAST(last_p || '-01' AS DATE), INTERVAL 1 MONTH)) AS m))
SELECT client_code, period FROM months
WHERE NOT EXISTS (SELECT 1 FROM feed_files f
                  WHERE f.client_code = months.client_code AND f.period = months.period)"""


def late_deliveries(spark: SparkSession, folder: str, days: int = 15) -> DataFrame:
    """File versions received more than ``days`` days after their month ended.

    The month ends at 00:00 UTC on the first day of the next month;
    ``days_late`` is rounded down. Corrections are flagged.
    """
    t = tables(spark, folder)
    month_end = F.add_months(F.to_date(F.concat("period", F.lit("-01"))), 1)
    seconds_late = F.unix_seconds("received_at") - F.unix_date(month_end).cast("bigint") * 86400
    return (ranked_versions(t.files)
            .select("file_id", "file_name", "client_code", "period",
                    F.floor(seconds_late / 86400).cast("int").alias("days_late"),
                    (F.col("version_no") > 1).alias("is_correction"))
            .where(F.col("days_late") > days))


LATE_DELIVERIES_SQL = "WITH " + VERSIONS_CTE + """
SELECT file_id, file_name, client_code, period, days_late, is_correction FROM (
  SELECT file_id, file_name, client_code, period,
    CAST(floor((epoch(received_at) - epoch(CAST(CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH
         AS TIMESTAMP))) / 86400) AS INTEGER) AS days_late,
    version_no > 1 AS is_correction
  FROM versions) WHERE days_late > 15"""


def delivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Lines each corrected version added or removed against the version it
    replaces, compared as multisets of exact text."""
    t = tables(spark, folder)
    pairs = (ranked_versions(t.files).where(F.col("prev_file_id").isNotNull())
             .select("file_id", "prev_file_id", "file_name"))
    pairs = bounded_broadcast(pairs)
    involved = bounded_broadcast(
        pairs.select("file_id").union(pairs.select(F.col("prev_file_id").alias("file_id")))
        .distinct())
    counts = (data_lines(t.lines).join(involved, "file_id", "left_semi")
              .groupBy("file_id", "line").agg(F.count(F.lit(1)).alias("n")))
    new = pairs.join(counts, "file_id").select("file_id", "file_name", "line",
                                               F.col("n").alias("n_new"))
    old = (pairs.join(counts.withColumnRenamed("file_id", "prev_file_id"), "prev_file_id")
           .select("file_id", "file_name", "line", F.col("n").alias("n_old")))
    diff = (new.join(old, ["file_id", "file_name", "line"], "full")
            .select("file_id", "file_name", "line",
                    (F.coalesce("n_new", F.lit(0)) - F.coalesce("n_old", F.lit(0))).alias("d"))
            .where("d <> 0"))
    return diff.select("file_id", "file_name", "line",
                       F.when(F.col("d") > 0, "added").otherwise("removed").alias("change"),
                       F.abs("d").cast("bigint").alias("n"))


DELIVERY_DIFF_SQL = """
WITH v AS (
  SELECT file_id, file_name,
    lag(file_id) OVER (PARTITION BY file_name ORDER BY received_at, file_id) AS prev_id
  FROM feed_files),
c AS (SELECT file_id, line, count(*) AS n FROM feed_lines WHERE line_no > 1 GROUP BY 1, 2),
sides AS (
  SELECT v.file_id, v.file_name, c.line, c.n AS d FROM v JOIN c ON c.file_id = v.file_id
  WHERE v.prev_id IS NOT NULL
  UNION ALL
  SELECT v.file_id, v.file_name, c.line, -c.n AS d FROM v JOIN c ON c.file_id = v.prev_id),
d AS (SELECT file_id, file_name, line, sum(d) AS d FROM sides GROUP BY 1, 2, 3)
SELECT file_id, file_name, line, CASE WHEN d > 0 THEN 'added' ELSE 'removed' END AS change,
       abs(d)::BIGINT AS n
FROM d WHERE d <> 0"""


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Identical data lines (exact text, untrimmed) repeated within one file version."""
    t = tables(spark, folder)
    return (data_lines(t.lines).groupBy("file_id", "line")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line_no"))
            .where(F.col("occurrences") > 1))


EXACT_DUPLICATE_LINES_SQL = """
SELECT file_id, line, count(*)::BIGINT AS occurrences, min(line_no)::INTEGER AS first_line_no
FROM feed_lines WHERE line_no > 1 GROUP BY file_id, line HAVING count(*) > 1"""


def repeated_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Header lines found after line 1 (concatenated exports). They stay data
    lines and are quarantined by the gate; this report locates them."""
    t = tables(spark, folder)
    headers = spark.createDataFrame([(f.name, f.header) for f in FORMATS.values()],
                                    "feed_format string, header string")
    formats = t.clients.select("client_code", "feed_format").join(F.broadcast(headers),
                                                                  "feed_format")
    unmarked = trim_blanks(F.regexp_replace("line", "^\\x{FEFF}", ""))
    return (data_lines(t.lines).join(bounded_broadcast(formats), "client_code")
            .where(unmarked == F.col("header"))
            .select("file_id", "line_no", "client_code", "period"))


REPEATED_HEADER_LINES_SQL = f"""
SELECT l.file_id, l.line_no, l.client_code, l.period
FROM feed_lines l JOIN feed_clients c ON c.client_code = l.client_code
WHERE l.line_no > 1 AND {trim_sql("regexp_replace(l.line, '^' || chr(65279), '')")} =
  CASE c.feed_format
    WHEN 'branch' THEN 'branch,client_id,region,first_purchase,orders_count,payment_sum'
    WHEN 'outlet' THEN 'email,filial_id,reg_timestamp,orders_last_month,payment_sum' END"""


def qa_sample_per_file(spark: SparkSession, folder: str, per_file: int = 20,
                       seed: int | None = None) -> DataFrame:
    """Up to ``per_file`` data lines of every current file version, drawn at
    random without replacement for manual review.

    Each line gets a hash of (file, line, seed) as its random sort key, so a
    retried task draws the same lines; the top-k per file is limited on the
    map side before the shuffle.
    """
    from pyspark.sql import Window
    t = tables(spark, folder)
    seed = random.randrange(1 << 30) if seed is None else seed
    current = bounded_broadcast(current_files(t.files).select("file_id"))
    key = F.xxhash64("file_id", "line_no", F.lit(seed))
    w = Window.partitionBy("file_id").orderBy(key, "line_no")
    return (data_lines(t.lines).join(current, "file_id", "left_semi")
            .withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") <= per_file)
            .select("file_id", "line_no", "line"))


def client_delivery_scorecard(spark: SparkSession, folder: str, late_days: int = 15) -> DataFrame:
    """Per client and calendar quarter: months expected, delivered, delivered
    late (first version of any of its files more than ``late_days`` days after the month ended)
    and corrected (some file name delivered again), with the current data
    lines, rejected lines and reject rate. For account reviews with each
    client."""
    from feedmart.operators.feeds import validate
    from feedmart.operators.delivery import current_content
    t = tables(spark, folder)
    expected = missing_deliveries_frame(t, all_months=True)
    versions = ranked_versions(t.files)
    month_end = F.add_months(F.to_date(F.concat("period", F.lit("-01"))), 1)
    late_by = F.unix_seconds("received_at") - F.unix_date(month_end).cast("bigint") * 86400
    per_month = versions.groupBy("client_code", "period").agg(
        F.max(F.when(F.col("version_no") == 1, late_by)).alias("first_late_s"),
        F.max(F.col("version_no")).alias("max_version"))
    gated = validate(current_content(t.lines, t.files), t.clients).groupBy("client_code", "period") \
        .agg(F.count(F.lit(1)).alias("data_lines"), F.count_if(~F.col("accepted")).alias("rejected"))
    quarter = F.concat(F.substring("period", 1, 4), F.lit("-Q"),
                       ((F.substring("period", 6, 2).cast("int") + 2) / 3).cast("int").cast("string"))
    zero = F.lit(0).cast("bigint")
    return (expected.join(per_month, ["client_code", "period"], "left")
            .join(gated, ["client_code", "period"], "left")
            .groupBy("client_code", quarter.alias("quarter")).agg(
                F.count(F.lit(1)).alias("expected_months"),
                F.count_if(F.col("max_version").isNotNull()).alias("delivered_months"),
                F.count_if(F.floor(F.col("first_late_s") / 86400) > late_days).alias("late_months"),
                F.count_if(F.col("max_version") > 1).alias("corrected_months"),
                F.coalesce(F.sum("data_lines"), zero).alias("data_lines"),
                F.coalesce(F.sum("rejected"), zero).alias("rejected_lines"))
            .withColumn("reject_rate", F.when(F.col("data_lines") > 0,
                                              F.col("rejected_lines") / F.col("data_lines"))))


def missing_deliveries_frame(t, all_months: bool = False) -> DataFrame:
    """Each client's months from its first to its last period (or the latest
    delivered period overall); with ``all_months`` False, only those without
    any file version."""
    latest = t.files.agg(F.max("period").alias("latest"))
    first = F.to_date(F.concat("first_period", F.lit("-01")))
    last = F.to_date(F.concat(F.coalesce("last_period", "latest"), F.lit("-01")))
    # A client registered for a later month than any delivered one has none yet.
    span = F.when(first <= last, F.sequence(first, F.greatest(first, last), F.expr("INTERVAL 1 MONTH")))
    months = (t.clients.crossJoin(latest)  # one-row side: the latest period overall
              .select("client_code", F.explode(span).alias("month"))
              .select("client_code", F.date_format("month", "yyyy-MM").alias("period")))
    if all_months:
        return months
    delivered = t.files.select("client_code", "period").distinct()
    return months.join(delivered, ["client_code", "period"], "left_anti")


CLIENT_DELIVERY_SCORECARD_SQL = "WITH " + CURRENT_CTE + gate_cte("current_content") + """,
bounds AS (
  SELECT c.client_code, c.first_period,
         coalesce(c.last_period, (SELECT max(period) FROM feed_files)) AS last_p
  FROM feed_clients c),
months AS (
  SELECT client_code, strftime(m, '%Y-%m') AS period
  FROM bounds, LATERAL (SELECT unnest(generate_series(CAST(first_period || '-01' AS DATE),
                                  CAST(last_p || '-01' AS DATE), INTERVAL 1 MONTH)) AS m)),
pm AS (
  SELECT client_code, period,
    max(epoch(received_at) - epoch(CAST(CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH
        AS TIMESTAMP))) FILTER (WHERE vn = 1) AS first_late_s,
    max(vn) AS max_version
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY received_at, file_id) AS vn
        FROM feed_files) GROUP BY 1, 2),
g AS (SELECT client_code, period, count(*) AS data_lines,
        count(*) FILTER (WHERE NOT accepted) AS rejected FROM validated GROUP BY 1, 2),
j AS (
  SELECT m.client_code,
    substr(m.period, 1, 4) || '-Q' || CAST((CAST(substr(m.period, 6, 2) AS INTEGER) + 2) // 3 AS VARCHAR)
      AS quarter,
    pm.first_late_s, pm.max_version, g.data_lines, g.rejected
  FROM months m LEFT JOIN pm USING (client_code, period) LEFT JOIN g USING (client_code, period))
SELECT client_code, quarter, count(*)::BIGINT AS expected_months,
  count(*) FILTER (WHERE max_version IS NOT NULL)::BIGINT AS delivered_months,
  count(*) FILTER (WHERE floor(first_late_s / 86400) > 15)::BIGINT AS late_months,
  count(*) FILTER (WHERE max_version > 1)::BIGINT AS corrected_months,
  coalesce(sum(data_lines), 0)::BIGINT AS data_lines,
  coalesce(sum(rejected), 0)::BIGINT AS rejected_lines,
  CASE WHEN coalesce(sum(data_lines), 0) > 0 THEN sum(rejected) / sum(data_lines) END AS reject_rate
FROM j GROUP BY 1, 2"""
