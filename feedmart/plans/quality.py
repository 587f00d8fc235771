"""Data-quality reports: repeated and colliding keys, region misses, drifting
attributes, negative measures, case variants and time-zone effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions import EPOCH_MAX, EPOCH_MIN, epoch_to_local_date, field, long_or_null, trim_blanks
from feedmart.operators.feeds import BRANCH, FIELDS, OUTLET
from feedmart.operators.sizing import bounded_broadcast
from feedmart.operators.star import staging_statistics
from feedmart.plans.base import current_staged, current_validated, delivered_months, tables
from feedmart.plans.sql_base import CURRENT_CTE, STAGED_CURRENT_WITH, gate_cte, int_sql, trim_sql
from feedmart.session import new_run_dir
from feedmart.sources.warehouse import Warehouse


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on more than one accepted line of one client-month, with the number
    of distinct (region, date, count, payment) tuples among them (NULL equal to
    NULL): 1 means exact repeats, more means conflicting lines."""
    staged = current_staged(tables(spark, folder))
    values = F.struct("region_id", "reg_date", "orders_cnt", "payment_sum")
    return (staged.groupBy("client_code", "period", "cust_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(values).alias("distinct_values"))
            .where(F.col("lines") > 1))


DUPLICATE_KEY_REPORT_SQL = STAGED_CURRENT_WITH + """
SELECT client_code, period, cust_id, count(*)::BIGINT AS lines,
  count(DISTINCT (region_id, reg_date, orders_cnt, payment_sum))::BIGINT AS distinct_values
FROM staged GROUP BY 1, 2, 3 HAVING count(*) > 1"""


def key_collision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Branch-format keys built from more than one (branch, client id) pair,
    such as 'A1' + '2' and 'A' + '12' (keys are joined without a separator)."""
    t = tables(spark, folder)
    f = F.col(FIELDS)
    branch, client_id = trim_blanks(field(f, 0)), trim_blanks(field(f, 1))
    accepted = current_validated(t).where(F.col("accepted") & (F.col("feed_format") == BRANCH.name))
    return (accepted.select("client_code", F.concat(branch, client_id).alias("cust_id"),
                            F.struct(branch.alias("b"), client_id.alias("c")).alias("pair"))
            .groupBy("client_code", "cust_id").agg(F.count_distinct("pair").alias("pairs"))
            .where(F.col("pairs") > 1))


KEY_COLLISION_REPORT_SQL = STAGED_CURRENT_WITH + f"""
SELECT client_code, cust_id, count(DISTINCT ({trim_sql('f[1]')}, {trim_sql('f[2]')}))::BIGINT AS pairs
FROM staged WHERE feed_format = 'branch' GROUP BY 1, 2
HAVING count(DISTINCT ({trim_sql('f[1]')}, {trim_sql('f[2]')})) > 1"""


def _region_misses(t) -> DataFrame:
    return (current_staged(t, extra=("region_key", "feed_format"))
            .where(F.col("region_id") == 0)
            .withColumnRenamed("region_key", "value"))


def region_miss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Region names (branch) and outlet codes (outlet) that fall to unknown
    region 0, trimmed only of characters up to U+0020, with their frequency."""
    t = tables(spark, folder)
    return (_region_misses(t).groupBy("client_code", "value")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("cust_id").alias("customers")))


REGION_MISS_REPORT_SQL = STAGED_CURRENT_WITH + f"""
SELECT client_code,
  CASE feed_format WHEN 'branch' THEN {trim_sql('f[3]')} ELSE {trim_sql('f[2]')} END AS value,
  count(*)::BIGINT AS lines, count(DISTINCT cust_id)::BIGINT AS customers
FROM staged WHERE region_id = 0 GROUP BY 1, 2"""


def normalise_region_name(c: F.Column) -> F.Column:
    """Lower case, 'ё' as 'е', no-break spaces as spaces, runs of spaces collapsed."""
    text = F.replace(F.replace(F.lower(c), F.lit("ё"), F.lit("е")), F.lit("\u00a0"), F.lit(" "))
    return F.regexp_replace(text, " +", " ")


def region_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For branch region names that miss the exact lookup, the list-of-values
    id whose normalised name equals the normalised value, if any. The lookup
    itself is left unchanged."""
    t = tables(spark, folder)
    misses = (_region_misses(t).where(F.col("feed_format") == BRANCH.name)
              .groupBy("client_code", "value").agg(F.count(F.lit(1)).alias("lines")))
    names = (t.regions.groupBy(normalise_region_name(F.col("region_name")).alias("norm"))
             .agg(F.min("region_id").alias("suggested_region_id")))
    return (misses.withColumn("norm", normalise_region_name(F.col("value")))
            .join(bounded_broadcast(names), "norm", "left")
            .select("client_code", "value", "lines", "suggested_region_id"))


def _norm_sql(x: str) -> str:
    return (f"regexp_replace(replace(replace(lower({x}), 'ё', 'е'), chr(160), ' '), ' +', ' ', 'g')")


REGION_NAME_SUGGESTIONS_SQL = STAGED_CURRENT_WITH + f""",
m AS (SELECT client_code, {trim_sql('f[3]')} AS value, count(*)::BIGINT AS lines
      FROM staged WHERE region_id = 0 AND feed_format = 'branch' GROUP BY 1, 2),
n AS (SELECT {_norm_sql('region_name')} AS norm, min(region_id) AS rid FROM region_lov GROUP BY 1)
SELECT m.client_code, m.value, m.lines, n.rid::INTEGER AS suggested_region_id
FROM m LEFT JOIN n ON n.norm = {_norm_sql('m.value')}"""


def customer_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Keys reported with more than one registration date or region across
    lines; the dimension keeps only the first loaded values."""
    staged = current_staged(tables(spark, folder))

    def values(column: str) -> F.Column:
        # A key has few dates, regions and months. Counting three columns' distinct values
        # would turn every line into three rows.
        return F.size(F.collect_set(column)).cast("bigint")

    return (staged.groupBy("client_code", "cust_id").agg(
                values("reg_date").alias("reg_dates"), values("region_id").alias("regions"),
                F.min("period").alias("first_period"), values("period").alias("periods"))
            .where((F.col("reg_dates") > 1) | (F.col("regions") > 1)))


CUSTOMER_ATTRIBUTE_DRIFT_SQL = STAGED_CURRENT_WITH + """
SELECT client_code, cust_id, count(DISTINCT reg_date)::BIGINT AS reg_dates,
  count(DISTINCT region_id)::BIGINT AS regions, min(period) AS first_period,
  count(DISTINCT period)::BIGINT AS periods
FROM staged GROUP BY 1, 2
HAVING count(DISTINCT reg_date) > 1 OR count(DISTINCT region_id) > 1"""


def negative_measure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines with a negative order count or payment (refunds or
    errors), which the gate lets through."""
    staged = current_staged(tables(spark, folder))
    return (staged.where((F.col("orders_cnt") < 0) | (F.col("payment_sum") < 0))
            .select("file_id", "line_no", "client_code", "period", "cust_id", "orders_cnt",
                    "payment_sum"))


NEGATIVE_MEASURE_REPORT_SQL = STAGED_CURRENT_WITH + """
SELECT file_id, line_no, client_code, period, cust_id, orders_cnt, payment_sum
FROM staged WHERE orders_cnt < 0 OR payment_sum < 0"""


def email_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Outlet e-mails written in several letter cases; each spelling is a
    separate customer because keys are case-sensitive."""
    staged = current_staged(tables(spark, folder), extra=("feed_format",))
    # Lower-casing whole text gives a capital sigma another letter at word ends.
    letters = F.array_join(F.transform(F.split("cust_id", ""), F.lower), "")
    lower = F.when(F.col("cust_id").contains("Σ"), letters).otherwise(F.lower("cust_id"))
    return (staged.where((F.col("feed_format") == OUTLET.name) & (F.col("cust_id") != ""))
            .groupBy("client_code", lower.alias("email_lower"))
            .agg(F.count_distinct("cust_id").alias("spellings"), F.count(F.lit(1)).alias("lines"))
            .where(F.col("spellings") > 1))


EMAIL_CASE_VARIANTS_SQL = STAGED_CURRENT_WITH + """
SELECT client_code, lower(cust_id) AS email_lower, count(DISTINCT cust_id)::BIGINT AS spellings,
  count(*)::BIGINT AS lines
FROM staged WHERE feed_format = 'outlet' AND cust_id <> ''
GROUP BY 1, 2 HAVING count(DISTINCT cust_id) > 1"""


def timezone_boundary_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted outlet lines whose registration date in the outlet zone differs
    from the UTC date of the same epoch."""
    t = tables(spark, folder)
    epoch = long_or_null(trim_blanks(field(F.col(FIELDS), 2)))
    accepted = current_validated(t).where(F.col("accepted") & (F.col("feed_format") == OUTLET.name))
    utc = F.timestamp_add("SECOND", F.when(epoch.between(EPOCH_MIN, EPOCH_MAX), epoch),
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("date")
    return (accepted.select("file_id", "line_no", "client_code", epoch.alias("epoch"),
                            utc.alias("utc_date"), epoch_to_local_date(epoch).alias("local_date"))
            .where(F.col("utc_date") != F.col("local_date")))


TIMEZONE_BOUNDARY_AUDIT_SQL = "WITH " + CURRENT_CTE + gate_cte("current_content") + f""",
e AS (SELECT file_id, line_no, client_code, {int_sql(trim_sql('f[3]'), 'BIGINT')} AS epoch
      FROM validated WHERE accepted AND feed_format = 'outlet')
SELECT file_id, line_no, client_code, epoch,
  CAST(timezone('UTC', to_timestamp(epoch)) AS DATE) AS utc_date,
  CAST(timezone('Europe/Moscow', to_timestamp(epoch)) AS DATE) AS local_date
FROM e WHERE CAST(timezone('UTC', to_timestamp(epoch)) AS DATE)
          <> CAST(timezone('Europe/Moscow', to_timestamp(epoch)) AS DATE)"""


def staging_stats(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Quality statistics of each client-month's staged rows, stored under the
    statistics area per client and period (each leaf replaced on rerun)."""
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "warehouse"))
    t = tables(spark, folder)
    wh.write_partitions(staging_statistics(current_staged(t)), "stats", delivered_months(t))
    stats = wh.read("stats")
    return stats.select("client_code", "period", *[c for c in stats.columns
                                                   if c not in ("client_code", "period")])


STAGING_STATS_SQL = STAGED_CURRENT_WITH + """
SELECT client_code, period, count(*)::BIGINT AS rows, count(DISTINCT cust_id)::BIGINT AS customers,
  count(*) FILTER (WHERE payment_sum IS NULL)::BIGINT AS null_payments,
  count(*) FILTER (WHERE region_id = 0)::BIGINT AS unknown_regions,
  count(*) FILTER (WHERE orders_cnt < 0)::BIGINT AS negative_counts,
  count(*) FILTER (WHERE payment_sum < 0)::BIGINT AS negative_payments,
  min(reg_date) AS min_reg_date, max(reg_date) AS max_reg_date,
  min(orders_cnt)::INTEGER AS min_orders, max(orders_cnt)::INTEGER AS max_orders,
  sum(orders_cnt)::BIGINT AS sum_orders, min(payment_sum) AS min_payment,
  max(payment_sum) AS max_payment, sum(payment_sum)::DOUBLE AS sum_payment
FROM staged GROUP BY 1, 2"""


def distribution_shift(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """How far each month's order counts and payments are distributed differently
    from the client's previous month with rows: the greatest difference of their
    cumulative shares (0 equal, 1 apart). Stored per client and period.

    Equal values are counted first. Shares then accumulate within ranges of values,
    on top of the totals of the ranges below, so no task sorts a whole month."""
    t = tables(spark, folder)
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "warehouse"))
    measures = F.explode(F.array(F.struct(F.lit("orders").alias("measure"), F.col("orders_cnt").cast("double").alias("x")),
                                 F.struct(F.lit("payment").alias("measure"), F.col("payment_sum").alias("x"))))
    counts = (current_staged(t).select("client_code", "period", measures.alias("m"))
              .groupBy("client_code", "period", "m.measure", "m.x").agg(F.count(F.lit(1)).alias("n"))
              .where("x is not null").checkpoint())
    months = (counts.select("client_code", "period").distinct()
              .withColumn("previous_period", F.lag("period").over(Window.partitionBy("client_code").orderBy("period")))
              .where("previous_period is not null"))
    zero, key = F.lit(0).cast("bigint"), ["client_code", "period", "previous_period", "measure"]
    own = counts.join(months, ["client_code", "period"]).select(*key, "x", F.col("n").alias("own"), zero.alias("prior"))
    prior = (counts.withColumnRenamed("period", "previous_period").join(months, ["client_code", "previous_period"])
             .select(*key, "x", zero.alias("own"), F.col("n").alias("prior")))
    values = (own.unionByName(prior).groupBy(*key, "x").agg(F.sum("own").alias("own"), F.sum("prior").alias("prior"))
              .withColumn("range", F.floor(F.col("x") / 100)).checkpoint())
    everything = Window.partitionBy(*key)
    below = everything.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*key, "range").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranges = values.groupBy(*key, "range").agg(F.sum("own").alias("o"), F.sum("prior").alias("p")).select(
        *key, "range", *[f(F.sum(c).over(w)).alias(c + name) for c in "op" for f, w, name in (
            (lambda x: F.coalesce(x, zero), below, "_below"), (lambda x: x, everything, "_all"))])
    share = lambda c, name: F.try_divide(F.col(f"{c}_below") + F.sum(name).over(upto), F.col(f"{c}_all"))
    gaps = values.join(ranges, [*key, "range"]).withColumn("gap", F.abs(share("o", "own") - share("p", "prior")))
    shifts = gaps.groupBy("client_code", "period", "previous_period").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("gap"))).alias(f"{m}_shift") for m in ("orders", "payment")])
    wh.write_partitions(shifts, "stats_shift", delivered_months(t))
    return wh.read("stats_shift").select("client_code", "period", "previous_period", "orders_shift", "payment_shift")


DISTRIBUTION_SHIFT_SQL = STAGED_CURRENT_WITH + """,
m AS (SELECT *, lag(period) OVER (PARTITION BY client_code ORDER BY period) AS pp
      FROM (SELECT DISTINCT client_code, period FROM staged)),
v AS (SELECT client_code, period, 'o' AS k, orders_cnt::DOUBLE AS x FROM staged
      UNION ALL SELECT client_code, period, 'p', payment_sum FROM staged WHERE payment_sum IS NOT NULL),
b AS (SELECT m.client_code, m.period, k, x, count(*) FILTER (v.period = m.period) AS a,
        count(*) FILTER (v.period = m.pp) AS b
      FROM m JOIN v ON v.client_code = m.client_code AND v.period IN (m.period, m.pp)
      WHERE pp IS NOT NULL GROUP BY ALL),
g AS (SELECT client_code, period, k, abs(sum(a) OVER w / nullif(sum(a) OVER e, 0) - sum(b) OVER w / nullif(sum(b) OVER e, 0)) AS gap
      FROM b WINDOW w AS (PARTITION BY client_code, period, k ORDER BY x), e AS (PARTITION BY client_code, period, k))
SELECT client_code, period, m.pp AS previous_period, max(gap) FILTER (k = 'o') AS orders_shift,
  max(gap) FILTER (k = 'p') AS payment_shift
FROM m JOIN g USING (client_code, period) GROUP BY ALL"""
