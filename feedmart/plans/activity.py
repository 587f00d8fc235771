"""Customer activity reports over staged current content.

A customer is a (client_code, cust_id) pair compared exactly and
case-sensitively; the empty key '' is a key like any other. A customer is
active in a period when it has a staged row there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.operators.feeds import stage_columns
from feedmart.operators.sizing import bounded_broadcast
from feedmart.plans.base import (current_staged, current_validated, months_between_periods, 
                                 previous_period, tables)
from feedmart.plans.sql_base import STAGED_CURRENT_WITH, SNAPSHOT_CTE
from feedmart.session import kept



def _payment_total(col: str = "payment_sum") -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0.0))


def _active(staged: DataFrame) -> DataFrame:
    """Distinct (client_code, period, cust_id) activity."""
    return staged.select("client_code", "period", "cust_id").distinct()


def _client_periods(staged: DataFrame) -> DataFrame:
    """(client_code, period) pairs with staged rows: at most clients x months."""
    return staged.select("client_code", "period").distinct()


def monthly_client_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and month: lines received, accepted and rejected, active
    customers, orders and payments, in one pass over the gated lines."""
    t = tables(spark, folder)
    judged = stage_columns(current_validated(t), t.regions, t.outlets)
    ok = F.col("accepted")
    return judged.groupBy("client_code", "period").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(ok).alias("accepted_lines"),
        F.count_if(~ok).alias("rejected_lines"),
        F.count_distinct(F.when(ok, F.col("cust_id"))).alias("active_customers"),
        F.coalesce(F.sum(F.when(ok, F.col("orders_cnt").cast("bigint"))),
                   F.lit(0).cast("bigint")).alias("orders_total"),
        F.coalesce(F.sum(F.when(ok, F.col("payment_sum"))), F.lit(0.0)).alias("payment_total"),
        F.count_if(ok & F.col("payment_sum").isNull()).alias("null_payments"))


MONTHLY_CLIENT_KPIS_SQL = STAGED_CURRENT_WITH + """
SELECT v.client_code, v.period, count(*)::BIGINT AS data_lines,
  count(*) FILTER (WHERE v.accepted)::BIGINT AS accepted_lines,
  count(*) FILTER (WHERE NOT v.accepted)::BIGINT AS rejected_lines,
  count(DISTINCT s.cust_id)::BIGINT AS active_customers,
  coalesce(sum(s.orders_cnt), 0)::BIGINT AS orders_total,
  coalesce(sum(s.payment_sum), 0.0)::DOUBLE AS payment_total,
  count(*) FILTER (WHERE v.accepted AND s.payment_sum IS NULL)::BIGINT AS null_payments
FROM validated v LEFT JOIN staged s ON s.file_id = v.file_id AND s.line_no = v.line_no
GROUP BY v.client_code, v.period"""


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the customers first active in a month (the cohort), how many are
    active in each later month in which the client has staged rows.

    The cohort of each key comes from a window over the key's active months
    (one row per key and month, so a hot key holds at most one row per
    month); cohort sizes are the counts in the cohort's own month.
    """
    active = kept(_active(current_staged(tables(spark, folder))))
    tagged = active.withColumn("cohort_period", F.min("period").over(
        Window.partitionBy("client_code", "cust_id")))
    counts = tagged.groupBy("client_code", "cohort_period", "period").agg(
        F.count(F.lit(1)).alias("active"))
    sizes = (counts.where(F.col("period") == F.col("cohort_period"))
             .select("client_code", "cohort_period", F.col("active").alias("cohort_size")))
    grid = (sizes.join(bounded_broadcast(_client_periods(active)), "client_code")
            .where(F.col("period") >= F.col("cohort_period")))
    return (grid.join(counts, ["client_code", "cohort_period", "period"], "left")
            .select("client_code", "cohort_period", "period", "cohort_size",
                    F.coalesce("active", F.lit(0).cast("bigint")).alias("active"))
            .withColumn("retention", F.col("active") / F.col("cohort_size")))


COHORT_RETENTION_SQL = STAGED_CURRENT_WITH + """,
act AS (SELECT DISTINCT client_code, period, cust_id FROM staged),
coh AS (SELECT client_code, cust_id, min(period) AS cohort_period FROM act GROUP BY 1, 2),
sizes AS (SELECT client_code, cohort_period, count(*) AS cohort_size FROM coh GROUP BY 1, 2),
cp AS (SELECT DISTINCT client_code, period FROM act),
cnt AS (SELECT a.client_code, c.cohort_period, a.period, count(*) AS active
        FROM act a JOIN coh c USING (client_code, cust_id) GROUP BY 1, 2, 3)
SELECT s.client_code, s.cohort_period, cp.period, s.cohort_size::BIGINT AS cohort_size,
  coalesce(cnt.active, 0)::BIGINT AS active,
  coalesce(cnt.active, 0) / s.cohort_size AS retention
FROM sizes s JOIN cp ON cp.client_code = s.client_code AND cp.period >= s.cohort_period
LEFT JOIN cnt ON cnt.client_code = s.client_code AND cnt.cohort_period = s.cohort_period
  AND cnt.period = cp.period"""


def churned_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Keys active in the month before P and not in P, for periods P where the
    client has staged rows in both months."""
    active = kept(_active(current_staged(tables(spark, folder))))
    periods = bounded_broadcast(_client_periods(active))
    carried = active.select("client_code",
                            F.date_format(F.add_months(F.to_date(F.concat("period", F.lit("-01"))),
                                                       1), "yyyy-MM").alias("period"),
                            "cust_id")
    return (carried.join(periods, ["client_code", "period"], "left_semi")
            .join(active, ["client_code", "period", "cust_id"], "left_anti"))


CHURNED_CUSTOMERS_SQL = STAGED_CURRENT_WITH + """,
act AS (SELECT DISTINCT client_code, period, cust_id FROM staged),
cp AS (SELECT DISTINCT client_code, period FROM act)
SELECT cp.client_code, cp.period, a.cust_id
FROM cp JOIN act a ON a.client_code = cp.client_code
  AND a.period = strftime(CAST(cp.period || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
WHERE NOT EXISTS (SELECT 1 FROM act b WHERE b.client_code = cp.client_code
                  AND b.period = cp.period AND b.cust_id = a.cust_id)"""


def reactivated_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Keys active in P after at least one full month without activity, with
    the latest earlier active period."""
    staged = current_staged(tables(spark, folder))
    # One row per key and active month, so the window holds at most one row
    # per month per key, however many lines a hot key has.
    w = Window.partitionBy("client_code", "cust_id").orderBy("period")
    return (_active(staged)
            .withColumn("last_active_period", F.lag("period").over(w))
            .where(F.col("last_active_period").isNotNull()
                   & (F.col("last_active_period") != previous_period(F.col("period"))))
            .select("client_code", "period", "cust_id", "last_active_period"))


REACTIVATED_CUSTOMERS_SQL = STAGED_CURRENT_WITH + """,
act AS (SELECT DISTINCT client_code, period, cust_id FROM staged),
l AS (SELECT *, lag(period) OVER (PARTITION BY client_code, cust_id ORDER BY period) AS prev
      FROM act)
SELECT client_code, period, cust_id, prev AS last_active_period FROM l
WHERE prev IS NOT NULL
  AND prev <> strftime(CAST(period || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""


def customer_lifetime_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime orders, spend and active months of every customer."""
    staged = current_staged(tables(spark, folder))
    return staged.groupBy("client_code", "cust_id").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count_distinct("period").cast("int").alias("active_periods"),
        F.sum(F.col("orders_cnt").cast("bigint")).alias("orders_total"),
        _payment_total().alias("payment_total"))


CUSTOMER_LIFETIME_TOTALS_SQL = STAGED_CURRENT_WITH + """
SELECT client_code, cust_id, min(period) AS first_period, max(period) AS last_period,
  count(DISTINCT period)::INTEGER AS active_periods, sum(orders_cnt)::BIGINT AS orders_total,
  coalesce(sum(payment_sum), 0.0)::DOUBLE AS payment_total
FROM staged GROUP BY client_code, cust_id"""


def top_customers_by_payment(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` highest-spending keys of each client and month; ties go to
    the smaller key. The rank filter is applied per task before the shuffle."""
    staged = current_staged(tables(spark, folder))
    totals = staged.groupBy("client_code", "period", "cust_id").agg(
        _payment_total().alias("payment_total"))
    w = Window.partitionBy("client_code", "period").orderBy(F.col("payment_total").desc(),
                                                            F.col("cust_id"))
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("client_code", "period", "rank", "cust_id", "payment_total"))


TOP_CUSTOMERS_BY_PAYMENT_SQL = STAGED_CURRENT_WITH + """,
tot AS (SELECT client_code, period, cust_id, coalesce(sum(payment_sum), 0.0) AS payment_total
        FROM staged GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY client_code, period
                                   ORDER BY payment_total DESC, cust_id) AS rank FROM tot)
SELECT client_code, period, rank::INTEGER AS rank, cust_id, payment_total FROM r WHERE rank <= 10"""


def region_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers, orders and spend by client, month and region."""
    t = tables(spark, folder)
    staged = current_staged(t)
    names = bounded_broadcast(t.regions.select("region_id", "region_name"))
    return (staged.groupBy("client_code", "period", "region_id").agg(
                F.count_distinct("cust_id").alias("customers"),
                F.sum(F.col("orders_cnt").cast("bigint")).alias("orders_total"),
                _payment_total().alias("payment_total"))
            .join(names, "region_id", "left")
            .select("client_code", "period", "region_id", "region_name", "customers",
                    "orders_total", "payment_total"))


REGION_ACTIVITY_SQL = STAGED_CURRENT_WITH + """
SELECT s.client_code, s.period, s.region_id, any_value(r.region_name) AS region_name,
  count(DISTINCT s.cust_id)::BIGINT AS customers, sum(s.orders_cnt)::BIGINT AS orders_total,
  coalesce(sum(s.payment_sum), 0.0)::DOUBLE AS payment_total
FROM staged s LEFT JOIN region_lov r ON r.region_id = s.region_id
GROUP BY s.client_code, s.period, s.region_id"""


def running_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Known customers before each month (stored history included), new ones
    in it, and the total after it."""
    from feedmart.sources.dimension import parse_stored_customers
    t = tables(spark, folder)
    active = kept(_active(current_staged(t)))
    stored = parse_stored_customers(t.increments).select(
        "client_code", "cust_id", F.lit("").alias("first_seen"))
    seen = (active.select("client_code", "cust_id", F.col("period").alias("first_seen"))
            .unionByName(stored)
            .groupBy("client_code", "cust_id").agg(F.min("first_seen").alias("first_seen")))
    # Keys per client and first month: at most clients x (months + 1) rows.
    firsts = seen.groupBy("client_code", "first_seen").agg(F.count(F.lit(1)).alias("n"))
    return (_client_periods(active).join(firsts, "client_code")
            .where(F.col("first_seen") <= F.col("period"))
            .groupBy("client_code", "period").agg(
                F.sum(F.when(F.col("first_seen") < F.col("period"), F.col("n")).otherwise(0))
                .cast("bigint").alias("known_before"),
                F.sum(F.when(F.col("first_seen") == F.col("period"), F.col("n")).otherwise(0))
                .cast("bigint").alias("new_customers"))
            .withColumn("known_after", F.col("known_before") + F.col("new_customers")))


RUNNING_CUSTOMER_COUNT_SQL = STAGED_CURRENT_WITH + "," + SNAPSHOT_CTE + """,
seen AS (SELECT client_code, cust_id, min(first_seen) AS first_seen FROM (
    SELECT client_code, cust_id, period AS first_seen FROM staged
    UNION ALL SELECT client_code, cust_id, '' FROM snapshot) GROUP BY 1, 2),
cp AS (SELECT DISTINCT client_code, period FROM staged)
SELECT cp.client_code, cp.period,
  count(*) FILTER (WHERE s.first_seen < cp.period)::BIGINT AS known_before,
  count(*) FILTER (WHERE s.first_seen = cp.period)::BIGINT AS new_customers,
  count(*) FILTER (WHERE s.first_seen <= cp.period)::BIGINT AS known_after
FROM cp JOIN seen s ON s.client_code = cp.client_code GROUP BY 1, 2"""


def period_over_period_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's total payments per month against the calendar month before."""
    staged = current_staged(tables(spark, folder))
    totals = staged.groupBy("client_code", "period").agg(_payment_total().alias("payment_total"))
    prev = totals.select("client_code",
                         F.date_format(F.add_months(F.to_date(F.concat("period", F.lit("-01"))),
                                                    1), "yyyy-MM").alias("period"),
                         F.col("payment_total").alias("prev_payment_total"))
    return (totals.join(prev, ["client_code", "period"], "left")
            .withColumn("growth", F.when(F.col("prev_payment_total") != 0,
                                         F.col("payment_total") / F.col("prev_payment_total") - 1)))


PERIOD_OVER_PERIOD_GROWTH_SQL = STAGED_CURRENT_WITH + """,
tot AS (SELECT client_code, period, coalesce(sum(payment_sum), 0.0)::DOUBLE AS payment_total
        FROM staged GROUP BY 1, 2)
SELECT a.client_code, a.period, a.payment_total, b.payment_total AS prev_payment_total,
  CASE WHEN b.payment_total <> 0 THEN a.payment_total / b.payment_total - 1 END AS growth
FROM tot a LEFT JOIN tot b ON b.client_code = a.client_code
  AND b.period = strftime(CAST(a.period || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""


def rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """Recency (months since last active), frequency (active months) and spend
    up to each month with staged rows, for every key seen so far.

    Each key's active months carry running totals; each is then spread to the
    client's months until the key's next active month, so every output row is
    produced exactly once (no per-pair expansion).
    """
    staged = current_staged(tables(spark, folder))
    per_month = kept(staged.groupBy("client_code", "cust_id", "period").agg(
        F.sum("payment_sum").alias("spend")))
    w = Window.partitionBy("client_code", "cust_id").orderBy("period")
    running = (per_month
               .withColumn("frequency", F.row_number().over(w))
               .withColumn("monetary", F.coalesce(F.sum("spend").over(
                   w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0)))
               .withColumn("next_active", F.lead("period").over(w))
               .withColumnRenamed("period", "active_period"))
    periods = bounded_broadcast(_client_periods(per_month))
    return (running.join(periods, "client_code")
            .where((F.col("period") >= F.col("active_period"))
                   & (F.col("next_active").isNull() | (F.col("period") < F.col("next_active"))))
            .select("client_code", "period", "cust_id",
                    months_between_periods(F.col("period"), F.col("active_period"))
                    .cast("int").alias("recency_months"),
                    F.col("frequency").cast("int").alias("frequency"),
                    "monetary"))


RFM_FEATURES_SQL = STAGED_CURRENT_WITH + """,
pm AS (SELECT client_code, cust_id, period, sum(payment_sum) AS spend FROM staged GROUP BY 1, 2, 3),
cp AS (SELECT DISTINCT client_code, period FROM staged)
SELECT cp.client_code, cp.period, pm.cust_id,
  ((CAST(substr(cp.period, 1, 4) AS INTEGER) * 12 + CAST(substr(cp.period, 6, 2) AS INTEGER))
   - (CAST(substr(max(pm.period), 1, 4) AS INTEGER) * 12
      + CAST(substr(max(pm.period), 6, 2) AS INTEGER)))::INTEGER AS recency_months,
  count(*)::INTEGER AS frequency, coalesce(sum(pm.spend), 0.0)::DOUBLE AS monetary
FROM cp JOIN pm ON pm.client_code = cp.client_code AND pm.period <= cp.period
GROUP BY cp.client_code, cp.period, pm.cust_id"""


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active keys per client and month.

    Theta sketches of up to 16,384 keys, combined per task before the shuffle:
    smaller counts are exact, larger ones within about 1%.
    """
    key = F.concat(F.lit("="), F.col("cust_id"))  # sketches skip empty text
    return (current_staged(tables(spark, folder)).groupBy("client_code", "period")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(key, 14)).cast("double")
                 .alias("customers_estimate")))


def approx_payment_quantiles(spark: SparkSession, folder: str,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of staged payments per client
    (all months, repeats counted); rank error about 1/``accuracy``."""
    staged = current_staged(tables(spark, folder))
    q = F.percentile_approx("payment_sum", [0.5, 0.9, 0.99], accuracy)
    return (staged.where(F.col("payment_sum").isNotNull())
            .groupBy("client_code").agg(q.alias("_q"))
            .select("client_code", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def customer_timeline(spark: SparkSession, folder: str, client: str | None = None,
                      key: str | None = None) -> DataFrame:
    """One customer's month-by-month history for support: staged lines, orders
    and payments per month, and whether the stored dimension holds the key
    under that month. Defaults: the largest client and its key with the most
    staged lines."""
    from feedmart.plans.base import default_client_period
    from feedmart.sources.dimension import parse_stored_customers
    t = tables(spark, folder)
    staged = current_staged(t)
    if client is None:
        client, _ = default_client_period(t)
    if key is None:
        row = (staged.where(F.col("client_code") == client).groupBy("cust_id")
               .agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "cust_id").first())
        key = "" if row is None else row["cust_id"]
    mine = staged.where((F.col("client_code") == client) & (F.col("cust_id") == key))
    activity = mine.groupBy("period").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("orders_cnt").cast("bigint")).alias("orders_total"),
        _payment_total().alias("payment_total"))
    stored = (parse_stored_customers(t.increments)
              .where((F.col("client_code") == client) & (F.col("cust_id") == key))
              .select("period").distinct().withColumn("stored", F.lit(True)))
    zero = F.lit(0).cast("bigint")
    return (activity.join(stored, "period", "full")
            .select("period", F.coalesce("lines", zero).alias("lines"),
                    F.coalesce("orders_total", zero).alias("orders_total"),
                    F.coalesce("payment_total", F.lit(0.0)).alias("payment_total"),
                    F.coalesce("stored", F.lit(False)).alias("stored")))


CUSTOMER_TIMELINE_SQL = STAGED_CURRENT_WITH + "," + SNAPSHOT_CTE + """,
pc AS (SELECT client_code FROM current_content GROUP BY client_code
       ORDER BY count(*) DESC, client_code LIMIT 1),
pk AS (SELECT s.client_code, s.cust_id FROM staged s JOIN pc USING (client_code)
       GROUP BY 1, 2 ORDER BY count(*) DESC, s.cust_id LIMIT 1),
act AS (SELECT s.period, count(*)::BIGINT AS lines, sum(s.orders_cnt)::BIGINT AS orders_total,
          coalesce(sum(s.payment_sum), 0.0)::DOUBLE AS payment_total
        FROM staged s JOIN pk USING (client_code, cust_id) GROUP BY 1),
st AS (SELECT DISTINCT h.period FROM snapshot h JOIN pk USING (client_code, cust_id))
SELECT coalesce(act.period, st.period) AS period, coalesce(lines, 0)::BIGINT AS lines,
  coalesce(orders_total, 0)::BIGINT AS orders_total,
  coalesce(payment_total, 0.0)::DOUBLE AS payment_total, st.period IS NOT NULL AS stored
FROM act FULL JOIN st ON st.period = act.period"""
