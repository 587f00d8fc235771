"""Building the warehouse from scratch and the reports on its history.

A backfill loads every client's months in calendar order, starting from the
stored increments. Each load replaces whatever is stored under its month, so
increments last only under months that are not loaded, and their customers stay
as they are. Any other customer ends up stored once: with all its staged rows of
the earliest month where it appears, or, if increments hold it under loaded
months, of the earliest such month from the last of those on. The backfill
therefore runs as one set of set-based jobs over all clients and months (an
aggregate per key and a join), not as hundreds of sequential monthly loads; the
per-month marts come from one range expansion of the dimension against the
(small) list of loaded months.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.delivery import current_content
from feedmart.operators.feeds import STAGED_COLUMNS, stage_columns, validate
from feedmart.operators.sizing import bounded_broadcast
from feedmart.operators.star import (DIMENSION_COLUMNS, FACT_COLUMNS, MART_COLUMNS, activity_mart,
                                     pair_facts, staging_statistics)
from feedmart.plans.base import delivered_months, month_number, tables
from feedmart.plans.sql_base import CURRENT_CTE, SNAPSHOT_CTE, gate_cte, stage_cte
from feedmart.session import kept, new_run_dir
from feedmart.sources.dimension import parse_stored_customers
from feedmart.sources.tables import FeedTables
from feedmart.sources.warehouse import Warehouse, write_areas

KEYS, CUSTOMER = ["client_code", "period"], ["client_code", "cust_id"]
DIM_OUT = ["client_code", "period", "cust_id", "reg_date", "region_id"]


#: Whether the load of ``period`` sees a stored row (see Backfill.spans).
SEEN = "coalesce(seen_from <= period, true) and coalesce(period < seen_until, true)"


@dataclass(frozen=True)
class Backfill:
    """The frames of a backfill over given content."""

    validated: DataFrame   # gated lines of the loaded content, the rejected ones with their text
    staged: DataFrame      # staged rows (the facts)
    loaded: DataFrame      # (client_code, period) pairs that were loaded
    dimension: DataFrame   # stored rows: DIM_OUT + from_increments
    replaced: DataFrame    # increments under loaded months, stored until that load: DIM_OUT

    def spans(self) -> DataFrame:
        """Every row ever stored with the months whose loads see it: from
        ``seen_from`` on, and before ``seen_until`` where that is not NULL."""
        last = self.dimension.select("*", F.when(~F.col("from_increments"), F.col("period")).alias("seen_from"),
                                     F.lit(None).cast("string").alias("seen_until"))
        gone = self.replaced.select("*", F.lit(True).alias("from_increments"),
                                    F.lit(None).cast("string").alias("seen_from"),
                                    F.col("period").alias("seen_until"))
        return last.unionByName(gone).withColumnRenamed("period", "stored_period")

    def marts(self) -> DataFrame:
        """The mart of every loaded (client, period) as of its load: the rows stored
        right after it, each paired with every fact of the month with its key, or
        once with zeros. ``active`` tells whether
        the row found a fact.

        Most customers have no fact in most months. Only the rows of a customer's active
        months are brought together with facts, the others are complete as they are."""
        months = self.staged.groupBy(*CUSTOMER).agg(F.collect_set("period").alias("months"))
        rows = (self.spans().join(months.hint("shuffle_hash"), CUSTOMER, "left").join(bounded_broadcast(self.loaded), "client_code").where(SEEN)
                .withColumn("active", F.coalesce(F.array_contains("months", F.col("period")), F.lit(False))).drop("months"))
        age = F.datediff(F.to_date(F.concat("period", F.lit("-01"))), "reg_date").alias("days_old")
        idle = rows.where("not active").select(*KEYS, "cust_id", F.lit(0).alias("orders_cnt"), F.lit(0.0).alias("payment_sum"),
                                               age, "region_id", "active")
        facts = self.staged.select(*KEYS, *FACT_COLUMNS)
        # A key with many stored rows had as many staged ones, which are at hand.
        hot = self.staged.select("client_code", "cust_id")
        return idle.unionByName(pair_facts(rows.where("active"), facts, KEYS, counted=hot).select(
            *KEYS, "cust_id",
            F.coalesce("f.orders_cnt", F.lit(0)).alias("orders_cnt"),
            F.coalesce("f.payment_sum", F.lit(0.0)).alias("payment_sum"), age, "region_id", "active"))


def first_loads(staged: DataFrame, loaded: DataFrame, increments: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What loading the months of ``loaded`` makes of the stored ``increments``: those that
    stay, those that loads replace, and the customers taken in with their first_month."""
    months = bounded_broadcast(loaded.withColumn("replaced", F.lit(True)))
    snapshot = (parse_stored_customers(increments).join(months, KEYS, "left")
                .select(*DIM_OUT, F.coalesce("replaced", F.lit(False)).alias("replaced")))
    stored = bounded_broadcast(snapshot.groupBy(*CUSTOMER).agg(
        F.max(F.when(F.col("replaced"), month_number("period"))).alias("since"), F.bool_and("replaced").alias("free")))
    # Months as numbers, so that keys are grouped by hash and not sorted.
    new = (staged.select(*CUSTOMER, month_number("period").alias("month")).join(stored, CUSTOMER, "left")
           .where("coalesce(free, true) and month >= coalesce(since, month)")
           .groupBy(*CUSTOMER).agg(F.min("month").alias("first_month")))
    return snapshot.where("not replaced").drop("replaced"), snapshot.where("replaced").drop("replaced"), new


def plan_backfill(t: FeedTables, content: DataFrame | None = None) -> Backfill:
    """Backfill frames for ``content`` (default: current content of registered
    clients)."""
    registered = bounded_broadcast(t.clients.select("client_code"))
    if content is None and t.validated is not None and t.staged is not None:
        # Current content already gated and staged once for many jobs.
        validated = t.validated.join(registered, "client_code", "left_semi")
        staged = t.staged.join(registered, "client_code", "left_semi").select(*STAGED_COLUMNS)
    else:
        content = current_content(t.lines, t.files) if content is None else content
        content = content.join(registered, "client_code", "left_semi")
        # Staged rows feed the first-month search, the increments and every mart, rejects the
        # quarantine: lines are gated and staged once, for all of them, and
        # only rejected ones keep their text.
        validated = kept(stage_columns(validate(content, t.clients), t.regions, t.outlets).select(
            *STAGED_COLUMNS, "accepted", "failed_rule", F.when(~F.col("accepted"), F.col("line")).alias("line")))
        staged = validated.where("accepted").select(*STAGED_COLUMNS)
    loaded = kept(validated.select(*KEYS).distinct())
    staying, replaced, new_keys = first_loads(staged, loaded, t.increments)
    # One row per customer on that side, so it is hashed and the lines need no sort.
    deltas = (staged.join(new_keys.hint("shuffle_hash"), CUSTOMER)
              .where(month_number("period") == F.col("first_month"))
              .select(*DIM_OUT, F.lit(False).alias("from_increments")))
    # Stored once: the dimension, its marts and reruns of months all start from these rows.
    dimension = kept(staying.withColumn("from_increments", F.lit(True)).unionByName(deltas))
    return Backfill(validated=validated, staged=staged, loaded=loaded, dimension=dimension, replaced=replaced)


def write_backfill(wh: Warehouse, b: Backfill, months: list[tuple[str, str]],
                   dimension: DataFrame | None = None) -> None:
    """Store all outputs of a backfill; each of ``months`` is replaced or cleared
    (the five areas are independent and written concurrently). ``dimension`` stands in
    for the whole one where some of its rows are stored already."""
    write_areas(wh, {
        "bad_data": b.validated.where(~F.col("accepted")).select(
            *KEYS, "file_id", "line_no", "line", "failed_rule"),
        "dim": (b.dimension if dimension is None else dimension).select(*KEYS, *DIMENSION_COLUMNS),
        "fact": b.staged.select(*KEYS, *FACT_COLUMNS),
        "mart": b.marts().select(*KEYS, *MART_COLUMNS),
        "stats": staging_statistics(b.staged),
    }, months)


def backfill_all_periods(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Build the warehouse from scratch (quarantine, dimension, facts, marts and
    statistics for every client and month) and return the final dimension."""
    t = tables(spark, folder)
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "warehouse"))
    write_backfill(wh, plan_backfill(t), delivered_months(t))
    return wh.read("dim").select(*DIM_OUT)


BACKFILL_WITH = "WITH " + CURRENT_CTE + gate_cte("current_content") + stage_cte() + "," + \
    SNAPSHOT_CTE + """,
loaded AS (SELECT DISTINCT c.client_code, c.period FROM current_content c
           JOIN feed_clients k ON k.client_code = c.client_code),
kept AS (SELECT * FROM snapshot s WHERE NOT EXISTS (
           SELECT 1 FROM loaded l WHERE l.client_code = s.client_code AND l.period = s.period)),
replaced AS (SELECT s.* FROM snapshot s JOIN loaded USING (client_code, period)),
firsts AS (SELECT client_code, cust_id, min(period) AS fp FROM staged s
           WHERE period >= coalesce((SELECT max(r.period) FROM replaced r WHERE r.client_code = s.client_code
                                     AND r.cust_id = s.cust_id), '') GROUP BY 1, 2),
newk AS (SELECT * FROM firsts f WHERE NOT EXISTS (
           SELECT 1 FROM kept s WHERE s.client_code = f.client_code AND s.cust_id = f.cust_id)),
deltas AS (SELECT s.client_code, s.period, s.cust_id, s.reg_date, s.region_id FROM staged s
           JOIN newk n ON n.client_code = s.client_code AND n.cust_id = s.cust_id
           AND n.fp = s.period),
dim AS (SELECT client_code, period, cust_id, reg_date, region_id, true AS inc FROM kept
        UNION ALL SELECT *, false FROM deltas),
spans AS (SELECT *, CASE WHEN inc THEN '' ELSE period END AS seen_from, '9999' AS seen_until FROM dim
          UNION ALL SELECT client_code, period, cust_id, reg_date, region_id, true, '', period FROM replaced),
marts AS (
  SELECT l.client_code, l.period, d.cust_id, coalesce(f.orders_cnt, 0)::INTEGER AS orders_cnt,
    coalesce(f.payment_sum, 0.0)::DOUBLE AS payment_sum,
    CAST(date_diff('day', d.reg_date, CAST(l.period || '-01' AS DATE)) AS INTEGER) AS days_old,
    d.region_id, f.cust_id IS NOT NULL AS active
  FROM loaded l JOIN spans d ON d.client_code = l.client_code AND d.seen_from <= l.period AND l.period < d.seen_until
  LEFT JOIN staged f ON f.client_code = l.client_code AND f.period = l.period
    AND f.cust_id = d.cust_id)"""

BACKFILL_ALL_PERIODS_SQL = BACKFILL_WITH + """
SELECT client_code, period, cust_id, reg_date, region_id FROM dim"""


def backfill_marts(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Every monthly mart produced while backfilling, tagged with client and
    period: the full history handed to the recommender."""
    t = tables(spark, folder)
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "warehouse"))
    write_backfill(wh, plan_backfill(t), delivered_months(t))
    return wh.read("mart").select(*KEYS, *MART_COLUMNS)


BACKFILL_MARTS_SQL = BACKFILL_WITH + """
SELECT client_code, period, cust_id, orders_cnt, payment_sum, days_old, region_id FROM marts"""


def customer_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each backfilled monthly mart: rows, inactive rows, negative
    ages and the account-age range.

    The marts are not built. Stored rows are counted by registration date and the
    months that see them; only the keys active in a month are looked up, for the
    rows that repeated facts add."""
    b = plan_backfill(tables(spark, folder))
    months, start = bounded_broadcast(b.loaded), F.to_date(F.concat("period", F.lit("-01")))
    span = ["client_code", "seen_from", "seen_until", "reg_date"]
    rows = kept(b.spans().groupBy(*span, "cust_id").agg(F.count(F.lit(1)).alias("n")))
    later = F.coalesce(F.col("reg_date") > start, F.lit(False))
    stored = (rows.groupBy(*span).agg(F.sum("n").alias("n")).join(months, "client_code").where(SEEN)
              .groupBy(*KEYS).agg(F.sum("n").alias("rows"), F.sum(F.when(later, F.col("n")).otherwise(0)).alias("later"),
                                  F.min("reg_date").alias("oldest"), F.max("reg_date").alias("newest")))
    facts = b.staged.groupBy(*KEYS, "cust_id").agg(F.count(F.lit(1)).alias("facts"))
    more = F.col("n") * (F.col("facts") - 1)
    active = (facts.join(rows, ["client_code", "cust_id"]).where(SEEN)
              .groupBy(*KEYS).agg(F.sum("n").alias("active"), F.sum(more).alias("more"),
                                  F.sum(F.when(later, more).otherwise(0)).alias("later_more")))
    zero = F.lit(0).cast("bigint")
    return stored.join(active, KEYS, "left").select(
        *KEYS, (F.col("rows") + F.coalesce("more", zero)).alias("mart_rows"),
        (F.col("rows") - F.coalesce("active", zero)).alias("inactive_rows"),
        (F.col("later") + F.coalesce("later_more", zero)).alias("negative_age_rows"),
        F.datediff(start, "newest").alias("min_days_old"), F.datediff(start, "oldest").alias("max_days_old"))


CUSTOMER_AGE_PROFILE_SQL = BACKFILL_WITH + """
SELECT client_code, period, count(*)::BIGINT AS mart_rows,
  count(*) FILTER (WHERE NOT active)::BIGINT AS inactive_rows,
  count(*) FILTER (WHERE days_old < 0)::BIGINT AS negative_age_rows,
  min(days_old)::INTEGER AS min_days_old, max(days_old)::INTEGER AS max_days_old
FROM marts GROUP BY 1, 2"""


def mart_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose repeated dimension or fact rows multiply mart rows in a
    backfilled month, with the resulting mart row count. Works on per-key
    counts, and only keys with a repeated row are followed through the months."""
    b = plan_backfill(tables(spark, folder))
    key = ["client_code", "cust_id"]
    stored_counts = b.spans().groupBy(*key, "seen_from", "seen_until").agg(F.count(F.lit(1)).alias("n"))
    fact_rows = kept(b.staged.groupBy(*KEYS, "cust_id").agg(F.count(F.lit(1)).alias("fact_rows")))
    repeated = kept(stored_counts.select(*key, "n").unionByName(fact_rows.where("fact_rows > 1").select(*key, F.lit(2).alias("n")))
                .groupBy(*key).agg(F.sum("n").alias("n")).where("n > 1").select(*key))
    fact_rows = fact_rows.join(repeated, key, "left_semi")
    dim_rows = (stored_counts.join(repeated, key, "left_semi").join(bounded_broadcast(b.loaded), "client_code").where(SEEN)
                .groupBy(*KEYS, "cust_id").agg(F.sum("n").cast("bigint").alias("dim_rows")))
    zero = F.lit(0).cast("bigint")
    both = (dim_rows.join(fact_rows, [*KEYS, "cust_id"], "full")
            .select(*KEYS, "cust_id", F.coalesce("dim_rows", zero).alias("dim_rows"),
                    F.coalesce("fact_rows", zero).alias("fact_rows")))
    return (both.where((F.col("dim_rows") > 1) | (F.col("fact_rows") > 1))
            .withColumn("mart_rows", F.col("dim_rows") * F.greatest("fact_rows", F.lit(1))))


MART_FANOUT_REPORT_SQL = BACKFILL_WITH + """,
dr AS (SELECT l.client_code, l.period, d.cust_id, count(*) AS dim_rows
       FROM loaded l JOIN spans d ON d.client_code = l.client_code AND d.seen_from <= l.period
         AND l.period < d.seen_until
       GROUP BY 1, 2, 3),
fr AS (SELECT client_code, period, cust_id, count(*) AS fact_rows FROM staged GROUP BY 1, 2, 3),
b AS (SELECT coalesce(dr.client_code, fr.client_code) AS client_code,
        coalesce(dr.period, fr.period) AS period, coalesce(dr.cust_id, fr.cust_id) AS cust_id,
        coalesce(dim_rows, 0)::BIGINT AS dim_rows, coalesce(fact_rows, 0)::BIGINT AS fact_rows
      FROM dr FULL JOIN fr ON dr.client_code = fr.client_code AND dr.period = fr.period
        AND dr.cust_id = fr.cust_id)
SELECT *, (dim_rows * greatest(fact_rows, 1))::BIGINT AS mart_rows FROM b
WHERE dim_rows > 1 OR fact_rows > 1"""


def latest_mart_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """For each client, the mart of its latest delivered month after a full
    backfill: the recommender's current input."""
    t = tables(spark, folder)
    b = plan_backfill(t)
    latest = t.files.groupBy("client_code").agg(F.max("period").alias("period"))
    customers = b.dimension.drop("period").join(bounded_broadcast(latest), "client_code")
    facts = b.staged.select(*KEYS, *FACT_COLUMNS)
    return activity_mart(customers, facts, F.col("period"), KEYS).select(*KEYS, *MART_COLUMNS)


LATEST_MART_SNAPSHOT_SQL = BACKFILL_WITH + """,
lp AS (SELECT client_code, max(period) AS period FROM feed_files GROUP BY 1)
SELECT lp.client_code, lp.period, d.cust_id, coalesce(f.orders_cnt, 0)::INTEGER AS orders_cnt,
  coalesce(f.payment_sum, 0.0)::DOUBLE AS payment_sum,
  CAST(date_diff('day', d.reg_date, CAST(lp.period || '-01' AS DATE)) AS INTEGER) AS days_old,
  d.region_id
FROM lp JOIN dim d ON d.client_code = lp.client_code
LEFT JOIN staged f ON f.client_code = lp.client_code AND f.period = lp.period
  AND f.cust_id = d.cust_id"""


def compact_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored customer key: first stored period, number of stored
    rows, and the date and region of one row of that first period."""
    dim = plan_backfill(tables(spark, folder)).dimension
    # The smallest row of the first period, so reruns give the same answer.
    first = F.min_by(F.struct("reg_date", "region_id"), F.struct("period", "reg_date", "region_id"))
    return (dim.groupBy("client_code", "cust_id")
            .agg(F.min("period").alias("first_period"), F.count(F.lit(1)).alias("stored_rows"),
                 first.alias("_first"))
            .select("client_code", "cust_id", "first_period", "stored_rows",
                    F.col("_first.reg_date").alias("reg_date"),
                    F.col("_first.region_id").alias("region_id")))


COMPACT_DIMENSION_SQL = BACKFILL_WITH + """
SELECT client_code, cust_id, min(period) AS first_period, count(*)::BIGINT AS stored_rows,
  arg_min(reg_date, (period, reg_date, region_id)) AS reg_date,
  arg_min(region_id, (period, reg_date, region_id)) AS region_id
FROM dim GROUP BY 1, 2"""
