"""Bringing back quarantined lines that a client's export merely cut short."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.feeds import STAGED_COLUMNS, lacks_only_payment, stage_columns
from feedmart.plans.backfill import BACKFILL_WITH, first_loads, plan_backfill, write_backfill
from feedmart.plans.base import current_validated, delivered_months, tables
from feedmart.plans.sql_base import date_sql, int_sql, stage_cte, trim_sql
from feedmart.session import kept, new_run_dir
from feedmart.sources.warehouse import Warehouse

CUSTOMER = ["client_code", "cust_id"]


def recover_empty_payments(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Accept the lines rejected only for an empty payment, build the warehouse with
    them, and return them staged. ``new_customer`` marks those whose customer the
    warehouse would not hold without them. Their payment is NULL, 0.0 in marts."""
    t = tables(spark, folder)
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "warehouse"))
    judged = current_validated(t).withColumn("recovered", lacks_only_payment())
    judged = (judged.withColumn("failed_rule", F.when(~F.col("recovered"), F.col("failed_rule")))
              .withColumn("accepted", F.col("accepted") | F.col("recovered")))
    judged = kept(stage_columns(judged, t.regions, t.outlets).select(
        *STAGED_COLUMNS, "accepted", "failed_rule", "recovered", F.when(~F.col("accepted"), F.col("line")).alias("line")))
    staged = judged.where("accepted")
    b = plan_backfill(replace(t, validated=judged, staged=staged))
    write_backfill(wh, b, delivered_months(t))
    staying, _, new = first_loads(staged.where("not recovered"), b.loaded, t.increments)
    known = staying.select(*CUSTOMER).unionByName(new.select(*CUSTOMER)).distinct().withColumn("known", F.lit(True))
    return staged.where("recovered").join(known, CUSTOMER, "left").select(
        "client_code", "period", "file_id", "line_no", "cust_id", "region_id", "reg_date", "orders_cnt",
        F.col("known").isNull().alias("new_customer"))


RECOVER_EMPTY_PAYMENTS_SQL = BACKFILL_WITH + f""",
mended AS (SELECT * REPLACE (true AS accepted) FROM validated
  WHERE failed_rule = 'field_count' AND ends_with({trim_sql("line")}, ',')
    AND CASE feed_format
      WHEN 'branch' THEN len(f) = 5 AND {date_sql("f[4]")} IS NOT NULL AND {int_sql(trim_sql("f[5]"))} IS NOT NULL
      ELSE len(f) = 4 AND {int_sql(trim_sql("f[3]"), "BIGINT")} BETWEEN -62135596800 AND 253402214399
        AND {int_sql(trim_sql("f[4]"))} IS NOT NULL END)""" + stage_cte("mended", "recovered") + """
SELECT client_code, period, file_id, line_no, cust_id, region_id, reg_date, orders_cnt,
  NOT EXISTS (SELECT 1 FROM dim d WHERE d.client_code = r.client_code AND d.cust_id = r.cust_id) AS new_customer
FROM recovered r"""
