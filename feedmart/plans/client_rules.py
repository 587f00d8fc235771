"""Quality rules agreed with single clients for a time, on top of those of their format.

An agreement is a row of a table: client_code, rule, first_period and last_period (both
included; NULL: open). All rules are checked in the one pass that gates and stages the feed;
the agreements only decide which of them count for a line.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.feeds import STAGED_COLUMNS, stage_columns
from feedmart.operators.sizing import bounded_broadcast
from feedmart.plans.backfill import plan_backfill, write_backfill
from feedmart.plans.base import current_validated, delivered_months, tables
from feedmart.session import kept, new_run_dir
from feedmart.sources.warehouse import Warehouse

#: What each rule asks of a staged row, as SQL. NULL counts as broken.
RULES = {
    "known_region": "region_id != 0",
    "named_customer": "cust_id != ''",
    "no_refund": "coalesce(orders_cnt >= 0, true) AND coalesce(payment_sum >= 0, true)",
    "has_payment": "payment_sum IS NOT NULL",
}


def apply_agreements(staged_all: DataFrame, agreements: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Gated lines with staging columns, judged by the agreements too: ``broken`` lists the
    agreed rules that an accepted line breaks, and the first of them rejects it."""
    unknown = [r[0] for r in agreements.select("rule").distinct().collect() if r[0] not in rules]
    if unknown:
        raise ValueError(f"unknown rule(s): {', '.join(map(str, unknown))}")
    agreed = bounded_broadcast(agreements.groupBy("client_code").agg(
        F.collect_set(F.struct("rule", "first_period", "last_period")).alias("agreed")))  # a few rules each
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(F.expr(ask), F.lit(False)), F.lit(name))
                                       for name, ask in rules.items()]))
    in_force = F.expr("""transform(filter(agreed, a -> coalesce(a.first_period <= period, true)
                                                 AND coalesce(period <= a.last_period, true)), a -> a.rule)""")
    broken = F.when(F.col("accepted"), F.array_intersect(failed, in_force))
    return (staged_all.join(agreed, "client_code", "left")
            .withColumn("broken", F.coalesce(broken, F.array().cast("array<string>"))).drop("agreed")
            .withColumn("failed_rule", F.coalesce("failed_rule", F.get("broken", F.lit(0))))
            .withColumn("accepted", F.col("failed_rule").isNull()))


def load_under_client_rules(spark: SparkSession, folder: str, agreements: DataFrame,
                            warehouse: str | None = None) -> DataFrame:
    """Rebuild the warehouse from current content without the lines that break an agreement.
    They are quarantined beside the others.

    Returns one row per such line and rule it breaks; ``customer_lost`` tells whether the
    rebuilt dimension lacks the line's customer. Without agreements, the warehouse is that
    of a plain backfill."""
    t = tables(spark, folder)
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "warehouse"))
    judged = kept(apply_agreements(stage_columns(current_validated(t), t.regions, t.outlets), agreements)
                  .select(*STAGED_COLUMNS, "line", "accepted", "failed_rule", "broken"))
    under_rules = replace(t, validated=judged, staged=judged.where("accepted"))
    write_backfill(wh, plan_backfill(under_rules), delivered_months(t))
    known = wh.read("dim").select("client_code", "cust_id").distinct().withColumn("known", F.lit(True))
    return (judged.select("client_code", "period", "file_id", "line_no", F.explode("broken").alias("rule"), "cust_id")
            .join(known, ["client_code", "cust_id"], "left")
            .select("client_code", "period", "file_id", "line_no", "rule", "cust_id",
                    F.col("known").isNull().alias("customer_lost")))
