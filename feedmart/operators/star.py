"""Customer dimension merge, order facts, the activity mart and staging statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions import days_between, month_start
from feedmart.operators.skew import deal_and_copy

DIMENSION_COLUMNS = ["cust_id", "reg_date", "region_id"]
FACT_COLUMNS = ["cust_id", "orders_cnt", "payment_sum"]
MART_COLUMNS = ["cust_id", "orders_cnt", "payment_sum", "days_old", "region_id"]


def project_customers(staged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Key, registration date and region of every staged row; no deduplication."""
    return staged.select(*keys, *DIMENSION_COLUMNS)


def project_facts(staged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Key, order count and payment of every staged row; no aggregation."""
    return staged.select(*keys, *FACT_COLUMNS)


def new_customers(current: DataFrame, history: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows of ``current`` whose ``cust_id`` is absent from ``history``.

    An anti join on the key only: a known key never re-enters, even with a new
    region or date, and repeated rows of a new key all stay. ``keys`` (such as
    ``client_code``) scope the comparison, so clients never share customers.
    """
    return current.join(history.select(*keys, "cust_id"), [*keys, "cust_id"], "left_anti")


def merge_dimension(history: DataFrame, current: DataFrame,
                    keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Insert-only merge: (all customers, the delta). History rows are kept
    as they are, so the first load of a customer wins."""
    delta = new_customers(current, history, keys)
    cols = [*keys, *DIMENSION_COLUMNS]
    return history.select(*cols).unionByName(delta.select(*cols)), delta


def pair_facts(customers: DataFrame, facts: DataFrame, keys: Sequence[str] = (),
               counted: DataFrame | None = None) -> DataFrame:
    """``customers`` (alias c) left-joined to the ``facts`` (alias f) of the same key.

    All rows of a key would meet in one task. The empty key (a missing e-mail) and any
    other that holds very many stored rows is dealt over several tasks, and its facts are
    copied to each, so every pair still arises exactly once. Such keys are looked for in
    ``counted`` (default: ``customers``).
    """
    dealt, copied = deal_and_copy(customers, facts, [*keys, "cust_id"], counted=counted)
    return dealt.alias("c").join(copied.alias("f"), [*keys, "cust_id", "_part"], "left")


def activity_mart(customers: DataFrame, facts: DataFrame, period: Column,
                  keys: Sequence[str] = (), counted: DataFrame | None = None) -> DataFrame:
    """Every customer row with the period's activity.

    Each dimension row pairs with every fact row of the same key, or once with
    zero orders and payment 0.0 when it has none (a NULL payment also counts as
    0.0). Facts without a customer are dropped. ``days_old`` counts days from
    registration to the first day of ``period``, negative for later
    registrations. ``counted`` is passed on to :func:`pair_facts`.
    """
    return pair_facts(customers, facts, keys, counted).select(
        *keys, "cust_id",
        F.coalesce(F.col("f.orders_cnt"), F.lit(0)).alias("orders_cnt"),
        F.coalesce(F.col("f.payment_sum"), F.lit(0.0)).alias("payment_sum"),
        days_between(F.col("c.reg_date"), month_start(period)).alias("days_old"),
        F.col("c.region_id").alias("region_id"),
    )


def staging_statistics(staged: DataFrame, keys: Sequence[str] = ("client_code", "period")) -> DataFrame:
    """Quality metrics of staged rows per group.

    ``rows - customers`` counts repeated keys (which multiply dimension, fact
    and mart rows); NULL payments, unknown regions and negative measures show
    poor or suspicious data. All metrics are partial aggregates, combined on
    the map side before the shuffle.
    """
    pay = F.col("payment_sum")
    return staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cust_id").alias("customers"),
        F.count_if(pay.isNull()).alias("null_payments"),
        F.count_if(F.col("region_id") == 0).alias("unknown_regions"),
        F.count_if(F.col("orders_cnt") < 0).alias("negative_counts"),
        F.count_if(pay < 0).alias("negative_payments"),
        F.min("reg_date").alias("min_reg_date"),
        F.max("reg_date").alias("max_reg_date"),
        F.min("orders_cnt").alias("min_orders"),
        F.max("orders_cnt").alias("max_orders"),
        F.sum(F.col("orders_cnt").cast("bigint")).alias("sum_orders"),
        F.min(pay).alias("min_payment"),
        F.max(pay).alias("max_payment"),
        F.sum(pay).alias("sum_payment"),
    )
