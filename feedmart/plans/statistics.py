"""Statistics that are kept per file version and merged, so that old lines are not read again.

The state of a file version holds the counts, sums and bounds of its staged rows and a sketch
of its customers. States merge into those of months and of any span of months. A correction
brings one new state; that of the version it replaces is simply no longer merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.operators.delivery import content_of, current_files
from feedmart.operators.feeds import stage, validate
from feedmart.operators.sizing import bounded_broadcast
from feedmart.plans.base import tables
from feedmart.session import kept, new_run_dir
from feedmart.sources.tables import FeedTables
from feedmart.sources.warehouse import Warehouse

#: Sketches keep 2^14 hashes: exact up to so many customers, then within about 0.8 % (one
#: standard deviation).
SKETCH_SIZE = 14
LOG = "file_statistics"
#: How every column of a state is made from staged rows, and merged.
STATE = {
    "rows": ("count(1)", "sum"),
    "null_payments": ("count_if(payment_sum is null)", "sum"),
    "unknown_regions": ("count_if(region_id = 0)", "sum"),
    "negative_counts": ("count_if(orders_cnt < 0)", "sum"),
    "negative_payments": ("count_if(payment_sum < 0)", "sum"),
    "min_reg_date": ("min(reg_date)", "min"), "max_reg_date": ("max(reg_date)", "max"),
    "min_orders": ("min(orders_cnt)", "min"), "max_orders": ("max(orders_cnt)", "max"),
    "sum_orders": ("sum(bigint(orders_cnt))", "sum"),
    "min_payment": ("min(payment_sum)", "min"), "max_payment": ("max(payment_sum)", "max"),
    "sum_payment": ("sum(payment_sum)", "sum"),
}
KINDS = {"date": "date", "orders": "int", "payment": "double"}
SCHEMA = "file_id long, client_code string, period string, customers binary, " + ", ".join(
    f"{name} {KINDS[name.rsplit('_', 1)[1]] if name[:4] in ('min_', 'max_') or name == 'sum_payment' else 'long'}" for name in STATE)


def file_statistics(t: FeedTables, wh: Warehouse) -> DataFrame:
    """The states of all current file versions. Only versions without a stored state are
    read, and their states are added to the warehouse."""
    current = current_files(t.files).join(t.clients.select("client_code").distinct(), "client_code", "left_semi")
    new = kept(current.join(wh.read_log(LOG, SCHEMA), "file_id", "left_anti"))
    first, last = new.agg(F.min("file_id"), F.max("file_id")).first()
    if first is not None:
        # The bounds reach the scan, which skips the lines of other files.
        lines = t.lines.where(F.col("file_id").between(first, last))
        staged = stage(validate(content_of(lines, new), t.clients), t.regions, t.outlets)
        # A key is sketched by its hash: sketches pass over empty text.
        states = staged.groupBy("file_id").agg(
            F.theta_sketch_agg(F.xxhash64("cust_id"), SKETCH_SIZE).alias("customers"),
            *[F.expr(made).alias(name) for name, (made, _) in STATE.items()])
        wh.add_to_log(LOG, new.select("file_id", "client_code", "period").join(states, "file_id", "left"))
    return wh.read_log(LOG, SCHEMA).join(bounded_broadcast(current.select("file_id")), "file_id", "left_semi")


def monthly_states(states: DataFrame) -> DataFrame:
    """The merged state of every client and month with staged rows."""
    return (states.where("rows > 0").groupBy("client_code", "period")
            .agg(F.theta_union_agg("customers", SKETCH_SIZE).alias("customers"),
                 *[F.expr(f"{merge}({name})").alias(name) for name, (_, merge) in STATE.items()]))


def merged_staging_stats(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Quality statistics of every client and month from stored states. They equal those of
    the staged rows, but for ``customers``, which is an estimate."""
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "warehouse"))
    states = monthly_states(file_statistics(tables(spark, folder), wh))
    return states.withColumn("customers", F.theta_sketch_estimate("customers").cast("double"))


def trailing_active_customers(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """For every client and month with staged rows, about how many different customers were
    active in the three and the twelve months that end with it, and in all up to it. A second
    run on the same ``warehouse`` reads the lines of new and corrected files only."""
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "warehouse"))
    months = monthly_states(file_statistics(tables(spark, folder), wh)).select(
        "client_code", "period", "customers", F.expr("int(left(period, 4)) * 12 + int(right(period, 2))").alias("month"))
    by_month = Window.partitionBy("client_code").orderBy("month")  # one small row per month

    def active(first: int) -> F.Column:
        merged = F.theta_union_agg("customers", SKETCH_SIZE).over(by_month.rangeBetween(first, Window.currentRow))
        return F.theta_sketch_estimate(merged).cast("double")

    return months.select("client_code", "period", active(-2).alias("active_3m"), active(-11).alias("active_12m"),
                         active(Window.unboundedPreceding).alias("active_ever"))
