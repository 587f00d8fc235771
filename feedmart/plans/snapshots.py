"""Publishing each month's loads of all clients together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.delivery import current_content
from feedmart.plans.backfill import BACKFILL_WITH, plan_backfill, write_backfill
from feedmart.plans.base import tables
from feedmart.plans.loads import LoadTargets, load, seed_clients
from feedmart.session import kept, new_run_dir
from feedmart.sources.snapshots import SnapshotWarehouse
from feedmart.sources.tables import FeedTables

KEYS = ["client_code", "period"]


def load_and_publish(spark: SparkSession, t: FeedTables, wh: SnapshotWarehouse, targets: LoadTargets,
                     name: str) -> None:
    """Load all targets and publish their quarantine, dimension, facts, mart and statistics
    at once. If anything fails, readers keep the snapshot they had."""
    current = wh.begin()
    load(spark, t, wh, targets)
    wh.publish(name, targets.frame(spark).withColumn("load", F.lit(current)))


def _publish_history(t: FeedTables, wh: SnapshotWarehouse, months: DataFrame, periods: list[str]) -> None:
    """Publish all months of a new warehouse. The stored increments are one load and all
    months another; each snapshot takes over the months up to its own."""
    stored = wh.begin()
    seed_clients(wh, t)
    seeds = kept(t.increments.select(*KEYS).distinct().withColumn("load", F.lit(stored)))
    history = wh.begin()
    b = plan_backfill(t)
    # Increments that stay are in their own load already.
    write_backfill(wh, b, [], b.dimension.where(~F.col("from_increments")))
    for i, period in enumerate(periods):
        leaves = months.where(F.col("period") == period).withColumn("load", F.lit(history))
        wh.publish(period, leaves if i else leaves.unionByName(seeds.join(leaves, KEYS, "left_anti")))


def publish_month_snapshots(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load every month with current content, in calendar order and for all clients together,
    publish each as a snapshot named after it, and count what every snapshot holds:
    snapshot, client_code, customer_rows and fact_rows of all months, and mart_rows of its own.

    In a ``warehouse`` that has snapshots, only later months are loaded, each on what the
    last one published. A stopped run is so carried on by running it again."""
    t = tables(spark, folder)
    wh = SnapshotWarehouse(spark, warehouse or new_run_dir(spark, "snapshots"))
    months = kept(current_content(t.lines, t.files).select(*KEYS).distinct()
                  .join(t.clients.select("client_code"), "client_code", "left_semi"))
    loaded: dict[str, list[tuple[str, str]]] = {}
    for client, period in months.select(*KEYS).collect():  # one row per client and month
        loaded.setdefault(period, []).append((client, period))
    done = wh.published()
    if not done:
        _publish_history(t, wh, months, sorted(loaded))
    for period in sorted(p for p in loaded if done and p > max(done)):
        load_and_publish(spark, t, wh, LoadTargets(tuple(sorted(loaded[period]))), period)
    return snapshot_sizes(wh)


def snapshot_sizes(wh: SnapshotWarehouse) -> DataFrame:
    """Rows per snapshot and client, from one count of each stored client and month."""
    leaf, counts = [*KEYS, "load"], None
    for area, name in {"dim": "customer_rows", "fact": "fact_rows", "mart": "mart_rows"}.items():
        rows = wh.stored(area).groupBy(*leaf).agg(F.count(F.lit(1)).alias("n")).withColumn("area", F.lit(name))
        counts = rows if counts is None else counts.unionByName(rows)
    own = (F.col("area") != "mart_rows") | (F.col("period") == F.col("snapshot"))
    total = lambda name: F.coalesce(F.sum(F.when(F.col("area") == name, F.col("n"))), F.lit(0)).cast("long").alias(name)
    return (wh.all_manifests().join(counts, leaf).where(own).groupBy("snapshot", "client_code")
            .agg(total("customer_rows"), total("fact_rows"), total("mart_rows")))


MONTH_SNAPSHOTS_SQL = BACKFILL_WITH + """,
snaps AS (SELECT DISTINCT period AS snapshot FROM loaded),
counted AS (
  SELECT snapshot, client_code, 1 AS c, 0 AS f, 0 AS m FROM snaps JOIN spans
    ON seen_from <= snapshot AND snapshot < seen_until
  UNION ALL SELECT snapshot, client_code, 0, 1, 0 FROM snaps JOIN staged ON staged.period <= snapshot
  UNION ALL SELECT period, client_code, 0, 0, 1 FROM marts)
SELECT snapshot, client_code, sum(c)::BIGINT AS customer_rows, sum(f)::BIGINT AS fact_rows,
  sum(m)::BIGINT AS mart_rows FROM counted GROUP BY 1, 2"""
