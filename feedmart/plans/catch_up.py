"""The scheduled catch-up run: loading what arrived since the last one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.operators.delivery import content_of, current_files
from feedmart.operators.sizing import bounded_broadcast
from feedmart.plans.backfill import plan_backfill, write_backfill
from feedmart.plans.base import tables
from feedmart.plans.loads import LoadTargets, load
from feedmart.session import kept, new_run_dir
from feedmart.sources.warehouse import Warehouse

KEYS = ["client_code", "period"]
#: Areas whose rows the report counts.
COUNTED = {"bad_data": "rejected_lines", "dim": "customer_rows", "fact": "fact_rows", "mart": "mart_rows"}


def load_new_deliveries(spark: SparkSession, folder: str, warehouse: str | None = None,
                        since: dt.datetime = dt.datetime(2016, 6, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Load every client-month with file versions that the warehouse has not loaded yet,
    each client's months in calendar order, and report the rows that each load stored:
    client_code, period, new_files, rejected_lines, customer_rows, fact_rows, mart_rows.

    The warehouse logs the file versions of finished loads, so the next run goes on where
    this one ended or stopped, and loads nothing without new files. Where it has no log,
    versions received before ``since`` count as loaded. Without a ``warehouse``, one is
    built from those versions first. Files of unregistered clients wait until their client
    is registered."""
    t = tables(spark, folder)
    earlier = t.files.where(F.col("received_at") < F.lit(since))
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "warehouse"))
    if warehouse is None:
        write_backfill(wh, plan_backfill(t, content_of(t.lines, current_files(earlier))), [])
    if wh.loaded_files().isEmpty():
        wh.log_loaded_files(earlier)
    new = kept(t.files.join(wh.loaded_files(), "file_id", "left_anti")
               .join(t.clients.select("client_code"), "client_code", "left_semi").select(*KEYS, "file_id"))
    due = kept(new.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("new_files")))
    turn = F.row_number().over(Window.partitionBy("client_code").orderBy("period"))
    turns: dict[int, list[tuple[str, str]]] = {}
    for row in due.select(*KEYS, turn.alias("turn")).collect():  # a few months per client
        turns.setdefault(row["turn"], []).append((row["client_code"], row["period"]))
    for _, pairs in sorted(turns.items()):
        targets = LoadTargets(tuple(sorted(pairs)))
        load(spark, t, wh, targets)
        wh.log_loaded_files(new.join(targets.frame(spark), KEYS, "left_semi"))
    report = due
    for area, name in COUNTED.items():
        rows = (wh.read(area).join(bounded_broadcast(due.select(*KEYS)), KEYS, "left_semi")
                .groupBy(*KEYS).agg(F.count(F.lit(1)).alias(name)))
        report = report.join(rows, KEYS, "left")
    return report.select(*KEYS, "new_files", *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in COUNTED.values()])
