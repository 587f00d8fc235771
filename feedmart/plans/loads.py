"""The monthly load and the jobs built on it.

A load of client C for period P gates and quarantines C's current content
for P, stages the accepted lines, appends the customers not yet stored in any
other period to the dimension (as C's increment for P), stores the facts and
builds the activity mart. Each output replaces only the (C, P) leaf, so a
rerun of a corrected month repeats cleanly and a stopped run is repaired by
running again.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions import customer_line, fact_line, mart_line
from feedmart.operators.delivery import current_content, current_files
from feedmart.operators.feeds import STAGED_COLUMNS, stage_columns, validate
from feedmart.operators.star import (DIMENSION_COLUMNS, FACT_COLUMNS, MART_COLUMNS, activity_mart,
                                     new_customers, project_customers, project_facts,
                                     staging_statistics)
from feedmart.plans.base import (
    LineCount, check_client_code, check_complete, check_period, current_staged, default_client_period, delivered_months, tables)
from feedmart.plans.sql_base import SNAPSHOT_CTE, STAGED_CURRENT_WITH
from feedmart.session import new_run_dir
from feedmart.sources.dimension import parse_stored_customers
from feedmart.sources.tables import FeedTables
from feedmart.sources.text_feeds import feed_lines_from_text
from feedmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)
KEYS = ["client_code", "period"]


def dimension_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored customer increment line as a typed row; an unparseable
    stored line stops the job."""
    return parse_stored_customers(tables(spark, folder).increments)


DIMENSION_SNAPSHOT_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT line_id, client_code, period, cust_id, reg_date, region_id FROM snapshot"""


def customer_delta(spark: SparkSession, folder: str, client: str | None = None,
                   period: str | None = None) -> DataFrame:
    """Customers of (client, period) not stored under any other period of the
    client: the increment a load of that month appends. Defaults to the
    largest client and its latest month."""
    t = tables(spark, folder)
    if client is None or period is None:
        client, period = default_client_period(t)
    check_client_code(client), check_period(period)
    staged = current_staged(t).where((F.col("client_code") == client) & (F.col("period") == period))
    history = (parse_stored_customers(t.increments)
               .where((F.col("client_code") == client) & (F.col("period") != period)))
    return new_customers(project_customers(staged), history)


def _default_pair_sql(body: str) -> str:
    return STAGED_CURRENT_WITH + "," + SNAPSHOT_CTE + """,
pick AS (SELECT client_code, max(period) AS period FROM current_content GROUP BY client_code
         ORDER BY count(*) DESC, client_code LIMIT 1)""" + body


CUSTOMER_DELTA_SQL = _default_pair_sql("""
SELECT s.cust_id, s.reg_date, s.region_id FROM staged s JOIN pick USING (client_code, period)
WHERE NOT EXISTS (SELECT 1 FROM snapshot h WHERE h.client_code = s.client_code
                  AND h.period <> s.period AND h.cust_id = s.cust_id)""")


@dataclass(frozen=True)
class LoadTargets:
    """(client, period) pairs loaded together; a client appears at most once,
    so the loads are independent."""

    pairs: tuple[tuple[str, str], ...]

    def __post_init__(self):
        clients = [c for c, _ in self.pairs]
        if len(set(clients)) != len(clients):
            raise ValueError("each client can be loaded for one period at a time")
        for c, p in self.pairs:
            check_client_code(c), check_period(p)

    def frame(self, spark: SparkSession) -> DataFrame:
        return F.broadcast(spark.createDataFrame(list(self.pairs), "client_code string, period string"))

    def history(self, stored: DataFrame) -> DataFrame:
        """Stored rows of the target clients under every period except the
        one being loaded. The condition is a literal predicate on the
        partition columns, so the target leaves are pruned from the scan and
        never read while they are being replaced."""
        keep = None
        for c, p in self.pairs:
            cond = (F.col("client_code") == c) & (F.col("period") != p)
            keep = cond if keep is None else keep | cond
        return stored.where(keep)

    def restrict(self, df: DataFrame, spark: SparkSession) -> DataFrame:
        """Rows of ``df`` belonging to the targets; the client and period
        filters reach the Parquet scan."""
        clients = sorted({c for c, _ in self.pairs})
        periods = sorted({p for _, p in self.pairs})
        pruned = df.where(F.col("client_code").isin(clients) & F.col("period").isin(periods))
        if len(self.pairs) == 1:
            return pruned
        return pruned.join(self.frame(spark), KEYS, "left_semi")


def _write(wh: Warehouse, df: DataFrame, area: str, targets: LoadTargets) -> None:
    if len(targets.pairs) == 1:
        client, period = targets.pairs[0]
        wh.write_leaf(df.drop(*[k for k in KEYS if k in df.columns]), area, client, period)
    else:
        wh.write_partitions(df, area, targets.pairs)


def _check_registered(t: FeedTables, targets: LoadTargets) -> None:
    wanted = sorted({c for c, _ in targets.pairs})
    known = {r[0] for r in t.clients.where(F.col("client_code").isin(wanted))
             .select("client_code").collect()}
    missing = [c for c in wanted if c not in known]
    if missing:
        raise ValueError(f"unknown client code(s): {', '.join(missing)}")


def text_dimension(wh: Warehouse) -> DataFrame:
    """The customer dimension that a warehouse stores as text, parsed; a line that can't be
    read stops the job."""
    lines = wh.read("dim_text").withColumnRenamed("value", "line")
    return (parse_stored_customers(lines.withColumn("line_id", F.concat_ws("/", *KEYS)))
            .select(*KEYS, *DIMENSION_COLUMNS))


def load(spark: SparkSession, t: FeedTables, wh: Warehouse, targets: LoadTargets,
         as_text: bool = False) -> None:
    """Run the monthly load for every target pair and store all five outputs. With
    ``as_text`` the dimension is read from and stored as text lines.

    Order of writes: quarantine, dimension increment, facts, mart, statistics.
    History is read from the other periods only, so outputs a stopped run left
    under a target period never influence the rerun, and each write replaces
    its leaf as a whole. Any failure raises.
    """
    _check_registered(t, targets)
    received, gated = LineCount(), LineCount()
    content = received.watch(targets.restrict(current_content(t.lines, t.files), spark))
    # Gate and stage once; keep what the five writes need (not the split
    # fields), spilling to disk when a client-month outgrows memory.
    judged = (stage_columns(validate(content, t.clients), t.regions, t.outlets)
              .select(*STAGED_COLUMNS, "line", "accepted", "failed_rule")
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        gated.watch(judged)  # counting fills the cache; nothing is written yet
        check_complete(received, gated)
        rejected = judged.where(~F.col("accepted")).select(
            "client_code", "period", "file_id", "line_no", "line", "failed_rule")
        _write(wh, rejected, "bad_data", targets)

        staged = judged.where(F.col("accepted")).select(*STAGED_COLUMNS)
        dimension = text_dimension(wh) if as_text else wh.read("dim")
        history = targets.history(dimension).select("client_code", *DIMENSION_COLUMNS)
        delta = new_customers(project_customers(staged, ["client_code", "period"]), history,
                              ["client_code"])
        if len(targets.pairs) > 1:
            # The increment is written into the area that history is read
            # from; cut the lineage first (reliable checkpoint, shared folder).
            delta = delta.checkpoint()
        if as_text:
            lines = delta.select(*KEYS, customer_line(*[F.col(c) for c in DIMENSION_COLUMNS]).alias("value"))
            _write(wh, lines, "dim_text", targets)
        else:
            _write(wh, delta, "dim", targets)

        facts = project_facts(staged, KEYS)
        _write(wh, facts, "fact", targets)

        customers = (history.unionByName(delta.select("client_code", *DIMENSION_COLUMNS))
                     .join(targets.frame(spark), "client_code"))
        mart = activity_mart(customers, facts, F.col("period"), KEYS)
        _write(wh, mart.select(*KEYS, *MART_COLUMNS), "mart", targets)

        _write(wh, staging_statistics(staged), "stats", targets)
    finally:
        judged.unpersist()


def stored(wh: Warehouse, area: str, targets: LoadTargets, spark: SparkSession) -> DataFrame:
    """Stored rows of an area for the target pairs."""
    return targets.restrict(wh.read(area), spark)


def seed_clients(wh: Warehouse, t: FeedTables, clients: Sequence[str] | None = None) -> None:
    """Store the previous system's increments (of ``clients``) in the
    dimension area; rerunning it rewrites the same leaves."""
    snapshot = parse_stored_customers(t.increments)
    if clients is not None:
        snapshot = snapshot.where(F.col("client_code").isin(list(clients)))
    wh.seed_dimension(snapshot)


def fresh_warehouse(spark: SparkSession, t: FeedTables, clients: Sequence[str] | None = None,
                    root: str | None = None) -> Warehouse:
    """A new warehouse seeded only with the stored increments (of ``clients``)."""
    wh = Warehouse(spark, root or new_run_dir(spark, "warehouse"))
    seed_clients(wh, t, clients)
    return wh


def monthly_load(spark: SparkSession, folder: str, client: str | None = None,
                 period: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Load one client's month and return the stored mart.

    Client and period are checked before any read of the feeds or write. With
    no ``warehouse`` a new one, seeded only with the stored increments, is made
    under the shared run folder. Defaults: the largest client and its latest
    month.
    """
    if client is not None:
        check_client_code(client)
    if period is not None:
        check_period(period)
    t = tables(spark, folder)
    if client is None or period is None:
        client, period = default_client_period(t)
    targets = LoadTargets(((client, period),))
    _check_registered(t, targets)
    wh = Warehouse(spark, warehouse) if warehouse else fresh_warehouse(spark, t, [client])
    load(spark, t, wh, targets)
    return stored(wh, "mart", targets, spark).select(*MART_COLUMNS)


MONTHLY_LOAD_SQL = _default_pair_sql(""",
hist AS (SELECT h.client_code, h.cust_id, h.reg_date, h.region_id FROM snapshot h JOIN pick p
         ON h.client_code = p.client_code AND h.period <> p.period),
cur AS (SELECT s.client_code, s.cust_id, s.reg_date, s.region_id, s.orders_cnt, s.payment_sum
        FROM staged s JOIN pick USING (client_code, period)),
dim AS (SELECT * FROM hist UNION ALL
        SELECT client_code, cust_id, reg_date, region_id FROM cur c
        WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.cust_id = c.cust_id))
SELECT d.cust_id, coalesce(c.orders_cnt, 0)::INTEGER AS orders_cnt,
  coalesce(c.payment_sum, 0.0)::DOUBLE AS payment_sum,
  CAST(date_diff('day', d.reg_date, CAST((SELECT period FROM pick) || '-01' AS DATE)) AS INTEGER)
    AS days_old,
  d.region_id
FROM dim d LEFT JOIN cur c ON c.cust_id = d.cust_id""")


def fact_history(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """The order fact table of all clients and months, stored partitioned by
    client and period (each leaf replaced when its month reloads)."""
    t = tables(spark, folder)
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "warehouse"))
    wh.write_partitions(project_facts(current_staged(t), KEYS), "fact", delivered_months(t))
    return wh.read("fact").select(*KEYS, *FACT_COLUMNS)


FACT_HISTORY_SQL = STAGED_CURRENT_WITH + """
SELECT client_code, period, cust_id, orders_cnt, payment_sum FROM staged"""


def export_recommender_files(spark: SparkSession, folder: str, client: str | None = None,
                             period: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Load one client-month and write its dimension increment, facts and mart
    as header-less comma-separated text for the recommender.

    Returns (kind, line) with kind 'dim', 'fact' or 'mart', one line per row,
    repeats kept. Text leaves replace earlier text of the same month.
    """
    t = tables(spark, folder)
    if client is None or period is None:
        client, period = default_client_period(t)
    targets = LoadTargets(((client, period),))
    _check_registered(t, targets)
    wh = Warehouse(spark, warehouse) if warehouse else fresh_warehouse(spark, t, [client])
    load(spark, t, wh, targets)
    dim = stored(wh, "dim", targets, spark)
    fact = stored(wh, "fact", targets, spark)
    mart = stored(wh, "mart", targets, spark)
    texts = {
        "dim": dim.select(customer_line(F.col("cust_id"), F.col("reg_date"), F.col("region_id"))
                          .alias("value")),
        "fact": fact.select(fact_line(F.col("cust_id"), F.col("orders_cnt"), F.col("payment_sum"))
                            .alias("value")),
        "mart": mart.select(mart_line(*[F.col(c) for c in MART_COLUMNS]).alias("value")),
    }
    out = None
    for kind, lines in texts.items():
        wh.write_leaf(lines, f"{kind}_text", client, period)
        back = wh.read(f"{kind}_text", client).where(F.col("period") == period).select(
            F.lit(kind).alias("kind"), F.col("value").alias("line"))
        out = back if out is None else out.unionByName(back)
    return out


def delivering_clients(t: FeedTables, period: str) -> list[str]:
    """Registered clients with at least one file for ``period``."""
    delivered = (t.files.where(F.col("period") == period).select("client_code").distinct()
                 .join(t.clients.select("client_code"), "client_code"))
    return sorted(r[0] for r in delivered.collect())


def load_all_clients_for_period(spark: SparkSession, folder: str, period: str | None = None,
                                warehouse: str | None = None) -> DataFrame:
    """The scheduled monthly entry point: load every client that delivered at
    least one file for ``period`` (default: the latest delivered period).

    All clients load together in one set of jobs. If that fails, each client
    is loaded on its own so one client's failure does not stop the others;
    the failures are raised together at the end.
    """
    if period is not None:
        check_period(period)
    t = tables(spark, folder)
    if period is None:
        period = t.files.agg(F.max("period")).first()[0]
    clients = delivering_clients(t, period)
    seed = warehouse is None
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "warehouse"))
    targets = LoadTargets(tuple((c, period) for c in clients))
    if clients:
        try:
            if seed:
                seed_clients(wh, t, clients)
            load(spark, t, wh, targets)
        except Exception as bulk_error:
            log.warning("bulk load of %s failed (%s); loading clients one by one", period, bulk_error)
            failures = {}
            for c in clients:
                try:
                    if seed:
                        seed_clients(wh, t, [c])
                    load(spark, t, wh, LoadTargets(((c, period),)))
                except Exception as error:
                    failures[c] = error
            if failures:
                raise RuntimeError(f"load of {period} failed for: " + ", ".join(
                    f"{c} ({e})" for c, e in sorted(failures.items())))
    return stored(wh, "mart", targets, spark).select("client_code", *MART_COLUMNS)


LOAD_ALL_CLIENTS_FOR_PERIOD_SQL = STAGED_CURRENT_WITH + "," + SNAPSHOT_CTE + """,
p AS (SELECT max(period) AS period FROM feed_files),
tg AS (SELECT DISTINCT f.client_code, f.period FROM feed_files f JOIN p USING (period)
       JOIN feed_clients c USING (client_code)),
hist AS (SELECT h.client_code, h.cust_id, h.reg_date, h.region_id FROM snapshot h
         JOIN tg ON h.client_code = tg.client_code AND h.period <> tg.period),
cur AS (SELECT s.client_code, s.cust_id, s.reg_date, s.region_id, s.orders_cnt, s.payment_sum
        FROM staged s JOIN tg USING (client_code, period)),
dim AS (SELECT * FROM hist UNION ALL
        SELECT client_code, cust_id, reg_date, region_id FROM cur c
        WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.client_code = c.client_code
                          AND h.cust_id = c.cust_id))
SELECT d.client_code, d.cust_id, coalesce(c.orders_cnt, 0)::INTEGER AS orders_cnt,
  coalesce(c.payment_sum, 0.0)::DOUBLE AS payment_sum,
  CAST(date_diff('day', d.reg_date, CAST((SELECT period FROM p) || '-01' AS DATE)) AS INTEGER)
    AS days_old,
  d.region_id
FROM dim d LEFT JOIN cur c ON c.client_code = d.client_code AND c.cust_id = d.cust_id"""


def load_delivered_files(spark: SparkSession, folder: str, deliveries: DataFrame, client: str,
                         period: str, warehouse: str | None = None) -> DataFrame:
    """Run the monthly load on delivered text files instead of the feed-line
    table, and return the stored mart.

    ``deliveries`` lists one row per delivered file version: ``file_path``,
    ``file_id``, ``file_name``, ``client_code``, ``period`` and
    ``received_at``. Only the current versions of the client's month are read, so
    other files may be missing; one of these that is missing stops the job. Lines
    are read verbatim and numbered within each file, and line 1, the header, is
    dropped by position. The registry, lookups and stored increments come from
    ``folder``. Without a ``warehouse``, one that holds only the client's
    increments is made.
    """
    check_client_code(client), check_period(period)
    base = tables(spark, folder)
    wanted = current_files(deliveries.where((F.col("client_code") == client) & (F.col("period") == period)))
    t = FeedTables(lines=feed_lines_from_text(spark, wanted),
                   files=wanted.select("file_id", "file_name", "client_code", "period", "received_at"),
                   clients=base.clients, regions=base.regions, outlets=base.outlets,
                   increments=base.increments)
    targets = LoadTargets(((client, period),))
    _check_registered(t, targets)
    wh = Warehouse(spark, warehouse) if warehouse else fresh_warehouse(spark, t, [client])
    load(spark, t, wh, targets)
    return stored(wh, "mart", targets, spark).select(*MART_COLUMNS)


def load_onto_text_dimension(spark: SparkSession, folder: str, warehouse: str,
                             period: str = "2016-01") -> DataFrame:
    """Load a month of every client that delivered it onto a customer dimension that an
    earlier system stored as text, and return the whole dimension afterwards.

    The lines ``cust_id,reg_date,region_id`` lie in the warehouse's ``dim_text`` area, in
    one folder per client and period. New customers are stored there in the same form;
    only the folders of the loaded month are replaced."""
    check_period(period)
    t, wh = tables(spark, folder), Warehouse(spark, warehouse)
    targets = LoadTargets(tuple((c, period) for c in delivering_clients(t, period)))
    if targets.pairs:
        load(spark, t, wh, targets, as_text=True)
    return text_dimension(wh)
