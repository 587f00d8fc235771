"""One key per customer.

Clients write the same customer in different ways: an e-mail address in other letter
case, or a client number with and without the branch code before it. Marts then count one
person several times. This job finds such keys and stores a dimension and facts in which
each customer has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.operators.sizing import bounded_broadcast
from feedmart.operators.star import DIMENSION_COLUMNS, FACT_COLUMNS
from feedmart.plans.base import current_staged, tables
from feedmart.plans.sql_base import SNAPSHOT_CTE, STAGED_CURRENT_WITH
from feedmart.session import kept, new_run_dir
from feedmart.sources.dimension import parse_stored_customers
from feedmart.sources.tables import FeedTables
from feedmart.sources.warehouse import Warehouse, write_areas

KEYS = ["client_code", "period"]
NUMBER, BRANCH_AND_NUMBER = r"^[0-9]+\z", r"^\p{L}+([0-9]+)\z"


def unified_keys(customers: DataFrame, branch_clients: DataFrame) -> DataFrame:
    """The customer of every non-empty key of ``customers`` (client_code, cust_id, reg_date):
    client_code, cust_id, unified_id (the customer's smallest key) and keys (how many it has).

    Keys that differ in letter case only are one customer. For ``branch_clients``, so are a
    number and the same number after a branch code, if they share a registration date.
    Only the number itself can link different branch codes, and letter case does not
    change it. Every chain of matches therefore leads to one number: a single join finds
    whole customers, however many keys they have."""
    dated = (customers.where("cust_id != ''").select("client_code", "cust_id", "reg_date").distinct()
             .withColumn("folded", F.lower("cust_id")))
    sent = dated.join(bounded_broadcast(branch_clients.select("client_code").distinct()), "client_code", "left_semi")
    numbers = sent.where(F.col("cust_id").rlike(NUMBER)).select("client_code", F.col("cust_id").alias("number"), "reg_date")
    linked = (sent.withColumn("number", F.regexp_extract("cust_id", BRANCH_AND_NUMBER, 1)).where("number != ''")
              .join(numbers, ["client_code", "number", "reg_date"], "left_semi")
              .select("client_code", "folded", "number").distinct())
    same = Window.partitionBy("client_code", F.coalesce("number", "folded"))
    return (dated.select("client_code", "cust_id", "folded").distinct().join(linked, ["client_code", "folded"], "left")
            .select("client_code", "cust_id", F.min("cust_id").over(same).alias("unified_id"),
                    F.count(F.lit(1)).over(same).alias("keys")))


def first_rows(customers: DataFrame) -> DataFrame:
    """The dimension row of each ``unified_id``: the smallest of its first month. Rows without
    a key may be different people, so all rows of the first month with any stay."""
    named = (customers.where("unified_id != ''").groupBy("client_code", "unified_id")
             .agg(F.min(F.struct("period", "reg_date", "region_id")).alias("first"))
             .select("client_code", "first.period", F.col("unified_id").alias("cust_id"), "first.reg_date", "first.region_id"))
    nameless = customers.where("unified_id = ''")
    months = nameless.groupBy("client_code").agg(F.min("period").alias("period"))
    return named.unionByName(nameless.join(bounded_broadcast(months), KEYS, "left_semi")
                             .select(*KEYS, F.col("unified_id").alias("cust_id"), "reg_date", "region_id"))


def unify_customer_keys(spark: SparkSession, folder: str | FeedTables, warehouse: str | None = None) -> DataFrame:
    """Find the keys of one customer in the feeds and the stored increments, and store the
    dimension (one row per customer) and all facts under the unified keys. Returns
    :func:`unified_keys`."""
    t = tables(spark, folder)
    staged = kept(current_staged(t))
    customers = (staged.select(*KEYS, *DIMENSION_COLUMNS)
                 .unionByName(parse_stored_customers(t.increments).select(*KEYS, *DIMENSION_COLUMNS)))
    found = kept(unified_keys(customers, t.clients.where("feed_format = 'branch'")))
    # Only keys that change are looked up: never the empty one, which has very many rows.
    changed = found.where("cust_id != unified_id").select("client_code", "cust_id", "unified_id")

    def unify(rows: DataFrame) -> DataFrame:
        return rows.join(changed, ["client_code", "cust_id"], "left").withColumn("unified_id", F.coalesce("unified_id", "cust_id"))

    facts = unify(staged.select(*KEYS, *FACT_COLUMNS)).withColumn("cust_id", F.col("unified_id")).drop("unified_id")
    wh = Warehouse(spark, warehouse or new_run_dir(spark, "warehouse"))
    outputs = {"dim": first_rows(unify(customers)), "fact": facts}
    write_areas(wh, outputs, set().union(*[wh.existing_leaves(area) for area in outputs]))
    return found


UNIFY_CUSTOMER_KEYS_SQL = STAGED_CURRENT_WITH.replace("WITH ", "WITH RECURSIVE ", 1) + "," + SNAPSHOT_CTE + r""",
dated AS (SELECT DISTINCT client_code, cust_id, reg_date FROM (
            SELECT client_code, cust_id, reg_date FROM staged UNION ALL
            SELECT client_code, cust_id, reg_date FROM snapshot) WHERE cust_id <> ''),
every AS (SELECT DISTINCT client_code, cust_id FROM dated),
pairs AS (
  SELECT a.client_code, a.cust_id AS a, b.cust_id AS b FROM every a
    JOIN every b ON b.client_code = a.client_code AND lower(b.cust_id) = lower(a.cust_id)
  UNION SELECT a.client_code, a.cust_id, b.cust_id FROM dated a JOIN dated b
    ON b.client_code = a.client_code AND b.reg_date = a.reg_date
    AND b.cust_id = regexp_extract(a.cust_id, '^\p{L}+([0-9]+)$', 1)
  WHERE a.client_code IN (SELECT client_code FROM feed_clients WHERE feed_format = 'branch')),
links AS (SELECT * FROM pairs UNION SELECT client_code, b, a FROM pairs),
reach AS (SELECT client_code, cust_id AS a, cust_id AS b FROM every
          UNION SELECT r.client_code, r.a, l.b FROM reach r JOIN links l ON l.client_code = r.client_code AND l.a = r.b)
SELECT client_code, a AS cust_id, min(b) AS unified_id, count(*)::BIGINT AS keys FROM reach GROUP BY 1, 2"""
