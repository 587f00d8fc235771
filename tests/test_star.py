"""Dimension merge and activity mart on made-up rows with known outcomes."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from feedmart.operators.star import activity_mart, merge_dimension
from feedmart.plans.backfill import plan_backfill
from tests.feeds import FeedBuilder

D = dt.date
CUST = "cust_id string, reg_date date, region_id int"
FACT = "cust_id string, orders_cnt int, payment_sum double"


def test_merge_adds_only_unknown_keys(spark):
    history = spark.createDataFrame([("old", D(2014, 6, 2), 30), ("quiet", D(2013, 9, 9), 0)], CUST)
    current = spark.createDataFrame([("old", D(2014, 6, 2), 30), ("fresh", D(2015, 2, 14), 52)], CUST)
    merged, delta = merge_dimension(history, current)
    assert [tuple(r) for r in delta.collect()] == [("fresh", D(2015, 2, 14), 52)]
    assert sorted(r.cust_id for r in merged.collect()) == ["fresh", "old", "quiet"]


def test_merge_keeps_repeated_new_rows_and_ignores_changes(spark):
    history = spark.createDataFrame([("A", D(2016, 1, 1), 5)], CUST)
    current = spark.createDataFrame([("A", D(2016, 2, 2), 9), ("N", D(2016, 1, 1), 1),
                                     ("N", D(2016, 1, 1), 1), ("n", D(2016, 1, 1), 1)], CUST)
    _, delta = merge_dimension(history, current)
    assert Counter(r.cust_id for r in delta.collect()) == Counter({"N": 2, "n": 1})


def test_mart(spark):
    customers = spark.createDataFrame([("new", D(2015, 3, 5), 19), ("month", D(2015, 2, 1), 30),
                                       ("year", D(2014, 3, 1), 0)], CUST)
    facts = spark.createDataFrame([("month", 3, 70.5), ("new", 2, None), ("stranger", 9, 9.0)], FACT)
    mart = activity_mart(customers, facts, F.lit("2015-03"))
    assert Counter(tuple(r) for r in mart.collect()) == Counter([
        ("new", 2, 0.0, -4, 19), ("month", 3, 70.5, 28, 30), ("year", 0, 0.0, 365, 0)])


def test_repeated_keys_multiply_mart_rows(spark):
    customers = spark.createDataFrame([("K", D(2016, 1, 1), 1)] * 3, CUST)
    facts = spark.createDataFrame([("K", 1, 1.0)] * 3, FACT)
    assert activity_mart(customers, facts, F.lit("2016-08")).count() == 9


def test_backfilled_dimension_is_computed_once(spark):
    """Its uses read stored rows instead of joining the staged lines again. The line is made up."""
    fb = FeedBuilder(spark)
    fb.deliver("br", "2016-01", ["AB,1,Москва,2015-01-01,1,1.00"])
    dimension = plan_backfill(fb.tables()).dimension
    assert "Join" not in dimension._jdf.queryExecution().optimizedPlan().toString()
    assert [r.cust_id for r in dimension.collect()] == ["AB1"]
