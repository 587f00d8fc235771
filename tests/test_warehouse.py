"""Partitioned warehouse reads and writes."""

import os

from feedmart.sources.warehouse import Warehouse

ROWS = "cust_id string, orders_cnt int, payment_sum double, client_code string, period string"


def test_targets_without_rows_are_cleared(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "w"))
    wh.write_partitions(spark.createDataFrame(
        [("a", 1, 1.0, "x", "2016-01"), ("b", 1, 1.0, "x", "2016-02")], ROWS), "fact")
    wh.write_partitions(spark.createDataFrame([("c", 2, 2.0, "x", "2016-02")], ROWS), "fact",
                        [("x", "2016-01"), ("x", "2016-02"), ("x", "2016-03")])
    assert sorted((r.period, r.cust_id) for r in wh.read("fact").collect()) == [("2016-02", "c")]
    assert wh.existing_leaves("fact") == {("x", "2016-01"), ("x", "2016-02")}


def test_missing_and_temporary_only_folders_read_empty(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "w"))
    assert wh.read("dim").count() == 0
    os.makedirs(os.path.join(wh.leaf_path("dim", "x", "2016-01"), "_temporary", "0"))
    assert wh.read("dim", "x").count() == 0


def test_numeric_client_codes_stay_text(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "w"))
    wh.write_partitions(spark.createDataFrame(
        [("a", 1, 1.0, "007", "2016-01"), ("b", 1, 1.0, "7", "2016-01")], ROWS), "fact")
    assert sorted(r.client_code for r in wh.read("fact").collect()) == ["007", "7"]
