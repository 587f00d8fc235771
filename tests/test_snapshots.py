"""Snapshots: readers see whole loads only, and earlier months stay readable."""

import pytest

from feedmart.plans import snapshots
from feedmart.plans.backfill import plan_backfill
from feedmart.plans.loads import LoadTargets
from feedmart.sources.snapshots import SnapshotWarehouse
from tests.feeds import FeedBuilder

LINE = "A,{},Москва,2015-02-02,1,1.00"
AREAS = ("bad_data", "dim", "fact", "mart", "stats")


def feed(spark):
    b = FeedBuilder(spark, clients=[("br", "branch"), ("b2", "branch")],
                    increments=[("br", "2016-02", "A1,2015-01-01,30"), ("br", "2015-12", "A2,2015-01-01,30")])
    for period, keys in (("2016-01", [1, 3]), ("2016-02", [2, 4]), ("2016-03", [1, 5])):
        b.deliver("br", period, [LINE.format(k) for k in keys] + ["bad"])
    b.deliver("b2", "2016-02", [LINE.format(9)])
    return b.tables()


def content(wh):
    return {area: sorted(map(str, wh.read(area).select(sorted(wh.read(area).columns)).collect())) for area in AREAS}


def test_a_stopped_load_changes_nothing_and_a_rerun_carries_on(spark, tmp_path, monkeypatch):
    t = feed(spark)
    clean = sorted(map(tuple, snapshots.publish_month_snapshots(spark, t, str(tmp_path / "clean")).collect()))
    assert clean == [("2016-01", "br", 3, 2, 3), ("2016-02", "b2", 1, 1, 1), ("2016-02", "br", 3, 4, 3), ("2016-03", "b2", 1, 1, 0), ("2016-03", "br", 5, 6, 5)]

    # The first month of the same warehouse, then a load that stops before its mart.
    root = str(tmp_path / "stopped")
    whole = snapshots._publish_history
    monkeypatch.setattr(snapshots, "_publish_history", lambda t, wh, months, periods: whole(t, wh, months, periods[:1]))
    monkeypatch.setattr(snapshots, "load_and_publish", lambda *a: None)
    snapshots.publish_month_snapshots(spark, t, root)
    monkeypatch.undo()
    before = content(SnapshotWarehouse(spark, root))

    class Stopped(SnapshotWarehouse):
        def write_partitions(self, df, area, targets=None):
            if area == "mart":
                raise OSError("made up for the test")
            super().write_partitions(df, area, targets)

    wh = Stopped(spark, root)
    with pytest.raises(OSError):
        snapshots.load_and_publish(spark, t, wh, LoadTargets((("br", "2016-02"), ("b2", "2016-02"))), "2016-02")
    assert content(SnapshotWarehouse(spark, root)) == before

    again = snapshots.publish_month_snapshots(spark, t, root)
    assert sorted(map(tuple, again.collect())) == clean
    for name in ("2016-01", "2016-02", "2016-03"):
        assert content(SnapshotWarehouse(spark, root, name)) == content(SnapshotWarehouse(spark, str(tmp_path / "clean"), name))
    assert content(SnapshotWarehouse(spark, root, "2016-01")) == before
    columns = ["client_code", "period", "cust_id", "reg_date", "region_id"]
    last = SnapshotWarehouse(spark, root).read("dim").select(columns).collect()
    assert sorted(last) == sorted(plan_backfill(t).dimension.select(columns).collect())


def test_names_are_published_once(spark, tmp_path):
    wh = SnapshotWarehouse(spark, str(tmp_path))
    leaves = spark.createDataFrame([("br", "2016-01", wh.load)], "client_code string, period string, load string")
    wh.publish("x", leaves)
    with pytest.raises(ValueError, match="published already"):
        wh.publish("x", leaves)
    with pytest.raises(ValueError, match="no snapshot"):
        SnapshotWarehouse(spark, str(tmp_path), "y")
    assert SnapshotWarehouse(spark, str(tmp_path)).read("dim").count() == 0
