"""The quarantine gates the feed once, and no load loses or repeats lines."""

import pytest
from pyspark.sql import functions as F

from feedmart.plans import gate, loads
from feedmart.plans.base import current_validated
from feedmart.sources.warehouse import Warehouse
from dataclasses import replace

from tests.feeds import FeedBuilder

GOOD, BAD = "A,1,Москва,2015-02-02,1,1.00", "A,1,Москва,2015-02-30,1,1.00"


def feed(spark, clients=(("br", "branch"),)):
    b = FeedBuilder(spark, clients=clients)
    b.deliver("br", "2016-01", [GOOD, BAD, BAD])
    b.deliver("br", "2016-02", [BAD])
    return b


def test_both_quarantine_areas_come_from_one_pass(spark, tmp_path):
    t, seen = feed(spark).tables(), spark.sparkContext.accumulator(0)

    def count(line):
        seen.add(1)
        return line

    watched = current_validated(t).withColumn("line", F.udf(count)("line"))
    rows = gate.quarantine_rejects(spark, replace(t, validated=watched), str(tmp_path))
    assert rows.count() == 3 and seen.value == 3  # the rejected lines, once each
    text = Warehouse(spark, str(tmp_path)).read("bad_data_text")
    assert sorted(map(tuple, text.select("period", "value").collect())) == [("2016-01", BAD)] * 2 + [("2016-02", BAD)]


def test_a_rerun_clears_months_without_rejects(spark, tmp_path):
    b = feed(spark)
    gate.quarantine_rejects(spark, b.tables(), str(tmp_path))
    b.deliver("br", "2016-02", [GOOD])
    assert {r.period for r in gate.quarantine_rejects(spark, b.tables(), str(tmp_path)).collect()} == {"2016-01"}
    assert {r.period for r in Warehouse(spark, str(tmp_path)).read("bad_data_text").collect()} == {"2016-01"}


def test_repeated_lines_stop_a_load_before_it_writes(spark, tmp_path):
    t = feed(spark).tables()
    twice = replace(t, clients=t.clients.union(t.clients))
    with pytest.raises(ValueError, match="3 lines were received, but 6"):
        loads.monthly_load(spark, twice, "br", "2016-01", str(tmp_path))
    assert not list(tmp_path.iterdir())
    with pytest.raises(ValueError, match="4 lines were received, but 8"):
        gate.quarantine_rejects(spark, twice)
