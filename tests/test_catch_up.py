"""The catch-up run on small made-up feeds, and the text dimension."""

import datetime as dt

import pytest

from feedmart.plans.catch_up import load_new_deliveries
from feedmart.plans.loads import load_onto_text_dimension
from feedmart.sources.warehouse import Warehouse
from tests.feeds import FeedBuilder


def lines(*keys):
    return [f"A,{k},Москва,2015-01-02,1,2.50" for k in keys]


def report(df):
    return {tuple(r)[:2]: tuple(r)[2:] for r in df.collect()}


def test_only_new_deliveries_are_loaded(spark, tmp_path):
    fb = FeedBuilder(spark)
    fb.deliver("br", "2016-01", lines(1, 2))
    fb.deliver("br", "2016-02", lines(2, 3, 3))
    since = fb._day + dt.timedelta(hours=1)
    fb.deliver("br", "2016-01", [])                       # all of January withdrawn
    fb.deliver("br", "2016-03", [*lines(1, 3), "broken"])
    fb.deliver("ou", "2016-03", ["m@example.com,1,1450000000,1,2.5"])
    root, t = str(tmp_path / "wh"), fb.tables()
    load_new_deliveries(spark, t, root, since.replace(year=2000))  # an empty warehouse: everything is new
    first = load_new_deliveries(spark, t, since=since.replace(tzinfo=dt.timezone.utc))
    # new files, rejects, new customers, facts, mart rows
    assert report(first) == {("br", "2016-01"): (1, 0, 0, 0, 2),
                             ("br", "2016-03"): (1, 1, 1, 2, 3), ("ou", "2016-03"): (1, 0, 1, 1, 1)}
    assert report(load_new_deliveries(spark, t, root)) == {}
    fb.deliver("br", "2016-02", lines(3), file_name="br_2016-02_001.csv")
    assert list(report(load_new_deliveries(spark, fb.tables(), root))) == [("br", "2016-02")]


def test_text_dimension_grows_in_its_own_form(spark, tmp_path):
    fb = FeedBuilder(spark)
    fb.deliver("br", "2016-01", lines(1, 2, 2))
    fb.deliver("ou", "2016-02", ["m@example.com,1,1450000000,1,2.5"])
    old = tmp_path / "dim_text" / "client_code=br" / "period=2014-05"
    old.mkdir(parents=True)
    (old / "data.txt").write_bytes(b"A1, 2014-05-01 ,30\n,2014-05-02,0\n")
    (old.parent / "period=2014-06").mkdir()
    (old.parent / "period=2014-06" / "data.txt").write_bytes(b"")
    got = load_onto_text_dimension(spark, fb.tables(), str(tmp_path)).collect()
    assert sorted((r.period, r.cust_id, str(r.reg_date), r.region_id) for r in got) == [
        ("2014-05", "", "2014-05-02", 0), ("2014-05", "A1", "2014-05-01", 30),
        ("2016-01", "A2", "2015-01-02", 30), ("2016-01", "A2", "2015-01-02", 30)]
    new = "".join(p.read_text() for p in (old.parent / "period=2016-01").glob("part-*"))
    assert new == "A2,2015-01-02,30\n" * 2
    assert (old / "data.txt").read_bytes() == b"A1, 2014-05-01 ,30\n,2014-05-02,0\n"
    assert Warehouse(spark, str(tmp_path)).read("mart").count() == 6  # 2 stored rows, and 2 new ones with 2 facts each
    (old / "data.txt").write_bytes(b"no customer\n")
    with pytest.raises(Exception, match="unparseable stored customer line br/2014-05"):
        load_onto_text_dimension(spark, fb.tables(), str(tmp_path))
