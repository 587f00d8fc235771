"""A sequence of monthly loads against one warehouse."""

from collections import Counter

import pytest

from feedmart.plans.loads import LoadTargets, load, stored
from feedmart.sources.dimension import parse_stored_customers
from feedmart.sources.warehouse import Warehouse
from tests.feeds import FeedBuilder


def _line(key, region="Москва"):
    return f"K,{key},{region},2016-01-15,2,10.00"


@pytest.fixture()
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _dim(wh, client, spark):
    return Counter((r.period, r.cust_id, r.region_id) for r in wh.read("dim", client).collect())


def _mart_keys(wh, spark, client, period):
    rows = stored(wh, "mart", LoadTargets(((client, period),)), spark).collect()
    return Counter(r.cust_id for r in rows)


def test_load_sequence(spark, wh):
    fb = FeedBuilder(spark, clients=(("x", "branch"), ("y", "branch")))
    fb.deliver("x", "2016-06", [_line("A"), _line("B")])
    load(spark, fb.tables(), wh, LoadTargets((("x", "2016-06"),)))
    assert _dim(wh, "x", spark) == Counter({("2016-06", "KA", 30): 1, ("2016-06", "KB", 30): 1})

    fb.deliver("x", "2016-07", [_line("B", "Санкт-Петербург"), _line("C")])
    load(spark, fb.tables(), wh, LoadTargets((("x", "2016-07"),)))
    assert _mart_keys(wh, spark, "x", "2016-07") == Counter({"KA": 1, "KB": 1, "KC": 1})
    mart = {r.cust_id: r for r in stored(wh, "mart", LoadTargets((("x", "2016-07"),)), spark).collect()}
    assert mart["KA"].orders_cnt == 0 and mart["KA"].payment_sum == 0.0
    assert mart["KB"].region_id == 30  # the first load's region wins

    before = _dim(wh, "x", spark)
    load(spark, fb.tables(), wh, LoadTargets((("x", "2016-07"),)))  # a rerun changes nothing
    assert _dim(wh, "x", spark) == before

    fb.deliver("x", "2016-05", [_line("A"), _line("D")])  # an earlier month loaded late
    load(spark, fb.tables(), wh, LoadTargets((("x", "2016-05"),)))
    assert ("2016-05", "KD", 30) in _dim(wh, "x", spark)
    assert ("2016-05", "KA", 30) not in _dim(wh, "x", spark)

    fb.deliver("x", "2016-07", [_line("B")])  # a correction without C
    load(spark, fb.tables(), wh, LoadTargets((("x", "2016-07"),)))
    assert "KC" not in {k for _, k, _ in _dim(wh, "x", spark)}
    assert _mart_keys(wh, spark, "x", "2016-07") == Counter({"KA": 1, "KB": 1, "KD": 1})

    fb.deliver("y", "2016-07", [_line("A"), _line("A")])  # clients never share customers
    load(spark, fb.tables(), wh, LoadTargets((("y", "2016-07"),)))
    assert _mart_keys(wh, spark, "y", "2016-07") == Counter({"KA": 4})


def test_header_only_correction_empties_outputs(spark, wh):
    fb = FeedBuilder(spark, clients=(("x", "branch"),))
    fb.deliver("x", "2016-06", [_line("A"), "bad line"])
    load(spark, fb.tables(), wh, LoadTargets((("x", "2016-06"),)))
    assert wh.read("bad_data", "x").count() == 1
    fb.deliver("x", "2016-06", [])
    load(spark, fb.tables(), wh, LoadTargets((("x", "2016-06"),)))
    for area in ("bad_data", "dim", "fact", "mart"):
        assert wh.read(area, "x").count() == 0, area


def test_several_clients_at_once_equal_one_by_one(spark, tmp_path):
    fb = FeedBuilder(spark, clients=(("x", "branch"), ("y", "branch")),
                     increments=[("x", "2013-01", "KA,2012-01-01,30")])
    fb.deliver("x", "2016-06", [_line("A"), _line("B"), "junk"])
    fb.deliver("y", "2016-06", [_line("A")])
    t = fb.tables()
    together = Warehouse(spark, str(tmp_path / "a"))
    together.seed_dimension(parse_stored_customers(t.increments))
    load(spark, t, together, LoadTargets((("x", "2016-06"), ("y", "2016-06"))))
    apart = Warehouse(spark, str(tmp_path / "b"))
    apart.seed_dimension(parse_stored_customers(t.increments))
    for c in ("x", "y"):
        load(spark, t, apart, LoadTargets(((c, "2016-06"),)))
    for area in ("bad_data", "dim", "fact", "mart", "stats"):
        a = Counter(tuple(r) for r in together.read(area).collect())
        b = Counter(tuple(r) for r in apart.read(area).collect())
        assert a == b, area


def test_bad_arguments_stop_before_io(spark, wh):
    fb = FeedBuilder(spark, clients=(("x", "branch"),))
    with pytest.raises(ValueError):
        LoadTargets((("x", "2016-13"),))
    with pytest.raises(ValueError):
        LoadTargets((("../x", "2016-01"),))
    with pytest.raises(ValueError):
        load(spark, fb.tables(), wh, LoadTargets((("nobody", "2016-01"),)))
    assert wh.read("dim").count() == 0


def test_unparseable_stored_line_stops_the_load(spark, wh):
    fb = FeedBuilder(spark, clients=(("x", "branch"),), increments=[("x", "2013-01", "KA,notadate,1")])
    with pytest.raises(Exception):
        parse_stored_customers(fb.tables().increments).select("cust_id").collect()


def test_rerun_after_a_failed_first_load(spark, wh):
    import os
    fb = FeedBuilder(spark, clients=(("z", "branch"),))
    fb.deliver("z", "2016-06", [_line("A")])
    # What a first load that died mid-write leaves behind: a made-up attempt file.
    attempt = os.path.join(wh.leaf_path("dim", "z", "2016-06"), "_temporary", "0")
    os.makedirs(attempt)
    with open(os.path.join(attempt, "part-00000.parquet"), "wb") as f:
        f.write(b"PAR1 truncated")
    load(spark, fb.tables(), wh, LoadTargets((("z", "2016-06"),)))
    assert _dim(wh, "z", spark) == Counter({("2016-06", "KA", 30): 1})
    assert _mart_keys(wh, spark, "z", "2016-06") == Counter({"KA": 1})


def test_one_client_failing_does_not_stop_the_others(spark, tmp_path, monkeypatch):
    from feedmart.plans import loads as loads_module
    # A made-up stored line with an impossible date for client y.
    fb = FeedBuilder(spark, clients=(("x", "branch"), ("y", "branch")),
                     increments=[("x", "2013-01", "KQ,2012-01-01,30"), ("y", "2013-01", "KZ,notadate,1")])
    fb.deliver("x", "2016-06", [_line("A")])
    fb.deliver("y", "2016-06", [_line("B")])
    root = str(tmp_path / "w")
    monkeypatch.setattr(loads_module, "new_run_dir", lambda spark, purpose: root)
    with pytest.raises(RuntimeError, match="y"):
        loads_module.load_all_clients_for_period(spark, fb.tables(), "2016-06")
    wh = Warehouse(spark, root)
    assert _mart_keys(wh, spark, "x", "2016-06") == Counter({"KA": 1, "KQ": 1})
    assert wh.read("mart", "y").count() == 0
