"""Customers with several keys: which keys are one customer, and what is stored for them."""

from collections import Counter

from pyspark.sql import functions as F

from feedmart.plans.base import current_staged
from feedmart.plans.identities import UNIFY_CUSTOMER_KEYS_SQL, unify_customer_keys
from feedmart.sources.tables import FeedTables
from feedmart.sources.warehouse import Warehouse
from tests.compare import assert_matches
from tests.feeds import FeedBuilder


def test_matches_duckdb(spark, odd, sf0001):
    for folder in (odd, sf0001):
        assert_matches(unify_customer_keys(spark, folder), folder, UNIFY_CUSTOMER_KEYS_SQL)


def test_chains_of_keys_and_what_is_stored(spark, tmp_path):
    # Made-up customers. 77 has a date in common with AB77 and with CD77, which only it links.
    feeds = FeedBuilder(spark, increments=[("br", "2013-05", "ab77,2012-01-01,30"), ("br", "2013-05", "EF5,2012-02-02,30")])
    feeds.deliver("br", "2014-01", ["AB,77,Москва,2013-01-01,1,10.00", ",77,Москва,2013-01-01,2,20.00", ",5,Москва,2013-03-03,1,5.00"])
    feeds.deliver("br", "2014-02", [",77,Москва,2013-02-02,3,30.00", "CD,77,Москва,2013-02-02,4,40.00", "A1,77,Москва,2013-02-02,4,1.00"])
    feeds.deliver("ou", "2014-01", ["Ann@example.com,1,1388534400,1,1.00", "ann@EXAMPLE.com,1,1388534400,1,2.00",
                                    ",1,1388534400,1,3.00", ",1,1388534400,1,3.00", "77,1,1388534400,1,3.00", "x77,1,1388534400,1,3.00"])
    t, root = feeds.tables(), str(tmp_path / "wh")
    found = {(r.client_code, r.cust_id): (r.unified_id, r["keys"]) for r in unify_customer_keys(spark, t, root).collect()}
    assert found == {**{("br", k): ("77", 4) for k in ("77", "AB77", "CD77", "ab77")}, ("br", "EF5"): ("EF5", 1), ("br", "5"): ("5", 1),
                     ("br", "A177"): ("A177", 1), ("ou", "77"): ("77", 1), ("ou", "x77"): ("x77", 1),
                     **{("ou", k): ("Ann@example.com", 2) for k in ("Ann@example.com", "ann@EXAMPLE.com")}}
    wh = Warehouse(spark, root)
    stored = Counter((r.client_code, r.cust_id) for r in wh.read("dim").collect())
    assert stored == Counter({**{k: 1 for k in {(c, u) for (c, _), (u, _) in found.items()}}, ("ou", ""): 2})
    assert wh.read("dim").where("cust_id = '77' and client_code = 'br'").first()["period"] == "2013-05"
    total = [F.count("*"), F.sum("orders_cnt"), F.sum("payment_sum")]
    assert wh.read("fact").agg(*total).first() == current_staged(t).agg(*total).first()
    assert wh.read("fact").where("client_code = 'br' and cust_id = '77'").count() == 4
    unify_customer_keys(spark, t, root)  # a rerun replaces everything
    assert wh.read("fact").count() == 12 and wh.read("dim").count() == sum(stored.values())
