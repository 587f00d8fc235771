"""A key holding a third of a month's lines, through gating, loads and marts."""

import pytest

from feedmart.plans import activity, backfill, quality
from feedmart.plans.backfill import plan_backfill
from feedmart.sources.tables import FeedTables
from tests.compare import assert_matches
from tests.feeds import FeedBuilder


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory):
    """Made-up outlet feeds: the empty e-mail on a third of the lines of
    every month, next to ordinary keys, repeats and a rejected line."""
    fb = FeedBuilder(spark, clients=(("ou", "outlet"), ("br", "branch")),
                     increments=[("ou", "2013-05", "k1@example.com,2013-05-01,30")])
    for m, period in enumerate(["2016-01", "2016-02", "2016-03"]):
        lines = [f",1,{1450000000 + i},1,{i}.50" for i in range(150)]
        lines += [f"k{i}@example.com,2,{1440000000 + i},{i % 4},{i}.25" for i in range(m * 50, m * 50 + 300)]
        lines += ["k7@example.com,2,1440000007,2,7.25", "bad,line"]
        fb.deliver("ou", period, lines)
        fb.deliver("br", period, [f"AB,{i},Москва,2015-01-0{1 + i % 9},1,1.00" for i in range(20)])
    folder = tmp_path_factory.mktemp("hot")
    t = fb.tables()
    for name, df in (("feed_lines", t.lines), ("feed_files", t.files), ("feed_clients", t.clients),
                     ("region_lov", t.regions), ("outlet_regions", t.outlets),
                     ("customer_increments", t.increments)):
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job,sql", [
    (activity.monthly_client_kpis, activity.MONTHLY_CLIENT_KPIS_SQL),
    (activity.rfm_features, activity.RFM_FEATURES_SQL),
    (activity.top_customers_by_payment, activity.TOP_CUSTOMERS_BY_PAYMENT_SQL),
    (quality.duplicate_key_report, quality.DUPLICATE_KEY_REPORT_SQL),
    (backfill.mart_fanout_report, backfill.MART_FANOUT_REPORT_SQL),
    (backfill.customer_age_profile, backfill.CUSTOMER_AGE_PROFILE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_hot_key_results_match_duckdb(spark, hot_folder, job, sql):
    assert_matches(job(spark, hot_folder), hot_folder, sql)


def test_hot_key_marts_multiply_as_stored(spark, hot_folder):
    marts = plan_backfill(FeedTables.load(spark, hot_folder)).marts().drop("active")
    assert_matches(marts, hot_folder, backfill.BACKFILL_MARTS_SQL)
    hot = marts.where("client_code = 'ou' AND cust_id = '' AND period = '2016-02'").count()
    assert hot == 150 * 150  # 150 stored rows of the key, each paired with its 150 facts
