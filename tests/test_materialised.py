"""Reports give the same rows from materialised content as from the folder."""

from collections import Counter

import pytest

from feedmart.plans import activity, backfill, gate, quality
from feedmart.plans.base import materialise_current, tables


def _rows(df):
    return Counter(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def shared(spark, odd):
    return materialise_current(spark, odd)


@pytest.mark.parametrize("job", [
    gate.validate_feed, gate.reject_reasons_report, gate.custom_quality_rule,
    activity.monthly_client_kpis, activity.cohort_retention, activity.rfm_features,
    activity.top_customers_by_payment, quality.region_miss_report, quality.key_collision_report,
    quality.email_case_variants, quality.timezone_boundary_audit,
], ids=lambda j: j.__name__)
def test_materialised_content_gives_the_same_rows(spark, odd, shared, job):
    assert _rows(job(spark, shared)) == _rows(job(spark, odd))


@pytest.mark.parametrize("job", [backfill.customer_age_profile, backfill.mart_fanout_report,
                                 backfill.latest_mart_snapshot, backfill.compact_dimension],
                         ids=lambda j: j.__name__)
def test_backfill_reports_from_materialised_content(spark, odd, shared, job):
    assert _rows(job(spark, shared)) == _rows(job(spark, odd))


def test_backfill_reads_only_the_columns_it_needs(spark, odd):
    b = backfill.plan_backfill(tables(spark, odd))
    for rows in (b.staged, b.dimension):
        plan = rows.select("client_code", "cust_id")._jdf.queryExecution().executedPlan().toString()
        assert "cust_id" in plan and "reg_date" not in plan


def test_marts_hold_idle_active_and_repeated_rows(spark):
    staged = spark.createDataFrame([  # one customer with a fact given twice, one who pauses
        ("c", "2015-01", "a", 1, 10.0), ("c", "2015-02", "a", 2, 20.0), ("c", "2015-02", "a", 3, None),
        ("c", "2015-01", "b", 4, 40.0)], "client_code string, period string, cust_id string, orders_cnt int, payment_sum double")
    stored = spark.sql("""SELECT 'c' client_code, '2015-01' period, id cust_id, DATE'2014-12-31' reg_date, 5 region_id,
                          false from_increments FROM VALUES ('a'), ('b') AS t(id)""")
    loaded = spark.createDataFrame([("c", "2015-01"), ("c", "2015-02")], "client_code string, period string")
    b = backfill.Backfill(validated=staged, staged=staged, loaded=loaded, dimension=stored,
                          replaced=stored.drop("from_increments").where("false"))
    found = b.marts().select("period", "cust_id", "orders_cnt", "payment_sum", "days_old", "region_id", "active")
    assert _rows(found) == Counter([
        ("2015-01", "a", 1, 10.0, 1, 5, True), ("2015-01", "b", 4, 40.0, 1, 5, True),
        ("2015-02", "a", 2, 20.0, 32, 5, True), ("2015-02", "a", 3, 0.0, 32, 5, True),
        ("2015-02", "b", 0, 0.0, 32, 5, False)])
