"""Reruns after header-only corrections, and feeds at the edge of the registry.
All lines are made up for the tests."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedmart.plans import backfill, deliveries, gate, loads, quality
from feedmart.plans.backfill import customer_age_profile, plan_backfill
from feedmart.plans.loads import LoadTargets, fresh_warehouse, load
from feedmart.streaming import ingest
from tests.feeds import FeedBuilder

GOOD, BAD = "KZ,41,Москва,2014-09-30,7,1520.25", "KZ,41,Москва,2014-09-30,many,1"


@pytest.mark.parametrize("job", [gate.quarantine_rejects, loads.fact_history, quality.staging_stats,
                                 backfill.backfill_all_periods])
def test_header_only_correction_clears_the_month(spark, tmp_path, job):
    feeds, root = FeedBuilder(spark), str(tmp_path / "wh")
    feeds.deliver("br", "2016-04", [GOOD, BAD])
    feeds.deliver("br", "2016-05", [GOOD.replace("41", "42"), BAD])
    assert {r.period for r in job(spark, feeds.tables(), warehouse=root).collect()} == {"2016-04", "2016-05"}
    feeds.deliver("br", "2016-05", [])
    assert {r.period for r in job(spark, feeds.tables(), warehouse=root).collect()} == {"2016-04"}


def test_unknown_client_writes_nothing(spark, tmp_path):
    feeds = FeedBuilder(spark)
    feeds.deliver("br", "2016-04", [GOOD])
    spark.sparkContext.getCheckpointDir()
    root = str(tmp_path / "wh")
    for job in (loads.monthly_load, loads.export_recommender_files):
        with pytest.raises(ValueError, match="unknown client"):
            job(spark, feeds.tables(), "nobody", "2016-04", warehouse=root)
    assert not os.path.exists(root)


def test_client_registered_for_a_later_month_misses_nothing(spark):
    feeds = FeedBuilder(spark)
    feeds.deliver("br", "2010-02", [GOOD])
    t = feeds.tables()
    late = t.clients.withColumn("first_period", F.when(F.col("client_code") == "ou", "2030-01").otherwise("2010-01"))
    missing = deliveries.missing_deliveries_frame(type(t)(t.lines, t.files, late, t.regions, t.outlets, t.increments))
    assert [tuple(r) for r in missing.collect()] == [("br", "2010-01")]


def test_carriage_return_inside_a_key_stays_in_its_line(spark):
    feeds = FeedBuilder(spark)
    feeds.deliver("ou", "2016-04", ["k\rit@example.org,1,1420070400,4,310.10"])
    lines = loads.export_recommender_files(spark, feeds.tables(), "ou", "2016-04").where("kind = 'fact'").collect()
    assert len(lines) == 1 and lines[0].line.startswith("k\rit@example.org,")


def test_final_sigma_is_an_ordinary_letter(spark):
    feeds = FeedBuilder(spark)
    feeds.deliver("ou", "2016-04", [f"{name},1,1420070400,4,1" for name in ("ΑΣ", "ασ")])
    assert [(r.email_lower, r.spellings) for r in quality.email_case_variants(spark, feeds.tables()).collect()] == [("ασ", 2)]


def test_one_late_chunk_makes_a_month_late(spark):
    feeds = FeedBuilder(spark)
    feeds._day = dt.datetime(2016, 5, 1)
    feeds.deliver("br", "2016-04", [GOOD], file_name="br_2016-04_000.csv")
    feeds._day = dt.datetime(2016, 7, 1)
    feeds.deliver("br", "2016-04", [GOOD], file_name="br_2016-04_001.csv")
    card = deliveries.client_delivery_scorecard(spark, feeds.tables()).where("client_code = 'br' and quarter = '2016-Q2'").first()
    assert (card.delivered_months, card.late_months) == (1, 1)


def test_running_totals_follow_new_files(spark, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    feeds, sent = FeedBuilder(spark), 0

    def publish():
        nonlocal sent
        t = feeds.tables()
        for name, table in (("feed_files", t.files), ("feed_clients", t.clients), ("region_lov", t.regions), ("outlet_regions", t.outlets)):
            table.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        t.lines.where(F.col("file_id") > sent).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        sent = len(feeds.files)

    feeds.deliver("br", "2016-04", [GOOD, GOOD.replace("41", "42")])
    publish()
    query = ingest.monthly_kpi_stream(
        spark, ingest.StreamSource(f"{folder}/landing"), ingest.Lookups(spark, folder),
        feeds.tables().lines.schema, out, every="1 second")
    try:
        query.processAllAvailable()
        assert [(r.period, r.accepted_lines) for r in ingest.monthly_kpis(spark, out).collect()] == [("2016-04", 2)]
        feeds.deliver("br", "2016-04", [GOOD])
        feeds.deliver("br", "2016-05", [GOOD] * 3)
        publish()
        query.processAllAvailable()
    finally:
        query.stop()
    totals = ingest.monthly_kpis(spark, out).orderBy("period").collect()
    assert [(r.period, r.accepted_lines) for r in totals] == [("2016-04", 1), ("2016-05", 3)]


def test_backfill_replaces_increments_under_loaded_months(spark, tmp_path):
    """Made-up increments under months that feeds cover too, loaded one by one and at once."""
    stored = [("br", "2015-12", "AB1,2015-01-01,30"), ("br", "2016-01", "AB1,2015-01-02,30"),
              ("br", "2016-02", "AB2,2015-01-02,30"), ("br", "2016-02", "AB3,2015-01-02,30"),
              ("br", "2016-03", "AB4,2015-01-02,30")]
    fb = FeedBuilder(spark, increments=stored)
    for period, keys in (("2016-01", "125"), ("2016-02", "13"), ("2016-03", "235")):
        fb.deliver("br", period, [f"AB,{k},Москва,2015-0{period[-1]}-09,1,1.00" for k in keys])
    t = fb.tables()
    wh = fresh_warehouse(spark, t, root=str(tmp_path))
    for period in ("2016-01", "2016-02", "2016-03"):
        load(spark, t, wh, LoadTargets((("br", period),)))
    b = plan_backfill(t)
    for area, made in (("dim", b.dimension.drop("from_increments")), ("mart", b.marts().drop("active"))):
        want = wh.read(area)
        assert Counter(map(tuple, made.select(*want.columns).collect())) == Counter(map(tuple, want.collect())), area
    profile = {r.period: r for r in customer_age_profile(spark, t).collect()}
    for r in b.marts().groupBy("period").agg(F.count(F.lit(1)).alias("n"), F.min("days_old").alias("least")).collect():
        assert (profile[r.period].mart_rows, profile[r.period].min_days_old) == (r.n, r.least)
