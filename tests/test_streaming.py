"""Streams restarted part-way give the batch answer: no loss, no duplicates."""

import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedmart.operators.delivery import current_content, data_lines
from feedmart.operators.feeds import stage, validate
from feedmart.sources.tables import FeedTables
from feedmart.streaming import ingest
from tests.feeds import FeedBuilder


def _landing(spark, folder, target, upto=None):
    """Write the feed lines of each file version as its own Parquet file, in
    order of arrival (the first ``upto`` versions only)."""
    lines = FeedTables.load(spark, folder).lines.toPandas()
    order = (lines.groupby("file_id")["received_at"].min().sort_values(kind="stable").index.tolist())
    os.makedirs(target, exist_ok=True)
    for i, fid in enumerate(order[:upto]):
        path = os.path.join(target, f"{i:05d}.parquet")
        if not os.path.exists(path):
            pq.write_table(pa.Table.from_pandas(lines[lines.file_id == fid], preserve_index=False), path,
                           coerce_timestamps="us")
            time.sleep(0.01)
    return len(order)


def _staged_all(spark, folder):
    t = FeedTables.load(spark, folder)
    return stage(validate(data_lines(t.lines), t.clients), t.regions, t.outlets)


def test_ingest_restart_loses_and_duplicates_nothing(spark, sf0001, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    schema = FeedTables.load(spark, sf0001).lines.schema
    lookups = ingest.Lookups(spark, sf0001)
    source = ingest.StreamSource(landing, files_per_batch=40)
    total = _landing(spark, sf0001, landing, upto=100)
    ingest.ingest_stream(spark, source, lookups, schema, out)
    commits = os.path.join(out, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):  # as if stopped before the commit
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    _landing(spark, sf0001, landing, upto=total)
    ingest.ingest_stream(spark, source, lookups, schema, out)
    got = spark.read.parquet(f"{out}/staged").select(*ingest.INGEST_COLUMNS)
    want = _staged_all(spark, sf0001).select(*ingest.INGEST_COLUMNS)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.count() == rejected.select("file_id", "line_no").distinct().count()


def test_reject_counts_and_new_keys_survive_restart(spark, sf0001, tmp_path):
    landing, out, out2 = str(tmp_path / "l"), str(tmp_path / "o"), str(tmp_path / "o2")
    schema = FeedTables.load(spark, sf0001).lines.schema
    lookups = ingest.Lookups(spark, sf0001)
    source = ingest.StreamSource(landing, files_per_batch=50)
    total = _landing(spark, sf0001, landing, upto=120)
    ingest.reject_count_stream(spark, source, lookups, schema, out)
    ingest.new_customer_stream(spark, source, lookups, schema, out2)
    _landing(spark, sf0001, landing, upto=total)
    ingest.reject_count_stream(spark, source, lookups, schema, out)
    ingest.new_customer_stream(spark, source, lookups, schema, out2)
    t = FeedTables.load(spark, sf0001)
    judged = validate(data_lines(t.lines), t.clients)
    want = Counter((r.client_code, r.d, r.n, r.r) for r in judged.groupBy(
        "client_code", F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400)
                                             .cast("int")).alias("d"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("accepted")).alias("r")).collect())
    got = Counter(tuple(r) for r in ingest.reject_counts(spark, out).collect())
    assert got == want
    keys = ingest.new_customers_so_far(spark, out2)
    assert keys.count() == keys.select("client_code", "cust_id").distinct().count()
    staged = _staged_all(spark, sf0001)
    assert keys.count() == staged.select("client_code", "cust_id").distinct().count()


def test_first_lines_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    """Made-up feeds of which the later file reaches the stream first."""
    fb = FeedBuilder(spark)
    fb.deliver("br", "2016-01", ["AB,1,Москва,2015-01-01,1,1.00"])
    fb.deliver("br", "2016-02", ["AB,1,Москва,2015-01-01,1,1.00", "AB,2,Москва,2015-01-01,1,1.00"])
    t, out = fb.tables(), str(tmp_path / "out")
    for name, df in (("feed_clients", t.clients), ("region_lov", t.regions), ("outlet_regions", t.outlets)):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    source = ingest.StreamSource(str(tmp_path / "landing"))
    for emitted, file_id in ((2, 2), (3, 1)):
        t.lines.where(F.col("file_id") == file_id).coalesce(1).write.mode("append").parquet(source.folder)
        ingest.new_customer_stream(spark, source, ingest.Lookups(spark, str(tmp_path)), t.lines.schema, out)
        assert spark.read.parquet(f"{out}/emitted").count() == emitted
    got = {(r.cust_id, r.file_id, r.line_no, r.period) for r in ingest.new_customers_so_far(spark, out).collect()}
    assert got == {("AB1", 1, 2, "2016-01"), ("AB2", 2, 3, "2016-02")}


def test_monthly_totals_follow_corrections(spark, sf0001, tmp_path):
    landing, out = str(tmp_path / "l"), str(tmp_path / "o")
    tables = FeedTables.load(spark, sf0001)
    lookups = ingest.Lookups(spark, sf0001)
    source = ingest.StreamSource(landing, files_per_batch=200)
    _landing(spark, sf0001, landing)
    ingest.monthly_kpi_stream(spark, source, lookups, tables.lines.schema, out)
    got = {(r.client_code, r.period): tuple(r)[2:] for r in ingest.monthly_kpis(spark, out).collect()}
    content = current_content(tables.lines, tables.files)
    staged = stage(validate(content, tables.clients), tables.regions, tables.outlets)
    want = {(r.client_code, r.period): (r.a, r.c, r.o, r.p) for r in staged.groupBy("client_code", "period").agg(
        F.count(F.lit(1)).alias("a"), F.count_distinct("cust_id").alias("c"),
        F.sum(F.col("orders_cnt").cast("bigint")).alias("o"),
        F.coalesce(F.sum("payment_sum"), F.lit(0.0)).alias("p")).collect()}
    months = {(r.client_code, r.period) for r in content.select("client_code", "period").distinct().collect()}
    assert set(got) == months
    for k in months:
        a, c, o, p = want.get(k, (0, 0, 0, 0.0))
        assert got[k][:3] == (a, c, o) and abs(got[k][3] - p) < 1e-6, k


def _table_of_parts(spark, folder, target):
    """The tables of ``folder`` with the feed lines stored as a folder of part files."""
    for name in ("feed_files", "feed_clients", "region_lov", "outlet_regions"):
        os.symlink(f"{folder}/{name}.parquet", target / f"{name}.parquet")
    spark.read.parquet(f"{folder}/feed_lines.parquet").repartition(3).write.parquet(str(target / "feed_lines.parquet"))
    return str(target)


def _same_rows_from_parts(spark, query, folder, target):
    def rows(path):
        return Counter(tuple(round(v, 4) if isinstance(v, float) else v for v in r)
                       for r in query(spark, path).collect())
    got = rows(_table_of_parts(spark, folder, target))
    assert got and got == rows(folder)


def test_ingest_reads_a_table_of_part_files(spark, sf0001, tmp_path):
    _same_rows_from_parts(spark, ingest.stream_feed_ingest, sf0001, tmp_path)


def test_new_customers_read_a_table_of_part_files(spark, sf0001, tmp_path):
    _same_rows_from_parts(spark, ingest.stream_new_customers, sf0001, tmp_path)


def test_monthly_totals_read_a_table_of_part_files(spark, sf0001, tmp_path):
    _same_rows_from_parts(spark, ingest.stream_monthly_kpis, sf0001, tmp_path)


def test_reject_counts_read_a_table_of_part_files(spark, sf0001, tmp_path):
    _same_rows_from_parts(spark, ingest.stream_reject_counts, sf0001, tmp_path)


def test_scheduled_stream_keeps_running_until_stopped(spark, sf0001, tmp_path):
    landing, out = str(tmp_path / "l"), str(tmp_path / "o")
    _landing(spark, sf0001, landing, upto=30)
    schema = FeedTables.load(spark, sf0001).lines.schema
    query = ingest.ingest_stream(spark, ingest.StreamSource(landing, files_per_batch=10),
                                 ingest.Lookups(spark, sf0001), schema, out, every="1 second")
    try:
        assert query.isActive
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(f"{out}/staged")
    assert got.count() == got.select("file_id", "line_no").distinct().count() > 0
