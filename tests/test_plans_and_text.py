"""Plan shape of the core stage, and text files read back line by line."""

import contextlib
import io


from feedmart.operators.delivery import current_content
from feedmart.operators.feeds import stage, validate
from feedmart.plans.backfill import plan_backfill
from feedmart.plans.loads import LoadTargets
from feedmart.sources.tables import FeedTables
from feedmart.sources.text_feeds import read_feed_text


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_load_stage_is_pushed_down_broadcast_and_jvm_only(spark, sf0001):
    t = FeedTables.load(spark, sf0001)
    content = LoadTargets((("zarvo", "2015-06"),)).restrict(current_content(t.lines, t.files), spark)
    plan = _plan(stage(validate(content, t.clients), t.regions, t.outlets))
    assert "EqualTo(client_code,zarvo)" in plan and "EqualTo(period,2015-06)" in plan
    assert "GreaterThan(line_no,1)" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "received_at" not in plan.split("(1) Scan parquet")[1].split("(2)")[0]


def test_history_read_prunes_the_loaded_leaf(spark, tmp_path):
    from feedmart.sources.warehouse import Warehouse
    wh = Warehouse(spark, str(tmp_path / "w"))
    rows = spark.createDataFrame([("a", None, 1, "x", "2016-01"), ("b", None, 1, "x", "2016-02")],
                                 "cust_id string, reg_date date, region_id int, "
                                 "client_code string, period string")
    wh.write_partitions(rows, "dim")
    history = LoadTargets((("x", "2016-02"),)).history(wh.read("dim"))
    assert "PartitionFilters" in _plan(history)
    assert [r.cust_id for r in history.collect()] == ["a"]


def test_text_files_keep_every_line_and_number_it(spark, tmp_path):
    # Made-up feed files: a header, a blank line, a quoted comma and CRLF endings.
    texts = {
        "a.csv": "branch,client_id\r\nAA,1,x\r\n\r\n\"q,1\",2\r\n",
        "b.csv": "h\n" + "".join(f"L{i},{i}\n" for i in range(5000)),
    }
    for name, body in texts.items():
        (tmp_path / name).write_bytes(body.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_feed_text(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_path.rsplit("/", 1)[1], {})[r.line_no] = r.line
    assert by_file["a.csv"] == {1: "branch,client_id\r", 2: "AA,1,x\r", 3: "\r", 4: "\"q,1\",2\r"}
    assert len(by_file["b.csv"]) == 5001 and by_file["b.csv"][1] == "h"
    assert all(by_file["b.csv"][i + 2] == f"L{i},{i}" for i in range(5000))


def test_broadcast_only_within_the_checked_bound(spark):
    from feedmart.operators.sizing import bounded_broadcast
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(big.join(bounded_broadcast(small, 10), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(bounded_broadcast(small, 4), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_load_from_delivered_text_files(spark, tmp_path):
    import datetime as dt
    from collections import Counter

    from feedmart.plans.loads import LoadTargets, load, load_delivered_files, stored
    from feedmart.sources.warehouse import Warehouse
    from tests.feeds import BRANCH_HEADER, FeedBuilder

    # Made-up deliveries: a CRLF file, a second chunk, and a corrected first chunk.
    versions = [
        ("x_2016-06_000.csv", [BRANCH_HEADER, "AB,1,Москва,2016-01-05,2,10.00", "AB,2,Москва,2016-01-06,1,n/a",
                               "bad"], "\r\n"),
        ("x_2016-06_001.csv", [BRANCH_HEADER, "AB,3,Санкт-Петербург,2016-02-01,4,40.00"], "\n"),
        ("x_2016-06_000.csv", [BRANCH_HEADER, "AB,1,Москва,2016-01-05,3,30.00"], "\r\n"),
    ]
    fb = FeedBuilder(spark, clients=(("x", "branch"),))
    rows = []
    for i, (name, lines, sep) in enumerate(versions, start=1):
        path = tmp_path / f"v{i}.csv"
        path.write_bytes(sep.join(lines).encode() + sep.encode())
        text_lines = [line + "\r" if sep == "\r\n" else line for line in lines]
        fb.deliver("x", "2016-06", text_lines[1:], file_name=name, header=text_lines[0])
        rows.append((str(path), i, name, "x", "2016-06", dt.datetime(2020, 1, 1 + i)))
    deliveries = spark.createDataFrame(rows, "file_path string, file_id bigint, file_name string, "
                                             "client_code string, period string, received_at timestamp")
    tables_dir = tmp_path / "tables"
    t = fb.tables()
    for name, df in (("feed_clients", t.clients), ("region_lov", t.regions),
                     ("outlet_regions", t.outlets), ("customer_increments", t.increments),
                     ("feed_lines", t.lines), ("feed_files", t.files)):
        df.write.parquet(f"{tables_dir}/{name}.parquet")
    from_text = load_delivered_files(spark, str(tables_dir), deliveries, "x", "2016-06",
                                     str(tmp_path / "w1"))
    wh = Warehouse(spark, str(tmp_path / "w2"))
    load(spark, t, wh, LoadTargets((("x", "2016-06"),)))
    from_table = stored(wh, "mart", LoadTargets((("x", "2016-06"),)), spark).select(*from_text.columns)
    assert Counter(map(tuple, from_text.collect())) == Counter(map(tuple, from_table.collect()))
    assert sorted(r.cust_id for r in from_text.collect()) == ["AB1", "AB3"]
