"""Gate and staging on lines with known outcomes."""

import datetime as dt

from pyspark.sql import functions as F

from feedmart.operators.delivery import current_content
from feedmart.operators.feeds import stage, validate
from feedmart.plans.quality import customer_attribute_drift
from tests.feeds import FeedBuilder

# All rows are made up for the tests, e-mails on reserved example domains.
BRANCH_OK = [
    ("KZ,41,Санкт-Петербург,2014-09-30,7,1520.25", "KZ41", 64, dt.date(2014, 9, 30)),
    ("KZ,42,Москва,2015-12-01,1,99.00", "KZ42", 30, dt.date(2015, 12, 1)),
    ("QA,7,Саратовская область,2016-01-31,25,120000.05", "QA7", 65, dt.date(2016, 1, 31)),
    ("QA,0007,Нарния,2011-02-28,2,14.99", "QA0007", 0, dt.date(2011, 2, 28)),
]
OUTLET_OK = [
    ("kit@example.org,2,1420070400,4,310.10", "kit@example.org", 64, dt.date(2015, 1, 1)),
    ("Lark@Example.org,1,1456790399,12,77.70", "Lark@Example.org", 30, dt.date(2016, 3, 1)),
]
BRANCH_BAD = [
    ("QA,8,Москва,2016-03-09,many,45.10", "count"),
    ("QA,8,Москва,2016-03-09", "field_count"),
    ("QA,8,Москва,yesterday,3,45.10", "date"),
    ("QA,8,Москва,2016-13-09,3,45.10", "date"),
    ("CE,7,Москва,2016-05-12,3,", "field_count"),
    ('CE,7,"a,b",2016-05-12,3,9.50', "field_count"),
    ("", "field_count"),
    ("CE,7,Москва, 2016-05-12,3,9.50", "date"),
    ("CE,7,Москва,2016-02-30,3,9.50", "date"),
    ("CE,7,Москва,0000-01-01,3,9.50", "date"),
    ("CE,7,Москва,+12016-05-12,3,9.50", "date"),
    ("CE,7,Москва,+300000-01-01,3,9.50", "date"),
    ("CE,7,Москва,2016-05-12,3.0,9.50", "count"),
    ("CE,7,Москва,2016-05-12,2147483648,9.50", "count"),
    ("QA,8,Москва,2016-03-09,٣,45.10", "count"),
]
OUTLET_BAD = [
    ("kit@example.org,2,1420070400,4,310.10,9", "field_count"),
    ("kit@example.org,2,1420o70400,4,310.10", "epoch"),
    ("kit@example.org,2,,four,310.10", "epoch"),
    ("a@example.com,1,1.5,1,5", "epoch"),
    ("a@example.com,1,1471823000000,1,5", "epoch"),
    ("a@example.com,1,9223372036854775807,1,5", "epoch"),
    ("a@example.com,1,1471823000,1.5,5", "count"),
]
BRANCH_EDGES = [
    ("CE,7,Москва,2016-05-12,3,9.50,,", "CE7", 30, 9.5),
    ("CE,7,Москва,2016-05-12,3, ,", "CE7", 30, None),
    ("CE,7,Москва,2016-05-12,3,n/a", "CE7", 30, None),
    ("CE , 7 , Москва ,2016-05-12, 3 , 9.50", "CE7", 30, 9.5),
    ("CE,7,Москва,2016-05-12,-3,-9.50\r", "CE7", 30, -9.5),
    (",7,,2016-05-12,3,9.50", "7", 0, 9.5),
    ("CE,7,москва,2016-05-12,3,9.50", "CE7", 0, 9.5),
]
OUTLET_EDGES = [
    ("A@example.com,01,1404160200,1,5", "A@example.com", 0, dt.date(2014, 7, 1)),
    ("a@example.com,3,1435696200,1,5", "a@example.com", 0, dt.date(2015, 6, 30)),
    (",1,0,1,5", "", 30, dt.date(1970, 1, 1)),
]


def _judge(spark):
    fb = FeedBuilder(spark)
    fb.deliver("br", "2016-05", [x[0] for x in BRANCH_OK + BRANCH_EDGES] + [x[0] for x in BRANCH_BAD])
    fb.deliver("ou", "2016-05", [x[0] for x in OUTLET_OK + OUTLET_EDGES] + [x[0] for x in OUTLET_BAD])
    t = fb.tables()
    validated = validate(current_content(t.lines, t.files), t.clients)
    return t, validated


def test_gate_names_first_failed_rule(spark):
    _, validated = _judge(spark)
    got = {(r.client_code, r.line): r.failed_rule for r in validated.collect()}
    for line, rule in BRANCH_BAD:
        assert got[("br", line)] == rule, line
    for line, rule in OUTLET_BAD:
        assert got[("ou", line)] == rule, line
    accepted = [x[0] for x in BRANCH_OK + BRANCH_EDGES + OUTLET_OK + OUTLET_EDGES]
    assert all(got[(c, line)] is None for (c, line) in got if line in accepted)


def test_every_line_lands_once(spark):
    _, validated = _judge(spark)
    assert validated.where(F.col("accepted").isNull()).count() == 0
    assert (validated.where("accepted").count() + validated.where("not accepted").count()
            == validated.count())


def test_staging(spark):
    t, validated = _judge(spark)
    staged = {(r.file_id, r.line_no): r for r in stage(validated, t.regions, t.outlets).collect()}
    where = {r.line: (r.file_id, r.line_no) for r in validated.collect()}
    for line, key, region, date in BRANCH_OK + OUTLET_OK + OUTLET_EDGES:
        row = staged[where[line]]
        assert (row.cust_id, row.region_id, row.reg_date) == (key, region, date), line
    for line, key, region, payment in BRANCH_EDGES:
        row = staged[where[line]]
        assert (row.cust_id, row.region_id, row.payment_sum) == (key, region, payment), line


def test_region_list_numbers_names_from_one(spark):
    from feedmart.operators.feeds import region_keys, region_table
    regions = region_table(spark, ["Алтайский край", "Амурская область", "Москва"])
    assert [tuple(r) for r in regions.orderBy("region_id").collect()] == [
        (1, "Алтайский край"), (2, "Амурская область"), (3, "Москва")]
    outlets = spark.createDataFrame([("1", "Москва")], "outlet_code string, region_name string")
    keys = {(r.feed_format, r.region_key): r.region_id for r in region_keys(regions, outlets).collect()}
    assert keys[("outlet", "1")] == 3 and keys[("branch", "Амурская область")] == 2


def test_caller_rule_can_be_a_pandas_udf(spark):
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    from feedmart.operators.feeds import apply_rule, stage_columns

    @pandas_udf("boolean")
    def known_domain(cust_id: pd.Series) -> pd.Series:
        return cust_id.str.endswith("@example.org")

    t, validated = _judge(spark)
    judged = apply_rule(stage_columns(validated, t.regions, t.outlets),
                        known_domain(F.col("cust_id")), "domain").where("client_code = 'ou'")
    rules = {r.line: r.failed_rule for r in judged.collect()}
    assert rules["Lark@Example.org,1,1456790399,12,77.70"] == "domain"
    assert rules["kit@example.org,2,1420070400,4,310.10"] is None
    assert rules["kit@example.org,2,1420o70400,4,310.10"] == "epoch"


def test_staging_splits_each_line_once(spark):
    t = FeedBuilder(spark).tables()
    staged = stage(validate(t.lines, t.clients), t.regions, t.outlets)
    assert staged._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_attribute_drift_reads_each_line_as_one_row(spark):
    """Counts of distinct values must not multiply the lines. The lines are made up."""
    fb = FeedBuilder(spark)
    fb.deliver("br", "2016-01", ["AB,1,Москва,2015-01-01,1,1.00", "AB,2,Москва,2015-01-01,1,1.00"])
    fb.deliver("br", "2016-02", ["AB,1,Республика Коми,2015-01-02,1,1.00", "AB,2,Москва,2015-01-01,1,1.00"])
    found = customer_attribute_drift(spark, fb.tables())
    assert [tuple(r) for r in found.collect()] == [("br", "AB1", 2, 2, "2016-01", 2)]
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
