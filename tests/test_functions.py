import datetime as dt

from pyspark.sql import functions as F

from feedmart.functions import (customer_line, date_or_null, decimal_or_null, epoch_to_local_date,
                                fact_line, int_or_null, mart_line, split_fields, trim_blanks)


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"x {typ}").select(expr(F.col("x")).alias("y")).first().y


def test_decimal_text(spark):
    assert _one(spark, decimal_or_null, "3.14") == 3.14
    assert _one(spark, decimal_or_null, "3") == 3.0
    assert _one(spark, decimal_or_null, "asdf") is None
    assert _one(spark, decimal_or_null, "NaN") is None
    assert _one(spark, decimal_or_null, "-1.5e3") == -1500.0


def test_integers(spark):
    assert _one(spark, int_or_null, "+7") == 7
    for bad in ("3.0", "2147483648", "٣", "1e2", ""):
        assert _one(spark, int_or_null, bad) is None


def test_epoch_to_moscow_date_in_two_session_zones(spark):
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert _one(spark, epoch_to_local_date, 1471839825, "bigint") == dt.date(2016, 8, 22)
        assert _one(spark, epoch_to_local_date, 1471823000, "bigint") == dt.date(2016, 8, 22)
        # 20:30 UTC: offset +4 in mid-2014, +3 in mid-2015.
        assert _one(spark, epoch_to_local_date, 1404160200, "bigint") == dt.date(2014, 7, 1)
        assert _one(spark, epoch_to_local_date, 1435696200, "bigint") == dt.date(2015, 6, 30)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_dates(spark):
    assert _one(spark, date_or_null, "2016-05-12") == dt.date(2016, 5, 12)
    assert _one(spark, date_or_null, "2016-5-1") == dt.date(2016, 5, 1)
    for bad in ("2016-05aaa-12", "2016-02-30", "0000-01-01", "+12016-05-12", "+300000-01-01",
                " 2016-05-12", "12.05.2016"):
        assert _one(spark, date_or_null, bad) is None


def test_trim_and_split(spark):
    assert _one(spark, trim_blanks, "\t a b \r") == "a b"
    assert _one(spark, trim_blanks, " a ") == " a "
    assert _one(spark, split_fields, "a,b,,\r") == ["a", "b"]
    assert _one(spark, split_fields, "a,,b") == ["a", "", "b"]
    assert _one(spark, split_fields, "") == [""]


def test_line_formats(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2016, 8, 11), 5, 14, 1234.0, 213), ("B", None, 3, 14, None, None),
         ("C", dt.date(2016, 1, 1), 1, 1, 1.0e7, -3)],
        "k string, d date, r int, n int, p double, a int")
    rows = df.select(customer_line(F.col("k"), F.col("d"), F.col("r")).alias("c"),
                     fact_line(F.col("k"), F.col("n"), F.col("p")).alias("f"),
                     mart_line(F.col("k"), F.col("n"), F.col("p"), F.col("a"), F.col("r")).alias("m")
                     ).collect()
    assert rows[0].c == "A,2016-08-11,5" and rows[0].f == "A,14,1234.00"
    assert rows[0].m == "A,14,1234.0,213,5"
    assert rows[1].f == "B,14,0.00" and rows[1].m == "B,14,null,null,3"
    assert rows[2].m == "C,1,1.0E7,-3,1" and rows[2].f == "C,1,10000000.00"
