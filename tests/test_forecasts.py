"""Payment forecasts: what they may know, and how they do against simple guesses."""

from pyspark.sql import functions as F

from feedmart.plans.base import current_staged
from feedmart.plans.forecasts import forecast_customer_payments
from feedmart.sources.tables import FeedTables
from tests.feeds import FeedBuilder


def limited(name):
    return F.least(F.greatest(F.coalesce(name, F.lit(0.0)), F.lit(0.0)), F.lit(100000.0))


def test_back_test_beats_simple_guesses(spark, sf001):
    found = forecast_customer_payments(spark, sf001).cache()
    months = [r[0] for r in found.select("as_of").distinct().orderBy("as_of").collect()]
    assert months == ["2016-09", "2016-12"]
    assert found.where("forecast is null or forecast < 0 or (actual is null) != (as_of = '2016-12')").isEmpty()
    assert found.count() == found.select("as_of", "client_code", "cust_id").distinct().count()
    staged = current_staged(FeedTables.load(spark, sf001))
    paid = lambda a, b, name: staged.where(F.col("period").between(a, b)).groupBy("client_code", "cust_id").agg(F.sum("payment_sum").alias(name))
    keys = ["client_code", "cust_id"]
    back = (found.where("as_of = '2016-09'").join(paid("2016-07", "2016-09", "before"), keys, "left")
            .join(paid("2016-10", "2016-12", "after"), keys, "left"))
    assert back.where("abs(actual - coalesce(after, 0)) > 0.001").isEmpty()
    mean = back.agg(F.avg(limited("actual"))).first()[0]
    error = lambda guess: F.sqrt(F.avg((guess - limited("actual")) ** 2))
    model, same, everyone = back.agg(error(limited("forecast")), error(limited("before")), error(F.lit(mean))).first()
    print(model, same, everyone)
    assert model < 0.95 * min(same, everyone)


def test_back_test_does_not_know_later_payments(spark):
    # Made-up customers; only the months after the back-test differ.
    def run(later):
        feeds = FeedBuilder(spark)
        for month in range(1, 13):
            paid = 100 if month <= 9 else later
            feeds.deliver("br", f"2015-{month:02d}", [f"A,{k},Москва,2013-01-01,1,{paid * (k % 5) + month}.00" for k in range(20)])
        rows = forecast_customer_payments(spark, feeds.tables()).where("as_of = '2015-09'").collect()
        return {r.cust_id: round(r.forecast, 6) for r in rows}
    assert run(5) == run(9000)


def test_short_or_no_history(spark):
    feeds = FeedBuilder(spark)
    feeds.deliver("br", "2015-01", ["A,1,Москва,2013-01-01,1,10.00", "A,1,Москва,2013-01-01,1,n/a", "A,2,Москва,2013-01-01,1,-4.00"])
    rows = {(r.as_of, r.cust_id, r.forecast, r.actual) for r in forecast_customer_payments(spark, feeds.tables()).collect()}
    assert rows == {("2015-01", "A1", 10.0, None), ("2015-01", "A2", 0.0, None)}
    assert forecast_customer_payments(spark, feeds.tables()).where("as_of = '2014-10'").isEmpty()
