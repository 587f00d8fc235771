"""What each customer will pay over the next three months.

A forecast made at the end of a month may use that month and earlier ones only. It learns
from three earlier points in time whose next three months were over by then, so the
back-test is made exactly as the forecast is.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.sizing import bounded_broadcast
from feedmart.plans.base import current_staged, tables
from feedmart.session import kept
from feedmart.sources.tables import FeedTables

CUSTOMER = ["client_code", "cust_id"]
#: Months that are forecast together; points in time, so far apart, that a model learns from.
AHEAD, LESSONS = 3, 3
#: Single payments and sums beyond this are mostly mistakes and would rule the model.
MOST = 100_000.0
#: Months back, first and last, whose payments are summed: the last ones, and those a year
#: before the forecast.
SPANS = {"last_1": (0, 0), "last_3": (0, 2), "last_6": (0, 5), "last_12": (0, 11), "year_before": (9, 11)}
INPUTS = [*SPANS, "usual", "active_3", "active_share", "client_mean"]


def monthly_payments(t: FeedTables) -> DataFrame:
    """client_code, cust_id, month (a running number) and paid, for clients that still send."""
    month = F.substring("period", 1, 4).cast("int") * 12 + F.substring("period", 6, 2).cast("int") - 1
    sending = t.clients.where("last_period is null").select("client_code").distinct()
    return (current_staged(t).where("cust_id != ''").join(bounded_broadcast(sending), "client_code", "left_semi")
            .groupBy(*CUSTOMER, month.alias("month")).agg(F.coalesce(F.sum("payment_sum"), F.lit(0.0)).alias("paid")))


def examples(payments: DataFrame, months: list[int]) -> DataFrame:
    """Every customer seen by the end of each of ``months``: the ``as_of`` month, what the
    model may know then, and ``actual``, the payments of the months after it."""
    back = F.col("as_of") - F.col("month")
    fair = F.least(F.greatest("paid", F.lit(0.0)), F.lit(MOST))

    def total(first: int, last: int, value: F.Column = fair) -> F.Column:
        return F.sum(F.when(back.between(first, last), value).otherwise(0.0))

    seen = (payments.withColumn("as_of", F.explode(F.array(*map(F.lit, months)))).where(back >= -AHEAD)
            .groupBy("as_of", *CUSTOMER).agg(
                F.max(F.when(back >= 0, back)).alias("age"), total(-AHEAD, -1, F.col("paid")).alias("actual"),
                *[total(*span).alias(name) for name, span in SPANS.items()],
                F.sum(F.when(back >= 0, fair)).alias("ever"),
                total(0, 2, F.lit(1.0)).alias("active_3"), F.count_if(back >= 0).alias("active"))
            .where("age is not null"))
    seen = seen.select("*", (AHEAD * F.col("ever") / (F.col("age") + 1)).alias("usual"),
                       (F.col("active") / (F.col("age") + 1)).alias("active_share"))
    clients = seen.groupBy("as_of", "client_code").agg(F.avg("last_3").alias("client_mean"))
    return seen.join(bounded_broadcast(clients), ["as_of", "client_code"])


def forecast(known: DataFrame, as_of: int) -> DataFrame:
    """``known`` customers of month ``as_of`` with their ``forecast``. Without any earlier
    point to learn from, customers are expected to pay what they paid in the last months."""
    now = known.where(F.col("as_of") == as_of)
    lessons = (known.where(F.col("as_of").between(as_of - LESSONS * AHEAD, as_of - AHEAD))
               .withColumn("label", F.least(F.greatest("actual", F.lit(0.0)), F.lit(MOST))))
    if lessons.isEmpty():
        return now.withColumn("forecast", F.col("last_3"))
    model = Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="features"),
                             LinearRegression(regParam=1.0, solver="normal", predictionCol="expected")]).fit(lessons)
    return model.transform(now).withColumn("forecast", F.greatest("expected", F.lit(0.0)))


def forecast_customer_payments(spark: SparkSession, folder: str | FeedTables) -> DataFrame:
    """Each customer's payments over the three months after the latest one, and the same
    forecast made three months earlier beside what was paid since: as_of, client_code,
    cust_id, forecast, actual (NULL for the months to come)."""
    payments = kept(monthly_payments(tables(spark, folder)))
    latest = payments.agg(F.max("month")).first()[0] or 0
    known = kept(examples(payments, [latest - AHEAD * k for k in range(LESSONS + 2)]))
    period = F.format_string("%04d-%02d", F.floor(F.col("as_of") / 12), F.col("as_of") % 12 + 1)
    return (forecast(known, latest).withColumn("actual", F.lit(None).cast("double"))
            .unionByName(forecast(known, latest - AHEAD))
            .select(period.alias("as_of"), *CUSTOMER, "forecast", "actual"))
