"""Models for the recommender, trained with Spark MLlib on mart history.

Both models use features that the marts already carry (orders, spend and
account age per customer and month); training and scoring are distributed
MLlib jobs, and feature preparation stays in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.plans.backfill import plan_backfill
from feedmart.plans.base import tables
from feedmart.session import kept
from feedmart.operators.sizing import bounded_broadcast
from feedmart.operators.star import FACT_COLUMNS, activity_mart

FEATURES = ["orders_cnt", "payment_sum", "days_old"]


def _per_key(mart: DataFrame, keys: list[str]) -> DataFrame:
    """One row per customer and month: repeated mart rows of a key combined."""
    return mart.groupBy(*keys, "cust_id").agg(
        F.sum("orders_cnt").cast("double").alias("orders_cnt"),
        F.sum("payment_sum").alias("payment_sum"),
        F.max("days_old").cast("double").alias("days_old"))


def _standardise(df: DataFrame, by: list[str], cols: list[str]) -> DataFrame:
    """z-scores of ``cols`` within each group of ``by`` (0 where a column is
    constant), so customers are compared within their own client."""
    stats = df.groupBy(*by).agg(*[a for c in cols for a in (
        F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}"))])
    out = df.join(bounded_broadcast(stats), by)
    for c in cols:
        out = out.withColumn(f"z_{c}", F.when(F.col(f"_s_{c}") > 0,
                                              (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
                             .otherwise(F.lit(0.0)))
    return out.drop(*[f"_{p}_{c}" for c in cols for p in ("m", "s")])


def latest_marts(t) -> DataFrame:
    """Each client's mart for its latest delivered month after a backfill."""
    b = plan_backfill(t)
    latest = t.files.groupBy("client_code").agg(F.max("period").alias("period"))
    customers = b.dimension.drop("period").join(bounded_broadcast(latest), "client_code")
    return activity_mart(customers, b.staged.select("client_code", "period", *FACT_COLUMNS),
                         F.col("period"), ["client_code", "period"])


def customer_segments(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Segments of each client's customers by orders, spend and account age in
    the client's latest mart. Features are standardised per client (spend on
    a log scale) and one k-means model is fitted over all clients, so a
    segment means the same relative profile for every client."""
    mart = _per_key(latest_marts(tables(spark, folder)), ["client_code", "period"])
    prepared = mart.withColumn("log_spend", F.signum("payment_sum") * F.log1p(F.abs("payment_sum")))
    cols = ["orders_cnt", "log_spend", "days_old"]
    # k-means passes over its input many times: the backfill runs once, not on every pass.
    z = kept(_standardise(prepared.na.fill(0.0, subset=cols), ["client_code"], cols))
    assembler = VectorAssembler(inputCols=[f"z_{c}" for c in cols], outputCol="features")
    model = Pipeline(stages=[assembler, KMeans(k=k, seed=seed, featuresCol="features",
                                               predictionCol="segment")]).fit(z)
    return (model.transform(z)
            .select("client_code", "cust_id", F.col("segment").cast("int").alias("segment"),
                    "orders_cnt", "payment_sum", "days_old"))


def activity_examples(t) -> DataFrame:
    """Per customer and backfilled month: mart features and whether the key
    places orders in the following calendar month (NULL when the client has no
    loaded following month)."""
    b = plan_backfill(t)
    marts = _per_key(b.marts(), ["client_code", "period"])
    nxt = F.date_format(F.add_months(F.to_date(F.concat("period", F.lit("-01"))), 1), "yyyy-MM")
    active_next = (b.staged.where(F.col("orders_cnt") > 0)
                   .select("client_code", F.col("period").alias("next_period"), "cust_id")
                   .distinct().withColumn("active_next", F.lit(1.0)))
    loaded = bounded_broadcast(b.loaded.select("client_code", F.col("period").alias("next_period"))
                               .withColumn("_has_next", F.lit(True)))
    return (marts.withColumn("next_period", nxt)
            .join(loaded, ["client_code", "next_period"], "left")
            .join(active_next, ["client_code", "next_period", "cust_id"], "left")
            .withColumn("label", F.when(F.col("_has_next"), F.coalesce("active_next", F.lit(0.0))))
            .withColumn("active_now", (F.col("orders_cnt") > 0).cast("double"))
            .withColumn("log_spend", F.signum("payment_sum") * F.log1p(F.abs("payment_sum")))
            .drop("_has_next", "active_next"))


MODEL_INPUTS = ["orders_cnt", "log_spend", "days_old", "active_now"]


def activity_model(examples: DataFrame):
    """Logistic regression of next-month activity on the mart features."""
    assembler = VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features", handleInvalid="skip")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                            standardization=True)
    return Pipeline(stages=[assembler, lr]).fit(examples.where(F.col("label").isNotNull()))


def next_month_activity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on every labelled backfilled month, then score each client's
    latest loaded month: the probability that each customer orders next
    month."""
    examples = kept(activity_examples(tables(spark, folder)).na.fill(0.0, subset=MODEL_INPUTS))
    model = activity_model(examples)
    latest = examples.groupBy("client_code").agg(F.max("period").alias("period"))
    to_score = examples.join(bounded_broadcast(latest), ["client_code", "period"], "left_semi")
    scored = model.transform(to_score)
    return scored.select("client_code", "period", "cust_id",
                         vector_to_array("probability")[1].alias("probability"),
                         (F.col("prediction") == 1.0).alias("will_order"))
