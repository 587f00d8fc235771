"""Text exports read back to the stored rows; models beat chance on held-out months."""

from collections import Counter

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from feedmart.plans import loads, models
from feedmart.plans.base import default_client_period
from feedmart.sources.tables import FeedTables
from feedmart.sources.warehouse import Warehouse


def test_export_round_trip(spark, sf0001, tmp_path):
    root = str(tmp_path / "wh")
    out = loads.export_recommender_files(spark, sf0001, warehouse=root)
    lines = Counter((r.kind, r.line) for r in out.collect())
    client, period = default_client_period(FeedTables.load(spark, sf0001))
    wh = Warehouse(spark, root)

    def stored(area):
        return wh.read(area, client).where(F.col("period") == period).collect()

    def count(kind):
        return sum(n for (k, _), n in lines.items() if k == kind)

    mart, fact, dim = stored("mart"), stored("fact"), stored("dim")
    assert (count("mart"), count("fact"), count("dim")) == (len(mart), len(fact), len(dim))
    for r in mart:
        fields = ["null" if x is None else str(x) for x in
                  (r.cust_id, r.orders_cnt, r.payment_sum, r.days_old, r.region_id)]
        assert lines[("mart", ",".join(fields))] > 0
    for r in dim:
        assert lines[("dim", f"{r.cust_id},{r.reg_date.isoformat()},{r.region_id}")] > 0
    for (kind, line) in lines:
        if kind == "fact":
            payment = line.rsplit(",", 1)[1]
            assert "." in payment and len(payment.split(".")[1]) == 2


def test_activity_model_beats_chance_on_a_held_out_month(spark, sf0001):
    t = FeedTables.load(spark, sf0001)
    examples = models.activity_examples(t).na.fill(0.0, subset=models.MODEL_INPUTS) \
        .where(F.col("label").isNotNull()).checkpoint()
    cutoff = examples.agg(F.max("period")).first()[0]
    model = models.activity_model(examples.where(F.col("period") < cutoff))
    scored = model.transform(examples.where(F.col("period") == cutoff))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    assert auc > 0.6


def test_segments_cover_each_customer_once(spark, sf0001):
    seg = models.customer_segments(spark, sf0001, k=3)
    rows = seg.collect()
    assert len({(r.client_code, r.cust_id) for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= {0, 1, 2}
    mean_orders = {s: [r.orders_cnt for r in rows if r.segment == s] for s in {r.segment for r in rows}}
    assert len(mean_orders) > 1
