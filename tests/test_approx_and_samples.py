"""Approximate answers within their stated bounds, and the per-file sample."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from feedmart.plans import activity, deliveries
from feedmart.plans.base import current_staged
from feedmart.operators.delivery import current_files
from feedmart.sources.tables import FeedTables


def test_distinct_estimates(spark, sf001):
    est = {(r.client_code, r.period): r.customers_estimate
           for r in activity.approx_distinct_customers(spark, sf001).collect()}
    exact = {(r.client_code, r.period): r.n for r in current_staged(FeedTables.load(spark, sf001))
             .groupBy("client_code", "period").agg(F.count_distinct("cust_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert est[k] == n, k
        assert abs(est[k] - n) <= 0.05 * n, k


def test_payment_quantiles(spark, sf001):
    staged = current_staged(FeedTables.load(spark, sf001)).where(F.col("payment_sum").isNotNull())
    values = defaultdict(list)
    for r in staged.select("client_code", "payment_sum").collect():
        values[r.client_code].append(r.payment_sum)
    got = {r.client_code: r for r in activity.approx_payment_quantiles(spark, sf001).collect()}
    assert got.keys() == values.keys()

    def exact(v, r):
        return v[max(0, math.ceil(r * len(v)) - 1)]

    for client, v in values.items():
        v.sort()
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = exact(v, max(0.0, q - 0.01)), exact(v, min(1.0, q + 0.01))
            assert lo <= got[client][col] <= hi, (client, col)


def test_sample_per_file(spark, sf001):
    sample = deliveries.qa_sample_per_file(spark, sf001, seed=11).collect()
    t = FeedTables.load(spark, sf001)
    current = {r.file_id for r in current_files(t.files).collect()}
    lines = {(r.file_id, r.line_no): r.line for r in t.lines.where("line_no > 1").collect()}
    per_file = Counter(fid for fid, _ in lines if fid in current)
    got = Counter(r.file_id for r in sample)
    assert got == Counter({f: min(20, n) for f, n in per_file.items()})
    assert len({(r.file_id, r.line_no) for r in sample}) == len(sample)
    assert all(lines[(r.file_id, r.line_no)] == r.line for r in sample)
    other = deliveries.qa_sample_per_file(spark, sf001, seed=12).collect()
    assert {(r.file_id, r.line_no) for r in other} != {(r.file_id, r.line_no) for r in sample}
