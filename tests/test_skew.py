"""Hot keys come from several tasks, with unchanged results."""

from collections import Counter

from pyspark.sql import functions as F

from feedmart.operators.skew import deal_and_copy, frequent_keys


def test_a_hot_key_is_dealt_over_parts_and_every_pair_arises_once(spark):
    stored = [("br", "hot", i) for i in range(500)] + [("br", f"k{i}", i) for i in range(300)] + [("b2", 'q"\\,', i) for i in range(200)]
    customers = spark.createDataFrame([*stored, ("br", None, 1)], "client_code string, cust_id string, n int")
    facts = spark.createDataFrame([("br", "hot", 1), ("br", "hot", 2), ("br", "k7", 3), ("b2", 'q"\\,', 4)], "client_code string, cust_id string, fact int")
    keys = ["client_code", "cust_id"]
    assert {tuple(r) for r in frequent_keys(customers, keys, 100).collect()} == {("br", "hot", 5), ("b2", 'q"\\,', 2)}
    dealt, copied = deal_and_copy(customers, facts, keys, 100)
    sizes = dealt.where("cust_id = 'hot'").groupBy("_part").count().collect()
    assert len(sizes) == 5 and max(r["count"] for r in sizes) < 200
    got = dealt.join(copied, [*keys, "_part"], "left").select("client_code", "cust_id", "n", "fact")
    want = customers.join(facts, keys, "left").select("client_code", "cust_id", "n", "fact")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    assert deal_and_copy(customers.limit(0), facts, keys)[0].where(F.col("_part") > 0).isEmpty()
