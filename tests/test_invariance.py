"""Results do not depend on the number of shuffle partitions or the session
time zone."""

from collections import Counter

from feedmart.plans import activity, quality


def _rows(df):
    return Counter(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect())


def test_partition_count_and_time_zone_do_not_change_results(spark, sf0001):
    base = (_rows(activity.monthly_client_kpis(spark, sf0001)),
            _rows(quality.staging_stats(spark, sf0001)),
            _rows(activity.rfm_features(spark, sf0001)))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        other = (_rows(activity.monthly_client_kpis(spark, sf0001)),
                 _rows(quality.staging_stats(spark, sf0001)),
                 _rows(activity.rfm_features(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other
