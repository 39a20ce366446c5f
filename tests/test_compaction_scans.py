"""Latest value per key, and running totals by seq buckets against a plain loop."""

import random

from pyspark.sql import functions as F

from shelfstream.operators.compaction import latest_per_key
from shelfstream.operators.scans import prefix_aggregate


def test_latest_value_per_key(spark):
    recs = [(1, "a", 1), (2, "b", 1), (3, "a", 2), (4, "b", None), (5, "c", None), (6, "c", 3), (7, None, 9)]
    df = spark.createDataFrame(recs, "seq long, key string, v long")
    got = {r.key: r.v for r in latest_per_key(df, "key", ["seq"], ["v"], F.col("v").isNull()).collect()}
    assert got == {"a": 2, "c": 3}


def test_running_sum_and_max(spark):
    rnd = random.Random(7)
    rows = [(seq, rnd.choice("xyz"), rnd.randint(-5, 20)) for seq in rnd.sample(range(10_000), 600)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    got = {r.seq: (r.s, r.m) for r in
           prefix_aggregate(prefix_aggregate(df, ["k"], "seq", "v", "s", width=97),
                            [], "seq", "v", "m", how="max", inclusive=False, width=131).collect()}
    total = {}
    best = None
    for seq, k, v in sorted(rows):
        total[k] = total.get(k, 0) + v
        assert got[seq] == (total[k], best)
        best = v if best is None else max(best, v)


def test_bucket_width_grows_with_square_root(spark):
    from shelfstream.operators.scans import bucket_width
    df = spark.range(0, 1_000_000, 1).withColumnRenamed("id", "seq")
    # 1e6 rows with a 200k target: 5 buckets of 200k positions.
    assert bucket_width(df, "seq", target_rows=200_000) == 200_000
    # A tiny target is raised to sqrt(n) rows per bucket: 1000 buckets of 1000.
    assert bucket_width(df, "seq", target_rows=10) == 1000


def test_spread_only_small_scans(spark):
    from shelfstream.sources.tables import spread
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(0, 100, 1, 1)
    assert spread(one).rdd.getNumPartitions() == cores
    many = spark.range(0, 100, 1, cores * 2)
    assert spread(many).rdd.getNumPartitions() == cores * 2


def test_a_repaired_topic_needs_no_second_repair(spark, sf0001, tmp_path):
    from shelfstream.plans.compaction import word_count_topic_repair

    topic = str(tmp_path / "repairs")
    assert word_count_topic_repair(spark, sf0001, topic).count() > 100
    assert word_count_topic_repair(spark, sf0001, topic).count() == 0
