"""Streaming jobs over small landed increments end where the batch jobs do, across a restart."""

import datetime as dt
import random

from pyspark.sql import functions as F
from shelfstream.operators.wordcount import token_rows, word_counts
from shelfstream.schemas import DELIVERY_TOPIC, SALE_TOPIC, TEXT_TOPIC
from shelfstream.session import scratch_path
from shelfstream.streaming import text as ts

T0 = dt.datetime(2026, 3, 2)
STOCK = "id long, shop_id long, product_id long, in_stock int, delivery_threshold int"


def land(spark, rows, schema, landing, parts, first=0):
    """Write rows as increments (one file each), oldest first; rows are made up for the test."""
    df = spark.createDataFrame(rows, schema)
    for i, (lo, hi) in enumerate(parts, start=first):
        (df.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1)
         .write.parquet(f"{landing}/part={i:03d}"))


def sales_rows(n=300, seed=5):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        shop, prod = rnd.choice([(1, 1), (1, 1), (1, 2), (2, 1), (9, 9), (3, 3)])
        rows.append((seq, T0 + dt.timedelta(minutes=rnd.randint(0, 600)), None, f"t{seq}", shop, prod,
                     rnd.choice([0, 1, 2, 5, 9, 40, -3]), 1.0))
        if rnd.random() < 0.05:
            rows.append(rows[-1])  # a landing retry of the same record
    return rows


def test_word_count_stream_equals_batch(spark):
    words = ["alpha", "Beta", "gamma!", "", "  lead", "é", None, "x_1 y2"]
    rows = [(i, T0, None, words[i % len(words)]) for i in range(60)]
    rows.append(rows[3])  # a landing retry
    base = scratch_path(spark, "test-wc-stream")
    land(spark, rows, TEXT_TOPIC, f"{base}/landing", [(0, 30)])
    ts.run_word_count_stream(spark, f"{base}/landing", f"{base}/out")
    land(spark, rows, TEXT_TOPIC, f"{base}/landing", [(30, 45), (45, 100)], first=1)
    paths = ts.run_word_count_stream(spark, f"{base}/landing", f"{base}/out")
    got = sorted(ts.word_counts_from_updates(spark, paths["updates"]).collect())
    want = sorted(word_counts(token_rows(spark.createDataFrame(rows, TEXT_TOPIC))).collect())
    assert got == want


def test_lines_and_copies_that_land_far_behind_count_once(spark):
    rows = [(5_000_000, T0, None, "new"), (6_000_000, T0, None, "new"), (10, T0, None, "late")]
    base = scratch_path(spark, "test-late-lines")
    for i, row in enumerate([*rows, rows[0], rows[2]]):
        spark.createDataFrame([row], TEXT_TOPIC).coalesce(1).write.parquet(f"{base}/landing/part={i:03d}")
    paths = ts.run_word_count_stream(spark, f"{base}/landing", f"{base}/out")
    found = spark.read.parquet(paths["updates"]).groupBy("word").agg(F.max("count").alias("n")).collect()
    assert {r.word: r.n for r in found} == {"new": 2, "late": 1}
