"""Per-increment sinks: a retried increment replaces only itself."""

from shelfstream.session import scratch_path
from shelfstream.sources.sinks import TableDispatch, write_increment


def test_retried_increment_leaves_no_copy(spark):
    path = scratch_path(spark, "sink-test")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "seq long, key string")
    write_increment(first, path, 0)
    write_increment(spark.createDataFrame([(3, "c")], "seq long, key string"), path, 1)
    write_increment(spark.createDataFrame([(3, "c")], "seq long, key string"), path, 1)  # the retry
    rows = sorted((r.seq, r.key, r.increment) for r in spark.read.parquet(path).collect())
    assert rows == [(1, "a", 0), (2, "b", 0), (3, "c", 1)]


def test_dispatch_once_per_increment(spark):
    path = scratch_path(spark, "dispatch-test")
    sink = TableDispatch(path)
    batches = spark.createDataFrame([(1, "b1"), (2, "b2")], "shop_id long, batch_id string")
    sink(batches, 5)
    sink(batches, 5)
    assert spark.read.parquet(path).count() == 2
