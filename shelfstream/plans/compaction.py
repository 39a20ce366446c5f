"""Compacted view of the word-count output topic, and its repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators import wordcount as wc
from shelfstream.operators.compaction import latest_per_key
from shelfstream.session import scratch_path
from shelfstream.sources.ranged import RangedTable
from shelfstream.sources.sinks import INCREMENT, write_increment
from shelfstream.sources.tables import read_text_lines, read_word_count_log


def _compacted(log: DataFrame, *order: str) -> DataFrame:
    """(key, word, count) of each key's latest record, unless both its values are null, which deletes the key."""
    return latest_per_key(log, "key", list(order), ["word", "count"], F.col("word").isNull() & F.col("count").isNull())


def latest_count_per_word(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's latest (word, count); keys whose latest record is a tombstone are dropped."""
    return _compacted(read_word_count_log(spark, folder), "seq")


def corrections(state: DataFrame, counts: DataFrame) -> DataFrame:
    """Records (key, word, count) that turn a topic's compacted ``state`` into ``counts``; null values delete a key."""
    right = counts.select(F.col("word").alias("token"), F.col("count").alias("right_count"))
    both = state.join(right, F.col("key") == F.col("token"), "full")
    correct = F.col("key").eqNullSafe(F.col("token")) & F.col("word").eqNullSafe(F.col("token")) & F.col("count").eqNullSafe(F.col("right_count"))
    return both.where(~correct).select(
        F.coalesce("token", "key").alias("key"), F.col("token").alias("word"), F.col("right_count").alias("count"))


def word_count_topic_repair(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Publish the records that bring the word-count topic in line with a fresh count of all text, and return them.

    ``topic`` holds what earlier repairs published, which counts as later than the
    recorded log.  A repair of a correct topic publishes nothing.
    """
    topic = topic or scratch_path(spark, "word-count-repairs")
    log = read_word_count_log(spark, folder).select("key", "word", "count", "seq", F.lit(-1).cast("long").alias(INCREMENT))
    published = RangedTable(spark, topic, "seq", 1).earlier(1 << 62)
    number = 0
    if published is not None:
        number = published.agg(F.max(INCREMENT)).first()[0] + 1
        log = log.unionByName(published.select("key", "word", "count", F.lit(0).cast("long").alias("seq"), INCREMENT))
    found = corrections(_compacted(log, INCREMENT, "seq"), wc.word_counts(wc.token_rows(read_text_lines(spark, folder))))
    write_increment(found, topic, number)
    after = RangedTable(spark, topic, "seq", 1).earlier(1 << 62)
    return spark.createDataFrame([], found.schema) if after is None else after.where(F.col(INCREMENT) == number).drop(INCREMENT)
