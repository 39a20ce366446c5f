"""Streaming word counts and the compacted view of the word-count topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream import schemas
from shelfstream.functions.tokenize import explode_tokens, with_tokens
from shelfstream.sources.sinks import write_increment
from shelfstream.streaming.common import read_topic, run_available, run_new_records, use_rocksdb_state


def word_count_updates(lines: DataFrame) -> DataFrame:
    """Streaming running count per word (update mode emits only changed words)."""
    toks = explode_tokens(with_tokens(lines.where(F.col("value").isNotNull()), "value"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def run_word_count_stream(spark: SparkSession, landing: str, out_dir: str,
                          files_per_trigger: int | None = 1,
        state_partitions: int | None = None) -> dict[str, str]:
    """Count words over the landed text topic; every increment appends the changed totals.

    The ``updates`` output is keyed by word and compactable: the latest row of
    a word (largest ``increment``) is its current total.
    """
    use_rocksdb_state(spark)
    paths = {"checkpoint": f"{out_dir}/checkpoint", "lines": f"{out_dir}/lines", "updates": f"{out_dir}/updates"}
    run_new_records(spark, landing, schemas.TEXT_TOPIC, f"{out_dir}/new_lines", lambda df, b: write_increment(df, paths["lines"], b),
                    files_per_trigger, state_partitions)
    lines = read_topic(spark, paths["lines"], schemas.TEXT_TOPIC)
    writer = (word_count_updates(lines).writeStream.outputMode("update")
              .foreachBatch(lambda df, b: write_increment(df, paths["updates"], b)))
    run_available(writer, paths["checkpoint"], state_partitions=state_partitions)
    return paths


def latest_by_key(updates: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Compact a keyed update log written by increments: the latest row of each key."""
    return (updates.groupBy(key)
            .agg(F.max_by(F.struct(*values), "increment").alias("_v"))
            .select(key, *[F.col(f"_v.{v}").alias(v) for v in values]))


def word_counts_from_updates(spark: SparkSession, updates_path: str) -> DataFrame:
    return latest_by_key(spark.read.parquet(updates_path), "word", ["count"])


def run_latest_view_stream(spark: SparkSession, landing: str, out_dir: str,
                           files_per_trigger: int | None = 1,
        state_partitions: int | None = None) -> dict[str, str]:
    """Keep each key's latest record of the word-count topic; tombstones are kept as deletes."""
    use_rocksdb_state(spark)
    paths = {"checkpoint": f"{out_dir}/checkpoint", "updates": f"{out_dir}/updates"}
    log = read_topic(spark, landing, schemas.WORD_COUNT_TOPIC, files_per_trigger).where(F.col("key").isNotNull())
    latest = log.groupBy("key").agg(F.max_by(F.struct("seq", "word", "count"), "seq").alias("_v"))
    view = latest.select("key", F.col("_v.seq").alias("seq"), F.col("_v.word").alias("word"),
                         F.col("_v.count").alias("count"),
                         (F.col("_v.word").isNull() & F.col("_v.count").isNull()).alias("deleted"))
    writer = view.writeStream.outputMode("update").foreachBatch(
        lambda df, b: write_increment(df, paths["updates"], b))
    run_available(writer, paths["checkpoint"], state_partitions=state_partitions)
    return paths


def view_from_updates(spark: SparkSession, updates_path: str) -> DataFrame:
    """The compacted view: live keys with their latest word and count."""
    latest = latest_by_key(spark.read.parquet(updates_path), "key", ["seq", "word", "count", "deleted"])
    return latest.where(~F.col("deleted")).select("key", "word", "count")
