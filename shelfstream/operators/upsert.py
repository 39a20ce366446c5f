"""Merging word counts of newly landed slices into a stored counts table.

The table lives in a folder: every merge writes a complete new version under
``versions/`` (never touching older ones), beside it the ``seq`` of every line
it added, and then appends one row to the merge log ``log/`` naming the slice
and the version it produced.  The newest log row names the current version.
Lines whose ``seq`` a logged merge has added are left out, so re-running a merge
changes nothing and a line that lands late still counts; an attempt that died
before its log row leaves only unused folders behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators import wordcount as wc
from shelfstream.sources.sinks import written

COUNTS_SCHEMA = "word string, count bigint, last_seq bigint"
LOG_SCHEMA = "slice_id string, version bigint, path string"


def _log(spark: SparkSession, table_dir: str) -> list:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{table_dir}/log").collect()
    except Exception as err:  # no merge yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise


def uncounted(spark: SparkSession, table_dir: str, lines: DataFrame, log: list | None = None) -> DataFrame:
    """The lines whose ``seq`` no merge has added to the table yet."""
    log = _log(spark, table_dir) if log is None else log
    if not log:
        return lines
    return lines.join(spark.read.schema("seq bigint").parquet(*(f"{r.path}-seqs" for r in log)), "seq", "left_anti")


def current_counts(spark: SparkSession, table_dir: str, log: list | None = None) -> DataFrame:
    """The stored counts table (word, count, last_seq) after the latest merge."""
    log = _log(spark, table_dir) if log is None else log
    if not log:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    latest = max(log, key=lambda r: r.version)
    return spark.read.schema(COUNTS_SCHEMA).parquet(latest.path)


def slice_counts(lines: DataFrame) -> DataFrame:
    """Counts and the largest seq of a line holding each token, for one slice of lines."""
    toks = wc.token_rows(lines, "seq")
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"), F.max("seq").alias("last_seq"))


def merge_slice(spark: SparkSession, table_dir: str, lines: DataFrame, slice_id: str) -> bool:
    """Add the counts of a slice's new lines into the table; returns False when it has none."""
    log = _log(spark, table_dir)
    fresh = uncounted(spark, table_dir, lines, log).select("seq")
    if fresh.isEmpty():
        return False
    version = max((r.version for r in log), default=0) + 1
    path = f"{table_dir}/versions/v{version:08d}-{uuid.uuid4().hex}"
    added = written(fresh.distinct(), f"{path}-seqs")
    old = current_counts(spark, table_dir, log).alias("o")
    new = slice_counts(lines.join(added, "seq", "left_semi")).alias("n")
    merged = old.join(new, F.col("o.word") == F.col("n.word"), "full_outer").select(
        F.coalesce(F.col("o.word"), F.col("n.word")).alias("word"),
        (F.coalesce(F.col("o.count"), F.lit(0)) + F.coalesce(F.col("n.count"), F.lit(0))).alias("count"),
        F.greatest(F.col("o.last_seq"), F.col("n.last_seq")).alias("last_seq"))
    merged.write.mode("errorifexists").parquet(path)
    entry = spark.createDataFrame([(slice_id, version, path)], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{table_dir}/log")
    return True
