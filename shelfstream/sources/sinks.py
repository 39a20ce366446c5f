"""Sinks: table outputs, the idempotent per-increment sink and the dispatch sink.

A streaming increment may be retried after a failure.  Writing it into its
own ``increment=N`` partition with dynamic partition overwrite replaces only
what an earlier attempt of the same increment wrote, so a retry never leaves
a second copy and never touches other increments.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

Dispatch = Callable[[DataFrame, int], None]
# Partition column naming the streaming increment (micro-batch id) a row came from.
INCREMENT = "increment"


def write_new(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to a path that must not exist yet (never replaces data)."""
    df.write.mode("errorifexists").format(fmt).save(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new path and return it as read from there."""
    write_new(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_increment(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one increment into ``path/increment=N``; a retried increment replaces only itself."""
    (df.withColumn(INCREMENT, F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(INCREMENT).format(fmt).save(path))


class TableDispatch:
    """Dispatch sink that stores each handed-over set of batches once per increment id."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batches: DataFrame, batch_id: int) -> None:
        write_increment(batches, self.path, batch_id)


def dispatched(batches: DataFrame, path: str) -> DataFrame:
    """Hand all batches to a dispatch table as one increment, and return them as read from there."""
    TableDispatch(path)(batches, 0)
    return batches.sparkSession.read.schema(batches.schema).parquet(path).select(*batches.columns)


def log_sample(df: DataFrame, label: str, rows: int = 5) -> None:
    """Log a bounded sample of ``df`` (the debug tap)."""
    for row in df.limit(rows).collect():
        log.info("%s: %s", label, row.asDict())
