"""Latest value per key: what a compacted topic holds.

The record with the largest order wins; a tombstone as the latest record
deletes the key.  ``max_by`` is aggregated partially on every executor, so a
key with many records is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(records: DataFrame, key: str, order: list[str], values: list[str],
                   tombstone: Column) -> DataFrame:
    """One row per key whose latest record (largest ``order`` tuple) is not a tombstone.

    Records with a null key are ignored.  The order tuple is compared left to
    right; ties after it are broken by the values in the order given (larger wins).
    """
    rank = F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values])
    dead = F.coalesce(tombstone, F.lit(False))
    payload = F.struct(F.col(key).alias("_k"), dead.alias("_dead"), *[F.col(v) for v in values])
    latest = (records.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.max_by(payload, rank).alias("_last")))
    return (latest.where(~F.col("_last._dead"))
            .select(key, *[F.col(f"_last.{v}").alias(v) for v in values]))
