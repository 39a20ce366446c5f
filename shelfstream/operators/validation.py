"""Checks run before the jobs: stock-table keys and values, delivery records.

The stock lookup assumes (shop, product) is unique, but nothing in the stock
table enforces it; these checks name the offending keys so a job can fail
early instead of mis-applying sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INT_MAX = 2_147_483_647
_KEYS = ["shop_id", "product_id"]


def stock_key_counts(stock: DataFrame) -> DataFrame:
    """Number of stock rows per (shop_id, product_id) as ``rows``."""
    return stock.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_stock_keys(stock: DataFrame) -> DataFrame:
    """(shop, product) pairs with two or more stock rows, their count and ids in order."""
    return (stock.groupBy(*_KEYS)
            .agg(F.count(F.lit(1)).alias("row_count"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("row_count") >= 2))


def stock_rows_validation(stock: DataFrame) -> DataFrame:
    """Flags per stock row: duplicate key, negative values, below threshold, overflow risk, usable."""
    counts = stock_key_counts(stock)
    joined = stock.join(counts, _KEYS, "left")
    duplicate = F.col("rows") > 1
    negative = (F.col("in_stock") < 0) | (F.col("delivery_threshold") < 0)
    overflow = F.col("delivery_threshold").cast("long") * 2 > F.lit(INT_MAX)
    return joined.select(
        "id", duplicate.alias("duplicate_key"), negative.alias("negative"),
        (F.col("in_stock") < F.col("delivery_threshold")).alias("below_threshold"),
        overflow.alias("overflow_risk"), (~duplicate & ~negative & ~overflow).alias("usable"))


class DuplicateStockKeys(ValueError):
    """Raised by :func:`require_unique_stock_keys` naming the duplicated keys."""


def require_unique_stock_keys(stock: DataFrame, show: int = 20) -> None:
    """Fail early when (shop, product) is not unique in the stock table."""
    dups = duplicate_stock_keys(stock)
    found = dups.limit(show).collect()
    if found:
        names = ", ".join(f"({r.shop_id}, {r.product_id}) ids {list(r.ids)}" for r in found)
        count = dups.count()
        more = f", and {count - len(found)} more" if count > len(found) else ""
        raise DuplicateStockKeys(f"stock table has {count} duplicated (shop_id, product_id): {names}{more}")


MISSING_FIELD = "missing_field"
DEFAULT_ID = "default_id"
SCHEMA_DEFAULT_ID = "id"


def delivery_record_checks(deliveries: DataFrame) -> DataFrame:
    """Delivery records (one per seq) with ``valid`` and ``reason`` columns added.

    A record misses a field when id, shop_id, product_id or quantity is null; it
    has a default id when the id was never set and equals the schema default.
    Record keys are not checked.
    """
    missing = (F.col("id").isNull() | F.col("shop_id").isNull() | F.col("product_id").isNull()
               | F.col("quantity").isNull())
    reason = (F.when(missing, F.lit(MISSING_FIELD))
              .when(F.col("id") == F.lit(SCHEMA_DEFAULT_ID), F.lit(DEFAULT_ID)))
    return (deliveries.dropDuplicates(["seq"])
            .withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull()))
