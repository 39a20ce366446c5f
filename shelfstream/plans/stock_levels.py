"""Stock on hand over time: counts against the books, and when shops were really out of a product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators.live_stock import apply_in_order, count_variance
from shelfstream.operators.records import one_per_seq
from shelfstream.operators.scans import prefix_aggregate
from shelfstream.session import reliable_checkpoint
from shelfstream.sources.tables import read_sales, read_shipments, read_stock, read_stock_changes

_KEYS = ["shop_id", "product_id"]


def stock_count_variance(spark: SparkSession, folder: str) -> DataFrame:
    """At every stock count, the units counted beside those that sales, reorders and earlier changes left in the books."""
    return count_variance(apply_in_order(read_sales(spark, folder), read_stock_changes(spark, folder), read_stock(spark, folder)))


def level_changes(sales: DataFrame, deliveries: DataFrame, stock: DataFrame) -> DataFrame:
    """Per stock row and time of a record: id, ts, and by how many units all records of that moment change its level.

    Records of shops and products with several stock rows, or none, are left out.
    """
    unique = stock.groupBy(*_KEYS).agg(F.count("*").alias("rows"), F.first("id").alias("id"), F.first("in_stock").alias("in_stock")).where("rows = 1")
    moved = (one_per_seq(sales, "ts", *_KEYS, "quantity").withColumn("units", -F.col("quantity").cast("long"))
             .unionByName(one_per_seq(deliveries, "ts", *_KEYS, "quantity").withColumn("units", F.col("quantity").cast("long"))))
    return moved.groupBy(*_KEYS, "ts").agg(F.sum("units").alias("units")).join(unique.drop("rows"), _KEYS)


def stockouts(changes: DataFrame) -> DataFrame:
    """The longest stretches of time in which a stock row's level is 0 or less, from rows of :func:`level_changes`.

    Running totals are cut into ranges of time, so that a busy row is not held by one task.
    """
    timed = reliable_checkpoint(changes.withColumn("at", F.unix_micros("ts")))
    levels = prefix_aggregate(timed, ["id"], "at", "units", "moved").withColumn("level", F.col("in_stock") + F.col("moved"))
    levels = reliable_checkpoint(levels.withColumn("filled", (F.col("level") > 0).cast("long")))
    # Moments without stock that follow the same number of moments with stock belong together.
    numbered = reliable_checkpoint(prefix_aggregate(levels, ["id"], "at", "filled", "before"))
    empty = numbered.where("filled = 0").groupBy("id", *_KEYS, "before").agg(
        F.min("ts").alias("started_at"), F.min("level").alias("lowest_level"))
    ends = numbered.where("filled = 1").select("id", (F.col("before") - 1).alias("before"), F.col("ts").alias("ended_at"))
    return empty.join(ends, ["id", "before"], "left").select("id", *_KEYS, "started_at", "ended_at", "lowest_level")


def stockout_periods(spark: SparkSession, folder: str) -> DataFrame:
    """When each shop was out of a product, with deliveries counted when they arrived, by record time."""
    return stockouts(level_changes(read_sales(spark, folder), read_shipments(spark, folder), read_stock(spark, folder)))
