"""Reorders of the stock ledger against the deliveries that reached the shops.

Deliveries carry no reference to the reorder they answer, so both sides are
matched by units: per (shop, product), the oldest reorders are filled first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.timecols import whole_seconds_between
from shelfstream.operators.records import one_per_seq
from shelfstream.operators.scans import prefix_aggregate
from shelfstream.plans.inventory import ledger
from shelfstream.session import reliable_checkpoint
from shelfstream.sources.tables import read_shipments

_KEYS = ["shop_id", "product_id"]


def _reorders(spark: SparkSession, folder: str) -> DataFrame:
    return (ledger(spark, folder).where(F.col("reorder_quantity").isNotNull())
            .select("seq", "ts", *_KEYS, F.col("reorder_quantity").cast("long").alias("quantity")))


def _shipments(spark: SparkSession, folder: str) -> DataFrame:
    return (one_per_seq(read_shipments(spark, folder), "ts", *_KEYS, "quantity")
            .withColumn("quantity", F.col("quantity").cast("long")))


def reorder_fill_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per (shop, product): units ordered and delivered, and whether the deliveries cover the orders."""
    ordered = _reorders(spark, folder).groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("reorders"), F.sum("quantity").alias("ordered"))
    delivered = _shipments(spark, folder).groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("quantity").alias("delivered"))
    return (ordered.join(delivered, _KEYS, "full").na.fill(0, ["reorders", "ordered", "deliveries", "delivered"])
            .withColumn("covered", F.col("delivered") >= F.col("ordered")))


def fill_oldest_first(reorders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per reorder, the first delivery at which the units delivered reach all units ordered up to it.

    Both inputs have seq, ts, shop_id, product_id and quantity.  Running totals
    put reorders and deliveries on one scale of units.  Going down that scale,
    the last delivery met before a reorder is the one that filled it.  All
    scans are cut into buckets, so a busy key is not held by one task.
    """
    ordered = prefix_aggregate(reorders, _KEYS, "seq", "quantity", "units")
    delivered = reliable_checkpoint(prefix_aggregate(shipments, _KEYS, "seq", "quantity", "units"))
    # A returned delivery lowers the total; only a new highest total fills anything.
    steps = (prefix_aggregate(delivered, _KEYS, "seq", "units", "highest", how="max", inclusive=False)
             .where(F.col("highest").isNull() | (F.col("units") > F.col("highest"))))
    scale = reliable_checkpoint(
        ordered.select(*_KEYS, "seq", "ts", "quantity", (-2 * F.col("units")).alias("place"),
                       F.lit(None).cast("struct<back:bigint,ts:timestamp>").alias("step"))
        .unionByName(steps.select(
            *_KEYS, F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp").alias("ts"),
            F.lit(None).cast("long").alias("quantity"), (-2 * F.col("units") - 1).alias("place"),
            F.struct((-F.col("seq")).alias("back"), "ts").alias("step"))))
    found = prefix_aggregate(scale, _KEYS, "place", "step", "filled", how="max").where(F.col("seq").isNotNull())
    return found.select("seq", *_KEYS, "quantity", (-F.col("filled.back")).alias("filled_seq"),
                        whole_seconds_between("filled.ts", "ts").alias("wait_seconds"))


def reorder_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per reorder, the delivery that completed it and how long the shop waited; null if it never came."""
    return fill_oldest_first(reliable_checkpoint(_reorders(spark, folder)),
                             reliable_checkpoint(_shipments(spark, folder)))
