"""Jobs over the delivery topic: truck batches, their items, counters and stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstream.functions.render import batch_document
from shelfstream.functions.timecols import utc_day
from shelfstream.operators import batching
from shelfstream.operators.validation import delivery_record_checks
from shelfstream.session import reliable_checkpoint, scratch_path
from shelfstream.sources.sinks import dispatched, written
from shelfstream.sources.tables import read_deliveries


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_deliveries(spark, folder).select("seq", "ts", "shop_id", "product_id", "quantity")


def truck_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per-shop truck batches of 5 minutes of record time, items in arrival order."""
    return batching.window_batches(_deliveries(spark, folder), batching.FIVE_MINUTES)


def delivery_batches_5min(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The 5-minute truck batches, each handed once to the dispatch table ``dispatched``."""
    return dispatched(truck_batches(spark, folder), f"{out_dir or scratch_path(spark, 'truck-batches')}/dispatched")


def delivery_batch_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 5-minute batches flattened to one row per item with its position."""
    return batching.batch_items(_deliveries(spark, folder), batching.FIVE_MINUTES)


def delivery_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries received, batches sent, items and units of the 5-minute batcher."""
    return batching.batch_counters(batching.batch_sizes(_deliveries(spark, folder)))


def shop_batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop: number and size of its 5-minute batches."""
    return batching.shop_batch_stats(batching.batch_sizes(_deliveries(spark, folder)))


def batch_dispatch_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each 5-minute batch as a JSON document, handed once to the dispatch table ``dispatched``."""
    documents = truck_batches(spark, folder).select(
        "shop_id", "window_start", "batch_id", batch_document("batch_id", "shop_id", "items").alias("document"))
    return dispatched(documents, f"{out_dir or scratch_path(spark, 'batch-documents')}/dispatched")


def cumulative_shop_items(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop, every delivered item in arrival order, identified by the shop id as text."""
    return batching.cumulative_shop_items(_deliveries(spark, folder))


def delivered_units_by_product_day(spark: SparkSession, folder: str) -> DataFrame:
    """Units delivered per product and UTC day, with delivery and shop counts."""
    d = _deliveries(spark, folder).dropDuplicates(["seq"])
    return (d.groupBy("product_id", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("quantity").cast("long").alias("units"),
                 F.countDistinct("shop_id").alias("shops")))


def delivery_record_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per delivery record: valid, or the reason it goes to quarantine.

    Valid records are written unchanged to ``deliveries``, the others with their
    reason to ``rejected_deliveries``.
    """
    out_dir = out_dir or scratch_path(spark, "checked-deliveries")
    checked = reliable_checkpoint(delivery_record_checks(read_deliveries(spark, folder)))
    passed = written(checked.where("valid").drop("valid", "reason"), f"{out_dir}/deliveries")
    rejected = written(checked.where("NOT valid").drop("valid"), f"{out_dir}/rejected_deliveries")
    return (passed.select("seq", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
            .unionByName(rejected.select("seq", F.lit(False).alias("valid"), "reason")))


def delivery_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop: its 5-minute batches, and the longest and mean record-time gap between consecutive ones.

    Long gaps between truck batches mean a shop waits for deliveries; the
    report helps choose a flush period.  The gap needs the previous batch of
    the same shop, a window over that shop's batches (one row per window, so
    bounded by the calendar, not by the number of deliveries).
    """
    starts = batching.window_batch_entries(_deliveries(spark, folder)).select("shop_id", "window_start")
    prev = F.lag("window_start").over(Window.partitionBy("shop_id").orderBy("window_start"))
    gaps = starts.withColumn("gap", F.unix_micros("window_start") - F.unix_micros(prev))
    return gaps.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("batches"),
        (F.max("gap") / F.lit(1_000_000)).cast("long").alias("longest_gap_seconds"),
        (F.avg("gap") / F.lit(1_000_000)).alias("mean_gap_seconds"))
