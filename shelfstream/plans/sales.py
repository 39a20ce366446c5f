"""Reports over the sales topic: daily and weekly totals, rankings, hot keys,
late arrivals, sliding-window rates, quantiles and topic hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstream.functions.timecols import utc_day, utc_week_start, whole_seconds_between
from shelfstream.operators.records import one_per_seq
from shelfstream.operators.scans import prefix_aggregate
from shelfstream.session import reliable_checkpoint
from shelfstream.sources.tables import read_sales


def _revenue(q: str = "quantity", p: str = "price"):
    """Sum of quantity * price in double precision, which neither cuts small prices nor overflows on large ones."""
    return F.sum(F.col(q) * F.col(p))


def sales_repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each arrival-ordered sales record exactly once (landing retries removed)."""
    return read_sales(spark, folder).dropDuplicates(["seq"])


def units_sold_by_shop_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and UTC day: sales, units (returns subtract) and revenue."""
    s = one_per_seq(read_sales(spark, folder), "ts", "shop_id", "quantity", "price")
    return (s.groupBy("shop_id", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("long").alias("units"),
                 _revenue().alias("revenue")))


def revenue_by_product_week(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and Monday-started UTC week: units, revenue and distinct shops."""
    s = one_per_seq(read_sales(spark, folder), "ts", "shop_id", "product_id", "quantity", "price")
    return (s.groupBy("product_id", utc_week_start("ts").alias("week_start"))
            .agg(F.sum("quantity").cast("long").alias("units"), _revenue().alias("revenue"),
                 F.countDistinct("shop_id").alias("shops")))


def top_products_per_shop(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k best-selling products of each shop by units (ties by product id)."""
    s = one_per_seq(read_sales(spark, folder), "shop_id", "product_id", "quantity")
    per = s.groupBy("shop_id", "product_id").agg(F.sum("quantity").cast("long").alias("units"),
                                                 F.count(F.lit(1)).alias("sales"))
    rank = F.row_number().over(Window.partitionBy("shop_id").orderBy(F.col("units").desc(), "product_id"))
    return (per.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("shop_id", "rank", "product_id", "units", "sales"))


def hot_key_report(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """(shop, product) keys carrying at least ``min_share`` of all sales records.

    The counts per key are written once, for the total and the report.
    """
    s = one_per_seq(read_sales(spark, folder), "shop_id", "product_id")
    per = reliable_checkpoint(s.groupBy("shop_id", "product_id").agg(F.count(F.lit(1)).alias("sales")))
    total = per.agg(F.sum("sales").alias("n")).first()["n"] or 0
    share = F.col("sales") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return per.withColumn("share", share).where(F.col("share") >= F.lit(min_share))


def late_sale_report(spark: SparkSession, folder: str, allowed_seconds: int = 60) -> DataFrame:
    """Records whose ts lies more than ``allowed_seconds`` before a ts seen at a smaller seq.

    The de-duplicated (seq, ts) pairs feed the bucket sizing and both branches
    of the prefix scan, so they are written once to the checkpoint folder.
    """
    s = reliable_checkpoint(one_per_seq(read_sales(spark, folder), "ts").withColumn("ts_us", F.unix_micros("ts")))
    scanned = prefix_aggregate(s, [], "seq", "ts_us", "max_prior_us", how="max", inclusive=False)
    late = scanned.where(F.col("max_prior_us") - F.col("ts_us") > F.lit(allowed_seconds * 1_000_000))
    return late.select("seq", "ts", F.timestamp_micros("max_prior_us").alias("max_prior_ts"),
                       whole_seconds_between(F.timestamp_micros("max_prior_us"), F.col("ts"))
                       .alias("lateness_seconds"))


def sales_per_shop_sliding_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and units per shop over one-hour windows sliding every 15 minutes."""
    s = one_per_seq(read_sales(spark, folder), "ts", "shop_id", "quantity")
    return (s.groupBy("shop_id", F.window("ts", "1 hour", "15 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("long").alias("units"))
            .select("shop_id", F.col("w.start").alias("window_start"), "sales", "units"))


def approx_quantity_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per product: exact sale count, approximate median and 95th percentile of quantity."""
    s = one_per_seq(read_sales(spark, folder), "product_id", "quantity")
    return (s.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.percentile_approx("quantity", [0.5, 0.95], accuracy).alias("p"))
            .select("product_id", "sales", F.col("p")[0].cast("int").alias("p50"),
                    F.col("p")[1].cast("int").alias("p95")))


def resent_sale_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids found under two or more arrival positions, and whether payloads agree."""
    s = one_per_seq(read_sales(spark, folder), "id", "shop_id", "product_id", "quantity", "price")
    same = F.lit(True)
    for c in ("shop_id", "product_id", "quantity", "price"):
        same = same & (F.min(c) == F.max(c))
    return (s.groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"), same.alias("same_payload"))
            .where(F.col("copies") >= 2))
