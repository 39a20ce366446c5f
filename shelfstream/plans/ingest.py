"""Ingest of posted JSON sale bodies, alone and feeding the stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators import replenishment as rp
from shelfstream.operators.records import one_per_seq
from shelfstream.session import reliable_checkpoint, scratch_path
from shelfstream.sources.avro_records import TRANSACTION, framed
from shelfstream.sources.framed_records import unframed
from shelfstream.sources.json_ingest import accepted_sales, parse_posts, rejected_bodies
from shelfstream.sources.sinks import write_increment, write_new, written
from shelfstream.sources.tables import read_posts, read_sale_capture, read_stock, spread


def ingest_posts(posts: DataFrame, out_dir: str, *keep: str) -> DataFrame:
    """Parse posted bodies once and write each to one of two new tables under ``out_dir``.

    ``sales`` has the accepted ones with their id as ``key``; ``rejected_bodies``
    has the others with their seq and reason.  Returns the sales as written,
    with the ``keep`` columns first.
    """
    parsed = reliable_checkpoint(parse_posts(posts))
    write_new(rejected_bodies(parsed, "seq", "body"), f"{out_dir}/rejected_bodies")
    return written(accepted_sales(parsed, *keep).withColumn("key", F.col("id")), f"{out_dir}/sales").drop("key")


def json_sale_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Accepted posted bodies as typed sales, published keyed by id; rejected bodies go to quarantine."""
    out_dir = out_dir or scratch_path(spark, "posted-sales")
    return ingest_posts(spread(read_posts(spark, folder)), out_dir, "seq", "received_at")


def json_ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected posted body with its reason."""
    return rejected_bodies(parse_posts(spread(read_posts(spark, folder))), "seq")


def posted_sales_publish(spark: SparkSession, folder: str, topic: str | None = None, schema_id: int = 1) -> DataFrame:
    """Publish accepted posted sales to the sales topic, keyed by id, and return the topic's records.

    Values are Transaction records framed for consumers of a schema registry.
    All records form one increment of the topic, so a repeated write replaces
    the earlier one.
    """
    topic = topic or scratch_path(spark, "sales-topic")
    sales = accepted_sales(parse_posts(spread(read_posts(spark, folder))), "seq")
    records = framed(sales, TRANSACTION, schema_id).select("seq", F.col("id").alias("key"), "value")
    write_increment(records, topic, 0)
    return spark.read.parquet(topic).select("seq", "key", "value")


def captured_sales_ingest(spark: SparkSession, folder: str, out_dir: str | None = None, schema_id: int = 1) -> DataFrame:
    """Sales from a broker's capture of their topic, each once, decoded from framed binary records.

    Everything else is written to ``rejected_records`` under ``out_dir``, with its
    partition, offset and value and the reason.
    """
    out_dir = out_dir or scratch_path(spark, "captured-sales")
    records = one_per_seq(read_sale_capture(spark, folder), "seq", "ts", "partition", "offset", "value")
    read = written(unframed(records.withColumn("raw", F.col("value")), TRANSACTION, schema_id)
                   .withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw"))), f"{out_dir}/records")
    write_new(read.where("reason is not null").select("seq", "ts", "partition", "offset", F.col("raw").alias("value"), "reason"),
              f"{out_dir}/rejected_records")
    return read.where("reason is null").drop("reason", "raw")


def posted_sales_replenishment(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Posted bodies through ingest and the stock ledger: one row per applied sale.

    Rejected bodies, and sales without a unique stock row (``rejected_sales``),
    are written to quarantine with their reason.
    """
    out_dir = out_dir or scratch_path(spark, "posted-sales-ledger")
    sales = json_sale_ingest(spark, folder, out_dir).withColumnRenamed("received_at", "ts")
    folded = written(rp.apply_sales(sales, read_stock(spark, folder)), f"{out_dir}/fold")
    write_new(folded.where(F.col("status") != rp.APPLIED)
              .select("seq", "ts", F.col("transaction_id").alias("id"), "shop_id", "product_id",
                      "quantity", F.col("status").alias("reason"), "match_count"), f"{out_dir}/rejected_sales")
    return folded.where(F.col("status") == rp.APPLIED).select(
        "seq", "transaction_id", "shop_id", "product_id", "quantity", "stock_before", "stock_after", "reorder_quantity")
