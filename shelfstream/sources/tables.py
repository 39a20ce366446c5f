"""Batch readers for the landed topics and the stock table, with fixed schemas.

Every reader takes the folder that holds the tables; a table ``name`` lives at
``{folder}/{name}.parquet``.  Schemas are given explicitly so that nothing is
inferred and column pruning and filter push-down reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstream import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales topic: seq, ts, key, id, shop_id, product_id, quantity, price."""
    return read_table(spark, folder, "sale_txns", schemas.SALE_TOPIC)


def read_stock(spark: SparkSession, folder: str) -> DataFrame:
    """The stock table: id, shop_id, product_id, in_stock, delivery_threshold."""
    return read_table(spark, folder, "stock_rows", schemas.STOCK_TABLE)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery topic: seq, ts, key, id, shop_id, product_id, quantity."""
    return read_table(spark, folder, "delivery_log", schemas.DELIVERY_TOPIC)


def read_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """The deliveries sent after the sales, with the columns of the delivery topic."""
    return read_table(spark, folder, "shipment_log", schemas.DELIVERY_TOPIC)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text topic: seq, ts, key, value."""
    return read_table(spark, folder, "text_lines", schemas.TEXT_TOPIC)


def read_word_count_log(spark: SparkSession, folder: str) -> DataFrame:
    """The uncompacted word-count output topic: seq, ts, key, word, count."""
    return read_table(spark, folder, "word_count_log", schemas.WORD_COUNT_TOPIC)


def read_sale_capture(spark: SparkSession, folder: str) -> DataFrame:
    """The sales topic as a broker holds it: seq, ts, key, partition, offset, value."""
    return read_table(spark, folder, "sale_capture", schemas.SALE_CAPTURE)


def read_stock_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes to the stock table, each placed after the sale ``sale_seq``."""
    return read_table(spark, folder, "stock_changes", schemas.STOCK_CHANGES)


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw posted sale bodies: seq, received_at, body."""
    return read_table(spark, folder, "txn_posts", schemas.POSTED_BODIES)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Heavy per-row work (tokenizing, JSON parsing) runs in the scan's tasks; a
    small table stored as one Parquet row group would otherwise be handled by
    a single core.  Large inputs already have many splits and are returned
    unchanged, so this adds no shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
