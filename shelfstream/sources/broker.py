"""Consuming the sales topic from a live message broker.

Values are framed for a schema registry and decoded as in recorded captures of the
topic.  An offset names a record within its partition only, so the arrival position
is made of both.  This needs the Kafka connector package (``spark-sql-kafka``) on
the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.sources.avro_records import TRANSACTION
from shelfstream.sources.framed_records import unframed

#: Bits of an arrival position that hold the partition: topics have up to 4,096.
PARTITION_BITS = 12


def with_position(records: DataFrame) -> DataFrame:
    """Add ``seq``: unique in the topic, and ascending with the offset in every partition."""
    return records.withColumn("seq", F.shiftleft("offset", PARTITION_BITS).bitwiseOR(F.col("partition").cast("long")))


def read_sales_topic(spark: SparkSession, bootstrap: str, topic: str,
                     starting_offsets: str = "earliest", schema_id: int = 1) -> DataFrame:
    """Stream the topic as seq, ts, key, reason, id, shop_id, product_id, quantity, price.

    ``reason`` says why a record holds no sale and is null for sales.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    records = with_position(raw).select("seq", F.col("timestamp").alias("ts"), F.col("key").cast("string").alias("key"), "value")
    return unframed(records, TRANSACTION, schema_id)
