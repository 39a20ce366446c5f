"""Record export and import through Avro files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstream.operators.records import one_per_seq
from shelfstream.plans.delivery import truck_batches
from shelfstream.session import scratch_path
from shelfstream.sources import avro_records as av
from shelfstream.sources.sinks import write_new, written
from shelfstream.sources.tables import read_deliveries, read_sales


def export_topics(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Export the sales topic as Transaction and the delivery topic as Delivery records."""
    paths = {"sales": f"{out_dir}/transactions", "deliveries": f"{out_dir}/deliveries"}
    av.export_records(read_sales(spark, folder), paths["sales"], av.TRANSACTION)
    av.export_records(read_deliveries(spark, folder), paths["deliveries"], av.DELIVERY)
    return paths


def record_avro_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export both topics to Avro and return the sales imported back (seq, id, shop_id, ...)."""
    paths = export_topics(spark, folder, out_dir or scratch_path(spark, "avro-roundtrip"))
    return av.import_records(spark, paths["sales"], av.TRANSACTION)


def truck_batch_avro_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the 5-minute truck batches as DeliveryBatch records and return them as read back."""
    path = f"{out_dir or scratch_path(spark, 'avro-batches')}/batches"
    batches = truck_batches(spark, folder)
    av.export_plain(batches.select(batches["batch_id"].alias("id"), "shop_id", batches["items"].alias("product_quantities")),
                    path, av.DELIVERY_BATCH)
    return av.import_plain(spark, path, av.DELIVERY_BATCH)


def complete_batches(batches: DataFrame, path: str) -> DataFrame:
    """Write truck batches (id, shop_id, product_quantities) with schema defaults in place of absent fields.

    All fields of a batch have a default, so none is rejected.
    """
    return written(av.fill_defaults(batches, av.DELIVERY_BATCH).drop("missing_field"), path)


def complete_deliveries(deliveries: DataFrame, quarantine: str) -> DataFrame:
    """Delivery records with schema defaults in place of absent fields.

    Records that lack a required field are written to ``quarantine`` with that
    field's name, and left out.
    """
    fields = ["id", "shop_id", "product_id", "quantity"]
    completed = av.fill_defaults(one_per_seq(deliveries, *fields), av.DELIVERY)
    write_new(completed.where("missing_field is not null"), quarantine)
    return completed.where("missing_field is null").select("seq", *fields)
