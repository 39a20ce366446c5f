"""Avro export and import round-trips both topics; broken records fail the export."""

import datetime as dt
import os

import pytest

from shelfstream.plans.records_io import export_topics
from shelfstream.session import scratch_path
from shelfstream.sources import avro_records as av
from shelfstream.sources.tables import read_deliveries, read_sales


def test_roundtrip(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    paths = export_topics(spark, folder, scratch_path(spark, "avro-test"))
    cols = ["seq", "id", "shop_id", "product_id", "quantity", "price"]
    got = sorted(av.import_records(spark, paths["sales"], av.TRANSACTION).collect())
    assert got == sorted(read_sales(spark, folder).select(*cols).collect())
    dcols = ["seq", "id", "shop_id", "product_id", "quantity"]
    got = sorted(av.import_records(spark, paths["deliveries"], av.DELIVERY).collect())
    assert got == sorted(read_deliveries(spark, folder).select(*dcols).collect())


def test_null_required_field_fails(spark):
    rows = [(1, dt.datetime(2026, 3, 2), None, "a", 1, 1, 1, 1.0), (2, dt.datetime(2026, 3, 2), None, None, 1, 1, 1, 1.0)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, key string, id string, shop_id long, "
                                     "product_id long, quantity int, price double")
    with pytest.raises(Exception, match="AVRO_CANNOT_WRITE_NULL_FIELD|null"):
        av.export_records(df, scratch_path(spark, "avro-bad"), av.TRANSACTION)


def test_word_counts_published_keyed_by_word(spark, data_root):
    from shelfstream.plans import text
    folder = os.path.join(data_root, "sf0.001")
    path = text.publish_word_counts(spark, folder, scratch_path(spark, "wc-avro"))
    back = av.import_keyed(spark, path, av.WORD_COUNT)
    assert back.where("key <> word").count() == 0
    assert sorted(back.select("word", "count").collect()) == sorted(text.word_count(spark, folder).collect())
