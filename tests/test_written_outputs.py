"""Jobs write every record to a table: published by key, dispatched once, or quarantined with a reason."""

import datetime as dt
from shelfstream.plans import delivery, ingest, inventory, text
from shelfstream.sources.avro_records import WORD_COUNT, import_keyed
from shelfstream.sources.tables import read_deliveries, read_posts, read_stock


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_posted_sales_and_rejects_are_written(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    ledger = ingest.posted_sales_replenishment(spark, sf0001, out)
    sales, bodies, unmatched = (spark.read.parquet(f"{out}/{name}") for name in ("sales", "rejected_bodies", "rejected_sales"))
    assert sales.where("key = id").count() == sales.count() > 0
    assert bodies.where("reason IS NOT NULL").count() == bodies.count() > 0
    assert rows(sales.select("seq").union(bodies.select("seq"))) == rows(read_posts(spark, sf0001).select("seq"))
    assert rows(bodies.select("seq", "reason")) == rows(ingest.json_ingest_rejects(spark, sf0001).select("seq", "reason"))
    assert rows(ledger.select("seq").union(unmatched.select("seq"))) == rows(sales.select("seq"))
    assert unmatched.where("match_count = 1").count() == 0


def test_deliveries_are_checked_and_dispatched(spark, odd, tmp_path):
    got = delivery.delivery_record_validation(spark, odd, f"{tmp_path}/checked")
    valid, rejected = (spark.read.parquet(f"{tmp_path}/checked/{name}") for name in ("deliveries", "rejected_deliveries"))
    assert valid.columns == read_deliveries(spark, odd).columns
    assert rows(got.where("valid").select("seq")) == rows(valid.select("seq"))
    assert rows(got.where("NOT valid").select("seq", "reason")) == rows(rejected.select("seq", "reason"))
    batches = rows(delivery.truck_batches(spark, odd).select("batch_id"))
    for job in (delivery.delivery_batches_5min, delivery.batch_dispatch_json):
        job(spark, odd, f"{tmp_path}/{job.__name__}")
        assert rows(spark.read.parquet(f"{tmp_path}/{job.__name__}/dispatched").select("batch_id")) == batches


def test_reorders_stock_and_words_are_written(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    got = inventory.reorder_deliveries(spark, sf0001, out)
    assert rows(spark.read.parquet(f"{out}/deliveries").select("key", "seq")) == rows(got.select("delivery_id", "seq"))
    got = inventory.stock_snapshot(spark, sf0001, out)
    stock = spark.read.parquet(f"{out}/stock_rows")
    assert rows(stock) == rows(got) != rows(read_stock(spark, sf0001).select(*got.columns))
    got = text.word_count(spark, sf0001, out)
    assert rows(import_keyed(spark, f"{out}/word_counts", WORD_COUNT).select("key", "count")) == rows(got) != []
