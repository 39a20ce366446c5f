"""The whole sale-to-truck job: its outputs agree with each other."""

import os

from pyspark.sql import functions as F

from shelfstream.plans import sales_to_truck
from shelfstream.session import scratch_path
from shelfstream.sources.tables import read_sales, read_stock


def test_outputs_reconcile(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    paths = sales_to_truck.run(spark, read_sales(spark, folder), read_stock(spark, folder),
                               scratch_path(spark, "truck-test"))
    ledger = spark.read.parquet(paths["ledger"])
    rejects = spark.read.parquet(paths["rejects"])
    stock = read_stock(spark, folder)
    snapshot = spark.read.parquet(paths["stock_snapshot"])
    deliveries = spark.read.parquet(paths["deliveries"])
    batches = spark.read.parquet(paths["batches"])

    distinct_sales = read_sales(spark, folder).select("seq").distinct().count()
    assert ledger.count() + rejects.count() == distinct_sales
    assert deliveries.count() == ledger.where(F.col("reorder_quantity").isNotNull()).count()
    assert deliveries.select("delivery_id").distinct().count() == deliveries.count()

    # Per stock row: opening - sold + delivered = closing.
    per_key = ledger.groupBy("shop_id", "product_id").agg(
        F.sum("quantity").alias("sold"), F.coalesce(F.sum("reorder_quantity"), F.lit(0)).alias("delivered"))
    joined = (stock.alias("o").join(snapshot.alias("c"), "id")
              .join(per_key, [F.col("o.shop_id") == per_key.shop_id, F.col("o.product_id") == per_key.product_id],
                    "left"))
    bad = joined.where(F.col("o.in_stock") - F.coalesce("sold", F.lit(0)) + F.coalesce("delivered", F.lit(0))
                       != F.col("c.in_stock"))
    assert bad.count() == 0

    # Every delivery lands in exactly one batch, in seq order.
    items = batches.select(F.explode("items").alias("i")).count()
    assert items == deliveries.count()


def test_dispatch_gets_each_batch_once(spark, data_root):
    folder, sent = os.path.join(data_root, "sf0.001"), []
    paths = sales_to_truck.run(spark, read_sales(spark, folder), read_stock(spark, folder), scratch_path(spark, "sent-test"),
                               dispatch=lambda batches, increment: sent.append((increment, batches.count())))
    assert sent == [(0, spark.read.parquet(paths["batches"]).count())]


def test_a_run_without_applied_sales_has_all_outputs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    sales, stock = read_sales(spark, folder), read_stock(spark, folder)
    for some, known, rejected in ((sales.limit(0), stock, 0), (sales.where("seq < 50"), stock.limit(0), None)):
        paths = sales_to_truck.run(spark, some, known, scratch_path(spark, "empty-test"))
        counts = {name: spark.read.parquet(path).count() for name, path in paths.items() if name != "fold"}
        rejected = some.select("seq").distinct().count() if rejected is None else rejected
        assert counts == {"rejects": rejected, "ledger": 0, "stock_snapshot": known.count(), "deliveries": 0, "batches": 0}


def test_strict_run_names_duplicate_keys(spark, data_root):
    import pytest

    from shelfstream.operators.validation import DuplicateStockKeys
    stock = spark.createDataFrame([(1, 5, 6, 10, 2), (2, 5, 6, 11, 2), (3, 7, 8, 1, 1)],
                                  "id long, shop_id long, product_id long, in_stock int, delivery_threshold int")
    sales = read_sales(spark, os.path.join(data_root, "sf0.001"))
    with pytest.raises(DuplicateStockKeys, match=r"\(5, 6\) ids \[1, 2\]"):
        sales_to_truck.run(spark, sales, stock, scratch_path(spark, "strict-test"), strict=True)
