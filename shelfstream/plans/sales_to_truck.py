"""The whole sale-to-truck job: sales -> stock ledger -> deliveries -> truck batches.

One fold produces every per-sale outcome; it is written once, partitioned by
status, which also cuts the lineage, and every output is a part, projection or
aggregate of that table:

* ``rejects``         sales whose (shop, product) has zero or several stock rows
* ``ledger``          one row per applied sale: the fold's partition of them
* ``stock_snapshot``  final stock per stock row (rows without sales unchanged)
* ``deliveries``      one delivery per reordering sale, keyed by a new id
* ``batches``         per shop and flush window, items in arrival order,
                      handed to the dispatch sink once
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.operators import batching
from shelfstream.operators import replenishment as rp
from shelfstream.operators.validation import require_unique_stock_keys
from shelfstream.plans.inventory import per_stock_row_totals, reorder_deliveries_from_ledger
from shelfstream.session import scratch_path
from shelfstream.sources.sinks import write_new, written
from shelfstream.sources.tables import read_sales, read_stock


def run(spark: SparkSession, sales: DataFrame, stock: DataFrame, out_dir: str,
        period_seconds: int = batching.FIVE_MINUTES, dispatch=None,
        chunk_rows: int = rp.DEFAULT_CHUNK_ROWS, strict: bool = False) -> dict[str, str]:
    """Run the job, writing each output under ``out_dir`` (which must be new).

    Returns the output paths by name.  ``dispatch(batches_df, 0)`` receives the
    stored batches; by default the table of batches is itself where they are
    dispatched to.  With ``strict`` the job fails before any work when a
    (shop, product) has several stock rows, naming them; otherwise their sales
    are quarantined as rejects.
    """
    if strict:
        require_unique_stock_keys(stock)
    paths = {name: f"{out_dir}/{name}" for name in
             ("fold", "rejects", "stock_snapshot", "deliveries", "batches")}
    paths["ledger"] = f"{paths['fold']}/status={rp.APPLIED}"
    outcomes = rp.apply_sales(sales, stock, chunk_rows=chunk_rows)
    outcomes.write.mode("errorifexists").partitionBy("status").parquet(paths["fold"])
    folded = spark.read.schema(outcomes.schema).parquet(paths["fold"])

    write_new(folded.where(F.col("status") != rp.APPLIED)
              .select("seq", "ts", F.col("transaction_id").alias("id"), "shop_id", "product_id",
                      "quantity", F.col("status").alias("reason"), "match_count"), paths["rejects"])
    ledger = folded.where(F.col("status") == rp.APPLIED)
    if ledger.isEmpty():  # no partition was written for it
        write_new(ledger.drop("status"), paths["ledger"])

    totals = per_stock_row_totals(ledger)
    write_new(stock.join(totals, stock["id"] == totals["stock_id"], "left")
              .select("id", "shop_id", "product_id",
                      F.coalesce("closing", F.col("in_stock").cast("long")).cast("int").alias("in_stock"),
                      "delivery_threshold"), paths["stock_snapshot"])

    write_new(reorder_deliveries_from_ledger(ledger), paths["deliveries"])
    deliveries = spark.read.parquet(paths["deliveries"])
    batches = written(batching.window_batches(deliveries, period_seconds), paths["batches"])
    if dispatch:
        dispatch(batches, 0)
    return paths


def sales_to_truck_batches(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole job over the folder's tables and return the truck batches."""
    out_dir = out_dir or scratch_path(spark, "sales-to-truck")
    paths = run(spark, read_sales(spark, folder), read_stock(spark, folder), out_dir)
    return spark.read.parquet(paths["batches"]).select("shop_id", "window_start", "batch_id", "items")
