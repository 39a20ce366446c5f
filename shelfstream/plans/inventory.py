"""Stock jobs over the sales topic and the stock table.

Each job takes the folder holding ``sale_txns`` and ``stock_rows`` and returns a
DataFrame.  All of them derive from one fold, :func:`apply_sales`, so the
ledger, the deliveries and the final stock can never disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.ids import uuid_from
from shelfstream.functions.timecols import utc_day, utc_week_start, whole_seconds_between
from shelfstream.operators import forecast as fc
from shelfstream.operators import replenishment as rp
from shelfstream.operators import validation
from shelfstream.operators import whatif
from shelfstream.operators.records import one_per_seq
from shelfstream.operators.scans import bucket_width, prefix_aggregate
from shelfstream.operators.validation import stock_key_counts
from shelfstream.session import reliable_checkpoint, scratch_path
from shelfstream.sources.sinks import written
from shelfstream.sources.tables import read_sales, read_stock

_KEYS = ["shop_id", "product_id"]


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_sales(spark, folder).select("seq", "ts", "id", "shop_id", "product_id", "quantity")


def ledger(spark: SparkSession, folder: str, chunk_rows: int = rp.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per applied sale: stock before and after, reorder quantity when below threshold."""
    return rp.replenishment_ledger(_sales(spark, folder), read_stock(spark, folder), chunk_rows=chunk_rows)


def reorder_deliveries_from_ledger(ledger_df: DataFrame) -> DataFrame:
    """Delivery records for reordering sales, keyed by a new delivery id.

    The id is a hash of the sale's identity, so reruns give the same ids.  The
    quantity must fit INT: the cast fails the job otherwise (ANSI mode).
    """
    return (ledger_df.where(F.col("reorder_quantity").isNotNull())
            .select(uuid_from("delivery", "transaction_id", "shop_id", "product_id", "seq").alias("delivery_id"),
                    "seq", "ts", "shop_id", "product_id",
                    F.col("reorder_quantity").cast("int").alias("quantity")))


def reorder_deliveries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One delivery per reordering sale, published to ``deliveries`` with its delivery id as ``key``."""
    out_dir = out_dir or scratch_path(spark, "reorder-deliveries")
    found = reorder_deliveries_from_ledger(ledger(spark, folder))
    return written(found.withColumn("key", F.col("delivery_id")), f"{out_dir}/deliveries").drop("key")


def per_stock_row_totals(applied: DataFrame) -> DataFrame:
    """Per stock row id: last stock, units sold, units delivered, reorders, sales and last seq."""
    return applied.groupBy("stock_id").agg(
        F.max_by("stock_after", "seq").alias("closing"),
        F.sum("quantity").cast("long").alias("sold"),
        F.coalesce(F.sum("reorder_quantity"), F.lit(0)).cast("long").alias("delivered"),
        F.count("reorder_quantity").alias("reorders"),
        F.count(F.lit(1)).alias("sales_applied"),
        F.max("seq").alias("last_seq"))


def _applied(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    sales = sales if sales is not None else _sales(spark, folder)
    return rp.apply_sales(sales, read_stock(spark, folder)).where(F.col("status") == rp.APPLIED)


def stock_snapshot(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Final stock per stock row, merged by id into a new version of the stock table (``stock_rows``).

    Rows without sales stay unchanged, and so does the table that was read.
    """
    stock = read_stock(spark, folder)
    totals = per_stock_row_totals(_applied(spark, folder))
    merged = (stock.join(totals, stock["id"] == totals["stock_id"], "left")
              .select("id", "shop_id", "product_id",
                      F.coalesce("closing", F.col("in_stock").cast("long")).cast("int").alias("in_stock"),
                      "delivery_threshold"))
    return written(merged, f"{out_dir or scratch_path(spark, 'stock')}/stock_rows")


def stock_position_asof(spark: SparkSession, folder: str, cutoff: int | None = None) -> DataFrame:
    """Stock per stock row as of arrival position ``cutoff`` (sales with seq <= cutoff).

    Without a cutoff, the midpoint of the sales topic's seq range is used.
    """
    sales = _sales(spark, folder)
    if cutoff is None:
        bounds = sales.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        cutoff = (int(bounds["lo"]) + int(bounds["hi"])) // 2
    stock = read_stock(spark, folder)
    totals = per_stock_row_totals(_applied(spark, folder, sales.where(F.col("seq") <= F.lit(cutoff))))
    return (stock.join(totals, stock["id"] == totals["stock_id"], "left")
            .select("id", "shop_id", "product_id",
                    F.coalesce("closing", F.col("in_stock").cast("long")).alias("in_stock"),
                    F.coalesce("sales_applied", F.lit(0)).cast("long").alias("sales_applied"),
                    "last_seq"))


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Opening - sold + delivered = closing, per stock row; ``balanced`` flags the law."""
    stock = read_stock(spark, folder)
    totals = per_stock_row_totals(_applied(spark, folder))
    opening = F.col("in_stock").cast("long")
    sold = F.coalesce("sold", F.lit(0)).cast("long")
    delivered = F.coalesce("delivered", F.lit(0)).cast("long")
    closing = F.coalesce("closing", opening)
    return (stock.join(totals, stock["id"] == totals["stock_id"], "left")
            .select("id", opening.alias("opening"), sold.alias("sold"), delivered.alias("delivered"),
                    closing.alias("closing"), F.coalesce("reorders", F.lit(0)).cast("long").alias("reorders"),
                    (opening - sold + delivered == closing).alias("balanced")))


def resent_sale_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock row with re-sent sales: units ordered and closing stock with and without them.

    A sale is re-sent when an earlier arrival has the same id.  First arrivals
    are joined back by their position, which spreads evenly however often one
    id repeats.
    """
    sales, stock = _sales(spark, folder), read_stock(spark, folder)
    first = reliable_checkpoint(sales.groupBy("id").agg(F.min("seq").alias("seq")).select("seq", F.lit(1).alias("first")))
    resent = F.col("first").isNull()
    every = (_applied(spark, folder, sales).join(first, "seq", "left").groupBy("stock_id").agg(
        F.count_if(resent).alias("resends"), F.sum(F.when(resent, F.col("quantity"))).cast("long").alias("resent_units"),
        F.coalesce(F.sum("reorder_quantity"), F.lit(0)).cast("long").alias("ordered"),
        F.max_by("stock_after", "seq").alias("closing")).where("resends > 0"))
    clean = per_stock_row_totals(_applied(spark, folder, sales.join(first, "seq", "left_semi"))).select(
        "stock_id", F.col("delivered").alias("clean_ordered"), F.col("closing").alias("clean_closing"))
    return (every.join(clean, "stock_id", "left").join(stock, stock["id"] == F.col("stock_id"))
            .select("id", "resends", "resent_units", "ordered", "closing",
                    F.coalesce("clean_ordered", F.lit(0)).cast("long").alias("clean_ordered"),
                    F.coalesce("clean_closing", F.col("in_stock").cast("long")).alias("clean_closing")))


def stock_lookup_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose (shop, product) matches no stock row or several, with the reason.

    Copies of a record share its key, so the join and filter run first and
    only the (few) rejected rows are de-duplicated on seq.
    """
    sales = _sales(spark, folder)
    counts = stock_key_counts(read_stock(spark, folder))
    joined = sales.join(counts, _KEYS, "left").withColumn("match_count", F.coalesce("rows", F.lit(0)).cast("long"))
    return (joined.where(F.col("match_count") != 1)
            .select("seq", "id", "shop_id", "product_id", "quantity",
                    F.when(F.col("match_count") == 0, F.lit(rp.NO_STOCK_ROW))
                    .otherwise(F.lit(rp.AMBIGUOUS_STOCK_ROW)).alias("reason"),
                    "match_count")
            .dropDuplicates(["seq"]))


def oversell_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows where the sale took more than was on hand."""
    return (ledger(spark, folder)
            .where(F.col("stock_before") - F.col("quantity") < 0)
            .select("seq", "shop_id", "product_id", "quantity", "stock_before",
                    (F.col("quantity") - F.col("stock_before")).alias("shortfall"), "reorder_quantity"))


def stale_low_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rows below threshold that no applied sale ever reaches."""
    stock = read_stock(spark, folder)
    counts = stock_key_counts(stock)
    unique = counts.where(F.col("rows") == 1).select(*_KEYS)
    sold_keys = _sales(spark, folder).select(*_KEYS).distinct().join(unique, _KEYS, "left_semi")
    return (stock.where(F.col("in_stock") < F.col("delivery_threshold"))
            .join(sold_keys, _KEYS, "left_anti")
            .select("id", "shop_id", "product_id", "in_stock", "delivery_threshold",
                    (F.col("delivery_threshold").cast("long") - F.col("in_stock")).alias("shortfall")))


def reorders_by_shop_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and UTC day of the triggering sale: reorders, units ordered, distinct products."""
    return (ledger(spark, folder).where(F.col("reorder_quantity").isNotNull())
            .groupBy("shop_id", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("reorders"), F.sum("reorder_quantity").cast("long").alias("units"),
                 F.countDistinct("product_id").alias("products")))


def approx_reorder_quantity_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per shop: exact reorder count and approximate median and 90th percentile of reorder size.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a busy
    shop never needs its values in one place; rank error is about 1/accuracy.
    """
    pct = F.percentile_approx("reorder_quantity", [0.5, 0.9], accuracy)
    return (ledger(spark, folder).where(F.col("reorder_quantity").isNotNull())
            .groupBy("shop_id")
            .agg(F.count(F.lit(1)).alias("reorders"), pct.alias("p"))
            .select("shop_id", "reorders", F.col("p")[0].cast("long").alias("p50"),
                    F.col("p")[1].cast("long").alias("p90")))


def what_if_threshold_replay(spark: SparkSession, folder: str, factor: float = 1.5) -> DataFrame:
    """Replay with every threshold raised to floor(factor * T); compare reorders and oversells."""
    sales = _sales(spark, folder)
    stock = read_stock(spark, folder)
    alt = F.floor(F.col("delivery_threshold") * F.lit(factor))

    def summary(applied: DataFrame, prefix: str) -> DataFrame:
        return applied.groupBy("stock_id").agg(
            F.count("reorder_quantity").alias(f"{prefix}reorders"),
            F.coalesce(F.sum("reorder_quantity"), F.lit(0)).cast("long").alias(f"{prefix}units"),
            F.sum(F.when(F.col("quantity") > F.col("stock_before"), 1).otherwise(0)).cast("long")
            .alias(f"{prefix}oversells"))

    actual = summary(rp.apply_sales(sales, stock).where(F.col("status") == rp.APPLIED), "")
    what_if = summary(rp.apply_sales(sales, stock, threshold=alt).where(F.col("status") == rp.APPLIED), "alt_")
    return (actual.join(what_if, "stock_id")
            .select(F.col("stock_id").alias("id"), "reorders", "units", "oversells",
                    "alt_reorders", "alt_units", "alt_oversells"))


def duplicate_stock_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(shop, product) pairs with more than one stock row, and their ids."""
    return validation.duplicate_stock_keys(read_stock(spark, folder))


def stock_rows_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock row: duplicate key, negative, below threshold, overflow risk, usable."""
    return validation.stock_rows_validation(read_stock(spark, folder))


def reorder_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """For each reorder: the key's previous reorder, sales strictly between, seconds since it.

    Positions within a key and the previous reorder come from running
    aggregates over seq buckets, so a key with a large share of the sales is
    never ordered by a single task.
    """
    led = reliable_checkpoint(ledger(spark, folder).select("seq", "ts", "shop_id", "product_id", "reorder_quantity"))
    width = bucket_width(led, "seq")
    numbered = prefix_aggregate(led.withColumn("one", F.lit(1)), _KEYS, "seq", "one", "n", width=width)
    reorders = numbered.where(F.col("reorder_quantity").isNotNull()).drop("one", "reorder_quantity")
    with_prev = prefix_aggregate(reorders, _KEYS, "seq", "seq", "prev_seq", how="max", inclusive=False,
                                 width=width)
    prev = reorders.select(*_KEYS, F.col("seq").alias("prev_seq"), F.col("n").alias("prev_n"),
                           F.col("ts").alias("prev_ts"))
    joined = with_prev.join(prev, [*_KEYS, "prev_seq"], "left")
    return joined.select(
        "seq", "shop_id", "product_id", "prev_seq",
        (F.col("n") - F.col("prev_n") - 1).cast("long").alias("sales_between"),
        whole_seconds_between(F.col("ts"), F.col("prev_ts")).alias("gap_seconds"))


def threshold_search(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock row with sales: the smallest threshold under which no sale oversells."""
    return whatif.threshold_search(_sales(spark, folder), read_stock(spark, folder))


def daily_demand_forecast(spark: SparkSession, folder: str, horizon: int = 7, lead_days: int = 2) -> DataFrame:
    """Forecast daily units per stock row for the days after the history, with a suggested threshold."""
    sales = one_per_seq(read_sales(spark, folder), "ts", "shop_id", "product_id", "quantity")
    first_day, days = fc.history_span(sales)
    return fc.forecast_thresholds(sales, read_stock(spark, folder), first_day, days, horizon, lead_days)


def stock_turnover_by_shop_week(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and Monday-started UTC week: units sold, mean stock after a sale, and their ratio.

    A high turnover means a shop sells through its stock quickly; a low one
    points at over-stocking.  Computed from the ledger with one partial
    aggregation per (shop, week).
    """
    led = ledger(spark, folder)
    per = led.groupBy("shop_id", utc_week_start("ts").alias("week_start")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("long").alias("units"),
        F.avg("stock_after").alias("mean_stock"))
    turnover = F.when(F.col("mean_stock") > 0, F.col("units") / F.col("mean_stock"))
    return per.select("shop_id", "week_start", "sales", "units", "mean_stock", turnover.alias("turnover"))
