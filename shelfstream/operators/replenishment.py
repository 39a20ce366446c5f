"""Stock replenishment: apply sales to stock in arrival order and reorder.

For each (shop, product) with threshold ``T`` the stock starts at ``in_stock``
and every sale, in increasing ``seq``, does::

    u = stock - quantity
    if u < T:  stock = 2T   and a delivery of 2T - u units is ordered
    else:      stock = u

Each reset throws away the overshoot, so where the next reset falls depends on
the previous one: no running sum or window frame gives this result.  The fold is
sequential within a key and parallel across keys.

Execution plan
--------------
Sales and stock rows are unioned and shuffled once on (shop, product, chunk),
sorted within partitions, and folded by ``mapInArrow`` in a streaming scan that
keeps constant state per partition.  Rows written twice under one ``seq`` are
adjacent after the sort and are applied once, so no separate de-duplicating
shuffle is needed.  A sale whose key has zero or several stock rows is
returned with a reject reason instead of a ledger entry.

A key may carry a large share of all sales.  Keys with more than
``chunk_rows`` sales are split into ranges of ``seq`` ("chunks") so that no task
folds more than about ``chunk_rows`` rows of one key:

1. every chunk is summarised in parallel as its transfer function
   ``stock entering the chunk -> stock leaving it``.  After any reset the
   stock is ``2T`` whatever came before, so the function is fixed by the
   chunk's total quantity, its largest prefix sum and, for entering stocks
   that reset inside the chunk, the few distinct leaving stocks the reset
   chains converge to;
2. the summaries of each hot key (one small row per chunk) are composed in
   ``seq`` order to find the stock entering every chunk;
3. all chunks are folded in parallel from their entering stock.

The hot-key table and the per-chunk entering stocks are broadcast.  Both are
bounded by (number of sales) / ``chunk_rows`` rows, and their size is checked
before the broadcast hint is used.
"""

from __future__ import annotations

import functools
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

APPLIED = "applied"
NO_STOCK_ROW = "no_stock_row"
AMBIGUOUS_STOCK_ROW = "ambiguous_stock_row"

DEFAULT_CHUNK_ROWS = 1_000_000
# Largest hot-key / chunk table that is broadcast; above it plain joins are used.
MAX_BROADCAST_ROWS = 2_000_000

_KEYS = ["shop_id", "product_id"]

_FOLD_INPUT = T.StructType([
    T.StructField("kind", T.IntegerType()),          # 0 stock row, 1 sale
    T.StructField("shop_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts_us", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("stock_id", T.LongType()),
    T.StructField("in_stock", T.LongType()),
    T.StructField("threshold", T.LongType()),
    T.StructField("enter_stock", T.LongType()),
])

FOLD_OUTPUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts_us", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("stock_id", T.LongType()),
    T.StructField("threshold", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("match_count", T.LongType()),
    T.StructField("stock_before", T.LongType()),
    T.StructField("stock_after", T.LongType()),
    T.StructField("reorder_quantity", T.LongType()),
])

_SUMMARY = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("uppers", T.ArrayType(T.LongType())),
    T.StructField("exits", T.ArrayType(T.LongType())),
])

_ENTER = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("enter_stock", T.LongType()),
])


# ---------------------------------------------------------------------------
# Per-partition scans (run on executors)
# ---------------------------------------------------------------------------

def _group_starts(batch: pa.RecordBatch, last_key):
    """Boolean array: row i starts a new (shop, product, chunk) group."""
    shop = batch.column("shop_id").to_numpy(zero_copy_only=False)
    prod = batch.column("product_id").to_numpy(zero_copy_only=False)
    chunk = batch.column("chunk").to_numpy(zero_copy_only=False)
    starts = np.ones(len(shop), dtype=bool)
    if len(shop) > 1:
        starts[1:] = (shop[1:] != shop[:-1]) | (prod[1:] != prod[:-1]) | (chunk[1:] != chunk[:-1])
    if len(shop) and last_key is not None:
        starts[0] = (shop[0], prod[0], chunk[0]) != last_key
    last = (shop[-1], prod[-1], chunk[-1]) if len(shop) else last_key
    return starts.tolist(), last


def _ints(batch: pa.RecordBatch, name: str) -> list:
    col = batch.column(name)
    if col.null_count:
        col = col.fill_null(0)
    return col.to_numpy(zero_copy_only=False).tolist()


def fold_partitions(batches, one_per_seq: bool = True):
    """Fold sorted (stock rows, then sales) groups into ledger rows.

    With ``one_per_seq`` a sale repeating the previous sale's ``seq`` is a
    landing retry of the same record and is skipped.
    """
    last_key = None
    n_stock = 0
    stock = threshold = 0
    stock_id = None
    last_seq = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        starts, last_key = _group_starts(batch, last_key)
        kind = _ints(batch, "kind")
        seq = _ints(batch, "seq")
        qty = _ints(batch, "quantity")
        in_stock = _ints(batch, "in_stock")
        thr = _ints(batch, "threshold")
        sid = _ints(batch, "stock_id")
        enter = _ints(batch, "enter_stock")
        has_enter = batch.column("enter_stock").is_valid().to_numpy(zero_copy_only=False).tolist()

        take, status, matches, before, after, reorder, out_sid, out_thr = ([] for _ in range(8))
        for i in range(batch.num_rows):
            if starts[i]:
                n_stock = 0
                stock_id = None
                last_seq = None
            if kind[i] == 0:
                n_stock += 1
                if n_stock == 1:
                    stock = enter[i] if has_enter[i] else in_stock[i]
                    threshold = thr[i]
                    stock_id = sid[i]
                continue
            s = seq[i]
            if one_per_seq and s == last_seq:
                continue
            last_seq = s
            take.append(i)
            matches.append(n_stock)
            if n_stock == 1:
                before.append(stock)
                u = stock - qty[i]
                if u < threshold:
                    stock = 2 * threshold
                    reorder.append(stock - u)
                else:
                    stock = u
                    reorder.append(None)
                after.append(stock)
                status.append(APPLIED)
                out_sid.append(stock_id)
                out_thr.append(threshold)
            else:
                before.append(None)
                after.append(None)
                reorder.append(None)
                status.append(NO_STOCK_ROW if n_stock == 0 else AMBIGUOUS_STOCK_ROW)
                out_sid.append(None)
                out_thr.append(None)
        if not take:
            continue
        idx = pa.array(take, type=pa.int64())
        yield pa.RecordBatch.from_arrays([
            batch.column("seq").take(idx),
            batch.column("ts_us").take(idx),
            batch.column("id").take(idx),
            batch.column("shop_id").take(idx),
            batch.column("product_id").take(idx),
            batch.column("quantity").take(idx),
            pa.array(out_sid, type=pa.int64()),
            pa.array(out_thr, type=pa.int64()),
            pa.array(status, type=pa.string()),
            pa.array(matches, type=pa.int64()),
            pa.array(before, type=pa.int64()),
            pa.array(after, type=pa.int64()),
            pa.array(reorder, type=pa.int64()),
        ], schema=_arrow_schema(FOLD_OUTPUT))


def chunk_transfer(quantities: list[int], threshold: int, reach: int | None = None):
    """Summarise one chunk as ``stock entering -> stock leaving``.

    Returns ``(total, uppers, exits)``.  With ``x = entering - threshold``:
    the first entry of ``uppers`` greater than ``x`` gives the leaving stock in
    ``exits``; when none is greater, nothing resets and the leaving stock is
    ``entering - total``.

    The first reset happens at the first sale whose prefix sum exceeds ``x``;
    only sales where the prefix sum reaches a new maximum can be that sale.
    After a reset the stock is ``2T``, so the next one is at the first later sale
    whose prefix sum is more than ``T`` higher.  One backward pass finds it for
    every sale by binary search among the later sales that none before them
    exceeds.  Entries that no stock up to ``reach`` gets to are left out, so a
    summary is no longer than ``reach``, however many sales the chunk has.
    """
    prefix = list(accumulate(quantities))
    total = prefix[-1] if prefix else 0
    leaving = [0] * len(prefix)
    highest, exit_of = [], []  # later sales from the farthest to the next: prefix sums, negated, and leaving stocks
    for at in range(len(prefix) - 1, -1, -1):
        sold = prefix[at]
        after = bisect_left(highest, -sold - threshold) - 1
        leaving[at] = exit_of[after] if after >= 0 else 2 * threshold - (total - sold)
        while highest and highest[-1] >= -sold:
            highest.pop()
            exit_of.pop()
        highest.append(-sold)
        exit_of.append(leaving[at])
    uppers: list[int] = []
    exits: list[int] = []
    best = None
    for sold, left in zip(prefix, leaving, strict=True):
        if best is None or sold > best:
            if exits and exits[-1] == left:
                uppers[-1] = sold
            else:
                uppers.append(sold)
                exits.append(left)
            best = sold
            if reach is not None and sold > reach - threshold:
                break
    return total, uppers, exits


def apply_transfer(entering: int, threshold: int, total: int, uppers, exits) -> int:
    """Leaving stock of a chunk summarised by :func:`chunk_transfer`."""
    pos = int(np.searchsorted(np.asarray(uppers, dtype=np.int64), entering - threshold, side="right"))
    if pos < len(uppers):
        return int(exits[pos])
    return entering - total


def summarize_partitions(batches, one_per_seq: bool = True):
    """Per sorted (shop, product, chunk) group of a hot key: its transfer summary.

    ``enter_stock`` holds the most stock that can enter any of the key's chunks.
    """
    last_key = None
    key = None
    qs: list[int] = []
    thr = reach = 0
    last_seq = None
    out: list[tuple] = []

    def flush():
        if key is not None and qs:
            total, ups, exs = chunk_transfer(qs, thr, reach)
            out.append((key[0], key[1], key[2], total, ups, exs))

    for batch in batches:
        if batch.num_rows == 0:
            continue
        starts, last_key = _group_starts(batch, last_key)
        shop = _ints(batch, "shop_id")
        prod = _ints(batch, "product_id")
        chunk = _ints(batch, "chunk")
        seq = _ints(batch, "seq")
        qty = _ints(batch, "quantity")
        th = _ints(batch, "threshold")
        most = _ints(batch, "enter_stock")
        for i in range(batch.num_rows):
            if starts[i]:
                flush()
                key = (shop[i], prod[i], chunk[i])
                qs = []
                thr, reach = th[i], most[i]
                last_seq = None
            if one_per_seq and seq[i] == last_seq:
                continue
            last_seq = seq[i]
            qs.append(qty[i])
        if out:
            yield _summary_batch(out)
            out = []
    flush()
    if out:
        yield _summary_batch(out)


def _summary_batch(rows):
    cols = list(zip(*rows))
    return pa.RecordBatch.from_arrays([
        pa.array(cols[0], type=pa.int64()),
        pa.array(cols[1], type=pa.int64()),
        pa.array(cols[2], type=pa.int64()),
        pa.array(cols[3], type=pa.int64()),
        pa.array(cols[4], type=pa.list_(pa.int64())),
        pa.array(cols[5], type=pa.list_(pa.int64())),
    ], schema=_arrow_schema(_SUMMARY))


def _compose_key(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk one hot key's chunk summaries in order; emit each chunk's entering stock."""
    pdf = pdf.sort_values("chunk")
    stock = int(pdf["in_stock"].iloc[0])
    thr = int(pdf["threshold"].iloc[0])
    enters = []
    for total, ups, exs in zip(pdf["total"], pdf["uppers"], pdf["exits"]):
        enters.append(stock)
        stock = apply_transfer(stock, thr, int(total), ups, exs)
    return pd.DataFrame({
        "shop_id": pdf["shop_id"].to_numpy(),
        "product_id": pdf["product_id"].to_numpy(),
        "chunk": pdf["chunk"].to_numpy(),
        "enter_stock": np.asarray(enters, dtype=np.int64),
    })


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    def conv(dt):
        if isinstance(dt, T.LongType):
            return pa.int64()
        if isinstance(dt, T.IntegerType):
            return pa.int32()
        if isinstance(dt, T.StringType):
            return pa.string()
        if isinstance(dt, T.ArrayType):
            return pa.list_(conv(dt.elementType))
        raise TypeError(dt)
    return pa.schema([pa.field(f.name, conv(f.dataType)) for f in schema.fields])


# ---------------------------------------------------------------------------
# Plan construction (driver side)
# ---------------------------------------------------------------------------

def _sale_rows(sales: DataFrame) -> DataFrame:
    return sales.select(
        F.col("seq").cast("long").alias("seq"),
        F.unix_micros(F.col("ts")).alias("ts_us"),
        F.col("id").cast("string").alias("id"),
        F.col("shop_id").cast("long").alias("shop_id"),
        F.col("product_id").cast("long").alias("product_id"),
        F.col("quantity").cast("long").alias("quantity"),
    )


def _stock_rows(stock: DataFrame, threshold: Column | None) -> DataFrame:
    thr = threshold if threshold is not None else F.col("delivery_threshold")
    return stock.select(
        F.col("shop_id").cast("long").alias("shop_id"),
        F.col("product_id").cast("long").alias("product_id"),
        F.col("id").cast("long").alias("stock_id"),
        F.col("in_stock").cast("long").alias("in_stock"),
        thr.cast("long").alias("threshold"),
    )


def _as_fold_input(df: DataFrame, kind: int) -> DataFrame:
    cols = []
    for field in _FOLD_INPUT.fields:
        if field.name == "kind":
            cols.append(F.lit(kind).cast("int").alias("kind"))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def _order() -> list:
    """Group, stock rows before sales, then arrival order (ties by record time, then id)."""
    return ["shop_id", "product_id", "chunk", "kind", "seq",
            F.asc_nulls_last("ts_us"), F.asc_nulls_last("id")]


def _fold(sale_rows: DataFrame, stock_rows: DataFrame, one_per_seq: bool) -> DataFrame:
    rows = _as_fold_input(stock_rows, 0).unionByName(_as_fold_input(sale_rows, 1))
    return (rows.repartition("shop_id", "product_id", "chunk")
            .sortWithinPartitions(*_order())
            .mapInArrow(functools.partial(fold_partitions, one_per_seq=one_per_seq), FOLD_OUTPUT))


def apply_sales(sales: DataFrame, stock: DataFrame, threshold: Column | None = None,
                chunk_rows: int = DEFAULT_CHUNK_ROWS, one_per_seq: bool = True) -> DataFrame:
    """Apply every sale record to its stock row; one output row per record.

    ``sales`` needs seq, ts, id, shop_id, product_id, quantity.  Sales apply in
    increasing ``seq``, ties by ``ts`` then ``id``.  With ``one_per_seq`` (the
    landed topics) rows sharing a ``seq`` are one record written more than
    once; without it every row is a record of its own.  ``stock`` needs id, shop_id, product_id, in_stock
    and delivery_threshold.  ``threshold`` optionally replaces the threshold by
    an expression over the stock columns (for what-if replays).

    Output columns: seq, ts, transaction_id, shop_id, product_id, quantity,
    stock_id, threshold, status ('applied', 'no_stock_row' or
    'ambiguous_stock_row'), match_count, stock_before, stock_after and
    reorder_quantity (null unless the sale reordered).  Only applied rows have
    stock values.

    Runs one Spark job to count sales per key (to find hot keys) when called.
    """
    sale_rows = _sale_rows(sales)
    stock_rows = _stock_rows(stock, threshold)

    key_stats = sale_rows.groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"),
        F.sum(F.greatest(-F.col("quantity"), F.lit(0))).alias("returned"))
    hot = (key_stats.where(F.col("n") > chunk_rows)
           .withColumn("chunks", F.ceil(F.col("n") / F.lit(chunk_rows)))
           .withColumn("width", F.ceil((F.col("hi") - F.col("lo") + 1) / F.col("chunks")))
           .select(*_KEYS, "lo", "width", "chunks", "returned"))
    # Size check before any broadcast: number of hot keys and of their chunks,
    # each at most (number of sales) / chunk_rows.
    counted = hot.agg(F.count(F.lit(1)).alias("keys"), F.sum("chunks").alias("chunks")).first()
    hot_rows, chunk_count = int(counted["keys"]), int(counted["chunks"] or 0)

    if hot_rows == 0:
        folded = _fold(sale_rows.withColumn("chunk", F.lit(0).cast("long")),
                       stock_rows.withColumn("chunk", F.lit(0).cast("long")), one_per_seq)
    else:
        folded = _fold_with_hot_keys(sale_rows, stock_rows, hot.drop("chunks"), hot_rows, chunk_count,
                                     one_per_seq)

    return folded.select(
        "seq", F.timestamp_micros("ts_us").alias("ts"), "transaction_id", "shop_id",
        "product_id", F.col("quantity").cast("int").alias("quantity"), "stock_id", "threshold",
        "status", "match_count", "stock_before", "stock_after", "reorder_quantity")


def _fold_with_hot_keys(sale_rows, stock_rows, hot, hot_rows, chunk_count, one_per_seq):
    returned = hot.select(*_KEYS, "returned")
    hot = hot.drop("returned")
    hot_b = _maybe_broadcast(hot, hot_rows)
    # Copies of one record can be a large share of a hot key's rows and would
    # all fall into one chunk.  Hot keys' sales are de-duplicated on seq first:
    # the aggregate collapses copies inside every map task before its shuffle.
    hot_sales_rows = sale_rows.join(hot_b, _KEYS, "inner")
    if one_per_seq:
        hot_sales_rows = hot_sales_rows.dropDuplicates(["seq"])
    chunk = F.floor((F.col("seq") - F.col("lo")) / F.col("width")).cast("long")
    sales_c = (sale_rows.join(hot_b.select(*_KEYS), _KEYS, "left_anti")
               .withColumn("chunk", F.lit(0).cast("long"))
               .unionByName(hot_sales_rows.withColumn("chunk", chunk).drop("lo", "width")))

    # Phase 1: transfer summary of every chunk of a hot key whose stock row is unique.
    hot_stock = (stock_rows.join(hot_b.select(*_KEYS), _KEYS, "inner")
                 .groupBy(*_KEYS)
                 .agg(F.count(F.lit(1)).alias("rows"), F.first("in_stock").alias("in_stock"),
                      F.first("threshold").alias("threshold"))
                 .where(F.col("rows") == 1).drop("rows"))
    # Stock above 2T, or above what it was at first, only comes from returned units.
    most = F.greatest("in_stock", 2 * F.col("threshold")) + F.col("returned")
    hot_stock_b = _maybe_broadcast(hot_stock, hot_rows)
    hot_sales = (hot_sales_rows.withColumn("chunk", chunk).drop("lo", "width")
                 .join(_maybe_broadcast(hot_stock.join(returned, _KEYS).withColumn("enter_stock", most), hot_rows), _KEYS, "inner"))
    summaries = (_as_fold_input(hot_sales, 1)
                 .repartition("shop_id", "product_id", "chunk")
                 .sortWithinPartitions(*_order())
                 .mapInArrow(functools.partial(summarize_partitions, one_per_seq=one_per_seq), _SUMMARY))

    # Phase 2: compose each hot key's chunk summaries in order.
    enters = (summaries.join(hot_stock_b, _KEYS, "inner")
              .groupBy(*_KEYS).applyInPandas(_compose_key, _ENTER))
    enters_b = _maybe_broadcast(enters, chunk_count)

    # Phase 3: fold every chunk from its entering stock.  Stock rows of a hot
    # key are copied into each of its chunks (unique keys get the entering
    # stock; ambiguous keys get every row so the fold can reject their sales).
    hot_chunks = (hot_sales_rows.select(*_KEYS, F.floor((F.col("seq") - F.col("lo")) / F.col("width"))
                                        .cast("long").alias("chunk")).distinct())
    hot_stock_rows = (stock_rows.join(hot_b.select(*_KEYS), _KEYS, "inner")
                      .join(hot_chunks, _KEYS, "inner")
                      .join(enters_b, _KEYS + ["chunk"], "left"))
    cold_stock_rows = (stock_rows.join(hot_b.select(*_KEYS), _KEYS, "left_anti")
                       .withColumn("chunk", F.lit(0).cast("long")))
    return _fold(sales_c, cold_stock_rows.unionByName(hot_stock_rows, allowMissingColumns=True), one_per_seq)


def replenishment_ledger(sales: DataFrame, stock: DataFrame, threshold: Column | None = None,
                         chunk_rows: int = DEFAULT_CHUNK_ROWS, one_per_seq: bool = True) -> DataFrame:
    """One ledger row per applied sale (see :func:`apply_sales`)."""
    applied = apply_sales(sales, stock, threshold, chunk_rows, one_per_seq).where(F.col("status") == APPLIED)
    return applied.select("seq", "ts", "transaction_id", "shop_id", "product_id", "quantity",
                          "stock_before", "stock_after", "reorder_quantity")
