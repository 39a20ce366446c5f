"""What-if replays of the stock rule: the smallest threshold that never oversells.

A sale oversells when its quantity exceeds the stock before it.  Replaying a
key's sales with threshold X from ``in_stock``: ``u = stock - q``; stock becomes
``2X`` when ``u < X``, else ``u``.  After the first sale the stock never falls
below X (for X >= 0), so X = the largest later quantity is always safe unless
the first sale already oversells; the search therefore only covers
``[0, min(cap, largest quantity)]``.  Safety is not monotone in X, so every
candidate is replayed: the candidates form one numpy vector that is advanced
sale by sale in the same sorted-partition scan as the stock fold.  A candidate
leaves the vector at the first sale that it oversells.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstream.operators.replenishment import _group_starts, _ints

SEARCH_CAP = 1_000_000
_KEYS = ["shop_id", "product_id"]

OUTPUT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("current_threshold", T.IntegerType()),
    T.StructField("safe_threshold", T.LongType()),
    T.StructField("reorders_at_safe", T.LongType()),
])


class _Key:
    def __init__(self):
        self.n_stock = 0
        self.sales = 0
        self.last_seq = None

    def seed(self, stock_id, in_stock, threshold, top):
        self.stock_id, self.in_stock, self.threshold = stock_id, in_stock, threshold
        self.x = np.arange(max(0, min(top, SEARCH_CAP)) + 1, dtype=np.int64)
        self.stock = np.full(self.x.shape, in_stock, dtype=np.int64)
        self.reorders = np.zeros(self.x.shape, dtype=np.int64)

    def apply(self, q):
        self.sales += 1
        if not len(self.x):
            return
        enough = self.stock >= q
        if not enough.all():
            self.x, self.stock, self.reorders = self.x[enough], self.stock[enough], self.reorders[enough]
        u = self.stock - q
        reset = u < self.x
        self.reorders += reset
        self.stock = np.where(reset, 2 * self.x, u)

    def result(self):
        if self.n_stock != 1 or self.sales == 0:
            return None
        if not len(self.x):
            return (self.stock_id, self.threshold, None, None)
        return (self.stock_id, self.threshold, int(self.x[0]), int(self.reorders[0]))


def _search_partitions(batches):
    last_key = None
    key = None
    out = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        starts, last_key = _group_starts(batch, last_key)
        kind = _ints(batch, "kind")
        seq = _ints(batch, "seq")
        qty = _ints(batch, "quantity")
        sid = _ints(batch, "stock_id")
        ins = _ints(batch, "in_stock")
        thr = _ints(batch, "threshold")
        top = _ints(batch, "top")
        for i in range(batch.num_rows):
            if starts[i]:
                if key is not None and (r := key.result()) is not None:
                    out.append(r)
                key = _Key()
            if kind[i] == 0:
                key.n_stock += 1
                if key.n_stock == 1:
                    key.seed(sid[i], ins[i], thr[i], top[i])
                continue
            if seq[i] == key.last_seq:
                continue
            key.last_seq = seq[i]
            if key.n_stock == 1:
                key.apply(qty[i])
        if out:
            yield _batch(out)
            out = []
    if key is not None and (r := key.result()) is not None:
        yield _batch([r])


def _batch(rows):
    c = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(c[0], pa.int64()), pa.array(c[1], pa.int32()), pa.array(c[2], pa.int64()),
         pa.array(c[3], pa.int64())], names=[f.name for f in OUTPUT.fields])


def threshold_search(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Per stock row with applied sales: current threshold, smallest safe threshold, its reorders."""
    s = sales.select(F.col("seq").cast("long").alias("seq"), *_KEYS,
                     F.col("quantity").cast("long").alias("quantity"))
    top = s.groupBy(*_KEYS).agg(F.max("quantity").alias("top"))
    k = (stock.select(*_KEYS, F.col("id").cast("long").alias("stock_id"),
                      F.col("in_stock").cast("long").alias("in_stock"),
                      F.col("delivery_threshold").cast("long").alias("threshold"))
         .join(top, _KEYS, "inner"))
    rows = (k.select(F.lit(0).alias("kind"), *_KEYS, F.lit(0).cast("long").alias("chunk"),
                     F.lit(None).cast("long").alias("seq"), F.lit(None).cast("long").alias("quantity"),
                     "stock_id", "in_stock", "threshold", "top")
            .unionByName(s.select(F.lit(1).alias("kind"), *_KEYS, F.lit(0).cast("long").alias("chunk"),
                                  "seq", "quantity", F.lit(None).cast("long").alias("stock_id"),
                                  F.lit(None).cast("long").alias("in_stock"),
                                  F.lit(None).cast("long").alias("threshold"),
                                  F.lit(None).cast("long").alias("top"))))
    return (rows.repartition(*_KEYS)
            .sortWithinPartitions(*_KEYS, "kind", "seq")
            .mapInArrow(_search_partitions, OUTPUT))
