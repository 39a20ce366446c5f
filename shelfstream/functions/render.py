"""Rendering records as text for dispatch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def batch_document(batch_id, shop_id, items) -> Column:
    """A delivery batch as JSON: id, shopId and productQuantities (in item order)."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    pq = F.transform(c(items), lambda it: F.struct(it["product_id"].alias("productId"),
                                                   it["quantity"].alias("quantity")))
    return F.to_json(F.struct(c(batch_id).alias("id"), c(shop_id).alias("shopId"),
                              pq.alias("productQuantities")))
