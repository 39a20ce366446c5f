"""Running totals and maxima in arrival order without a single-task window.

A window ordered by ``seq`` and partitioned by a skewed key (a frequent word)
or by nothing at all (a global running maximum) would put a whole group in one
task.  Instead the order column is cut into buckets of about ``target_rows``
rows: each bucket's aggregate is computed in parallel, the (small) table of
bucket aggregates is scanned per key to give each bucket its offset, and the
running value inside a bucket is a window over that bucket only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 200_000


def bucket_width(df: DataFrame, order_col: str, target_rows: int = DEFAULT_BUCKET_ROWS) -> int:
    """Width of ``order_col`` ranges holding about ``target_rows`` rows each (one small job).

    Buckets grow as the square root of the row count beyond that, so both the
    rows inside one bucket and the number of buckets (the rows of the offset
    scan) stay near sqrt(n): about a million each for a trillion rows.
    """
    stats = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return 1
    n = int(stats["n"])
    target_rows = max(target_rows, math.isqrt(n))
    span = int(stats["hi"]) - int(stats["lo"]) + 1
    buckets = max(1, math.ceil(n / target_rows))
    return max(1, math.ceil(span / buckets))


def prefix_aggregate(df: DataFrame, by: list[str], order_col: str, value_col: str, out_col: str,
                     how: str = "sum", inclusive: bool = True, width: int | None = None,
                     merge_ties: bool = False) -> DataFrame:
    """Add ``out_col``: the running ``how`` ('sum' or 'max') of ``value_col`` per ``by`` in ``order_col`` order.

    With ``inclusive`` the current row counts; otherwise only rows strictly
    before it (null when there are none).  ``order_col`` must be unique within
    each ``by`` group, unless ``merge_ties`` is set: then rows of a group that
    share it become one row, which has the value after all of them.
    """
    if width is None:
        width = bucket_width(df, order_col)
    agg = {"sum": F.sum, "max": F.max}[how]
    d = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(width)))
    per = d.groupBy(*by, "_bucket").agg(agg(value_col).alias("_bval"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select(*by, "_bucket", agg("_bval").over(before).alias("_offset"))
    inside = (Window.partitionBy(*by, "_bucket").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    within = agg(value_col).over(inside)
    joined = d.join(offsets, [*by, "_bucket"], "inner")
    if how == "sum":
        value = F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(within, F.lit(0))
        if not inclusive:
            value = F.when(F.col("_offset").isNull() & within.isNull(), F.lit(None)).otherwise(value)
    else:
        value = F.greatest(F.col("_offset"), within)
    if not merge_ties:
        return joined.withColumn(out_col, value).drop("_bucket", "_offset")
    following = F.lead(order_col).over(Window.partitionBy(*by, "_bucket").orderBy(order_col))
    return (joined.withColumns({out_col: value, "_next": following})
            .where(F.col("_next").isNull() | (F.col("_next") != F.col(order_col))).drop("_bucket", "_offset", "_next"))
