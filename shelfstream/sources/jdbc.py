"""Loading the stock table from a relational database in parallel id ranges.

Spark splits ``[lower, upper]`` of the ``id`` column into ``partitions``
strides read in parallel; the first stride also takes every id below
``lower`` and the last every id above ``upper``, so no row is lost or read
twice at a range edge, however far apart the ids are.  Columns are cast to
the stock schema, so ``shop_id`` and ``product_id`` arrive as BIGINT even
where the database declares them smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream import schemas


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest id, read with one small query pushed to the database."""
    q = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_stock_table(spark: SparkSession, url: str, table: str, partitions: int,
                     properties: dict | None = None) -> DataFrame:
    """The stock table read by id ranges, typed as the stock schema."""
    lo, hi = id_bounds(spark, url, table, properties)
    df = spark.read.jdbc(url, table, column="id", lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, partitions), properties=properties or {})
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STOCK.fields])
