"""Framed records are read back as they were written; everything else gets a reason.  All values are made up for the test."""

import os
import struct

import pytest
from pyspark.sql import functions as F

from shelfstream.plans.ingest import captured_sales_ingest
from shelfstream.sources.avro_records import DELIVERY, TRANSACTION, framed
from shelfstream.sources.broker import with_position
from shelfstream.sources.framed_records import unframed

SALES = [("a", 1, 2, 3, 4.5), ("", 0, -1, -2**31, float("inf")), ("é漢🙂" * 200, 2**63 - 1, -2**63, 2**31 - 1, -0.0), ("x", 63, 64, -65, 1e-300)]
FIELDS = "id string, shop_id long, product_id long, quantity int, price double"


def read_one(value, schema_id=1):
    """The sale in one value, or the reason why there is none, byte by byte."""
    if value is None:
        return "null"
    if len(value) < 5 or value[0]:
        return "unframed"
    if struct.unpack(">I", value[1:5])[0] != schema_id:
        return "foreign_schema"
    at = 5

    def number():
        nonlocal at
        found = shift = 0
        while True:
            found |= (value[at] & 127) << shift
            shift, at = shift + 7, at + 1
            if value[at - 1] < 128:
                return (found >> 1) ^ -(found & 1)

    try:
        size = number()
        text = value[at:at + size]
        at += size
        shop, product, quantity = number(), number(), number()
        return text.decode(), shop, product, quantity, struct.unpack("<d", value[at:at + 8])[0]
    except (IndexError, struct.error):
        return "cut_short"


def test_records_come_back_as_written(spark):
    sales = spark.createDataFrame(SALES, FIELDS)
    found = unframed(framed(sales, TRANSACTION, 7).select("value"), TRANSACTION, 7)
    assert [tuple(r)[1:] for r in found.collect()] == SALES and found.where("reason is not null").isEmpty()


def test_other_values_get_a_reason(spark):
    value = framed(spark.createDataFrame(SALES[:1], FIELDS), TRANSACTION, 1).first()["value"]
    delivery = framed(spark.createDataFrame([("d", 1, 2, 3)], FIELDS[:FIELDS.index(", price")]), DELIVERY, 2).first()["value"]
    endless = value[:5] + b"\xff" * 30
    values = [None, b"", b"{\"id\": 1}", b"\x00\x00", delivery, endless, value, value + b"more", *(value[:n] for n in range(5, len(value)))]
    found = unframed(spark.createDataFrame([(v,) for v in values], "value binary").coalesce(1), TRANSACTION, 1).collect()
    reasons = ["null", "unframed", "unframed", "unframed", "foreign_schema", "cut_short", None, None] + ["cut_short"] * (len(value) - 5)
    assert [r.reason for r in found] == reasons
    assert {tuple(r)[1:] for r in found} == {(None,) * 5, SALES[0]}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_captured_sales_and_rejects_are_all_records(spark, data_root, size, tmp_path):
    folder = os.path.join(data_root, size)
    want = {r.seq: (read_one(r.value), r.partition, r.offset) for r in spark.read.parquet(f"{folder}/sale_capture.parquet").collect()}
    sales = captured_sales_ingest(spark, folder, str(tmp_path / "out")).collect()
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_records")).collect()
    found = [(r.seq, (tuple(r)[4:], r.partition, r.offset)) for r in sales] + [(r.seq, (r.reason, r.partition, r.offset)) for r in rejected]
    assert len(found) == len(want) and dict(found) == want
    assert {r.reason for r in rejected} == {"null", "unframed", "foreign_schema", "cut_short"} or size == "odd"


def test_positions_are_unique_across_partitions(spark):
    rows = spark.range(50).select((F.col("id") % 3).cast("int").alias("partition"), F.floor(F.col("id") / 3).alias("offset"))
    found = with_position(rows).orderBy("offset", "partition").collect()
    assert [r.seq for r in found] == sorted({r.seq for r in found}) and len(found) == 50
