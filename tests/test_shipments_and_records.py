"""Re-sent sales, batch records, schema defaults, framed records and exactly-once dispatch."""

import datetime as dt
import json
import os
import struct
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfstream.plans import delivery, ingest, inventory, records_io, shipments
from shelfstream.session import scratch_path
from shelfstream.sources import avro_records as av
from shelfstream.sources.tables import read_sales, read_stock

DAY = dt.datetime(2026, 3, 2)


def replay(sales, stock, threshold):
    ordered = 0
    for quantity in sales:
        stock -= quantity
        if stock < threshold:
            ordered, stock = ordered + 2 * threshold - stock, 2 * threshold
    return ordered, stock


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_resent_sale_impact_matches_replay(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    sales, seen = defaultdict(list), set()
    for s in sorted(set(read_sales(spark, folder).select("seq", "id", "shop_id", "product_id", "quantity").collect())):
        sales[s.shop_id, s.product_id].append((s.quantity, s.id in seen))
        seen.add(s.id)
    stock = defaultdict(list)
    for row in read_stock(spark, folder).collect():
        stock[row.shop_id, row.product_id].append(row)
    want = set()
    for key, rows in stock.items():
        again = [q for q, resent in sales[key] if resent]
        if len(rows) == 1 and again:
            start = rows[0].in_stock, rows[0].delivery_threshold
            want.add((rows[0].id, len(again), sum(again), *replay([q for q, _ in sales[key]], *start),
                      *replay([q for q, resent in sales[key] if not resent], *start)))
    assert want
    assert {tuple(r) for r in inventory.resent_sale_impact(spark, folder).collect()} == want


def test_oldest_reorder_is_filled_first(spark):
    columns = "seq long, ts timestamp, shop_id long, product_id long, quantity long"
    reorders = spark.createDataFrame([(i, DAY, 1, 1, q) for i, q in [(1, 10), (2, 5), (3, 5), (4, 1)]], columns)
    # The return of 8 units fills nothing and has to be made up for.
    sent = spark.createDataFrame([(i, DAY + dt.timedelta(seconds=i), 1, 1, q)
                                  for i, q in [(1, 4), (2, 12), (3, -8), (4, 10), (5, 2)]], columns)
    found = {r.seq: (r.filled_seq, r.wait_seconds) for r in shipments.fill_oldest_first(reorders, sent).collect()}
    assert found == {1: (2, 2), 2: (2, 2), 3: (5, 5), 4: (None, None)}


def test_truck_batches_survive_avro(spark, sf0001):
    got = records_io.truck_batch_avro_roundtrip(spark, sf0001)
    want = delivery.delivery_batches_5min(spark, sf0001).select("batch_id", "shop_id", "items")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_schema_defaults(spark):
    batches = spark.createDataFrame(
        [(None, None, None), ("b", 7, [(1, 2)])],
        "id string, shop_id long, product_quantities array<struct<product_id:bigint,quantity:int>>")
    assert [tuple(r) for r in av.fill_defaults(batches, av.DELIVERY_BATCH).collect()] == [
        ("id", -1, [], None), ("b", 7, [(1, 2)], None)]
    rows = [(1, None, 1, 1, 1), (2, "a", None, 1, 1), (3, None, 1, None, None), (4, "id", 1, 1, 1), (4, "id", 1, 1, 1)]
    records = spark.createDataFrame(rows, "seq long, id string, shop_id long, product_id long, quantity int")
    quarantine = scratch_path(spark, "incomplete")
    kept = records_io.complete_deliveries(records, quarantine)
    assert sorted(map(tuple, kept.collect())) == [(1, "id", 1, 1, 1), (4, "id", 1, 1, 1)]
    assert sorted(map(tuple, spark.read.parquet(quarantine).select("seq", "missing_field").collect())) == [
        (2, "shop_id"), (3, "product_id")]


def decode(value):
    """Read a framed sale back, field by field."""
    at = 5

    def number():
        nonlocal at
        out = shift = 0
        while True:
            byte, at = value[at], at + 1
            out |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return (out >> 1) ^ -(out & 1)

    size = number()
    text, at = value[at:at + size].decode(), at + size
    return text, number(), number(), number(), struct.unpack("<d", value[at:])[0]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_published_sales_decode_to_the_ingested_ones(spark, data_root, sample):
    folder, topic = os.path.join(data_root, sample), scratch_path(spark, "topic")
    ingest.posted_sales_publish(spark, folder, topic)
    records = ingest.posted_sales_publish(spark, folder, topic).collect()  # a repeated write leaves one copy
    assert all(r.value[:5] == b"\0\0\0\0\1" for r in records)
    want = ingest.json_sale_ingest(spark, folder).select("seq", "id", "id", "shop_id", "product_id", "quantity", "price")
    assert sorted((r.seq, r.key, *decode(r.value)) for r in records) == sorted(map(tuple, want.collect()))


def test_extreme_numbers_are_framed(spark):
    row = ("é" * 100, 2**63 - 1, -2**63, -2**31, -0.5)
    sale = spark.createDataFrame([row], "id string, shop_id long, product_id long, quantity int, price double")
    assert decode(av.framed(sale, av.TRANSACTION, 1).first().value) == row


def test_dispatch_documents_hold_their_batches(spark, sf0001):
    batches = {r.batch_id: r for r in delivery.delivery_batches_5min(spark, sf0001).collect()}
    rows = delivery.batch_dispatch_json(spark, sf0001).collect()
    assert len(rows) == len(batches)
    for row in rows:
        batch = batches[row.batch_id]
        assert json.loads(row.document) == {
            "id": batch.batch_id, "shopId": batch.shop_id,
            "productQuantities": [{"productId": i.product_id, "quantity": i.quantity} for i in batch["items"]]}


def test_stock_position_counts_sales_up_to_the_cutoff(spark, sf0001):
    seqs = sorted({r.seq for r in read_sales(spark, sf0001).select("seq").collect()})
    cutoff = seqs[len(seqs) // 3]
    last = {}
    for r in inventory.ledger(spark, sf0001).where(F.col("seq") <= cutoff).orderBy("seq").collect():
        n = last.get((r.shop_id, r.product_id), (0,))[0]
        last[r.shop_id, r.product_id] = n + 1, r.stock_after, r.seq
    start = {r.id: r.in_stock for r in read_stock(spark, sf0001).collect()}
    unique = {r.id for r in inventory.stock_rows_validation(spark, sf0001).where("not duplicate_key").collect()}
    for r in inventory.stock_position_asof(spark, sf0001, cutoff).collect():
        n, stock, seq = last.get((r.shop_id, r.product_id), (0, start[r.id], None)) if r.id in unique else (0, start[r.id], None)
        assert (r.sales_applied, r.in_stock, r.last_seq) == (n, stock, seq)
