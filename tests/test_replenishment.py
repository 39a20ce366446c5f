"""The stock fold against a plain loop, with and without splitting hot keys."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfstream.operators.replenishment import (
    apply_sales, apply_transfer, chunk_transfer, replenishment_ledger)

SALE_SCHEMA = "seq long, ts timestamp, key string, id string, shop_id long, product_id long, quantity int, price double"
STOCK_SCHEMA = "id long, shop_id long, product_id long, in_stock int, delivery_threshold int"
T0 = dt.datetime(2026, 3, 2)


def loop_ledger(sales, stock):
    """A plain loop: one sale at a time, looking the stock row up each time."""
    by_key = {}
    for row in stock:
        by_key.setdefault((row[1], row[2]), []).append(row)
    state = {}
    out = {}
    seen = set()
    for s in sorted(sales, key=lambda r: r[0]):
        if s[0] in seen:
            continue
        seen.add(s[0])
        rows = by_key.get((s[4], s[5]), [])
        if len(rows) != 1:
            continue
        key = (s[4], s[5])
        t = rows[0][4]
        before = state.get(key, rows[0][3])
        u = before - s[6]
        after, reorder = (2 * t, 2 * t - u) if u < t else (u, None)
        state[key] = after
        out[s[0]] = (s[0], s[3], s[4], s[5], s[6], before, after, reorder)
    return out


def make_case(seed, n=400):
    rnd = random.Random(seed)
    stock = [(1, 1, 1, 200, 50), (2, 1, 2, 200, 100), (3, 2, 1, 500, 100), (4, 2, 3, 1000, 400),
             (5, 3, 3, 5, 10), (6, 4, 4, 10, 0), (7, 5, 5, 30, 5), (8, 5, 5, 40, 5)]
    keys = [(1, 1)] * 6 + [(1, 2), (2, 1), (2, 3), (3, 3), (4, 4), (5, 5), (9, 9)]
    sales = []
    seq = 0
    for i in range(n):
        seq += rnd.randint(1, 5)
        shop, prod = rnd.choice(keys)
        q = rnd.choice([0, -3, 1, 2, 5, 7, 60, 120, 3000, rnd.randint(-10, 80)])
        row = (seq, T0 + dt.timedelta(minutes=i), None, f"t{i}", shop, prod, q, 1.5)
        sales.append(row)
        if rnd.random() < 0.05:
            sales.append(row)  # a landing retry: same seq, same row
    rnd.shuffle(sales)
    return sales, stock


def check(spark, seed, chunk_rows):
    sales, stock = make_case(seed)
    sdf = spark.createDataFrame(sales, SALE_SCHEMA)
    kdf = spark.createDataFrame(stock, STOCK_SCHEMA)
    got = {r.seq: (r.seq, r.transaction_id, r.shop_id, r.product_id, r.quantity,
                   r.stock_before, r.stock_after, r.reorder_quantity)
           for r in replenishment_ledger(sdf, kdf, chunk_rows=chunk_rows).collect()}
    want = loop_ledger(sales, stock)
    assert got == want


def test_fold_single_pass(spark):
    check(spark, 1, chunk_rows=1_000_000)


def test_fold_with_split_hot_keys(spark):
    for seed in (2, 3):
        check(spark, seed, chunk_rows=7)


def test_rejects_and_boundaries(spark):
    """Boundary cases on the four seed rows: at, below, oversold, returns, unknown key."""
    stock = [(1, 1, 1, 200, 50), (2, 1, 2, 200, 100), (3, 2, 1, 500, 100), (4, 2, 3, 1000, 400)]
    sales = [(i + 1, T0, None, f"t{i + 1}", s, p, q, 1.0) for i, (s, p, q) in enumerate(
        [(1, 1, 150), (1, 1, 1), (1, 2, 250), (2, 1, 100), (2, 1, -50), (2, 3, 601), (1, 1, 51),
         (1, 2, 0), (2, 3, 401), (9, 9, 1)])]
    out = {r.seq: r for r in apply_sales(spark.createDataFrame(sales, SALE_SCHEMA),
                                         spark.createDataFrame(stock, STOCK_SCHEMA)).collect()}
    got = [(out[i].stock_before, out[i].stock_after, out[i].reorder_quantity) for i in range(1, 10)]
    assert got == [(200, 50, None), (50, 100, 51), (200, 200, 250), (500, 400, None),
                   (400, 450, None), (1000, 800, 401), (100, 100, 51), (200, 200, None),
                   (800, 800, 401)]
    assert out[10].status == "no_stock_row" and out[10].match_count == 0


def simulate(stock, threshold, qs):
    for q in qs:
        u = stock - q
        stock = 2 * threshold if u < threshold else u
    return stock


@settings(max_examples=300, deadline=None)
@given(st.integers(-5, 30), st.lists(st.integers(-20, 40), max_size=30), st.integers(-60, 120))
def test_chunk_transfer_matches_simulation(threshold, qs, entering):
    total, ups, exs = chunk_transfer(qs, threshold)
    assert apply_transfer(entering, threshold, total, ups, exs) == simulate(entering, threshold, qs)


@pytest.mark.parametrize("quantities", [[1] * 50_000, [1, 2, 3, 4, 7] * 10_000, [5, -2] * 25_000])
def test_a_summary_stays_far_smaller_than_its_chunk(quantities):
    threshold, reach = 40, 200
    total, ups, exs = chunk_transfer(quantities, threshold, reach)
    assert len(ups) == len(exs) <= reach
    for entering in range(threshold, reach + 1):
        stock = entering
        for q in quantities:
            stock = 2 * threshold if stock - q < threshold else stock - q
        assert apply_transfer(entering, threshold, total, ups, exs) == stock


def test_hot_key_made_of_copies(spark):
    """One record written hundreds of times, plus ordinary sales, with splitting forced."""
    stock = [(1, 1, 1, 100, 30), (2, 2, 2, 50, 10)]
    base = (7, T0, None, "copy", 1, 1, 25, 1.0)
    sales = [base] * 400 + [(i, T0, None, f"t{i}", 1 + i % 2, 1 + i % 2, 9, 1.0) for i in range(8, 60)]
    sdf = spark.createDataFrame(sales, SALE_SCHEMA)
    kdf = spark.createDataFrame(stock, STOCK_SCHEMA)
    got = {r.seq: (r.seq, r.transaction_id, r.shop_id, r.product_id, r.quantity,
                   r.stock_before, r.stock_after, r.reorder_quantity)
           for r in replenishment_ledger(sdf, kdf, chunk_rows=5).collect()}
    assert got == loop_ledger(sales, stock)


def test_split_without_broadcast_hints(spark, monkeypatch):
    """Above the broadcast bound the hot-key tables are joined without hints; results stay exact."""
    from shelfstream.operators import replenishment as rp
    monkeypatch.setattr(rp, "MAX_BROADCAST_ROWS", 0)
    sales, stock = make_case(11)
    sdf = spark.createDataFrame(sales, SALE_SCHEMA)
    kdf = spark.createDataFrame(stock, STOCK_SCHEMA)
    got = {r.seq: (r.seq, r.transaction_id, r.shop_id, r.product_id, r.quantity,
                   r.stock_before, r.stock_after, r.reorder_quantity)
           for r in replenishment_ledger(sdf, kdf, chunk_rows=9).collect()}
    assert got == loop_ledger(sales, stock)
