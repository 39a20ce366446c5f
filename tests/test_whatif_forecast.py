"""Threshold search against a plain loop; the demand forecast on held-out days."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from shelfstream.operators import forecast as fc
from shelfstream.operators.records import one_per_seq
from shelfstream.operators.whatif import threshold_search
from shelfstream.sources.tables import read_sales
from shelfstream.functions.timecols import utc_day

SALES = "seq long, ts timestamp, id string, shop_id long, product_id long, quantity int"
STOCK = "id long, shop_id long, product_id long, in_stock int, delivery_threshold int"


def brute(in_stock, qs):
    top = max(0, min(max(qs), 1_000_000))
    for x in range(top + 1):
        s, ok, n = in_stock, True, 0
        for q in qs:
            if q > s:
                ok = False
            u = s - q
            if u < x:
                s, n = 2 * x, n + 1
            else:
                s = u
        if ok:
            return x, n
    return None, None


def test_threshold_search_matches_loop(spark):
    rnd = random.Random(3)
    stock, sales, want = [], [], {}
    seq = 0
    for k in range(12):
        in_stock = rnd.randint(0, 60)
        stock.append((k, 1, k, in_stock, rnd.randint(0, 20)))
        qs = [rnd.choice([0, -2, 1, 3, 5, 9, 14, 30]) for _ in range(rnd.randint(1, 25))]
        for q in qs:
            seq += 1
            sales.append((seq, dt.datetime(2026, 3, 2), f"t{seq}", 1, k, q))
        want[k] = (stock[-1][4],) + brute(in_stock, qs)
    stock.append((99, 1, 99, 5, 1))
    stock.append((100, 1, 99, 5, 1))  # a duplicated key receives no sales
    sales.append((seq + 1, dt.datetime(2026, 3, 2), "dup", 1, 99, 1))
    sales.append(sales[0])  # a landing retry
    out = threshold_search(spark.createDataFrame(sales, SALES), spark.createDataFrame(stock, STOCK)).collect()
    got = {r.id: (r.current_threshold, r.safe_threshold, r.reorders_at_safe) for r in out}
    assert got == want


def test_forecast_beats_baselines_on_held_out_week(spark, data_root):
    sales = one_per_seq(read_sales(spark, os.path.join(data_root, "sf0.01")),
                        "ts", "shop_id", "product_id", "quantity")
    first, days = fc.history_span(sales)
    train_days = days - 7
    train = sales.where(utc_day("ts") < F.date_add(F.lit(first), train_days))
    model = fc.fit(fc.daily_units(train, fc.demand_cap(train)), first, train_days)
    pred = fc.forecast(model, first, train_days, horizon=7)
    actual = fc.daily_units(sales)
    zero = pred.withColumn("forecast_units", F.lit(0.0))
    mean = fc.forecast(model.withColumn("level", F.col("mean")).withColumn("slope", F.lit(0.0)),
                       first, train_days, horizon=7)
    raw = fc.forecast(fc.fit(fc.daily_units(train), first, train_days), first, train_days, horizon=7)
    err = fc.horizon_total_error(pred, actual)
    assert err < fc.horizon_total_error(zero, actual)
    assert err < fc.horizon_total_error(raw, actual)
    assert err < 1.25 * fc.horizon_total_error(mean, actual)
    assert pred.where(F.col("forecast_units") < 0).count() == 0


def test_forecast_keeps_bulk_sales_of_one_product(spark):
    # Product 1 sells 500 units once a day; product 2 sells single units all day, and once 4,000.
    days = [dt.datetime(2026, 3, 2, 12) + dt.timedelta(days=d) for d in range(28)]
    rows = [(day, 1, 500) for day in days] + [(day, 2, 1) for day in days for _ in range(150)] + [(days[20], 2, 4000)]
    sales = spark.createDataFrame([(i, ts, f"t{i}", 1, p, q) for i, (ts, p, q) in enumerate(rows)], SALES)
    stock = spark.createDataFrame([(1, 1, 1, 900, 10), (2, 1, 2, 900, 10)], STOCK)
    got = {}
    for r in fc.forecast_thresholds(sales, stock, *fc.history_span(sales)).collect():
        got.setdefault(r.id, []).append((r.forecast_units, r.suggested_threshold))
    assert len(got[1]) == len(got[2]) == 7
    assert all(abs(units - 500) < 1e-6 and threshold in (1000, 1001) for units, threshold in got[1])
    assert all(149 < units < 152 for units, _ in got[2])
