"""Stock-outs by record time; all rows are made up for the test."""

import datetime as dt

from shelfstream.plans.stock_levels import level_changes, stockouts
from shelfstream.schemas import DELIVERY_TOPIC, SALE_TOPIC

STOCK = "id long, shop_id long, product_id long, in_stock int, delivery_threshold int"
T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_stretches_without_stock(spark):
    def sale(seq, minutes, quantity, product=1):
        return (seq, at(minutes), None, "s", 1, product, quantity, 1.0)

    sales = [sale(1, 0, 3), sale(2, 10, 2), sale(3, 5, 1), sale(3, 5, 1), sale(4, 20, 4), sale(5, 40, 1), sale(6, 50, 1), sale(7, 0, 1, 2), sale(8, 0, 99, 3)]
    deliveries = [(1, at(20), None, "d", 1, 1, 5), (2, at(30), None, "d", 1, 1, 1), (2, at(30), None, "d", 1, 1, 1)]
    stock = [(7, 1, 1, 6, 0), (8, 1, 2, 0, 0), (9, 1, 3, 5, 0), (10, 1, 3, 5, 0), (11, 1, 4, 0, 0)]
    found = stockouts(level_changes(spark.createDataFrame(sales, SALE_TOPIC), spark.createDataFrame(deliveries, DELIVERY_TOPIC), spark.createDataFrame(stock, STOCK)))
    # Row 7 is at 3, 2, 0, 1, 2, 1 and 0 units; row 8 starts empty; rows 9 and 10 share a product; row 11 has no records.
    assert sorted((r.id, r.started_at.astimezone(dt.timezone.utc), r.ended_at and r.ended_at.astimezone(dt.timezone.utc), r.lowest_level)
                  for r in found.collect()) == [(7, at(10), at(20), 0), (7, at(50), None, 0), (8, at(0), None, -1)]
