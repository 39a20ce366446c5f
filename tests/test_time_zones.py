"""Calendar and window results do not depend on the session time zone."""

import os

import pytest

from oracle import assert_same
from shelfstream.plans import delivery, delivery_sql, sales, sales_sql, text, text_sql

CASES = [
    (sales.units_sold_by_shop_day, sales_sql.UNITS_SOLD_BY_SHOP_DAY_SQL),
    (sales.revenue_by_product_week, sales_sql.REVENUE_BY_PRODUCT_WEEK_SQL),
    (sales.sales_per_shop_sliding_hour, sales_sql.SALES_PER_SHOP_SLIDING_HOUR_SQL),
    (delivery.delivery_batches_5min, delivery_sql.DELIVERY_BATCHES_5MIN_SQL),
    (text.word_count_hourly, text_sql.WORD_COUNT_HOURLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_results_in_another_zone(spark, data_root, job, sql):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        assert_same(job(spark, folder), folder, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
