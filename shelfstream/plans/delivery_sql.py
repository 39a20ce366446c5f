"""DuckDB statements that state what the delivery jobs return, used to test them."""

_UUID = ("substr({h},1,8) || '-' || substr({h},9,4) || '-' || substr({h},13,4) || '-' || "
         "substr({h},17,4) || '-' || substr({h},21,12)")

# One row per delivery record, with its 5-minute window (aligned to 00:00 UTC) in micros.
_DELIVERIES = """
WITH d AS (
  SELECT DISTINCT seq, ts, shop_id, product_id, quantity,
         epoch_us(ts) - epoch_us(ts) % 300000000 AS w_us
  FROM delivery_log
)
"""

DELIVERY_BATCHES_5MIN_SQL = _DELIVERIES + """
SELECT shop_id, make_timestamp(w_us) AS window_start,
       """ + _UUID.format(h="md5(concat_ws('|', 'batch', shop_id, coalesce(CAST(w_us AS VARCHAR), chr(0))))") + """ AS batch_id,
       list({'product_id': product_id, 'quantity': quantity} ORDER BY seq) AS items,
       count(*)::INTEGER AS item_count, sum(quantity)::BIGINT AS total_quantity
FROM d GROUP BY shop_id, w_us
"""

DELIVERY_BATCH_ITEMS_SQL = _DELIVERIES + """
SELECT shop_id, make_timestamp(w_us) AS window_start,
       (row_number() OVER (PARTITION BY shop_id, w_us ORDER BY seq) - 1)::INTEGER AS pos,
       seq, product_id, quantity
FROM d
"""

DELIVERY_COUNTERS_SQL = _DELIVERIES + """
SELECT count(*)::BIGINT AS deliveries, count(DISTINCT (shop_id, w_us))::BIGINT AS batches,
       count(*)::BIGINT AS items, coalesce(sum(quantity), 0)::BIGINT AS units
FROM d
"""

SHOP_BATCH_STATS_SQL = _DELIVERIES + """
, b AS (SELECT shop_id, w_us, count(*) AS n, sum(quantity) AS q FROM d GROUP BY ALL)
SELECT shop_id, count(*) AS batches, sum(n)::BIGINT AS items, max(n)::BIGINT AS max_items,
       sum(q)::BIGINT AS units, count(*) FILTER (WHERE n = 1) AS single_item_batches
FROM b GROUP BY shop_id
"""

CUMULATIVE_SHOP_ITEMS_SQL = """
WITH d AS (SELECT DISTINCT seq, shop_id, product_id, quantity FROM delivery_log)
SELECT CAST(shop_id AS VARCHAR) AS id, shop_id,
       list({'product_id': product_id, 'quantity': quantity} ORDER BY seq) AS items
FROM d GROUP BY shop_id
"""

DELIVERED_UNITS_BY_PRODUCT_DAY_SQL = """
WITH d AS (SELECT DISTINCT seq, ts, shop_id, product_id, quantity FROM delivery_log)
SELECT product_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS deliveries,
       sum(quantity)::BIGINT AS units, count(DISTINCT shop_id) AS shops
FROM d GROUP BY ALL
"""

DELIVERY_RECORD_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT seq, id, shop_id, product_id, quantity FROM delivery_log)
SELECT seq,
       NOT (id IS NULL OR shop_id IS NULL OR product_id IS NULL OR quantity IS NULL OR id = 'id') AS valid,
       CASE WHEN id IS NULL OR shop_id IS NULL OR product_id IS NULL OR quantity IS NULL THEN 'missing_field'
            WHEN id = 'id' THEN 'default_id' END AS reason
FROM d
"""

DELIVERY_GAP_REPORT_SQL = _DELIVERIES + """
, b AS (SELECT DISTINCT shop_id, w_us FROM d),
g AS (SELECT shop_id, w_us - lag(w_us) OVER (PARTITION BY shop_id ORDER BY w_us) AS gap FROM b)
SELECT shop_id, count(*) AS batches, (max(gap) // 1000000)::BIGINT AS longest_gap_seconds,
       avg(gap) / 1000000 AS mean_gap_seconds
FROM g GROUP BY shop_id
"""
