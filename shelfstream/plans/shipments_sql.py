"""DuckDB statements that state what the shipment jobs return, used to test them."""

from shelfstream.plans.inventory_sql import LEDGER_CTE

REORDER_FILL_CHECK_SQL = LEDGER_CTE + """
, ordered AS (
  SELECT shop_id, product_id, count(*) AS reorders, sum(reorder_quantity)::BIGINT AS ordered
  FROM ledger WHERE reorder_quantity IS NOT NULL GROUP BY ALL
), delivered AS (
  SELECT shop_id, product_id, count(*) AS deliveries, sum(quantity)::BIGINT AS delivered
  FROM (SELECT DISTINCT seq, shop_id, product_id, quantity FROM shipment_log) GROUP BY ALL
)
SELECT shop_id, product_id, coalesce(reorders, 0) AS reorders, coalesce(ordered, 0) AS ordered,
       coalesce(deliveries, 0) AS deliveries, coalesce(delivered, 0) AS delivered,
       coalesce(delivered, 0) >= coalesce(ordered, 0) AS covered
FROM ordered FULL JOIN delivered USING (shop_id, product_id)
"""

REORDER_LEAD_TIMES_SQL = LEDGER_CTE + """
, ordered AS (
  SELECT seq, ts, shop_id, product_id, reorder_quantity,
         sum(reorder_quantity) OVER (PARTITION BY shop_id, product_id ORDER BY seq) AS units
  FROM ledger WHERE reorder_quantity IS NOT NULL
), delivered AS (
  SELECT seq, ts, shop_id, product_id,
         sum(quantity) OVER (PARTITION BY shop_id, product_id ORDER BY seq) AS units
  FROM (SELECT DISTINCT seq, ts, shop_id, product_id, quantity FROM shipment_log)
)
SELECT o.seq, shop_id, product_id, o.reorder_quantity::BIGINT AS quantity, min(d.seq) AS filled_seq,
       trunc((epoch_us(arg_min(d.ts, d.seq)) - epoch_us(any_value(o.ts))) / 1000000)::BIGINT AS wait_seconds
FROM ordered o LEFT JOIN delivered d USING (shop_id, product_id)
WHERE d.units >= o.units GROUP BY ALL
UNION ALL
SELECT seq, shop_id, product_id, reorder_quantity::BIGINT, NULL, NULL FROM ordered o
WHERE NOT EXISTS (SELECT 1 FROM delivered d
                  WHERE d.shop_id = o.shop_id AND d.product_id = o.product_id AND d.units >= o.units)
"""
