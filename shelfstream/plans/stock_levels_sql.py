"""DuckDB statement of what the stock-out job returns."""

STOCKOUT_PERIODS_SQL = """
WITH rows AS (
  SELECT shop_id, product_id, min(id) AS id, min(in_stock) AS in_stock FROM stock_rows GROUP BY ALL HAVING count(*) = 1),
moved AS (
  SELECT shop_id, product_id, ts, -quantity AS units FROM (SELECT DISTINCT seq, ts, shop_id, product_id, quantity FROM sale_txns)
  UNION ALL
  SELECT shop_id, product_id, ts, quantity FROM (SELECT DISTINCT seq, ts, shop_id, product_id, quantity FROM shipment_log)),
levels AS (
  SELECT id, shop_id, product_id, ts, in_stock + sum(sum(units)) OVER (PARTITION BY id ORDER BY ts) AS level
  FROM moved JOIN rows USING (shop_id, product_id) GROUP BY id, shop_id, product_id, ts, in_stock),
stretches AS (
  SELECT *, sum((level > 0)::INT) OVER (PARTITION BY id ORDER BY ts) AS stretch,
         min(ts) FILTER (level > 0) OVER (PARTITION BY id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_filled
  FROM levels)
SELECT id, shop_id, product_id, min(ts) AS started_at, min(next_filled) AS ended_at, min(level)::BIGINT AS lowest_level
FROM stretches WHERE level <= 0 GROUP BY id, shop_id, product_id, stretch
"""
