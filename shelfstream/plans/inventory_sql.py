"""DuckDB statements that state what the stock jobs return, used to test them.

Tables are visible as views under their own names (``sale_txns``,
``stock_rows``).  The ledger is a recursive CTE: the fold, one sale per step.
"""

# Sales once per seq; keys with exactly one stock row; each key's sales numbered by seq.
LEDGER_CTE = """
WITH RECURSIVE sales AS (
  SELECT DISTINCT seq, ts, id, shop_id, product_id, quantity FROM sale_txns
), keys AS (
  SELECT shop_id, product_id, count(*) AS rows, min(id) AS stock_id,
         min(in_stock)::BIGINT AS in_stock, min(delivery_threshold)::BIGINT AS t
  FROM stock_rows GROUP BY shop_id, product_id
), numbered AS MATERIALIZED (
  SELECT s.seq, s.ts, s.id, s.shop_id, s.product_id, s.quantity, k.t, k.in_stock, k.stock_id,
         row_number() OVER (PARTITION BY s.shop_id, s.product_id ORDER BY s.seq) AS n
  FROM sales s JOIN keys k USING (shop_id, product_id) WHERE k.rows = 1
), ledger AS (
  SELECT seq, ts, id, shop_id, product_id, quantity, t, n, stock_id, in_stock AS stock_before,
         CASE WHEN in_stock - quantity < t THEN 2 * t ELSE in_stock - quantity END AS stock_after,
         CASE WHEN in_stock - quantity < t THEN 2 * t - (in_stock - quantity) END AS reorder_quantity
  FROM numbered WHERE n = 1
  UNION ALL
  SELECT s.seq, s.ts, s.id, s.shop_id, s.product_id, s.quantity, s.t, s.n, s.stock_id, l.stock_after,
         CASE WHEN l.stock_after - s.quantity < s.t THEN 2 * s.t ELSE l.stock_after - s.quantity END,
         CASE WHEN l.stock_after - s.quantity < s.t THEN 2 * s.t - (l.stock_after - s.quantity) END
  FROM ledger l JOIN numbered s
    ON s.shop_id = l.shop_id AND s.product_id = l.product_id AND s.n = l.n + 1
)
"""

LEDGER_SQL = LEDGER_CTE + """
SELECT seq, ts, id AS transaction_id, shop_id, product_id, quantity,
       stock_before::BIGINT AS stock_before, stock_after::BIGINT AS stock_after,
       reorder_quantity::BIGINT AS reorder_quantity
FROM ledger
"""

_UUID = ("substr({h},1,8) || '-' || substr({h},9,4) || '-' || substr({h},13,4) || '-' || "
         "substr({h},17,4) || '-' || substr({h},21,12)")

REORDER_DELIVERIES_SQL = LEDGER_CTE + """
SELECT """ + _UUID.format(h="md5(concat_ws('|', 'delivery', id, shop_id, product_id, seq))") + """ AS delivery_id,
       seq, ts, shop_id, product_id, reorder_quantity::INTEGER AS quantity
FROM ledger WHERE reorder_quantity IS NOT NULL
"""

_TOTALS = """, totals AS (
  SELECT stock_id, arg_max(stock_after, seq) AS closing, sum(quantity) AS sold,
         coalesce(sum(reorder_quantity), 0) AS delivered, count(reorder_quantity) AS reorders,
         count(*) AS sales_applied, max(seq) AS last_seq
  FROM ledger GROUP BY stock_id
)
"""

STOCK_SNAPSHOT_SQL = LEDGER_CTE + _TOTALS + """
SELECT r.id, r.shop_id, r.product_id, coalesce(t.closing, r.in_stock)::INTEGER AS in_stock,
       r.delivery_threshold
FROM stock_rows r LEFT JOIN totals t ON t.stock_id = r.id
"""

STOCK_RECONCILIATION_SQL = LEDGER_CTE + _TOTALS + """
SELECT r.id, r.in_stock::BIGINT AS opening, coalesce(t.sold, 0)::BIGINT AS sold,
       coalesce(t.delivered, 0)::BIGINT AS delivered, coalesce(t.closing, r.in_stock)::BIGINT AS closing,
       coalesce(t.reorders, 0)::BIGINT AS reorders,
       r.in_stock - coalesce(t.sold, 0) + coalesce(t.delivered, 0) = coalesce(t.closing, r.in_stock) AS balanced
FROM stock_rows r LEFT JOIN totals t ON t.stock_id = r.id
"""

OVERSELL_EVENTS_SQL = LEDGER_SQL.replace("FROM ledger\n", "FROM ledger WHERE stock_before - quantity < 0\n").replace(
    "SELECT seq, ts, id AS transaction_id, shop_id, product_id, quantity,\n       stock_before::BIGINT AS stock_before, stock_after::BIGINT AS stock_after,",
    "SELECT seq, shop_id, product_id, quantity, stock_before::BIGINT AS stock_before,\n       (quantity - stock_before)::BIGINT AS shortfall,")

REORDERS_BY_SHOP_DAY_SQL = LEDGER_CTE + """
SELECT shop_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS reorders,
       sum(reorder_quantity)::BIGINT AS units, count(DISTINCT product_id) AS products
FROM ledger WHERE reorder_quantity IS NOT NULL GROUP BY ALL
"""

STOCK_LOOKUP_REJECTS_SQL = """
WITH sales AS (SELECT DISTINCT seq, id, shop_id, product_id, quantity FROM sale_txns),
keys AS (SELECT shop_id, product_id, count(*) AS rows FROM stock_rows GROUP BY ALL)
SELECT s.seq, s.id, s.shop_id, s.product_id, s.quantity,
       CASE WHEN coalesce(k.rows, 0) = 0 THEN 'no_stock_row' ELSE 'ambiguous_stock_row' END AS reason,
       coalesce(k.rows, 0)::BIGINT AS match_count
FROM sales s LEFT JOIN keys k USING (shop_id, product_id)
WHERE coalesce(k.rows, 0) <> 1
"""

DUPLICATE_STOCK_KEYS_SQL = """
SELECT shop_id, product_id, count(*) AS row_count, list_sort(list(id)) AS ids
FROM stock_rows GROUP BY ALL HAVING count(*) >= 2
"""

STALE_LOW_STOCK_SQL = """
WITH keys AS (SELECT shop_id, product_id FROM stock_rows GROUP BY ALL HAVING count(*) = 1),
sold AS (SELECT DISTINCT shop_id, product_id FROM sale_txns JOIN keys USING (shop_id, product_id))
SELECT id, shop_id, product_id, in_stock, delivery_threshold,
       (delivery_threshold::BIGINT - in_stock) AS shortfall
FROM stock_rows r
WHERE in_stock < delivery_threshold
  AND NOT EXISTS (SELECT 1 FROM sold s WHERE s.shop_id = r.shop_id AND s.product_id = r.product_id)
"""

STOCK_ROWS_VALIDATION_SQL = """
WITH keys AS (SELECT shop_id, product_id, count(*) AS rows FROM stock_rows GROUP BY ALL)
SELECT id, rows > 1 AS duplicate_key, (in_stock < 0 OR delivery_threshold < 0) AS negative,
       in_stock < delivery_threshold AS below_threshold,
       delivery_threshold::BIGINT * 2 > 2147483647 AS overflow_risk,
       NOT (rows > 1) AND NOT (in_stock < 0 OR delivery_threshold < 0)
         AND NOT (delivery_threshold::BIGINT * 2 > 2147483647) AS usable
FROM stock_rows JOIN keys USING (shop_id, product_id)
"""

_WHAT_IF = """
WITH RECURSIVE sales AS (
  SELECT DISTINCT seq, shop_id, product_id, quantity FROM sale_txns
), keys AS (
  SELECT shop_id, product_id, count(*) AS rows, min(id) AS stock_id,
         min(in_stock)::BIGINT AS in_stock, min(delivery_threshold)::BIGINT AS t
  FROM stock_rows GROUP BY shop_id, product_id
), numbered AS MATERIALIZED (
  SELECT s.*, k.stock_id, k.in_stock, k.t, floor(1.5 * k.t)::BIGINT AS t2,
         row_number() OVER (PARTITION BY s.shop_id, s.product_id ORDER BY s.seq) AS n
  FROM sales s JOIN keys k USING (shop_id, product_id) WHERE k.rows = 1
), ledger AS (
  SELECT stock_id, shop_id, product_id, n, quantity, t, t2,
         in_stock AS b1, CASE WHEN in_stock - quantity < t THEN 2 * t ELSE in_stock - quantity END AS a1,
         CASE WHEN in_stock - quantity < t THEN 2 * t - (in_stock - quantity) END AS r1,
         in_stock AS b2, CASE WHEN in_stock - quantity < t2 THEN 2 * t2 ELSE in_stock - quantity END AS a2,
         CASE WHEN in_stock - quantity < t2 THEN 2 * t2 - (in_stock - quantity) END AS r2
  FROM numbered WHERE n = 1
  UNION ALL
  SELECT s.stock_id, s.shop_id, s.product_id, s.n, s.quantity, s.t, s.t2,
         l.a1, CASE WHEN l.a1 - s.quantity < s.t THEN 2 * s.t ELSE l.a1 - s.quantity END,
         CASE WHEN l.a1 - s.quantity < s.t THEN 2 * s.t - (l.a1 - s.quantity) END,
         l.a2, CASE WHEN l.a2 - s.quantity < s.t2 THEN 2 * s.t2 ELSE l.a2 - s.quantity END,
         CASE WHEN l.a2 - s.quantity < s.t2 THEN 2 * s.t2 - (l.a2 - s.quantity) END
  FROM ledger l JOIN numbered s
    ON s.shop_id = l.shop_id AND s.product_id = l.product_id AND s.n = l.n + 1
)
"""

WHAT_IF_THRESHOLD_REPLAY_SQL = _WHAT_IF + """
SELECT stock_id AS id, count(r1) AS reorders, coalesce(sum(r1), 0)::BIGINT AS units,
       count(*) FILTER (WHERE quantity > b1) AS oversells,
       count(r2) AS alt_reorders, coalesce(sum(r2), 0)::BIGINT AS alt_units,
       count(*) FILTER (WHERE quantity > b2) AS alt_oversells
FROM ledger GROUP BY stock_id
"""

REORDER_INTERVALS_SQL = LEDGER_CTE + """
, r AS (
  SELECT seq, ts, shop_id, product_id, n,
         lag(seq) OVER (PARTITION BY shop_id, product_id ORDER BY seq) AS prev_seq,
         lag(n) OVER (PARTITION BY shop_id, product_id ORDER BY seq) AS prev_n,
         lag(ts) OVER (PARTITION BY shop_id, product_id ORDER BY seq) AS prev_ts
  FROM ledger WHERE reorder_quantity IS NOT NULL
)
SELECT seq, shop_id, product_id, prev_seq, (n - prev_n - 1)::BIGINT AS sales_between,
       CAST(trunc((epoch_us(ts) - epoch_us(prev_ts)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM r
"""

SALES_TO_TRUCK_BATCHES_SQL = LEDGER_CTE + """
, d AS (SELECT *, epoch_us(ts) - epoch_us(ts) % 300000000 AS w_us FROM ledger WHERE reorder_quantity IS NOT NULL)
SELECT shop_id, make_timestamp(w_us) AS window_start,
       """ + _UUID.format(h="md5(concat_ws('|', 'batch', shop_id, coalesce(CAST(w_us AS VARCHAR), chr(0))))") + """ AS batch_id,
       list({'product_id': product_id, 'quantity': reorder_quantity::INTEGER} ORDER BY seq) AS items
FROM d GROUP BY shop_id, w_us
"""

STOCK_TURNOVER_BY_SHOP_WEEK_SQL = LEDGER_CTE + """
SELECT shop_id, CAST(date_trunc('week', CAST(timezone('UTC', ts) AS DATE)) AS DATE) AS week_start,
       count(*) AS sales, sum(quantity)::BIGINT AS units, avg(stock_after) AS mean_stock,
       CASE WHEN avg(stock_after) > 0 THEN sum(quantity) / avg(stock_after) END AS turnover
FROM ledger GROUP BY ALL
"""
