"""DuckDB statements that state what the sales reports return, used to test them."""

_SALES = "WITH s AS (SELECT DISTINCT seq, ts, id, shop_id, product_id, quantity, price FROM sale_txns)\n"
_REVENUE = "sum(CAST(quantity AS DECIMAL(20,0)) * CAST(price AS DECIMAL(30,10)))::DOUBLE"

SALES_REPEAT_REMOVAL_SQL = "SELECT DISTINCT seq, ts, key, id, shop_id, product_id, quantity, price FROM sale_txns"

UNITS_SOLD_BY_SHOP_DAY_SQL = _SALES + f"""
SELECT shop_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS sales,
       sum(quantity)::BIGINT AS units, {_REVENUE} AS revenue
FROM s GROUP BY ALL
"""

REVENUE_BY_PRODUCT_WEEK_SQL = _SALES + f"""
SELECT product_id, CAST(date_trunc('week', CAST(timezone('UTC', ts) AS DATE)) AS DATE) AS week_start,
       sum(quantity)::BIGINT AS units, {_REVENUE} AS revenue, count(DISTINCT shop_id) AS shops
FROM s GROUP BY ALL
"""

TOP_PRODUCTS_PER_SHOP_SQL = _SALES + """
, per AS (SELECT shop_id, product_id, sum(quantity)::BIGINT AS units, count(*) AS sales FROM s GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY units DESC, product_id) AS rank FROM per)
SELECT shop_id, rank::INTEGER AS rank, product_id, units, sales FROM r WHERE rank <= 5
"""

HOT_KEY_REPORT_SQL = _SALES + """
, per AS (SELECT shop_id, product_id, count(*) AS sales FROM s GROUP BY ALL)
SELECT shop_id, product_id, sales, sales / (SELECT count(*) FROM s) AS share
FROM per WHERE sales / (SELECT count(*) FROM s) >= 0.01
"""

LATE_SALE_REPORT_SQL = _SALES + """
, m AS (SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
        FROM s)
SELECT seq, ts, max_prior_ts,
       ((epoch_us(max_prior_ts) - epoch_us(ts)) // 1000000)::BIGINT AS lateness_seconds
FROM m WHERE epoch_us(max_prior_ts) - epoch_us(ts) > 60000000
"""

SALES_PER_SHOP_SLIDING_HOUR_SQL = _SALES + """
, w AS (
  SELECT shop_id, quantity,
         epoch_us(ts) - epoch_us(ts) % 900000000 - k * 900000000 AS start_us
  FROM s, range(0, 4) AS r(k)
)
SELECT shop_id, make_timestamp(start_us) AS window_start, count(*) AS sales, sum(quantity)::BIGINT AS units
FROM w GROUP BY ALL
"""

RESENT_SALE_AUDIT_SQL = _SALES + """
SELECT id, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT (shop_id, product_id, quantity, price)) = 1 AS same_payload
FROM s GROUP BY id HAVING count(*) >= 2
"""
