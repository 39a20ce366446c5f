"""DuckDB statements that state what the JSON sale ingest returns, used to test it.

An independent reading of the acceptance rules with DuckDB's JSON functions:
a body must be valid JSON and an object with a string or integer ``id``;
absent or null numbers are 0; numbers are truncated for integer fields;
integer text (and any decimal text for ``price``) is taken; everything else
is rejected, with the first reason in the order malformed, not_object,
missing_id, bad_number, out_of_range.
"""

_RULES = """p AS (
  SELECT seq, received_at, body,
         (body IS NULL OR trim(body) = '' OR NOT coalesce(json_valid(body), false)) AS bad_json
  FROM txn_posts
), f AS (
  SELECT seq, received_at, bad_json,
         CASE WHEN bad_json THEN NULL ELSE json_type(body) END AS kind,
         CASE WHEN bad_json THEN NULL ELSE json_type(body, '$.id') END AS id_t,
         CASE WHEN bad_json THEN NULL ELSE json_extract_string(body, '$.id') END AS id_s,
         CASE WHEN bad_json THEN NULL ELSE json_type(body, '$.shopId') END AS s_t,
         CASE WHEN bad_json THEN NULL ELSE json_extract_string(body, '$.shopId') END AS s_s,
         CASE WHEN bad_json THEN NULL ELSE json_type(body, '$.productId') END AS p_t,
         CASE WHEN bad_json THEN NULL ELSE json_extract_string(body, '$.productId') END AS p_s,
         CASE WHEN bad_json THEN NULL ELSE json_type(body, '$.quantity') END AS q_t,
         CASE WHEN bad_json THEN NULL ELSE json_extract_string(body, '$.quantity') END AS q_s,
         CASE WHEN bad_json THEN NULL ELSE json_type(body, '$.price') END AS r_t,
         CASE WHEN bad_json THEN NULL ELSE json_extract_string(body, '$.price') END AS r_s
  FROM p
), v AS (
  SELECT *,
    -- integer value of a field: absent/null -> 0; number -> truncated; integer text -> number
    CASE WHEN s_t IS NULL OR s_t = 'NULL' THEN 0::HUGEINT
         WHEN s_t IN ('BIGINT','UBIGINT','DOUBLE') THEN TRY_CAST(trunc(TRY_CAST(s_s AS DECIMAL(38,10))) AS HUGEINT)
         WHEN s_t = 'VARCHAR' AND regexp_full_match(s_s, '[+-]?[0-9]+') THEN TRY_CAST(s_s AS HUGEINT) END AS s_n,
    CASE WHEN p_t IS NULL OR p_t = 'NULL' THEN 0::HUGEINT
         WHEN p_t IN ('BIGINT','UBIGINT','DOUBLE') THEN TRY_CAST(trunc(TRY_CAST(p_s AS DECIMAL(38,10))) AS HUGEINT)
         WHEN p_t = 'VARCHAR' AND regexp_full_match(p_s, '[+-]?[0-9]+') THEN TRY_CAST(p_s AS HUGEINT) END AS p_n,
    CASE WHEN q_t IS NULL OR q_t = 'NULL' THEN 0::HUGEINT
         WHEN q_t IN ('BIGINT','UBIGINT','DOUBLE') THEN TRY_CAST(trunc(TRY_CAST(q_s AS DECIMAL(38,10))) AS HUGEINT)
         WHEN q_t = 'VARCHAR' AND regexp_full_match(q_s, '[+-]?[0-9]+') THEN TRY_CAST(q_s AS HUGEINT) END AS q_n,
    CASE WHEN r_t IS NULL OR r_t = 'NULL' THEN 0.0
         WHEN r_t IN ('BIGINT','UBIGINT','DOUBLE') THEN TRY_CAST(r_s AS DOUBLE)
         WHEN r_t = 'VARCHAR' AND regexp_full_match(r_s, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r_s AS DOUBLE) END AS r_n,
    (s_t IS NOT NULL AND s_t <> 'NULL' AND NOT (s_t IN ('BIGINT','UBIGINT','DOUBLE') OR (s_t = 'VARCHAR' AND regexp_full_match(s_s, '[+-]?[0-9]+'))))
     OR (p_t IS NOT NULL AND p_t <> 'NULL' AND NOT (p_t IN ('BIGINT','UBIGINT','DOUBLE') OR (p_t = 'VARCHAR' AND regexp_full_match(p_s, '[+-]?[0-9]+'))))
     OR (q_t IS NOT NULL AND q_t <> 'NULL' AND NOT (q_t IN ('BIGINT','UBIGINT','DOUBLE') OR (q_t = 'VARCHAR' AND regexp_full_match(q_s, '[+-]?[0-9]+'))))
     OR (r_t IS NOT NULL AND r_t <> 'NULL' AND NOT (r_t IN ('BIGINT','UBIGINT','DOUBLE') OR (r_t = 'VARCHAR' AND regexp_full_match(r_s, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')))) AS bad_number
  FROM f
), r AS (
  SELECT *,
    CASE WHEN bad_json THEN 'malformed'
         WHEN kind <> 'OBJECT' THEN 'not_object'
         WHEN id_t IS NULL OR id_t NOT IN ('VARCHAR','BIGINT','UBIGINT') THEN 'missing_id'
         WHEN bad_number THEN 'bad_number'
         WHEN s_n IS NULL OR s_n NOT BETWEEN -9223372036854775808 AND 9223372036854775807
           OR p_n IS NULL OR p_n NOT BETWEEN -9223372036854775808 AND 9223372036854775807
           OR q_n IS NULL OR q_n NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' END AS reason
  FROM v
)"""

JSON_SALE_INGEST_SQL = "WITH " + _RULES + """
SELECT seq, received_at, id_s AS id, s_n::BIGINT AS shop_id, p_n::BIGINT AS product_id,
       q_n::INTEGER AS quantity, r_n AS price
FROM r WHERE reason IS NULL
"""

JSON_INGEST_REJECTS_SQL = "WITH " + _RULES + "SELECT seq, reason FROM r WHERE reason IS NOT NULL\n"

# The stock ledger over the accepted posted sales (the ledger statement's recursion).
POSTED_SALES_REPLENISHMENT_SQL = "WITH RECURSIVE " + _RULES + """, sales AS (
  SELECT seq, received_at AS ts, id_s AS id, s_n::BIGINT AS shop_id, p_n::BIGINT AS product_id,
         q_n::INTEGER AS quantity
  FROM r WHERE reason IS NULL
""" + """), keys AS (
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
""" + """
SELECT seq, id AS transaction_id, shop_id, product_id, quantity, stock_before::BIGINT AS stock_before,
       stock_after::BIGINT AS stock_after, reorder_quantity::BIGINT AS reorder_quantity
FROM ledger
"""
