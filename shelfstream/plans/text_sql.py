"""DuckDB statements that state what the word-count jobs return, used to test them."""

# Distinct non-null lines and their token arrays (Java split semantics on \W+).
_TOKENS = """
WITH lines AS (SELECT DISTINCT seq, ts, key, value FROM text_lines WHERE value IS NOT NULL),
spaced AS (
  SELECT seq, ts, key, value, rtrim(regexp_replace(lower(value), '[^a-z0-9_]+', ' ', 'g'), ' ') AS sp
  FROM lines
),
arrays AS (
  SELECT seq, ts, key,
         CASE WHEN value = '' THEN [''] WHEN sp = '' THEN []::VARCHAR[] ELSE string_split(sp, ' ') END AS arr
  FROM spaced
),
toks AS (SELECT seq, ts, key, generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS word FROM arrays)
"""

WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*) AS count FROM toks GROUP BY word"

LINE_TOKENS_SQL = _TOKENS + "SELECT seq, pos::INTEGER AS pos, word FROM toks"

WORD_COUNT_CHANGELOG_SQL = _TOKENS + """
, per AS (SELECT seq, word, count(*) AS n FROM toks GROUP BY ALL)
SELECT seq, word, sum(n) OVER (PARTITION BY word ORDER BY seq)::BIGINT AS count FROM per
"""

WORD_COUNT_TOPK_SQL = _TOKENS + """
, c AS (SELECT word, count(*) AS count FROM toks GROUP BY word)
SELECT row_number() OVER (ORDER BY count DESC, word ASC)::INTEGER AS rank, word, count
FROM c ORDER BY count DESC, word ASC LIMIT 100
"""

WORD_COUNT_HOURLY_SQL = _TOKENS + """
SELECT make_timestamp(epoch_us(ts) - epoch_us(ts) % 3600000000) AS window_start, word, count(*) AS count
FROM toks GROUP BY ALL
"""

WORD_COUNT_BY_SOURCE_SQL = _TOKENS + "SELECT key, word, count(*) AS count FROM toks GROUP BY ALL"

DEBUG_TAP_SQL = _TOKENS + """
SELECT (SELECT count(*) FROM (SELECT DISTINCT seq FROM text_lines)) AS lines_in,
       (SELECT count(*) FROM (SELECT DISTINCT seq FROM text_lines WHERE value IS NULL)) AS null_lines,
       (SELECT count(*) FROM toks) AS tokens,
       (SELECT count(DISTINCT word) FROM toks) AS words_out
"""

_DOC_TOKENS = """
WITH spaced AS (
  SELECT doc_id, text, rtrim(regexp_replace(lower(text), '[^a-z0-9_]+', ' ', 'g'), ' ') AS sp
  FROM documents WHERE text IS NOT NULL
),
arrays AS (
  SELECT doc_id,
         CASE WHEN text = '' THEN [''] WHEN sp = '' THEN []::VARCHAR[] ELSE string_split(sp, ' ') END AS arr
  FROM spaced
),
toks AS (SELECT doc_id, unnest(arr) AS word FROM arrays)
"""

DOCUMENTS_WORD_COUNT_SQL = _DOC_TOKENS + "SELECT word, count(*) AS count FROM toks GROUP BY word"

DOCUMENTS_WORD_COUNT_CHANGELOG_SQL = _DOC_TOKENS + """
, per AS (SELECT doc_id, word, count(*) AS n FROM toks GROUP BY ALL)
SELECT doc_id, word, sum(n) OVER (PARTITION BY word ORDER BY doc_id)::BIGINT AS count FROM per
"""

LATEST_COUNT_PER_WORD_SQL = """
WITH ranked AS (
  SELECT key, word, count, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
  FROM word_count_log WHERE key IS NOT NULL
)
SELECT key, word, count FROM ranked WHERE rn = 1 AND NOT (word IS NULL AND count IS NULL)
"""

WORD_COUNT_UPSERT_SQL = _TOKENS + "SELECT word, count(*) AS count, max(seq) AS last_seq FROM toks GROUP BY word"

WORD_COUNT_TOPIC_REPAIR_SQL = _TOKENS + """
, counts AS (SELECT word, count(*) AS count FROM toks GROUP BY word),
ranked AS (
  SELECT key, word, count, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM word_count_log WHERE key IS NOT NULL),
state AS (SELECT key, word, count FROM ranked WHERE rn = 1 AND NOT (word IS NULL AND count IS NULL))
SELECT coalesce(c.word, s.key) AS key, c.word, c.count FROM counts c FULL JOIN state s ON s.key = c.word
WHERE c.word IS NULL OR s.key IS NULL OR s.word IS DISTINCT FROM c.word OR s.count IS DISTINCT FROM c.count
"""
