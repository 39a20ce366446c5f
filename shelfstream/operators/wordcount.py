"""Word counting over text lines, with the Java-split tokenizer.

Lines written twice under one ``seq`` are one record; repeated lines under
other ``seq`` values count again; null lines are skipped.  Counting uses
partial (map-side) aggregation, so a very frequent word is combined on every
executor before the shuffle on ``word``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.functions.tokenize import explode_counts, explode_tokens, with_tokens
from shelfstream.operators.records import one_per_seq
from shelfstream.operators.scans import bucket_width, prefix_aggregate

#: Lines to a range of the running totals; a word has at most one row for each.
LINES_PER_RANGE = 25_000


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per seq with a non-null ``value`` (plus ``columns``)."""
    return one_per_seq(lines, "value", *columns).where(F.col("value").isNotNull())


def line_tokens(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per token: seq, pos (0-based), word, plus ``columns``."""
    toks = explode_tokens(with_tokens(distinct_lines(lines, *columns), "value"), "tokens", "seq", *columns,
                          with_pos=True)
    return toks.withColumn("pos", F.col("pos").cast("int"))


def token_rows(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per token occurrence: word plus ``columns`` (no positions)."""
    return explode_tokens(with_tokens(distinct_lines(lines, *columns), "value"), "tokens", *columns)


def word_counts(tokens_df: DataFrame, *by: str) -> DataFrame:
    """Occurrences per (``by``..., word) as ``count``."""
    return tokens_df.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words (count descending, then word in code-point order) with rank."""
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def changelog(lines: DataFrame, text: str, order_col: str = "seq") -> DataFrame:
    """Running total per word after each line of ``text``: rows (order_col, word, count).

    Lines that share ``order_col`` count in full and give one row per word; null
    texts are skipped.  The running total is computed by ranges of about
    LINES_PER_RANGE lines, so a very frequent word is never scanned by one task.
    Words are counted within their line, and each (line, word) is shuffled once:
    what the ranges add up to is taken from the lines again, as one small row for
    each word of a range.
    """
    width = bucket_width(lines, order_col, LINES_PER_RANGE)
    per_line = explode_counts(with_tokens(lines.where(F.col(text).isNotNull()), text), "tokens", order_col)
    scanned = prefix_aggregate(per_line, ["word"], order_col, "n", "count", width=width, merge_ties=True)
    return scanned.select(order_col, "word", F.col("count").cast("long").alias("count"))
