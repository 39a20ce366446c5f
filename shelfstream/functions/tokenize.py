"""The word-count tokenizer.

Lines are lowercased with the Unicode default mapping and split at every
maximal run of characters other than ASCII letters, ASCII digits and
underscore.  This is Java's ``line.toLowerCase().split("\\W+")``: ``\\W`` is
ASCII-only, so accented and Cyrillic letters separate tokens; a leading run
gives an empty first token, which is counted; trailing empty tokens are
dropped; an empty line gives one empty token and a separator-only line none.

Spark's ``split`` keeps trailing empty strings; :func:`tokens` collapses the
separator runs to single spaces and trims trailing ones first, while
:func:`with_tokens` (used by the jobs, one regular-expression pass) extracts
the word runs and adds the leading empty token itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A separator: any character other than an ASCII letter, an ASCII digit or underscore.
SEPARATOR = "[^A-Za-z0-9_]"
SEPARATOR_RUN = SEPARATOR + "+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line) -> Column:
    """ARRAY<STRING> of the tokens of ``line`` (null for a null line)."""
    line = _col(line)
    spaced = separated(line)
    return (F.when(line.isNull(), F.lit(None))
            .when(line == F.lit(""), F.array(F.lit("")))
            .when(spaced == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(spaced, " ")))


def separated(line) -> Column:
    """The lowercased line with every separator run replaced by one space, trailing ones cut."""
    return F.rtrim(F.regexp_replace(F.lower(_col(line)), SEPARATOR_RUN, " "))


WORD_RUN = "[a-z0-9_]+"


def with_tokens(df, line: str, out: str = "tokens"):
    """Add column ``out`` with the tokens of column ``line`` (same rule as :func:`tokens`).

    One regular-expression pass per line: the word runs of the lowercased line
    are extracted (which never yields trailing empty strings), and an empty
    first token is put in front when the line starts with a separator and has
    at least one word.  Lowercasing first matters: a few non-ASCII letters
    (such as the Kelvin sign) lowercase to ASCII letters.
    """
    src = F.col(line)
    words = F.col("_words")
    arr = (F.when(src.isNull(), F.lit(None))
           .when(src == F.lit(""), F.array(F.lit("")))
           .when(F.col("_lead") & (F.size(words) > 0), F.concat(F.array(F.lit("")), words))
           .otherwise(words))
    lead = F.lower(F.substring(src, 1, 1)).rlike("^" + SEPARATOR)
    return (df.withColumn("_words", F.regexp_extract_all(F.lower(src), F.lit(WORD_RUN), F.lit(0)))
            .withColumn("_lead", lead)
            .withColumn(out, arr).drop("_words", "_lead"))


def explode_tokens(df, tokens_col: str = "tokens", *keep: str, with_pos: bool = False):
    """One row per token of ``tokens_col`` (``word``, and ``pos`` if asked), plus ``keep`` columns.

    Uses the *outer* generator and drops its null row: with a plain
    ``explode`` the optimizer infers a ``size(tokens) > 0`` filter and pushes it
    below earlier projections and repartitions, which would tokenize every
    line a second time, in the scan's tasks.
    """
    if with_pos:
        out = df.select(*keep, F.posexplode_outer(tokens_col).alias("pos", "word"))
    else:
        out = df.select(*keep, F.explode_outer(tokens_col).alias("word"))
    return out.where(F.col("word").isNotNull())


def explode_counts(df, tokens_col: str = "tokens", *keep: str):
    """One row per distinct token of ``tokens_col`` (``word``) with its occurrences ``n`` there, plus ``keep`` columns.

    The tokens of a row are sorted and counted where they are, so nothing is
    shuffled for it.
    """
    first = F.transform("_sorted", lambda word, at: F.when((at == 0) | (word != F.get("_sorted", at - 1)), at))
    found = F.transform("_first", lambda at, k: F.struct(
        F.get("_sorted", at).alias("word"), (F.coalesce(F.get("_first", k + 1), F.size("_sorted")) - at).cast("long").alias("n")))
    out = (df.select(*keep, F.sort_array(tokens_col).alias("_sorted"))
           .withColumn("_first", F.filter(first, lambda at: at.isNotNull()))
           .select(*keep, F.explode_outer(found).alias("_found")))
    return out.select(*keep, "_found.word", "_found.n").where(F.col("word").isNotNull())
