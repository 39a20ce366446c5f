"""Record-level hygiene shared by every job.

Landed topics may hold the same record more than once under one arrival
position ``seq`` (a landing retry).  Such rows are identical, so keeping one
row per ``seq`` restores the topic exactly.  Re-sent records (same id, new
``seq``) are different arrivals and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_seq(df: DataFrame, *columns: str) -> DataFrame:
    """Keep one row per ``seq``, projecting ``columns`` first (seq included).

    Projecting before de-duplicating keeps the shuffle to the needed columns;
    the shuffle is hashed on ``seq``, which spreads evenly whatever the skew of
    the business keys.
    """
    if columns:
        cols = list(dict.fromkeys(["seq", *columns]))
        df = df.select(*cols)
    return df.dropDuplicates(["seq"])
