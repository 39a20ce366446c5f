"""Merging word-count slices: reruns change nothing and the end state is the whole count."""

import datetime as dt

from pyspark.sql import functions as F

from shelfstream.operators.upsert import current_counts, merge_slice
from shelfstream.session import scratch_path

SCHEMA = "seq long, ts timestamp, key string, value string"


def test_merge_is_idempotent(spark):
    t = dt.datetime(2026, 3, 2)
    lines = spark.createDataFrame(
        [(1, t, None, "a b"), (2, t, None, "b c"), (2, t, None, "b c"), (3, t, None, None), (4, t, None, "A")],
        SCHEMA)
    table = scratch_path(spark, "upsert-test")
    assert merge_slice(spark, table, lines.where(F.col("seq") <= 2), "s1")
    assert not merge_slice(spark, table, lines.where(F.col("seq") <= 2), "s1")
    assert merge_slice(spark, table, lines.where(F.col("seq") > 2), "s2")
    got = {r.word: (r["count"], r.last_seq) for r in current_counts(spark, table).collect()}
    assert got == {"a": (2, 4), "b": (2, 2), "c": (1, 2)}


def test_rerun_counts_only_later_lines(spark, tmp_path):
    from shelfstream.plans.text import word_count_upsert

    def land(n):
        # Lines made up for the test.
        rows = [(i, None, None, "tick tock") for i in range(n)]
        spark.createDataFrame(rows, "seq long, ts timestamp, key string, value string").write.parquet(f"{tmp_path}/{n}/text_lines.parquet")
        return f"{tmp_path}/{n}"

    table = str(tmp_path / "counts")
    word_count_upsert(spark, land(8), table)
    for _ in range(2):
        counts = {r.word: r["count"] for r in word_count_upsert(spark, f"{tmp_path}/8", table).collect()}
        assert counts == {"tick": 8, "tock": 8}
    counts = {r.word: r["count"] for r in word_count_upsert(spark, land(10), table).collect()}
    assert counts == {"tick": 10, "tock": 10}


def test_late_lines_count_once(spark, tmp_path):
    from shelfstream.plans.text import word_count, word_count_upsert

    table = str(tmp_path / "counts")
    # Lines made up for the test: 3 and 4 land after 9, then again as copies.
    for run, seqs in enumerate([[1, 2, 8, 9], [1, 2, 8, 9, 3, 4], [1, 2, 8, 9, 3, 4, 4, 3, 5]]):
        folder = f"{tmp_path}/{run}"
        lines = [(i, None, None, f"tick w{i}") for i in seqs]
        spark.createDataFrame(lines, SCHEMA).write.parquet(f"{folder}/text_lines.parquet")
        got = {r.word: (r["count"], r.last_seq) for r in word_count_upsert(spark, folder, table).collect()}
        assert {word: n for word, (n, _) in got.items()} == {r.word: r["count"] for r in word_count(spark, folder).collect()}
        assert got["tick"] == (len(set(seqs)), 9)
