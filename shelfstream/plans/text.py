"""Word-count jobs over the text topic (and over any table of documents)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfstream.functions.timecols import utc_day, window_start
from shelfstream.functions.tokenize import explode_tokens, with_tokens
from shelfstream.operators import wordcount as wc
from shelfstream.operators.records import one_per_seq
from shelfstream.operators.upsert import current_counts, merge_slice, uncounted
from shelfstream.session import reliable_checkpoint, scratch_path
from shelfstream.sources.avro_records import WORD_COUNT, export_keyed, import_keyed
from shelfstream.sources.sinks import log_sample
from shelfstream.sources.tables import read_table, read_text_lines, spread


def line_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token over every text line."""
    return wc.word_counts(wc.token_rows(read_text_lines(spark, folder)))


def word_count(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of every token over every text line, published keyed by the word (``word_counts``)."""
    path = publish_word_counts(spark, folder, f"{out_dir or scratch_path(spark, 'word-count')}/word_counts")
    return import_keyed(spark, path, WORD_COUNT).select("word", "count")


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every line with its 0-based position."""
    return wc.line_tokens(read_text_lines(spark, folder)).select("seq", "pos", "word")


def word_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """After each line, the new running total of every word the line contains."""
    return wc.changelog(wc.distinct_lines(read_text_lines(spark, folder)), "value")


def word_count_topk(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k most frequent tokens with their rank."""
    return wc.top_words(line_word_counts(spark, folder), k)


def word_count_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per UTC hour of record time."""
    toks = wc.token_rows(read_text_lines(spark, folder), "ts")
    return (toks.groupBy(window_start("ts", 3600).alias("window_start"), "word")
            .agg(F.count(F.lit(1)).alias("count")))


def word_count_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per text source (the record key; null keys form one group)."""
    return wc.word_counts(wc.token_rows(read_text_lines(spark, folder), "key"), "key")


def approx_distinct_words_per_day(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact token count and a HyperLogLog++ estimate of distinct tokens."""
    toks = wc.token_rows(read_text_lines(spark, folder), "ts")
    return (toks.groupBy(utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("tokens"),
                 F.approx_count_distinct("word", rsd).cast("double").alias("distinct_estimate")))


def heavy_hitter_words(spark: SparkSession, folder: str, support: float = 0.001) -> DataFrame:
    """Tokens making up at least ``support`` of all tokens, with their counts.

    Counts come from a hash aggregate with map-side combining, which spills
    instead of growing without bound; the reported counts are exact, so they
    are within any error bound.  They are written once, for the total and the report.
    """
    counts = reliable_checkpoint(line_word_counts(spark, folder))
    total = counts.agg(F.sum("count").alias("n")).first()["n"] or 0
    return (counts.where(F.col("count") >= F.lit(support * total))
            .select("word", F.col("count").alias("estimate")))


def word_count_debug_tap(spark: SparkSession, folder: str, output: str | None = None,
                         sample: int = 5) -> DataFrame:
    """Run word count while observing lines in, null lines, tokens and words out.

    The counts are written to ``output`` (a new path, when given) unchanged;
    the observed figures come back as one row.  A bounded sample of input lines
    and output records is logged.
    """
    lines = one_per_seq(read_text_lines(spark, folder), "value")
    seen_in = Observation("lines")
    observed = with_tokens(lines, "value").observe(
        seen_in, F.count(F.lit(1)).alias("lines_in"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_lines"),
        F.coalesce(F.sum(F.size("tokens")), F.lit(0)).alias("tokens"))
    counts = wc.word_counts(explode_tokens(observed.where(F.col("value").isNotNull())))
    seen_out = Observation("words")
    counts = counts.observe(seen_out, F.count(F.lit(1)).alias("words_out"))
    if output:
        counts.write.mode("errorifexists").parquet(output)
    else:
        counts.write.format("noop").mode("overwrite").save()
    log_sample(lines, "line in", sample)
    log_sample(spark.read.parquet(output) if output else counts, "record out", sample)
    m_in, m_out = seen_in.get, seen_out.get
    return spark.createDataFrame(
        [(int(m_in["lines_in"]), int(m_in["null_lines"]), int(m_in["tokens"]), int(m_out["words_out"]))],
        "lines_in long, null_lines long, tokens long, words_out long")


def documents_word_count(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Token counts over a documents table (doc_id, text); each document is one line."""
    docs = spread(read_table(spark, folder, table, "doc_id long, text string"))
    return (explode_tokens(with_tokens(docs.where(F.col("text").isNotNull()), "text"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def documents_word_count_changelog(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Running word totals over documents in doc_id order, one row per (doc_id, word)."""
    return wc.changelog(spread(read_table(spark, folder, table, "doc_id long, text string")), "text", "doc_id")


def seq_slices(lines: DataFrame, slices: int) -> list[tuple[int, int]]:
    """Split the seq range of ``lines`` into ``slices`` contiguous [lo, hi] ranges."""
    b = lines.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if b["lo"] is None:
        return []
    lo, hi = int(b["lo"]), int(b["hi"])
    step = max(1, -(-(hi - lo + 1) // slices))
    return [(a, min(a + step - 1, hi)) for a in range(lo, hi + 1, step)]


def word_count_upsert(spark: SparkSession, folder: str, table_dir: str | None = None,
                      slices: int = 4) -> DataFrame:
    """Merge the counts of lines that landed since the last run into a stored table, in seq-range slices.

    The table remembers every ``seq`` it counts, so that a rerun adds each new line once, also one that lands late.
    """
    table_dir = table_dir or scratch_path(spark, "word-count-table")
    lines = read_text_lines(spark, folder)
    for lo, hi in seq_slices(uncounted(spark, table_dir, lines), slices):
        part = lines.where((F.col("seq") >= lo) & (F.col("seq") <= hi))
        merge_slice(spark, table_dir, part, f"seq:{lo}-{hi}")
    return current_counts(spark, table_dir)


def publish_word_counts(spark: SparkSession, folder: str, out: str) -> str:
    """Write the word counts as WordCountRecord values keyed by the word (Avro, a new path)."""
    export_keyed(line_word_counts(spark, folder), out, WORD_COUNT, "word")
    return out
