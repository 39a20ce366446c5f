"""Token counts per document without shuffling texts or their pieces.

Two tiers answer each piece: a table of the lengths of frequent pieces, learned
from a bounded sample and broadcast to all tasks, and behind it a cache in each
worker that encodes whatever the table lacks.  The table only saves work: every
count is exact whatever the sample holds.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.pieces import MAX_PIECE_CHARS, PieceTokenizer, TextEncoder, tokenizer_path, worker_encoder
from shelfstream.sources.tables import table_path

#: Entries of the broadcast table: at most 48 characters and one number each, some 5 MB in all.
TABLE_ENTRIES = 32_768
#: The sample that the table is learned from: parts of the corpus (Spark partitions), and pieces counted in each.
SAMPLED_PARTS, SAMPLED_PIECES = 12, 500_000


def token_length(path: str):
    """A function from text to its number of tokens: ``tokenizers`` for .json, ``sentencepiece`` for .model."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        encode = SentencePieceProcessor(model_file=path).encode
        return lambda text: len(encode(text, num_threads=1))
    return PieceTokenizer(path, len)


def frequent_pieces(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent pieces of a bounded sample of the corpus, most frequent first.

    Each sampled part hands its counts over as one row, and no further parts are
    read, so the work is the same for any corpus and nothing is shuffled.
    """
    def count(batches):
        counts, seen = Counter(), 0
        for batch in batches:
            for value in batch.column(0):
                if seen >= SAMPLED_PIECES:
                    break
                pieces = (value.as_py() or "").split(" ")[1:]
                counts.update(pieces)
                seen += len(pieces)
        top = [(p, n) for p, n in counts.most_common(TABLE_ENTRIES) if len(p) <= MAX_PIECE_CHARS]
        yield pa.RecordBatch.from_arrays(
            [pa.array([[p for p, _ in top]], pa.list_(pa.string())), pa.array([[n for _, n in top]], pa.list_(pa.int64()))],
            ["pieces", "counts"])

    total = Counter()
    for part in docs.select(F.col(text)).mapInArrow(count, "pieces array<string>, counts array<long>").take(SAMPLED_PARTS):
        total.update(dict(zip(part.pieces, part.counts, strict=True)))
    return [piece for piece, _ in total.most_common(TABLE_ENTRIES)]


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8) and n_tokens of its whole text.

    A null text counts as empty: no bytes, no tokens.  Repeated rows and rows
    without an id are counted like any other; other columns are not read.
    Pieces are looked up for .json tokenizers; a .model file's library sees
    each text whole, because its pieces may reach across white space.
    """
    pieced = not tokenizer.endswith(".model")
    spark = docs.sparkSession
    table = {}
    if pieced:
        length = token_length(tokenizer)
        table = {piece: length(" " + piece) for piece in frequent_pieces(docs, text)}
    shared = spark.sparkContext.broadcast(table)

    def count(batches):
        if pieced:
            encoder = worker_encoder(f"lengths {tokenizer}", lambda: TextEncoder(token_length(tokenizer), shared.value))
        else:
            length = token_length(tokenizer)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            totals = [sum(encoder(t)) for t in texts] if pieced else [length(t) if t else 0 for t in texts]
            sizes = [len(t.encode()) if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def documents_over_token_limit(spark, folder: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Token count of every document and whether it exceeds a model's context of ``limit`` tokens."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return count_tokens(docs, tokenizer or tokenizer_path("byte_bpe_50k.json")).withColumn("over_limit", F.col("n_tokens") > limit)
