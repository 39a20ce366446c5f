"""Token ids in files of 64-bit words, each packing as many ids as fit.

A word's top four bits select how its other 60 bits are divided: 60 ids of one
bit down to one id of 60 bits.  Selector 15 is an escape: the next word holds
one larger number as it is.  Words form blocks that end at document ends; a
block is decoded on its own, all words of one selector at a time.  Blocks are
rows of a Parquet dataset, so that Spark commits, lists and reads the files on
any shared store:

``part, block``  position of the block; parts and blocks ascend with the documents
``start``        ids before the block in its part
``doc_ids, n_tokens``  the block's documents and their lengths
``words``        the packed words, little-endian
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.llm.pieces import ids_encoder, tokenizer_path
from shelfstream.session import scratch_path
from shelfstream.sources.tables import table_path

#: Ids per word for selectors 1 to 14; each id gets 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE = 15
#: The first number too large for each selector, and the most ids per word for numbers below each limit and above all.
LIMITS = np.array([1 << 60 // count for count in COUNTS], np.uint64)
ROOM = np.array([*COUNTS, 0], np.int8)
#: The same for each number of up to 16 bits, to be looked up.
ROOM_OF_SMALL = ROOM[np.searchsorted(LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right")]
#: A block is closed once it holds this many ids.
BLOCK_IDS = 65_536


def pack_words(ids: np.ndarray) -> np.ndarray:
    """Pack unsigned integers of up to 64 bits into words, each taking the most ids that fit."""
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64)
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(COUNTS[0], np.uint64)])
    # Over the next `reach` ids: the most per word that all allow.
    fewest = ROOM_OF_SMALL[padded] if ids.max() < len(ROOM_OF_SMALL) else ROOM[np.searchsorted(LIMITS, padded, side="right")]
    take, reach = np.zeros(n, np.uint8), 1  # ids that the word starting here holds; 0: escape
    for count in sorted(COUNTS):
        while reach < count:  # joining two overlapping stretches gives one of up to twice the length
            step = min(reach, count - reach)
            fewest = np.minimum(fewest[:-step], fewest[step:])
            reach += step
        fits = fewest[:n] >= count
        if not fits.any():
            break
        take[fits] = count
    starts, at, steps = [], 0, np.maximum(take, 1).tobytes()
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts)
    kinds = take[starts]
    place = np.arange(len(starts)) + np.cumsum(kinds == 0) - (kinds == 0)
    words = np.zeros(len(starts) + int((kinds == 0).sum()), np.uint64)
    for selector, count in enumerate(COUNTS, 1):
        mine = np.flatnonzero(kinds == count)
        if len(mine):
            first, packed = starts[mine], np.uint64(selector << 60)
            for i in range(count):
                packed = packed | padded[first + i] << np.uint64(i * (60 // count))
            words[place[mine]] = packed
    escaped = kinds == 0
    words[place[escaped]] = np.uint64(ESCAPE << 60)
    words[place[escaped] + 1] = padded[starts[escaped]]
    return words


def unpack_words(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` integers packed in ``words``."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selectors == ESCAPE):  # a raw word may itself look like an escape
        if not raw[at]:
            raw[at + 1] = True
    sizes = np.array([0, *COUNTS, 0])[selectors]
    sizes[raw] = 1
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector, count in enumerate(COUNTS, 1):
        mine = (selectors == selector) & ~raw
        if mine.any():
            bits = 60 // count
            shifts = (np.arange(count) * bits).astype(np.uint64)
            places = (ends[mine] - count)[:, None] + np.arange(count)
            out[places] = (words[mine][:, None] >> shifts) & np.uint64((1 << bits) - 1)
    out[ends[raw] - 1] = words[raw]
    return out[:n]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text", partitions: int | None = None) -> None:
    """Encode every text, append ``end_id`` to each, and write all ids under ``path`` in doc_id order.

    A null or empty text is written as the end id alone.  Rows without an id
    come first; repeated rows are all written.  Other columns are not read.
    """
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[doc_id].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        encoder = ids_encoder(tokenizer)
        part, block, start = TaskContext.get().partitionId(), 0, 0
        ids, keys = [], []

        def closed():
            joined = np.frombuffer(b"".join(ids), "<u4")
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([start], pa.int64()),
                pa.array([keys], pa.list_(id_type)), pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64())),
                pa.array([pack_words(joined).astype("<u8").tobytes()], pa.binary())],
                ["part", "block", "start", "doc_ids", "n_tokens", "words"])

        held = 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(b"".join(encoder(value)) + end)
                keys.append(key)
                held += len(ids[-1]) // 4
                if held >= BLOCK_IDS:
                    yield closed()
                    block, start, held, ids, keys = block + 1, start + held, 0, [], []
        if ids:
            yield closed()

    (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, f"part int, block int, start long, doc_ids array<{kind}>, n_tokens array<long>, words binary")
     .write.parquet(path))


def read_token_files(spark, path: str) -> DataFrame:
    """Per document, in the files' order: doc_id, start (ids before it in all files), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers.  Only one row per part
    is gathered to number the parts' first ids.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    totals = (blocks.groupBy("part").agg(F.max(F.col("start") + F.aggregate(
        "n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["n_tokens"], np.int64)
                ids = unpack_words(np.frombuffer(row["words"], "<u8"), int(lengths.sum())).astype("<u4")
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                    pa.array(row["part_start"] + row["start"] + ends - lengths), pa.array(lengths),
                    pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, lengths, strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (blocks.join(F.broadcast(before), "part")  # one row per part
            .mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, ids binary"))


def documents_as_token_files(spark, folder: str, tokenizer: str | None = None, end_id: int = 2, path: str | None = None) -> DataFrame:
    """Write all documents as token files and report what reading them back gives, with a checksum each."""
    path = path or scratch_path(spark, "tokens")
    write_token_files(spark.read.parquet(table_path(folder, "documents")),
                      tokenizer or tokenizer_path("word_bpe_49k.json"), path, end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
