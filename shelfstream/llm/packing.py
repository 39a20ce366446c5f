"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents are cut into pieces no longer than a sequence, dealt to partitions and
packed there by best-fit decreasing.  Dual-feasible functions give a lower bound
on the number of sequences that any packing of a partition needs.  A partition
that meets its bound is settled, as no packing of it is better.  Partitions with
a gap exchange their documents and pack again, as long as that saves sequences.
"""

from __future__ import annotations

import zlib
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.pieces import ids_encoder, tokenizer_path
from shelfstream.session import reliable_checkpoint
from shelfstream.sources.tables import table_path

#: Pieces that one task packs.
PARTITION_PIECES = 200_000
PLACED = "doc_id {0}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, settled boolean"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                  doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize each text, append ``end_id`` and cut what is longer than ``capacity``.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32 and, with
    ``keep_ids``, the ids as little-endian unsigned 32-bit integers.  The first
    piece of a cut document takes the remainder, so that all others are full.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batches):
        encoder = ids_encoder(tokenizer)
        for batch in batches:
            id_type = batch.schema.field(0).type
            rows = []
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = b"".join(encoder(value)) + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(key, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            key, piece, start, length, ids = zip(*rows, strict=True) if rows else [()] * 5
            columns = [pa.array(key, id_type), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(cut, schema)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``lengths`` need: the best over two families of dual-feasible functions.

    Such a function maps lengths so that whatever fits one bin still fits after
    mapping; the mapped total divided by the capacity is therefore a bound.
    """
    count = np.bincount(lengths, minlength=capacity + 1)[:capacity + 1].astype(np.int64)
    sizes = np.arange(capacity + 1)
    best = -(-int((count * sizes).sum()) // capacity)
    # Lengths over capacity - t fill a bin alone if pieces below t are left out.
    at_least = np.cumsum((count * sizes)[::-1])[::-1]
    number = np.cumsum(count[::-1])[::-1]
    for t in range(1, capacity // 2 + 1):
        large = int(number[capacity - t + 1])
        middle = int(at_least[t] - at_least[capacity - t + 1])
        best = max(best, large + -(-middle // capacity))
    # Round (k + 1) * length / capacity down to whole k-ths of a bin, unless it is whole already.
    for k in range(1, 101):
        parts, rest = np.divmod((k + 1) * sizes, capacity)
        mapped = np.where(rest == 0, k * sizes, parts * capacity)  # in k-ths
        best = max(best, -(-int((count * mapped).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's bin and offset there, and each bin's free room.

    Bins are kept by free room, and one integer has a bit for each amount of
    room that some bin has, so that the tightest fit is its lowest bit.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, rooms = [], 0
    order = np.argsort(-lengths, kind="stable")
    for at, size in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(free)
            free.append(capacity)
        bins[at], offsets[at] = chosen, capacity - room
        free[chosen] = left = room - size
        if left:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets, np.array(free, np.int64)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence_id and its offset in that sequence.

    ``pieces`` are rows as from :func:`cut_documents` (without ids), lengths from
    1 to ``capacity``.  Pieces fill each sequence from 0 without gaps; repeated
    rows are packed like any other.  An empty table gives an empty result.
    """
    kind = pieces.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def packed(some: DataFrame, number: int) -> DataFrame:
        """``some`` pieces dealt anew to partitions and packed there; ``settled`` where a partition meets its bound."""
        def run(batches):
            table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
            if table is None or not table.num_rows:
                return
            lengths = table.column("length").to_numpy()
            bins, offsets, free = best_fit(lengths, capacity)
            first = number << 48 | TaskContext.get().partitionId() << 24
            table = (table.append_column("sequence_id", pa.array(first + bins)).append_column("offset", pa.array(offsets))
                     .append_column("settled", pa.array(np.full(len(bins), len(free) == fewest_bins(lengths, capacity)))))
            yield from table.to_batches()

        partitions = max(1, -(-some.count() // PARTITION_PIECES))
        dealt = some.select(columns).repartition(partitions, F.xxhash64("doc_id", "piece", F.lit(number)))
        return reliable_checkpoint(dealt.mapInArrow(run, PLACED.format(kind)))

    def open_sequences(placed: DataFrame):
        """How many sequences a packing has, and how many partitions with a gap."""
        return placed.agg(F.count_if(F.col("offset") == 0).alias("sequences"), F.countDistinct(
            F.when(~F.col("settled"), F.shiftright("sequence_id", 24))).alias("partitions")).first()

    latest, done = packed(pieces, 0), []
    for number in count(1):
        gaps = latest.filter("not settled")
        before = open_sequences(gaps)
        if before.partitions < 2:  # nobody to exchange with
            break
        again = packed(gaps, number)
        if open_sequences(again).sequences >= before.sequences:
            break
        done.append(latest.filter("settled"))
        latest = again
    return reduce(DataFrame.unionAll, [*done, latest]).drop("settled")


def fill_sequences(pieces: DataFrame, packed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id and its ids, from pieces cut with ``keep_ids``."""
    keys = ["doc_id", "piece"]
    parts = packed.select(*keys, "sequence_id", "offset").join(pieces.select(*keys, "ids"), keys)
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(
        F.aggregate(ordered, F.lit(b""), lambda joined, part: F.concat(joined, part["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize, cut and pack documents; a null text is an empty one, which leaves only its end id."""
    return pack(reliable_checkpoint(cut_documents(docs, tokenizer, capacity, end_id)), capacity)


def packed_documents(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")), tokenizer or tokenizer_path("byte_bpe_50k.json"))
