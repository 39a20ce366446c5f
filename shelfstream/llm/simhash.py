"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles.  Two fingerprints at most three bits apart meet in the
middle: flipping one bit of the first and two of the second gives one common
variant.  So each fingerprint emits all its variants within half the distance,
the variants are shuffled, and whatever meets there is checked and linked.

To keep the number of variants low, equal bytes of fingerprints meet first:
three bits lie in at most three of the eight bytes, so that fingerprints that
share no five bytes with another one are left out of the rest.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfstream.llm.components import components, look_up, trees
from shelfstream.llm.pieces import free_encoders
from shelfstream.llm.workers import releasing
from shelfstream.session import reliable_checkpoint
from shelfstream.sources.tables import table_path

HASH_SEED = 42
MAX_BITS = 3


def shingle_hashes(text: str | None, words: int) -> list[int]:
    """XXH64 of each run of ``words`` words; of all words when there are fewer; none for no words.

    Words are what ASCII white space separates, with A-Z lower-cased.
    """
    parts = text.encode().lower().split() if text else []
    if not parts:
        return []
    joined = b" ".join(parts)
    ends = list(accumulate(map(len, parts), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    return [xxh64_intdigest(joined[a:b], HASH_SEED)
            for a, b in zip(starts, ends[min(words, len(parts)) - 1:], strict=False)]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per run of ``counts[i]`` hashes, the bits set in more than half of them; 0 for an empty run.

    Bits are summed eight at a time, one to each byte of a word, over at most
    255 hashes, which no byte can exceed.
    """
    out = np.zeros(len(counts), np.uint64)
    sizes = counts[counts > 0]
    if not len(sizes):
        return out
    parts = -(-sizes // 255)
    firsts = np.cumsum(parts) - parts
    of = np.repeat(np.arange(len(sizes)), parts)
    starts = (np.cumsum(sizes) - sizes)[of] + 255 * (np.arange(len(of)) - firsts[of])
    found = np.zeros(len(sizes), np.uint64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), starts)
        sums = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), firsts, axis=0)
        for lane in range(8):
            found |= (2 * sums[:, lane] > sizes).astype(np.uint64) << np.uint64(8 * lane + bit)
    out[counts > 0] = found
    return out


def fingerprints(docs: DataFrame, words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id and its fingerprint as a signed long."""
    def compute(batches):
        free_encoders()
        for batch in batches:
            hashes, counts = [], []
            for value in batch.column(1).to_pylist():
                found = shingle_hashes(value, words)
                hashes.append(np.array(found, np.uint64))
                counts.append(len(found))
            bits = majority_bits(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.array(counts, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(releasing(compute), f"doc_id {kind}, bits long")


def flips() -> np.ndarray:
    """Masks of up to two bits, both in one half of a fingerprint: of three differing bits, two always are."""
    single = [1 << i for i in range(64)]
    double = [1 << i | 1 << j for i in range(64) for j in range(i) if i // 32 == j // 32]
    return np.array([0, *single, *double], np.uint64)


def equal_bytes() -> np.ndarray:
    """Masks of any five of a fingerprint's eight bytes: up to three differing bits leave five bytes equal."""
    return np.array([sum(0xFF << 8 * i for i in five) for five in combinations(range(8), 8 - MAX_BITS)], np.uint64)


def _emit(batches, masks: np.ndarray, keys_of):
    """A row (key, exact, bits) for each fingerprint and mask."""
    for batch in batches:
        bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for at in range(0, len(bits), 2_000):
            some = bits[at:at + 2_000]
            for keys, near in keys_of(some, masks):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(near, len(some))),
                     pa.array(np.repeat(some, keys.shape[1]).view(np.int64))], ["key", "near", "bits"])


def _byte_keys(some, masks):
    # An odd factor keeps the keys of different masks apart; where they do meet, there is one more candidate.
    apart = np.arange(len(masks), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    yield (some[:, None] & masks) ^ apart, np.ones(len(masks), bool)


def _ball_keys(some, masks):
    yield some[:, None] ^ masks, np.bitwise_count(masks) <= 1


def _meetings(batches):
    """(keys, near, bits) of one partition sorted by key, near ones first, and each key's first row."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return None
    key, near, bits = (table.column(i).to_numpy() for i in range(3))
    order = np.lexsort((bits, ~near, key))
    key, near, bits = key[order], near[order], bits[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return near, bits, first, np.diff(np.append(first, len(key)))


def _with_partner(batches):
    if found := _meetings(batches):
        near, bits, first, sizes = found
        kept = np.repeat((sizes > 1) & near[first], sizes)
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(bits[kept]))], ["bits"])


def _links(batches):
    if found := _meetings(batches):
        near, bits, first, sizes = found
        kept = np.repeat((sizes > 1) & near[first], sizes)
        centre = np.repeat(bits[first], sizes)[kept]
        bits = bits[kept]
        apart = np.bitwise_count(bits.view(np.uint64) ^ centre.view(np.uint64))
        real = (apart > 0) & (apart <= MAX_BITS)
        tree = trees(zip(bits[real].tolist(), centre[real].tolist(), strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(tree), pa.int64()), pa.array(list(tree.values()), pa.int64())], ["node", "root"])


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (node, root) that connect what fingerprints at most three bits apart connect.

    ``distinct`` has a long column ``bits`` without repeats.  At most 2,081
    fingerprints lie within two bits of a variant, which bounds what meets there.
    """
    row = "key long, near boolean, bits long"
    parts, ball = equal_bytes(), flips()
    candidates = reliable_checkpoint(
        distinct.mapInArrow(releasing(lambda b: _emit(b, parts, _byte_keys)), row)
        .repartition("key").mapInArrow(releasing(_with_partner), "bits long").distinct())
    return (candidates.mapInArrow(releasing(lambda b: _emit(b, ball, _ball_keys)), row)
            .repartition("key").mapInArrow(releasing(_links), "node long, root long"))


def near_duplicates(docs: DataFrame, words: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most three bits are linked, and
    ``component_id`` is the smallest doc_id that links reach.  Texts without
    words (null, empty, white space) have fingerprint zero and are linked like
    any other.  Repeated rows come out repeated; a row without an id takes part
    but never names a component.  Other columns are not read.
    """
    marked = reliable_checkpoint(fingerprints(docs, words, doc_id, text))
    groups = reliable_checkpoint(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = components(link_fingerprints(groups.select("bits"))).withColumnRenamed("node", "bits")
    rooted = groups.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = look_up(rooted, smallest, "root", spread_by="bits").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document, on three-word shingles."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
