"""Find benchmark passages in documents by a prefix-filtered join of word shingles.

Each benchmark item gives its windows of ten consecutive words (a shorter item
is one window).  A document that contains a window contains all its shingles,
so looking for one of them suffices: the rarest.  Shingles are counted over all
documents, each window is filed under its rarest one, and a document is compared
only with the windows filed under a shingle it has.  The shingle's place in the
window fixes where the window would start, and the words there decide.

The benchmark is the query set: it is broadcast in blocks of bounded size, each
applied to all documents in the same pass over them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.workers import releasing
from shelfstream.llm.words import words_of
from shelfstream.sources.tables import table_path

#: Consecutive words of an item that count as contamination, and words per shingle.
WINDOW, SHINGLE = 10, 5
#: Bytes of benchmark text in one broadcast block.
BLOCK_BYTES = 8_000_000
#: Odd multipliers that hash a shingle's word numbers, from a linear congruential rule.
FACTORS = np.array([pow(6364136223846793005, i + 3, 2**64) | 1 for i in range(SHINGLE)], np.uint64)


@dataclass
class Group:
    """Windows of one length: their words, items and, once ranked, the shingle each is filed under."""

    words: np.ndarray  # (windows, length) word numbers
    items: list  # item numbers of each window
    shingles: np.ndarray  # (windows, shingles per window)
    filed: np.ndarray | None = None  # distinct shingles in use, ascending
    first: np.ndarray | None = None  # where each one's windows begin in `order`
    order: np.ndarray | None = None
    place: np.ndarray | None = None  # of the shingle in its window


def hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` word numbers from each position on, along the last axis."""
    n = words.shape[-1] - size + 1
    return sum((words[..., i:i + n].astype(np.uint64) * FACTORS[i] for i in range(size)), np.uint64(0))


def build_groups(items: list[list[bytes]], window: int) -> tuple[dict, list[Group]]:
    """The words' numbers (from 1) and the distinct windows of all items, by length."""
    numbers: dict[bytes, int] = {}
    windows: dict[int, dict[tuple, list]] = {}
    for item, words in enumerate(items):
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in words]
        size = min(window, len(ids))
        if size:
            for at in range(len(ids) - size + 1):
                windows.setdefault(size, {}).setdefault(tuple(ids[at:at + size]), []).append(item)
    groups = []
    for found in windows.values():
        words = np.array(list(found), np.int64)
        groups.append(Group(words, list(found.values()), hash_shingles(words, min(SHINGLE, words.shape[1]))))
    return numbers, groups


def file_windows(group: Group, table: np.ndarray, counts: np.ndarray) -> None:
    """File each window under its rarest shingle."""
    rarity = counts[np.searchsorted(table, group.shingles)]
    group.place = np.argmin(rarity, axis=1)
    chosen = group.shingles[np.arange(len(group.words)), group.place]
    group.order = np.argsort(chosen, kind="stable")
    group.filed, group.first = np.unique(chosen[group.order], return_index=True)
    group.first = np.append(group.first, len(chosen))


def number_words(texts: list, numbers: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' word numbers, 0 for words the benchmark lacks and after each text; each text's start and length."""
    found, sizes = [], []
    for text in texts:
        words = words_of(text)
        found += [numbers.get(w, 0) for w in words]
        found.append(0)
        sizes.append(len(words))
    sizes = np.array(sizes, np.int64)
    return np.array(found, np.int64), np.cumsum(sizes + 1) - sizes - 1, sizes


def known_shingles(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where ``size`` words that the benchmark has follow each other, and the shingles there."""
    n = max(0, len(ids) - size + 1)
    known = np.ones(n, bool)
    for i in range(size):
        known &= ids[i:i + n] > 0
    return np.flatnonzero(known), hash_shingles(ids, size)[known] if n else np.zeros(0, np.uint64)


def look_up(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` are in the ascending ``table``, and where."""
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    hit = np.flatnonzero(table[at] == values)
    return hit, at[hit]


def match(ids: np.ndarray, group: Group) -> tuple[np.ndarray, np.ndarray]:
    """Start and window number of every occurrence of the group's windows."""
    length = group.words.shape[1]
    places, values = known_shingles(ids, min(SHINGLE, length))
    hit, entry = look_up(group.filed, values)
    counts = group.first[entry + 1] - group.first[entry]
    windows = group.order[np.repeat(group.first[entry], counts) + np.arange(counts.sum())
                          - np.repeat(np.cumsum(counts) - counts, counts)]
    starts = np.repeat(places[hit], counts) - group.place[windows]
    inside = (starts >= 0) & (starts + length <= len(ids))
    starts, windows = starts[inside], windows[inside]
    for i in range(length):
        same = ids[starts + i] == group.words[windows, i]
        starts, windows = starts[same], windows[same]
    return starts, windows


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Per row of ``docs``: document (all its columns), n_words, hits and items.

    ``hits`` are the positions of words inside occurrences of a window, ``items``
    the benchmark items with occurring windows.  Texts that are null or hold no
    words have no hits, and such items are never found.  Repeated rows are
    judged alike; an item without an id counts for hits but isn't listed.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    blocks = -(-(benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    document = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"))
    schema = f"document {document.schema['document'].dataType.simpleString()}, n_words long, hits array<int>, items array<{id_type}>"
    marked = document.select("document", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"),
                             F.array().cast(f"array<{id_type}>").alias("items"))
    for block in range(max(1, blocks)):
        own = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(max(1, blocks))) == block).collect()
        numbers, groups = build_groups([words_of(r.text) for r in own], window)
        rank_windows(docs.select(F.col(text)), numbers, groups)
        shared = spark.sparkContext.broadcast((numbers, [vars(g) for g in groups], [r.item_id for r in own]))
        marked = marked.mapInArrow(releasing(marker(shared, text)), schema)
    return marked


def rank_windows(texts: DataFrame, numbers: dict, groups: list[Group]) -> None:
    """Count the benchmark's shingles over all documents and file each window under its rarest."""
    sizes = sorted({min(SHINGLE, g.words.shape[1]) for g in groups})
    tables = {s: np.unique(np.concatenate([g.shingles.ravel() for g in groups if min(SHINGLE, g.words.shape[1]) == s]))
              for s in sizes}
    shared = texts.sparkSession.sparkContext.broadcast((numbers, tables))

    def count(batches):
        numbers, tables = shared.value
        totals = {s: np.zeros(len(t), np.int64) for s, t in tables.items()}
        for batch in batches:
            ids = number_words(batch.column(0).to_pylist(), numbers)[0]
            for size, table in tables.items():
                entry = look_up(table, known_shingles(ids, size)[1])[1]
                totals[size] += np.bincount(entry, minlength=len(table))
        for size, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(seen), size, np.int32)), pa.array(seen), pa.array(total[seen])], ["size", "entry", "n"])

    counts = {s: np.zeros(len(t), np.int64) for s, t in tables.items()}
    if tables:
        for row in (texts.mapInArrow(releasing(count), "size int, entry long, n long")
                    .groupBy("size", "entry").agg(F.sum("n").alias("n")).collect()):  # as many rows as the block has shingles
            counts[row["size"]][row.entry] = row.n
    for group in groups:
        size = min(SHINGLE, group.words.shape[1])
        file_windows(group, tables[size], counts[size])


def marker(shared, text: str):
    """Adds one benchmark block's hits and items to each document."""
    def mark(batches):
        numbers, fields, item_ids = shared.value
        groups = [Group(**f) for f in fields]
        for batch in batches:
            document = batch.column(0)
            ids, firsts, sizes = number_words(pa.compute.struct_field(document, text).to_pylist(), numbers)
            covered = np.zeros(len(ids) + 1, np.int64)
            found = [set(x) for x in batch.column(3).to_pylist()]
            for group in groups:
                starts, windows = match(ids, group)
                np.add.at(covered, starts, 1)
                np.add.at(covered, starts + group.words.shape[1], -1)
                of = np.searchsorted(firsts, starts, "right") - 1
                for doc, window in set(zip(of.tolist(), windows.tolist(), strict=True)):
                    found[doc].update(item_ids[i] for i in group.items[window])
            hit = np.flatnonzero(np.cumsum(covered) > 0)
            cuts = np.searchsorted(hit, np.append(firsts, len(ids)))
            hits = [sorted({*old, *(hit[a:b] - first).tolist()}) for old, a, b, first in
                    zip(batch.column(2).to_pylist(), cuts, cuts[1:], firsts, strict=False)]
            yield pa.RecordBatch.from_arrays([
                document, pa.array(sizes), pa.array(hits, pa.list_(pa.int32())),
                pa.array([[i for i in x if i is not None] for x in found], batch.schema.field(3).type)],
                ["document", "n_words", "hits", "items"])

    return mark


def contaminated_documents(spark, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(table_path(folder, "benchmark")))
    named = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "document.doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(named, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
