"""The best documents for each of many queries, ranked by the weighted terms that they share.

All scores are integers, so that a ranking never depends on how the corpus is
divided.  One pass over the texts writes an inverted index of the queries' terms
in segments, each with the postings of some thousand documents.  Statistics of
the corpus are summed from the segments, which are then searched:

* Term at a time, a query's short lists are summed into accumulators.
* These sums are one more list with an upper bound, beside the query's long lists.
* Documents are taken from the lists that can lift one into the best alone.  The
  other lists are skipped through, only for documents that can still get there.

What a task has found in one segment raises the bar for the next.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.llm.words import words_of
from shelfstream.session import reliable_checkpoint
from shelfstream.sources.tables import table_path

#: Words of text that a segment covers, and bytes of query text that are searched for in one pass over the documents.
SEGMENT_WORDS, QUERY_BYTES = 2_000_000, 16_000_000
#: A list is short if it holds at most this share of a segment's documents.
SHORT = 1 / 16
SEGMENT = {"doc_ids": "<i8", "lengths": "<i8", "terms": "<i4", "sizes": "<i4", "docs": "<i4", "counts": "<i4"}


def query_blocks(items: DataFrame, item_id: str, text: str):
    """Lists of (item_id, set of terms), each from a bounded amount of text; rows of one id are one item."""
    block, size, before = {}, 0, None
    for row in items.select(F.col(item_id).alias("id"), F.col(text).alias("text")).orderBy("id").toLocalIterator():
        if size >= QUERY_BYTES and row.id != before:
            yield list(block.items())
            block, size = {}, 0
        block.setdefault(row.id, set()).update(words_of(row.text))
        size, before = size + len(row.text or ""), row.id
    if block:
        yield list(block.items())


def index_documents(docs: DataFrame, numbers) -> DataFrame:
    """Segments of an inverted index over the terms that ``numbers``, a broadcast dictionary, gives a number above 0."""
    def segment(ids, found):
        lengths = np.array([len(terms) for terms in found], np.int64)
        places = np.repeat(np.arange(len(ids), dtype=np.int64), lengths)
        terms = np.concatenate(found)
        postings, counts = np.unique((terms.astype(np.int64) << 32 | places)[terms > 0], return_counts=True)
        terms, sizes = np.unique(postings >> 32, return_counts=True)
        parts = dict(doc_ids=np.array(ids, np.int64), lengths=lengths, terms=terms, sizes=sizes,
                     docs=postings & 0xFFFFFFFF, counts=counts)
        return pa.RecordBatch.from_arrays(
            [pa.array([parts[name].astype(kind).tobytes()], pa.binary()) for name, kind in SEGMENT.items()]
            + [pa.array([terms.tolist()], pa.list_(pa.int32())), pa.array([sizes.tolist()], pa.list_(pa.int64())),
               pa.array([len(ids)], pa.int64()), pa.array([int(lengths.sum())], pa.int64())],
            [*SEGMENT, "term", "df", "n_docs", "n_words"])

    def index(batches):
        number, ids, found, held = numbers.value.get, [], [], 0
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if words := words_of(text):
                    ids.append(i)
                    found.append(np.fromiter(map(number, words, repeat(0)), np.int32, len(words)))
                    held += len(words)
                if held >= SEGMENT_WORDS:
                    yield segment(ids, found)
                    ids, found, held = [], [], 0
        if ids:
            yield segment(ids, found)

    kinds = ", ".join(f"{name} binary" for name in SEGMENT)
    return docs.mapInArrow(index, f"{kinds}, term array<int>, df array<long>, n_docs long, n_words long")


def keep_best(scores, ids, k: int):
    """The k highest scores with their ids, equal scores by ascending id."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_segment(lists: list, n_docs: int, least: int, k: int):
    """Places and scores of all documents that reach both ``least`` and the k best of the segment, and perhaps of some more.

    ``lists`` holds (places, values) of each term, places ascending.
    """
    short = [entry for entry in lists if len(entry[0]) <= n_docs * SHORT]
    iterators = [entry for entry in lists if len(entry[0]) > n_docs * SHORT]
    sums = np.zeros(n_docs, np.int64)
    if short:
        for places, values in short:
            sums[places] += values
        touched = np.flatnonzero(sums)
        iterators.append((touched, sums[touched]))
        if len(touched) >= k:
            least = max(least, int(np.partition(sums[touched], -k)[-k]))
        sums[touched] = 0
    iterators = sorted(((int(values.max(initial=0)), places, values) for places, values in iterators), key=lambda x: x[0])
    limits = np.cumsum([bound for bound, _, _ in iterators])  # what a document can get from a list and all before it
    skipped = int(np.searchsorted(limits, least))
    for _, places, values in iterators[skipped:]:
        sums[places] += values
    found = np.flatnonzero(sums)
    scores = sums[found]
    for at in range(skipped - 1, -1, -1):
        if len(found) >= k:
            least = max(least, int(np.partition(scores, -k)[-k]))
        able = scores + limits[at] >= least
        found, scores = found[able], scores[able]
        _, places, values = iterators[at]
        where = np.minimum(np.searchsorted(places, found), len(places) - 1)
        scores = scores + np.where(places[where] == found, values[where], 0)
    return found, scores


def search_segments(segments: DataFrame, queries, k: int, kind: str) -> DataFrame:
    """(item_id, doc_id, score): each task's k best documents for each item.

    ``queries`` is broadcast: items with their term numbers, each term's weight, and documents and words of the corpus.
    """
    def search(batches):
        items, weights, n_docs, n_words = queries.value
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(items)
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths, terms, sizes, docs, counts = (np.frombuffer(row[n], t).astype(np.int64) for n, t in SEGMENT.items())
                room = 10 + 90 * lengths * n_docs // n_words
                values = np.repeat(weights[terms], sizes) * (1_000_000_000 * counts // (1000 * counts + 8 * room[docs]))
                ends = np.cumsum(sizes)
                span = dict(zip(terms.tolist(), zip((ends - sizes).tolist(), ends.tolist(), strict=True), strict=True))
                for number, (_, wanted) in enumerate(items):
                    lists = [(docs[a:b], values[a:b]) for a, b in map(span.get, filter(span.__contains__, wanted))]
                    scores, held = best[number]
                    least = int(scores[-1]) if len(scores) == k else 1
                    places, more = search_segment(lists, len(ids), least, k)
                    best[number] = keep_best(np.concatenate([scores, more]), np.concatenate([held, ids[places]]), k)
        rows = [(items[i][0], int(d), int(s)) for i, (scores, held) in enumerate(best) for s, d in zip(scores, held, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], item_type), pa.array([r[1] for r in rows], pa.int64()),
                                          pa.array([r[2] for r in rows], pa.int64())], ["item_id", "doc_id", "score"])

    item_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    return segments.select(*SEGMENT).mapInArrow(search, f"item_id {kind}, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    A term is a lower-cased run of ASCII letters, digits and non-ASCII characters.
    Rare terms weigh more, repeats within a document count less and less, and long
    documents need more of them.  Equal scores are ranked by doc_id.  Documents
    without any of an item's terms are not returned, so an item without terms, or
    an empty table, gives no rows.  Null texts have no terms.  Documents without an
    id (an integer) take no part; repeated rows are ranked like any other.  Item
    rows that share an id, or have none, are one item with the terms of all their texts.
    """
    spark, kind = docs.sparkSession, items.schema[item_id].dataType.simpleString()
    docs = docs.filter(docs[doc_id].isNotNull()).select(F.col(doc_id).cast("long"), F.col(text))
    best = None
    for block in query_blocks(items, item_id, item_text):
        terms = sorted(set().union(*(found for _, found in block)))
        numbers = {term: i for i, term in enumerate(terms, 1)}
        segments = reliable_checkpoint(index_documents(docs, spark.sparkContext.broadcast(numbers)))
        total = segments.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
        if not total.docs:
            break
        weights = np.zeros(len(terms) + 1, np.int64)
        held = segments.select(F.explode(F.arrays_zip("term", "df")).alias("t")).groupBy("t.term").agg(F.sum("t.df").alias("df"))
        for row in held.toLocalIterator():  # one row for each term of this block's items
            weights[row.term] = math.floor(1000 * math.log((2 * total.docs + 2) / (2 * row.df + 1)))
        wanted = [(i, [numbers[t] for t in sorted(found)]) for i, found in block]
        queries = spark.sparkContext.broadcast((wanted, weights, total.docs, total.words))
        found = reliable_checkpoint(search_segments(segments, queries, k, kind))
        best = found if best is None else best.unionAll(found)
    if best is None:
        best = spark.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark_items(spark, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return rank_documents(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))
