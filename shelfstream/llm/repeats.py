"""Remove passages that already stand earlier in the corpus, exactly and to the byte.

A passage repeats when some string of ``length`` bytes in it also starts earlier:
in a document with a smaller id, or further up in the same one.  Sorting every
suffix of a large corpus would move many times its size, so three steps leave
only the suffixes that matter to be sorted:

1. Every window of ``length`` bytes has an anchor, the 48 bytes in it with the
   smallest hash.  Equal windows have equal anchors, so neighbouring windows with
   one anchor form a stretch, and only stretches that share their anchor can hold
   repeats.  Stretches that are equal throughout are settled by that alone.
2. The windows of the others are suffixes to be sorted.  Prefix polynomial hashes
   give the common extension of two suffixes by binary search, so that mergesort
   compares them in a logarithmic number of steps.  Neighbours in the order that
   extend over a whole window are compared byte by byte and then merged.
3. The earliest window of each kind in a task meets those of other tasks by hash.

Each task first merges what repeats within it.  A passage that stands in very many
documents therefore reaches the next step once per task, not once per document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.pieces import free_encoders
from shelfstream.llm.workers import releasing
from shelfstream.session import reliable_checkpoint
from shelfstream.sources.tables import table_path

#: Bytes of a repeated string, and of an anchor.
LENGTH, ANCHOR = 100, 48
#: Bytes of text that a task handles at a time, which bounds its memory to some 100 MB; a longer text is handled alone.
CHUNK = 1_000_000
BASE = 0x9E3779B97F4A7C15 | 5
RARE, SAME, SORT = 0, 1, 2  # stretches: to be compared with others; settled as a repeat; to have its windows sorted


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ values >> np.uint64(29)) * np.uint64(0x94D049BB133111EB) ^ values >> np.uint64(32)


class PrefixHashes:
    """Polynomial hashes of any substring of ``codes`` in constant time."""

    def __init__(self, codes: np.ndarray, base: int = BASE):
        n = len(codes)
        powers = np.cumprod(np.full(n + 1, base, np.uint64))
        self.back = np.cumprod(np.full(n + 1, pow(base, -1, 2**64), np.uint64))
        table = np.random.default_rng(base % 1000).integers(1, 2**64, 256, np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(table[codes] * powers[:n])])

    def of(self, starts, sizes):
        return (self.sums[starts + sizes] - self.sums[starts]) * self.back[starts]


def stretches(codes: np.ndarray, hashes: PrefixHashes, ends: np.ndarray, length: int):
    """Start, size, anchor hash and content hash of each run of windows with one anchor; none reaches over a text's end."""
    n = len(codes)
    anchor = min(ANCHOR, length)
    reach = length - anchor + 1
    places = np.arange(n - anchor + 1)
    seeds = mix(hashes.of(places, anchor))
    least = seeds & ~np.uint64((1 << 32) - 1) | places.astype(np.uint64)  # the leftmost of equal ones is smallest
    covered = 1
    while covered < reach:
        step = min(covered, reach - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    room = np.ones(n + 1, bool)
    for end, size in zip(ends.tolist(), np.diff(ends, prepend=0).tolist(), strict=True):
        room[max(end - length + 1, end - size):end] = False
    windows = np.flatnonzero(room[:len(least)])
    if not len(windows):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    chosen = (least[windows] & np.uint64((1 << 32) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    start, last = windows[first], windows[np.append(first[1:], len(windows)) - 1]
    size = last - start + length
    content = mix(hashes.of(start, size) + (chosen[first] - start).astype(np.uint64) * np.uint64(BASE) + size.astype(np.uint64))
    return start, size, seeds[chosen[first]], content


def read_chunks(batches, limit: int = CHUNK):
    """Texts joined in doc_id order: ids, their extra values, all bytes, and each text's end."""
    def joined(held):
        held.sort(key=lambda row: row[0])
        data = b"".join(row[1] for row in held)
        return ([row[0] for row in held], [row[2] for row in held], np.frombuffer(data, np.uint8),
                np.cumsum([len(row[1]) for row in held]))

    held, size = [], 0
    for batch in batches:
        extra = batch.column(2) if batch.num_columns > 2 else [None] * batch.num_rows
        for i, text, more in zip(batch.column(0).to_pylist(), batch.column(1), extra, strict=True):
            text = text.as_buffer().to_pybytes() if text.is_valid else b""
            if held and size + len(text) > limit:
                yield joined(held)
                held, size = [], 0
            held.append((i, text, more.as_py() if more is not None else None))
            size += len(text)
    if held:
        yield joined(held)


def equal_bytes(codes, a, b, sizes):
    """Whether codes[a:a + size] equals codes[b:b + size], for each pair."""
    ends = np.cumsum(sizes)
    within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
    different = codes[np.repeat(a, sizes) + within] != codes[np.repeat(b, sizes) + within]
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes)[different], minlength=len(sizes)) == 0


def group_firsts(*keys) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, earlier rows first, and where each row's group begins in it."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))


def merge_spans(doc, start, size):
    """Join spans of one document that touch or overlap; the arrays come back in document order."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order].astype(np.int64)
    end = start + size[order]
    new = np.ones(len(doc), bool)
    if len(doc):
        # The farthest end so far within each document: documents are kept apart by an offset.
        apart = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) << 32
        reach = np.maximum.accumulate(end + apart)
        new[1:] = start[1:] + apart[1:] > reach[:-1]
        heads = np.flatnonzero(new)
        end = reach[np.append(heads[1:], len(doc)) - 1] - apart[heads]
        return doc[heads], start[heads], end - start[heads]
    return doc, start, end


def place(start, size, kind):
    """Start, size and kind of a stretch as one number, which halves what is shuffled beside the hashes."""
    return start.astype(np.int64) << 33 | np.asarray(size, np.int64) << 2 | kind


def placed(places):
    return places >> 33, places >> 2 & 0x7FFFFFFF, places & 3


def read_partition(batches, columns: int):
    """All rows of a partition as arrays; empty ones if it has no batches."""
    batches = list(batches)
    table = pa.Table.from_batches(batches) if batches else None
    return [table.column(i).to_numpy() if table else np.zeros(0, np.int64) for i in range(columns)]


def write_spans(*parts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.asarray(p, np.int64)) for p in parts], ["doc_id", "start", "size", "kind"][:len(parts)])


ROW, SPAN = "key long, content long, doc_id long, place long", "doc_id long, start long, size long"


def find_stretches(docs: DataFrame, length: int) -> DataFrame:
    """Stretches of every text as rows (key, content, doc_id, place), repeats within a task merged."""
    def find(batches):
        free_encoders()
        for ids, _, codes, ends in read_chunks(batches):
            if len(codes) < length:
                continue
            start, size, seed, content = stretches(codes, PrefixHashes(codes), ends, length)
            kind = np.full(len(start), RARE, np.int8)
            order, first = group_firsts(seed, content)
            later, earliest = order, order[first]
            later, earliest = later[later != earliest], earliest[later != earliest]
            same = size[later] == size[earliest]
            same[same] = equal_bytes(codes, start[later[same]], start[earliest[same]], size[later[same]])
            kind[later] = np.where(same, SAME, SORT)
            # Of several stretches with one anchor, all have their windows sorted; one more row tells other tasks.
            left = np.flatnonzero(kind != SAME)
            order, first = group_firsts(seed[left])
            several = np.bincount(first, minlength=len(left))[first] > 1
            kind[left[order[several]]] = SORT
            told = left[order[several & (first == np.arange(len(order)))]]
            of = np.searchsorted(ends, start, "right")
            doc = np.array(ids, np.int64)[of]
            begin = start - np.concatenate([[0], ends])[of]
            same = kind == SAME
            gone = merge_spans(doc[same], begin[same], size[same])
            # Stretches to be compared meet by their anchor, all others stay with their document.  A row that
            # tells has size 0, as it stands for stretches that are listed already.
            pick = np.concatenate([np.flatnonzero(~same), told])
            sizes = np.concatenate([size[~same], np.zeros(len(told), np.int64)])
            kinds = np.concatenate([kind[~same], np.full(len(told), RARE)])
            key = np.where(kinds == RARE, seed[pick], mix(doc[pick].astype(np.uint64) + np.uint64(1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(both)) for both in (
                    (key.view(np.int64), mix(gone[0].astype(np.uint64) + np.uint64(1)).view(np.int64)),
                    (content[pick].view(np.int64), np.zeros(len(gone[0]), np.int64)), (doc[pick], gone[0]),
                    (place(begin[pick], sizes, kinds), place(*gone[1:], SAME)))], ["key", "content", "doc_id", "place"])

    return docs.mapInArrow(releasing(find), ROW)


def settle_stretches(found: DataFrame) -> DataFrame:
    """Stretches that share their anchor with another: (doc_id, start, size, kind), kind SAME or SORT."""
    def settle(batches):
        key, content, doc, places = read_partition(batches, 4)
        start, size, kind = placed(places)
        rare = np.flatnonzero(kind == RARE)
        rare = rare[np.lexsort((start[rare], doc[rare]))]
        order, first = group_firsts(key[rare])
        rows = rare[order]
        crowded = np.bincount(first, minlength=len(rows))[first] > 1
        rows, first = rows[crowded], first[crowded]
        if len(rows):
            mixed = np.zeros(len(rare), bool)
            head = rare[order][first]
            mixed[first[(content[rows] != content[head]) | (size[rows] != size[head])]] = True
            order, earliest = group_firsts(key[rows], content[rows], size[rows])
            later = order[earliest != np.arange(len(order))]
            kind[rows[mixed[first]]] = SORT
            kind[rows[later]] = SAME
        sort, same = (kind == SORT) & (size > 0), (kind == SAME) & (size > 0)
        yield write_spans(doc[sort], start[sort], size[sort], kind[sort])
        gone = merge_spans(doc[same], start[same], size[same])
        yield write_spans(*gone, np.full(len(gone[0]), SAME))

    return found.repartition("key").mapInArrow(releasing(settle), SPAN + ", kind long")


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes, up to ``length``, the suffixes at ``a`` and ``b`` share, by binary search over their hashes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(a, middle) == hashes.of(b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def sort_suffixes(codes: np.ndarray, hashes: PrefixHashes, starts: np.ndarray, length: int) -> np.ndarray:
    """The order of the suffixes at ``starts`` by their first ``length`` bytes, equal ones by position.

    Suffixes are grouped by their first 16 bytes, taken as two numbers.  A
    bottom-up mergesort then orders all groups at once: each suffix finds its
    rank in the neighbouring run of its group by binary search.
    """
    heads = np.zeros((2, len(starts)), np.uint64)
    for i in range(min(16, length)):
        heads[i // 8] = heads[i // 8] << np.uint64(8) | codes[starts + i].astype(np.uint64)
    order = np.lexsort((starts, heads[1], heads[0]))
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = (heads[:, order[1:]] != heads[:, order[:-1]]).any(0)
    bounds = np.flatnonzero(new)
    sizes = np.diff(bounds)
    tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
    begin, end = np.repeat(bounds[:-1], sizes)[tied], np.repeat(bounds[1:], sizes)[tied]

    def before(a, b):
        """Whether the suffix at a comes before the one at b."""
        shared = common_extension(hashes, a, b, length)
        whole = shared == length
        shared[whole] = 0
        return np.where(whole, a < b, codes[a + shared] < codes[b + shared])

    width = 1
    while width < sizes.max(initial=0):
        run = (tied - begin) // width
        other = np.minimum(begin + (run ^ 1) * width, end)
        low, high = other.copy(), np.minimum(other + width, end)
        searching = np.flatnonzero(low < high)
        while len(searching):
            middle = (low[searching] + high[searching]) // 2
            first = before(starts[order[middle]], starts[order[tied[searching]]])
            low[searching[first]], high[searching[~first]] = middle[first] + 1, middle[~first]
            searching = searching[low[searching] < high[searching]]
        merged = order.copy()
        merged[begin + (run & ~1) * width + (tied - begin - run * width) + low - other] = order[tied]
        order, width = merged, 2 * width
    return order


def sort_windows(texts: DataFrame, length: int) -> DataFrame:
    """From (doc_id, text, runs) with runs to sort: each kind of window's earliest place in a task, and repeats of it.

    Rows are (key, content, doc_id, place) as from :func:`find_stretches`, of kind RARE or SAME.
    """
    def find(batches):
        for ids, runs, codes, ends in read_chunks(batches):
            begins = np.concatenate([[0], ends[:-1]])
            of = np.repeat(np.arange(len(ids)), [len(r) for r in runs])
            first = np.array([r["start"] for rs in runs for r in rs], np.int64) + begins[of]
            count = np.array([r["size"] for rs in runs for r in rs], np.int64) - length + 1
            starts = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            if not len(starts):
                continue
            starts = np.unique(starts)
            hashes = PrefixHashes(codes)
            starts = starts[sort_suffixes(codes, hashes, starts, length)]
            repeat = np.zeros(len(starts), bool)
            repeat[1:] = hashes.of(starts[1:], length) == hashes.of(starts[:-1], length)
            later = np.flatnonzero(repeat)
            repeat[later] = equal_bytes(codes, starts[later], starts[later - 1], np.full(len(later), length))
            of = np.searchsorted(ends, starts, "right")
            doc, start = np.array(ids, np.int64)[of], starts - begins[of]
            gone = merge_spans(doc[repeat], start[repeat], np.full(repeat.sum(), length))
            doc, start, starts = doc[~repeat], start[~repeat], starts[~repeat]
            key, content = (mix(h.of(starts, length)).view(np.int64) for h in (hashes, PrefixHashes(codes, BASE ^ 0xFF0)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(both)) for both in (
                    (key, mix(gone[0].astype(np.uint64)).view(np.int64)), (content, np.zeros(len(gone[0]), np.int64)),
                    (doc, gone[0]), (place(start, 0, RARE), place(*gone[1:], SAME)))], ["key", "content", "doc_id", "place"])

    return texts.mapInArrow(releasing(find), ROW)


def settle_windows(windows: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, size) of what stands earlier in any document."""
    def settle(batches):
        key, content, doc, places = read_partition(batches, 4)
        start, size, kind = placed(places)
        rare = np.flatnonzero(kind == RARE)
        rare = rare[np.lexsort((start[rare], doc[rare]))]
        order, first = group_firsts(key[rare], content[rare])
        later = rare[order[first != np.arange(len(order))]]
        size[later], kind[later] = length, SAME
        yield write_spans(*merge_spans(*(x[kind == SAME] for x in (doc, start, size))))

    return windows.repartition("key").mapInArrow(releasing(settle), SPAN)


def number_documents(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that has one number for each document, in the order of their ids.

    That is ``doc_id`` itself unless an id occurs twice.
    """
    if docs.groupBy(doc_id).count().filter("count > 1").isEmpty():
        return docs, doc_id
    digest, number = "_digest", "_number"
    docs = docs.withColumn(digest, F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    numbers = reliable_checkpoint(docs.select(doc_id, digest).distinct().repartitionByRange(doc_id, digest)
                                  .sortWithinPartitions(doc_id, digest).withColumn(number, F.monotonically_increasing_id()))
    return docs.join(numbers, [doc_id, digest]), number


def repeated_spans(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: document (all its columns) and spans, (start, size) in bytes, that cover all repeats.

    Spans may touch or overlap; null means none, as for null and short texts.
    Rows without an id, an integer, are neither searched nor compared with.  Rows that
    are equal in id and text count as one document, so that none loses its text to the
    other; different texts with one id count as documents that follow each other.
    """
    own, number = number_documents(docs.filter(docs[doc_id].isNotNull()), doc_id, text)
    plain = own.select(F.col(number).cast("long").alias("doc_id"), F.col(text).alias("text"))
    if number != doc_id:
        plain = plain.dropDuplicates(["doc_id"])
    found = reliable_checkpoint(settle_stretches(find_stretches(plain, length)))
    runs = F.collect_list(F.struct("start", "size"))
    to_sort = found.filter(F.col("kind") == SORT).groupBy("doc_id").agg(runs.alias("runs"))
    windows = sort_windows(plain.join(to_sort, "doc_id").select("doc_id", "text", "runs"), length)
    spans = (found.filter(F.col("kind") == SAME).select("doc_id", "start", "size")
             .unionAll(settle_windows(windows, length)).groupBy(F.col("doc_id").alias("of_id")).agg(runs.alias("found_spans")))

    def document(frame):
        return F.struct(*(frame[c] for c in docs.columns)).alias("document")

    marked = own.join(spans, own[number].cast("long") == F.col("of_id"), "left").select(
        document(own), F.col("found_spans").alias("spans"))
    other = docs.filter(docs[doc_id].isNull())
    return marked.unionAll(other.select(document(other), F.lit(None).cast(marked.schema["spans"].dataType).alias("spans")))


def covered_bytes(size: int, spans) -> np.ndarray:
    """Which of ``size`` bytes lie in a span."""
    change = np.zeros(size + 1, np.int32)
    for span in spans or ():
        change[span["start"]] += 1
        change[span["start"] + span["size"]] -= 1
    return np.cumsum(change[:-1]) > 0


def without_spans(text: str | None, spans) -> str | None:
    """The text without the bytes in ``spans``; a character goes only if all its bytes do."""
    if not text or not spans:
        return text
    codes = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((codes & 0xC0) != 0x80) - 1
    left = np.bincount(character, ~covered_bytes(len(codes), spans)) > 0
    return codes[left[character]].tobytes().decode()


def remove_repeats(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; a text that repeats throughout becomes empty."""
    found = repeated_spans(docs, length, doc_id, text)

    def cut(batches):
        for batch in batches:
            texts = pa.compute.struct_field(batch.column(0), text).to_pylist()
            kept = [without_spans(t, s) for t, s in zip(texts, batch.column(1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string())], ["document", "kept"])

    kind = found.schema["document"].dataType.simpleString()
    return found.mapInArrow(releasing(cut), f"document {kind}, kept string").select(
        *(F.col("kept").alias(c) if c == text else F.col("document")[c].alias(c) for c in docs.columns))


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages, as counts and a digest."""
    def digest(batches):
        for batch in batches:
            rows = []
            for i, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                codes = np.frombuffer((text or "").encode(), np.uint8)
                gone = covered_bytes(len(codes), spans)
                n_spans = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                rows.append((i, len(codes), int(gone.sum()), n_spans, hashlib.sha256(codes[~gone].tobytes()).hexdigest()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows],
                                             pa.schema([(n, pa.int64()) for n in names[:4]] + [(names[4], pa.string())]))

    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return repeated_spans(docs).select("document.doc_id", "document.text", "spans").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
