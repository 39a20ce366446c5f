"""Hard negatives for contrastive training: close vectors of another label, yet not closer than a true match.

Both searches, for an anchor's nearest vectors of its own label and for its hard
negatives, look for large inner products.  Each task sorts its vectors into
buckets of similar length and keeps, per bucket, a sorted list of every
coordinate.  The score that a partner must reach gives a largest angle to the
anchor, smaller in buckets of short vectors.  That angle bounds the partner's
coordinates, most tightly where the anchor's own are largest: on these focus
coordinates, the feasible ranges are looked up in the sorted lists and
intersected.  Only what is left is compared exactly.

Anchors are broadcast in blocks of bounded size, each against all vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.session import reliable_checkpoint
from shelfstream.sources.tables import table_path

#: Vectors per bucket, the shortest one's length relative to the longest, and coordinates whose ranges are intersected.
BUCKET, SPREAD, FOCUS = 4_096, 0.9, 3
#: Bytes of anchor vectors that are broadcast at a time, and vectors that a task holds at a time.
ANCHOR_BYTES, HELD = 16_000_000, 65_536
ROWS = "id long, label long, vector binary"


def whole_vectors(vectors: DataFrame, key: str, vector: str, label: str, scale: float) -> DataFrame:
    """(id, label, vector): rows that can take part, every component x as floor(scale * x) in 64-bit floats."""
    def encode(batches):
        for batch in batches:
            rows = []
            for i, group, values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if i is not None and group is not None and values and None not in values:
                    array = np.array(values, np.float64)
                    if np.isfinite(array).all():
                        rows.append((i, group, np.floor(scale * array).astype("<f8").tobytes()))
            ids, labels, found = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(labels, pa.int64()), pa.array(found, pa.binary())], ["id", "label", "vector"])

    return vectors.select(F.col(key).cast("long"), F.col(label).cast("long"), F.col(vector)).mapInArrow(encode, ROWS)


class Bucket:
    """Vectors of similar length with a sorted list of each coordinate of their directions."""

    def __init__(self, ids, labels, vectors, lengths):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        self.directions = (vectors / np.maximum(lengths, 1e-300)[:, None]).T.copy()
        self.orders = np.argsort(self.directions, axis=1)
        self.sorted = np.take_along_axis(self.directions, self.orders, axis=1)

    def feasible(self, direction: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray:
        """Rows whose focus coordinates allow an angle to ``direction`` of at least this cosine."""
        if cosine > 1:
            return np.zeros(0, np.int64)
        if cosine <= -1:
            return np.arange(len(self.ids))
        widest, own = np.arccos(cosine), np.arccos(direction[focus])
        low, high = np.cos(np.minimum(own + widest, np.pi)) - 1e-9, np.cos(np.maximum(own - widest, 0)) + 1e-9
        spans = [(np.searchsorted(self.sorted[f], a), np.searchsorted(self.sorted[f], b, "right")) for f, a, b in zip(focus, low, high, strict=True)]
        first = int(np.argmin([b - a for a, b in spans]))
        rows = self.orders[focus[first], slice(*spans[first])]
        for at, f in enumerate(focus):
            if at != first:
                values = self.directions[f, rows]
                rows = rows[(values >= low[at]) & (values <= high[at])]
        return rows


def buckets(batches):
    """Buckets of one vector width each, from the longest vectors to the shortest of all that are held at a time."""
    def cut(held):
        table = pa.Table.from_batches(held)
        data = table.column("vector").to_pylist()
        widths = np.array([len(v) for v in data])
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            vectors = np.frombuffer(b"".join(data[i] for i in rows), "<f8").reshape(len(rows), -1)
            lengths = np.linalg.norm(vectors, axis=1)
            order = np.argsort(-lengths, kind="stable")
            ids, labels = (table.column(c).to_numpy()[rows][order] for c in ("id", "label"))
            vectors, lengths, at = vectors[order], lengths[order], 0
            while at < len(rows):
                end = min(at + BUCKET, int(np.searchsorted(-lengths, -SPREAD * lengths[at], "right")))
                yield Bucket(ids[at:end], labels[at:end], vectors[at:end], lengths[at:end])
                at = end

    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= HELD:
            yield from cut(held)
            held = []
    if sum(b.num_rows for b in held):
        yield from cut(held)


def keep_best(best, scores, ids, k: int):
    """The k highest of two sets of (scores, ids), equal scores by ascending id; the same pair counts once."""
    scores, ids = np.concatenate([best[0], scores]), np.concatenate([best[1], ids])
    order = np.lexsort((ids, -scores))
    scores, ids = scores[order], ids[order]
    new = np.ones(len(ids), bool)
    new[1:] = (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1])
    return scores[new][:k], ids[new][:k]


def search(vectors: DataFrame, anchors, k: int, same_label: bool) -> DataFrame:
    """(anchor, at, id, score): each task's k best partners within each of an anchor's score ranges.

    ``anchors`` is broadcast: (id, label, vector, ranges) with ranges as (least, most) scores; ``at`` is a range's place.
    """
    def find(batches):
        wanted = []
        for i, label, data, ranges in anchors.value:
            vector = np.frombuffer(data, "<f8")
            length = np.linalg.norm(vector)
            direction = np.clip(vector / max(length, 1e-300), -1, 1)
            focus = np.argsort(-np.abs(direction))[:FOCUS]
            best = [(np.zeros(0), np.zeros(0, np.int64))] * len(ranges)
            wanted.append((i, label, vector, length, direction, focus, ranges, [low for low, _ in ranges], best))
        for bucket in buckets(batches):
            for i, label, vector, length, direction, focus, ranges, least, best in wanted:
                if len(vector) != bucket.vectors.shape[1]:
                    continue
                bar, reach = min(least), length * bucket.longest
                # A negative score can be reached at any length, a positive one only within an angle.
                rows = bucket.feasible(direction, focus, bar / reach - 1e-9 if bar > 0 < reach else 2.0 if bar > 0 else -1.0)
                rows = rows[((bucket.labels[rows] == label) == same_label) & (bucket.ids[rows] != i)]
                if not len(rows):
                    continue
                scores = bucket.vectors[rows] @ vector
                for at, (low, high) in enumerate(ranges):
                    fits = (scores >= max(low, least[at])) & (scores <= high)
                    if fits.any():
                        best[at] = keep_best(best[at], scores[fits], bucket.ids[rows[fits]], k)
                        if len(best[at][0]) == k:
                            least[at] = best[at][0][-1]
        rows = [(i, at, int(found), int(score)) for i, *_, best in wanted
                for at, pairs in enumerate(best) for score, found in zip(*pairs, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(4)], ["anchor", "at", "id", "score"])

    return vectors.mapInArrow(find, "anchor long, at long, id long, score long")


def best_ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best of all tasks for each anchor and range, with their rank."""
    order = Window.partitionBy("anchor", "at").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def anchor_blocks(anchors: DataFrame):
    """Lists of anchors as (id, label, vector), each of bounded size."""
    block, size = [], 0
    for row in anchors.toLocalIterator():
        block.append((row.id, row.label, bytes(row.vector)))
        size += len(row.vector)
        if size >= ANCHOR_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def mine_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: float = 256.0, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Anchors are the rows whose id is divisible by ``every``.  A score is the inner
    product of vectors with components floor(scale * x); it is exact up to 2^53.
    An anchor's positives are the ``positives`` best other rows of its label.  For each
    of them, the ``negatives`` best rows of other labels are returned whose score is
    ``least`` to ``most`` percent of the positive's.  Equal scores rank by id.

    Rows without an id or label, and vectors that are null, empty or hold a null or
    non-finite component, take no part.  Vectors of different widths don't meet.
    Repeated rows count once; of different anchors with one id, the first by label and
    vector counts.  Ids and labels are integers.
    """
    spark = vectors.sparkSession
    usable = reliable_checkpoint(whole_vectors(vectors, key, vector, label, scale))
    anchors = (usable.filter(F.col("id") % every == 0).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
               .select("id", "row.*"))
    result = None
    for block in anchor_blocks(anchors):
        whole = spark.sparkContext.broadcast([(*anchor, [(-np.inf, np.inf)]) for anchor in block])
        near = {}
        for row in best_ranked(search(usable, whole, positives, True), positives).orderBy("anchor", "rank").toLocalIterator():
            near.setdefault(row.anchor, []).append((row.id, row.score))  # a fixed number for each anchor of the block
        ranges = spark.sparkContext.broadcast([
            (*anchor, [(-(-least * score // 100), most * score // 100) for _, score in near[anchor[0]]])
            for anchor in block if anchor[0] in near])
        pairs = spark.createDataFrame([(a, at, i, s) for a, found in near.items() for at, (i, s) in enumerate(found)],
                                      "anchor long, at long, positive_id long, positive_score long")
        found = reliable_checkpoint(best_ranked(search(usable, ranges, negatives, False), negatives).join(F.broadcast(pairs), ["anchor", "at"])
                                    .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                                            "positive_score", F.col("score").alias("negative_score")))
        result = found if result is None else result.unionAll(found)
    return result if result is not None else spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def embedding_hard_negatives(spark, folder: str) -> DataFrame:
    """Hard negatives among all embeddings; every seventh vector is moved to the next label first, as labelling noise."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(vectors.withColumn("label", noisy))
