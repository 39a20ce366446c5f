"""Near-duplicate embedding vectors by an epsilon grid order join.

Unit vectors whose cosine reaches a bound lie within a distance epsilon.  A grid
with cells of that size on the leading principal dimensions gives the vectors an
order, and equal stretches of it are blocks with a bounding box.  The join
descends through intervals of the sequence of blocks: two intervals whose boxes
are farther apart than epsilon, or share no label, are skipped as a whole, and
only the remaining pairs of blocks are compared vector by vector.

Exact copies are joined as one vector that counts several times, and a pair of
blocks reports how many vectors each one is linked with and to which group it
belongs, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.components import components, look_up
from shelfstream.session import reliable_checkpoint
from shelfstream.sources.tables import table_path

#: Leading principal dimensions of the grid, and vectors (by a hash of their ids) that they are learned from.
GRID_DIMS, SAMPLE = 6, 10_000
#: Vectors per block, more when there would be over MAX_BLOCKS blocks, whose boxes (about 120 bytes) are broadcast.
BLOCK, MAX_BLOCKS = 1_024, 20_000


def usable_vectors(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(vec_id, label, vector as 64-bit floats, copy), one row each; ``copy`` is a digest of the vector.

    Both are null if the row can't be linked.
    """
    def encode(batches):
        for batch in batches:
            found = [None] * batch.num_rows
            for row, (values, group) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)):
                if values and group is not None and None not in values:
                    array = np.array(values, np.float64)
                    if np.isfinite(array).all() and array.any():
                        found[row] = (array + 0.0).astype("<f8").tobytes()  # + 0.0 makes -0.0 a plain zero
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())], ["vec_id", "label", "vector"])

    return (vectors.select(F.col(key).cast("long"), F.col(vector), F.col(label).cast("long"))
            .mapInArrow(encode, "vec_id long, label long, vector binary").withColumn("copy", F.unhex(F.md5("vector"))))


def principal_axes(distinct: DataFrame) -> np.ndarray:
    """Orthonormal axes (columns) along which a sample of the unit vectors varies most."""
    rows = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()
    units = [np.frombuffer(r.vector, "<f8") for r in rows]
    width = max(map(len, units), default=1)
    units = np.array([np.pad(u / np.linalg.norm(u), (0, width - len(u))) for u in units]).reshape(-1, width)
    return np.linalg.eigh(np.cov(units.T).reshape(width, width) if len(units) > 1 else np.eye(width))[1][:, ::-1][:, :GRID_DIMS]


def grid_cells(distinct: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Add each vector's place on the leading axes and its grid cell.

    Projections never lengthen distances, also of vectors of another width,
    which are cut or padded to the axes' width.
    """
    dims = axes.shape[1]

    def locate(batches):
        for batch in batches:
            places = np.zeros((batch.num_rows, dims))
            for row, value in enumerate(batch.column("vector").to_pylist()):
                array = np.frombuffer(value, "<f8")
                common = min(len(array), len(axes))
                places[row] = array[:common] @ axes[:common] / np.linalg.norm(array)
            cells = np.floor(places / epsilon).astype(np.int32)
            yield (batch.append_column("place", pa.array(places.tolist(), pa.list_(pa.float64())))
                   .append_column("cell", pa.array(cells.tolist(), pa.list_(pa.int32()))))

    schema = "vec_id long, label long, vector binary, copies long, place array<double>, cell array<int>"
    return distinct.select("vec_id", "label", "vector", "copies").mapInArrow(locate, schema)


def cut_blocks(located: DataFrame, size: int, partitions: int) -> DataFrame:
    """Consecutive vectors of the grid order as rows with their bounding box; labels are the first dimension."""
    def cut(batches):
        held, number = [], TaskContext.get().partitionId() << 32

        def block(table):
            places = np.array(table.column("place").to_pylist())
            labels = table.column("label").to_numpy()
            low, high = [labels.min(), *places.min(0)], [labels.max(), *places.max(0)]
            return pa.RecordBatch.from_pylist([{
                "block": number, "ids": table.column("vec_id").to_pylist(), "labels": labels.tolist(),
                "copies": table.column("copies").to_pylist(), "vectors": table.column("vector").to_pylist(),
                "low": [float(x) for x in low], "high": [float(x) for x in high]}], schema)

        schema = pa.schema({"block": pa.int64(), "ids": pa.list_(pa.int64()), "labels": pa.list_(pa.int64()),
                            "copies": pa.list_(pa.int64()), "vectors": pa.list_(pa.binary()),
                            "low": pa.list_(pa.float64()), "high": pa.list_(pa.float64())})
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= size:
                table = pa.Table.from_batches(held)
                yield block(table.slice(0, size))
                held, number = table.slice(size).to_batches(), number + 1
        if held and (table := pa.Table.from_batches(held)).num_rows:
            yield block(table)

    order = ["label", "cell", "vec_id"]
    return located.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(
        cut, "block long, ids array<long>, labels array<long>, copies array<long>, vectors array<binary>, "
             "low array<double>, high array<double>")


def near_intervals(low: np.ndarray, high: np.ndarray, epsilon: float, blocks: list[int]):
    """Pairs (i, j), i in ``blocks`` and j >= i, of blocks that may hold linked vectors, by halving intervals."""
    boxes: dict[tuple[int, int], tuple] = {}

    def box(a, b):
        if (a, b) not in boxes:
            boxes[a, b] = low[a:b].min(0), high[a:b].max(0)
        return boxes[a, b]

    for i in blocks:
        waiting = [(0, len(low))]
        while waiting:
            a, b = waiting.pop()
            if b <= i:
                continue
            under, over = box(a, b)
            gap = np.maximum(0, np.maximum(under - high[i], low[i] - over))
            if gap[0] > 0 or (gap[1:] ** 2).sum() > epsilon**2 * 1.000001:
                continue
            if b - a == 1:
                yield i, a
            else:
                waiting += [(a, (a + b) // 2), ((a + b) // 2, b)]


def compare(left: dict, right: dict, cosine: float) -> list[tuple[int, int, int]]:
    """(vec_id, smallest vec_id of its group, number of linked vectors) within a pair of blocks."""
    same = left["block"] == right["block"]
    found = []
    widths = [np.array([len(v) for v in side["vectors"]]) for side in (left, right)]
    for width in np.intersect1d(*widths):
        picks = [np.flatnonzero(w == width) for w in widths]
        ids, labels, copies, units = zip(*(
            (np.array(side["ids"])[pick], np.array(side["labels"])[pick], np.array(side["copies"])[pick],
             np.frombuffer(b"".join(side["vectors"][i] for i in pick), "<f8").reshape(len(pick), -1))
            for side, pick in zip((left, right), picks, strict=True)), strict=True)
        units = [u / np.linalg.norm(u, axis=1, keepdims=True) for u in units]
        near = (units[0] @ units[1].T >= cosine) & (labels[0][:, None] == labels[1])
        if same:
            np.fill_diagonal(near, False)
        rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if not len(rows):
            continue
        near, largest = near[np.ix_(rows, columns)], np.iinfo(np.int64).max
        roots, before = [ids[0][rows], ids[1][columns]], None
        while before is None or (roots[0] != before).any():
            before = roots[0]
            roots[1] = np.minimum(roots[1], np.where(near, roots[0][:, None], largest).min(0))
            roots[0] = np.minimum(roots[0], np.where(near, roots[1], largest).min(1))
        found += zip(ids[0][rows].tolist(), roots[0].tolist(), (near @ copies[1][columns]).tolist(), strict=True)
        if not same:
            found += zip(ids[1][columns].tolist(), roots[1].tolist(), (near.T @ copies[0][rows]).tolist(), strict=True)
    return found


def link_blocks(blocks: DataFrame, cosine: float, epsilon: float) -> DataFrame:
    """(node, root, links) from every pair of blocks that may hold linked vectors."""
    spark = blocks.sparkSession
    index = blocks.select("block", "low", "high").orderBy("block").collect()
    if not index:
        return spark.createDataFrame([], "node long, root long, links long")
    numbers = [r.block for r in index]
    boxes = spark.sparkContext.broadcast((np.array([r.low for r in index]), np.array([r.high for r in index])))

    def partners(batches):
        for batch in batches:
            pairs = [(numbers[i], numbers[j]) for i, j in near_intervals(*boxes.value, epsilon, batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array([p[side] for p in pairs], pa.int64()) for side in (0, 1)], ["left", "right"])

    def join(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = compare(row["a"], row["b"], cosine)
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)],
                                                 ["node", "root", "links"])

    pairs = spark.range(len(numbers)).mapInArrow(partners, "left long, right long")
    side = blocks.select("block", F.struct("block", "ids", "labels", "copies", "vectors").alias("side"))
    return (pairs.join(side.select(F.col("block").alias("left"), F.col("side").alias("a")), "left")
            .join(side.select(F.col("block").alias("right"), F.col("side").alias("b")), "right")
            .select("a", "b").mapInArrow(join, "node long, root long, links long"))


def number_vectors(distinct: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``distinct`` with a ``vec_id`` that no two vectors share, in the same order.

    If that takes new numbers, they come with a table (component_id, name) of the ids that they stand for.
    """
    if distinct.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return distinct, None
    numbered = reliable_checkpoint(distinct.withColumnRenamed("vec_id", "name").repartitionByRange("name")
                                   .sortWithinPartitions("name", "label", "copy").withColumn("vec_id", F.monotonically_increasing_id()))
    return numbered, numbered.select(F.col("vec_id").alias("component_id"), "name")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, key: str = "vec_id",
                           vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per row of ``vectors``: vec_id, n_links, component_id and kept.

    Vectors with the same (integer) label and a cosine of at least ``cosine`` are
    linked; ``component_id`` is the smallest vec_id that links reach and ``kept``
    marks that vector.  Vectors that are null, empty, zero or hold a null or
    non-finite number, and those without a label, link with nothing, as do
    vectors of different widths.  Repeated rows count as further vectors.
    """
    epsilon = float(np.sqrt(2 - 2 * cosine)) * 1.000001
    usable = reliable_checkpoint(usable_vectors(vectors, key, vector, label))
    distinct = reliable_checkpoint(usable.filter("copy is not null").groupBy("label", "copy").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    nodes, named = number_vectors(distinct)
    n = distinct.count()
    partitions = max(1, min(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n // BLOCK)))
    blocks = reliable_checkpoint(cut_blocks(
        grid_cells(nodes, principal_axes(nodes), epsilon), max(BLOCK, -(-n // MAX_BLOCKS)), partitions))
    links = reliable_checkpoint(link_blocks(blocks, cosine, epsilon))
    linked = (nodes.select("label", "copy", F.col("vec_id").alias("node"), "copies")
              .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(components(links), "node", "left")
              .select("label", "copy", "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("root", "node").alias("component_id")))
    if named is not None:
        linked = look_up(linked, named, "component_id", spread_by="node").withColumn("component_id", F.col("name"))
    linked = linked.drop("node", "name")
    return usable.select("vec_id", "label", "copy").join(linked, ["label", "copy"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def embedding_near_duplicates(spark, folder: str) -> DataFrame:
    """Groups of near-duplicate vectors among all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(table_path(folder, "embeddings")))
