"""Connected components of a graph given as links, without gathering the graph anywhere.

Each round sends all links of a node to one task, which merges what it holds
into trees of depth one (node -> smallest node), and then points every node past
its root to that root's own root.  A node brings at most one link from each task
of the round before, so that a node with very many neighbours stays small.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.session import reliable_checkpoint

#: Into how many shares the rows of one key are divided when they are joined.
SHARES = 256


def trees(pairs) -> dict:
    """Node -> smallest node of its component, for every node of ``pairs`` that isn't that smallest node."""
    parent: dict = {}

    def root(node):
        top = node
        while (above := parent.get(top, top)) != top:
            top = above
        while node != top:
            node, parent[node] = parent.get(node, node), top
        return top

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {node: root(node) for node in list(parent)}


def merge_links(links: DataFrame) -> DataFrame:
    """Within each partition, replace links (node, root) by the fewest that connect the same nodes."""
    def merge(batches):
        found = trees(pair for batch in batches
                      for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())], ["node", "root"])

    return links.select("node", "root").mapInArrow(merge, "node long, root long")


def look_up(rows: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``rows.join(table, key, "left")`` for a ``key`` that very many rows may share.

    ``table`` has one row per key.  Each key is first joined once for every
    share of its rows, and each share then meets its own copy, so that no task
    gets all rows of a key.
    """
    shared = rows.withColumn("_share", F.pmod(F.xxhash64(spread_by), F.lit(SHARES)))
    answers = shared.select(key, "_share").distinct().join(table, key, "left")
    return shared.join(answers, [key, "_share"]).drop("_share")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node whose component has a smaller node; ``root`` is the smallest.

    ``links`` has long columns ``node`` and ``root`` in any order and may repeat.
    Nodes that are the smallest of their component, or have no link, get no row.
    """
    links, before = merge_links(links), None
    while True:
        merged = reliable_checkpoint(merge_links(links.repartition("node")))
        state = merged.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")).alias("h")).first()
        if state.n == 0 or state == before:
            return merged
        before = state
        above = merged.groupBy(F.col("node").alias("root")).agg(F.min(merged["root"]).alias("above"))
        # A root's own links stay, as it is also a node, so that passing it loses no connection.
        links = look_up(merged, above, "root", spread_by="node").select("node", F.coalesce("above", "root").alias("root"))
