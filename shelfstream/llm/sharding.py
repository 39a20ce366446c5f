"""Even, stable placement of documents on shards through a lookup table.

Each shard walks the slots of a prime-sized table in an order of its own, and
the shards take turns claiming the next slot that is still free.  A document's
hash picks a slot, and the slot's owner is its shard.  Shards get equally many
slots to within one, and adding or removing a shard moves few other documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfstream.sources.tables import table_path

#: A prime; well over a hundred times the number of shards keeps placement even.
SLOTS = 65_537


def claim_slots(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The number of the owning shard for each slot; ``slots`` is prime and at least the number of shards."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct names, at least one and at most as many as slots")
    orders = [(xxh64_intdigest(name, 1) % slots + np.arange(slots) * (xxh64_intdigest(name, 2) % (slots - 1) + 1)) % slots
              for name in shards]
    orders = [order.tolist() for order in orders]
    owner, reached, claimed = [-1] * slots, [0] * len(shards), 0
    while claimed < slots:
        for shard in range(min(len(shards), slots - claimed)):
            at = reached[shard]
            while owner[orders[shard][at]] >= 0:
                at += 1
            owner[orders[shard][at]], reached[shard] = shard, at + 1
            claimed += 1
    return np.array(owner)


def place(docs: DataFrame, shards: list[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row of ``docs``; columns of these names are replaced.

    The table has ``slots`` rows of a few bytes and is broadcast.  Equal keys,
    and all rows without a key, share a shard.
    """
    names = [shards[i] for i in claim_slots(shards, slots)]
    table = docs.sparkSession.createDataFrame(list(enumerate(names)), "slot int, shard string")
    slotted = docs.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    kept = [c for c in slotted.columns if c != "slot"]
    return slotted.join(F.broadcast(table), "slot").select(*kept, "slot", "shard")


def write_shards(docs: DataFrame, shards: list[str], path: str, files_per_shard: int = 1, key: str = "doc_id") -> None:
    """Write each shard's documents to a folder of its own under ``path``, in ``files_per_shard`` files or fewer."""
    placed = place(docs, shards, key)
    spread = F.pmod(F.xxhash64(key, F.lit("file")), F.lit(files_per_shard))
    placed.repartition(len(shards) * files_per_shard, "shard", spread).write.partitionBy("shard").parquet(path)


def sharded_documents(spark, folder: str, shards: int = 64) -> DataFrame:
    """Every document with the shard that holds it."""
    return place(spark.read.parquet(table_path(folder, "documents")), [f"shard-{i:05d}" for i in range(shards)])
