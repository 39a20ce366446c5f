import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfstream.llm.sharding import claim_slots, place, sharded_documents, write_shards


def test_slots_are_shared_evenly():
    owners = np.bincount(claim_slots([f"s{i}" for i in range(7)], 1009))
    assert owners.max() - owners.min() <= 1


def test_losing_a_shard_moves_few_other_slots():
    names = [f"s{i}" for i in range(10)]
    before, after = claim_slots(names, 10_007), claim_slots(names[:-1], 10_007)
    assert (before != after)[before != 9].mean() < 0.1


@pytest.mark.parametrize("names", [[], ["a", "a"], ["a", "b", "c", "d"]])
def test_bad_shards_are_refused(names):
    with pytest.raises(ValueError):
        claim_slots(names, 3)


def test_every_row_is_placed(spark, odd_docs, no_docs):
    rows = odd_docs.unionByName(odd_docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    placed = place(rows, ["a", "b", "c"])
    assert placed.count() == rows.count()
    assert set(r.shard for r in placed.collect()) <= {"a", "b", "c"}
    assert placed.groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0
    assert place(no_docs, ["a"]).count() == 0


def test_documents_spread_evenly(spark, sf001):
    keys = place(spark.range(100_000), [f"s{i}" for i in range(4)], "id")
    sizes = [r["count"] for r in keys.groupBy("shard").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.05 * min(sizes)
    assert sharded_documents(spark, sf001).count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_written_shards_hold_all_rows(spark, odd_docs, tmp_path):
    write_shards(odd_docs, ["a", "b"], str(tmp_path / "out"), 2)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == odd_docs.count()
