"""From raw documents to packed training sequences, one filter after the other.

Toxic documents go, one document of each group of near copies stays, passages
that stand earlier in the corpus are cut out, documents that hold benchmark
passages go, and the rest is packed.  Every stage but the last returns the
columns of ``documents``; :func:`run` writes each result and reads it again, so
that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstream.llm import decontamination, packing, repeats, simhash, toxicity
from shelfstream.llm.pieces import tokenizer_path
from shelfstream.session import scratch_path
from shelfstream.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, as learned from the labelled ones."""
    model = toxicity.learn_severity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return toxicity.grade(docs, model).filter("not toxic").select("document.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; of repeated rows with its id, the first in column order.

    Rows without an id all stay.
    """
    groups = simhash.near_duplicates(docs.select("doc_id", "text"))
    later = groups.filter("component_id < doc_id").select("doc_id").distinct()
    repeated = docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id")
    first = (docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
             .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return docs.join(repeated, "doc_id", "left_anti").unionByName(first).join(later, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 100 bytes or more that stand earlier in the corpus."""
    cut = repeats.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.find_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return found.filter(F.size("hits") == 0).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces with their places in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
