import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_the_columns_and_drop_only_what_they_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        assert 0.8 * before < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == before


def test_the_whole_run_packs_documents_into_full_sequences(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sequences.filter("used != end or used > 2048").isEmpty()
    assert 0 < packed.select("doc_id").distinct().count() < spark.read.parquet(f"{sf0001}/documents.parquet").count()


def test_stages_take_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    some = docs.limit(60)
    rows = some.unionByName(some.limit(9)).unionByName(some.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, rows, odd).count() > 0
        assert stage(spark, rows.limit(0), odd).count() == 0


def test_one_row_of_each_group_stays(spark, sf0001):
    text = "some words that stand here and once more over there"
    rows = [(3, text, "x"), (1, text, "x"), (1, text, "x"), (2, "something else entirely is written in this one", "x"), (None, text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, sf0001)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "None"]
