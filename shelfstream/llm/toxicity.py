"""Severity of toxic language by cumulative-link ordinal regression on sparse word features.

Severity grades are ordered: 0 clean, 1 toxic, 2 severe.  One set of word weights
scores a text, and ordered thresholds turn the score into the probability of
reaching each grade.  The sum of these probabilities is the expected severity.
Features are the different words of a text and, for longer words, their first
six bytes, which inflected and compound forms share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.pieces import free_encoders
from shelfstream.llm.words import words_of
from shelfstream.llm.workers import releasing
from shelfstream.session import reliable_checkpoint
from shelfstream.sources.tables import table_path

#: Labelled documents to learn from.  They also bound the words that are weighed.
SAMPLE = 20_000
#: Chi-square with one degree of freedom that a word's link with toxic texts must reach; chance gives one in 10^6.
MIN_CHI2 = 24.0


def features_of(text: str | None) -> set[bytes]:
    """The different words of a text and the stems (marked by ``*``) of those over six bytes."""
    words = set(words_of(text))
    return words | {word[:6] + b"*" for word in words if len(word) > 6}


def sigmoid(x):
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class SeverityModel:
    """``weights`` by feature; ``thresholds`` ascend, one for each grade above 0."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def reach(self, text: str | None) -> np.ndarray:
        """Probability of each grade above 0 or a higher one."""
        score = sum(self.weights[w] for w in self.weights.keys() & features_of(text))
        return sigmoid(score - self.thresholds)


def fit_grades(rows: list[np.ndarray], grades: np.ndarray, n_features: int,
               steps: int = 400, ridge: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that make the observed grades likely (Adam on the mean negative log-likelihood)."""
    top = int(grades.max())
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    features = np.concatenate(rows).astype(np.int64)
    share = np.clip([(grades >= k).mean() for k in range(1, top + 1)], 1e-6, 1 - 1e-6)
    start = -np.log(share / (1 - share))
    # Thresholds stay in order because all but the first are given by the log of their distance.
    params = np.concatenate([np.zeros(n_features), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, gaps = params[:n_features], np.exp(params[n_features + 1:])
        thresholds = params[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(of, weights[features], len(rows))
        reach = np.column_stack([np.ones(len(rows)), sigmoid(score[:, None] - thresholds), np.zeros(len(rows))])
        slope = reach * (1 - reach)
        at = np.arange(len(rows))
        chance = np.maximum(reach[at, grades] - reach[at, grades + 1], 1e-12)
        by_score = (slope[at, grades] - slope[at, grades + 1]) / chance
        by_threshold = np.zeros((len(rows), top + 2))
        by_threshold[at, grades] -= slope[at, grades] / chance
        by_threshold[at, grades + 1] += slope[at, grades + 1] / chance
        pull = by_threshold[:, 1:-1].sum(0)
        later = np.cumsum(pull[::-1])[::-1]
        gradient = -np.concatenate([np.bincount(features, by_score[of], n_features), later[:1], later[1:] * gaps]) / len(rows)
        gradient[:n_features] += ridge * weights
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        params = params - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return params[:n_features], params[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(params[n_features + 1:]))])


def learn_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                   doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> SeverityModel | None:
    """Fit the model on up to ``sample`` labelled documents, chosen by a hash of their ids.

    Labels say whether a document is toxic (1) or not (0).  Toxic ones are graded
    by how many different words they hold that mark toxic texts: more than the
    median is severe.  Returns None when the labelled documents aren't of both kinds.
    """
    chosen = (labels.filter(F.col(toxic).isin(0, 1) & F.col(doc_id).isNotNull())
              .select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")

    def read_features(batches):
        for batch in batches:
            words = [sorted(features_of(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.binary()))], ["toxic", "words"])

    read = reliable_checkpoint(texts.select("toxic", "text").mapInArrow(releasing(read_features), "toxic int, words array<binary>"))
    n = {r.toxic: r.n for r in read.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2:
        return None
    by_word = read.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("a"), F.count("*").alias("df")).filter("df >= 5")
    total = n[0] + n[1]
    lean = F.col("a") * total - F.col("df") * n[1]
    chi2 = lean.cast("double")**2 * total / (F.col("df").cast("double") * (total - F.col("df") + 0.5) * n[0] * n[1])
    words = (by_word.select("word", (lean > 0).alias("marks"), chi2.alias("chi2")).filter(F.col("chi2") >= MIN_CHI2)
             .orderBy(F.desc("chi2"), "word").collect())
    number = {bytes(r.word): i for i, r in enumerate(words)}
    marks = np.array([r.marks for r in words], bool)

    def known_words(batches):
        for batch in batches:
            found = [[number[w] for w in row if w in number] for row in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["toxic", "words"])

    rows = read.mapInArrow(known_words, "toxic int, words array<int>").collect()  # `sample` rows
    features = [np.array(r.words, np.int64) for r in rows]
    labelled = np.array([r.toxic for r in rows])
    marked = np.array([marks[f].sum() for f in features])
    severe = marked > np.median(marked[labelled == 1])
    weights, thresholds = fit_grades(features, labelled * (1 + severe), len(number))
    return SeverityModel(dict(zip(number, weights.tolist(), strict=True)), thresholds)


def grade(docs: DataFrame, model: SeverityModel | None, text: str = "text") -> DataFrame:
    """Per row of ``docs``: document (all its columns), severity (expected grade) and toxic (more likely than not).

    Texts that are null or hold no known word get the severity of such texts in
    the sample.  Without a model everything is clean.
    """
    document = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"))
    if model is None:
        return document.select("document", F.lit(0.0).alias("severity"), F.lit(False).alias("toxic"))
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # words of the sample that passed the test

    def judge(batches):
        free_encoders()
        model = SeverityModel(**shared.value)
        for batch in batches:
            reach = [model.reach(t) for t in pa.compute.struct_field(batch.column(0), text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([float(r.sum()) for r in reach], pa.float64()),
                 pa.array([bool(r[0] >= 0.5) for r in reach], pa.bool_())], ["document", "severity", "toxic"])

    return document.mapInArrow(releasing(judge), f"document {document.schema['document'].dataType.simpleString()}, severity double, toxic boolean")


def graded_documents(spark, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    model = learn_severity(docs, spark.read.parquet(table_path(folder, "labels")))
    return grade(docs, model).select("document.doc_id", "severity", "toxic")
