"""Ranked search against a loop over all documents; texts are made up for the test."""

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from shelfstream.llm import lexical_search
from shelfstream.llm.lexical_search import documents_for_benchmark_items, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_loop(docs, items, k=10):
    found = [(i, terms(t)) for i, t in docs]
    found = [(i, t) for i, t in found if t]
    n_docs, n_words = len(found), sum(len(t) for _, t in found)
    out = []
    for item, text in items:
        scores = {}
        for term in set(terms(text)):
            df = sum(term in t for _, t in found)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for place, (_, t) in enumerate(found):
                if tf := t.count(term):
                    m = 10 + 90 * len(t) * n_docs // n_words
                    scores[place] = scores.get(place, 0) + weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, found[p][0]) for p, s in scores.items() if s > 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


ITEMS = [(1, "same words again"), (2, "Lines of TEXT, of tabs"), (3, None), (4, "!!"), (5, "word"), (6, "漢字かな交じり文 é 12")]


@pytest.mark.parametrize("segment_words", [5, 2_000_000])
def test_odd_texts(spark, odd_docs, monkeypatch, segment_words):
    monkeypatch.setattr(lexical_search, "SEGMENT_WORDS", segment_words)
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = sorted(tuple(r) for r in rank_documents(odd_docs, items, k=3).collect())
    assert found == by_loop([(r.doc_id, r.text) for r in odd_docs.collect()], ITEMS, k=3)
    assert {r[0] for r in found} == {1, 2, 5, 6}


def test_query_blocks_rows_without_ids_and_empty_tables(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 10)
    items = spark.createDataFrame([*ITEMS, (5, "end"), (None, "two")], "item_id int, text string")
    docs = odd_docs.unionAll(odd_docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    found = sorted((tuple(r) for r in rank_documents(docs, items).collect()), key=str)
    joined = [*(i for i in ITEMS if i[0] != 5), (5, "word end")]
    texts = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert found == sorted(by_loop(texts, joined) + by_loop(texts, [(None, "two")]), key=str)
    assert rank_documents(no_docs, items).count() == 0
    assert rank_documents(odd_docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_all_documents_for_all_items(spark, data_root, size):
    folder = os.path.join(data_root, size)
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    found = sorted(tuple(r) for r in documents_for_benchmark_items(spark, folder).collect())
    assert found == by_loop([(r.doc_id, r.text) for r in docs], [(r.item_id, r.text) for r in items])
