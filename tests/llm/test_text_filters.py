import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfstream.llm import decontamination, url_filter
from shelfstream.llm.decontamination import find_passages
from shelfstream.llm.toxicity import fit_grades, grade, graded_documents, learn_severity
from shelfstream.llm.url_filter import RULES, judge_urls

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def check_passages(docs, items):
    windows = {}
    for item in items.collect():
        own = words(item.text)
        for at in range(len(own) - min(10, len(own)) + 1 if own else 0):
            windows.setdefault(tuple(own[at:at + 10]), set()).add(item.item_id)
    for row in find_passages(docs, items).collect():
        own, hits, found = words(row.document.text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if match := windows.get(tuple(own[at:at + size])):
                    hits.update(range(at, at + size))
                    found |= match
        assert (row.n_words, row.hits, sorted(row["items"])) == (len(own), sorted(hits), sorted(found - {None}))


def test_passages_match_a_plain_search(spark, odd_docs, no_docs, monkeypatch):
    rng = np.random.default_rng(1)
    vocabulary = ["The", "a", "of", "über", "x1"]
    texts = [" ".join(rng.choice(vocabulary, n)) for n in rng.integers(0, 60, 60)]
    docs = odd_docs.unionByName(spark.createDataFrame([(100 + i, t, "", 0) for i, t in enumerate(texts)], odd_docs.schema))
    items = [(i, texts[i][5:80]) for i in range(12)] + [(20, "same words"), (21, None), (22, ""), (3, texts[3]), (None, "漢字かな交じり文"), (23, "- -")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    check_passages(docs, benchmark)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 200)
    check_passages(docs, benchmark)
    assert find_passages(no_docs, benchmark).count() == 0
    assert find_passages(docs, benchmark.limit(0)).filter(F.size("hits") > 0).count() == 0


def test_ordered_grades_share_weights():
    rng = np.random.default_rng(2)
    truth = np.concatenate([[3.0, 2.0, -2.0], np.zeros(17)])
    rows = [np.flatnonzero(rng.random(20) < 0.3) for _ in range(4000)]
    score = np.array([truth[r].sum() for r in rows]) + rng.logistic(size=4000)
    weights, thresholds = fit_grades(rows, (score > 1).astype(int) + (score > 3), 20)
    assert np.abs(weights - truth).max() < 0.5
    assert np.abs(thresholds - [1, 3]).max() < 0.4


def test_held_out_toxic_documents_are_found(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic is not null")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_severity(docs, labels.filter("doc_id % 4 > 0"))
    rows = grade(docs, model).select("document.doc_id", "toxic", "severity").join(
        labels.filter("doc_id % 4 = 0").withColumnRenamed("toxic", "truth"), "doc_id").collect()
    # Texts of low quality may carry the label without any abusive word left in them.
    found = [r.toxic for r in rows if r.truth == 1 and r.quality == 1]
    false = [r.toxic for r in rows if r.truth == 0]
    assert np.mean(found) > 0.9 and np.mean(false) < 0.01


def test_grading_odd_rows(spark, odd_docs, no_docs, sf0001):
    nothing = spark.createDataFrame([], "doc_id long, toxic int")
    assert learn_severity(odd_docs, nothing) is None
    assert grade(odd_docs, None).filter("toxic or severity > 0").count() == 0
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)] + [(None, 1), (2, None)], "doc_id long, toxic int")
    model = learn_severity(odd_docs, labels)
    assert grade(odd_docs, model).count() == odd_docs.count()
    assert grade(no_docs, model).count() == 0
    assert graded_documents(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()


def test_urls(spark):
    # Made-up addresses: shops are accepted and casinos rejected by rule, others resemble one or the other.
    rng = np.random.default_rng(4)
    number = lambda: str(rng.integers(1000))
    urls = [f"http://a{number()}.good/books/novel-{number()}" for _ in range(150)]
    urls += [f"http://a{number()}.bad/casino/win-{number()}" for _ in range(150)]
    odd = [None, "", "no scheme", "x://", "HTTP://Sub.GOOD/A?b#c", "http://good?x", "a://b.bad/p#/q?r", "http://notgood/books"]
    new = ["http://a7.new/books/novel-5", "http://a7.new/casino/win-5"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*odd, *new, *urls, *urls[:3]])], "page_id long, url string")
    rows = {r.page_id: r for r in judge_urls(pages, {"good/": "allow", "bad/": "block"}).collect()}
    assert len(rows) == pages.count()
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(8)] == [
        ("", "", None), ("", "", None), ("", "", None), ("", "", None), ("sub.good", "/A", "good/"), ("good", "", None),
        ("b.bad", "/p", "bad/"), ("notgood", "/books", None)]
    assert [rows[8].verdict, rows[9].verdict] == ["allow", "block"]
    assert all(r.verdict == {"good/": "allow", "bad/": "block"}[r.rule] for r in rows.values() if r.rule)
    assert {r.verdict for r in judge_urls(pages, {"good/": "allow"}).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_longest_rule_wins(spark):
    pages = spark.createDataFrame([(0, "http://example.org/es/1"), (1, "http://w.example.org/en/12"), (2, "https://x.org/es/"),
                                   (3, "http://a.com/fr/"), (4, "http://com/de/x"), (5, "http://a.com/fr")], "page_id long, url string")
    rules = [r.rule for r in judge_urls(pages, RULES).orderBy("page_id").collect()]
    assert rules == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None]


def plain_margin(text, accept, counts):
    """The margin by counts in plain dictionaries, with one character of the text's own model taken out."""
    codes, logs = [None] * 5 + list(text.encode()), [0.0, 0.0]
    for at in range(5, len(codes)):
        for model in (0, 1):
            less, chance = int(accept is bool(model)), 1 / 256
            for order in range(6):
                context = tuple(codes[at - order:at])
                seen, hit = (max(counts[model, key] - less, 0) for key in (context, (context, codes[at])))
                chance = (hit + chance) / (seen + 1)
            logs[model] += np.log(chance)
    return (logs[1] - logs[0]) / max(len(text.encode()), 1)


def test_url_models_count_every_context_apart(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # Made-up URLs of random letters: nearly every one brings contexts that no other has.
    urls = [f"http://{''.join(rng.choice(list('abcdefghijklmnopqrstuvwxyzé'), 20))}.{end}/x"
            for end in ("good", "bad", "new") for _ in range(150)]
    pages = spark.createDataFrame(list(enumerate(urls + urls[:2])), "page_id long, url string")
    for frequent in (url_filter.FREQUENT, 100):
        monkeypatch.setattr(url_filter, "FREQUENT", frequent)
        rows = judge_urls(pages, {"good/": "allow", "bad/": "block"}).collect()
        accepts = [None if r.rule is None else r.rule == "good/" for r in rows]
        counts = Counter()
        for row, accept in zip(rows, accepts):
            codes = [None] * 5 + list((row.host + row.path).encode())
            for at in range(5, len(codes) if accept is not None else 0):
                for order in range(6):
                    context = tuple(codes[at - order:at])
                    counts.update([(int(accept), context), (int(accept), (context, codes[at]))])
        assert len(rows) == 452
        for row, accept in zip(rows, accepts):
            assert abs(row.margin - plain_margin(row.host + row.path, accept, counts)) < 1e-7
