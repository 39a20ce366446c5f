import numpy as np

from shelfstream.llm import embedding_dedup
from shelfstream.llm.components import trees
from shelfstream.llm.embedding_dedup import embedding_near_duplicates, near_duplicate_vectors


def check(frame):
    rows = frame.collect()
    usable = [(r.vec_id, r.label, np.array(r.embedding, float)) for r in rows
              if r.embedding and r.label is not None and None not in r.embedding]
    usable = [(i, l, v / np.linalg.norm(v)) for i, l, v in usable if np.isfinite(v).all() and v.any()]
    pairs = [(a, b) for a, l, v in usable for b, m, w in usable if a < b and l == m and len(v) == len(w) and v @ w >= 0.93]
    found = trees(pairs)
    links = {}
    for pair in pairs:
        for i in pair:
            links[i] = links.get(i, 0) + 1
    expected = sorted((r.vec_id, links.get(r.vec_id, 0), found.get(r.vec_id, r.vec_id)) for r in rows)
    assert sorted(tuple(r)[:3] for r in near_duplicate_vectors(frame).collect()) == expected
    return len(pairs)


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 12))
    vectors = [(c + 0.12 * rng.normal(size=12)).tolist() for c in centres[rng.integers(0, 40, 300)]]
    vectors += [vectors[0]] * 40 + [[-x for x in vectors[1]], [2 * x for x in vectors[1]]]
    vectors += [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None, *vectors[0][1:]], vectors[0][:5], vectors[0][:5]]
    rows = [(int(i), v, int(rng.integers(0, 3)) if n % 50 else None) for n, (i, v) in enumerate(zip(rng.permutation(len(vectors)), vectors, strict=True))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    assert check(frame) > 500
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_vectors_with_one_id_have_a_row_each(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.1], 0), (2, [1.0, 0.1], 0), (3, None, 0)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(tuple(r)[:3] for r in found) == [(1, 0, 1), (1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3)]


def test_all_embeddings(spark, sf0001):
    assert embedding_near_duplicates(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
