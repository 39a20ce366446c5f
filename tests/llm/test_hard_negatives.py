"""Hard negatives against a loop over all pairs; vectors are made up for the test."""

import math
import os
import random

import pytest

from shelfstream.llm import hard_negatives
from shelfstream.llm.hard_negatives import embedding_hard_negatives, mine_negatives


def by_loop(rows, every=50, scale=256):
    usable = sorted({(i, label, tuple(math.floor(scale * x) for x in v)) for i, label, v in rows
                     if label is not None and v and None not in v and all(map(math.isfinite, v))})
    out = []
    for anchor in sorted({i for i, _, _ in usable if i % every == 0}):
        _, own, vector = next(r for r in usable if r[0] == anchor)
        scored = sorted({(-sum(a * b for a, b in zip(vector, v)), i, label == own) for i, label, v in usable
                         if i != anchor and len(v) == len(vector)})
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            near = [(s, i) for s, i, same in scored if not same and -50 * score <= -100 * s <= -95 * score][:3]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(out)


def made_up(n, width, seed):
    """Clusters of vectors of very different length, with copies, ties, zeros and unusable rows."""
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = []
    for i in range(n):
        size, centre = rnd.choice([0.1, 1, 1, 9]), rnd.choice(centres)
        rows.append((i, rnd.choice([0, 1, 2, None]) if i % 3 else 1, [size * (c + rnd.gauss(0, 0.4)) for c in centre]))
        if i % 20 == 0:
            rows[-1] = (i, rows[-1][1], list(rows[i // 2][2] or []))
    odd = [[0.0] * width, None, [], [math.nan] * width, [None] * width, [math.inf] * width, [1.0] * (width + 1), [2.0] * (width + 1)]
    return rows + [(n + i, 1, v) for i, v in enumerate(odd)] + [rows[7], rows[8], (50, 2, [0.5] * width)]


@pytest.mark.parametrize(("bucket", "held", "anchor_bytes"), [(16, 50, 300), (4096, 65_536, 16_000_000)])
def test_made_up_vectors(spark, monkeypatch, bucket, held, anchor_bytes):
    monkeypatch.setattr(hard_negatives, "BUCKET", bucket)
    monkeypatch.setattr(hard_negatives, "HELD", held)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", anchor_bytes)
    rows = made_up(220, 6, seed=4)
    vectors = spark.createDataFrame([(i, "x", label, v) for i, label, v in rows], "vec_id long, score string, label int, embedding array<double>")
    found = sorted(tuple(r) for r in mine_negatives(vectors.repartition(3)).collect())
    assert found == by_loop(rows)
    assert found
    assert mine_negatives(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_all_embeddings(spark, data_root, size):
    folder = os.path.join(data_root, size)
    rows = [(r.vec_id, r.label if r.label is None or r.vec_id % 7 else (r.label + 1) % 10, r.embedding)
            for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert sorted(tuple(r) for r in embedding_hard_negatives(spark, folder).collect()) == by_loop(rows)
