import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfstream.llm.components import components, trees
from shelfstream.llm.simhash import document_near_duplicates, link_fingerprints, near_duplicates


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().replace(b"\x0b", b" ").split() if w]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits, within=3):
    bits = np.array(bits, np.uint64)
    near = np.argwhere(np.triu(np.bitwise_count(bits[:, None] ^ bits) <= within, 1))
    found = trees(map(tuple, near.tolist()))
    return [found.get(i, i) for i in range(len(bits))]


def check(docs):
    rows = sorted(((d.doc_id, plain_fingerprint(d.text)) for d in docs.collect()))
    ids, bits = zip(*rows, strict=True)
    expected = sorted((i, f"{b:016x}", ids[c]) for i, b, c in zip(ids, bits, plain_components(bits), strict=True))
    assert sorted(tuple(r) for r in near_duplicates(docs).collect()) == expected


def test_odd_texts(odd_docs, no_docs):
    check(odd_docs)
    assert near_duplicates(no_docs).count() == 0


def test_all_documents(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet"))
    assert document_near_duplicates(spark, sf001).count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_every_distance_up_to_three_is_linked(spark):
    rng = np.random.default_rng(3)
    bits = list(rng.integers(0, 2**64, 60, dtype=np.uint64))
    for base in bits[:60]:
        for n in (1, 2, 3, 4):
            bits.append(base ^ np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, n, False).astype(np.uint64)))
    bits = np.unique(np.array(bits, np.uint64))
    frame = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    found = {r.node: r.root for r in components(link_fingerprints(frame)).collect()}
    signed = bits.view(np.int64).tolist()
    mine = {}
    for b in signed:
        mine.setdefault(found.get(b, b), set()).add(b)
    theirs = {}
    for b, c in zip(signed, plain_components(bits), strict=True):
        theirs.setdefault(c, set()).add(b)
    assert sorted(map(sorted, mine.values())) == sorted(map(sorted, theirs.values()))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=20))
def test_trees_point_to_the_smallest_node(pairs):
    found = trees(pairs)
    groups = [{i} for i in range(13)]
    for a, b in pairs:
        merged = groups[a] | groups[b]
        for i in merged:
            groups[i] = merged
    assert all(found.get(i, i) == min(g) for i, g in enumerate(groups))


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 500)]
    links = spark.createDataFrame([*chain, *star, (7, 7)], "node long, root long").repartition(8, F.rand(1))
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 301)}, **{1000 + i: 1000 for i in range(1, 500)}}
    assert components(links.limit(0)).count() == 0
