import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfstream.llm import repeats
from shelfstream.llm.repeats import PrefixHashes, covered_bytes, remove_repeats, repeated_spans, sort_suffixes, without_spans


def plain_cover(texts, length):
    """Which bytes of each text lie in a string of ``length`` bytes that starts earlier."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = True
            seen.add(data[at:at + length])
        out.append(gone)
    return out


def check(docs, length):
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    expected = {r.doc_id: gone.tolist() for r, gone in zip(rows, plain_cover([r.text for r in rows], length), strict=True)}
    got = {r.document.doc_id: covered_bytes(len((r.document.text or "").encode()), r.spans).tolist()
           for r in repeated_spans(docs, length).collect()}
    assert got == expected
    return sum(map(sum, got.values()))


@settings(max_examples=60, deadline=None)
@given(st.binary(min_size=30, max_size=300).map(lambda b: bytes(x % 2 for x in b)))
def test_suffixes_are_sorted(data):
    codes = np.frombuffer(data, np.uint8)
    starts = np.arange(len(codes) - 19)
    order = sort_suffixes(codes, PrefixHashes(codes), starts, 20)
    assert order.tolist() == sorted(starts.tolist(), key=lambda s: (data[s:s + 20], s))


@pytest.mark.parametrize("chunk", [300, 2_000_000])
@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnop é"])
def test_repeats_match_a_plain_search(spark, monkeypatch, chunk, letters):
    monkeypatch.setattr(repeats.read_chunks, "__defaults__", (chunk,))
    rng = np.random.default_rng(len(letters))
    passages = ["".join(rng.choice(list(letters), n)) for n in rng.integers(20, 90, 12)]
    texts = ["".join(rng.choice(passages) if rng.random() < 0.6 else "".join(rng.choice(list(letters), 25))
                     for _ in range(rng.integers(0, 9))) for _ in range(80)]
    texts += [texts[0]] * 20 + ["a" * 200, None, ""]
    docs = spark.createDataFrame([(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts, strict=True)],
                                 "doc_id long, text string").repartition(5)
    assert check(docs, 40) > 1000


def test_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    check(docs, 40)
    cut = remove_repeats(docs.unionByName(docs.limit(1).selectExpr("cast(null as long) doc_id", "text", "shard", "bits")), 40)
    assert cut.columns == docs.columns and cut.count() == docs.count() + 1
    assert remove_repeats(no_docs).count() == 0


def test_rows_with_one_id_keep_their_text(spark):
    rng = np.random.default_rng(3)
    passage, other = ("".join(rng.choice(list("abcdefgh"), 60)) for _ in range(2))
    rows = [(5, passage), (5, passage), (7, other), (7, other + "longer"), (9, "new " + passage)]
    found = sorted(tuple(r) for r in remove_repeats(spark.createDataFrame(rows, "doc_id int, text string").repartition(3), 40).collect())
    assert found[:2] == rows[:2] and found[4] == (9, "new ")
    # Of two different texts with one id, the common passage stays in one.
    assert sorted(len(text) for _, text in found[2:4]) in ([0, 66], [6, 60])


def test_characters_are_never_split():
    assert without_spans("aéb", [{"start": 0, "size": 2}]) == "éb"
    assert without_spans("aéb", [{"start": 1, "size": 2}]) == "ab"
    assert without_spans(None, None) is None
