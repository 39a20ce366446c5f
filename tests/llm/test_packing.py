from array import array

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfstream.llm import packing
from shelfstream.llm.packing import best_fit, cut_documents, fewest_bins, fill_sequences, pack, pack_documents


def fewest_by_search(sizes, capacity):
    """The true optimum for a handful of pieces, by trying every placement."""
    best = len(sizes)

    def place(at, free):
        nonlocal best
        if len(free) >= best:
            return
        if at == len(sizes):
            best = len(free)
            return
        for i in range(len(free)):
            if free[i] >= sizes[at]:
                place(at + 1, [*free[:i], free[i] - sizes[at], *free[i + 1:]])
        place(at + 1, [*free, capacity - sizes[at]])

    place(0, [])
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
def test_bound_never_exceeds_the_optimum(sizes):
    lengths = np.array(sizes)
    bound, bins = fewest_bins(lengths, 20), len(best_fit(lengths, 20)[2])
    assert bound <= fewest_by_search(sizes, 20) <= bins


def test_bound_sees_what_the_total_does_not():
    assert fewest_bins(np.full(9, 11), 20) == 9
    assert fewest_bins(np.full(9, 7), 20) == 5


def check_layout(rows, capacity):
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_documents_fill_sequences_without_gaps(odd_docs, no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    encode = Tokenizer.from_file(path).encode
    pieces = cut_documents(odd_docs, path, 512, 0, keep_ids=True).cache()
    docs = {d.doc_id: array("I", [*encode(d.text or "", add_special_tokens=False).ids, 0]).tobytes() for d in odd_docs.collect()}
    whole = {}
    for row in sorted(pieces.dropDuplicates(["doc_id", "piece"]).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert row.start * 4 == len(whole.get(row.doc_id, b"")) and (row.piece == 0 or row.length == 512)
        whole[row.doc_id] = whole.get(row.doc_id, b"") + bytes(row.ids)
    assert whole == docs
    packed = pack(pieces, 512).cache()
    assert packed.count() == pieces.count()
    check_layout(packed.collect(), 512)
    once = pieces.dropDuplicates(["doc_id", "piece"])
    filled = fill_sequences(once, pack(once, 512)).collect()
    assert sum(len(r.ids) for r in filled) == sum(map(len, docs.values()))
    assert pack_documents(no_docs, path).count() == 0


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def test_partitions_with_gaps_exchange_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 750)
    sizes = np.random.default_rng(5).integers(1, 90, 3000)
    pieces = spark.createDataFrame([(i, 0, 0, int(n), 0) for i, n in enumerate(sizes)], PIECES)
    rows = pack(pieces, 100).collect()
    assert len(rows) == 3000
    assert check_layout(rows, 100) <= fewest_bins(sizes, 100) * 1.02


def test_exchanges_only_ever_save_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 12)
    rounds = set()
    for seed in range(3):
        sizes = np.random.default_rng(seed).integers(20, 60, 150)
        pieces = spark.createDataFrame([(i, 0, 0, int(n), 0) for i, n in enumerate(sizes)], PIECES)
        rows = pack(pieces, 100).collect()
        assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(sizes.tolist()))
        packed = check_layout(rows, 100)
        with monkeypatch.context() as alone:
            alone.setattr(packing, "fewest_bins", lambda lengths, capacity: len(best_fit(lengths, capacity)[2]))
            assert packed <= check_layout(pack(pieces, 100).collect(), 100)
        rounds |= {r.sequence_id >> 48 for r in rows}
    assert len(rounds) > 1
