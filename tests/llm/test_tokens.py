from array import array

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfstream.llm.pieces import PieceTokenizer, TextEncoder
from shelfstream.llm.token_counts import count_tokens, documents_over_token_limit, frequent_pieces
from shelfstream.llm.token_files import pack_words, read_token_files, unpack_words, write_token_files

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def whole(path):
    encode = Tokenizer.from_file(path).encode
    return lambda text: encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_pieces_give_the_ids_of_the_whole_text(tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    encoder, expected = TextEncoder(PieceTokenizer(path)), whole(path)

    @settings(max_examples=600, deadline=None)
    @given(st.text(st.sampled_from("ab'sT1. ,\n\t\r\x0b\x1c\x1f\x85\xa0 ᠎ ​ 　﻿é́漢|<>Σ"), max_size=30))
    def check(text):
        assert b"".join(encoder(text)) == array("I", expected(text)).tobytes()

    check()
    lines = "Ça va,bien!\nêtre.Ok\n\nDon't,x1 y2.\n- ΑΣ.Α ɏ=<\u0338 " + "a.b\n" * 3000
    assert b"".join(encoder(lines)) == array("I", expected(lines)).tobytes()
    words = " ".join(f"{a}{b}" for a in ("Ça", "x1", "<|endoftext|>", "漢", "é\u0301", "İ", "...") for b in ("", "s", ",", "\n", "\nŽ", "-é")) * 2
    assert b"".join(encoder(words)) == array("I", expected(words)).tobytes()
    special = "a<|endoftext|>\n<|endoftext|>b <|endoftext|> b<|endoftext|>  <|startoftext|>c"
    assert b"".join(encoder(special)) == array("I", expected(special)).tobytes()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=300))
def test_words_round_trip(values):
    ids = np.array(values, np.uint64)
    assert np.array_equal(unpack_words(pack_words(ids), len(ids)), ids)


def test_small_ids_share_words():
    assert len(pack_words(np.ones(600, np.uint64))) == 10
    assert len(pack_words(np.full(600, 40_000, np.uint64))) == 200


def test_token_files_round_trip(spark, odd_docs, tokenizer_dir, tmp_path):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    write_token_files(odd_docs, path, str(tmp_path / "ids"), 2, partitions=3)
    got = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    encode, start = whole(path), 0
    rows = sorted(odd_docs.collect(), key=lambda r: r.doc_id)
    assert len(got) == len(rows)
    for row, doc in zip(got, rows, strict=True):
        ids = array("I", [*encode(doc.text), 2])
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc.doc_id, start, len(ids), ids.tobytes())
        start += len(ids)


def test_token_files_of_no_documents(spark, no_docs, tokenizer_dir, tmp_path):
    write_token_files(no_docs, f"{tokenizer_dir}/word_bpe_49k.json", str(tmp_path / "ids"), 2)
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0


def test_counts_match_the_library(odd_docs, no_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    encode = whole(path)
    got = sorted(tuple(r) for r in count_tokens(odd_docs, path).collect())
    assert got == sorted((d.doc_id, len((d.text or "").encode()), len(encode(d.text))) for d in odd_docs.collect())
    assert count_tokens(no_docs, path).count() == 0


def test_counts_need_no_shuffle_and_no_sample(odd_docs, no_docs, tokenizer_dir, monkeypatch):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    assert frequent_pieces(odd_docs)[0] == "word"
    assert frequent_pieces(no_docs) == []
    counted = count_tokens(odd_docs, path)
    expected = sorted(tuple(r) for r in counted.collect())
    narrow = count_tokens(odd_docs.sparkSession.createDataFrame(odd_docs.collect(), odd_docs.schema), path)
    assert "Exchange" not in narrow._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr("shelfstream.llm.token_counts.frequent_pieces", lambda *_: ["word", "of a kind never met"])
    assert sorted(tuple(r) for r in count_tokens(odd_docs, path).collect()) == expected


def test_counts_of_a_sentencepiece_model(odd_docs, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor

    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    encode = SentencePieceProcessor(model_file=path).encode
    got = sorted(tuple(r)[::2] for r in count_tokens(odd_docs, path).collect())
    assert got == sorted((d.doc_id, len(encode(d.text or ""))) for d in odd_docs.collect())


def test_all_documents_are_counted(spark, sf0001, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    encode = whole(path)
    expected = {r.doc_id: len(encode(r.text)) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = documents_over_token_limit(spark, sf0001, path).collect()
    assert {r.doc_id: r.n_tokens for r in got} == expected
    assert all(r.over_limit == (r.n_tokens > 1024) for r in got)
