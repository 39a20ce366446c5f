import os

import pytest

#: Made-up texts with what texts can hold: nulls, nothing, odd white space, marks, special strings, very long ones.
ODD_TEXTS = [
    None, "", " ", "  two  spaces ", "\n\nlines\n of\ttabs ", "a b  c  d", "é e ́x", "don't we'll 12 345",
    "<|endoftext|> in <|endoftext|>text<|startoftext|>", "ÄÖÜ ßtraße ΑΣ ΑΣ.", "漢字かな交じり文", "🙂 👍🏽 ok", "\x00\x1c a\x1f b\x85c",
    "same words again", "same words again", "SAME words\tagain", "word " * 3000, "x" * 5000, "end ",
]


@pytest.fixture
def odd_docs(spark):
    """Documents with clashing extra columns, the same row twice, and ids out of order."""
    rows = [(len(ODD_TEXTS) - i, t, "n", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, shard string, bits int").repartition(3)


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
