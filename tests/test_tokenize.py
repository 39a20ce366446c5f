"""The tokenizer follows Java's split on \\W+ after lowercasing."""

import pytest

from shelfstream.functions.tokenize import tokens

CASES = [
    ("Hello, hello world!", ["hello", "hello", "world"]),
    (" leading space", ["", "leading", "space"]),
    ("", [""]),
    ("!!!", []),
    ("it's a_b 3.14", ["it", "s", "a_b", "3", "14"]),
    ("café naïve", ["caf", "na", "ve"]),
    ("Привет мир", []),
    ("trailing!!  ", ["trailing"]),
    ("tab\tand nbsp", ["tab", "and", "nbsp"]),
    ("MiXeD CaSe", ["mixed", "case"]),
    ("emoji 🙂 here", ["emoji", "here"]),
    ("K", ["k"]),  # the Kelvin sign lowercases to an ASCII letter
    (None, None),
]


@pytest.mark.parametrize("line,expected", CASES)
def test_tokens(spark, line, expected):
    row = spark.createDataFrame([(line,)], "v string").select(tokens("v").alias("t")).first()
    assert (list(row.t) if row.t is not None else None) == expected


@pytest.mark.parametrize("line,expected", CASES)
def test_with_tokens_agrees(spark, line, expected):
    from shelfstream.functions.tokenize import with_tokens
    row = with_tokens(spark.createDataFrame([(line,)], "v string"), "v").first()
    assert (list(row.tokens) if row.tokens is not None else None) == expected
