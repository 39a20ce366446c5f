"""Running word totals: each (line, word) is shuffled once and stored nowhere in between."""

import os
from collections import Counter

from shelfstream.operators import wordcount as wc
from shelfstream.plans import text
from shelfstream.session import checkpoint_dir


def _stored(spark) -> set[str]:
    top = checkpoint_dir(spark).removeprefix("file:")
    return {os.path.join(folder, name) for folder, _, names in os.walk(top) for name in names}


def test_running_totals_need_no_stored_copy(spark, tmp_path):
    rows = [(i, f"the w{i % 7} the w{i % 3}") for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    before = _stored(spark)
    got = text.documents_word_count_changelog(spark, str(tmp_path))
    assert {r.doc_id: r["count"] for r in got.where("word = 'the'").collect()} == {i: 2 * (i + 1) for i in range(60)}
    assert _stored(spark) == before


def test_totals_across_ranges_with_lines_that_share_an_id(spark, monkeypatch):
    monkeypatch.setattr(wc, "LINES_PER_RANGE", 2)
    lines = [(1, "a b a"), (1, "a"), (2, None), (3, "..."), (4, ""), (5, " b a"), (9, "c"), (9, "c b"), (12, "A")]
    total, want = Counter(), {}
    for at, words in [(1, "abaa"), (4, [""]), (5, ["", "b", "a"]), (9, "ccb"), (12, "a")]:
        total.update(words)
        want |= {(at, word): total[word] for word in words}
    got = wc.changelog(spark.createDataFrame(lines, "seq long, value string"), "value").collect()
    assert sorted(tuple(r) for r in got) == sorted((*key, n) for key, n in want.items())
