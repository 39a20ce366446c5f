"""Personal data by form against Python's regular expressions, and by context; all identifiers are made up for the test."""

import hashlib
import os
import re

import pytest

from shelfstream.llm.personal_data import documents_with_personal_data, find_personal_data

FORMS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * v, 10)) for v in values[1::2]]) % 10 == 0


def by_form(text):
    found = []
    for kind, form in enumerate(FORMS):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


TEXTS = [
    None, "", "no data", "a@b.c", "a@b.c%d@e.f g@h", "🙂é x.y+z@mail-1.example.org. <a@b..c>", "a@b@c.d@e.f.", "@a.b a@.b",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0255 1.2.3", "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111x",
    "+1 (743) 555-3824, +12 +1 2 3 4 5 6 7 8 9) +49 30 1234567890123456 ++41791234567", "+4111111111111111", "00000000000000 000000000000",
    "x" * 3_000, "1" * 3_000, "a." * 1_500 + "@b", "1-" * 1_500, "a@" + "b." * 1_500 + "c", "+1" + " " * 3_000, "1." * 1_500,
]


def test_usual_forms(spark):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate([*TEXTS, TEXTS[4]])], "doc_id long, text string, base int, mentions string")
    found = {r.doc_id: [tuple(s) for s in r.base] for r in find_personal_data(docs.repartition(3)).collect()}
    assert found == {i: by_form(t) for i, t in enumerate([*TEXTS, TEXTS[4]])}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_identifiers_without_the_usual_form_are_found_by_the_words_before_them(spark):
    texts = [f"Some words. Call me: +1 (700) 555-01{i:02} or not" for i in range(20)]
    texts += [f"number {i} Write to mail name{i}@example.com soon" for i in range(20)]
    unseen = ["Any time, call me: (700) 555-0199.", "You can write to mail some.one at example dot org now", "mobile 7005550199, mobile 7005550188"]
    texts += unseen + ["Call me", "The total was 7005550177 and the sum 7005550166", "Order 70055501555 of the day"] * 5
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    learned = {(texts[r.doc_id][s.start:s.end], s.kind) for r in found.collect() for s in r.learned}
    assert learned == {("(700) 555-0199", 3), ("some.one at example dot org", 0), ("7005550199", 3)}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_all_documents(spark, data_root, size):
    folder = os.path.join(data_root, size)
    names = ("email", "ip", "card", "phone")
    want = []
    for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        spans = by_form(row.text)
        joined = ",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans)
        want.append((row.doc_id, *(sum(s[1] == k for s in spans) for k in range(4)), hashlib.sha256(joined.encode()).hexdigest()))
    found = documents_with_personal_data(spark, folder).collect()
    assert sorted(tuple(r)[:6] for r in found) == sorted(want)
    assert sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in found) > 20
