"""Find personal data in texts: by its form, and by the words that tend to stand before it.

E-mail addresses, IP addresses, card numbers and phone numbers of the usual form
are certain.  They are the seeds of a bootstrap that finds what only looks like
one of them, such as a phone number without its country code:

1. Every mention of a number or address brings two patterns, the word before it
   and the two words before it.
2. A pattern's confidence is the share of all its places in the corpus that known
   identifiers of one kind follow.  Frequent words thus count for nothing.
3. Unknown instances that follow confident patterns become known, which may lift
   further patterns.  This repeats until no instance is added.

All of this runs inside Spark's own functions, without Python workers.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.session import reliable_checkpoint
from shelfstream.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and the conditions on where a match may begin keep each search linear in the text; they
# don't change what matches.
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_VALUE = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"

#: An address, also one that is written out ("name at host dot org"), and a number of any form.
ADDRESS = (rf"(?<!{LOCAL}){LOCAL}++(?:@|\x20?[(\[]at[)\]]\x20?|\x20at\x20)[A-Za-z0-9-]++"
           r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z0-9-]++)++")
NUMBER = r"(?<![\p{L}\p{N}])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9])++(?![\p{L}\p{N}])"
WORD = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
#: Matches that are gathered at a time.
BLOCK = 256
#: Characters before a mention in which its two words are looked for.
BEFORE = 80
#: Different instances that a pattern needs, and the least confidence of patterns.
SUPPORT, CONFIDENCE = 3, 0.5
#: Tables up to this many rows (of at most some 200 bytes) are broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 200_000


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_kind(kind: str, value: Column) -> Column:
    """Whether a match of the kind's form is valid."""
    size = F.length(digits(value))
    return {"email": F.lit(True), "ip": value.rlike(IP_VALUE), "phone": size.between(9, 15),
            "card": size.between(12, 19) & F.call_function("luhn_check", digits(value))}[kind]


def matches(text: Column, pattern: str, describe, kept: str, wanted=None) -> Column:
    """Matches of ``pattern`` in order, as structs of start and end (code points) and what ``describe(value, before)`` adds.

    The text between matches gives their places.  ``wanted(value)`` may leave some out.
    An array is copied whenever it grows, so matches are gathered in blocks first.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(f"array<struct<start:int,end:int,{kept}>>")

    def add(state, part):
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        entry = F.struct(start.alias("start"), end.alias("end"), *describe(part["value"], part["before"]))
        use = part["value"].isNotNull() & (wanted(part["value"]) if wanted else F.lit(True))
        return F.struct(end.alias("at"), F.when(use, F.array_append(state["found"], entry)).otherwise(state["found"]).alias("found"))

    def join(state, block):
        moved = F.transform(block["found"], lambda m: m.withField("start", m["start"] + state["at"]).withField("end", m["end"] + state["at"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.array_append(state["found"], moved).alias("found"))

    def blocks(parts):
        starts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK))
        empty = F.struct(F.lit(0).alias("at"), none.alias("found"))
        return F.transform(starts, lambda first: F.aggregate(F.slice(parts, first, F.lit(BLOCK)), empty, add))

    parts = F.zip_with(F.split(text, pattern), found, lambda before, value: F.struct(before.alias("before"), value.alias("value")))
    gathered = F.element_at(F.transform(F.array(parts), blocks), 1)  # the lambda keeps the parts from being computed for every block
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<struct<start:int,end:int,{kept}>>>").alias("found"))
    return F.when(F.size(found) > 0, F.aggregate(gathered, empty, join, lambda state: F.flatten(state["found"]))).otherwise(none)


def base_spans(text: Column) -> Column:
    """All identifiers of the usual forms: an array of (start, kind, end), kind as a place in KINDS, in this order."""
    found = [F.transform(matches(text, form, lambda value, before: [F.lit(kind).alias("kind")], "kind:int", lambda v, name=KINDS[kind]: is_kind(name, v)),
                         lambda m: F.struct(m["start"], m["kind"], m["end"]))
             for kind, form in enumerate((EMAIL, IP, CARD, PHONE))]
    return F.array_sort(F.concat(*found))


def mentions(text: Column) -> Column:
    """Everything that looks like an address or number: start, end, instance, kind (null if unknown) and patterns."""
    def describe(value, before):
        kind = F.when(value.contains("@"), 0)
        for number, (name, form) in enumerate(zip(KINDS[1:], (IP, CARD, PHONE), strict=True), 1):
            kind = kind.when(value.rlike(f"^(?:{form})$") & is_kind(name, value), number)
        words = F.regexp_extract_all(F.lower(F.right(before, F.lit(BEFORE))), F.lit(WORD), F.lit(0))
        last, second = F.try_element_at(words, F.lit(-1)), F.try_element_at(words, F.lit(-2))
        return [F.lower(F.regexp_replace(value, r"[^\p{L}0-9@]", "")).alias("instance"), kind.alias("kind"),
                F.array_compact(F.array(last, F.concat_ws(" ", second, last))).alias("patterns")]

    def usable(value):
        return value.rlike("[A-Za-z]") | F.length(digits(value)).between(7, 19)

    return matches(text, f"{ADDRESS}|{NUMBER}", describe, "instance:string,kind:int,patterns:array<string>", usable)


def join_small(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join a stored table, by broadcast if its counted rows allow that."""
    return rows.join(F.broadcast(table) if table.count() <= BROADCAST_ROWS else table, key, how)


def pattern_places(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, places): how often each pattern stands anywhere in the texts."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    pairs = F.zip_with("words", F.expr("slice(words, 2, size(words))"), lambda a, b: F.concat(a, F.lit(" "), b))
    places = texts.select(words.alias("words")).select(F.explode(F.concat("words", pairs)).alias("pattern"))
    return join_small(places, patterns.select("pattern"), "pattern").groupBy("pattern").agg(F.count("*").alias("places"))


def learn_instances(texts: DataFrame, found: DataFrame) -> DataFrame | None:
    """(instance, kind) of unknown instances that follow confident patterns; None if there is no such pattern.

    ``found`` has :func:`mentions` of the ``texts``.
    """
    links = reliable_checkpoint(
        found.select(F.explode("mentions").alias("m")).select("m.instance", "m.kind", F.explode(F.array_distinct("m.patterns")).alias("pattern"))
        .groupBy("pattern", "instance", "kind").agg(F.count("*").alias("n")))
    # Even if all its unknown instances became known, a pattern needs enough of one kind.
    chances = [(F.count_if(F.col("kind").isNull() | (F.col("kind") == kind)) >= SUPPORT)
               & (F.sum(F.when(F.col("kind").isNull() | (F.col("kind") == kind), F.col("n"))) >= CONFIDENCE * F.sum("n")) for kind in range(len(KINDS))]
    able = reliable_checkpoint(links.groupBy("pattern").agg(
        F.sum("n").alias("n"), F.count_if(F.col("kind").isNull()).alias("unknown"), reduce(or_, chances).alias("able"))
        .filter(F.col("able") & (F.col("unknown") > 0)))
    if able.isEmpty():
        return None
    # A pattern that mostly precedes other words can never be confident.
    able = reliable_checkpoint(able.join(pattern_places(texts, able), "pattern")
                               .filter(F.col("n") >= CONFIDENCE * F.col("places")).select("pattern", "places"))
    if able.isEmpty():
        return None
    links = reliable_checkpoint(join_small(links, able, "pattern"))
    known, before = links.filter("kind is not null").select("instance", "kind").distinct(), 0
    unknown = links.filter("kind is null").drop("kind")
    while True:
        confident = (links.drop("kind").join(known, "instance").groupBy("pattern", "kind")
                     .agg(F.count("*").alias("support"), (F.sum("n") / F.first("places")).alias("confidence"))
                     .filter((F.col("support") >= SUPPORT) & (F.col("confidence") >= CONFIDENCE)))
        # An IP address has one form only, so that other numbers are none.
        fits = F.when(F.col("instance").rlike("[a-z]"), F.col("kind") == KINDS.index("email")).otherwise(
            F.col("kind").isin(KINDS.index("card"), KINDS.index("phone")))
        added = reliable_checkpoint(unknown.join(confident.select("pattern", "kind", "confidence"), "pattern").filter(fits)
                                    .groupBy("instance").agg(F.max_by("kind", F.struct("confidence", -F.col("kind"))).alias("kind")))
        count = added.count()
        if count == before:
            return added
        known = links.filter("kind is not null").select("instance", "kind").unionAll(added).distinct()
        before = count


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, and the arrays base and learned of (start, kind, end).

    Places are code points, ends exclusive, and ``kind`` is a place in KINDS.  ``base``
    holds what has one of the usual forms, searched for separately by kind and from left
    to right.  ``learned`` holds what the words before it gave away; it overlaps no base
    span.  A null or empty text has none.  Repeated rows and rows without an id get their
    spans like any other, and an empty table gives none.  Other columns are not read.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = reliable_checkpoint(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", base_spans(F.col("text")).alias("base"), mentions(F.col("text")).alias("mentions")))
    instances = learn_instances(texts.select("text"), found)
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    if instances is None:
        return found.select("doc_id", "base", none.alias("learned"))
    unknown = found.select("row", F.explode(F.filter("mentions", lambda m: m["kind"].isNull())).alias("m")).select("row", "m.start", "m.end", "m.instance")
    spans = (join_small(unknown, instances, "instance").groupBy("row")
             .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("learned")))
    apart = F.filter("learned", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.join(spans, "row", "left").select("doc_id", "base", F.coalesce(apart, none).alias("learned"))


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def documents_with_personal_data(spark, folder: str) -> DataFrame:
    """Number of identifiers of each kind in every document, with the places of all."""
    found = find_personal_data(spark.read.parquet(table_path(folder, "documents")))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {n})) as long) as n_{kind}") for n, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(as_text(F.col("base")), 256).alias("base_sha256"),
                        as_text(F.array_sort(F.concat("base", "learned"))).alias("spans"))
