"""Accept or reject URLs by rules and, where no rule fits, by two character models.

Rules name a host (with its subdomains) and the start of a path.  The URLs that
rules accept and those that they reject each train a variable-order Markov model
of characters.  Any other URL is accepted if the accepted URLs' model explains
it better by a margin: the difference of log-likelihoods per character, against
a threshold calibrated on the ruled URLs with their own counts taken out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstream.session import reliable_checkpoint
from shelfstream.sources.tables import table_path

#: Longest context in characters; weight of the shorter context's estimate, in observations.
ORDER, PRIOR = 5, 1.0
#: Bits of a character in a gram: a byte plus one, or 0 before the start of the text.
BITS = 9
#: Tasks hold the margins of at most so many grams, the frequent ones; the others are joined.
FREQUENT = 1 << 18
#: Margins are added up as whole numbers of this fraction, so that their order doesn't matter.
UNIT = 2.0 ** -32
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def split_url(url):
    """Host (A-Z lower-cased) and path columns; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1))


def longest_rule(host, path, rules: dict[str, str]):
    """The longest fitting rule as a column, null if none fits."""
    def fits(rule):
        name, _, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in ordered), F.lit(None).cast("string"))


def text_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each character (byte) of all texts, the gram of it (lowest bits) and the ORDER before it; text lengths."""
    encoded = [t.encode() for t in texts]
    sizes = np.array([len(t) for t in encoded], np.int64)
    at = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(sizes) + 1) * ORDER, sizes)
    codes = np.zeros(len(at) + ORDER * len(sizes), np.int64)
    codes[at] = np.frombuffer(b"".join(encoded), np.uint8).astype(np.int64) + 1
    grams = np.zeros(len(at), np.int64)
    for order in range(ORDER + 1):
        grams |= codes[at - order] << BITS * order
    return grams, sizes


def model_of(accept: pa.Array) -> np.ndarray:
    """0 for rejected texts, 1 for accepted ones, 2 for those that train no model."""
    return np.array([2 if a is None else int(a) for a in accept.to_pylist()], np.int64)


def count_grams(marked: DataFrame) -> DataFrame:
    """Per gram of all texts: its number in rejected and accepted ones (n0, n1), and in all (uses)."""
    def count(batches):
        for batch in batches:
            grams, sizes = text_grams(batch.column("text").to_pylist())
            found, n = np.unique(grams << 2 | np.repeat(model_of(batch.column("accept")), sizes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found >> 2), pa.array(found & 3), pa.array(n)], ["gram", "model", "n"])

    rows = marked.select("accept", "text").mapInArrow(count, "gram long, model long, n long")
    number = [F.sum(F.when(F.col("model") == m, F.col("n")).otherwise(0)).alias(f"n{m}") for m in (0, 1)]
    return rows.groupBy("gram").agg(*number, F.sum("n").alias("uses"))


def gram_margins(counts: DataFrame) -> DataFrame:
    """Per gram: uses, and what its last character adds to the margin of a text, in UNITs.

    ``m2`` is for texts outside both models; ``m0`` and ``m1`` are for rejected and
    accepted texts, whose own character is taken out of their model's counts.
    Each order's estimates build on those of the next shorter context.  A context has
    at most 257 next characters and as many longer contexts, so no key has more rows.
    """
    chances = None
    for order in range(ORDER + 1):
        level = counts if order == ORDER else counts.groupBy(
            F.col("gram").bitwiseAND(F.lit((1 << BITS * (order + 1)) - 1)).alias("gram")).agg(
            F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("uses").alias("uses"))
        same = Window.partitionBy(F.shiftright("gram", BITS))
        level = level.withColumns({f"seen{m}": F.sum(f"n{m}").over(same) for m in (0, 1)})
        if chances is None:
            level = level.withColumns({f"{kind}{m}": F.lit(1 / 256) for kind in ("all", "rest") for m in (0, 1)})
        else:
            level = level.withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1))).join(chances, "shorter")
        chance = {}
        for m in (0, 1):
            for kind, own in (("all", 0), ("rest", 1)):
                hit, seen = (F.greatest(F.col(f"{n}{m}") - own, F.lit(0)) for n in ("n", "seen"))
                chance[f"{kind}{m}"] = (hit + PRIOR * F.col(f"{kind}{m}")) / (seen + PRIOR)
        level = level.select("gram", "uses", *(c.alias(name) for name, c in chance.items()))
        chances = level.drop("uses").withColumnRenamed("gram", "shorter")
    return level.select("gram", "uses", *(
        F.round(F.log(F.col(good) / F.col(bad)) / UNIT).cast("long").alias(name)
        for name, good, bad in (("m0", "all1", "rest0"), ("m1", "rest1", "all0"), ("m2", "all1", "all0"))))


def margins(marked: DataFrame) -> DataFrame:
    """Add ``margin`` to rows with columns ``accept`` (null: not trained on) and ``text``: per character, how much
    better the accepted texts' model explains the text."""
    by_gram = reliable_checkpoint(gram_margins(reliable_checkpoint(count_grams(marked))))
    uses = by_gram.agg(F.sum("uses")).first()[0] or 0
    frequent = by_gram.filter(F.col("uses") * FREQUENT >= uses).orderBy("gram").toArrow()  # FREQUENT rows at most
    shared = marked.sparkSession.sparkContext.broadcast(
        (frequent["gram"].to_numpy(), np.stack([frequent[f"m{m}"].to_numpy() for m in (0, 1, 2)])))

    def add_frequent(batches):
        known, values = shared.value
        for batch in batches:
            grams, sizes = text_grams(batch.column("text").to_pylist())
            ends = np.cumsum(sizes)
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            rare = known[at] != grams if len(known) else np.ones(len(grams), bool)
            value = np.zeros(len(grams), np.int64)
            value[~rare] = values[np.repeat(model_of(batch.column("accept")), sizes)[~rare], at[~rare]]
            sums, skipped = (np.concatenate([[0], np.cumsum(x)]) for x in (value, rare))
            total = sums[ends] - sums[ends - sizes]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], skipped[ends]]), pa.int32()), pa.array(grams[rare]))
            for name, column in (("size", pa.array(sizes)), ("total", pa.array(total)), ("rare", lists)):
                batch = batch.append_column(name, column)
            yield batch

    more = {"size": F.lit(0).cast("long"), "total": F.lit(0).cast("long"), "rare": F.array().cast("array<long>")}
    rows = reliable_checkpoint(marked.mapInArrow(add_frequent, marked.withColumns(more).schema)
                               .withColumn("row", F.monotonically_increasing_id()))
    value = F.when(F.col("accept"), F.col("m1")).when(~F.col("accept"), F.col("m0")).otherwise(F.col("m2"))
    others = reliable_checkpoint(rows.select("row", "accept", F.explode("rare").alias("gram")).join(by_gram, "gram")
                                 .groupBy("row").agg(F.sum(value).alias("others")))
    margin = (F.col("total") + F.coalesce("others", F.lit(0))) * UNIT / F.greatest("size", F.lit(1))
    return rows.join(others, "row", "left").withColumn("margin", margin).drop("row", "size", "total", "rare", "others")


def calibrate(ruled: DataFrame) -> float:
    """The margin, to a hundredth, at which the two kinds' shares of wrong verdicts add up to least."""
    cells = (ruled.groupBy("accept", F.round(F.least(F.greatest("margin", F.lit(-9.0)), F.lit(9.0)), 2).alias("cell"))
             .count().collect())  # 1,801 cells of each kind at most
    by = np.zeros((2, 1802))
    for row in cells:
        by[int(row.accept), round(100 * row.cell) + 900] += row["count"]
    if not by.sum(1).all():
        return -np.inf if by[1].any() or not by[0].any() else np.inf
    lost = np.concatenate([[0], np.cumsum(by[1])[:-1]]) / by[1].sum()
    passed = np.cumsum(by[0][::-1])[::-1] / by[0].sum()
    return (int(np.argmin(lost + passed)) - 900) / 100 - 0.005


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """Per row of ``pages``: page_id, host, path, rule, margin and verdict (allow or block).

    A null URL, or one without ``://``, has an empty host and path and is judged
    by the models like any other that no rule fits.  If rules accept some URLs
    but reject none, everything else is allowed; if they only reject, blocked.
    """
    host, path = split_url(F.col(url))
    split = pages.select(F.col(key).alias("page_id"), host.alias("host"), path.alias("path"))
    ruled = split.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    allowed = [rule for rule, verdict in rules.items() if verdict == "allow"]
    marked = (ruled.withColumn("accept", F.when(F.col("rule").isNotNull(), F.col("rule").isin(allowed)))
              .withColumn("text", F.concat("host", "path")))
    scored = margins(marked)
    threshold = calibrate(scored.filter("accept is not null"))
    verdict = F.when(F.coalesce("accept", F.col("margin") >= threshold), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", "margin", verdict.alias("verdict"))


def judged_pages(spark, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(table_path(folder, "pages")), RULES)
