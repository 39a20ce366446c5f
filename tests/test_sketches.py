"""Approximate queries stay within their stated error against exact DuckDB answers."""

import math
import os

import pytest

from oracle import duck
from shelfstream.plans import inventory, inventory_sql, sales, text, text_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_words_per_day_within_five_percent(spark, folder):
    _, exact = duck(folder, text_sql._TOKENS + """
        SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS tokens, count(DISTINCT word) AS d
        FROM toks GROUP BY ALL""")
    want = {r[0]: (r[1], r[2]) for r in exact}
    got = {r.day: (r.tokens, r.distinct_estimate) for r in text.approx_distinct_words_per_day(spark, folder).collect()}
    assert set(got) == set(want)
    for day, (tokens, est) in got.items():
        assert tokens == want[day][0]
        assert abs(est - want[day][1]) <= 0.05 * want[day][1]


def test_heavy_hitters_bounds(spark, folder):
    _, exact = duck(folder, text_sql.WORD_COUNT_SQL)
    counts = dict(exact)
    n = sum(counts.values())
    got = {r.word: r.estimate for r in text.heavy_hitter_words(spark, folder).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.0005 * n


def _rank_ok(values, picked, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return ranks and any(abs(r - target) <= tol for r in ranks)


def test_quantity_quantiles_rank_error(spark, folder):
    _, rows = duck(folder, "SELECT product_id, list(quantity) FROM (SELECT DISTINCT seq, product_id, quantity "
                           "FROM sale_txns) GROUP BY product_id")
    values = dict(rows)
    for r in sales.approx_quantity_quantiles(spark, folder).collect():
        assert r.sales == len(values[r.product_id])
        assert _rank_ok(values[r.product_id], r.p50, 0.5)
        assert _rank_ok(values[r.product_id], r.p95, 0.95)


def test_reorder_quantiles_rank_error(spark, folder):
    _, rows = duck(folder, inventory_sql.LEDGER_CTE + "SELECT shop_id, list(reorder_quantity) FROM ledger "
                                                 "WHERE reorder_quantity IS NOT NULL GROUP BY shop_id")
    values = dict(rows)
    got = inventory.approx_reorder_quantity_quantiles(spark, folder).collect()
    assert {r.shop_id for r in got} == set(values)
    for r in got:
        assert r.reorders == len(values[r.shop_id])
        assert _rank_ok(values[r.shop_id], r.p50, 0.5)
        assert _rank_ok(values[r.shop_id], r.p90, 0.9)
