"""Approximate summaries stay within their error bounds of the exact answers."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from ledgerlens.operators import sketches as K
from ledgerlens.plans import on_tables as Q
from tests.compare import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module", params=["small", "odd"])
def root(request, small_root, odd_root):
    return small_root if request.param == "small" else odd_root


def test_distinct_vendors_within_five_percent(spark, root):
    _, exact = duckdb_rows(root, K.EXACT_DISTINCT_VENDORS_SQL)
    want = {(a, m): n for a, m, n in exact}
    got = {(r.account_id, r.month): r.vendors for r in Q.approx_distinct_vendors(spark, root).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_quantiles_within_rank_error(spark, root):
    _, rows = duckdb_rows(root, K.EXACT_AMOUNT_RANKS_SQL)
    amounts = defaultdict(list)
    for a, c, x in rows:
        amounts[(a, c)].append(x)
    got = Q.approx_amount_quantiles(spark, root).collect()
    assert len(got) == len(amounts)
    for r in got:
        xs = sorted(amounts[(r.account_id, r.category)])
        n = len(xs)
        assert r.txns == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            below = bisect.bisect_left(xs, v) / n
            at_most = bisect.bisect_right(xs, v) / n
            assert below <= p + 0.01 and at_most >= p - 0.01, (r, p, v)


def test_heavy_hitters_are_exact(spark, root):
    assert assert_same_rows(Q.vendor_heavy_hitters(spark, root), root, K.VENDOR_HEAVY_HITTERS_SQL, ["account_id", "vendor"]) > 0


def test_heavy_hitters_without_keys(spark):
    rows = [("a",)] * 6 + [("b",)] * 3 + [(None,)] * 10 + [("c",)]
    df = spark.createDataFrame(rows, "vendor string")
    got = {r.vendor: r.est_count for r in K.vendor_heavy_hitters(df, (), share=0.2).collect()}
    assert got == {"a": 6}
