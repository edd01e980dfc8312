"""Forecast operators against hand-worked cases and brute-force NumPy fits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import forecasting as FC
from ledgerlens.operators import smoothing as S
from ledgerlens.plans import on_tables as Q


def _series_df(spark, rows):
    """rows: list of (account_id, category, [y...]) with months from 2024-01."""
    data = []
    for acct, cat, ys in rows:
        months = [dt.date(2024 + (i // 12), 1 + i % 12, 1) for i in range(len(ys))]
        data.append((acct, cat, months, [float(y) for y in ys], len(ys), months[-1]))
    return spark.createDataFrame(
        data, "account_id long, category string, months array<date>, y array<double>, n int, last_month date"
    )


def _holt_np(y, a, b, l0, t0):
    level, trend, sse, fitted = l0, t0, 0.0, []
    for v in y:
        f = level + trend
        e = v - f
        fitted.append(f)
        sse += e * e
        level, trend = f + a * e, trend + a * b * e
    return level, trend, sse, fitted


def _holt_ls_np(y, a, b):
    c = np.array(_holt_np(y, a, b, 0.0, 0.0)[3])
    p = np.array(_holt_np(np.zeros(len(y)), a, b, 1.0, 0.0)[3])
    q = np.array(_holt_np(np.zeros(len(y)), a, b, 0.0, 1.0)[3])
    X = np.stack([p, q], axis=1)
    sol, *_ = np.linalg.lstsq(X, np.asarray(y) - c, rcond=None)
    return sol[0], sol[1], _holt_np(y, a, b, sol[0], sol[1])[2]


def test_holt_recurrence_known_case(spark):
    df = _series_df(spark, [(1, "A", [10, 12, 15, 14, 18, 21])])
    out = df.select(S.holt_run(F.col("y"), 0.5, 0.25, F.lit(8.0), F.lit(2.0)).alias("r")).first()["r"]
    assert out["level"] == pytest.approx(20.2314453125)
    assert out["trend"] == pytest.approx(2.100341796875)
    assert out["sse"] == pytest.approx(11.046543, abs=1e-6)


SERIES = [
    (1, "A", [10, 12, 15, 14, 18, 21]),
    (1, "B", [0, 0, 5, 0, 7, 30, 2, 0, 0, 11]),
    (2, "A", [100, 300, 200]),
    (3, "C", [5.5, -2.0, 40.25, 3.0, 3.0, 9.0, 60.0]),
]


def _ses_ls_np(y, a):
    y = np.asarray(y, dtype=float)
    c, lvl = [], 0.0
    for v in y:
        c.append(lvl)
        lvl = lvl + a * (v - lvl)
    p = (1 - a) ** np.arange(len(y))
    l0 = float(np.dot(p, y - np.array(c)) / np.dot(p, p))
    lvl, sse = l0, 0.0
    for v in y:
        sse += (v - lvl) ** 2
        lvl = lvl + a * (v - lvl)
    return l0, sse


def test_fixed_fit_is_least_squares(spark):
    df = _series_df(spark, SERIES)
    got = {(r.account_id, r.category): r for r in S.holt_fixed_fit(df, ("account_id",), 0.5, 0.25).collect()}
    for acct, cat, ys in SERIES:
        l0, t0, sse = _holt_ls_np(ys, 0.5, 0.25)
        r = got[(acct, cat)]
        assert r.level0 == pytest.approx(l0, rel=1e-6, abs=1e-6)
        assert r.trend0 == pytest.approx(t0, rel=1e-6, abs=1e-6)
        assert r.sse == pytest.approx(sse, rel=1e-6, abs=1e-6)
        level, trend, sse2, _ = _holt_np(ys, 0.5, 0.25, r.level0, r.trend0)
        assert (r.level, r.trend, r.sse) == pytest.approx((level, trend, sse2), rel=1e-6, abs=1e-6)


def test_estimated_fit_reaches_grid_minimum(spark):
    df = _series_df(spark, SERIES)
    got = {(r.account_id, r.category): r for r in S.holt_fit(df, ("account_id",)).collect()}
    for acct, cat, ys in SERIES:
        best = min(_holt_ls_np(ys, i / 10, j / 10)[2] for i in range(11) for j in range(i + 1))
        r = got[(acct, cat)]
        assert 0 <= r.beta <= r.alpha <= 1
        assert r.sse <= best * (1 + 1e-6) + 1e-9
        assert r.sse == pytest.approx(_holt_np(ys, r.alpha, r.beta, r.level0, r.trend0)[2], rel=1e-6, abs=1e-9)


def test_ses_fit_reaches_grid_minimum(spark):
    df = _series_df(spark, SERIES)
    got = {(r.account_id, r.category): r for r in S.ses_fit(df, ("account_id",)).collect()}
    for acct, cat, ys in SERIES:
        best = min(_ses_ls_np(ys, i / 100)[1] for i in range(101))
        r = got[(acct, cat)]
        assert r.sse <= best * (1 + 1e-6) + 1e-9


def test_exact_bootstrap_limits_and_clamp(spark):
    # A fit whose residuals after the first are -4, -1, 0, 2, 7, level 3 and trend 0 then -8.
    y = [0.0, -4.0, -1.0, 0.0, 2.0, 7.0]
    fitted = [0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    rows = [
        (1, "A", [dt.date(2024, m, 1) for m in range(1, 7)], y, fitted, 3.0, 0.0, dt.date(2024, 6, 1)),
        (1, "B", [dt.date(2024, m, 1) for m in range(1, 7)], y, fitted, -5.0, 0.0, dt.date(2024, 6, 1)),
    ]
    fit = spark.createDataFrame(
        rows,
        "account_id long, category string, months array<date>, y array<double>, fitted array<double>, "
        "level double, trend double, last_month date",
    )
    out = {(r.category, r.h): r for r in FC.bootstrap_intervals(fit, ("account_id",), 1, n_boot=None).collect()}
    assert (out[("A", 1)].point, out[("A", 1)].lo, out[("A", 1)].hi) == (3.0, 0.0, 10.0)
    assert (out[("B", 1)].point, out[("B", 1)].lo, out[("B", 1)].hi) == (0.0, 0.0, 2.0)
    assert out[("A", 1)].month == dt.date(2024, 7, 1)
    sampled = {(r.category, r.h): r for r in FC.bootstrap_intervals(fit, ("account_id",), 1, n_boot=2000).collect()}
    # Q(0.08)..Q(0.12) and Q(0.88)..Q(0.92) of the five equally likely draws.
    assert 0.0 <= sampled[("A", 1)].lo <= 0.0 + 1e-9
    assert 5.0 <= sampled[("A", 1)].hi <= 10.0


def test_bootstrap_bands_on_tables(spark, odd_root):
    rows = Q.bootstrap_intervals(spark, odd_root).collect()
    assert rows
    for r in rows:
        assert 0.0 <= r.lo <= r.hi
        assert r.point >= 0.0


def test_flat_route_repeats_last_month(spark):
    df = spark.createDataFrame(
        [
            ("t1", 1, dt.date(2024, 1, 3), "Dining", 20),
            ("t2", 1, dt.date(2024, 2, 3), "Dining", 40),
            ("t3", 1, dt.date(2024, 3, 3), "Dining", 20),
        ],
        "transaction_id string, account_id long, date date, category string, amount int",
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    series = S.category_series(df, ("account_id",))
    out = FC.flat_forecast(series, ("account_id",), 3).orderBy("h").collect()
    assert [float(r.point) for r in out] == [20.0, 20.0, 20.0]
    assert all(r.lo == r.point == r.hi for r in out)
    assert [r.month for r in out] == [dt.date(2024, 4, 1), dt.date(2024, 5, 1), dt.date(2024, 6, 1)]


def test_totals_sum_categories(spark, small_root):
    fc = Q.category_forecast(spark, small_root)
    tot = FC.total_forecast(fc, None, ("account_id",))
    a = {(r.account_id, r.h): r.point for r in tot.collect()}
    b = {}
    for r in fc.collect():
        b[(r.account_id, r.h)] = b.get((r.account_id, r.h), 0.0) + r.point
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k])


def test_series_without_a_trend_get_the_level_model(spark):
    df = _series_df(spark, [(1, "A", [7.0]), (1, "B", [10, 12, 15, 14])])
    got = {r.category: r for r in S.holt_fit(df).collect()}
    assert set(got) == {"A", "B"}
    assert (got["A"].level0, got["A"].beta, got["A"].trend0, got["A"].sse) == pytest.approx((7.0, 0.0, 0.0, 0.0))


def test_residuals_and_composition(spark):
    fit = S.holt_fixed_fit(_series_df(spark, SERIES))
    residuals = {(r.account_id, r.category, r.t): r.residual for r in S.forecast_residuals(fit).collect()}
    assert len(residuals) == sum(len(ys) - 1 for _, _, ys in SERIES)
    for r in fit.collect():
        for t in range(1, r.n):
            assert residuals[r.account_id, r.category, t] == pytest.approx(r.y[t] - r.fitted[t])
    month = dt.date(2025, 1, 1)
    rows = [(1, "A", 1, month, 5.0), (1, "B", 1, month, 9.0), (1, "C", 1, month, 5.0)]
    forecasts = spark.createDataFrame(rows, "account_id long, category string, h int, month date, point double")
    got = sorted((r["rank"], r.category, r.running_total) for r in FC.forecast_composition(forecasts).collect())
    assert got == [(1, "B", 9.0), (2, "A", 14.0), (3, "C", 19.0)]


@pytest.mark.parametrize("name", ["month_category_matrix", "weekday_heatmap_sum", "sliced_categories", "sliced_heatmap", "holt_fit"])
def test_ledger_is_read_once(spark, small_root, name):
    plan = getattr(Q, name)(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
