"""Budget history, merchants, corrections, habits, the unified ledger, the single-ledger report and the backtest."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import backtest, budget_history, habits, merchants, peers, restatement, smoothing, trend
from ledgerlens.plans import jobs, on_tables
from ledgerlens.sources import history, unified
from ledgerlens.sources.changes import apply_changes
from ledgerlens.sources.ledger import load_clean_ledger, read_table
from tests.compare import assert_same_rows

CASES = [
    (on_tables.budget_history_report, budget_history.BUDGET_HISTORY_SQL, ["account_id", "month"]),
    (on_tables.budget_rise_months, budget_history.BUDGET_RISES_SQL, ["account_id", "category"]),
    (on_tables.merchant_spend, merchants.MERCHANT_SPEND_SQL, ["account_id", "merchant"]),
    (on_tables.restatement_report, restatement.RESTATEMENT_SQL, ["account_id", "month", "category"]),
    (jobs.unify_ledger, unified.UNIFY_LEDGER_SQL, ["transaction_id"]),
    (jobs.transaction_history, history.TRANSACTION_HISTORY_SQL, ["transaction_id", "valid_from"]),
    (jobs.repair_categories, habits.REPAIR_CATEGORIES_SQL, ["transaction_id"]),
    (jobs.learn_seasonal_rules, habits.LEARN_SEASONAL_RULES_SQL, ["category", "month_no"]),
    (on_tables.recurring_charges, habits.RECURRING_CHARGES_SQL, ["account_id", "vendor", "amount", "first_month"]),
    (on_tables.peer_comparison, peers.PEER_COMPARISON_SQL, ["account_id", "category", "month"]),
    (jobs.single_ledger_report, trend.PLAN_AND_TREND_SQL, ["month"]),
]


@pytest.mark.parametrize("run,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_root, odd_root, run, sql, key, which):
    root = small_root if which == "small" else odd_root
    assert assert_same_rows(run(spark, root), root, sql, key) > 0


def ledger(spark, rows):
    """Rows of (account, day, category, vendor, amount)."""
    df = spark.createDataFrame(rows, "account_id long, date string, category string, vendor string, amount string")
    return df.withColumns({"date": F.to_date("date"), "amount": F.col("amount").cast("decimal(18,2)")})


def test_a_setting_counts_from_its_month_on(spark):
    spend = ledger(spark, [(1, f"2024-{m:02}-10", "Dining", "x", "10") for m in range(1, 7)] + [(2, "2024-01-01", None, None, "5")])
    made = [
        (1, "Dining", "100", dt.datetime(2023, 5, 1)),
        (1, "Dining", "150", dt.datetime(2024, 2, 1)),
        (1, "Dining", "120", dt.datetime(2024, 2, 29, 23, 59)),
        (1, "Dining", "120", dt.datetime(2024, 2, 29, 23, 59)),
        (1, "Books", "30", dt.datetime(2024, 4, 1)),
        (1, "Books", None, dt.datetime(2024, 5, 31)),
        (1, "Dining", None, dt.datetime(2024, 6, 1)),
        (2, "Dining", "9", dt.datetime(2024, 2, 1)),
    ]
    settings = spark.createDataFrame(made, "account_id long, category string, monthly_budget string, updated_at timestamp_ntz")
    settings = settings.withColumn("monthly_budget", F.col("monthly_budget").cast("decimal(18,2)"))
    got = {(r.account_id, r.month.month): r.plan for r in budget_history.budget_history(spend, settings).collect()}
    plans = {(1, 1): 100, (1, 2): 120, (1, 3): 120, (1, 4): 150, (1, 5): 120, (1, 6): None, (2, 1): None}
    assert got == {k: None if v is None else Decimal(v) for k, v in plans.items()}
    total = budget_history.budget_history(spend, settings, ()).filter("month = '2024-02-01'").first()
    assert total.plan == Decimal(129)


def test_merchant_is_the_longest_beginning_up_to_a_space(spark):
    known = ["Corner", "Corner Shop", "corner  shop", "Straße 7", "Kadıköy", "A"]
    texts = {
        " CORNER   shop 0042 town": "Corner Shop",
        "Corner Shopping": "Corner",
        "Corners": None,
        "STRASSE 7": "Straße 7",
        "straße 7 ": "Straße 7",
        "KADIKÖY x": "Kadıköy",
        "corner\tshop": None,
        "": None,
        None: None,
    }
    spend = ledger(spark, [(1, "2024-01-01", "x", t, "2") for t in texts for _ in range(2)])
    got = merchants.merchant_spend(spend, spark.createDataFrame([(k,) for k in known], "vendor string")).collect()
    assert {r.merchant: (int(r.total), r.txns, r.spellings) for r in got} == {
        m: (4 * n, 2 * n, n - (m is None)) for m in set(texts.values()) for n in [sum(v == m for v in texts.values())]
    }


def test_deltas_add_up_to_the_change_in_spend(spark, odd_root):
    before, feed = load_clean_ledger(spark, odd_root), read_table(spark, odd_root, "txn_changes")
    total = lambda df: df.agg(F.sum("amount")).first()[0]
    delta = restatement.restatement(before, feed).agg(F.sum("delta")).first()[0]
    assert delta == total(apply_changes(before, feed).filter("date is not null")) - total(before) != 0


def test_peers_without_spend_count_as_zero(spark):
    spent = {1: "-5", 2: "10", 3: "10", 4: "30", 5: None, 6: None}
    rows = [(i, "2024-01-03", "Dining" if a else "Books", "x", a or "1") for i, a in spent.items()]
    accounts = spark.createDataFrame([(i, "student") for i in spent], "account_id long, segment string")
    got = {r.account_id: (r.peers, r.peer_median, r.below) for r in peers.peer_comparison(ledger(spark, rows), accounts).filter("category = 'Dining'").collect()}
    assert got == {1: (6, 5.0, 0), 2: (6, 5.0, 3), 3: (6, 5.0, 3), 4: (6, 5.0, 5)}


def test_open_versions_are_the_ledger_after_all_changes(spark, odd_root):
    feed = read_table(spark, odd_root, "txn_changes")
    now = jobs.transaction_history(spark, odd_root).filter("valid_to is null").drop("valid_to").withColumnRenamed("valid_from", "loaded_at")
    after = apply_changes(load_clean_ledger(spark, odd_root), feed).select(*now.columns)
    assert now.count() == after.count() and now.exceptAll(after).count() == 0


def test_unified_ledger_is_the_same_after_a_rerun(spark, small_root):
    first, second = jobs.unify_ledger(spark, small_root), jobs.unify_ledger(spark, small_root)
    assert first.inputFiles() != second.inputFiles()
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_single_ledger_report_writes_its_companions(spark, small_root):
    jobs.single_ledger_report(spark, small_root)
    tables = {t: jobs.latest_table(spark, small_root, "single_ledger_report", t) for t in ("category_forecast", "forecast_totals", "categories", "heatmap", "top_vendors", "monthly")}
    assert tables["forecast_totals"].count() == 3
    assert all("account_id" not in t.columns and not t.isEmpty() for t in tables.values())


def separate_fit(y: np.ndarray, with_trend: bool) -> tuple[float, float]:
    """Level and trend after ``y``, the initial state found by least squares on the one-step errors."""

    def run(level: float, slope: float, values: np.ndarray) -> tuple[np.ndarray, float, float]:
        errors = []
        for v in values:
            fitted = level + slope
            errors.append(v - fitted)
            level, slope = fitted + 0.5 * errors[-1], slope + (0.125 * errors[-1] if with_trend else 0.0)
        return np.array(errors), level, slope

    zero = np.zeros(len(y))
    effects = [-run(1.0, 0.0, zero)[0], -run(0.0, 1.0, zero)[0]][: 1 + with_trend]
    best = np.linalg.lstsq(np.stack(effects, 1), run(0.0, 0.0, y)[0], rcond=None)[0]
    return run(best[0], best[1] if with_trend else 0.0, y)[1:]


def test_backtest_equals_separate_fits(spark):
    draw = np.random.default_rng(3)
    series = {"long": draw.normal(100, 30, 20), "falls": 90 - 14 * np.arange(9.0), "short": draw.normal(5, 1, 6), "seven": draw.normal(5, 1, 7), "line": 3 + 2 * np.arange(12.0)}
    df = spark.createDataFrame([(k, v.tolist()) for k, v in series.items()], "category string, y array<double>")
    got = {(r.category, r.model, r.h): (r.forecasts, r.mae) for r in backtest.forecast_backtest(df, ()).collect()}
    expected = {}
    for name, y in series.items():
        for h in (1, 2, 3):
            misses: dict[str, list[float]] = {"trend": [], "level": [], "last": []}
            for n in range(6, len(y) - h + 1):
                for model in misses:
                    level, slope = (y[n - 1], 0.0) if model == "last" else separate_fit(y[:n], model == "trend")
                    point = level + h * slope
                    misses[model].append(abs(y[n + h - 1] - (point if model == "last" else max(0.0, point))))
            expected |= {(name, m, h): (len(x), pytest.approx(np.mean(x), rel=1e-6, abs=1e-6)) for m, x in misses.items() if x}
    assert got == expected and got["line", "trend", 1][1] == 0


def test_backtest_series_are_those_with_a_model(spark, small_root):
    series = smoothing.modelled_series(load_clean_ledger(spark, small_root)).filter("n > 6")
    got = on_tables.forecast_backtest(spark, small_root)
    assert got.select("account_id", "category").distinct().count() == series.count()
    assert got.filter("mae < 0 or mae is null or forecasts < 1").isEmpty()
