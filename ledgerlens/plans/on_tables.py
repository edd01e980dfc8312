"""Jobs over a folder of ledger tables, one function per named query.

Each function takes a ``SparkSession`` and ``root``, the folder holding the
Parquet tables (``spend_txns.parquet`` and the side tables), and returns a
DataFrame with the query's columns, lazy but for rows that are stored first. They are the entry points a
scheduler calls; the operators they compose live in ``ledgerlens.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import anomalies as N
from ledgerlens.operators import backtest as B
from ledgerlens.operators import budget_history as H
from ledgerlens.operators import forecasting as FC
from ledgerlens.operators import habits as A
from ledgerlens.operators import measures as M
from ledgerlens.operators import merchants as V
from ledgerlens.operators import peers as W
from ledgerlens.operators import prepare as P
from ledgerlens.operators import reports as R
from ledgerlens.operators import restatement as C
from ledgerlens.operators import sketches as K
from ledgerlens.operators import slices as D
from ledgerlens.operators import smoothing as S
from ledgerlens.operators import trend as T
from ledgerlens.sources.ledger import LEDGER_COLUMNS, load_clean_ledger, read_table
from ledgerlens.sources.tables import written_once

ACCOUNT = ("account_id",)


def with_calendar(spark: SparkSession, root: str) -> DataFrame:
    return R.with_calendar(load_clean_ledger(spark, root)).select(
        "transaction_id", "account_id", "date", "month", "month_key", "month_label", "weekday", "weekday_no"
    )


def exclude_fixed_costs(spark: SparkSession, root: str) -> DataFrame:
    return R.exclude_fixed_costs(load_clean_ledger(spark, root)).select(*LEDGER_COLUMNS)


def slice_ledger(spark: SparkSession, root: str) -> DataFrame:
    return R.slice_ledger(load_clean_ledger(spark, root), payment_method="Cash").select(*LEDGER_COLUMNS)


def dedupe_budget(spark: SparkSession, root: str) -> DataFrame:
    return R.dedupe_budget(load_clean_ledger(spark, root), ACCOUNT, pick="max")


def budget_status(spark: SparkSession, root: str) -> DataFrame:
    return R.budget_status(load_clean_ledger(spark, root), ACCOUNT, tolerance=0.10)


def monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_spend(load_clean_ledger(spark, root), ACCOUNT)


def monthly_vs_budget(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_vs_budget(load_clean_ledger(spark, root), ACCOUNT)


def month_category_matrix(spark: SparkSession, root: str) -> DataFrame:
    return R.month_category_matrix(load_clean_ledger(spark, root), ACCOUNT)


def period_index(spark: SparkSession, root: str) -> DataFrame:
    return R.period_index(load_clean_ledger(spark, root), ACCOUNT)


def future_months(spark: SparkSession, root: str) -> DataFrame:
    return R.future_months(load_clean_ledger(spark, root), ACCOUNT, horizon=3)


def calendar_days(spark: SparkSession, root: str) -> DataFrame:
    return R.calendar_days(load_clean_ledger(spark, root))


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return R.category_breakdown(load_clean_ledger(spark, root), ACCOUNT)


def budget_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    return R.budget_vs_actual(load_clean_ledger(spark, root), ACCOUNT)


def weekday_heatmap_mean(spark: SparkSession, root: str) -> DataFrame:
    return R.weekday_heatmap(load_clean_ledger(spark, root), ACCOUNT, agg="mean")


def weekday_heatmap_sum(spark: SparkSession, root: str) -> DataFrame:
    return R.weekday_heatmap(load_clean_ledger(spark, root), ACCOUNT, agg="sum")


def payment_method_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.payment_method_summary(load_clean_ledger(spark, root), ACCOUNT)


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_totals(load_clean_ledger(spark, root), ACCOUNT)


def ledger_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.ledger_summary(load_clean_ledger(spark, root), ACCOUNT)


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.category_summary(load_clean_ledger(spark, root), ACCOUNT)


def slicer_options(spark: SparkSession, root: str) -> DataFrame:
    return R.slicer_options(load_clean_ledger(spark, root), ACCOUNT)


def top_vendors(spark: SparkSession, root: str) -> DataFrame:
    return R.top_vendors(load_clean_ledger(spark, root), ACCOUNT, k=12)


def top10_vendors(spark: SparkSession, root: str) -> DataFrame:
    return R.top_vendors(load_clean_ledger(spark, root), ACCOUNT, k=10, with_counts=False)


# Measures


def account_kpis(spark: SparkSession, root: str) -> DataFrame:
    return M.account_kpis(load_clean_ledger(spark, root), ACCOUNT)


def measure_report(spark: SparkSession, root: str) -> DataFrame:
    return M.measure_report(load_clean_ledger(spark, root), ACCOUNT)


def kpi_by_category(spark: SparkSession, root: str) -> DataFrame:
    return M.kpi_by_category(load_clean_ledger(spark, root), ACCOUNT)


def kpi_by_method_month(spark: SparkSession, root: str) -> DataFrame:
    return M.kpi_by_method_month(load_clean_ledger(spark, root), ACCOUNT)


def monthly_burn_rate(spark: SparkSession, root: str) -> DataFrame:
    return M.monthly_burn_rate(load_clean_ledger(spark, root), ACCOUNT)


def mom_change(spark: SparkSession, root: str) -> DataFrame:
    return M.mom_change(load_clean_ledger(spark, root), ACCOUNT)


def cumulative_spending(spark: SparkSession, root: str) -> DataFrame:
    return M.cumulative_spending(load_clean_ledger(spark, root), ACCOUNT)


def ytd_spending(spark: SparkSession, root: str) -> DataFrame:
    return M.ytd_spending(load_clean_ledger(spark, root), ACCOUNT)


def category_share(spark: SparkSession, root: str) -> DataFrame:
    return M.category_share(load_clean_ledger(spark, root), ACCOUNT)


def range_forecast(spark: SparkSession, root: str) -> DataFrame:
    return M.range_forecast(load_clean_ledger(spark, root), ACCOUNT)


def days_until_budget_exceeded(spark: SparkSession, root: str) -> DataFrame:
    return M.days_until_budget_exceeded(load_clean_ledger(spark, root), ACCOUNT)


# Anomalies


# What a transaction's score is worked out from and shown with.
SCORED = ("category", "vendor", "amount")


def _stored_ledger(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The clean ledger for queries that use its rows twice: read and de-duplicated once, then stored."""
    return written_once(load_clean_ledger(spark, root).select("transaction_id", "account_id", "date", *columns), "clean")


def transaction_scores(spark: SparkSession, root: str) -> DataFrame:
    return N.transaction_scores(_stored_ledger(spark, root, *SCORED), ACCOUNT)


def transaction_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return N.transaction_anomalies(_stored_ledger(spark, root, *SCORED), ACCOUNT, threshold=2.5)


def top_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return N.top_anomalies(_stored_ledger(spark, root, *SCORED), ACCOUNT, k=10)


def daily_scores(spark: SparkSession, root: str) -> DataFrame:
    return N.daily_scores(load_clean_ledger(spark, root), ACCOUNT)


def daily_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return N.daily_anomalies(load_clean_ledger(spark, root), ACCOUNT, threshold=2.0)


# Dashboard slices


def sliced_categories(spark: SparkSession, root: str) -> DataFrame:
    return D.sliced_categories(load_clean_ledger(spark, root), ACCOUNT)


def sliced_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return D.sliced_heatmap(load_clean_ledger(spark, root), ACCOUNT)


def sliced_top_vendors(spark: SparkSession, root: str) -> DataFrame:
    return D.sliced_top_vendors(load_clean_ledger(spark, root), ACCOUNT, k=10)


def current_category_budgets(spark: SparkSession, root: str) -> DataFrame:
    return D.current_budgets(read_table(spark, root, "category_budgets"))


# Trend


def linear_trend(spark: SparkSession, root: str) -> DataFrame:
    return T.linear_trend(load_clean_ledger(spark, root), ACCOUNT).select(
        "account_id", "n", "slope", "intercept", "slope_pct"
    )


def linear_forecast(spark: SparkSession, root: str) -> DataFrame:
    return T.linear_forecast(load_clean_ledger(spark, root), ACCOUNT, horizon=2)


# Forecasts


def flat_forecast(spark: SparkSession, root: str) -> DataFrame:
    return FC.flat_forecast(S.category_series(load_clean_ledger(spark, root), ACCOUNT), ACCOUNT, horizon=3)


def holt_fixed_fit(spark: SparkSession, root: str) -> DataFrame:
    series = S.modelled_series(load_clean_ledger(spark, root), ACCOUNT)
    return S.holt_fixed_fit(series, ACCOUNT, alpha=0.5, beta=0.25).select(
        "account_id", "category", "n", "level0", "trend0", "level", "trend", "sse"
    )


def holt_fit(spark: SparkSession, root: str) -> DataFrame:
    return S.holt_fit(S.modelled_series(load_clean_ledger(spark, root), ACCOUNT), ACCOUNT)


def ses_fit(spark: SparkSession, root: str) -> DataFrame:
    return S.ses_fit(S.modelled_series(load_clean_ledger(spark, root), ACCOUNT), ACCOUNT)


def forecast_residuals(spark: SparkSession, root: str) -> DataFrame:
    series = S.modelled_series(load_clean_ledger(spark, root), ACCOUNT)
    return S.forecast_residuals(S.holt_fixed_fit(series, ACCOUNT, alpha=0.5, beta=0.25), ACCOUNT)


def bootstrap_intervals(spark: SparkSession, root: str) -> DataFrame:
    series = S.modelled_series(load_clean_ledger(spark, root), ACCOUNT)
    fit = S.holt_fixed_fit(series, ACCOUNT, alpha=0.5, beta=0.25)
    return FC.bootstrap_intervals(fit, ACCOUNT, horizon=3, n_boot=2000, seed=31)


def category_forecast(spark: SparkSession, root: str) -> DataFrame:
    return FC.category_forecast(load_clean_ledger(spark, root), ACCOUNT, horizon=3)


def total_forecast(spark: SparkSession, root: str) -> DataFrame:
    fc = FC.category_forecast(load_clean_ledger(spark, root), ACCOUNT, horizon=3)
    return FC.total_forecast(fc, read_table(spark, root, "accounts"), ACCOUNT)


def forecast_composition(spark: SparkSession, root: str) -> DataFrame:
    return FC.forecast_composition(FC.category_forecast(load_clean_ledger(spark, root), ACCOUNT, horizon=3), ACCOUNT)


# Table preparation


def apply_seasonal_rules(spark: SparkSession, root: str) -> DataFrame:
    return P.apply_seasonal_rules(load_clean_ledger(spark, root), read_table(spark, root, "seasonal_rules")).select(
        "transaction_id", "account_id", "category", "month_no", "multiplier", "adjusted"
    )


def assign_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    return P.assign_transaction_ids(load_clean_ledger(spark, root), ACCOUNT)


def expand_spend_plan(spark: SparkSession, root: str, start: str = "2023-01-01", end: str = "2025-12-31") -> DataFrame:
    """Ledger rows for every month from ``start`` to ``end``."""
    return P.expand_spend_plan(
        read_table(spark, root, "spend_plans"),
        read_table(spark, root, "category_vendors"),
        read_table(spark, root, "method_weights"),
        read_table(spark, root, "seasonal_rules"),
        start,
        end,
        seed=42,
    )


# Approximate summaries


def approx_distinct_vendors(spark: SparkSession, root: str) -> DataFrame:
    return K.approx_distinct_vendors(load_clean_ledger(spark, root), ACCOUNT)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return K.approx_amount_quantiles(load_clean_ledger(spark, root), ACCOUNT)


def vendor_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return K.vendor_heavy_hitters(load_clean_ledger(spark, root), ACCOUNT, share=0.05)


def monthly_vs_plan(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_vs_plan(load_clean_ledger(spark, root), read_table(spark, root, "accounts"), ACCOUNT)


def join_calendar(spark: SparkSession, root: str) -> DataFrame:
    return R.join_calendar(_stored_ledger(spark, root)).select(
        "transaction_id", "account_id", "date", "year", "month_no", "month"
    )


def kpi_by_vendor_month(spark: SparkSession, root: str) -> DataFrame:
    return R.kpi_by_vendor_month(load_clean_ledger(spark, root), ACCOUNT)


# Budgets over time, merchants and corrections


def budget_history_report(spark: SparkSession, root: str) -> DataFrame:
    return H.budget_history(load_clean_ledger(spark, root), read_table(spark, root, "category_budgets"), ACCOUNT)


def budget_rise_months(spark: SparkSession, root: str) -> DataFrame:
    return H.budget_rises(load_clean_ledger(spark, root), ACCOUNT)


def merchant_spend(spark: SparkSession, root: str) -> DataFrame:
    return V.merchant_spend(load_clean_ledger(spark, root), read_table(spark, root, "category_vendors"), ACCOUNT)


def restatement_report(spark: SparkSession, root: str) -> DataFrame:
    return C.restatement(load_clean_ledger(spark, root), read_table(spark, root, "txn_changes"), ACCOUNT)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return B.forecast_backtest(S.modelled_series(load_clean_ledger(spark, root), ACCOUNT), ACCOUNT)


def recurring_charges(spark: SparkSession, root: str, min_months: int = 3) -> DataFrame:
    return A.recurring_charges(_stored_ledger(spark, root, "vendor", "amount"), ACCOUNT, min_months)


def peer_comparison(spark: SparkSession, root: str) -> DataFrame:
    return W.peer_comparison(load_clean_ledger(spark, root), read_table(spark, root, "accounts"))
