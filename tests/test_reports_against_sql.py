"""Each report query equals its SQL statement of the answer, run in DuckDB."""

from __future__ import annotations

import pytest

from ledgerlens.operators import reports as R
from ledgerlens.plans import on_tables as Q
from tests.compare import assert_same_rows

CASES = [
    (Q.with_calendar, R.WITH_CALENDAR_SQL, ["transaction_id"]),
    (Q.exclude_fixed_costs, R.EXCLUDE_FIXED_COSTS_SQL, ["transaction_id"]),
    (Q.slice_ledger, R.SLICE_LEDGER_SQL, ["transaction_id"]),
    (Q.dedupe_budget, R.DEDUPE_BUDGET_SQL, ["account_id", "category", "month"]),
    (Q.budget_status, R.BUDGET_STATUS_SQL, ["account_id", "category", "month"]),
    (Q.monthly_spend, R.MONTHLY_SPEND_SQL, ["account_id", "month"]),
    (Q.monthly_vs_budget, R.MONTHLY_VS_BUDGET_SQL, ["account_id", "month"]),
    (Q.month_category_matrix, R.MONTH_CATEGORY_MATRIX_SQL, ["account_id", "month", "category"]),
    (Q.period_index, R.PERIOD_INDEX_SQL, ["account_id", "month"]),
    (Q.future_months, R.FUTURE_MONTHS_SQL, ["account_id", "h"]),
    (Q.calendar_days, R.CALENDAR_DAYS_SQL, ["date"]),
    (Q.category_breakdown, R.CATEGORY_BREAKDOWN_SQL, ["account_id", "category"]),
    (Q.budget_vs_actual, R.BUDGET_VS_ACTUAL_SQL, ["account_id", "category"]),
    (Q.weekday_heatmap_mean, R.WEEKDAY_HEATMAP_MEAN_SQL, ["account_id", "category", "weekday_no"]),
    (Q.weekday_heatmap_sum, R.WEEKDAY_HEATMAP_SUM_SQL, ["account_id", "category", "weekday_no"]),
    (Q.payment_method_summary, R.PAYMENT_METHOD_SUMMARY_SQL, ["account_id", "payment_method"]),
    (Q.daily_totals, R.DAILY_TOTALS_SQL, ["account_id", "date"]),
    (Q.ledger_summary, R.LEDGER_SUMMARY_SQL, ["account_id"]),
    (Q.category_summary, R.CATEGORY_SUMMARY_SQL, ["account_id", "category"]),
    (Q.slicer_options, R.SLICER_OPTIONS_SQL, ["account_id", "position"]),
    (Q.top_vendors, R.TOP_VENDORS_SQL, ["account_id", "rank"]),
    (Q.top10_vendors, R.TOP10_VENDORS_SQL, ["account_id", "rank"]),
    (Q.monthly_vs_plan, R.MONTHLY_VS_PLAN_SQL, ["account_id", "month"]),
    (Q.join_calendar, R.JOIN_CALENDAR_SQL, ["transaction_id"]),
    (Q.kpi_by_vendor_month, R.KPI_BY_VENDOR_MONTH_SQL, ["account_id", "vendor_key", "month"]),
]


@pytest.mark.parametrize("run,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_root, odd_root, run, sql, key, which):
    root = small_root if which == "small" else odd_root
    n = assert_same_rows(run(spark, root), root, sql, key)
    assert n > 0
