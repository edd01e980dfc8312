"""Measures, anomaly detectors, slices and trends equal their SQL statements."""

from __future__ import annotations

import pytest

from ledgerlens.operators import anomalies as N
from ledgerlens.operators import measures as M
from ledgerlens.operators import slices as D
from ledgerlens.operators import trend as T
from ledgerlens.plans import on_tables as Q
from tests.compare import assert_same_rows

CASES = [
    (Q.account_kpis, M.ACCOUNT_KPIS_SQL, ["account_id"]),
    (Q.measure_report, M.MEASURE_REPORT_SQL, ["account_id", "month"]),
    (Q.kpi_by_category, M.KPI_BY_CATEGORY_SQL, ["account_id", "category"]),
    (Q.kpi_by_method_month, M.KPI_BY_METHOD_MONTH_SQL, ["account_id", "payment_method", "month"]),
    (Q.monthly_burn_rate, M.MONTHLY_BURN_RATE_SQL, ["account_id"]),
    (Q.mom_change, M.MOM_CHANGE_SQL, ["account_id", "month"]),
    (Q.cumulative_spending, M.CUMULATIVE_SPENDING_SQL, ["account_id", "date"]),
    (Q.ytd_spending, M.YTD_SPENDING_SQL, ["account_id", "date"]),
    (Q.category_share, M.CATEGORY_SHARE_SQL, ["account_id", "category"]),
    (Q.range_forecast, M.RANGE_FORECAST_SQL, ["account_id"]),
    (Q.days_until_budget_exceeded, M.DAYS_UNTIL_BUDGET_EXCEEDED_SQL, ["account_id", "category", "month"]),
    (Q.transaction_scores, N.TRANSACTION_SCORES_SQL, ["transaction_id"]),
    (Q.transaction_anomalies, N.TRANSACTION_ANOMALIES_SQL, ["transaction_id"]),
    (Q.top_anomalies, N.TOP_ANOMALIES_SQL, ["account_id", "rank"]),
    (Q.daily_scores, N.DAILY_SCORES_SQL, ["account_id", "date"]),
    (Q.daily_anomalies, N.DAILY_ANOMALIES_SQL, ["account_id", "date"]),
    (Q.sliced_categories, D.SLICED_CATEGORIES_SQL, ["account_id", "slice", "category"]),
    (Q.sliced_heatmap, D.SLICED_HEATMAP_SQL, ["account_id", "slice", "category", "weekday_no"]),
    (Q.sliced_top_vendors, D.SLICED_TOP_VENDORS_SQL, ["account_id", "slice", "rank"]),
    (Q.current_category_budgets, D.CURRENT_CATEGORY_BUDGETS_SQL, ["account_id", "category"]),
    (Q.linear_trend, T.LINEAR_TREND_SQL, ["account_id"]),
    (Q.linear_forecast, T.LINEAR_FORECAST_SQL, ["account_id", "h"]),
]


@pytest.mark.parametrize("run,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_root, odd_root, run, sql, key, which):
    root = small_root if which == "small" else odd_root
    n = assert_same_rows(run(spark, root), root, sql, key, rel=1e-7)
    assert n > 0
