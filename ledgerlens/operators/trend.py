"""Least-squares trend through each ledger's monthly totals.

Observed months (months with rows; empty months are skipped, not zeroed) are
numbered x = 0, 1, ..., n - 1 by ``period_index``. The line is fitted with the
``regr_slope`` and ``regr_intercept`` aggregates, so the fit is a single
aggregation per ledger with partial sums combined on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledgers import join_ledgers
from ledgerlens.functions.money import as_money
from ledgerlens.operators.reports import period_index
from ledgerlens.sources.ledger import with_clean_ledger

Keys = Sequence[str]
ACCOUNT = ("account_id",)


def linear_trend(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Slope, intercept and slope as a percentage of the first month.

    ``slope`` and ``intercept`` are NULL with a single month; ``slope_pct`` is
    NULL when the first month's total is 0. Also returns ``last_month`` for
    forecasting.
    """
    idx = period_index(df, keys).withColumn("y", F.col("total").cast("double")).withColumn("x", F.col("idx").cast("double"))
    fit = idx.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.min_by("y", "x").alias("first_total"),
        F.max("month").alias("last_month"),
    )
    fit = fit.withColumns(
        {
            "slope": F.when(F.col("n") > 1, F.col("slope")),
            "intercept": F.when(F.col("n") > 1, F.col("intercept")),
        }
    )
    return fit.withColumn(
        "slope_pct", F.try_divide(F.lit(100.0) * F.col("slope"), F.nullif(F.col("first_total"), F.lit(0.0)))
    )


LINEAR_TREND_SQL = with_clean_ledger(
    """
, m AS (SELECT account_id, date_trunc('month', date) AS month, CAST(sum(amount) AS DOUBLE) AS y FROM v GROUP BY 1, 2),
i AS (SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY month) - 1 AS DOUBLE) AS x FROM m),
f AS (SELECT account_id, count(*) AS n,
             CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
             CASE WHEN count(*) > 1 THEN regr_intercept(y, x) END AS intercept,
             arg_min(y, x) AS first_total
      FROM i GROUP BY 1)
SELECT account_id, n, slope, intercept, 100.0 * slope / nullif(first_total, 0) AS slope_pct FROM f
"""
)


def linear_forecast(df: DataFrame, keys: Keys = ACCOUNT, horizon: int = 2) -> DataFrame:
    """The trend line extended ``horizon`` months past the last observed month.

    ``point = intercept + slope * (n - 1 + h)``; not clamped, so it may be
    negative; NULL when only one month was observed.
    """
    fit = linear_trend(df, keys)
    steps = fit.select(*keys, "n", "slope", "intercept", "last_month", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return steps.select(
        *keys,
        F.col("h").cast("int").alias("h"),
        F.add_months("last_month", F.col("h")).alias("month"),
        (F.col("intercept") + F.col("slope") * (F.col("n") - 1 + F.col("h"))).alias("point"),
    )


LINEAR_FORECAST_SQL = with_clean_ledger(
    """
, m AS (SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(amount) AS DOUBLE) AS y FROM v GROUP BY 1, 2),
i AS (SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY month) - 1 AS DOUBLE) AS x FROM m),
f AS (SELECT account_id, count(*) AS n, max(month) AS last_month,
             CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
             CASE WHEN count(*) > 1 THEN regr_intercept(y, x) END AS intercept
      FROM i GROUP BY 1)
SELECT account_id, CAST(h AS INTEGER) AS h, CAST(last_month + INTERVAL (h) MONTH AS DATE) AS month,
       intercept + slope * (n - 1 + h) AS point
FROM f, range(1, 3) r(h)
"""
)


def burn_rate_trend(df: DataFrame, keys: Keys = ACCOUNT, horizon: int = 2) -> DataFrame:
    """Monthly totals beside the fitted trend line, plus the projected months.

    Observed months carry ``total`` and ``trend`` (the line at their index);
    the ``horizon`` months after the last carry only ``trend``. ``kind`` is
    ``actual`` or ``forecast``.
    """
    idx = period_index(df, keys)
    fit = linear_trend(df, keys).select(*keys, "slope", "intercept")
    actual = join_ledgers(idx, fit, keys, "inner").select(
        *keys,
        "month",
        "idx",
        F.col("total").cast("double").alias("total"),
        (F.col("intercept") + F.col("slope") * F.col("idx")).alias("trend"),
        F.lit("actual").alias("kind"),
    )
    fc = join_ledgers(linear_forecast(df, keys, horizon), linear_trend(df, keys).select(*keys, "n"), keys, "inner").select(
        *keys,
        "month",
        (F.col("n") - 1 + F.col("h")).cast("int").alias("idx"),
        F.lit(None).cast("double").alias("total"),
        F.col("point").alias("trend"),
        F.lit("forecast").alias("kind"),
    )
    return actual.unionByName(fc)


def plan_and_trend(df: DataFrame, plans: DataFrame, keys: Keys = (), horizon: int = 2) -> DataFrame:
    """Each month's spend beside the total plan and the trend line, and ``horizon`` months more.

    ``plans`` holds ``keys`` and ``monthly_budget``, whose sum stands on every
    row (NULL if all are). ``spent`` is NULL in the future months, ``trend``
    with a single month. The ledger is read once: line and future months
    come from its monthly totals.
    """
    ledger = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(ledger)
    y, x = F.col("total").cast("double"), F.col("idx").cast("double")
    months = period_index(df, keys).withColumns(
        {"n": n, "slope": F.regr_slope(y, x).over(ledger), "intercept": F.regr_intercept(y, x).over(ledger)}
    )
    later = F.sequence(F.lit(0), F.when(F.col("idx") == F.col("n") - 1, horizon).otherwise(0))
    rows = months.withColumn("later", F.explode(later))
    plan = plans.groupBy(*keys).agg(as_money(F.sum("monthly_budget")).alias("plan"))
    return join_ledgers(rows, plan, keys).select(
        *keys,
        F.add_months("month", F.col("later")).alias("month"),
        F.when(F.col("later") == 0, as_money("total")).alias("spent"),
        "plan",
        F.when(F.col("n") > 1, F.col("intercept") + F.col("slope") * (F.col("idx") + F.col("later"))).alias("trend"),
    )


# The whole table as one ledger.
PLAN_AND_TREND_SQL = with_clean_ledger(
    """
, m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(amount) AS spent FROM v GROUP BY 1),
i AS (SELECT *, row_number() OVER (ORDER BY month) - 1 AS x FROM m),
f AS (SELECT regr_slope(CAST(spent AS DOUBLE), x) AS slope, regr_intercept(CAST(spent AS DOUBLE), x) AS intercept,
             count(*) AS n, max(month) AS last FROM i),
r AS (SELECT month, spent, x FROM i
      UNION ALL SELECT CAST(last + INTERVAL (h) MONTH AS DATE), NULL, n - 1 + h FROM f, range(1, 3) t(h))
SELECT month, spent, (SELECT sum(monthly_budget) FROM accounts) AS plan,
       CASE WHEN n > 1 THEN intercept + slope * x END AS trend
FROM r, f
"""
)
