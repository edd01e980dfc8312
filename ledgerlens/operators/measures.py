"""KPI measures evaluated at any grain.

A measure is an aggregate evaluated in a filter context. Here the context is
``by``, the grouping columns that play the part of a visual's axes (for
example ``("account_id", "month")``), and the rows of the DataFrame passed
in, which play the part of the slicers (filter before calling).

Budget is not additive: at every grain it is recomputed as the sum, over the
(category, month) cells with rows inside the group, of each cell's largest
non-null ``budget_allocated``. A payment method therefore carries the full
budget of every category it was used for.

Windowed measures (month-over-month change, running totals) first reduce the
ledger to one row per ledger and period, and only then apply the window, so
no window ever runs over raw transactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_start
from ledgerlens.functions.money import as_money, days_left, money_sum, ratio, safe_div
from ledgerlens.sources.ledger import with_clean_ledger

Keys = Sequence[str]
ACCOUNT = ("account_id",)


def _by(keys: Keys):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def kpis(df: DataFrame, by: Keys = ACCOUNT, require: Sequence[str] = ()) -> DataFrame:
    """The KPI card measures at the grain ``by``.

    Returns ``by`` plus ``total``, ``txns``, ``months`` (distinct months with
    rows), ``active_days`` (distinct dates), ``budget``, ``variance``,
    ``variance_pct``, ``burn_rate`` (total per active month), ``avg_txn`` and
    ``days_left``. Columns named in ``require`` must be non-null in a row for
    it to count, which is how a grain such as payment method drops NULLs.

    One chain of aggregations reads the ledger once: cells of (by, category,
    month) first, then months, then ``by``. A cell keeps its active days as
    the bits of a number, so days shared by categories count once.
    """
    by = list(by)
    for c in require:
        df = df.filter(F.col(c).isNotNull())
    if "month" not in df.columns:
        df = df.withColumn("month", month_start("date"))
    month_keys = list(dict.fromkeys([*by, "month"]))
    cells = df.groupBy(*dict.fromkeys([*month_keys, "category"])).agg(
        F.sum("amount").alias("s"),
        F.count(F.lit(1)).alias("n"),
        F.when(F.col("category").isNotNull(), F.max("budget_allocated")).alias("b"),
        F.bit_or(F.expr("shiftleft(1L, day(date))")).alias("d"),
    )
    months = cells.groupBy(*month_keys).agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"), F.sum("b").alias("b"), F.bit_count(F.bit_or("d")).alias("d")
    )
    out = months.groupBy(*by).agg(
        as_money(F.sum("s")).alias("total"),
        F.sum("n").alias("txns"),
        F.countDistinct("month").alias("months"),
        money_sum("b").alias("budget"),
        F.coalesce(F.sum("d"), F.lit(0)).alias("active_days"),
    )
    return out.select(
        *by,
        "total",
        "txns",
        "months",
        "active_days",
        "budget",
        as_money(F.col("total") - F.col("budget")).alias("variance"),
        safe_div(F.col("total") - F.col("budget"), "budget").alias("variance_pct"),
        ratio("total", "months").alias("burn_rate"),
        ratio("total", "txns").alias("avg_txn"),
        days_left("budget", "total", "active_days").alias("days_left"),
    )


def account_kpis(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """The KPI cards over each ledger's whole history."""
    return kpis(df, keys).select(
        *keys, "total", "burn_rate", "budget", "variance", "variance_pct", "avg_txn", "days_left"
    )


_KPI_CELLS_SQL = """
, cells AS (
  SELECT {by}{cat}, CAST(date_trunc('month', date) AS DATE) AS cmonth,
         sum(amount) AS s, count(*) AS n,
         max(budget_allocated) FILTER (WHERE category IS NOT NULL) AS b
  FROM v {where} GROUP BY ALL
),
main AS (
  SELECT {by}, sum(s) AS total, sum(n) AS txns, count(DISTINCT cmonth) AS months,
         coalesce(sum(b), 0) AS budget
  FROM cells GROUP BY ALL
),
days AS (SELECT {by}, count(DISTINCT date) AS active_days FROM v {where} GROUP BY ALL),
k AS (
  SELECT main.*, days.active_days,
         total - budget AS variance,
         coalesce(CAST(total - budget AS DOUBLE) / nullif(CAST(budget AS DOUBLE), 0), 0) AS variance_pct,
         CAST(total AS DOUBLE) / months AS burn_rate,
         CAST(total AS DOUBLE) / txns AS avg_txn,
         CASE WHEN budget > total THEN coalesce(
              CAST(budget - total AS DOUBLE) / nullif(CAST(total AS DOUBLE) / active_days, 0), 0)
              ELSE 0 END AS days_left
  FROM main JOIN days USING ({using})
)
"""

ACCOUNT_KPIS_SQL = with_clean_ledger(
    _KPI_CELLS_SQL.format(by="account_id", cat=", category", where="", using="account_id")
    + "SELECT account_id, total, burn_rate, budget, variance, variance_pct, avg_txn, days_left FROM k"
)


def measure_report(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """The KPI cards for every ledger and month with rows.

    With one month in context the burn rate is the month's total, and the
    days left use the month's distinct active dates.
    """
    df = df.withColumn("month", month_start("date"))
    return kpis(df, [*keys, "month"]).select(
        *keys, "month", "total", "burn_rate", "budget", "variance", "variance_pct", "avg_txn", "days_left"
    )


MEASURE_REPORT_SQL = with_clean_ledger(
    ", vm AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM v)"
    + _KPI_CELLS_SQL.format(by="account_id, month", cat=", category", where="", using="account_id, month").replace("FROM v ", "FROM vm ")
    + "SELECT account_id, month, total, burn_rate, budget, variance, variance_pct, avg_txn, days_left FROM k"
)


def kpi_by_category(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Measures per non-null category: budget over the category's active months."""
    return kpis(df, [*keys, "category"], require=["category"]).select(
        *keys, "category", "total", "budget", "variance", "variance_pct", "burn_rate", "avg_txn"
    )


KPI_BY_CATEGORY_SQL = with_clean_ledger(
    _KPI_CELLS_SQL.format(by="account_id, category", cat="", where="WHERE category IS NOT NULL", using="account_id, category")
    + "SELECT account_id, category, total, budget, variance, variance_pct, burn_rate, avg_txn FROM k"
)


def kpi_by_method_month(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Spend and budget per payment method and month.

    The budget of every category used with the method that month counts in
    full, so method budgets may add up to more than the month's budget.
    """
    df = df.withColumn("month", month_start("date"))
    return kpis(df, [*keys, "payment_method", "month"], require=["payment_method"]).select(
        *keys, "payment_method", "month", "total", "budget", "variance"
    )


KPI_BY_METHOD_MONTH_SQL = with_clean_ledger(
    ", vm AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM v WHERE payment_method IS NOT NULL)"
    + _KPI_CELLS_SQL.format(
        by="account_id, payment_method, month", cat=", category", where="", using="account_id, payment_method, month"
    ).replace(
        "FROM v ", "FROM vm "
    )
    + "SELECT account_id, payment_method, month, total, budget, variance FROM k"
)


def monthly_burn_rate(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Spend per active month, by year-month and by calendar month number.

    The month-number variant merges the same month of different years, as a
    measure grouped on month number alone does.
    """
    return (
        df.groupBy(*keys)
        .agg(
            as_money(F.sum("amount")).alias("total"),
            F.countDistinct(month_start("date")).alias("months"),
            F.countDistinct(F.month("date")).alias("month_numbers"),
        )
        .withColumn("burn_rate", ratio("total", "months"))
        .withColumn("burn_rate_month_no", ratio("total", "month_numbers"))
    )


MONTHLY_BURN_RATE_SQL = with_clean_ledger(
    """
SELECT account_id, sum(amount) AS total,
       count(DISTINCT date_trunc('month', date)) AS months,
       count(DISTINCT month(date)) AS month_numbers,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT date_trunc('month', date)) AS burn_rate,
       CAST(sum(amount) AS DOUBLE) / count(DISTINCT month(date)) AS burn_rate_month_no
FROM v GROUP BY 1
"""
)


def _without_gaps(totals: DataFrame, keys: Keys, period: str, step: str) -> DataFrame:
    """``keys``, ``period`` and ``t`` of ``totals``, with a row of NULL ``t`` for each period missing between two others.

    Each row also makes the rows up to the next one, so nothing is joined and
    ``totals`` is computed once.
    """
    upcoming = F.lead(period).over(_by(keys).orderBy(period))
    until = F.coalesce(upcoming - F.expr(step), F.col(period)).cast("date")
    periods = F.sequence(F.col(period), F.col("_until"), F.expr(step))
    return (
        totals.withColumn("_until", until)
        .select(*keys, "t", F.posexplode(periods).alias("_i", period))
        .select(*keys, period, F.when(F.col("_i") == 0, F.col("t")).alias("t"))
    )


def mom_change(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Month-over-month change over a gap-free month range per ledger.

    Empty months count as 0; the change is 0 for the first month and where
    the previous month is 0, and -1 for an empty month after an active one.
    """
    monthly = df.groupBy(*keys, month_start("date").alias("month")).agg(F.sum("amount").alias("t"))
    filled = _without_gaps(monthly, keys, "month", "INTERVAL 1 MONTH").select(
        *keys, "month", F.coalesce("t", F.lit(0)).cast("decimal(28,2)").alias("total")
    )
    prev = F.lag("total").over(_by(keys).orderBy("month"))
    return filled.select(*keys, "month", "total", safe_div(F.col("total") - prev, prev).alias("change"))


MOM_CHANGE_SQL = with_clean_ledger(
    """
, monthly AS (SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(amount) AS t FROM v GROUP BY 1, 2),
spine AS (
  SELECT account_id, CAST(m AS DATE) AS month
  FROM (SELECT account_id, min(month) AS lo, max(month) AS hi FROM monthly GROUP BY 1),
       generate_series(lo, hi, INTERVAL 1 MONTH) g(m)
),
filled AS (
  SELECT s.account_id, s.month, coalesce(m.t, 0) AS total
  FROM spine s LEFT JOIN monthly m USING (account_id, month)
)
SELECT account_id, month, total,
       coalesce(CAST(total - lag(total) OVER w AS DOUBLE) / nullif(CAST(lag(total) OVER w AS DOUBLE), 0), 0) AS change
FROM filled WINDOW w AS (PARTITION BY account_id ORDER BY month)
"""
)


def running_spending(df: DataFrame, keys: Keys = ACCOUNT, reset_yearly: bool = False) -> DataFrame:
    """Running total at every day from each ledger's first to last date.

    Daily totals come first; days without rows are filled in and a running
    sum is taken per ledger (and per year when ``reset_yearly``).
    """
    daily = df.groupBy(*keys, "date").agg(F.sum("amount").alias("t"))
    filled = _without_gaps(daily, keys, "date", "INTERVAL 1 DAY")
    part = [*keys, F.year("date")] if reset_yearly else list(keys)
    w = Window.partitionBy(*part).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    name = "ytd" if reset_yearly else "cumulative"
    return filled.select(*keys, "date", as_money(F.coalesce(F.sum("t").over(w), F.lit(0))).alias(name))


def cumulative_spending(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """All-time running total per day; it never resets."""
    return running_spending(df, keys, reset_yearly=False)


def ytd_spending(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Year-to-date running total per day, resetting each January 1."""
    return running_spending(df, keys, reset_yearly=True)


_RUNNING_SQL = """
, daily AS (SELECT account_id, date, sum(amount) AS t FROM v GROUP BY 1, 2),
spine AS (
  SELECT account_id, CAST(d AS DATE) AS date
  FROM (SELECT account_id, min(date) AS lo, max(date) AS hi FROM daily GROUP BY 1),
       generate_series(lo, hi, INTERVAL 1 DAY) g(d)
)
SELECT s.account_id, s.date,
       coalesce(sum(d.t) OVER (PARTITION BY s.account_id{part} ORDER BY s.date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS {name}
FROM spine s LEFT JOIN daily d USING (account_id, date)
"""

CUMULATIVE_SPENDING_SQL = with_clean_ledger(_RUNNING_SQL.format(part="", name="cumulative"))
YTD_SPENDING_SQL = with_clean_ledger(_RUNNING_SQL.format(part=", year(s.date)", name="ytd"))


def category_share(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Each category's share of the ledger's spend, NULL categories included in the denominator.

    Only the category filter is lifted for the denominator, so any other
    slice applied to ``df`` stays in both parts of the ratio.
    """
    totals = df.groupBy(*keys, "category").agg(F.sum("amount").alias("t"))
    w = _by(keys)
    return (
        totals.select(*keys, "category", "t", F.sum("t").over(w).alias("a"))
        .filter(F.col("category").isNotNull())
        .select(
            *keys,
            "category",
            as_money("t").alias("total"),
            as_money("a").alias("account_total"),
            safe_div("t", "a").alias("share"),
        )
    )


CATEGORY_SHARE_SQL = with_clean_ledger(
    """
SELECT account_id, category, total, account_total,
       coalesce(CAST(total AS DOUBLE) / nullif(CAST(account_total AS DOUBLE), 0), 0) AS share
FROM (SELECT account_id, category, sum(amount) AS total,
             sum(sum(amount)) OVER (PARTITION BY account_id) AS account_total
      FROM v GROUP BY 1, 2)
WHERE category IS NOT NULL
"""
)


def range_forecast(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """The measure-style next-month forecast: ``hi + (hi - lo) / (n - 1)``.

    ``hi`` is the largest month, not the latest, so it never slopes down; it
    is kept for parity with the measure. ``linear_forecast`` is the real trend.
    """
    monthly = df.groupBy(*keys, month_start("date").alias("month")).agg(F.sum("amount").alias("t"))
    agg = monthly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), as_money(F.max("t")).alias("hi"), as_money(F.min("t")).alias("lo")
    )
    step = F.try_divide((F.col("hi") - F.col("lo")).cast("double"), (F.col("n") - 1).cast("double"))
    return agg.withColumn(
        "forecast", F.when(F.col("n") == 1, F.col("hi").cast("double")).otherwise(F.col("hi").cast("double") + step)
    )


RANGE_FORECAST_SQL = with_clean_ledger(
    """
SELECT account_id, count(*) AS n, max(t) AS hi, min(t) AS lo,
       CASE WHEN count(*) = 1 THEN CAST(max(t) AS DOUBLE)
            ELSE CAST(max(t) AS DOUBLE) + CAST(max(t) - min(t) AS DOUBLE) / (count(*) - 1) END AS forecast
FROM (SELECT account_id, date_trunc('month', date) AS month, sum(amount) AS t FROM v GROUP BY 1, 2)
GROUP BY 1
"""
)


def days_until_budget_exceeded(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Per category and month: days the remaining budget lasts at the observed rate."""
    cells = (
        df.filter(F.col("category").isNotNull())
        .groupBy(*keys, "category", month_start("date").alias("month"))
        .agg(
            as_money(F.sum("amount")).alias("total"),
            F.coalesce(F.max("budget_allocated"), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("budget"),
            F.countDistinct("date").alias("active_days"),
        )
    )
    return cells.withColumn("days_left", days_left("budget", "total", "active_days"))


DAYS_UNTIL_BUDGET_EXCEEDED_SQL = with_clean_ledger(
    """
SELECT account_id, category, month, total, budget, active_days,
       CASE WHEN budget > total THEN coalesce(
            CAST(budget - total AS DOUBLE) / nullif(CAST(total AS DOUBLE) / active_days, 0), 0)
            ELSE 0 END AS days_left
FROM (SELECT account_id, category, CAST(date_trunc('month', date) AS DATE) AS month,
             sum(amount) AS total, coalesce(max(budget_allocated), 0) AS budget,
             count(DISTINCT date) AS active_days
      FROM v WHERE category IS NOT NULL GROUP BY 1, 2, 3)
"""
)
