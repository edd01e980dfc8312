"""Spend and budget reports over a clean ledger.

Every function takes a clean ledger (see ``sources.ledger.clean_ledger``) and
``keys``, the columns that identify one ledger inside the table, by default
``("account_id",)``. ``keys=()`` treats the whole table as a single ledger.

Budgets repeat the category's monthly budget on every transaction, so they
are never summed over rows: each (category, month) cell contributes its
largest non-null ``budget_allocated`` once, and only where the cell has rows.

Grouped outputs drop NULL categories, vendors and payment methods, but those
rows still count in totals that are not split by that column.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import (
    month_key,
    month_label,
    month_start,
    weekday_name,
    weekday_no,
)
from ledgerlens.functions.ledgers import join_ledgers
from ledgerlens.functions.money import as_money, money_sum, ratio
from ledgerlens.sources.ledger import FIXED_COSTS, LEDGER_COLUMNS, with_clean_ledger

Keys = Sequence[str]
ACCOUNT = ("account_id",)


def _by(keys: Keys):
    """Window partition over the ledger keys (one partition when empty)."""
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


# ---------------------------------------------------------------------------
# Row-level projections and filters
# ---------------------------------------------------------------------------


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``month``, ``month_key``, ``month_label``, ``weekday``, ``weekday_no``."""
    return df.withColumns(
        {
            "month": month_start("date"),
            "month_key": month_key("date"),
            "month_label": month_label("date"),
            "weekday": weekday_name("date"),
            "weekday_no": weekday_no("date"),
        }
    )


WITH_CALENDAR_SQL = with_clean_ledger(
    """
SELECT transaction_id, account_id, date,
       CAST(date_trunc('month', date) AS DATE) AS month,
       strftime(date, '%Y-%m') AS month_key,
       strftime(date, '%b %Y') AS month_label,
       dayname(date) AS weekday,
       CAST(isodow(date) AS INTEGER) AS weekday_no
FROM v
"""
)


def exclude_fixed_costs(df: DataFrame, fixed: Sequence[str] = FIXED_COSTS) -> DataFrame:
    """Drop rows whose category is exactly one of ``fixed``; NULL categories stay."""
    return df.filter(~F.coalesce(F.col("category").isin(list(fixed)), F.lit(False)))


EXCLUDE_FIXED_COSTS_SQL = with_clean_ledger(
    """
SELECT * FROM v
WHERE category IS NULL OR category NOT IN ('Rent', 'Utilities', 'Subscriptions')
"""
)


def slice_ledger(
    df: DataFrame,
    payment_method: str | None = None,
    category: str | None = None,
    vendor: str | None = None,
) -> DataFrame:
    """Rows equal to every given value; an unset value means all rows.

    Comparison is exact, and a NULL column never matches a set value.
    """
    cond = F.lit(True)
    for name, value in (("payment_method", payment_method), ("category", category), ("vendor", vendor)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


SLICE_LEDGER_SQL = with_clean_ledger("SELECT * FROM v WHERE payment_method = 'Cash'")


# ---------------------------------------------------------------------------
# Budget cells
# ---------------------------------------------------------------------------


def category_month_cells(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Per keys, non-null category and month with rows: spent, txns, budget.

    ``budget`` is the cell's largest non-null ``budget_allocated`` (NULL when
    all are NULL). This is the grain at which budgets are de-duplicated.
    """
    return (
        df.filter(F.col("category").isNotNull())
        .groupBy(*keys, "category", month_start("date").alias("month"))
        .agg(
            F.sum("amount").alias("spent"),
            F.count(F.lit(1)).alias("txns"),
            F.max("budget_allocated").alias("budget"),
        )
    )


def dedupe_budget(df: DataFrame, keys: Keys = ACCOUNT, pick: str = "max") -> DataFrame:
    """One budget per keys, category and month from the repeated row budgets.

    ``pick="max"`` takes the largest non-null budget of the cell; ``"first"``
    takes the non-null budget of the earliest row (ties to the smallest
    ``transaction_id``). Never an arbitrary copy.
    """
    base = df.filter(F.col("category").isNotNull()).groupBy(*keys, "category", month_start("date").alias("month"))
    if pick == "max":
        agg = F.max("budget_allocated")
    elif pick == "first":
        order = F.when(F.col("budget_allocated").isNotNull(), F.struct("date", "transaction_id"))
        agg = F.min_by("budget_allocated", order)
    else:
        raise ValueError(f"pick must be 'max' or 'first', not {pick!r}")
    return base.agg(agg.cast("decimal(18,2)").alias("budget"))


DEDUPE_BUDGET_SQL = with_clean_ledger(
    """
SELECT account_id, category, CAST(date_trunc('month', date) AS DATE) AS month,
       max(budget_allocated) AS budget
FROM v WHERE category IS NOT NULL
GROUP BY 1, 2, 3
"""
)


def budget_status(df: DataFrame, keys: Keys = ACCOUNT, tolerance: float = 0.10) -> DataFrame:
    """Flag each category and month as over budget and as over the tolerance.

    Both comparisons are strict and exact in decimal; both flags are NULL
    when the cell has no budget.
    """
    factor = F.lit(Decimal(str(1 + tolerance)))
    cells = category_month_cells(df, keys)
    return cells.select(
        *keys,
        "category",
        "month",
        as_money("spent").alias("spent"),
        F.col("budget").cast("decimal(18,2)").alias("budget"),
        (F.col("spent") > F.col("budget")).alias("over_budget"),
        (F.col("spent") > F.col("budget") * factor).alias("over_tolerance"),
    )


BUDGET_STATUS_SQL = with_clean_ledger(
    """
SELECT account_id, category, CAST(date_trunc('month', date) AS DATE) AS month,
       sum(amount) AS spent, max(budget_allocated) AS budget,
       sum(amount) > max(budget_allocated) AS over_budget,
       sum(amount) > max(budget_allocated) * 1.10 AS over_tolerance
FROM v WHERE category IS NOT NULL
GROUP BY 1, 2, 3
"""
)


# ---------------------------------------------------------------------------
# Monthly aggregates
# ---------------------------------------------------------------------------


def monthly_spend(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Total and count per keys and month with rows; empty months are absent."""
    return df.groupBy(*keys, month_start("date").alias("month")).agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("txns")
    )


MONTHLY_SPEND_SQL = with_clean_ledger(
    """
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month,
       sum(amount) AS total, count(*) AS txns
FROM v GROUP BY 1, 2
"""
)


def monthly_vs_budget(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Monthly spend against the de-duplicated budget, with the variance.

    Two aggregation levels: (keys, category, month) takes each cell's budget
    once, then (keys, month) sums spend over every row (NULL categories too)
    and budgets over the non-null categories.
    """
    cells = df.groupBy(*keys, "category", month_start("date").alias("month")).agg(
        F.sum("amount").alias("s"),
        F.when(F.col("category").isNotNull(), F.max("budget_allocated")).alias("b"),
    )
    return (
        cells.groupBy(*keys, "month")
        .agg(F.sum("s").alias("spent"), money_sum("b").alias("budget"))
        .withColumn("spent", as_money("spent"))
        .withColumn("variance", as_money(F.col("spent") - F.col("budget")))
    )


def vendor_key(c: str | Column) -> Column:
    """Merchant text with outer spaces trimmed, inner runs of spaces made one, lower case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(col, " +", " ")))


def kpi_by_vendor_month(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Spend, count and mean per ledger, normalised vendor and month.

    Vendor text that differs only in case or spaces meets under one key;
    rows without a vendor are left out.
    """
    v = df.filter(F.col("vendor").isNotNull()).withColumn("vendor_key", vendor_key("vendor"))
    return v.groupBy(*keys, "vendor_key", month_start("date").alias("month")).agg(
        as_money(F.sum("amount")).alias("total"),
        F.count(F.lit(1)).alias("txns"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"),
    )


KPI_BY_VENDOR_MONTH_SQL = with_clean_ledger(
    """
SELECT account_id, lower(trim(regexp_replace(vendor, ' +', ' ', 'g'), ' ')) AS vendor_key,
       CAST(date_trunc('month', date) AS DATE) AS month, sum(amount) AS total, count(*) AS txns,
       avg(CAST(amount AS DOUBLE)) AS avg_amount
FROM v WHERE vendor IS NOT NULL GROUP BY 1, 2, 3
"""
)


def monthly_vs_plan(df: DataFrame, plans: DataFrame, keys: Keys = ACCOUNT, plan_col: str = "monthly_budget") -> DataFrame:
    """Monthly spend beside a budget kept apart from the ledger, one per ledger.

    ``plans`` holds ``keys`` and ``plan_col`` (such as an account's total
    monthly budget); ledgers without a plan get NULL plan and variance.
    Several plans of one ledger are added up.
    """
    monthly = df.groupBy(*keys, month_start("date").alias("month")).agg(F.sum("amount").alias("spent"))
    plan = plans.groupBy(*keys).agg(F.sum(F.col(plan_col).cast("decimal(18,2)")).cast("decimal(18,2)").alias("plan"))
    j = join_ledgers(monthly, plan, keys)
    return j.select(
        *keys,
        "month",
        as_money("spent").alias("spent"),
        "plan",
        as_money(F.col("spent") - F.col("plan")).alias("variance"),
        (F.col("spent") > F.col("plan")).alias("over_plan"),
    )


MONTHLY_VS_PLAN_SQL = with_clean_ledger(
    """
SELECT m.account_id, m.month, m.spent, a.monthly_budget AS plan, m.spent - a.monthly_budget AS variance,
       m.spent > a.monthly_budget AS over_plan
FROM (SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(amount) AS spent FROM v GROUP BY 1, 2) m
LEFT JOIN accounts a ON a.account_id = m.account_id
"""
)


MONTHLY_VS_BUDGET_SQL = with_clean_ledger(
    """
, cells AS (
  SELECT account_id, category, CAST(date_trunc('month', date) AS DATE) AS month,
         sum(amount) AS s,
         CASE WHEN category IS NOT NULL THEN max(budget_allocated) END AS b
  FROM v GROUP BY 1, 2, 3
)
SELECT account_id, month, sum(s) AS spent, coalesce(sum(b), 0) AS budget,
       sum(s) - coalesce(sum(b), 0) AS variance
FROM cells GROUP BY 1, 2
"""
)


def month_category_matrix(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Spend per observed month and category in long form, zero-filled.

    Observed months are those with any row; categories are the ledger's
    non-null categories. Transactions are read once and summed to cells; each
    category then looks its cells up by the ledger's list of months, which is
    as short as the time span.
    """
    cells = df.groupBy(*keys, month_start("date").alias("month"), "category").agg(F.sum("amount").alias("t"))
    cells = cells.withColumn("months", F.collect_set("month").over(_by(keys)))
    by_category = (
        cells.filter(F.col("category").isNotNull())
        .groupBy(*keys, "category")
        .agg(F.first("months").alias("months"), F.map_from_entries(F.collect_list(F.struct("month", "t"))).alias("spent"))
    )
    return by_category.select(*keys, F.explode("months").alias("month"), "category", "spent").select(
        *keys,
        "month",
        "category",
        F.coalesce(F.try_element_at("spent", F.col("month")), F.lit(0)).cast("decimal(28,2)").alias("total"),
    )


MONTH_CATEGORY_MATRIX_SQL = with_clean_ledger(
    """
, months AS (SELECT DISTINCT account_id, CAST(date_trunc('month', date) AS DATE) AS month FROM v),
cats AS (SELECT DISTINCT account_id, category FROM v WHERE category IS NOT NULL),
totals AS (
  SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, category, sum(amount) AS t
  FROM v WHERE category IS NOT NULL GROUP BY 1, 2, 3
)
SELECT m.account_id, m.month, c.category, coalesce(t.t, 0) AS total
FROM months m JOIN cats c USING (account_id)
LEFT JOIN totals t ON t.account_id = m.account_id AND t.month = m.month AND t.category = c.category
"""
)


def period_index(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Observed months numbered 0, 1, 2, ... per ledger, with their totals."""
    monthly = df.groupBy(*keys, month_start("date").alias("month")).agg(F.sum("amount").alias("total"))
    w = _by(keys).orderBy("month")
    return monthly.select(*keys, "month", (F.row_number().over(w) - 1).cast("int").alias("idx"), "total")


PERIOD_INDEX_SQL = with_clean_ledger(
    """
SELECT account_id, month,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY month) - 1 AS INTEGER) AS idx,
       total
FROM (SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(amount) AS total
      FROM v GROUP BY 1, 2)
"""
)


def future_months(df: DataFrame, keys: Keys = ACCOUNT, horizon: int = 3) -> DataFrame:
    """The month starts ``h = 1..horizon`` after each ledger's last month."""
    last = df.groupBy(*keys).agg(month_start(F.max("date")).alias("last"))
    return last.select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "last"
    ).select(*keys, F.col("h").cast("int").alias("h"), F.add_months("last", F.col("h")).alias("month"))


FUTURE_MONTHS_SQL = with_clean_ledger(
    """
SELECT account_id, CAST(h AS INTEGER) AS h,
       CAST(date_trunc('month', max_date) + INTERVAL (h) MONTH AS DATE) AS month
FROM (SELECT account_id, max(date) AS max_date FROM v GROUP BY 1), range(1, 4) t(h)
"""
)


def calendar_days(df: DataFrame) -> DataFrame:
    """A gap-free date table over the whole calendar years the ledger touches."""
    bounds = df.agg(F.year(F.min("date")).alias("y0"), F.year(F.max("date")).alias("y1"))
    days = bounds.select(
        F.explode(
            F.sequence(F.make_date("y0", F.lit(1), F.lit(1)), F.make_date("y1", F.lit(12), F.lit(31)), F.expr("INTERVAL 1 DAY"))
        ).alias("date")
    )
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month_no"),
        month_start("date").alias("month"),
    )


CALENDAR_DAYS_SQL = with_clean_ledger(
    """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month_no,
       CAST(date_trunc('month', d) AS DATE) AS month
FROM (SELECT make_date(CAST(year(min(date)) AS BIGINT), 1, 1) AS lo,
             make_date(CAST(year(max(date)) AS BIGINT), 12, 31) AS hi FROM v) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
"""
)


# ---------------------------------------------------------------------------
# Category, vendor and method reports
# ---------------------------------------------------------------------------



def join_calendar(df: DataFrame, cal: DataFrame | None = None) -> DataFrame:
    """Each transaction beside its day's row of the date table (many to one).

    ``cal`` defaults to ``calendar_days(df)``. The date table has one row
    per day of the years the ledger spans, so its size follows the span,
    not the row count, and Spark broadcasts it. Rows without a date keep NULL calendar columns.
    """
    cal = calendar_days(df) if cal is None else cal
    extra = [c for c in cal.columns if c != "date" and c not in df.columns]
    return df.join(cal.select("date", *extra), on="date", how="left")


JOIN_CALENDAR_SQL = with_clean_ledger(
    """
SELECT v.transaction_id, v.account_id, v.date, CAST(year(c.date) AS INTEGER) AS year,
       CAST(month(c.date) AS INTEGER) AS month_no, CAST(date_trunc('month', c.date) AS DATE) AS month
FROM v LEFT JOIN (
  SELECT CAST(unnest(generate_series(make_date(CAST(min(year(date)) AS BIGINT), 1, 1),
                                     make_date(CAST(max(year(date)) AS BIGINT), 12, 31), INTERVAL 1 DAY)) AS DATE) AS date
  FROM v) c ON c.date = v.date
"""
)

def category_breakdown(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Spend per category, its share of the ledger's categorised total, rank."""
    totals = df.filter(F.col("category").isNotNull()).groupBy(*keys, "category").agg(F.sum("amount").alias("total"))
    w = _by(keys)
    return totals.select(
        *keys,
        "category",
        as_money("total").alias("total"),
        as_money(F.sum("total").over(w)).alias("grand_total"),
        ratio(F.col("total"), F.sum("total").over(w)).alias("share"),
        F.row_number().over(w.orderBy(F.desc("total"), "category")).alias("rank"),
    )


CATEGORY_BREAKDOWN_SQL = with_clean_ledger(
    """
SELECT account_id, category, total,
       sum(total) OVER (PARTITION BY account_id) AS grand_total,
       CAST(total AS DOUBLE) / nullif(CAST(sum(total) OVER (PARTITION BY account_id) AS DOUBLE), 0) AS share,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY total DESC, category) AS INTEGER) AS rank
FROM (SELECT account_id, category, sum(amount) AS total FROM v WHERE category IS NOT NULL GROUP BY 1, 2)
"""
)


def budget_vs_actual(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Per category: budget summed over its active months, actual, variance."""
    cells = category_month_cells(df, keys)
    return (
        cells.groupBy(*keys, "category")
        .agg(money_sum("budget").alias("budget"), as_money(F.sum("spent")).alias("actual"))
        .withColumn("variance", as_money(F.col("actual") - F.col("budget")))
        .select(*keys, "category", "budget", "actual", "variance")
    )


BUDGET_VS_ACTUAL_SQL = with_clean_ledger(
    """
SELECT account_id, category, coalesce(sum(b), 0) AS budget, sum(s) AS actual,
       sum(s) - coalesce(sum(b), 0) AS variance
FROM (SELECT account_id, category, date_trunc('month', date) AS month,
             sum(amount) AS s, max(budget_allocated) AS b
      FROM v WHERE category IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""
)


def weekday_of(number: str) -> Column:
    """The name of weekday 1 to 7; 2024-01-01 was a Monday, so adding days to it names each one."""
    return weekday_name(F.date_add(F.lit("2024-01-01").cast("date"), (F.col(number) - 1).cast("int")))


def weekday_heatmap(df: DataFrame, keys: Keys = ACCOUNT, agg: str = "mean") -> DataFrame:
    """Category by weekday, seven rows per category, Monday first, zero-filled.

    ``agg="mean"`` gives the mean transaction; ``agg="sum"`` the total.
    """
    if agg == "mean":
        value = F.avg(F.col("amount").cast("double"))
        zero = F.lit(0.0)
    elif agg == "sum":
        value = F.sum("amount")
        zero = F.lit(0).cast("decimal(28,2)")
    else:
        raise ValueError(f"agg must be 'mean' or 'sum', not {agg!r}")
    cells = (
        df.filter(F.col("category").isNotNull())
        .groupBy(*keys, "category", weekday_no("date").alias("weekday_no"))
        .agg(value.alias("v"))
    )
    by_category = cells.groupBy(*keys, "category").agg(
        F.map_from_entries(F.collect_list(F.struct("weekday_no", "v"))).alias("spent")
    )
    days = by_category.select("*", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday_no"))
    out = days.select(
        *keys,
        "category",
        weekday_of("weekday_no").alias("weekday"),
        "weekday_no",
        F.coalesce(F.try_element_at("spent", F.col("weekday_no")), zero).alias("value"),
    )
    if agg == "sum":
        out = out.withColumn("value", as_money("value"))
    return out


_WEEKDAY_HEATMAP_SQL = """
, cells AS (
  SELECT account_id, category, CAST(isodow(date) AS INTEGER) AS weekday_no, {agg} AS v
  FROM v WHERE category IS NOT NULL GROUP BY 1, 2, 3
),
cats AS (SELECT DISTINCT account_id, category FROM cells),
days AS (SELECT CAST(i AS INTEGER) AS weekday_no, dayname(DATE '2024-01-01' + CAST(i - 1 AS INTEGER)) AS weekday
         FROM range(1, 8) r(i))
SELECT c.account_id, c.category, d.weekday, d.weekday_no, coalesce(x.v, 0) AS value
FROM cats c CROSS JOIN days d
LEFT JOIN cells x ON x.account_id = c.account_id AND x.category = c.category AND x.weekday_no = d.weekday_no
"""

WEEKDAY_HEATMAP_MEAN_SQL = with_clean_ledger(_WEEKDAY_HEATMAP_SQL.format(agg="avg(CAST(amount AS DOUBLE))"))
WEEKDAY_HEATMAP_SUM_SQL = with_clean_ledger(_WEEKDAY_HEATMAP_SQL.format(agg="sum(amount)"))


def payment_method_summary(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Total and count per payment method, ranked by total descending."""
    totals = (
        df.filter(F.col("payment_method").isNotNull())
        .groupBy(*keys, "payment_method")
        .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("txns"))
    )
    w = _by(keys).orderBy(F.desc("total"), "payment_method")
    return totals.select(
        *keys, "payment_method", as_money("total").alias("total"), "txns", F.row_number().over(w).alias("rank")
    )


PAYMENT_METHOD_SUMMARY_SQL = with_clean_ledger(
    """
SELECT account_id, payment_method, total, txns,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY total DESC, payment_method) AS INTEGER) AS rank
FROM (SELECT account_id, payment_method, sum(amount) AS total, count(*) AS txns
      FROM v WHERE payment_method IS NOT NULL GROUP BY 1, 2)
"""
)


def daily_totals(df: DataFrame, keys: Keys = ACCOUNT, fixed: Sequence[str] = FIXED_COSTS) -> DataFrame:
    """Variable-cost spend per day that has any; fixed-cost-only days are absent."""
    return exclude_fixed_costs(df, fixed).groupBy(*keys, "date").agg(as_money(F.sum("amount")).alias("total"))


DAILY_TOTALS_SQL = with_clean_ledger(
    """
SELECT account_id, date, sum(amount) AS total
FROM v WHERE category IS NULL OR category NOT IN ('Rent', 'Utilities', 'Subscriptions')
GROUP BY 1, 2
"""
)


def ledger_summary(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Transaction count, first and last date, total and mean per ledger."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("txns"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            as_money(F.sum("amount")).alias("total"),
        )
        .withColumn("mean_amount", ratio("total", "txns"))
    )


LEDGER_SUMMARY_SQL = with_clean_ledger(
    """
SELECT account_id, count(*) AS txns, min(date) AS first_date, max(date) AS last_date,
       sum(amount) AS total, CAST(sum(amount) AS DOUBLE) / count(*) AS mean_amount
FROM v GROUP BY 1
"""
)


def category_summary(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Count, total and mean per category, ranked by total descending."""
    totals = (
        df.filter(F.col("category").isNotNull())
        .groupBy(*keys, "category")
        .agg(F.count(F.lit(1)).alias("txns"), F.sum("amount").alias("total"))
    )
    w = _by(keys).orderBy(F.desc("total"), "category")
    return totals.select(
        *keys,
        "category",
        "txns",
        as_money("total").alias("total"),
        ratio("total", "txns").alias("avg_amount"),
        F.row_number().over(w).alias("rank"),
    )


CATEGORY_SUMMARY_SQL = with_clean_ledger(
    """
SELECT account_id, category, txns, total, CAST(total AS DOUBLE) / txns AS avg_amount,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY total DESC, category) AS INTEGER) AS rank
FROM (SELECT account_id, category, count(*) AS txns, sum(amount) AS total
      FROM v WHERE category IS NOT NULL GROUP BY 1, 2)
"""
)


def slicer_options(df: DataFrame, keys: Keys = ACCOUNT, dim: str = "payment_method") -> DataFrame:
    """``All`` at position 0, then the ledger's distinct values in code-point order."""
    # A slicer's values fit on a menu, so each ledger's make one short list.
    listed = df.groupBy(*keys).agg(F.sort_array(F.collect_set(dim)).alias("_values"))
    return listed.select(*keys, F.posexplode(F.concat(F.array(F.lit("All")), "_values")).alias("position", "option"))


SLICER_OPTIONS_SQL = with_clean_ledger(
    """
SELECT DISTINCT account_id, 0 AS position, 'All' AS option FROM v
UNION ALL
SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY payment_method) AS INTEGER) AS position,
       payment_method AS option
FROM (SELECT DISTINCT account_id, payment_method FROM v WHERE payment_method IS NOT NULL)
"""
)


def top_vendors(df: DataFrame, keys: Keys = ACCOUNT, k: int = 12, with_counts: bool = True) -> DataFrame:
    """The ``k`` largest vendors per ledger by total, ties by vendor name.

    Vendors are aggregated first, so the ranking window only sees one row
    per vendor; the rank filter lets Spark keep a per-group top-k.
    """
    aggs = [F.sum("amount").alias("total")]
    if with_counts:
        aggs.append(F.count(F.lit(1)).alias("txns"))
    totals = df.filter(F.col("vendor").isNotNull()).groupBy(*keys, "vendor").agg(*aggs)
    w = _by(keys).orderBy(F.desc("total"), "vendor")
    cols = [*keys, F.col("rank"), "vendor", as_money("total").alias("total")]
    if with_counts:
        cols.append("txns")
    return totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(*cols)


TOP_VENDORS_SQL = with_clean_ledger(
    """
SELECT account_id, rank, vendor, total, txns FROM (
  SELECT account_id, vendor, total, txns,
         CAST(row_number() OVER (PARTITION BY account_id ORDER BY total DESC, vendor) AS INTEGER) AS rank
  FROM (SELECT account_id, vendor, sum(amount) AS total, count(*) AS txns
        FROM v WHERE vendor IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 12
"""
)

TOP10_VENDORS_SQL = with_clean_ledger(
    """
SELECT account_id, rank, vendor, total FROM (
  SELECT account_id, vendor, total,
         CAST(row_number() OVER (PARTITION BY account_id ORDER BY total DESC, vendor) AS INTEGER) AS rank
  FROM (SELECT account_id, vendor, sum(amount) AS total FROM v WHERE vendor IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""
)


__all__ = [
    "LEDGER_COLUMNS",
    "with_calendar",
    "exclude_fixed_costs",
    "slice_ledger",
    "category_month_cells",
    "dedupe_budget",
    "budget_status",
    "monthly_spend",
    "monthly_vs_budget",
    "month_category_matrix",
    "period_index",
    "future_months",
    "calendar_days",
    "category_breakdown",
    "budget_vs_actual",
    "weekday_of",
    "weekday_heatmap",
    "payment_method_summary",
    "daily_totals",
    "ledger_summary",
    "category_summary",
    "slicer_options",
    "top_vendors",
]
