"""Dashboard panels precomputed for every slice of a dimension.

A dashboard offers ``All`` plus one entry per payment method. Instead of
recomputing each panel once per slice, every panel is one grouping-sets
aggregation: the set with the dimension gives the per-method rows and the
set without it gives ``All``, in a single scan and shuffle. ``All`` is told
apart by ``grouping(dim)``, never by a NULL test, so a NULL method is not
mistaken for ``All`` (its rows count in ``All`` only).

Zero fill happens per ledger, from the small lists of its slices and axis
values, never from a product over raw rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_key, weekday_no
from ledgerlens.functions.ledgers import join_ledgers
from ledgerlens.functions.money import as_money
from ledgerlens.operators.reports import weekday_of
from ledgerlens.sources.ledger import with_clean_ledger

Keys = Sequence[str]
ACCOUNT = ("account_id",)
ALL = "All"


def _by(keys: Keys):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def sliced_totals(df: DataFrame, axes: Sequence[str], keys: Keys = ACCOUNT, dim: str = "payment_method") -> DataFrame:
    """Sum of amount per keys, slice and ``axes``; ``slice`` is ``All`` or the value.

    Groups of a NULL ``dim`` value are dropped from the per-value set; their
    rows are part of ``All``.
    """
    ks, ax = list(keys), list(axes)
    sets = [[*ks, dim, *ax], [*ks, *ax]]
    agg = df.groupingSets(sets, *ks, dim, *ax).agg(F.sum("amount").alias("total"), F.grouping(dim).alias("_g"))
    agg = agg.filter((F.col("_g") == 1) | F.col(dim).isNotNull())
    return agg.select(
        *ks, F.when(F.col("_g") == 1, F.lit(ALL)).otherwise(F.col(dim)).alias("slice"), *ax, "total"
    )


def _by_slice(totals: DataFrame, axis: str, keys: Keys, extra: Sequence[str] = ()) -> DataFrame:
    """Per ledger and non-null ``axis`` value: all the ledger's ``slices``, and the ``cells`` that have a total."""
    known = totals.withColumn("slices", F.collect_set("slice").over(_by(keys)))
    return (
        known.filter(F.col(axis).isNotNull())
        .groupBy(*keys, axis)
        .agg(F.first("slices").alias("slices"), F.collect_list(F.struct("slice", *extra, "total")).alias("cells"))
    )


def _total(wanted: Callable[[Column], Column]) -> Column:
    """The total of the wanted cell, 0 if there is none."""
    return as_money(F.coalesce(F.try_element_at(F.filter("cells", wanted), F.lit(1))["total"], F.lit(0)))


def sliced_monthly(df: DataFrame, keys: Keys = ACCOUNT, dim: str = "payment_method") -> DataFrame:
    """Monthly total per slice on the ledger's months (``yyyy-MM``), zero-filled."""
    totals = sliced_totals(df.withColumn("month", month_key("date")), ["month"], keys, dim)
    rows = _by_slice(totals, "month", keys).select("*", F.explode("slices").alias("slice"))
    return rows.select(*keys, "slice", "month", _total(lambda c: c["slice"] == F.col("slice")).alias("total"))


def sliced_categories(df: DataFrame, keys: Keys = ACCOUNT, dim: str = "payment_method") -> DataFrame:
    """Category totals per slice, zero-filled, ranked by the ``All`` totals."""
    categories = _by_slice(sliced_totals(df, ["category"], keys, dim), "category", keys)
    categories = categories.withColumn("_all", _total(lambda c: c["slice"] == ALL))
    rank = F.row_number().over(_by(keys).orderBy(F.desc("_all"), "category"))
    rows = categories.withColumn("rank", rank).select("*", F.explode("slices").alias("slice"))
    return rows.select(*keys, "slice", "category", _total(lambda c: c["slice"] == F.col("slice")).alias("total"), "rank")


def sliced_heatmap(df: DataFrame, keys: Keys = ACCOUNT, dim: str = "payment_method") -> DataFrame:
    """Category by weekday totals per slice, zero-filled on both axes."""
    totals = sliced_totals(df.withColumn("weekday_no", weekday_no("date")), ["category", "weekday_no"], keys, dim)
    rows = _by_slice(totals, "category", keys, ["weekday_no"]).select("*", F.explode("slices").alias("slice"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday_no"))
    total = _total(lambda c: (c["slice"] == F.col("slice")) & (c["weekday_no"] == F.col("weekday_no")))
    return rows.select(*keys, "slice", "category", "weekday_no", weekday_of("weekday_no").alias("weekday"), total.alias("total"))


def sliced_top_vendors(df: DataFrame, keys: Keys = ACCOUNT, k: int = 10, dim: str = "payment_method") -> DataFrame:
    """Top ``k`` vendors re-ranked within each slice; no zero fill."""
    ven = df.filter(F.col("vendor").isNotNull())
    totals = sliced_totals(ven, ["vendor"], keys, dim)
    w = Window.partitionBy(*keys, "slice").orderBy(F.desc("total"), "vendor")
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(*keys, "slice", "rank", "vendor", as_money("total").alias("total"))
    )


_SLICES_SQL = """
, slices AS (
  SELECT DISTINCT account_id, 'All' AS slice FROM v
  UNION SELECT DISTINCT account_id, payment_method FROM v WHERE payment_method IS NOT NULL
)
"""

SLICED_CATEGORIES_SQL = with_clean_ledger(
    _SLICES_SQL
    + """
, tot AS (
  SELECT account_id, 'All' AS slice, category, sum(amount) AS total FROM v WHERE category IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT account_id, payment_method, category, sum(amount) FROM v
  WHERE category IS NOT NULL AND payment_method IS NOT NULL GROUP BY 1, 2, 3
),
ranks AS (
  SELECT account_id, category,
         CAST(row_number() OVER (PARTITION BY account_id ORDER BY total DESC, category) AS INTEGER) AS rank
  FROM tot WHERE slice = 'All'
)
SELECT s.account_id, s.slice, r.category, coalesce(t.total, 0) AS total, r.rank
FROM slices s JOIN ranks r USING (account_id)
LEFT JOIN tot t ON t.account_id = s.account_id AND t.slice = s.slice AND t.category = r.category
"""
)

SLICED_HEATMAP_SQL = with_clean_ledger(
    _SLICES_SQL
    + """
, tot AS (
  SELECT account_id, 'All' AS slice, category, CAST(isodow(date) AS INTEGER) AS weekday_no, sum(amount) AS total
  FROM v WHERE category IS NOT NULL GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT account_id, payment_method, category, CAST(isodow(date) AS INTEGER), sum(amount) FROM v
  WHERE category IS NOT NULL AND payment_method IS NOT NULL GROUP BY 1, 2, 3, 4
),
cats AS (SELECT DISTINCT account_id, category FROM v WHERE category IS NOT NULL),
days AS (SELECT CAST(i AS INTEGER) AS weekday_no, dayname(DATE '2024-01-01' + CAST(i - 1 AS INTEGER)) AS weekday
         FROM range(1, 8) r(i))
SELECT s.account_id, s.slice, c.category, d.weekday_no, d.weekday, coalesce(t.total, 0) AS total
FROM slices s JOIN cats c USING (account_id) CROSS JOIN days d
LEFT JOIN tot t ON t.account_id = s.account_id AND t.slice = s.slice AND t.category = c.category
               AND t.weekday_no = d.weekday_no
"""
)

SLICED_TOP_VENDORS_SQL = with_clean_ledger(
    """
, tot AS (
  SELECT account_id, 'All' AS slice, vendor, sum(amount) AS total FROM v WHERE vendor IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT account_id, payment_method, vendor, sum(amount) FROM v
  WHERE vendor IS NOT NULL AND payment_method IS NOT NULL GROUP BY 1, 2, 3
)
SELECT account_id, slice, rank, vendor, total FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY account_id, slice ORDER BY total DESC, vendor) AS INTEGER) AS rank
  FROM tot)
WHERE rank <= 10
"""
)


def current_budgets(settings: DataFrame) -> DataFrame:
    """Resolve a budget settings history into the current budget per category.

    Copies (equal account, category and time) count once. The latest
    ``updated_at`` wins, ties to the larger budget; a NULL budget stays NULL.
    ``account_total`` sums the non-null current budgets of the account.
    """
    order = F.struct("updated_at", "monthly_budget")
    cur = settings.groupBy("account_id", "category").agg(
        F.max_by("monthly_budget", order).alias("budget"), F.max("updated_at").alias("updated_at")
    )
    return cur.select(
        "account_id",
        "category",
        F.col("budget").cast("decimal(18,2)").alias("budget"),
        "updated_at",
        as_money(F.coalesce(F.sum("budget").over(Window.partitionBy("account_id")), F.lit(0))).alias("account_total"),
    )


CURRENT_CATEGORY_BUDGETS_SQL = """
SELECT account_id, category, arg_max_null(monthly_budget, (updated_at, coalesce(monthly_budget, -1e18))) AS budget,
       max(updated_at) AS updated_at,
       coalesce(sum(arg_max_null(monthly_budget, (updated_at, coalesce(monthly_budget, -1e18))))
                OVER (PARTITION BY account_id), 0) AS account_total
FROM category_budgets GROUP BY 1, 2
"""


def dashboard_panel(df: DataFrame, budgets: DataFrame, keys: Keys = ACCOUNT, dim: str = "payment_method") -> DataFrame:
    """Monthly totals per slice beside the account's current total budget.

    The budget line is not sliced: every row of an account carries the same
    sum of its current category budgets (0 when it has none).
    """
    monthly = sliced_monthly(df, keys, dim)
    totals = budgets.groupBy(*keys).agg(F.sum("budget").alias("account_total"))
    return join_ledgers(monthly, totals, keys).select(
        *keys, "slice", "month", "total", as_money(F.coalesce("account_total", F.lit(0))).alias("budget")
    )


DASHBOARD_BUILD_SQL = with_clean_ledger(
    _SLICES_SQL
    + """
, months AS (SELECT DISTINCT account_id, strftime(date, '%Y-%m') AS month FROM v),
tot AS (
  SELECT account_id, 'All' AS slice, strftime(date, '%Y-%m') AS month, sum(amount) AS total FROM v GROUP BY 1, 2, 3
  UNION ALL
  SELECT account_id, payment_method, strftime(date, '%Y-%m'), sum(amount) FROM v
  WHERE payment_method IS NOT NULL GROUP BY 1, 2, 3
),
cur AS (
  SELECT account_id, category, arg_max_null(monthly_budget, (updated_at, coalesce(monthly_budget, -1e18))) AS budget
  FROM category_budgets GROUP BY 1, 2
),
bud AS (SELECT account_id, coalesce(sum(budget), 0) AS budget FROM cur GROUP BY 1)
SELECT s.account_id, s.slice, m.month, coalesce(t.total, 0) AS total, coalesce(b.budget, 0) AS budget
FROM slices s JOIN months m USING (account_id)
LEFT JOIN tot t ON t.account_id = s.account_id AND t.slice = s.slice AND t.month = m.month
LEFT JOIN bud b ON b.account_id = s.account_id
"""
)
