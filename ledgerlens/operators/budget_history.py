"""Budgets as they changed: the plan in force each month, and the month a budget first moves.

``budget_settings`` hold one row for every time someone set a category's budget.
A month's plan is the sum over categories of the last budget set before the
month ends. Instead of matching every month with every earlier setting, each
setting becomes a change of the plan in the month it was made; a running sum
of those changes, over one row per ledger and month, is the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_start
from ledgerlens.functions.money import as_money
from ledgerlens.operators.reports import dedupe_budget, monthly_spend
from ledgerlens.sources.ledger import with_clean_ledger

Keys = Sequence[str]
ACCOUNT = ("account_id",)


def plan_changes(settings: DataFrame, keys: Keys = ACCOUNT, owner: Keys = ("account_id", "category")) -> DataFrame:
    """How the total plan moves, per ``keys`` and month with a setting.

    ``plan_change`` is the change of the sum, ``set_change`` that of the number
    of budgets in force. Of several settings of one budget (``owner``) in a
    month the last counts, as the month is compared as a whole; a NULL setting
    takes the budget out of force. Repeated rows change nothing.
    """
    last = settings.groupBy(*owner, month_start(F.col("updated_at").cast("date")).alias("month")).agg(
        F.max_by("monthly_budget", "updated_at").alias("budget")
    )
    before = F.lag("budget").over(Window.partitionBy(*owner).orderBy("month"))
    in_force = F.col("budget").isNotNull().cast("int")
    moved = last.withColumns(
        {
            "plan_change": F.coalesce("budget", F.lit(0)) - F.coalesce(before, F.lit(0)),
            "set_change": in_force - before.isNotNull().cast("int"),
        }
    )
    return moved.groupBy(*keys, "month").agg(F.sum("plan_change").alias("plan_change"), F.sum("set_change").alias("set_change"))


def budget_history(df: DataFrame, settings: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """``spent``, ``plan`` and ``variance`` per ledger and month with spend.

    A setting counts from the month it is made, never earlier. ``plan`` and
    ``variance`` are NULL while no budget is in force.
    """
    spend = monthly_spend(df, keys).select(*keys, "month", F.col("total").alias("spent"))
    months = spend.unionByName(plan_changes(settings, keys), allowMissingColumns=True).groupBy(*keys, "month")
    line = months.agg(*[F.sum(c).alias(c) for c in ("spent", "plan_change", "set_change")])
    so_far = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    plan = F.when(F.sum("set_change").over(so_far) > 0, as_money(F.sum("plan_change").over(so_far)))
    return (
        line.withColumn("plan", plan)
        .filter(F.col("spent").isNotNull())
        .select(*keys, "month", as_money("spent").alias("spent"), "plan", as_money(F.col("spent") - F.col("plan")).alias("variance"))
    )


BUDGET_HISTORY_SQL = with_clean_ledger(
    """
, m AS (SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(amount) AS spent FROM v GROUP BY 1, 2),
f AS (
  SELECT m.account_id, m.month, s.monthly_budget,
         row_number() OVER (PARTITION BY m.account_id, m.month, s.category ORDER BY s.updated_at DESC) AS age
  FROM m JOIN category_budgets s ON s.account_id = m.account_id AND s.updated_at < m.month + INTERVAL 1 MONTH
),
p AS (SELECT account_id, month, sum(monthly_budget) AS plan FROM f WHERE age = 1 GROUP BY 1, 2)
SELECT account_id, month, spent, plan, spent - plan AS variance FROM m LEFT JOIN p USING (account_id, month)
"""
)


def budget_rises(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """The first month in which a category's budget differs from its last known one, with both.

    Budgets are those repeated on transactions, one per month (the largest).
    Months without a budget are skipped. A fall counts like a rise; budgets
    that never change have no row.
    """
    cells = dedupe_budget(df, keys).filter(F.col("budget").isNotNull())
    before = F.lag("budget").over(Window.partitionBy(*keys, "category").orderBy("month"))
    changed = cells.withColumn("budget_before", before).filter(F.col("budget") != F.col("budget_before"))
    first = changed.groupBy(*keys, "category").agg(F.min(F.struct("month", "budget_before", F.col("budget").alias("budget_after"))).alias("c"))
    return first.select(*keys, "category", "c.*")


BUDGET_RISES_SQL = with_clean_ledger(
    """
, b AS (SELECT account_id, category, CAST(date_trunc('month', date) AS DATE) AS month, max(budget_allocated) AS budget
        FROM v WHERE category IS NOT NULL AND budget_allocated IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT *, lag(budget) OVER (PARTITION BY account_id, category ORDER BY month) AS budget_before FROM b)
SELECT DISTINCT ON (account_id, category) account_id, category, month, budget_before, budget AS budget_after
FROM c WHERE budget <> budget_before ORDER BY account_id, category, month
"""
)
