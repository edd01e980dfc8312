"""Which reported totals a corrections feed changes, and by how much.

Every transaction of the ledger adds to its month and category as before. Only
those with a change add a difference: their old amount leaves its cell, their
new one enters the cell it now belongs to. The ledger is read once and meets
the changes on ``transaction_id``, on which its de-duplication has already
spread it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_start
from ledgerlens.functions.money import as_money
from ledgerlens.sources.changes import winning_changes
from ledgerlens.sources.ledger import with_clean_ledger

Keys = Sequence[str]
ACCOUNT = ("account_id",)


def restatement(df: DataFrame, changes: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """``spent_before``, ``spent_after`` and ``delta`` of every cell whose total changes.

    A cell is ``keys``, month and category as stored (NULL is one of its
    own). The latest change of a transaction counts, as in
    ``sources.changes``; one without date or amount removes it. All deltas
    add up to the change in total spend.
    """
    columns = [*dict.fromkeys([*keys, "date", "category", "amount"])]
    old = df.select("transaction_id", F.struct(*columns).alias("old"))
    new = winning_changes(changes).select(
        "transaction_id",
        F.lit(True).alias("changed"),
        F.when((F.col("op") != "delete") & F.col("date").isNotNull() & F.col("amount").isNotNull(), F.struct(*columns)).alias("new"),
    )
    both = old.join(new, "transaction_id", "full")

    def part(side: str, before: Column, delta: Column) -> Column:
        row = F.col(side)
        cell = [row[k].alias(k) for k in keys] + [month_start(row["date"]).alias("month"), row["category"].alias("category")]
        return F.struct(*cell, as_money(before).alias("spent_before"), as_money(delta).alias("delta"))

    zero = F.lit(0)
    left = part("old", F.col("old.amount"), F.when(F.col("changed"), -F.col("old.amount")).otherwise(zero))
    entered = part("new", zero, F.col("new.amount"))
    parts = F.array_compact(F.array(F.when(F.col("old").isNotNull(), left), F.when(F.col("new").isNotNull(), entered)))
    cells = both.select(F.inline(parts)).groupBy(*keys, "month", "category")
    sums = cells.agg(*[as_money(F.sum(c)).alias(c) for c in ("spent_before", "delta")]).filter(F.col("delta") != 0)
    after = as_money(F.col("spent_before") + F.col("delta")).alias("spent_after")
    return sums.select(*keys, "month", "category", "spent_before", after, "delta")


RESTATEMENT_SQL = with_clean_ledger(
    """
, w AS (SELECT * FROM txn_changes
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at DESC, change_id DESC) = 1),
a AS (SELECT account_id, date, category, amount FROM v ANTI JOIN w USING (transaction_id)
      UNION ALL SELECT account_id, date, category, amount FROM w WHERE op <> 'delete' AND date IS NOT NULL AND amount IS NOT NULL),
b AS (SELECT account_id, date_trunc('month', date) AS month, category, amount AS before, 0 AS after FROM v
      UNION ALL SELECT account_id, date_trunc('month', date), category, 0, amount FROM a)
SELECT account_id, CAST(month AS DATE) AS month, category, sum(before) AS spent_before, sum(after) AS spent_after,
       sum(after) - sum(before) AS delta
FROM b GROUP BY 1, 2, 3 HAVING sum(after) <> sum(before)
"""
)
