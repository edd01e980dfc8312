"""What each ledger spends beside others of its kind.

Medians and ranks need the spending of a whole segment in order. A segment may
hold most accounts, so nothing is sorted in one group: all totals are numbered
by sorted ranges (see ``prepare.sequence_numbers``). Peers without spend in a
category are not written out as zeros but counted, and their place in the
order is worked out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_start
from ledgerlens.functions.money import as_money
from ledgerlens.operators.prepare import sequence_numbers
from ledgerlens.sources.ledger import with_clean_ledger
from ledgerlens.sources.tables import written_once


def peer_comparison(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """``spent`` per account, category and month beside the account's ``segment``.

    ``peers`` counts the segment's accounts with any transaction that month,
    the account itself included; ``peer_median`` is the median of what they
    spent in the category and ``below`` how many spent less than the account.
    Accounts that ``accounts`` doesn't list are left out.
    """
    totals = df.groupBy("account_id", "category", month_start("date").alias("month")).agg(as_money(F.sum("amount")).alias("spent"))
    cells = written_once(totals.join(accounts.select("account_id", "segment"), "account_id"), "segment-spend")
    active = cells.select("segment", "month", "account_id").distinct().groupBy("segment", "month").agg(F.count(F.lit(1)).alias("peers"))
    group = ["segment", "category", "month"]
    known = cells.filter("category is not null")
    sizes = known.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("spent") < 0).alias("refunded"))
    sizes = sizes.join(active, ["segment", "month"]).withColumn("without", F.col("peers") - F.col("n"))
    ranked = sequence_numbers(known, group, ("spent", "account_id")).join(sizes, group)
    # Those without spend stand behind the refunded and before all others.
    place = F.col("seq") + F.when(F.col("seq") > F.col("refunded"), F.col("without")).otherwise(0)
    middle = (place == F.expr("(peers + 1) div 2")).cast("int") + (place == F.expr("peers div 2 + 1")).cast("int")
    medians = ranked.groupBy(*group).agg((F.sum(F.col("spent") * middle) / 2).cast("double").alias("peer_median"))
    # Equal totals share the place of the first.
    fewer = ranked.groupBy(*group, "spent").agg((F.min("seq") - 1).alias("fewer"))
    below = F.col("fewer") + F.when(F.col("spent") > 0, F.col("without")).otherwise(0)
    return ranked.join(medians, group).join(fewer, [*group, "spent"]).select(
        "account_id", "category", "month", "segment", "spent", "peers", "peer_median", below.alias("below")
    )


PEER_COMPARISON_SQL = with_clean_ledger(
    """
, c AS (SELECT account_id, segment, category, CAST(date_trunc('month', date) AS DATE) AS month, sum(amount) AS spent
        FROM v JOIN accounts USING (account_id) GROUP BY 1, 2, 3, 4),
p AS (SELECT DISTINCT account_id, segment, month FROM c)
SELECT c.account_id, c.category, c.month, c.segment, c.spent, count(*) AS peers,
       median(CAST(coalesce(o.spent, 0) AS DOUBLE)) AS peer_median, count_if(coalesce(o.spent, 0) < c.spent) AS below
FROM c JOIN p ON p.segment = c.segment AND p.month = c.month
LEFT JOIN c o ON o.account_id = p.account_id AND o.month = p.month AND o.category = c.category
WHERE c.category IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""
)
