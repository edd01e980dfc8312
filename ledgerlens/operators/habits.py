"""What the ledger says about spending habits: recurring charges, seasons and standard categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_start
from ledgerlens.operators.merchants import comparable
from ledgerlens.sources.ledger import with_clean_ledger

Keys = Sequence[str]
ACCOUNT = ("account_id",)


def recurring_charges(df: DataFrame, keys: Keys = ACCOUNT, min_months: int = 3) -> DataFrame:
    """Runs of at least ``min_months`` months in a row with the same vendor and amount.

    Charges come less than twice a month on average. Vendors are compared
    without regard to spelling (see ``merchants.comparable``). ``running``
    tells whether the run reaches the ledger's last month. Refunds, zeros and
    rows without a vendor don't count, but for that last month.
    """
    last = df.groupBy(*keys).agg(month_start(F.max("date")).alias("ledger_month"))
    charge = [*keys, "vendor", "amount"]
    months = (
        df.filter("vendor is not null and amount > 0")
        .groupBy(*keys, comparable("vendor").alias("vendor"), "amount", month_start("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Most charges come in too few months; they leave before runs are gathered in memory.
    own = Window.partitionBy(*charge)
    may_run = months.withColumns({"place": F.row_number().over(own.orderBy("month")), "in_all": F.count(F.lit(1)).over(own)})
    may_run = may_run.filter(F.col("in_all") >= min_months)
    # Months in a row have the same distance to their position.
    run = F.year("month") * 12 + F.month("month") - F.col("place")
    runs = may_run.withColumn("run", run).groupBy(*charge, "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.sum("n").alias("charges"), F.count(F.lit(1)).alias("months")
    )
    kept = runs.filter((F.col("months") >= min_months) & (F.col("charges") < 2 * F.col("months")))
    kept = kept.join(last, list(keys)) if keys else kept.crossJoin(last)
    return kept.select(*charge, "first_month", "last_month", "charges", (F.col("last_month") == F.col("ledger_month")).alias("running"))


RECURRING_CHARGES_SQL = with_clean_ledger(
    """
, m AS (SELECT account_id, upper(replace(regexp_replace(trim(vendor, ' '), ' +', ' ', 'g'), 'ß', 'SS')) AS vendor, amount,
               CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n
        FROM v WHERE vendor IS NOT NULL AND amount > 0 GROUP BY 1, 2, 3, 4),
r AS (SELECT *, month - INTERVAL (row_number() OVER (PARTITION BY account_id, vendor, amount ORDER BY month)) MONTH AS run FROM m),
l AS (SELECT account_id, CAST(date_trunc('month', max(date)) AS DATE) AS ledger_month FROM v GROUP BY 1)
SELECT account_id, vendor, amount, min(month) AS first_month, max(month) AS last_month, sum(n) AS charges,
       max(month) = any_value(ledger_month) AS running
FROM r JOIN l USING (account_id) GROUP BY account_id, vendor, amount, run HAVING count(*) >= 3 AND sum(n) < 2 * count(*)
"""
)


def learn_seasonal_rules(df: DataFrame, rules: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """How a category's amounts rise or fall in each calendar month, beside the rule in use.

    Amounts are measured against what the same ledger usually spends in the
    category, so a month in which large spenders are busy doesn't count as
    dear. ``multiplier`` is 1 in the category's median month; ``rule`` is 1
    where ``rules`` has none. Only positive amounts with a category count.
    """
    cells = df.filter("category is not null and amount > 0").groupBy(*keys, "category", F.month("date").alias("month_no")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("double").alias("spent")
    )
    # At most twelve rows for each ledger and category.
    own = Window.partitionBy(*keys, "category")
    usual = F.col("n") * F.sum("spent").over(own) / F.sum("n").over(own)
    ratios = cells.withColumn("usual", usual).groupBy("category", "month_no").agg(
        F.sum("n").alias("txns"), (F.sum("spent") / F.sum("usual")).alias("ratio")
    )
    middle = F.median("ratio").over(Window.partitionBy("category"))
    in_use = rules.select("category", F.col("month_no").cast("int").alias("month_no"), F.col("multiplier").cast("double").alias("rule"))
    learned = ratios.withColumn("multiplier", F.col("ratio") / middle).join(in_use, ["category", "month_no"], "left")
    return learned.select("category", "month_no", "txns", "multiplier", F.coalesce("rule", F.lit(1.0)).alias("rule"))


LEARN_SEASONAL_RULES_SQL = with_clean_ledger(
    """
, p AS (SELECT category, CAST(month(date) AS INTEGER) AS month_no, CAST(amount AS DOUBLE) AS amount,
               avg(CAST(amount AS DOUBLE)) OVER (PARTITION BY account_id, category) AS usual
        FROM v WHERE category IS NOT NULL AND amount > 0),
r AS (SELECT category, month_no, count(*) AS txns, sum(amount) / sum(usual) AS ratio FROM p GROUP BY 1, 2)
SELECT r.category, r.month_no, txns, ratio / median(ratio) OVER (PARTITION BY r.category) AS multiplier,
       coalesce(CAST(s.multiplier AS DOUBLE), 1) AS rule
FROM r LEFT JOIN seasonal_rules s ON s.category = r.category AND s.month_no = r.month_no
"""
)


def repair_categories(df: DataFrame, standard: DataFrame) -> DataFrame:
    """``df`` with a standard ``category``, the one it had as ``stored``, and ``source``.

    Standard names are the categories of ``standard``; those that compare
    equal are one, under the name that sorts first. Where the stored text is
    none of them, the vendor's transactions that have one decide by majority
    (``source`` is ``vendor``, else ``category``; NULL if nobody knows).
    ``df`` is used twice, so pass a stored table.
    """
    names = standard.groupBy(comparable("category").alias("_text")).agg(F.min("category").alias("category"))
    named = df.withColumnsRenamed({"category": "stored"}).withColumn("_text", comparable("stored")).join(names, "_text", "left").drop("_text")
    named = named.withColumn("_vendor", comparable("vendor"))
    votes = named.filter("category is not null and _vendor is not null").groupBy("_vendor", "category").agg(F.count(F.lit(1)).alias("n"))
    chosen = votes.groupBy("_vendor").agg(F.min(F.struct(-F.col("n"), "category"))["category"].alias("_usual"))
    source = F.when(F.col("category").isNotNull(), "category").when(F.col("_usual").isNotNull(), "vendor")
    return named.join(chosen, "_vendor", "left").withColumns({"source": source, "category": F.coalesce("category", "_usual")}).drop("_vendor", "_usual")


REPAIR_CATEGORIES_SQL = with_clean_ledger(
    """
, t AS (SELECT *, upper(replace(regexp_replace(trim(category, ' '), ' +', ' ', 'g'), 'ß', 'SS')) AS c,
               upper(replace(regexp_replace(trim(vendor, ' '), ' +', ' ', 'g'), 'ß', 'SS')) AS shop FROM v),
k AS (SELECT upper(replace(regexp_replace(trim(category, ' '), ' +', ' ', 'g'), 'ß', 'SS')) AS c, min(category) AS name
      FROM category_vendors GROUP BY 1),
n AS (SELECT t.*, k.name FROM t LEFT JOIN k USING (c)),
u AS (SELECT DISTINCT ON (shop) shop, name AS usual FROM (SELECT shop, name, count(*) AS q FROM n
      WHERE shop IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2) ORDER BY shop, q DESC, name)
SELECT transaction_id, account_id, category AS stored, coalesce(name, usual) AS category,
       CASE WHEN name IS NOT NULL THEN 'category' WHEN usual IS NOT NULL THEN 'vendor' END AS source
FROM n LEFT JOIN u USING (shop)
"""
)
