"""Two one-sided z-score anomaly detectors.

* Transactions: each variable-cost transaction against the mean and sample
  standard deviation of its ledger's category, the row itself included.
* Days: each active day's variable spend against the previous up to 14
  active days (rows of days with spend, not calendar days), excluding the day
  itself, once at least 5 such days precede it.

Fixed-cost categories are dropped first: their spend is flat by design, so
any change would look anomalous. Undefined scores are NULL and never flag.

Group statistics are computed by aggregation and joined back instead of by a
window over the group: a window would put every row of a large category in
one task, while the aggregate combines partial sums on the map side and the
join lets adaptive execution broadcast the small statistics table or split a
skewed key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import zscore
from ledgerlens.operators.reports import daily_totals, exclude_fixed_costs
from ledgerlens.sources.ledger import FIXED_COSTS, with_clean_ledger

Keys = Sequence[str]
ACCOUNT = ("account_id",)

# Default detector settings: flag above these many standard deviations.
TRANSACTION_THRESHOLD = 2.5
DAILY_THRESHOLD = 2.0
DAILY_WINDOW = 14
DAILY_MIN_PERIODS = 5


def with_group_stats(df: DataFrame, by: Sequence[str], value: str = "amount") -> DataFrame:
    """Attach the group's mean and sample standard deviation of ``value``.

    The deviation of equal values is exactly 0; merging partial deviations
    would leave rounding noise.
    """
    number = F.col(value).cast("double")
    equal = (F.count(value) > 1) & (F.min(value) == F.max(value))
    stats = df.groupBy(*by).agg(
        F.avg(number).alias("cat_mean"),
        F.when(equal, F.lit(0.0)).otherwise(F.stddev_samp(number)).alias("cat_std"),
    )
    return df.join(stats, on=list(by), how="left")


def transaction_scores(df: DataFrame, keys: Keys = ACCOUNT, fixed: Sequence[str] = FIXED_COSTS) -> DataFrame:
    """Every variable-cost transaction with a known category, with its z-score."""
    working = exclude_fixed_costs(df, fixed).filter(F.col("category").isNotNull())
    scored = with_group_stats(working, [*keys, "category"])
    return scored.select(
        "transaction_id",
        *[k for k in keys if k != "transaction_id"],
        "date",
        "category",
        "vendor",
        "amount",
        "cat_mean",
        "cat_std",
        zscore("amount", "cat_mean", "cat_std").alias("z"),
    )


TRANSACTION_SCORES_SQL = with_clean_ledger(
    """
, w AS (SELECT * FROM v WHERE category IS NOT NULL AND category NOT IN ('Rent', 'Utilities', 'Subscriptions')),
s AS (SELECT account_id, category, avg(CAST(amount AS DOUBLE)) AS cat_mean,
             stddev_samp(CAST(amount AS DOUBLE)) AS cat_std FROM w GROUP BY 1, 2)
SELECT transaction_id, account_id, date, category, vendor, amount, cat_mean, cat_std,
       (CAST(amount AS DOUBLE) - cat_mean) / nullif(cat_std, 0) AS z
FROM w JOIN s USING (account_id, category)
"""
)


def transaction_anomalies(
    df: DataFrame,
    keys: Keys = ACCOUNT,
    threshold: float = TRANSACTION_THRESHOLD,
    fixed: Sequence[str] = FIXED_COSTS,
) -> DataFrame:
    """Transactions more than ``threshold`` deviations above their category mean."""
    return (
        transaction_scores(df, keys, fixed)
        .filter(F.col("z") > F.lit(threshold))
        .drop("cat_std")
    )


TRANSACTION_ANOMALIES_SQL = with_clean_ledger(
    """
, w AS (SELECT * FROM v WHERE category IS NOT NULL AND category NOT IN ('Rent', 'Utilities', 'Subscriptions')),
s AS (SELECT account_id, category, avg(CAST(amount AS DOUBLE)) AS cat_mean,
             stddev_samp(CAST(amount AS DOUBLE)) AS cat_std FROM w GROUP BY 1, 2)
SELECT transaction_id, account_id, date, category, vendor, amount, cat_mean,
       (CAST(amount AS DOUBLE) - cat_mean) / nullif(cat_std, 0) AS z
FROM w JOIN s USING (account_id, category)
WHERE (CAST(amount AS DOUBLE) - cat_mean) / nullif(cat_std, 0) > 2.5
"""
)


def top_anomalies(
    df: DataFrame,
    keys: Keys = ACCOUNT,
    k: int = 10,
    threshold: float = TRANSACTION_THRESHOLD,
    fixed: Sequence[str] = FIXED_COSTS,
) -> DataFrame:
    """The ``k`` flagged transactions with the highest z per ledger."""
    flagged = transaction_anomalies(df, keys, threshold, fixed)
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(F.desc("z"), "transaction_id")
    return (
        flagged.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(*keys, "rank", "transaction_id", "date", "category", "vendor", "amount", "z")
    )


TOP_ANOMALIES_SQL = with_clean_ledger(
    """
, w AS (SELECT * FROM v WHERE category IS NOT NULL AND category NOT IN ('Rent', 'Utilities', 'Subscriptions')),
s AS (SELECT account_id, category, avg(CAST(amount AS DOUBLE)) AS cat_mean,
             stddev_samp(CAST(amount AS DOUBLE)) AS cat_std FROM w GROUP BY 1, 2),
f AS (SELECT w.*, (CAST(amount AS DOUBLE) - cat_mean) / nullif(cat_std, 0) AS z
      FROM w JOIN s USING (account_id, category)
      WHERE (CAST(amount AS DOUBLE) - cat_mean) / nullif(cat_std, 0) > 2.5)
SELECT account_id, rank, transaction_id, date, category, vendor, amount, z FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY z DESC, transaction_id) AS INTEGER) AS rank FROM f)
WHERE rank <= 10
"""
)


def rolling_baseline(
    daily: DataFrame,
    keys: Keys = ACCOUNT,
    value: str = "total",
    window: int = DAILY_WINDOW,
    min_periods: int = DAILY_MIN_PERIODS,
) -> DataFrame:
    """Mean and sample deviation of the previous ``window`` rows, this row excluded.

    Both are NULL until at least ``min_periods`` rows precede. The window is
    over rows (active days), so days without spend neither count nor reset it.
    """
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("date").rowsBetween(-window, -1)
    v = F.col(value).cast("double")
    enough = F.count(v).over(w) >= min_periods
    return daily.withColumns(
        {
            "roll_mean": F.when(enough, F.avg(v).over(w)),
            "roll_std": F.when(enough, F.stddev_samp(v).over(w)),
        }
    )


def daily_scores(
    df: DataFrame,
    keys: Keys = ACCOUNT,
    window: int = DAILY_WINDOW,
    min_periods: int = DAILY_MIN_PERIODS,
    fixed: Sequence[str] = FIXED_COSTS,
) -> DataFrame:
    """Every active day's variable spend scored against its rolling baseline.

    Daily totals are formed first, so the window runs over at most one row
    per ledger and day.
    """
    daily = daily_totals(df, keys, fixed)
    scored = rolling_baseline(daily, keys, "total", window, min_periods)
    return scored.select(*keys, "date", "total", "roll_mean", "roll_std", zscore("total", "roll_mean", "roll_std").alias("z"))


_DAILY_SQL = """
, d AS (SELECT account_id, date, sum(amount) AS total FROM v
        WHERE category IS NULL OR category NOT IN ('Rent', 'Utilities', 'Subscriptions') GROUP BY 1, 2),
r AS (
  SELECT account_id, date, total,
         CASE WHEN count(total) OVER w >= 5 THEN avg(CAST(total AS DOUBLE)) OVER w END AS roll_mean,
         CASE WHEN count(total) OVER w >= 5 THEN stddev_samp(CAST(total AS DOUBLE)) OVER w END AS roll_std
  FROM d WINDOW w AS (PARTITION BY account_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
),
z AS (SELECT *, (CAST(total AS DOUBLE) - roll_mean) / nullif(roll_std, 0) AS z FROM r)
"""

DAILY_SCORES_SQL = with_clean_ledger(_DAILY_SQL + "SELECT account_id, date, total, roll_mean, roll_std, z FROM z")


def daily_anomalies(
    df: DataFrame,
    keys: Keys = ACCOUNT,
    threshold: float = DAILY_THRESHOLD,
    window: int = DAILY_WINDOW,
    min_periods: int = DAILY_MIN_PERIODS,
    fixed: Sequence[str] = FIXED_COSTS,
) -> DataFrame:
    """Days whose variable spend is more than ``threshold`` rolling deviations high."""
    return unusual_days(daily_scores(df, keys, window, min_periods, fixed), keys, threshold)


def unusual_days(scores: DataFrame, keys: Keys = ACCOUNT, threshold: float = DAILY_THRESHOLD) -> DataFrame:
    """The days of ``daily_scores`` that score above ``threshold``."""
    return scores.filter(F.col("z") > F.lit(threshold)).select(*keys, "date", "total", "roll_mean", "z")


DAILY_ANOMALIES_SQL = with_clean_ledger(_DAILY_SQL + "SELECT account_id, date, total, roll_mean, z FROM z WHERE z > 2.0")


def anomaly_report(
    df: DataFrame,
    keys: Keys = ACCOUNT,
    txn_threshold: float = TRANSACTION_THRESHOLD,
    day_threshold: float = DAILY_THRESHOLD,
    fixed: Sequence[str] = FIXED_COSTS,
) -> DataFrame:
    """Flagged transactions and flagged days of both detectors in one table.

    ``kind`` is ``transaction`` or ``day``; ``baseline`` is the category mean
    or the rolling mean; for days ``amount`` is the day's total and
    ``transaction_id`` and ``category`` are NULL.
    """
    return both_kinds(
        transaction_anomalies(df, keys, txn_threshold, fixed), daily_anomalies(df, keys, day_threshold, fixed=fixed), keys
    )


def both_kinds(txns: DataFrame, days: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """One table of what ``transaction_anomalies`` and ``daily_anomalies`` returned; see ``anomaly_report``."""
    txns = txns.select(
        F.lit("transaction").alias("kind"),
        *keys,
        "date",
        "transaction_id",
        "category",
        F.col("amount").cast("decimal(28,2)").alias("amount"),
        F.col("cat_mean").alias("baseline"),
        "z",
    )
    days = days.select(
        F.lit("day").alias("kind"),
        *keys,
        "date",
        F.lit(None).cast("string").alias("transaction_id"),
        F.lit(None).cast("string").alias("category"),
        F.col("total").cast("decimal(28,2)").alias("amount"),
        F.col("roll_mean").alias("baseline"),
        "z",
    )
    return txns.unionByName(days)


ANOMALY_REPORT_SQL = with_clean_ledger(
    """
, w AS (SELECT * FROM v WHERE category IS NOT NULL AND category NOT IN ('Rent', 'Utilities', 'Subscriptions')),
s AS (SELECT account_id, category, avg(CAST(amount AS DOUBLE)) AS cat_mean,
             stddev_samp(CAST(amount AS DOUBLE)) AS cat_std FROM w GROUP BY 1, 2),
t AS (SELECT 'transaction' AS kind, account_id, date, transaction_id, category, CAST(amount AS DECIMAL(28, 2)) AS amount,
             cat_mean AS baseline, (CAST(amount AS DOUBLE) - cat_mean) / nullif(cat_std, 0) AS z
      FROM w JOIN s USING (account_id, category))
"""
    + _DAILY_SQL
    + """
SELECT * FROM t WHERE z > 2.5
UNION ALL
SELECT 'day' AS kind, account_id, date, NULL AS transaction_id, NULL AS category,
       CAST(total AS DECIMAL(28, 2)) AS amount, roll_mean AS baseline, z
FROM z WHERE z > 2.0
"""
)
