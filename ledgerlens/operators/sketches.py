"""Approximate summaries for dashboards over very large ledgers.

* ``approx_distinct_vendors`` counts distinct vendors per ledger and month
  with HyperLogLog sketches that merge map-side, so a ledger with many rows
  never meets in one task. A sketch starts as a short list of hashes and only
  grows with the vendors it has seen, so the many small months stay small.
* ``approx_amount_quantiles`` gives the median and 90th percentile of the
  amount per ledger and category from mergeable quantile summaries
  (``percentile_approx``), with a rank error of ``1 / accuracy``.
* ``vendor_heavy_hitters`` reports the vendors that carry at least a given
  share of a ledger's transactions. Counts per (ledger, vendor) are combined
  map-side before the shuffle, so the result is exact, which is within any
  allowed error, and the shuffled table is one row per (ledger, vendor).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_start
from ledgerlens.sources.ledger import with_clean_ledger

Keys = Sequence[str]
ACCOUNT = ("account_id",)


def approx_distinct_vendors(df: DataFrame, keys: Keys = ACCOUNT, lg_size: int = 14) -> DataFrame:
    """``keys, month, vendors``: estimated distinct non-null vendors (exact text).

    A full sketch has ``2 ** lg_size`` registers; 14 gives an error of about 1 %.
    """
    return df.groupBy(*keys, month_start("date").alias("month")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("vendor", lg_size)), F.lit(0)).cast("double").alias("vendors")
    )


def approx_amount_quantiles(df: DataFrame, keys: Keys = ACCOUNT, accuracy: int = 10_000) -> DataFrame:
    """``keys, category, txns, p50, p90`` for every non-null category."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9], accuracy)
    return (
        df.filter(F.col("category").isNotNull())
        .groupBy(*keys, "category")
        .agg(F.count(F.lit(1)).alias("txns"), q.alias("_q"))
        .select(*keys, "category", "txns", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def vendor_heavy_hitters(df: DataFrame, keys: Keys = ACCOUNT, share: float = 0.05) -> DataFrame:
    """``keys, vendor, est_count`` for vendors with at least ``share`` of a ledger's rows.

    A ledger's row count includes rows without a vendor.
    """
    per_vendor = df.groupBy(*keys, "vendor").agg(F.count(F.lit(1)).alias("est_count"))
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    with_total = per_vendor.withColumn("_n", F.sum("est_count").over(w))
    return with_total.filter(F.col("vendor").isNotNull() & (F.col("est_count") >= F.lit(share) * F.col("_n"))).select(
        *keys, "vendor", "est_count"
    )


VENDOR_HEAVY_HITTERS_SQL = with_clean_ledger(
    """
SELECT account_id, vendor, est_count FROM (
  SELECT account_id, vendor, count(*) AS est_count, sum(count(*)) OVER (PARTITION BY account_id) AS n
  FROM v GROUP BY account_id, vendor)
WHERE vendor IS NOT NULL AND est_count >= 0.05 * n
"""
)

# Exact answers the approximate queries are checked against.
EXACT_DISTINCT_VENDORS_SQL = with_clean_ledger(
    """
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(count(DISTINCT vendor) AS DOUBLE) AS vendors
FROM v GROUP BY 1, 2
"""
)

EXACT_AMOUNT_RANKS_SQL = with_clean_ledger(
    """
SELECT account_id, category, CAST(amount AS DOUBLE) AS amount FROM v WHERE category IS NOT NULL
"""
)
