"""Preparing ledger tables: seasonal scaling, gap-free ids, plan expansion.

* ``apply_seasonal_rules`` scales amounts by a (category, calendar month)
  multiplier table, 1.0 where no rule matches.
* ``assign_transaction_ids`` numbers each account's transactions
  ``TXN-0001``, ``TXN-0002``, ... in date order without gaps.
* ``expand_spend_plan`` turns per-account spending plans into dated ledger
  rows, drawing counts, days, vendors, methods and amounts from hashes of a
  seed and the row's keys, so the result does not depend on partitioning.

Numbering puts no ledger in one task, however large: rows are sorted across
the cluster by range, each task numbers what it holds, and a small table of
counts, one row per ledger and task, tells how many rows come before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.draws import normal, uniform
from ledgerlens.sources.ledger import with_clean_ledger
from ledgerlens.sources.tables import written_once

Keys = Sequence[str]
ACCOUNT = ("account_id",)


def apply_seasonal_rules(df: DataFrame, rules: DataFrame, col: str = "amount") -> DataFrame:
    """Add ``month_no``, ``multiplier`` and ``adjusted = col * multiplier``.

    The rule's category must equal the row's exactly; NULL categories and
    months without a rule get 1.0.
    """
    r = rules.select("category", F.col("month_no").cast("int").alias("month_no"), F.col("multiplier").cast("double"))
    with_month = df.withColumn("month_no", F.month("date").cast("int"))
    j = with_month.join(r, on=["category", "month_no"], how="left")
    return j.withColumn("multiplier", F.coalesce(F.col("multiplier"), F.lit(1.0))).withColumn(
        "adjusted", F.col(col).cast("double") * F.col("multiplier")
    )


APPLY_SEASONAL_RULES_SQL = with_clean_ledger(
    """
SELECT v.transaction_id, v.account_id, v.category, CAST(month(v.date) AS INTEGER) AS month_no,
       coalesce(r.multiplier, 1.0) AS multiplier,
       CAST(v.amount AS DOUBLE) * coalesce(r.multiplier, 1.0) AS adjusted
FROM v LEFT JOIN seasonal_rules r ON r.category = v.category AND r.month_no = month(v.date)
"""
)


def sequence_numbers(df: DataFrame, keys: Keys = ACCOUNT, order: Sequence[str] = ("date", "transaction_id")) -> DataFrame:
    """Add ``seq``, 1, 2, ... per ``keys`` in ``order``.

    Ranges are cut at any row, also within one ledger and day. The sorted rows
    are written before they are counted, as another run could cut them
    elsewhere.
    """
    place = [*keys, *order]
    # The id holds the number of the task above 33 bits for the row's place in it.
    sorted_rows = df.repartitionByRange(*place).sortWithinPartitions(*place).withColumn("_place", F.monotonically_increasing_id())
    placed = written_once(sorted_rows, "numbered").withColumn("_range", F.shiftright("_place", 33))
    counts = placed.groupBy(*keys, "_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range")) - F.col("_n")
    shifts = counts.select(*keys, "_range", (before + 1 - F.col("_first")).alias("_shift"))
    numbered = placed.join(shifts, [*keys, "_range"]).withColumn("seq", F.col("_place") + F.col("_shift"))
    return numbered.drop("_place", "_range", "_shift")


def transaction_id_text(seq: str | Column) -> Column:
    """``TXN-`` and the number with at least four digits, such as ``TXN-0042``."""
    return F.format_string("TXN-%04d", F.col(seq) if isinstance(seq, str) else seq)


def assign_transaction_ids(df: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """The old id, keys, ``seq`` and ``new_id`` per row, gap-free per ledger."""
    numbered = sequence_numbers(df.select("transaction_id", *keys, "date"), keys)
    return numbered.select("transaction_id", *keys, "seq", transaction_id_text("seq").alias("new_id"))


ASSIGN_TRANSACTION_IDS_SQL = with_clean_ledger(
    """
SELECT transaction_id, account_id, seq, printf('TXN-%04d', seq) AS new_id
FROM (SELECT transaction_id, account_id,
             row_number() OVER (PARTITION BY account_id ORDER BY date, transaction_id) AS seq FROM v)
"""
)


def expand_spend_plan(
    plan: DataFrame,
    vendors: DataFrame,
    methods: DataFrame,
    rules: DataFrame,
    start: str,
    end: str,
    seed: int = 42,
    keys: Keys = ACCOUNT,
) -> DataFrame:
    """Dated ledger rows from a plan of (keys, category, budget, avg, std, freq).

    For every plan row and month from ``start`` to ``end``: the row count is
    ``max(1, trunc(N(freq, max(1, 0.2 * freq))))``; each row gets a uniform
    day of the month, a uniform vendor of its category, a payment method
    drawn by weight, and the amount ``avg * multiplier`` when std is 0, else
    ``max(3, N(avg * multiplier, std))``, rounded to cents. Ids are then
    assigned per ledger in date order.
    """
    months = plan.select(
        *keys,
        "category",
        F.col("budget").cast("decimal(18,2)").alias("budget_allocated"),
        F.col("avg_amount").cast("double").alias("avg"),
        F.col("std_amount").cast("double").alias("std"),
        F.col("freq_per_month").cast("double").alias("freq"),
        F.explode(
            F.sequence(F.trunc(F.lit(start).cast("date"), "month"), F.trunc(F.lit(end).cast("date"), "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    ).withColumn("month_no", F.month("month").cast("int"))
    r = rules.select("category", F.col("month_no").cast("int").alias("month_no"), F.col("multiplier").cast("double").alias("mult"))
    months = months.join(r, on=["category", "month_no"], how="left").withColumn(
        "mult", F.coalesce("mult", F.lit(1.0))
    )
    cell = [*[F.col(k) for k in keys], F.col("category"), F.col("month")]
    spread = F.greatest(F.lit(1.0), F.lit(0.2) * F.col("freq"))
    count = F.greatest(F.lit(1), (F.col("freq") + spread * normal(seed, *cell, F.lit("n"))).cast("int"))
    rows = months.withColumn("_count", count).withColumn("i", F.explode(F.sequence(F.lit(1), F.col("_count"))))
    row_key = [*cell, F.col("i")]
    days_in_month = F.dayofmonth(F.last_day("month"))
    rows = rows.withColumn(
        "date", F.date_add("month", F.floor(uniform(seed, *row_key, F.lit("day")) * days_in_month).cast("int"))
    )
    mean = F.col("avg") * F.col("mult")
    drawn = F.greatest(F.lit(3.0), mean + F.col("std") * normal(seed, *row_key, F.lit("amount")))
    rows = rows.withColumn(
        "amount", F.round(F.when(F.col("std") == 0, mean).otherwise(drawn), 2).cast("decimal(18,2)")
    ).withColumn("_uv", uniform(seed, *row_key, F.lit("vendor"))).withColumn("_um", uniform(seed, *row_key, F.lit("method")))
    by_cat = vendors.groupBy("category").agg(F.sort_array(F.collect_set("vendor")).alias("_vendors"))
    rows = rows.join(by_cat, on="category", how="left").withColumn(
        "vendor", F.element_at("_vendors", (F.floor(F.col("_uv") * F.size("_vendors")) + 1).cast("int"))
    )
    cum = methods.select(
        "payment_method",
        (F.sum("weight").over(Window.orderBy("payment_method").rowsBetween(Window.unboundedPreceding, -1))).alias("_lo"),
        F.sum("weight").over(Window.orderBy("payment_method").rowsBetween(Window.unboundedPreceding, 0)).alias("_hi"),
        F.sum("weight").over(Window.partitionBy()).alias("_tot"),
    ).select("payment_method", (F.coalesce("_lo", F.lit(0.0)) / F.col("_tot")).alias("_lo"), (F.col("_hi") / F.col("_tot")).alias("_hi"))
    picked = rows.join(
        cum, (F.col("_um") >= F.col("_lo")) & (F.col("_um") < F.col("_hi")), how="left"
    )
    ledger = picked.select(
        *keys, "date", "category", "vendor", "amount", "payment_method", "budget_allocated",
        F.concat_ws("|", F.col("category"), F.col("month").cast("string"), F.col("i").cast("string")).alias("_order"),
    )
    numbered = sequence_numbers(ledger, keys, ("date", "_order"))
    return numbered.select(
        transaction_id_text("seq").alias("transaction_id"),
        *keys,
        "date",
        "category",
        "vendor",
        "amount",
        "payment_method",
        "budget_allocated",
    )


__all__ = [
    "apply_seasonal_rules",
    "sequence_numbers",
    "transaction_id_text",
    "assign_transaction_ids",
    "expand_spend_plan",
]
