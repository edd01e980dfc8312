"""Spend per known merchant, whatever the spelling on the transaction.

Card terminals write a merchant's name with other capitals or spaces, and often
add a branch, town or reference number. Both sides are brought to one form. A
vendor text then belongs to the longest merchant that it equals or that it
begins with, up to a space. Each text looks up its own beginnings, so the work
grows with the words in it and not with the number of merchants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import as_money
from ledgerlens.sources.ledger import with_clean_ledger

Keys = Sequence[str]
ACCOUNT = ("account_id",)


def comparable(text: str | Column) -> Column:
    """A name without outer spaces, with single spaces, in Unicode upper case (ß as SS)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.upper(F.regexp_replace(F.trim(c), " +", " "))


def beginnings(text: Column) -> Column:
    """``text`` itself and every part of it that ends before a space."""
    words = F.split(text, " ")
    return F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))


def merchant_spend(df: DataFrame, merchants: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """``total``, ``txns`` and ``spellings`` per ledger and merchant.

    ``merchants`` names them in ``vendor``; those that compare equal are one,
    under the name that sorts first. ``spellings`` counts different vendor
    texts as stored. Transactions without a known merchant or vendor share
    the row with NULL.
    """
    known = merchants.groupBy(comparable("vendor").alias("begins")).agg(F.min("vendor").alias("merchant"))
    # One row per ledger and vendor text, however many transactions.
    cells = df.groupBy(*keys, "vendor").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("txns"))
    tried = cells.withColumn("begins", F.explode_outer(beginnings(comparable("vendor"))))
    longest = F.max_by("merchant", F.when(F.col("merchant").isNotNull(), F.length("begins")))
    # Every row of a cell carries its sums, so they are taken once.
    found = tried.join(known, "begins", "left").groupBy(*keys, "vendor").agg(
        longest.alias("merchant"), F.first("total").alias("total"), F.first("txns").alias("txns")
    )
    return found.groupBy(*keys, "merchant").agg(
        as_money(F.sum("total")).alias("total"), F.sum("txns").alias("txns"), F.count("vendor").alias("spellings")
    )


# DuckDB's upper() leaves ß as it is.
MERCHANT_SPEND_SQL = with_clean_ledger(
    """
, k AS (SELECT upper(replace(regexp_replace(trim(vendor, ' '), ' +', ' ', 'g'), 'ß', 'SS')) AS name, min(vendor) AS merchant
        FROM category_vendors GROUP BY 1),
t AS (SELECT DISTINCT vendor, upper(replace(regexp_replace(trim(vendor, ' '), ' +', ' ', 'g'), 'ß', 'SS')) AS text FROM v),
b AS (SELECT vendor, arg_max(merchant, length(name)) AS merchant
      FROM t JOIN k ON text = name OR starts_with(text, name || ' ') GROUP BY vendor)
SELECT account_id, merchant, sum(amount) AS total, count(*) AS txns, count(DISTINCT vendor) AS spellings
FROM v LEFT JOIN b USING (vendor) GROUP BY account_id, merchant
"""
)
