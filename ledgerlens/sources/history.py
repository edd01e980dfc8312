"""Every version of each transaction, with the time in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.changes import IMAGE_COLUMNS
from ledgerlens.sources.ledger import CLEAN_LEDGER_SQL, is_valid


def transaction_history(txns: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version: ``valid_from``, ``valid_to`` (NULL while current) and its data.

    The delivered row comes first, then the changes by ``changed_at`` and
    ``change_id``; each ends the one before. A delete only ends. A version
    that ends when it starts never was current, which also removes delivered
    copies, so nothing is de-duplicated beforehand.
    """
    delivered = txns.filter(is_valid()).select(
        "transaction_id", F.col("loaded_at").alias("valid_from"), F.lit(None).cast("bigint").alias("change_id"), F.lit("insert").alias("op"), *IMAGE_COLUMNS
    )
    changed = changes.select("transaction_id", F.col("changed_at").alias("valid_from"), "change_id", "op", *IMAGE_COLUMNS)
    in_order = Window.partitionBy("transaction_id").orderBy(F.col("change_id").isNotNull(), "valid_from", "change_id")
    versions = delivered.unionByName(changed).withColumn("valid_to", F.lead("valid_from").over(in_order))
    kept = versions.filter("op <> 'delete' and (valid_to is null or valid_to > valid_from)")
    return kept.select("transaction_id", "valid_from", "valid_to", *IMAGE_COLUMNS)


TRANSACTION_HISTORY_SQL = f"""
WITH v AS ({CLEAN_LEDGER_SQL}),
c AS (SELECT DISTINCT ON (change_id) * FROM txn_changes),
a AS (SELECT transaction_id, loaded_at AS valid_from, 0 AS turn, 0 AS change_id, 'insert' AS op,
             account_id, date, category, vendor, amount, payment_method, budget_allocated FROM v
      UNION ALL SELECT transaction_id, changed_at, 1, change_id, op,
             account_id, date, category, vendor, amount, payment_method, budget_allocated FROM c),
l AS (SELECT *, lead(valid_from) OVER (PARTITION BY transaction_id ORDER BY turn, valid_from, change_id) AS valid_to FROM a)
SELECT transaction_id, valid_from, valid_to, account_id, date, category, vendor, amount, payment_method, budget_allocated
FROM l WHERE op <> 'delete' AND (valid_to IS NULL OR valid_to > valid_from)
"""
