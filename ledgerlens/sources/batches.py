"""Batch loading of a delivered ledger into the clean ledger table.

Valid rows, one per ``transaction_id``, go to the clean table, partitioned
by month of date so month-bounded reports prune files; invalid transactions
go to a quarantine table with the first reason that applies. A rerun over
the same delivery adds a snapshot with the same rows, so the table reads the
same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_start
from ledgerlens.sources.ledger import LEDGER_COLUMNS, clean_ledger, invalid_reason
from ledgerlens.sources.tables import write_snapshot


def quarantine(txns: DataFrame) -> DataFrame:
    """Invalid transactions, one row per ``transaction_id``, with ``reason``.

    The reason is ``null_amount``, ``null_date`` or ``bad_date``, the first
    that applies.
    """
    bad = txns.withColumn("reason", invalid_reason()).filter(F.col("reason").isNotNull())
    return bad.dropDuplicates(["transaction_id"]).select("transaction_id", "reason", *[c for c in LEDGER_COLUMNS if c != "transaction_id"])


def load_ledger_batch(spark: SparkSession, txns: DataFrame, table: str) -> tuple[str, str]:
    """Write the clean ledger (by month) and its quarantine under ``table``.

    Returns the folders of the two snapshots written.
    """
    clean = clean_ledger(txns).withColumn("month", month_start("date"))
    clean_path = write_snapshot(clean, f"{table}/ledger", partition_by=["month"])
    quarantine_path = write_snapshot(quarantine(txns), f"{table}/quarantine")
    return clean_path, quarantine_path


def read_clean_table(spark: SparkSession, snapshot: str) -> DataFrame:
    """A clean ledger snapshot with its nine columns (the month folder dropped)."""
    return spark.read.parquet(snapshot).select(*LEDGER_COLUMNS)


# DuckDB statement of the clean ledger table's rows.
LOAD_LEDGER_BATCH_SQL = """
SELECT DISTINCT ON (transaction_id)
       transaction_id, account_id, date, category, vendor, amount, payment_method, budget_allocated, loaded_at
FROM spend_txns
WHERE amount IS NOT NULL AND date IS NOT NULL
  AND date >= DATE '2000-01-01' AND date <= CAST(loaded_at AS DATE)
"""
