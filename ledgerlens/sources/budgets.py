"""The current budget table, kept up to date from the settings history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.slices import current_budgets
from ledgerlens.sources.tables import read_latest, write_snapshot


def upsert_current_budgets(spark: SparkSession, settings: DataFrame, table: str) -> str:
    """Merge the current budgets from ``settings`` into the table at ``table``.

    The stored rows and the new settings are resolved together, so a setting
    older than the stored one never replaces it, and the same settings
    applied again leave the same rows. Returns the snapshot written.
    """
    stored = read_latest(spark, table)
    history = settings.select("account_id", "category", "monthly_budget", "updated_at")
    if stored is not None:
        history = history.unionByName(
            stored.select("account_id", "category", F.col("budget").alias("monthly_budget"), "updated_at")
        )
    return write_snapshot(current_budgets(history), table)
