"""Joining tables that hold one row for each ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_ledgers(df: DataFrame, per_ledger: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``per_ledger``, one row per ``keys``; without keys it is one row, which stands beside every row."""
    return df.join(per_ledger, list(keys), how) if keys else df.crossJoin(per_ledger)
