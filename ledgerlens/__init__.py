"""ledgerlens: spend analytics for transaction ledgers on Apache Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation over a
ledger of transactions (one row per transaction, optionally many accounts).
Reports, KPI measures, anomaly detectors and forecasts are all expressed with
the DataFrame API so Catalyst plans them and the work spreads over the
cluster; nothing is collected to the driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "deploy"]
