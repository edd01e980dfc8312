"""Jobs that write tables: loading, merging, ingesting, exporting, reporting.

Each job reads the tables under ``root``, writes its outputs as new
snapshots under a folder derived from the session's ``spark.checkpoint.dir``
(see ``sources.tables``), and returns its main table read back from what it
wrote. Reading back cuts the lineage, so a lost executor never makes Spark
recompute the whole job, and it proves the written table is the answer.

Report jobs first write the clean ledger once and build every companion
table from that copy, so the de-duplication shuffle runs once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import anomalies as N
from ledgerlens.operators import forecasting as FC
from ledgerlens.operators import habits as H
from ledgerlens.operators import reports as R
from ledgerlens.operators import slices as D
from ledgerlens.operators import trend as T
from ledgerlens.sources import batches, changes, csv_export, history, statements, unified
from ledgerlens.sources.budgets import upsert_current_budgets
from ledgerlens.sources.ledger import LEDGER_COLUMNS, clean_ledger, load_clean_ledger, read_table
from ledgerlens.sources.tables import job_folder, latest_path, write_snapshot

ACCOUNT = ("account_id",)


def _persisted_clean(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write the clean ledger once under ``folder`` and read it back."""
    path = write_snapshot(load_clean_ledger(spark, root), f"{folder}/clean")
    return spark.read.parquet(path)


def load_ledger_batch(spark: SparkSession, root: str) -> DataFrame:
    """Validate ``spend_txns``, quarantine bad rows, write the clean ledger by month."""
    folder = job_folder(spark, "load_ledger_batch", root)
    clean_path, _ = batches.load_ledger_batch(spark, read_table(spark, root, "spend_txns"), folder)
    return batches.read_clean_table(spark, clean_path)


def apply_txn_changes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the corrections feed into the clean ledger table; return the visible ledger."""
    folder = job_folder(spark, "apply_txn_changes", root)
    changes.apply_txn_changes_to_table(
        spark, folder, load_clean_ledger(spark, root), read_table(spark, root, "txn_changes")
    )
    return changes.read_ledger(spark, folder)


def ingest_statement_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse the statement lines into the statement ledger; return every ingested row."""
    folder = job_folder(spark, "ingest_statement_files", root)
    statements.ingest_statement_files(spark, read_table(spark, root, "export_lines"), folder)
    return statements.read_statement_rows(spark, folder)


def unify_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Write delivered ledger and statement files as one table, each transaction once; return the table."""
    folder = job_folder(spark, "unify_ledger", root)
    sources = read_table(spark, root, "spend_txns"), read_table(spark, root, "export_lines")
    return spark.read.parquet(unified.write_unified_ledger(spark, *sources, f"{folder}/ledger"))


def transaction_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every version of each transaction with its time; return the table."""
    folder = job_folder(spark, "transaction_history", root)
    versions = history.transaction_history(read_table(spark, root, "spend_txns"), read_table(spark, root, "txn_changes"))
    return spark.read.parquet(write_snapshot(versions, f"{folder}/history"))


def repair_categories(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean ledger with standard categories; return what became of each one."""
    folder = job_folder(spark, "repair_categories", root)
    repaired = H.repair_categories(_persisted_clean(spark, root, folder), read_table(spark, root, "category_vendors"))
    table = spark.read.parquet(write_snapshot(repaired, f"{folder}/ledger"))
    return table.select("transaction_id", "account_id", "stored", "category", "source")


def learn_seasonal_rules(spark: SparkSession, root: str) -> DataFrame:
    """Write the learned multipliers as a table of rules; return them beside those in use."""
    folder = job_folder(spark, "learn_seasonal_rules", root)
    learned = H.learn_seasonal_rules(load_clean_ledger(spark, root), read_table(spark, root, "seasonal_rules"))
    table = spark.read.parquet(write_snapshot(learned, f"{folder}/learned"))
    write_snapshot(table.select("category", "month_no", "multiplier"), f"{folder}/seasonal_rules")
    return table


def export_ledger_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write one headed CSV folder per account; return each row's CSV line."""
    folder = job_folder(spark, "export_ledger_csv", root)
    clean = _persisted_clean(spark, root, folder)
    out = f"{folder}/csv/v={len(_list(spark, folder + '/csv')) + 1}"
    csv_export.write_account_csv(clean, out)
    return csv_export.csv_lines(clean)


def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write each account's clean ledger as CSV and read the files back with types."""
    folder = job_folder(spark, "csv_roundtrip", root)
    clean = _persisted_clean(spark, root, folder)
    out = f"{folder}/csv/v={len(_list(spark, folder + '/csv')) + 1}"
    csv_export.write_account_csv(clean, out)
    return csv_export.read_ledger_csv(spark, out)


def _list(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def current_category_budgets(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the current budgets into the budget table; return the table."""
    folder = job_folder(spark, "current_category_budgets", root)
    path = upsert_current_budgets(spark, read_table(spark, root, "category_budgets"), f"{folder}/budgets")
    return spark.read.parquet(path)


def spending_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend against budget, plus the six companion report tables.

    Companions: category breakdown, budget versus actual, weekday by category
    heatmap, monthly burn-rate trend, payment method summary, top 12 vendors.
    """
    folder = job_folder(spark, "spending_report", root)
    clean = _persisted_clean(spark, root, folder)
    write_snapshot(R.category_breakdown(clean, ACCOUNT), f"{folder}/category_breakdown")
    write_snapshot(R.budget_vs_actual(clean, ACCOUNT), f"{folder}/budget_vs_actual")
    write_snapshot(R.weekday_heatmap(clean, ACCOUNT, agg="mean"), f"{folder}/weekday_heatmap")
    write_snapshot(T.burn_rate_trend(clean, ACCOUNT), f"{folder}/burn_rate_trend")
    write_snapshot(R.payment_method_summary(clean, ACCOUNT), f"{folder}/payment_methods")
    write_snapshot(R.top_vendors(clean, ACCOUNT, k=12), f"{folder}/top_vendors")
    main = write_snapshot(R.monthly_vs_budget(clean, ACCOUNT), f"{folder}/monthly")
    return spark.read.parquet(main)


def dashboard_build(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's four panels for every account, for 'All' and each payment method."""
    folder = job_folder(spark, "dashboard_build", root)
    clean = _persisted_clean(spark, root, folder)
    budgets = D.current_budgets(read_table(spark, root, "category_budgets"))
    write_snapshot(D.sliced_categories(clean, ACCOUNT), f"{folder}/categories")
    write_snapshot(D.sliced_heatmap(clean, ACCOUNT), f"{folder}/heatmap")
    write_snapshot(D.sliced_top_vendors(clean, ACCOUNT, k=10), f"{folder}/top_vendors")
    main = write_snapshot(D.dashboard_panel(clean, budgets, ACCOUNT), f"{folder}/monthly")
    return spark.read.parquet(main)


def anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    """Both detectors per account: flagged transactions and days in one table.

    Also writes the flagged transactions ordered by z descending and every
    scored day, warm-up days included.
    """
    folder = job_folder(spark, "anomaly_report", root)
    clean = _persisted_clean(spark, root, folder)
    flagged = N.transaction_anomalies(clean, ACCOUNT).orderBy(F.desc("z"), "transaction_id")
    txns = spark.read.parquet(write_snapshot(flagged, f"{folder}/flagged_transactions"))
    days = spark.read.parquet(write_snapshot(N.daily_scores(clean, ACCOUNT), f"{folder}/daily_scores"))
    main = write_snapshot(N.both_kinds(txns, N.unusual_days(days, ACCOUNT), ACCOUNT), f"{folder}/report")
    return spark.read.parquet(main)


def forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """Three-month category forecasts with bands, totalled against each account's budget."""
    folder = job_folder(spark, "forecast_report", root)
    clean = _persisted_clean(spark, root, folder)
    cat_path = write_snapshot(FC.category_forecast(clean, ACCOUNT), f"{folder}/category_forecast")
    cats = spark.read.parquet(cat_path)
    write_snapshot(FC.forecast_composition(cats, ACCOUNT), f"{folder}/composition")
    main = write_snapshot(FC.total_forecast(cats, read_table(spark, root, "accounts"), ACCOUNT), f"{folder}/totals")
    return spark.read.parquet(main)


def single_ledger_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole table as one ledger: monthly spend, total plan, trend line and two months more.

    Companions: category forecasts with bands and their totals for three
    months, and the dashboard's four panels.
    """
    folder = job_folder(spark, "single_ledger_report", root)
    clean, accounts = _persisted_clean(spark, root, folder), read_table(spark, root, "accounts")
    cats = spark.read.parquet(write_snapshot(FC.category_forecast(clean, ()), f"{folder}/category_forecast"))
    write_snapshot(FC.total_forecast(cats, accounts, ()), f"{folder}/forecast_totals")
    budgets = D.current_budgets(read_table(spark, root, "category_budgets"))
    write_snapshot(D.sliced_categories(clean, ()), f"{folder}/categories")
    write_snapshot(D.sliced_heatmap(clean, ()), f"{folder}/heatmap")
    write_snapshot(D.sliced_top_vendors(clean, (), k=10), f"{folder}/top_vendors")
    write_snapshot(D.dashboard_panel(clean, budgets, ()), f"{folder}/monthly")
    return spark.read.parquet(write_snapshot(T.plan_and_trend(clean, accounts, ()), f"{folder}/report"))


# The main table of each report job equals the operator it writes.
SPENDING_REPORT_SQL = R.MONTHLY_VS_BUDGET_SQL
DASHBOARD_BUILD_SQL = D.DASHBOARD_BUILD_SQL
ANOMALY_REPORT_SQL = N.ANOMALY_REPORT_SQL
LOAD_LEDGER_BATCH_SQL = batches.LOAD_LEDGER_BATCH_SQL
APPLY_TXN_CHANGES_SQL = changes.APPLY_TXN_CHANGES_SQL
CURRENT_CATEGORY_BUDGETS_SQL = D.CURRENT_CATEGORY_BUDGETS_SQL


def latest_table(spark: SparkSession, root: str, job: str, table: str) -> DataFrame | None:
    """A companion table of a job run over ``root``, or None if never written."""
    path = latest_path(spark, f"{job_folder(spark, job, root)}/{table}")
    return spark.read.parquet(path) if path else None


__all__ = [
    "LEDGER_COLUMNS",
    "clean_ledger",
    "load_ledger_batch",
    "apply_txn_changes",
    "ingest_statement_files",
    "unify_ledger",
    "transaction_history",
    "repair_categories",
    "learn_seasonal_rules",
    "export_ledger_csv",
    "current_category_budgets",
    "spending_report",
    "dashboard_build",
    "anomaly_report",
    "forecast_report",
    "single_ledger_report",
    "latest_table",
]
