"""Jobs run again after their tables grew, one ledger without keys, and lines and amounts at the edge of the rules."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import anomalies, forecasting, reports, slices, trend
from ledgerlens.sources import changes, statements
from ledgerlens.sources.ledger import clean_ledger, read_table
from ledgerlens.sources.tables import work_root


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_changes_take_in_transactions_delivered_later(spark, small_root):
    table = f"{work_root(spark)}/{uuid.uuid4().hex}"
    base = clean_ledger(read_table(spark, small_root, "spend_txns"))
    feed = read_table(spark, small_root, "txn_changes")
    half = base.filter(F.pmod(F.xxhash64("transaction_id"), F.lit(2)) == 0)
    changes.apply_txn_changes_to_table(spark, table, half, feed)
    changes.apply_txn_changes_to_table(spark, table, base, feed)
    assert _same(changes.read_ledger(spark, table), changes.apply_changes(base, feed))


def test_broken_off_ingest_leaves_nothing_and_grows_once(spark, small_root, monkeypatch):
    table = f"{work_root(spark)}/{uuid.uuid4().hex}"
    lines = read_table(spark, small_root, "export_lines")
    middle = lines.agg(F.expr("percentile_approx(file_id, 0.5)")).first()[0]
    statements.ingest_statement_files(spark, lines.filter(F.col("file_id") <= middle), table)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(statements, "write_snapshot", stop)
        statements.ingest_statement_files(spark, lines, table)
    statements.ingest_statement_files(spark, lines, table)
    assert _same(statements.read_statement_rows(spark, table), statements.statement_rows(lines))
    assert _same(statements.read_statement_quarantine(spark, table), statements.statement_quarantine(lines))


def test_long_fields_and_double_returns(spark):
    # Made-up statement lines.
    good = "T1,2024-01-05,Dining," + "x" * 100_000 + ",-5.00,Cash,100.00"
    rows = [(1, 1, 2, good), (1, 1, 3, "T2,2024-01-05,Dining,Cafe,5.00,Cash,100.00\r\r"), (1, 1, 4, "T3,2024-01-05,,,5.00,,\r")]
    lines = spark.createDataFrame(rows, "file_id long, account_id long, line_no int, line string")
    assert {r.transaction_id for r in statements.statement_rows(lines).collect()} == {"T1", "T3"}


def test_equal_amounts_have_no_score(spark):
    rows = [(f"T{i}", 1, "Phone", "25.34") for i in range(11)]
    df = spark.createDataFrame(rows, "transaction_id string, account_id long, category string, amount string").repartition(5)
    df = df.select("*", F.lit("v").alias("vendor"), F.to_date(F.lit("2024-01-05")).alias("date"))
    df = df.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    assert {(r.cat_std, r.z) for r in anomalies.transaction_scores(df).collect()} == {(0.0, None)}


def test_one_ledger_without_keys_equals_one_account(spark, small_root):
    ledger = clean_ledger(read_table(spark, small_root, "spend_txns"))
    account = ledger.groupBy("account_id").count().orderBy(F.desc("count")).first()[0]
    own = lambda df: df.filter(F.col("account_id") == account)
    ledger, accounts = own(ledger), own(read_table(spark, small_root, "accounts"))
    budgets = slices.current_budgets(own(read_table(spark, small_root, "category_budgets")))
    runs = {
        "trend": lambda keys: trend.burn_rate_trend(ledger, keys),
        "plan": lambda keys: reports.monthly_vs_plan(ledger, accounts, keys),
        "panel": lambda keys: slices.dashboard_panel(ledger, budgets, keys),
        "total": lambda keys: forecasting.total_forecast(
            ledger.limit(4).select("account_id", F.lit(1).alias("h"), F.lit("m").alias("month"), *(F.lit(1.0).alias(c) for c in ("point", "lo", "hi"))),
            accounts,
            keys,
        ),
    }
    for name, run in runs.items():
        assert _same(run(()), run(("account_id",)).drop("account_id")), name
