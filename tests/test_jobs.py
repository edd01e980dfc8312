"""Table-writing jobs: their main tables, reruns, parsing and CSV round trips."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import anomalies as N
from ledgerlens.operators import reports as R
from ledgerlens.operators import slices as D
from ledgerlens.plans import jobs as J
from ledgerlens.sources import batches, changes, csv_export, statements
from ledgerlens.sources.ledger import CSV_COLUMNS, LEDGER_COLUMNS, load_clean_ledger, read_table
from ledgerlens.sources.tables import read_latest, snapshots
from tests.compare import assert_same_rows

CASES = [
    (J.load_ledger_batch, J.LOAD_LEDGER_BATCH_SQL, ["transaction_id"]),
    (J.apply_txn_changes, J.APPLY_TXN_CHANGES_SQL, ["transaction_id"]),
    (J.spending_report, J.SPENDING_REPORT_SQL, ["account_id", "month"]),
    (J.dashboard_build, J.DASHBOARD_BUILD_SQL, ["account_id", "slice", "month"]),
    (J.anomaly_report, J.ANOMALY_REPORT_SQL, ["kind", "account_id", "date", "transaction_id"]),
    (J.current_category_budgets, J.CURRENT_CATEGORY_BUDGETS_SQL, ["account_id", "category"]),
]


@pytest.mark.parametrize("run,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_root, run, sql, key):
    assert assert_same_rows(run(spark, odd_root), odd_root, sql, key, rel=1e-7) > 0


COMPANIONS = [
    (J.spending_report, "category_breakdown", R.CATEGORY_BREAKDOWN_SQL, ["account_id", "category"]),
    (J.spending_report, "budget_vs_actual", R.BUDGET_VS_ACTUAL_SQL, ["account_id", "category"]),
    (J.spending_report, "weekday_heatmap", R.WEEKDAY_HEATMAP_MEAN_SQL, ["account_id", "category", "weekday_no"]),
    (J.spending_report, "payment_methods", R.PAYMENT_METHOD_SUMMARY_SQL, ["account_id", "payment_method"]),
    (J.spending_report, "top_vendors", R.TOP_VENDORS_SQL, ["account_id", "rank"]),
    (J.dashboard_build, "categories", D.SLICED_CATEGORIES_SQL, ["account_id", "slice", "category"]),
    (J.dashboard_build, "heatmap", D.SLICED_HEATMAP_SQL, ["account_id", "slice", "category", "weekday_no"]),
    (J.dashboard_build, "top_vendors", D.SLICED_TOP_VENDORS_SQL, ["account_id", "slice", "rank"]),
    (J.anomaly_report, "flagged_transactions", N.TRANSACTION_ANOMALIES_SQL, ["transaction_id"]),
    (J.anomaly_report, "daily_scores", N.DAILY_SCORES_SQL, ["account_id", "date"]),
]


@pytest.mark.parametrize("job,table,sql,key", COMPANIONS, ids=[f"{c[0].__name__}-{c[1]}" for c in COMPANIONS])
def test_companion_table_matches_sql(spark, small_root, job, table, sql, key):
    if J.latest_table(spark, small_root, job.__name__, table) is None:
        job(spark, small_root)
    assert_same_rows(J.latest_table(spark, small_root, job.__name__, table), small_root, sql, key)


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_load_batch_rerun_and_quarantine(spark, odd_root):
    table = _fresh()
    txns = read_table(spark, odd_root, "spend_txns")
    first, q1 = batches.load_ledger_batch(spark, txns, table)
    second, q2 = batches.load_ledger_batch(spark, txns, table)
    a = batches.read_clean_table(spark, first)
    b = batches.read_clean_table(spark, second)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    q = spark.read.parquet(q1)
    assert q.groupBy("transaction_id").count().filter("count > 1").isEmpty()
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"null_amount", "null_date", "bad_date"}
    # Every delivered transaction is either clean or quarantined, never both.
    ids = txns.select("transaction_id").distinct()
    assert ids.count() == a.count() + q.count()
    assert a.join(q, "transaction_id").isEmpty()


def test_changes_reapplied_change_nothing(spark, odd_root):
    table = _fresh()
    base = load_clean_ledger(spark, odd_root)
    feed = read_table(spark, odd_root, "txn_changes")
    last1 = changes.apply_txn_changes_to_table(spark, table, base, feed)
    written = snapshots(spark, f"{table}/state")
    last2 = changes.apply_txn_changes_to_table(spark, table, base, feed)
    assert last1 == last2 and snapshots(spark, f"{table}/state") == written
    # Applying in two pieces, out of order, gives the same ledger as one pass.
    split = _fresh()
    mid = feed.agg(F.percentile_approx("change_id", 0.5)).first()[0]
    changes.apply_txn_changes_to_table(spark, split, base, feed.filter(F.col("change_id") <= mid))
    changes.apply_txn_changes_to_table(spark, split, base, feed)
    one, two = changes.read_ledger(spark, table), changes.read_ledger(spark, split)
    assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


def test_a_small_feed_adds_a_small_part(spark, small_root):
    table, base = _fresh(), load_clean_ledger(spark, small_root)
    feed = read_table(spark, small_root, "txn_changes")
    cuts = feed.agg(F.percentile_approx("change_id", [0.3, 0.6])).first()[0]
    for upto, share, parts in ((cuts[0], 0.2, (1, 1)), (cuts[1], 0.2, (1, 2)), (None, 0.0, (2, 3))):
        part = feed if upto is None else feed.filter(F.col("change_id") <= upto)
        changes.apply_txn_changes_to_table(spark, table, base, part, rewrite_share=share)
        assert (len(snapshots(spark, f"{table}/ledger")), len(snapshots(spark, f"{table}/changes"))) == parts
        got, expected = changes.read_ledger(spark, table), changes.apply_changes(base, part)
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
    assert read_latest(spark, f"{table}/state").first().changes == []


def _python_parse(lines):
    """Brute-force reading of statement lines with the csv module."""
    out = []
    for file_id, line_no, account_id, text in lines:
        if line_no == 1:
            continue
        if text.endswith("\r"):
            text = text[:-1]
        if text == "":
            continue
        if text.count('"') % 2:
            continue
        fields = next(csv.reader([text]))
        if len(fields) != 7 or fields[0] == "":
            continue
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fields[1]):
            continue
        try:
            d = dt.date.fromisoformat(fields[1])
        except ValueError:
            continue
        money = r"-?[0-9]+(\.[0-9]{1,2})?"
        if not re.fullmatch(money, fields[4]):
            continue
        if fields[6] != "" and not re.fullmatch(money, fields[6]):
            continue

        def nz(s):
            return None if s == "" else s

        out.append(
            (file_id, line_no, account_id, fields[0], d, nz(fields[2]), nz(fields[3]), Decimal(fields[4]),
             nz(fields[5]), None if fields[6] == "" else Decimal(fields[6]))
        )
    return out


def test_statement_parse_matches_csv_module(spark, odd_root):
    lines = read_table(spark, odd_root, "export_lines")
    raw = [(r.file_id, r.line_no, r.account_id, r.line) for r in lines.collect()]
    want = sorted(_python_parse(raw), key=lambda r: (r[0], r[1]))
    got = sorted([tuple(r) for r in statements.statement_rows(lines).collect()], key=lambda r: (r[0], r[1]))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w


def test_statement_ingest_rerun_adds_nothing(spark, small_root):
    table = _fresh()
    lines = read_table(spark, small_root, "export_lines")
    assert statements.ingest_statement_files(spark, lines, table) is not None
    n = statements.read_statement_rows(spark, table).count()
    assert statements.ingest_statement_files(spark, lines, table) is None
    assert statements.read_statement_rows(spark, table).count() == n


def test_quoting_rules(spark):
    # Made-up rows for the test, with commas, quotes, spaces and NULLs.
    rows = [
        ("T1", 1, "2024-01-05", "Dining", 'Joe\'s "Diner", Main St', "-5.00", "Cash", "100.00"),
        ("T2", 1, "2024-01-06", None, "  padded  ", "12.30", None, None),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, account_id long, date string, category string, "
                               "vendor string, amount string, payment_method string, budget_allocated string")
    df = df.select(
        "transaction_id", "account_id", F.to_date("date").alias("date"), "category", "vendor",
        F.col("amount").cast("decimal(18,2)").alias("amount"), "payment_method",
        F.col("budget_allocated").cast("decimal(18,2)").alias("budget_allocated"),
    )
    lines = {r.transaction_id: r.line for r in csv_export.csv_lines(df).collect()}
    assert lines["T1"] == 'T1,2024-01-05,Dining,"Joe\'s ""Diner"", Main St",-5.00,Cash,100.00'
    assert lines["T2"] == "T2,2024-01-06,,  padded  ,12.30,,"
    for tid, line in lines.items():
        buf = io.StringIO()
        r = df.filter(F.col("transaction_id") == tid).first()
        csv.writer(buf, lineterminator="").writerow(
            ["" if r[c] is None else (r[c].isoformat() if c == "date" else str(r[c])) for c in CSV_COLUMNS]
        )
        assert buf.getvalue() == line


def test_csv_export_round_trip(spark, odd_root):
    clean = load_clean_ledger(spark, odd_root)
    out = _fresh() + "/csv"
    csv_export.write_account_csv(clean, out, partitions=4)
    back = csv_export.read_ledger_csv(spark, out)

    def key(t):
        return tuple((v is None, str(v)) for v in t)

    want = sorted((tuple(r) for r in clean.select("account_id", *CSV_COLUMNS).collect()), key=key)
    got = sorted((tuple(r) for r in back.select("account_id", *CSV_COLUMNS).collect()), key=key)
    assert got == want
    assert set(LEDGER_COLUMNS) >= set(CSV_COLUMNS)


def test_csv_roundtrip_job_gives_back_the_ledger(spark, odd_root):
    def key(t):
        return tuple((v is None, str(v)) for v in t)

    got = sorted((tuple(r) for r in J.csv_roundtrip(spark, odd_root).collect()), key=key)
    want = sorted((tuple(r) for r in load_clean_ledger(spark, odd_root).select("account_id", *CSV_COLUMNS).collect()), key=key)
    assert got == want and got


def test_export_writes_every_account_in_order(spark, small_root):
    lines = J.export_ledger_csv(spark, small_root)
    clean = load_clean_ledger(spark, small_root)
    assert lines.count() == clean.count()
    newest = sorted(J._list(spark, f"{(folder := J.job_folder(spark, 'export_ledger_csv', small_root))}/csv"), key=lambda v: int(v[2:]))[-1]
    found = spark.read.text(f"{folder}/csv/{newest}").select("value", "account_id", F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("at"))
    files: dict[tuple, list[str]] = {}
    for r in found.orderBy("account_id", "file", "at").collect():
        files.setdefault((r.account_id, r.file), []).append(r.value)
    assert all(text[0] == csv_export.HEADER for text in files.values())
    written = [(account, *line.split(",")[1::-1]) for (account, _), text in files.items() for line in text[1:]]
    expected = [(r.account_id, str(r.date), r.transaction_id) for r in clean.orderBy("account_id", "date", "transaction_id").collect()]
    assert written == expected


def test_forecast_report_totals_its_categories(spark, small_root):
    totals = J.forecast_report(spark, small_root)
    parts = J.latest_table(spark, small_root, "forecast_report", "category_forecast")
    sums = parts.groupBy("account_id", "h").agg(F.sum("point").alias("sum"))
    both = totals.join(sums, ["account_id", "h"])
    assert both.count() == totals.count() == sums.count() > 0
    assert both.filter(F.abs(F.col("point") - F.col("sum")) > 1e-6).isEmpty()
    assert J.latest_table(spark, small_root, "forecast_report", "composition").count() == parts.count()
