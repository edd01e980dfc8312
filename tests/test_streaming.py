"""Streaming jobs over small landing folders built here, delivered in parts.

Every test lands some files, runs the job until they are worked off, lands
more and runs it again from the same checkpoint, and compares the job's
table with an answer worked out directly from the rows.
"""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.sources.ledger import LEDGER_SCHEMA, clean_ledger, read_table
from ledgerlens.streaming import alerts, ingest, sinks, totals
from ledgerlens.streaming.arrivals import read_landing

D = dt.date
T = dt.datetime


def row(tid, acct, date, cat, amount, budget, loaded, vendor="Shop", method="Cash"):
    amt = None if amount is None else Decimal(str(amount))
    bud = None if budget is None else Decimal(str(budget))
    return (tid, acct, date, cat, vendor, amt, method, bud, loaded)


class Deliveries:
    """A landing folder filled one delivery (one file) at a time."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.landing = f"{folder}/landing"
        self.folder = folder

    def land(self, rows):
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.landing)

    def stream(self):
        return read_landing(self.spark, self.landing, LEDGER_SCHEMA, max_files=1)


def run(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


@pytest.fixture
def deliveries(spark, tmp_path):
    return Deliveries(spark, str(tmp_path))


def test_ingest_keeps_first_copy_and_quarantines(spark, deliveries):
    first = [
        row("a", 1, D(2024, 1, 5), "Dining", 10.5, 100, T(2024, 1, 6)),
        row("a", 1, D(2024, 1, 5), "Dining", 10.5, 100, T(2024, 1, 6)),  # repeat delivery
        row("b", 1, None, "Dining", 3, 100, T(2024, 1, 6)),
        row("c", 2, D(2024, 1, 9), "Books", None, None, T(2024, 1, 7)),
    ]
    second = [
        row("d", 2, D(2023, 9, 1), "Books", 7, None, T(2024, 2, 1)),  # arrives five months late
        row("e", 2, D(2024, 3, 1), "Books", 7, None, T(2024, 2, 1)),  # dated after arrival
        row("f", 2, D(1970, 1, 1), None, 1, None, T(2024, 2, 2)),
    ]
    table, ck = f"{deliveries.folder}/ledger", f"{deliveries.folder}/ck"
    deliveries.land(first)
    run(ingest.ingest_ledger_stream(deliveries.stream(), table, ck))
    deliveries.land(second)
    run(ingest.ingest_ledger_stream(deliveries.stream(), table, ck))
    run(ingest.ingest_ledger_stream(deliveries.stream(), table, ck))  # nothing new
    clean = sorted(r.transaction_id for r in ingest.read_ingested(spark, table).collect())
    assert clean == ["a", "d"]
    reasons = {r.transaction_id: r.reason for r in ingest.read_ingest_quarantine(spark, table).collect()}
    assert reasons == {"b": "null_date", "c": "null_amount", "e": "bad_date", "f": "bad_date"}


def test_daily_totals_take_late_rows_into_their_day(spark, deliveries):
    first = [
        row("a", 1, D(2024, 1, 5), "Dining", 10, None, T(2024, 1, 5, 20)),
        row("b", 1, D(2024, 1, 5), "Dining", 5.25, None, T(2024, 1, 5, 21)),
        row("c", 2, D(2024, 1, 5), "Dining", 1, None, T(2024, 1, 6)),
    ]
    second = [
        row("d", 1, D(2024, 1, 5), "Dining", 2, None, T(2024, 3, 1)),
        row("d", 1, D(2024, 1, 5), "Dining", 2, None, T(2024, 3, 1)),  # repeat delivery
        row("e", 1, D(2024, 2, 29), "Dining", -4, None, T(2024, 3, 1)),
    ]
    table, ck = f"{deliveries.folder}/daily", f"{deliveries.folder}/ck"
    deliveries.land(first)
    run(totals.daily_totals_stream(deliveries.stream(), table, ck))
    deliveries.land(second)
    run(totals.daily_totals_stream(deliveries.stream(), table, ck))
    got = {(r.account_id, r.date): (r.total, r.txns) for r in totals.read_daily_totals(spark, table).collect()}
    assert got == {
        (1, D(2024, 1, 5)): (Decimal("17.25"), 3),
        (2, D(2024, 1, 5)): (Decimal("1.00"), 1),
        (1, D(2024, 2, 29)): (Decimal("-4.00"), 1),
    }


def test_what_streams_remember_is_kept_on_disk_not_in_the_heap(spark, deliveries):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    deliveries.land([row("a", 1, D(2024, 1, 5), "Dining", 10, None, T(2024, 1, 5, 20))])
    jobs = totals.daily_totals_stream, alerts.budget_alert_stream, alerts.transaction_alert_stream, ingest.ingest_ledger_stream
    for number, job in enumerate(jobs * 2):
        query = job(deliveries.stream(), f"{deliveries.folder}/table{number}", f"{deliveries.folder}/ck{number}")
        run(query)
        stores = [operator["customMetrics"] for progress in query.recentProgress for operator in progress["stateOperators"]]
        assert stores and all("rocksdbPutCount" in metrics for metrics in stores)
    assert spark.conf.get(provider) == before


def test_streams_that_remember_ids_run_no_micro_batches_without_rows(spark, deliveries):
    idle = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(idle)
    deliveries.land([row("a", 1, D(2024, 1, 5), "Dining", 10, None, T(2024, 1, 5, 20))])
    jobs = totals.daily_totals_stream, alerts.budget_alert_stream, alerts.transaction_alert_stream, ingest.ingest_ledger_stream
    for number, job in enumerate(jobs):
        query = job(deliveries.stream(), f"{deliveries.folder}/table{number}", f"{deliveries.folder}/ck{number}")
        run(query)
        assert [progress["numInputRows"] for progress in query.recentProgress] == [1]
    assert spark.conf.get(idle) == before


def test_budget_alerts_sum_a_micro_batch_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(amount):
        read.add(1)
        return amount

    rows = [row(f"t{i}", 1, D(2024, 1, 2), "Dining", 60, 100, T(2024, 1, 2 + i)) for i in range(10)]
    batch = spark.createDataFrame(rows, LEDGER_SCHEMA).withColumns(
        {"month": F.trunc("date", "month"), "amount": F.udf(counted, "decimal(18,2)")("amount")}
    )
    alerts.store_budget_alerts(batch, str(tmp_path), 0)
    assert [r.transaction_id for r in alerts.read_budget_alerts(spark, str(tmp_path)).collect()] == ["t1"]
    # Once for the sums by day, once for the search within days.
    assert read.value <= 2 * len(rows)


def test_budget_alert_fires_once_across_deliveries(spark, deliveries):
    jan = D(2024, 1, 1)
    first = [
        row("t1", 1, D(2024, 1, 2), "Dining", 60, None, T(2024, 1, 2)),
        row("t2", 1, D(2024, 1, 3), "Dining", 30, 100, T(2024, 1, 3)),
        row("u1", 1, D(2024, 1, 3), "Books", 500, 50, T(2024, 1, 3)),
        row("u0", 1, D(2024, 1, 3), "Books", 1, 50, T(2024, 1, 3)),  # same arrival, smaller id first
    ]
    second = [
        row("t3", 1, D(2024, 1, 4), "Dining", 20, 100, T(2024, 1, 4)),
        row("t4", 1, D(2024, 1, 5), "Dining", 50, 100, T(2024, 1, 5)),
        row("v1", 1, D(2024, 1, 5), None, 900, 10, T(2024, 1, 5)),
        row("w1", 2, D(2024, 2, 5), "Dining", 80, None, T(2024, 2, 5)),
    ]
    table, ck = f"{deliveries.folder}/alerts", f"{deliveries.folder}/ck"
    deliveries.land(first)
    run(alerts.budget_alert_stream(deliveries.stream(), table, ck))
    deliveries.land(second)
    run(alerts.budget_alert_stream(deliveries.stream(), table, ck))
    got = {(r.category, r.month): (r.transaction_id, r.spent, r.budget) for r in alerts.read_budget_alerts(spark, table).collect()}
    assert got == {
        ("Dining", jan): ("t3", Decimal("110.00"), Decimal("100.00")),
        ("Books", jan): ("u1", Decimal("501.00"), Decimal("50.00")),
    }


def _brute_force_budget_alerts(rows):
    spent, budget, out = {}, {}, {}
    for tid, acct, date, cat, _, amount, _, allocated, loaded in sorted(rows, key=lambda r: (r[8], r[0])):
        cell = (acct, cat, date.replace(day=1))
        spent[cell] = spent.get(cell, 0) + amount
        if allocated is not None:
            budget[cell] = max(budget.get(cell, allocated), allocated)
        if cell not in out and cell in budget and spent[cell] > budget[cell]:
            out[cell] = (tid, loaded, spent[cell], budget[cell])
    return out


def test_budget_alerts_match_brute_force_with_refunds_and_raised_budgets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "ALL_ROWS_EVERY", 2)
    # Made-up amounts: refunds take spend back under a budget that itself moves or is missing.
    draw = random.Random(5)
    rows = [
        row(f"t{i:03d}", draw.choice([1, 1, 1, 2]), D(2024, draw.choice([1, 2]), 3), draw.choice(["Dining", "Books"]),
            draw.choice([-60, -5, 0, 10, 30, 45]), draw.choice([None, None, 60, 90, 140]), T(2024, 3, 1 + i // 12, i % 3))
        for i in range(240)
    ]
    for number, first in enumerate(range(0, 240, 60)):
        batch = (
            spark.createDataFrame(rows[first : first + 60], LEDGER_SCHEMA).withColumn("month", F.trunc("date", "month"))
        )
        alerts.store_budget_alerts(batch, str(tmp_path), number)
        alerts.store_budget_alerts(batch, str(tmp_path), number)  # replayed after a failure
    got = {(r.account_id, r.category, r.month): tuple(r)[3:] for r in alerts.read_budget_alerts(spark, str(tmp_path)).collect()}
    want = _brute_force_budget_alerts(rows)
    assert got == want and len(want) > 3


def _brute_force_scores(rows, fixed=("Rent", "Utilities", "Subscriptions"), threshold=2.5):
    seen, out = {}, {}
    for r in sorted(rows, key=lambda r: (r[8], r[0])):
        tid, acct, _, cat, _, amount, _, _, _ = r
        if cat is None or cat in fixed:
            continue
        prior = seen.setdefault((acct, cat), [])
        x = float(amount)
        if len(prior) >= 5 and min(prior) != max(prior):
            z = (x - statistics.fmean(prior)) / statistics.stdev(prior)
            if z > threshold:
                out[tid] = (len(prior), statistics.fmean(prior), z)
        prior.append(x)
    return out


def test_transaction_alerts_match_brute_force(spark, deliveries):
    # Made-up amounts: steady spend with a few spikes, a flat series and a fixed cost.
    amounts = [12, 11, 13, 12, 40, 12, 11, 60, 10, 12, 13, 11, 90, 12, 12.5]
    rows = [
        row(f"g{i:02d}", 1, D(2024, 1, 1) + dt.timedelta(days=i), "Groceries", a, None, T(2024, 1, 1) + dt.timedelta(days=i))
        for i, a in enumerate(amounts)
    ]
    rows += [row(f"f{i:02d}", 1, D(2024, 1, 1), "Dining", 5, None, T(2024, 1, 1) + dt.timedelta(hours=i)) for i in range(7)]
    rows += [row("f99", 1, D(2024, 1, 2), "Dining", 500, None, T(2024, 1, 2))]
    rows += [row(f"r{i}", 1, D(2024, 1, 1), "Rent", 900 if i == 6 else 100 + i, None, T(2024, 1, 1, i)) for i in range(7)]
    table, ck = f"{deliveries.folder}/alerts", f"{deliveries.folder}/ck"
    rows.sort(key=lambda r: r[8])
    cut = len(rows) // 2
    for part in (rows[:cut], rows[cut:]):
        deliveries.land(part)
        run(alerts.transaction_alert_stream(deliveries.stream(), table, ck))
    got = {r.transaction_id: (r.prior_n, r.prior_mean, r.z) for r in alerts.read_transaction_alerts(spark, table).collect()}
    want = _brute_force_scores(rows)
    assert set(got) == set(want) and want
    for tid, (n, mean, z) in want.items():
        assert got[tid][0] == n
        assert got[tid][1] == pytest.approx(mean, rel=1e-9)
        assert got[tid][2] == pytest.approx(z, rel=1e-9)


def test_watermark_closes_days_and_sets_late_rows_aside(spark, deliveries):
    first = [
        row("a", 1, D(2024, 1, 1), "Dining", 10, None, T(2024, 1, 1, 9)),
        row("b", 1, D(2024, 1, 1), "Dining", 5, None, T(2024, 1, 2, 9)),
        row("c", 1, D(2024, 1, 2), "Dining", 1, None, T(2024, 1, 2, 10)),
    ]
    second = [
        row("d", 1, D(2024, 1, 1), "Dining", 7, None, T(2024, 1, 5)),  # two days after its day: set aside
        row("e", 1, D(2024, 1, 6), "Dining", 3, None, T(2024, 1, 6)),
    ]
    third = [row("f", 1, D(2024, 1, 9), "Dining", 2, None, T(2024, 1, 9))]
    f = deliveries.folder
    for part in (first, second, third):
        deliveries.land(part)
        run(totals.finalized_daily_totals_stream(deliveries.stream(), f"{f}/days", f"{f}/late", f"{f}/ck", lateness_days=2))
    got = {
        r.date: (r.total, r.txns, r.late_txns, r.late_total)
        for r in totals.read_finalized_daily_totals(spark, f"{f}/days", f"{f}/late").collect()
    }
    # Days up to Jan 6 are closed by Jan 9's arrival; Jan 9 itself is still open.
    assert got == {
        D(2024, 1, 1): (Decimal("15.00"), 2, 1, Decimal("7.00")),
        D(2024, 1, 2): (Decimal("1.00"), 1, 0, Decimal("0.00")),
        D(2024, 1, 6): (Decimal("3.00"), 1, 0, Decimal("0.00")),
    }


def test_a_mixed_delivery_in_many_micro_batches_loses_nothing(spark, small_root, tmp_path):
    table = read_table(spark, small_root, "spend_txns")
    # Every file holds rows of all months, so most rows are months behind the newest of the batch before.
    table.repartition(8, "amount").write.parquet(f"{tmp_path}/landing")
    stream = lambda: read_landing(spark, f"{tmp_path}/landing", table.schema, max_files=1)
    run(ingest.ingest_ledger_stream(stream(), f"{tmp_path}/ledger", f"{tmp_path}/ck1"))
    run(totals.daily_totals_stream(stream(), f"{tmp_path}/days", f"{tmp_path}/ck2"))
    clean = clean_ledger(table)
    stored = ingest.read_ingested(spark, f"{tmp_path}/ledger")
    assert stored.count() == clean.count() and stored.exceptAll(clean).isEmpty()
    set_aside = ingest.read_ingest_quarantine(spark, f"{tmp_path}/ledger")
    assert stored.count() + set_aside.count() == table.select("transaction_id").distinct().count()
    days = clean.groupBy("account_id", "date").agg(F.sum("amount").alias("total"), F.count("*").alias("txns"))
    assert set(map(tuple, days.collect())) == set(map(tuple, totals.read_daily_totals(spark, f"{tmp_path}/days").collect()))
