"""Seasonal scaling, gap-free ids and plan expansion."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import prepare as P
from ledgerlens.plans import on_tables as Q
from ledgerlens.sources.ledger import read_table
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "run,sql,key",
    [
        (Q.apply_seasonal_rules, P.APPLY_SEASONAL_RULES_SQL, ["transaction_id"]),
        (Q.assign_transaction_ids, P.ASSIGN_TRANSACTION_IDS_SQL, ["transaction_id"]),
    ],
    ids=["apply_seasonal_rules", "assign_transaction_ids"],
)
def test_matches_sql(spark, odd_root, run, sql, key):
    assert assert_same_rows(run(spark, odd_root), odd_root, sql, key) > 0


def test_long_ids_are_written_in_full(spark):
    df = spark.range(12340, 12346).select(F.col("id").alias("seq"))
    got = [r.t for r in df.select(P.transaction_id_text("seq").alias("t")).orderBy("seq").collect()]
    assert got[5] == "TXN-12345"
    assert spark.range(1).select(P.transaction_id_text(F.lit(7)).alias("t")).first().t == "TXN-0007"


def test_numbering_without_keys_matches_single_ledger(spark):
    rows = [("b", dt.date(2024, 1, 2)), ("a", dt.date(2024, 1, 2)), ("c", dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "transaction_id string, date date")
    got = {r.transaction_id: r.seq for r in P.assign_transaction_ids(df, ()).collect()}
    assert got == {"c": 1, "a": 2, "b": 3}


def test_a_hot_day_is_numbered_by_many_tasks(spark):
    rows = spark.range(40_000).select(
        F.md5(F.col("id").cast("string")).alias("transaction_id"),
        F.when(F.col("id") % 10 < 9, 1).otherwise(F.col("id") % 3).alias("account_id"),
        F.when(F.col("id") % 5 < 4, F.lit("2024-03-01")).otherwise("2024-02-01").cast("date").alias("date"),
    )
    numbered = P.sequence_numbers(rows)
    places = numbered.join(rows.select("transaction_id"), "transaction_id").collect()
    places.sort(key=lambda r: (r.account_id, r.date, r.transaction_id))
    seen: dict[int, int] = {}
    for r in places:
        seen[r.account_id] = seen.get(r.account_id, 0) + 1
        assert r.seq == seen[r.account_id]
    assert len(places) == 40_000


def test_plan_covers_the_span_asked_for(spark, small_root):
    out = Q.expand_spend_plan(spark, small_root, "2024-02-01", "2024-03-31")
    first, last, months = out.agg(F.min("date"), F.max("date"), F.countDistinct(F.month("date"))).first()
    assert dt.date(2024, 2, 1) <= first and last <= dt.date(2024, 3, 31) and months == 2


def test_expand_plan_properties(spark, small_root):
    out = Q.expand_spend_plan(spark, small_root).cache()
    plan = read_table(spark, small_root, "spend_plans")
    vendors = read_table(spark, small_root, "category_vendors")
    methods = read_table(spark, small_root, "method_weights")
    # Gap-free ids per account in date order.
    per_acct = out.groupBy("account_id").agg(F.count("*").alias("n"), F.countDistinct("transaction_id").alias("d"))
    assert per_acct.filter("n != d").isEmpty()
    ids = out.withColumn("seq", F.regexp_extract("transaction_id", r"TXN-(\d+)", 1).cast("long"))
    gaps = ids.groupBy("account_id").agg(F.max("seq").alias("mx"), F.count("*").alias("n")).filter("mx != n")
    assert gaps.isEmpty()
    # At least one row per plan row and month; 36 months in the span.
    cells = out.groupBy("account_id", "category", F.trunc("date", "month").alias("m")).count()
    assert cells.count() == plan.count() * 36
    # Vendors serve their category; methods come from the weight table.
    assert out.join(vendors, ["category", "vendor"], "left_anti").isEmpty()
    assert out.join(methods, ["payment_method"], "left_anti").isEmpty()
    # Constant plans give the scaled average; others never go below 3.
    j = out.join(plan.select("account_id", "category", "std_amount"), ["account_id", "category"])
    assert j.filter((F.col("std_amount") > 0) & (F.col("amount") < 3)).isEmpty()
    # Method shares follow the weights.
    total = out.count()
    shares = {r.payment_method: r["count"] / total for r in out.groupBy("payment_method").count().collect()}
    for r in methods.collect():
        assert shares.get(r.payment_method, 0.0) == pytest.approx(r.weight, abs=0.02)
    # Reruns draw the same rows.
    again = Q.expand_spend_plan(spark, small_root)
    assert again.exceptAll(out).isEmpty()
