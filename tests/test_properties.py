"""Properties every ledger report should keep, on the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import forecasting as FC
from ledgerlens.operators import measures as M
from ledgerlens.operators import reports as R
from ledgerlens.operators import slices as D
from ledgerlens.operators import smoothing as S
from ledgerlens.operators.habits import recurring_charges
from ledgerlens.sources.ledger import LEDGER_SCHEMA, clean_ledger, load_clean_ledger


@pytest.fixture(scope="module")
def ledger(spark, small_root):
    return load_clean_ledger(spark, small_root).cache()


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_results_do_not_depend_on_partitioning(ledger):
    one = R.monthly_vs_budget(ledger.repartition(1))
    many = R.monthly_vs_budget(ledger.repartition(7, "vendor"))
    assert _rows(one) == _rows(many)


def test_keyed_run_equals_single_ledger_runs(ledger):
    accounts = [r.account_id for r in ledger.select("account_id").distinct().orderBy("account_id").limit(3).collect()]
    keyed = R.category_breakdown(ledger, ("account_id",))
    for a in accounts:
        alone = R.category_breakdown(ledger.filter(F.col("account_id") == a), ())
        assert _rows(keyed.filter(F.col("account_id") == a).drop("account_id")) == _rows(alone)


def test_shares_sum_to_one(ledger):
    sums = R.category_breakdown(ledger, ("account_id",)).groupBy("account_id", "grand_total").agg(F.sum("share").alias("s"))
    for r in sums.filter(F.col("grand_total") != 0).collect():
        assert r.s == pytest.approx(1.0, abs=1e-9)


def test_method_slices_add_up_to_all(ledger):
    with_method = ledger.filter(F.col("payment_method").isNotNull())
    sliced = D.sliced_categories(with_method, ("account_id",))
    per_slice = sliced.filter(F.col("slice") != "All").groupBy("account_id", "category").agg(F.sum("total").alias("t"))
    whole = sliced.filter(F.col("slice") == "All").select("account_id", "category", F.col("total").alias("all_total"))
    j = whole.join(per_slice, ["account_id", "category"], "left")
    assert j.filter(F.coalesce("t", F.lit(0)) != F.col("all_total")).isEmpty()


def test_bands_are_ordered_for_non_negative_ledgers(ledger):
    fc = FC.category_forecast(ledger.filter(F.col("amount") >= 0), ("account_id",))
    assert fc.count() > 0
    assert fc.filter((F.col("lo") < 0) | (F.col("lo") > F.col("hi")) | (F.col("point") < 0)).isEmpty()


def test_estimated_fit_is_no_worse_than_the_straight_line(ledger):
    # alpha = beta = 0 is the least-squares line, a point of the weight grid.
    series = S.modelled_series(ledger, ("account_id",))
    line = S.holt_fixed_fit(series, ("account_id",), 0.0, 0.0).select("account_id", "category", F.col("sse").alias("line"))
    best = S.holt_fit(series, ("account_id",)).join(line, ["account_id", "category"])
    assert best.count() > 0
    assert best.filter(F.col("sse") > F.col("line") * (1 + 1e-6) + 1e-6).isEmpty()


@pytest.mark.parametrize(
    "build",
    [
        lambda l: R.monthly_vs_budget(l),
        lambda l: FC.category_forecast(l),
        lambda l: D.sliced_top_vendors(l),
    ],
    ids=["monthly_vs_budget", "category_forecast", "sliced_top_vendors"],
)
def test_batch_plans_stay_in_the_jvm(ledger, build):
    plan = build(ledger)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize(
    "build",
    [M.account_kpis, M.measure_report, M.mom_change, M.cumulative_spending, M.ytd_spending, R.slicer_options],
)
def test_measures_read_the_ledger_once(ledger, build):
    # The analyzed plan names its tables whether or not they are cached.
    assert build(ledger)._jdf.queryExecution().analyzed().collectLeaves().size() == 1


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_input_files_are_not_sorted_to_find_copies(spark):
    plan = _plan(clean_ledger(spark.createDataFrame([], LEDGER_SCHEMA)))
    dealt = max(at for at, line in enumerate(plan) if "Exchange" in line)
    assert not [line for line in plan[dealt:] if "Sort" in line]


def test_charges_of_few_months_leave_before_runs_are_gathered(spark):
    plan = _plan(recurring_charges(spark.createDataFrame([], LEDGER_SCHEMA)))
    window = next(at for at, line in enumerate(plan) if "Window" in line)
    gathered = max(at for at, line in enumerate(plan[:window]) if "Aggregate" in line)
    assert [line for line in plan[gathered:window] if "Filter" in line]


def test_draws_are_sorted_as_numbers_not_by_a_function(spark):
    fit = S.holt_fixed_fit(S.modelled_series(spark.createDataFrame([], LEDGER_SCHEMA)))
    plan = "".join(_plan(FC.bootstrap_intervals(fit)))
    assert "sort_array(transform" in plan and "array_sort(" not in plan
