"""Category and total spend forecasts with bootstrap prediction bands.

Each ledger's category series (see ``smoothing.category_series``) is routed:

* flat series (fixed-cost categories, or at most two distinct values)
  repeat their last observed month, with a zero-width band;
* the others get Holt smoothing with estimated weights, and an 80% band
  from resampling their one-step residuals.

Bands: for step h the raw point is ``level + h * trend``; each draw adds one
residual picked uniformly at random and clamps at 0; ``lo`` and ``hi`` are
the 0.10 and 0.90 quantiles (linear interpolation) of the draws, and the
point itself is clamped at 0. Draws are independent per step, so the band
does not widen with h, and it need not contain the point. Residual picks
hash (seed, ledger keys, category, h) and the draw number, so reruns agree wherever rows
land. The draws of one (series, step) live in one array of ``n_boot``
values; nothing is exploded or shuffled for them. ``n_boot=None`` gives the
exact quantiles of the resampling distribution instead.

Totals sum the category points and band limits per month. The summed band
is not a calibrated 80% interval of the total; it is the sum of the bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ledgers import join_ledgers
from ledgerlens.functions.money import as_money
from ledgerlens.operators.smoothing import (
    category_series,
    fit_with_state,
    holt_best,
    once,
    residual_array,
    ses_best,
)
from ledgerlens.sources.ledger import FIXED_COSTS

Keys = Sequence[str]
ACCOUNT = ("account_id",)

HORIZON = 3
N_BOOT = 2000
SEED = 31
LEVEL = 0.8


def flat_forecast(series: DataFrame, keys: Keys = ACCOUNT, horizon: int = HORIZON) -> DataFrame:
    """Repeat the last observed month for flat series; ``lo = hi = point``."""
    flat = series.filter(F.col("flat"))
    rows = flat.select(*keys, "category", "last_month", "last_value", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    value = as_money("last_value")
    return rows.select(
        *keys,
        "category",
        F.col("h").cast("int").alias("h"),
        F.add_months("last_month", F.col("h")).alias("month"),
        value.alias("point"),
        value.alias("lo"),
        value.alias("hi"),
    )


def _quantile_sorted(xs: Column, p: float) -> Column:
    """Linearly interpolated quantile of a sorted, non-empty double array."""
    n = F.size(xs)
    pos = F.lit(p) * (n - 1).cast("double")
    lo_i = F.floor(pos).cast("int")
    frac = pos - lo_i.cast("double")
    a = F.element_at(xs, lo_i + 1)
    b = F.element_at(xs, F.least(lo_i + 2, n))
    return a + frac * (b - a)


def _disc_quantile_sorted(xs: Column, p: float) -> Column:
    """Smallest value v of a sorted array with P(X <= v) >= p, equal weights."""
    n = F.size(xs)
    k = F.greatest(F.ceil(F.lit(p) * n.cast("double") - F.lit(1e-9)).cast("int"), F.lit(1))
    return F.element_at(xs, k)


def bootstrap_intervals(
    fit: DataFrame,
    keys: Keys = ACCOUNT,
    horizon: int = HORIZON,
    n_boot: int | None = N_BOOT,
    level: float = LEVEL,
    seed: int = SEED,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Point and resampled band per fitted series and step ``h = 1..horizon``.

    ``fit`` carries ``level``, ``trend``, ``y``, ``fitted`` and
    ``last_month`` per series (``smoothing.holt_fixed_fit`` or
    ``smoothing.fit_with_state``).
    """
    q_lo, q_hi = (1 - level) / 2, 1 - (1 - level) / 2
    base = fit.select(
        *keys, "category", "level", "trend", "last_month", *carry, residual_array(fit).alias("resid")
    ).select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    raw = F.col("level") + F.col("h").cast("double") * F.col("trend")
    m = F.size("resid")
    key_cols = [F.col(k).cast("string") for k in keys] + [F.col("category"), F.col("h").cast("string")]
    if n_boot is None:
        draws = F.transform("resid", lambda r: F.greatest(F.lit(0.0), raw + r))
        quant = _disc_quantile_sorted
    else:
        # The series and step are hashed once per row; each draw then hashes
        # only that value and its number. The row hash comes out of a
        # generator so the optimizer cannot fold it back into the per-draw
        # lambda.
        base = base.select("*", F.explode(F.array(F.xxhash64(F.lit(seed), *key_cols))).alias("_series_hash"))
        series_hash = F.col("_series_hash")

        def pick(i: Column) -> Column:
            u = F.pmod(F.xxhash64(series_hash, i), F.lit(2**53)).cast("double") / F.lit(float(2**53))
            idx = (F.floor(u * m.cast("double")).cast("int") + 1)
            return F.greatest(F.lit(0.0), raw + F.element_at("resid", idx))

        draws = F.transform(F.sequence(F.lit(1), F.lit(n_boot)), pick)
        quant = _quantile_sorted
    # sort_array compares numbers directly, array_sort through a function for every pair.
    sorted_draws = F.sort_array(draws)
    with_draws = base.withColumn("_d", F.when(m > 0, sorted_draws))
    return with_draws.select(
        *keys,
        "category",
        F.col("h").cast("int").alias("h"),
        F.add_months("last_month", F.col("h")).alias("month"),
        F.greatest(F.lit(0.0), raw).alias("point"),
        F.coalesce(quant(F.col("_d"), q_lo), F.greatest(F.lit(0.0), raw)).alias("lo"),
        F.coalesce(quant(F.col("_d"), q_hi), F.greatest(F.lit(0.0), raw)).alias("hi"),
        *carry,
    )


def category_forecast(
    df: DataFrame,
    keys: Keys = ACCOUNT,
    horizon: int = HORIZON,
    fixed: Sequence[str] = FIXED_COSTS,
    method: str = "holt",
    n_boot: int | None = N_BOOT,
    seed: int = SEED,
) -> DataFrame:
    """Per ledger, category and future month: ``point``, ``lo``, ``hi``, ``method``.

    ``method="holt"`` estimates additive-trend weights, and falls back to the
    level-only model (``"ses"``) where none can be fitted; ``"ses"`` uses that
    for every modelled series. The result names the model of each series.
    """
    # One pass over the series: the route is a column, the fit runs only on
    # modelled rows, and flat rows take their last value at the end.
    series = category_series(df, keys, fixed)
    if method == "holt":
        best = holt_best(F.col("y"))
    elif method == "ses":
        best = ses_best(F.col("y"))
    else:
        raise ValueError(f"method must be 'holt' or 'ses', not {method!r}")
    routed = series.select("*", once(F.when(~F.col("flat"), best)).alias("_b"))
    params = routed.select(
        *keys,
        "category",
        "y",
        "n",
        "months",
        "last_month",
        "last_value",
        "flat",
        *[F.col(f"_b.{c}").alias(c) for c in ("alpha", "beta", "level0", "trend0", "model")],
    )
    carry = ("flat", "last_value", "model")
    fitted = fit_with_state(params, None, keys, carry=carry)
    bands = bootstrap_intervals(fitted, keys, horizon, n_boot=n_boot, seed=seed, carry=carry)
    flat = F.col("flat")
    last = as_money("last_value").cast("double")
    return bands.select(
        *keys,
        "category",
        "h",
        "month",
        F.when(flat, last).otherwise(F.col("point")).alias("point"),
        F.when(flat, last).otherwise(F.col("lo")).alias("lo"),
        F.when(flat, last).otherwise(F.col("hi")).alias("hi"),
        F.when(flat, F.lit("flat")).otherwise(F.col("model")).alias("method"),
    )


def total_forecast(forecasts: DataFrame, budgets: DataFrame | None = None, keys: Keys = ACCOUNT) -> DataFrame:
    """Sum category points and band limits per ledger and future month.

    ``budgets`` (``keys`` and ``monthly_budget``) is joined beside the totals
    with ``over_budget`` comparing the point with it.
    """
    tot = forecasts.groupBy(*keys, "h", "month").agg(
        F.sum("point").alias("point"), F.sum("lo").alias("lo"), F.sum("hi").alias("hi"), F.count(F.lit(1)).alias("categories")
    )
    if budgets is None:
        return tot
    b = budgets.groupBy(*keys).agg(F.sum(F.col("monthly_budget").cast("decimal(18,2)")).cast("decimal(18,2)").alias("budget"))
    return join_ledgers(tot, b, keys).withColumn(
        "over_budget", F.col("point") > F.col("budget").cast("double")
    )


def forecast_composition(forecasts: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """Categories ranked by forecast total over the horizon, with running subtotals.

    ``rank`` is 1 for the largest horizon total (ties by category); for each
    future month, ``running_total`` stacks the points in rank order.
    """
    w_tot = Window.partitionBy(*keys, "category")
    with_tot = forecasts.withColumn("horizon_total", F.sum("point").over(w_tot))
    # Categories are distinct within a ledger, so the dense rank of
    # (total desc, category) numbers them 1, 2, ... with no join back.
    by_ledger = Window.partitionBy(*keys) if keys else Window.partitionBy()
    j = with_tot.withColumn("rank", F.dense_rank().over(by_ledger.orderBy(F.desc("horizon_total"), "category")))
    w = Window.partitionBy(*keys, "month").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select(
        *keys,
        "month",
        "h",
        "rank",
        "category",
        "horizon_total",
        "point",
        F.sum("point").over(w).alias("running_total"),
    )
