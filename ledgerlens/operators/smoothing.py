"""Exponential smoothing fits for monthly category series, run inside Spark.

A series is one ledger's spend in one category over the ledger's observed
months (months with any row), 0 where the category has none. It is packed
into a month-sorted array, whose length is bounded by the number of months
the data spans, not by the number of transactions.

Additive-trend (Holt) smoothing, from an initial level and trend::

    fitted = level + trend        e = y - fitted
    level <- fitted + alpha * e   trend <- trend + alpha * beta * e

For fixed weights every fitted value is linear in (level0, trend0):
``fitted_t = c_t + p_t * level0 + q_t * trend0``, where ``c`` is the
recurrence run on the data from (0, 0) and ``p``, ``q`` are the recurrence run
on zeros from (1, 0) and (0, 1). One fold accumulates the 2 x 2 normal
equations, whose solution is the least-squares initial state; a second fold
runs the recurrence from it to get the squared error, the final state and
the one-step fitted values. Weights are estimated by evaluating a grid of
(alpha, beta) pairs per series (an exploded literal array, no join) and
keeping the least squared error. Everything is built from Spark's
higher-order ``aggregate`` function, so no Python worker is involved.

Level-only smoothing is the same with the trend held at 0. It is fitted where
no trend model can be.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.reports import month_category_matrix
from ledgerlens.sources.ledger import FIXED_COSTS

Keys = Sequence[str]
ACCOUNT = ("account_id",)

# Series with at most this many distinct values are forecast flat.
FLAT_MAX_DISTINCT = 2


def category_series(df: DataFrame, keys: Keys = ACCOUNT, fixed: Sequence[str] = FIXED_COSTS) -> DataFrame:
    """One row per ledger and non-null category with its month-sorted series.

    Columns: ``keys``, ``category``, ``months`` (array of month starts),
    ``y`` (array of doubles), ``n``, ``last_month``, ``last_value``
    (decimal) and ``flat`` (fixed-cost category or at most two distinct
    values).
    """
    m = month_category_matrix(df, keys)
    s = m.groupBy(*keys, "category").agg(
        F.sort_array(F.collect_list(F.struct("month", "total"))).alias("pts"),
    )
    return s.select(
        *keys,
        "category",
        F.col("pts.month").alias("months"),
        F.transform(F.col("pts.total"), lambda v: v.cast("double")).alias("y"),
        F.size("pts").alias("n"),
        F.element_at("pts", -1)["month"].alias("last_month"),
        F.element_at("pts", -1)["total"].alias("last_value"),
        (F.col("category").isin(list(fixed)) | (F.size(F.array_distinct("pts.total")) <= FLAT_MAX_DISTINCT)).alias("flat"),
    )


def modelled_series(df: DataFrame, keys: Keys = ACCOUNT, fixed: Sequence[str] = FIXED_COSTS) -> DataFrame:
    """The series that get a fitted model: not flat."""
    return category_series(df, keys, fixed).filter(~F.col("flat"))


# ---------------------------------------------------------------------------
# Folds
# ---------------------------------------------------------------------------


def _lit(x: float | Column) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def holt_start() -> Column:
    """The least-squares sums of an empty series, see ``_holt_normal_equations``."""
    z, one = F.lit(0.0), F.lit(1.0)
    return F.struct(
        z.alias("cl"), z.alias("ct"), one.alias("pl"), z.alias("pt"), z.alias("ql"), one.alias("qt"),
        z.alias("spp"), z.alias("spq"), z.alias("sqq"), z.alias("spr"), z.alias("sqr"), z.alias("srr"),
    )


def holt_step(a: Column, b: Column) -> Callable[[Column, Column], Column]:
    """Adds one value to the sums, for the weights ``a`` and ``b``."""
    ab, one = a * b, F.lit(1.0)

    def step(acc: Column, v: Column) -> Column:
        fc = acc["cl"] + acc["ct"]
        fp = acc["pl"] + acc["pt"]
        fq = acc["ql"] + acc["qt"]
        r = v - fc
        return F.struct(
            (fc + a * r).alias("cl"),
            (acc["ct"] + ab * r).alias("ct"),
            ((one - a) * fp).alias("pl"),
            (acc["pt"] - ab * fp).alias("pt"),
            ((one - a) * fq).alias("ql"),
            (acc["qt"] - ab * fq).alias("qt"),
            (acc["spp"] + fp * fp).alias("spp"),
            (acc["spq"] + fp * fq).alias("spq"),
            (acc["sqq"] + fq * fq).alias("sqq"),
            (acc["spr"] + fp * r).alias("spr"),
            (acc["sqr"] + fq * r).alias("sqr"),
            (acc["srr"] + r * r).alias("srr"),
        )

    return step


def _holt_normal_equations(y: Column, alpha: float | Column, beta: float | Column, finish) -> Column:
    """One fold over ``y`` gathering the least-squares sums for fixed weights.

    Carries the recurrence on the data from (0, 0) (``cl``, ``ct``) and on
    zeros from (1, 0) and (0, 1) (``pl``, ``pt``, ``ql``, ``qt``), and sums
    the products of the one-step terms: ``spp``, ``spq``, ``sqq``, ``spr``,
    ``sqr`` and ``srr``, where ``r`` is the data residual from (0, 0).
    ``finish`` maps the final accumulator to the result; it runs on the
    accumulator once, so the fold is never repeated for each field read.
    """
    return F.aggregate(y, holt_start(), holt_step(_lit(alpha), _lit(beta)), finish)


def solve_trend(acc: Column) -> tuple[Column, Column]:
    """The initial level and trend with the least squared error; NULL if the sums leave them open."""
    det = acc["spp"] * acc["sqq"] - acc["spq"] * acc["spq"]
    det = F.when(F.abs(det) > F.lit(1e-12) * (acc["spp"] * acc["sqq"]), det)
    level0 = F.try_divide(acc["sqq"] * acc["spr"] - acc["spq"] * acc["sqr"], det)
    trend0 = F.try_divide(acc["spp"] * acc["sqr"] - acc["spq"] * acc["spr"], det)
    return level0, trend0


def holt_initial_state(y: Column, alpha: float | Column, beta: float | Column) -> Column:
    """Least-squares (level0, trend0) for fixed weights, as a struct.

    Fields ``level0`` and ``trend0``; both NULL if the normal equations are
    singular.
    """
    def finish(acc: Column) -> Column:
        level0, trend0 = solve_trend(acc)
        return F.struct(level0.alias("level0"), trend0.alias("trend0"))

    return _holt_normal_equations(y, alpha, beta, finish)


def holt_candidate(y: Column, alpha: Column, beta: Column) -> Column:
    """Best initial state for fixed weights and its squared error, from one fold.

    At the least-squares solution the error is ``srr - level0 * spr -
    trend0 * sqr``, so no second pass over the series is needed to rank the
    weights. Fields: ``sse``, ``alpha``, ``beta``, ``level0``, ``trend0``,
    ``model`` (``sse`` is first so the smallest struct is the best candidate).
    """
    def finish(acc: Column) -> Column:
        level0, trend0 = solve_trend(acc)
        sse = F.greatest(acc["srr"] - level0 * acc["spr"] - trend0 * acc["sqr"], F.lit(0.0))
        return F.struct(
            sse.alias("sse"),
            alpha.alias("alpha"),
            beta.alias("beta"),
            level0.alias("level0"),
            trend0.alias("trend0"),
            F.lit("holt").alias("model"),
        )

    return _holt_normal_equations(y, alpha, beta, finish)


def holt_run(y: Column, alpha: float | Column, beta: float | Column, level0: Column, trend0: Column) -> Column:
    """Run the recurrence from (level0, trend0).

    Returns a struct with ``level`` and ``trend`` after the last value,
    ``sse`` and ``fitted`` (the one-step prediction before each value).
    """
    a, b = _lit(alpha), _lit(beta)
    ab = a * b
    init = F.struct(
        level0.cast("double").alias("l"),
        trend0.cast("double").alias("t"),
        F.lit(0.0).alias("sse"),
        F.array().cast("array<double>").alias("fitted"),
    )

    def step(acc: Column, v: Column) -> Column:
        f = acc["l"] + acc["t"]
        e = v - f
        return F.struct(
            (f + a * e).alias("l"),
            (acc["t"] + ab * e).alias("t"),
            (acc["sse"] + e * e).alias("sse"),
            F.concat(acc["fitted"], F.array(f)).alias("fitted"),
        )

    def finish(acc: Column) -> Column:
        return F.struct(acc["l"].alias("level"), acc["t"].alias("trend"), acc["sse"].alias("sse"), acc["fitted"].alias("fitted"))

    return F.aggregate(y, init, step, finish)


def ses_start() -> Column:
    """The sums of an empty series for level-only smoothing."""
    z = F.lit(0.0)
    return F.struct(z.alias("cl"), F.lit(1.0).alias("pl"), z.alias("spp"), z.alias("spr"), z.alias("srr"))


def ses_step(a: Column) -> Callable[[Column, Column], Column]:
    """Adds one value to the sums of level-only smoothing with the weight ``a``."""

    def step(acc: Column, v: Column) -> Column:
        r = v - acc["cl"]
        return F.struct(
            (acc["cl"] + a * r).alias("cl"),
            ((F.lit(1.0) - a) * acc["pl"]).alias("pl"),
            (acc["spp"] + acc["pl"] * acc["pl"]).alias("spp"),
            (acc["spr"] + acc["pl"] * r).alias("spr"),
            (acc["srr"] + r * r).alias("srr"),
        )

    return step


def _ses_normal_equations(y: Column, alpha: float | Column, finish) -> Column:
    return F.aggregate(y, ses_start(), ses_step(_lit(alpha)), finish)


def ses_candidate(y: Column, alpha: Column) -> Column:
    """The fields of ``holt_candidate`` at the best initial level, with ``beta`` and ``trend0`` 0."""
    def finish(acc: Column) -> Column:
        level0 = F.try_divide(acc["spr"], F.nullif(acc["spp"], F.lit(0.0)))
        sse = F.greatest(acc["srr"] - level0 * acc["spr"], F.lit(0.0))
        zero = F.lit(0.0)
        return F.struct(
            sse.alias("sse"),
            alpha.alias("alpha"),
            zero.alias("beta"),
            level0.alias("level0"),
            zero.alias("trend0"),
            F.lit("ses").alias("model"),
        )

    return _ses_normal_equations(y, alpha, finish)


# ---------------------------------------------------------------------------
# Fits
# ---------------------------------------------------------------------------


def holt_fixed_fit(series: DataFrame, keys: Keys = ACCOUNT, alpha: float = 0.5, beta: float = 0.25) -> DataFrame:
    """Holt fit with given weights and least-squares initial state, per series.

    Output: ``keys``, ``category``, ``n``, ``alpha``, ``beta``, ``level0``,
    ``trend0``, ``level``, ``trend``, ``sse``, plus ``months``, ``y`` and
    ``fitted`` arrays and ``last_month`` for residuals and forecasts.
    """
    init = series.withColumn("_s", holt_initial_state(F.col("y"), alpha, beta))
    run = init.withColumn("_r", holt_run(F.col("y"), alpha, beta, F.col("_s.level0"), F.col("_s.trend0")))
    return run.select(
        *keys,
        "category",
        F.col("n").cast("int").alias("n"),
        F.lit(float(alpha)).alias("alpha"),
        F.lit(float(beta)).alias("beta"),
        F.col("_s.level0").alias("level0"),
        F.col("_s.trend0").alias("trend0"),
        F.col("_r.level").alias("level"),
        F.col("_r.trend").alias("trend"),
        F.col("_r.sse").alias("sse"),
        "months",
        "y",
        F.col("_r.fitted").alias("fitted"),
        "last_month",
    )


def holt_grid(steps: int = 10) -> Column:
    """Literal array of (alpha, beta) with alpha = i/steps, beta = j/steps, j <= i."""
    pts = [
        F.struct(F.lit(i / steps).alias("alpha"), F.lit(j / steps).alias("beta"))
        for i in range(steps + 1)
        for j in range(i + 1)
    ]
    return F.array(*pts)


def holt_sse(y: Column, alpha: Column, beta: Column, level0: Column, trend0: Column) -> Column:
    """Squared one-step error of the recurrence from (level0, trend0)."""
    ab = alpha * beta
    init = F.struct(level0.cast("double").alias("l"), trend0.cast("double").alias("t"), F.lit(0.0).alias("sse"))

    def step(acc: Column, v: Column) -> Column:
        f = acc["l"] + acc["t"]
        e = v - f
        return F.struct((f + alpha * e).alias("l"), (acc["t"] + ab * e).alias("t"), (acc["sse"] + e * e).alias("sse"))

    return F.aggregate(y, init, step, lambda acc: acc["sse"])


def _usable(c: Column) -> Column:
    return c["sse"].isNotNull() & ~F.isnan(c["sse"]) & c["level0"].isNotNull()


def holt_best(y: Column, steps: int = 10) -> Column:
    """The least-error grid candidate of a series, level-only if no trend model can be fitted."""
    cands = F.transform(holt_grid(steps), lambda g: holt_candidate(y, g["alpha"], g["beta"]))
    return F.coalesce(F.array_min(F.filter(cands, _usable)), ses_best(y))


def ses_best(y: Column, steps: int = 100) -> Column:
    """The least-error level-only candidate."""
    alphas = F.array(*[F.lit(i / steps) for i in range(steps + 1)])
    return F.array_min(F.filter(F.transform(alphas, lambda a: ses_candidate(y, a)), _usable))


def once(c: Column) -> Column:
    """The value of ``c`` from a generator, which keeps the optimizer from repeating it for each field read."""
    return F.explode(F.array(c))


def holt_fit(series: DataFrame, keys: Keys = ACCOUNT, steps: int = 10, carry: Sequence[str] = ()) -> DataFrame:
    """Estimate Holt weights and initial state per series by least squared error.

    Each series row evaluates the whole grid of (alpha, beta) pairs, one
    fold per pair, and keeps the least error, ties to the smaller alpha,
    then beta. The work stays in the series' own row, so there is no
    shuffle; series spread over the cluster as they are. The winner's error
    is then recomputed by running the recurrence. A series too short for a
    trend gets the level-only model, with ``beta`` and ``trend0`` 0. ``carry``
    names series columns to keep beside the estimates.
    """
    kept = list(dict.fromkeys(["y", *carry]))
    best = series.select(*keys, "category", *kept, once(holt_best(F.col("y"), steps)).alias("b"))
    return best.select(
        *keys,
        "category",
        *carry,
        F.col("b.alpha").alias("alpha"),
        F.col("b.beta").alias("beta"),
        F.col("b.level0").alias("level0"),
        F.col("b.trend0").alias("trend0"),
        holt_sse(F.col("y"), F.col("b.alpha"), F.col("b.beta"), F.col("b.level0"), F.col("b.trend0")).alias("sse"),
    )


def ses_fit(series: DataFrame, keys: Keys = ACCOUNT, steps: int = 100, carry: Sequence[str] = ()) -> DataFrame:
    """Estimate level-only smoothing per series: alpha on a grid of ``steps``."""
    kept = list(dict.fromkeys(["y", *carry]))
    best = series.select(*keys, "category", *kept, once(ses_best(F.col("y"), steps)).alias("b"))
    zero = F.lit(0.0)
    return best.select(
        *keys,
        "category",
        *carry,
        F.col("b.alpha").alias("alpha"),
        F.col("b.level0").alias("level0"),
        holt_sse(F.col("y"), F.col("b.alpha"), zero, F.col("b.level0"), zero).alias("sse"),
    )


def fit_with_state(
    series: DataFrame, params: DataFrame | None = None, keys: Keys = ACCOUNT, carry: Sequence[str] = ()
) -> DataFrame:
    """Run each series' recurrence with its estimated parameters.

    ``params`` holds ``alpha``, ``beta``, ``level0``, ``trend0`` per series
    (``beta`` and ``trend0`` 0 for level-only) and is joined to the series;
    when it is None the series rows already carry them (see ``carry`` of
    ``holt_fit``). Rows without weights get NULL fits. Returns the same
    columns as ``holt_fixed_fit``, then ``carry``.
    """
    j = series if params is None else series.join(params, on=[*keys, "category"], how="inner")
    run = j.withColumn(
        "_r",
        F.when(
            F.col("alpha").isNotNull(),
            holt_run(F.col("y"), F.col("alpha"), F.col("beta"), F.col("level0"), F.col("trend0")),
        ),
    )
    return run.select(
        *keys,
        "category",
        F.col("n").cast("int").alias("n"),
        "alpha",
        "beta",
        "level0",
        "trend0",
        F.col("_r.level").alias("level"),
        F.col("_r.trend").alias("trend"),
        F.col("_r.sse").alias("sse"),
        "months",
        "y",
        F.col("_r.fitted").alias("fitted"),
        "last_month",
        *carry,
    )


def forecast_residuals(fit: DataFrame, keys: Keys = ACCOUNT) -> DataFrame:
    """One-step residuals ``actual - fitted`` for t = 1 .. n - 1 (t = 0 dropped)."""
    rows = fit.select(
        *keys,
        "category",
        F.posexplode(F.arrays_zip(F.col("months").alias("month"), F.col("y").alias("actual"), F.col("fitted").alias("fitted"))),
    )
    return rows.filter(F.col("pos") >= 1).select(
        *keys,
        "category",
        F.col("pos").cast("int").alias("t"),
        F.col("col.month").alias("month"),
        F.col("col.actual").alias("actual"),
        F.col("col.fitted").alias("fitted"),
        (F.col("col.actual") - F.col("col.fitted")).alias("residual"),
    )


def residual_array(fit: DataFrame) -> Column:
    """The residual array of a fit row, without the first one."""
    diffs = F.zip_with(F.col("y"), F.col("fitted"), lambda a, f: a - f)
    return F.slice(diffs, 2, F.greatest(F.size(diffs) - 1, F.lit(0)))
