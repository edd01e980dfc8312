"""How far earlier forecasts would have missed.

Every month from the sixth on is taken as if it were the last: the models are
fitted to the months up to it and forecast the next ones, whose totals are
known. A fit needs only sums over its months, and those of a longer history
continue those of a shorter one. So one fold over a series gathers the sums of
all its histories, and each history is then solved by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.smoothing import holt_start, holt_step, once, ses_start, ses_step, solve_trend

Keys = Sequence[str]
ACCOUNT = ("account_id",)

# Months a history has at least.
LEAST_MONTHS = 6


def histories(y: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The sums after each value of ``y``, as an array, from one fold that begins with ``start``."""
    none = F.filter(F.array(start), lambda _: F.lit(False))

    def grow(acc: Column, v: Column) -> Column:
        # The new sums are bound by a lambda, so that using them twice does not work them out twice.
        grown = F.transform(F.array(step(acc["now"], v)), lambda s: F.struct(s.alias("now"), F.concat(acc["past"], F.array(s)).alias("past")))
        return grown[0]

    return F.aggregate(y, F.struct(start.alias("now"), none.alias("past")), grow, lambda acc: acc["past"])


def _trend_line(s: Column) -> Column:
    """Level and trend after a history, from the initial state with the least squared error."""
    level0, trend0 = solve_trend(s)
    level = s["cl"] + s["pl"] * level0 + s["ql"] * trend0
    return F.struct(level.alias("level"), (s["ct"] + s["pt"] * level0 + s["qt"] * trend0).alias("trend"))


def _level_line(s: Column) -> Column:
    level0 = F.try_divide(s["spr"], s["spp"])
    return F.struct((s["cl"] + s["pl"] * level0).alias("level"), F.lit(0.0).alias("trend"))


def forecast_backtest(
    series: DataFrame, keys: Keys = ACCOUNT, horizon: int = 3, alpha: float = 0.5, beta: float = 0.25, least: int = LEAST_MONTHS
) -> DataFrame:
    """``forecasts`` and ``mae`` (mean absolute miss) per series, ``model`` and months ahead ``h``.

    ``series`` holds month-sorted arrays ``y`` (see ``smoothing.modelled_series``).
    Models: ``trend`` and ``level`` smooth with fixed weights and never
    forecast below 0; ``last`` repeats the last month. Horizons that no
    history reaches within the series are absent. Misses under 1e-6 are 0.
    """
    a, b = F.lit(float(alpha)), F.lit(float(beta))
    trends = F.transform(histories(F.col("y"), holt_start(), holt_step(a, b)), _trend_line)
    levels = F.transform(histories(F.col("y"), ses_start(), ses_step(a)), _level_line)
    lines = series.select(*keys, "category", "y", once(F.struct(trends.alias("trend"), levels.alias("level"))).alias("lines"))
    lines = lines.select(*keys, "category", "y", "lines.*")

    def ahead(h: int) -> Callable[[Column], Column]:
        return lambda line: F.greatest(F.lit(0.0), line["level"] + h * line["trend"])

    def misses(model: str, h: int) -> Column:
        n = F.greatest(F.size("y") - h - least + 1, F.lit(0))
        points = F.slice("y" if model == "last" else model, F.lit(least), n)
        points = points if model == "last" else F.transform(points, ahead(h))
        missed = F.zip_with(points, F.slice("y", F.lit(least + h), n), lambda p, a: F.abs(a - p))
        return F.struct(F.lit(model).alias("model"), F.lit(h).alias("h"), missed.alias("missed"))

    each = F.array(*[misses(model, h) for model in ("trend", "level", "last") for h in range(1, horizon + 1)])
    found = lines.select(*keys, "category", F.inline(each)).filter(F.size("missed") > 0)
    mean = F.aggregate("missed", F.lit(0.0), lambda total, m: total + m) / F.size("missed")
    return found.select(*keys, "category", "model", "h", F.size("missed").cast("bigint").alias("forecasts"), mean.alias("mae")).withColumn(
        "mae", F.when(F.col("mae") < 1e-6, 0.0).otherwise(F.col("mae"))
    )
