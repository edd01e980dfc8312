"""Arithmetic helpers with the measures' safe-division semantics.

Money stays ``decimal`` while it is summed; statistics are ``double``.
Undefined values are NULL rather than NaN, so comparisons such as
``z > 2.5`` never flag an undefined score.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def safe_div(num: str | Column, den: str | Column, default: float = 0.0) -> Column:
    """``num / den`` as double, ``default`` when the divisor is 0 or NULL."""
    return F.coalesce(ratio(num, den), F.lit(default))


def zscore(value: str | Column, mean: str | Column, std: str | Column) -> Column:
    """``(value - mean) / std``; NULL when ``std`` is 0 or NULL."""
    return F.try_divide(_col(value).cast("double") - _col(mean), F.nullif(_col(std), F.lit(0.0)))


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum that is 0, not NULL, over rows with only NULLs."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")


def as_money(c: str | Column) -> Column:
    """Cast to the ``decimal(28,2)`` used for summed money."""
    return _col(c).cast("decimal(28,2)")


def days_left(budget: str | Column, total: str | Column, active_days: str | Column) -> Column:
    """Days the remaining budget lasts at the observed daily rate.

    ``(budget - total) / (total / active_days)`` while budget exceeds total,
    else 0; any zero divisor gives 0. Fractional, not rounded.
    """
    b, t, d = _col(budget), _col(total), _col(active_days)
    rate = F.try_divide(t.cast("double"), d.cast("double"))
    left = F.try_divide((b - t).cast("double"), F.nullif(rate, F.lit(0.0)))
    return F.when(b > t, F.coalesce(left, F.lit(0.0))).otherwise(F.lit(0.0))
