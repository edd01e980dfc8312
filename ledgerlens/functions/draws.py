"""Repeatable pseudo-random draws derived from row keys.

``rand()`` depends on how rows are partitioned, so a rerun on a different
cluster would draw differently. These draws hash a seed together with the
row's own key columns, which gives the same value wherever the row lands.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, *keys: str | Column) -> Column:
    """A draw in [0, 1) that depends only on ``seed`` and ``keys``."""
    cols = [F.lit(seed)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(*cols)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def normal(seed: int, *keys: str | Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = F.lit(1.0) - uniform(seed, *keys, F.lit("u1"))
    u2 = uniform(seed, *keys, F.lit("u2"))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
