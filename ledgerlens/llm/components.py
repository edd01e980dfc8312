"""Connected components of a large graph by alternating star contractions.

Each round points every vertex at the smallest one it knows, first from the
side of its larger neighbours, then from the smaller. Components collapse
into stars within a number of rounds that grows with the logarithm of their
size. Minimums are taken by aggregation before any join, so a vertex with
very many links is no single task's burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import written


def _large_star(edges: DataFrame) -> DataFrame:
    """``edges``: b > a. Connect each vertex's larger neighbours to its smallest one."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("m"))
    moved = edges.join(least, "b").filter("a > m").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select(F.col("m").alias("a"), "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` (its smallest vertex) of every vertex but the smallest in ``edges``.

    ``edges`` holds vertex ids ``a`` and ``b``; loops, repeats and null ends
    are ignored. Each round's links are written to the shared work folder.
    """
    now = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
    now, before = written(now, "links"), None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return now.select(F.col("b").alias("vertex"), F.col("a").alias("component"))
        now, before = written(_small_star(_large_star(now)), "links"), state
