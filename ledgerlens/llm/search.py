"""Exact nearest vectors by inner product, with bounds from segment statistics.

A vector is cut into segments. From their means and deviations alone follows
a bound on the inner product of two vectors, which is the lower bound on
their distance in another form. All vectors are first turned alike, which
leaves inner products as they are, so that the leading components tell most.
Coarse segments rule out some candidates; each finer resolution splits the
leading part into single components and rules out more. Only survivors are
multiplied out. No candidate that could be among the best is lost.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import map_rows, read
from ledgerlens.sources.tables import work_root

# Share of leading components that are segments of their own at each resolution, coarse to fine.
RESOLUTIONS = (0.0, 0.5, 0.75)
# Segments that the other components are cut into.
SEGMENTS = 4
SCALE = 256
# Queries that are sent to all tasks at once.
BLOCK = 8192
_TILE = 512


def leading_axes(x: np.ndarray) -> np.ndarray:
    """A rotation that puts the directions in which the rows of ``x`` reach furthest first."""
    x = x / np.maximum(1.0, np.abs(x).max(1, initial=0))[:, None]
    return np.linalg.eigh(x.T @ x)[1][:, ::-1]


def statistics(x: np.ndarray, alone: float) -> np.ndarray:
    """Means and deviations of each row's segments, weighted so that their products add up to the bound.

    The leading share ``alone`` of the components are segments of one, whose mean is all there is to know.
    """
    lead = int(alone * x.shape[1])
    parts = [x[:, :lead]]
    for segment in np.array_split(x[:, lead:], SEGMENTS, axis=1):
        if segment.shape[1]:
            size = np.sqrt(segment.shape[1])
            parts += [segment.mean(1, keepdims=True) * size, segment.std(1, keepdims=True) * size]
    return np.concatenate(parts, 1)


def _matrix(vectors: list[list[float]], width: int) -> np.ndarray:
    """Rows of scaled whole numbers, filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return np.floor(SCALE * out)


class Best:
    """The best ``k`` candidates so far of each query: highest score first, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray, k: int):
        self.ids, self.vectors, self.axes, self.k = ids, vectors, axes, k
        self.levels = [statistics(vectors @ axes, share) for share in RESOLUTIONS]
        self.multiplied = 0
        self.norms = np.sqrt((vectors**2).sum(1))
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def _take(self, query: np.ndarray, vec: np.ndarray, ids: np.ndarray, x: np.ndarray) -> None:
        """Multiply out the pairs (query, vec) and keep the best."""
        self.multiplied += len(query)
        scores = np.concatenate(
            [np.einsum("ij,ij->i", self.vectors[query[i : i + 50_000]], x[vec[i : i + 50_000]]) for i in range(0, len(query), 50_000)]
            or [np.zeros(0)]
        )
        touched, slot = np.unique(query, return_inverse=True)
        query = np.concatenate([slot, np.repeat(np.arange(len(touched)), self.k)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        found = np.concatenate([ids[vec], self.found[touched].ravel()])
        order = np.lexsort((found, -scores, query))
        first = np.searchsorted(query[order], np.arange(len(touched)))
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[touched], self.found[touched] = scores[best], found[best]

    def offer(self, ids: np.ndarray, x: np.ndarray) -> None:
        """Compare all queries with the candidates ``x``."""
        levels = [statistics(x @ self.axes, share) for share in RESOLUTIONS]
        norms = np.sqrt((x**2).sum(1))
        for lo in range(0, len(self.ids), _TILE):
            tile = slice(lo, lo + _TILE)
            # Room for what rounding may take off a bound.
            slack = 1e-9 * self.norms[tile, None] * norms + 1e-6
            own = self.ids[tile, None] == ids
            if np.isinf(self.scores[tile, -1]).any():
                # No threshold yet: the most promising candidates by the finest bounds give one.
                bound = np.where(own, -np.inf, self.levels[-1][tile] @ levels[-1].T)
                near = np.argsort(-bound, axis=1, kind="stable")[:, : 4 * self.k]
                query = np.repeat(np.arange(len(near)), near.shape[1])
                usable = ~own[query, near.ravel()]
                self._take(query[usable] + lo, near.ravel()[usable], ids, x)
                own[query, near.ravel()] = True
            least = self.scores[tile, -1]
            left = np.arange(len(ids))
            for mine, theirs in zip(self.levels, levels, strict=True):
                # Candidates that no query of the tile can want any more are left out of finer bounds.
                possible = (mine[tile] @ theirs[left].T + slack[:, left] >= least[:, None]) & ~own[:, left]
                wanted = possible.any(0)
                left, possible = left[wanted], possible[:, wanted]
            query, vec = np.nonzero(possible)
            vec = left[vec]
            if len(query):
                self._take(query + lo, vec, ids, x)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are turned into whole numbers, floor(256 * x), whose products
    must stay below 2**53. Vectors that are null, or hold a null or
    non-finite component, take no part; shorter ones count as filled up with
    zeros. A query never finds rows with its own id; rows without an id take
    no part. A query id that repeats is answered once. Fewer than ``k``
    candidates are all returned.
    """
    finite = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    rows, asked = (df.select("vec_id", "embedding").filter(finite) for df in (vectors, queries))
    asked = asked.dropDuplicates(["vec_id"])
    number, widest = asked.agg(F.count("*"), F.max(F.size("embedding"))).first()
    widest = max(widest or 0, rows.agg(F.max(F.size("embedding"))).first()[0] or 0)
    width = max(1, widest)
    blocks = max(1, -(-number // BLOCK))
    schema = "query_id long, vec_id long, score long"
    path = f"{work_root(vectors.sparkSession)}/ledgerlens/nearest/{uuid.uuid4().hex}"
    for block in range(blocks):
        # About BLOCK queries, however many there are in all.
        part = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        ids = np.array([r[0] for r in part], np.int64)
        matrix = _matrix([r[1] for r in part], width)
        shared = vectors.sparkSession.sparkContext.broadcast((ids, matrix, leading_axes(matrix)))

        def make(shared=shared):
            best = Best(*shared.value, k)

            def step(columns):
                best.offer(np.array(columns["vec_id"], np.int64), _matrix(columns["embedding"], width))
                return ()

            def finish():
                query, place = np.nonzero(np.isfinite(best.scores))
                yield {"query_id": best.ids[query], "vec_id": best.found[query, place], "score": best.scores[query, place].astype(np.int64)}

            step.finish = finish
            return step

        # One block after the other, so that neither the plan nor what is sent to the tasks grows with the queries.
        map_rows(rows, make, schema, rows=4096).write.mode("append").parquet(path)
        shared.unpersist()
    found = vectors.sparkSession.read.schema(schema).parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth."""
    vectors = read(spark, root, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))
