"""Toxicity scores from a factorization machine over hashed terms.

Terms are the words of a text and their first letters. Besides a weight for
every term, the machine learns a short vector for each; products of two
vectors weigh pairs of terms, such as an insult with the mention of a group,
which single weights miss. It is trained on a bounded sample of labelled
texts and scores every text whole.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import id_remainder, keep_rows, map_rows, read

# Labelled texts to train on, at most about this many.
SAMPLE_TEXTS = 20_000
STEM = 4
FACTORS = 4
# A term takes part if this many labelled texts hold it and the labels differ by this much (likelihood ratio).
LEAST_TEXTS = 3
LEAST_RATIO = 8.0

_WORD = re.compile(r"[^\W_]+")


def terms(text: str) -> set[int]:
    """32-bit hashes of the distinct words and of the first letters of the longer ones."""
    found = set(_WORD.findall(text.lower()))
    stems = {w[:STEM] + "-" for w in found if len(w) > STEM}
    return {zlib.crc32(t.encode("utf-8", "replace")) for t in found | stems}


@dataclass
class Machine:
    """A trained factorization machine; ``index`` numbers the terms that it knows."""

    index: dict[int, int]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, text: str) -> float:
        at = [i for t in terms(text) if (i := self.index.get(t)) is not None]
        v = self.vectors[at]
        z = self.bias + self.weights[at].sum() + 0.5 * float((v.sum(0) ** 2 - (v**2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(z, -40, 40))))


def _telling(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Terms whose share differs between toxic and other texts beyond chance."""
    found, which = np.unique(np.concatenate(texts), return_inverse=True)
    toxic = np.bincount(which, np.repeat(labels, [len(t) for t in texts]), len(found))
    total = np.bincount(which, minlength=len(found)).astype(float)
    rate, n = labels.mean(), len(labels)

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))

    cells = ((toxic, total * rate), (total - toxic, total * (1 - rate)))
    ratio = 2 * sum(part(s, e) for s, e in cells)
    absent = ((labels.sum() - toxic, (n - total) * rate), (n - labels.sum() - total + toxic, (n - total) * (1 - rate)))
    return found[(total >= LEAST_TEXTS) & (ratio + 2 * sum(part(s, e) for s, e in absent) >= LEAST_RATIO)]


def train(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 40, rate: float = 0.3, decay: float = 1e-5) -> Machine:
    """Fit to the hashed terms of labelled texts by stochastic gradients with a rate for each parameter."""
    if not len(labels) or not labels.any():
        return Machine({}, -40.0, np.zeros(0), np.zeros((0, FACTORS)))
    known = _telling(texts, labels)
    rows = [np.flatnonzero(np.isin(known, t, assume_unique=True)) for t in texts] if len(known) < 2000 else [
        (at := np.searchsorted(known, t).clip(max=len(known) - 1))[known[at] == t] for t in texts
    ]
    draw = np.random.default_rng(7)
    p = [np.zeros(1), np.zeros(len(known)), draw.normal(0, 0.01, (len(known), FACTORS))]
    p[0][0] = np.log(labels.mean() / max(1e-9, 1 - labels.mean()))
    squares = [np.full_like(x, 1e-6) for x in p]
    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for lo in range(0, len(order), 256):
            batch = order[lo : lo + 256]
            at = np.concatenate([rows[i] for i in batch])
            row = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            v = p[2][at]
            total = np.stack([np.bincount(row, v[:, f], len(batch)) for f in range(FACTORS)], 1)
            z = p[0][0] + np.bincount(row, p[1][at], len(batch))
            z += 0.5 * ((total**2).sum(1) - np.bincount(row, (v**2).sum(1), len(batch)))
            error = 1 / (1 + np.exp(-np.clip(z, -40, 40))) - labels[batch]
            touched, slot = np.unique(at, return_inverse=True)
            each = error[row]
            slopes = (total[row] - v) * each[:, None]
            steps = (
                (np.zeros(1, int), np.array([error.sum()])),
                (touched, np.bincount(slot, each, len(touched))),
                (touched, np.stack([np.bincount(slot, slopes[:, f], len(touched)) for f in range(FACTORS)], 1)),
            )
            for x, sq, (i, slope) in zip(p, squares, steps, strict=True):
                slope = slope / len(batch) + decay * x[i] * (x is not p[0])
                sq[i] += slope**2
                x[i] -= rate * slope / np.sqrt(sq[i])
    return Machine({int(t): i for i, t in enumerate(known)}, float(p[0][0]), p[1], p[2])


def learn(docs: DataFrame, labels: DataFrame, held_out: int = 5, sample: int = SAMPLE_TEXTS) -> Machine:
    """Train on labelled rows of ``docs`` that are not held out, about ``sample`` of them, chosen by hash."""
    usable = labels.filter("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    usable = usable.filter(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(held_out)) != 0)
    share = sample / max(1, usable.count())
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1 << 30)) / (1 << 30)
    chosen = usable.filter(draw < share).dropDuplicates(["doc_id"]).limit(2 * sample)

    def make():
        def step(rows):
            yield {"terms": [np.array(sorted(terms(t or "")), np.uint32).tobytes() for t in rows["text"]], "toxic": rows["toxic"]}

        return step

    # At most twice `sample` ids, so they may be sent to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    found = sorted(map(tuple, map_rows(texts, make, "terms binary, toxic int").collect()))
    return train([np.frombuffer(t, np.uint32) for t, _ in found], np.array([y for _, y in found], float))


def score(docs: DataFrame, machine: Machine, held_out: int = 5) -> DataFrame:
    """Score of every whole text of ``docs``; ``predicted`` is 1 from 0.5.

    A null text counts as empty and gets the score of a text without known
    terms. Without any toxic label to learn from, all scores are near 0. A
    row without ``doc_id`` is not held out. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def make():
        own = shared.value

        def step(rows):
            scores = [own.score(t or "") for t in rows["text"]]
            yield {
                "doc_id": rows["doc_id"],
                "held_out": [id_remainder(i, held_out) == 0 for i in rows["doc_id"]],
                "score": scores,
                "predicted": [int(s >= 0.5) for s in scores],
            }

        return step

    return map_rows(docs.select("doc_id", "text"), make, "doc_id long, held_out boolean, score double, predicted int")


def keep_civil(docs: DataFrame, machine: Machine) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    return keep_rows(docs, lambda: lambda text: shared.value.score(text or "") < 0.5)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Learn from the labels of four fifths of the documents, and score all."""
    docs = read(spark, root, "documents")
    return score(docs, learn(docs, read(spark, root, "labels")))
