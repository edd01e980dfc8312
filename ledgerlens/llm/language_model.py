"""A word-pair language model with deleted interpolation.

The probability of a word mixes its maximum-likelihood estimates after the
word before it, by itself, and from nothing at all. The weights of the mix
depend on how frequent the word before is. They are learned by expectation
maximisation from the counts of documents held out from the estimates.

Counts cover all training documents and may be far larger than one machine,
so words meet their counts in shuffled groups of packed arrays. Only what is
frequent is sent to every task: words and pairs that make up at least one in
``FREQUENT`` of all words, of which there can be no more than ``FREQUENT``.
They need no shuffle, so no group fills with them. A pair with a rare context
is counted where that context's counts meet; if its word is rare as well, the
word's own group adds the other half of what the pair's probability needs.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.deploy import ship_package
from ledgerlens.llm.text import id_remainder, map_rows, read, words, written

FREQUENT = 1 << 20
# Words whose counts are worked out in one group, and words packed at a time.
GROUP_WORDS = 1_000_000
BLOCK_WORDS = 500_000
# The end of a text; white space, so no word equals it. It is also what stands before the first word.
END = b"\n"
_STEPS = 8  # of a probability's logarithm to base 2 in the statistics for the weights
_NO_ID = -(1 << 63)


def _hash(word: bytes) -> int:
    """64 bits of which the highest is set, so that none equals a number of a frequent word."""
    return xxhash.xxh64_intdigest(word) | 1 << 63


def _pair(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    """One 64-bit key for a word and its context."""
    key = word * np.uint64(0x9E3779B97F4A7C15) + context
    key ^= key >> np.uint64(29)
    key *= np.uint64(0xBF58476D1CE4E5B9)
    return key ^ key >> np.uint64(32)


def _bucket(count: np.ndarray) -> np.ndarray:
    """Contexts are alike if their counts have equally many binary digits; 0 is for unseen ones."""
    return np.frexp(count.astype(float))[1]


@dataclass
class Counts:
    """Totals over the training documents, and the frequent words and pairs by ascending key."""

    total: int
    held: int
    distinct: int
    words: np.ndarray
    word_counts: np.ndarray
    word_held: np.ndarray
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    pair_counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, 3)))


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted key in the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


class Coder:
    """Numbers for words: a frequent word's place among them, any other word's hash."""

    def __init__(self, frequent: np.ndarray, limit: int = 200_000):
        self.frequent, self.limit = frequent, limit
        self.known: dict[bytes, int] = {}

    def code(self, texts: list[bytes]) -> list[np.ndarray]:
        """The words of each text and its end."""
        if len(self.known) > self.limit:
            self.known = {}
        found = [[*words(t.lower()), END] for t in texts]
        known = self.known
        new = list({w for t in found for w in t if w not in known})
        hashes = np.fromiter(map(_hash, new), np.uint64, len(new))
        at = _find(self.frequent, hashes)
        self.known.update(zip(new, np.where(at >= 0, at.astype(np.uint64), hashes).tolist(), strict=True))
        return [np.fromiter(map(self.known.__getitem__, t), np.uint64, len(t)) for t in found]


def _rare(code: np.ndarray) -> np.ndarray:
    return code >> np.uint64(63) == 1


@dataclass
class Groups:
    """The groups in which counts are added up: the first ``by_word`` of them by word, the others by rare context."""

    by_word: int
    by_context: int

    @classmethod
    def of(cls, counts: Counts) -> Groups:
        rare = counts.total - int(counts.word_counts.sum())
        return cls(max(1, counts.total // GROUP_WORDS), max(1, rare // GROUP_WORDS))

    def deal(self, word: np.ndarray, context: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the given pairs by ascending group, and these groups.

        A rare word goes to its own group, a pair of frequent words to the
        pair's, and a rare context to its own; a pair of rare words to two.
        """
        spread = lambda key, groups: ((key >> np.uint64(20)) % np.uint64(groups)).astype(np.int64)
        rare, after_rare = _rare(word), _rare(context)
        first, second = np.flatnonzero(rare | ~after_rare), np.flatnonzero(after_rare)
        group = np.concatenate(
            [spread(np.where(rare, word, pair)[first], self.by_word), self.by_word + spread(context[second], self.by_context)]
        )
        order = np.argsort(group, kind="stable")
        return np.concatenate([first, second])[order], group[order]


def _texts(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), *more)


def count_words(docs: DataFrame, parts: int, held: int) -> DataFrame:
    """``word`` (hash), ``n`` and ``held`` (those in documents held out for the weights)."""

    def make():
        tally, held_tally = Counter(), Counter()

        def flush():
            if tally:
                yield {
                    "word": np.fromiter(map(_hash, tally), np.uint64, len(tally)).view(np.int64),
                    "n": list(tally.values()),
                    "held": [held_tally[w] for w in tally],
                }
                tally.clear()
                held_tally.clear()

        def step(rows):
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                found = [*words(text.lower()), END]
                tally.update(found)
                if id_remainder(doc_id, parts) == held:
                    held_tally.update(found)
            if len(tally) > 200_000:
                yield from flush()

        step.finish = flush
        return step

    tallies = map_rows(_texts(docs), make, "word long, n long, held long")
    return written(tallies.groupBy("word").agg(F.sum("n").alias("n"), F.sum("held").alias("held")), "word-counts")


def frequent_words(counted: DataFrame) -> Counts:
    total, held, distinct = counted.agg(F.sum("n"), F.sum("held"), F.count("*")).first()
    total, held = total or 0, held or 0
    # No more than FREQUENT rows can pass this filter.
    table = counted.filter(F.col("n") * FREQUENT >= total).toArrow()
    keys = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Counts(total, held, distinct, keys[order], table["n"].to_numpy()[order], table["held"].to_numpy()[order])


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """For every entry, the sums of ``values`` over all entries with its key; and one entry of each key."""
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    return first, [np.bincount(which, v, len(first)).astype(np.int64)[which] for v in values]


def _totals(code: np.ndarray, known: tuple[np.ndarray, ...], *values: np.ndarray) -> list[np.ndarray]:
    """Totals for each word of ``code``: a frequent word's are ``known``, a rare word's the sums of ``values``."""
    _, sums = _sums(code, *values)
    common = ~_rare(code)
    at = code[common].astype(np.int64)
    for total, table in zip(sums, known, strict=True):
        total[common] = table[at]
    return sums


def _joined(rows: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column].to_pylist()), kind)


def count_pairs(docs: DataFrame, counts: Counts, parts: int, held: int) -> DataFrame:
    """Statistics of all pairs in ``docs``.

    ``kind`` 0: frequent pairs, ``key`` their key and ``n`` their count.
    The others are what the weights are learned from: ``n`` held-out words of
    a cell, which is the bucket of their contexts and their two probabilities
    as steps of their logarithms. ``kind`` 1: ``key`` is the cell. ``kind`` 2:
    pairs of two rare words by their key; ``cell`` is the sum of what the two
    groups of a pair know.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    groups = Groups.of(counts)

    def make():
        coder = Coder(shared.value.words)
        end = coder.code([b""])[0]
        waiting: list[tuple[np.ndarray, bool]] = []

        def flush():
            if not waiting:
                return
            code = np.concatenate([c for c, _ in waiting])
            out = np.repeat([h for _, h in waiting], [len(c) for c, _ in waiting])
            waiting.clear()
            context = np.concatenate([end, code[:-1]])
            pair = _pair(code, context)
            _, first, which = np.unique(pair, return_index=True, return_inverse=True)
            order, group = groups.deal(code[first], context[first], pair[first])
            cut = np.flatnonzero(np.diff(group)) + 1
            columns = {
                "word": code[first],
                "context": context[first],
                "n": np.bincount(which, minlength=len(first)).astype(np.int32),
                "held": np.bincount(which, out, len(first)).astype(np.int32),
            }
            yield {
                "part": group[np.concatenate([[0], cut])],
                **{k: [x.tobytes() for x in np.split(v[order], cut)] for k, v in columns.items()},
            }

        def step(rows):
            # Each text ends with END, which is what stands before the first word of the next.
            for doc_id, code in zip(rows["doc_id"], coder.code(rows["text"]), strict=True):
                waiting.append((code, id_remainder(doc_id, parts) == held))
            if sum(len(c) for c, _ in waiting) > BLOCK_WORDS:
                yield from flush()

        step.finish = flush
        return step

    packed = map_rows(_texts(docs), make, "part long, word binary, context binary, n binary, held binary")

    def add_up(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        known, by_context = shared.value, key[0].as_py() >= groups.by_word
        word, context = _joined(rows, "word", "<u8"), _joined(rows, "context", "<u8")
        pair = _pair(word, context)
        first, (n, out) = _sums(pair, _joined(rows, "n", "<i4"), _joined(rows, "held", "<i4"))
        word, context, pair, n, out = word[first], context[first], pair[first], n[first], out[first]
        totals = known.word_counts, known.word_held
        word_n, word_out = _totals(word, totals, n, out)
        context_n, context_out = _totals(context, totals, n, out)
        often = (n * FREQUENT >= known.total) & ~_rare(word) & ~_rare(context)
        # Held-out words, with estimates from the other documents.
        seen = out > 0
        before = context_n - context_out
        after = np.where(before > 0, (n - out) / np.maximum(before, 1), 0)
        alone = (word_n - word_out) / max(1, known.total - known.held)
        step = lambda p: np.where(p > 0, np.minimum(-np.log2(np.maximum(p, 1e-300)) * _STEPS, 998).round(), 999).astype(np.int64)
        # Of two rare words, this group knows the totals of one.
        split = _rare(word) & _rare(context)
        of_context = (_bucket(before) * 1000 + step(after)) * 1000 * (~split | by_context)
        cell = of_context + step(alone) * (~split | (not by_context))
        whole, which = np.unique(cell[seen & ~split], return_inverse=True)
        many = np.bincount(which, out[seen & ~split], len(whole)).astype(np.int64)
        half = seen & split
        return pa.table(
            {
                "kind": np.repeat([0, 1, 2], [often.sum(), len(whole), half.sum()]),
                "key": np.concatenate([pair[often].view(np.int64), whole, pair[half].view(np.int64)]),
                "cell": np.concatenate([np.zeros(often.sum() + len(whole), np.int64), cell[half]]),
                "n": np.concatenate([n[often], many, out[half] * by_context]),
            }
        )

    found = packed.groupBy("part").applyInArrow(add_up, "kind long, key long, cell long, n long")
    sums = found.groupBy("kind", "key").agg(F.sum("cell").alias("cell"), F.sum("n").alias("n"))
    return written(sums, "pair-counts")


def learn_weights(cell: np.ndarray, n: np.ndarray, distinct: int, rounds: int = 60) -> np.ndarray:
    """Weights of pair, word and uniform estimate for each bucket, by expectation maximisation."""
    bucket, cell = cell // 1_000_000, cell % 1_000_000
    back = lambda s: np.where(s == 999, 0.0, 2.0 ** (-s / _STEPS))
    p = np.stack([back(cell // 1000), back(cell % 1000), np.full(len(cell), 1 / (distinct + 1))], 1)
    weights = np.tile([0.3, 0.6, 0.1], (64, 1))
    weights[0] = 0.0, 0.9, 0.1
    for _ in range(rounds):
        part = p * weights[bucket]
        part *= (n / part.sum(1))[:, None]
        # A little of the start remains, so that no weight falls to zero.
        sums = np.stack([np.bincount(bucket, part[:, i], 64) for i in range(3)], 1) + np.where(weights > 0, [0.3, 0.6, 0.1], 0)
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def learn(docs: DataFrame, parts: int = 8, held: int = 3) -> Counts:
    """Count all of ``docs`` and learn the weights from those whose id falls in part ``held`` of ``parts``."""
    counts = frequent_words(count_words(docs, parts, held))
    found = count_pairs(docs, counts, parts, held)
    pairs = found.filter("kind = 0").toArrow()
    keys = pairs["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    counts.pairs, counts.pair_counts = keys[order], pairs["n"].to_numpy()[order]
    # One row for each pair of steps and bucket: a fixed grid, whatever the number of documents.
    cell = F.when(F.col("kind") == 1, F.col("key")).otherwise(F.col("cell")).alias("cell")
    cells = found.filter("kind > 0").groupBy(cell).agg(F.sum("n").alias("n")).orderBy("cell").toArrow()
    counts.weights = learn_weights(cells["cell"].to_numpy(), cells["n"].to_numpy(), counts.distinct)
    return counts


def _scores(counts: Counts, word_n: np.ndarray, pair_n: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of the add-one and of the mixed probability of single words, whose contexts occur ``before`` times."""
    weights = counts.weights[_bucket(before)]
    mixed = weights[:, 0] * pair_n / np.maximum(before, 1) + weights[:, 1] * word_n / max(1, counts.total)
    base = np.log10((word_n + 1) / (counts.total + counts.distinct + 1))
    return base, np.log10(mixed + weights[:, 2] / (counts.distinct + 1))


PART_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def score(docs: DataFrame, training: DataFrame | Column, counts: Counts, held_out: tuple[int, int] = (7, 2)) -> DataFrame:
    """Score every whole text of ``docs`` by a model that ``learn`` made from ``training``.

    ``training`` is a table, or a condition if it is part of ``docs``; each
    text is then read once, to be counted and scored.
    ``n_tokens`` counts words and the end, ``n_known`` those seen in
    training; ``score`` is the text's probability as a logarithm to base 10,
    ``base_score`` that of single words with one added to every count. A null
    text is empty. Rows with equal ids are parts of one document, rows
    without an id too. ``held_out`` marks ids by remainder and divisor of
    their checksum. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(counts)
    groups = Groups.of(counts)
    parts = groups.by_word + groups.by_context

    def packer(scored: bool):
        """Words whose counts lie elsewhere, packed by group; those of ``scored`` documents carry their ids."""

        def make():
            known = shared.value
            coder = Coder(known.words)
            end = coder.code([b""])[0]
            waiting: list[tuple[int, np.ndarray, bool]] = []
            task = TaskContext.get().partitionId()
            blocks = count(task << 32)

            def flush():
                if not waiting:
                    return
                code = np.concatenate([c for _, c, _ in waiting])
                doc = np.repeat(np.arange(len(waiting)), [len(c) for _, c, _ in waiting])
                ids = np.array([i for i, _, _ in waiting], np.int64)
                learned = np.array([x for _, _, x in waiting], np.int32)
                block = next(blocks)
                waiting.clear()
                # The first word of a text follows an end, whatever text came before.
                context = np.concatenate([end, code[:-1]])
                pair = _pair(code, context)
                often = _find(known.pairs, pair)
                here = often >= 0
                if scored:
                    word_n, before = (known.word_counts[x[here].astype(np.int64)] for x in (code, context))
                    base, mixed = _scores(known, word_n, known.pair_counts[often[here]], before)
                    sums = [np.bincount(doc[w], v, len(ids)) for w, v in ((here, None), (here, base), (here, mixed))]
                    given = np.stack([np.bincount(doc, minlength=len(ids)), *sums], 1).astype(float)
                away = np.flatnonzero(~here)
                order, group = groups.deal(code[away], context[away], pair[away])
                place = away[order].astype(np.int32)
                code, context, doc = code[place], context[place], doc[place]
                split = _rare(code) & _rare(context)
                bounds = np.searchsorted(group, np.arange(parts + 1))
                names = ("part", "block", "word", "context", "n", "docs", "runs", "places", "given_docs", "given")
                out: dict[str, list] = {k: [] for k in names}
                for g in range(parts):
                    lo, hi = bounds[g], bounds[g + 1]
                    mine = scored and g == task % parts
                    if lo == hi and not mine:
                        continue
                    out["part"].append(g)
                    out["block"].append(block)
                    if scored:
                        start = np.flatnonzero(np.diff(doc[lo:hi], prepend=-1))
                        packed = (code[lo:hi], context[lo:hi], learned[doc[lo:hi]])
                        runs = np.diff(start, append=hi - lo).astype(np.int32)
                        out["docs"].append(ids[doc[lo:hi][start]].tobytes())
                        out["runs"].append(runs.tobytes())
                        out["places"].append(place[lo:hi][split[lo:hi]].tobytes())
                    else:
                        _, first, n = np.unique(_pair(code[lo:hi], context[lo:hi]), return_index=True, return_counts=True)
                        packed = (code[lo:hi][first], context[lo:hi][first], n.astype(np.int32))
                        out["docs"].append(b"")
                        out["runs"].append(b"")
                        out["places"].append(b"")
                    for k, v in zip(("word", "context", "n"), packed, strict=True):
                        out[k].append(v.tobytes())
                    out["given_docs"].append(ids.tobytes() if mine else b"")
                    out["given"].append(given.tobytes() if mine else b"")
                yield out

            def step(rows):
                for doc_id, code, learned in zip(rows["doc_id"], coder.code(rows["text"]), rows["learned"], strict=True):
                    waiting.append((_NO_ID if doc_id is None else doc_id, code, learned))
                if sum(len(c) for _, c, _ in waiting) > BLOCK_WORDS:
                    yield from flush()

            step.finish = flush
            return step

        return make

    schema = (
        "part long, block long, word binary, context binary, n binary, docs binary, runs binary, places binary, "
        "given_docs binary, given binary"
    )
    within = isinstance(training, Column)
    learned = F.coalesce(training, F.lit(False)) if within else F.lit(False)
    packed = map_rows(_texts(docs, learned.alias("learned")), packer(True), schema)
    if not within:
        packed = packed.union(map_rows(_texts(training, F.lit(True).alias("learned")), packer(False), schema))

    answer = {"block": pa.int64()} | dict.fromkeys(("docs", "sums", "places", "place_docs", "halves"), pa.binary())

    def add_up(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        known, by_context = shared.value, key[0].as_py() >= groups.by_word
        word, context = _joined(rows, "word", "<u8"), _joined(rows, "context", "<u8")
        n = _joined(rows, "n", "<i4")
        _, (pair_n,) = _sums(_pair(word, context), n)
        (word_n,) = _totals(word, (known.word_counts,), n)
        (context_n,) = _totals(context, (known.word_counts,), n)
        asked = np.repeat([len(d) > 0 for d in rows["docs"].to_pylist()], [len(c) // 4 for c in rows["n"].to_pylist()]).astype(bool)
        split = (_rare(word) & _rare(context))[asked]
        word_n, pair_n, context_n = word_n[asked], pair_n[asked], context_n[asked]
        base, mixed = _scores(known, word_n, pair_n, context_n)
        runs, docs = _joined(rows, "runs", "<i4"), _joined(rows, "docs", "<i8")
        sums = np.zeros((len(runs), 4))
        if len(runs):
            start = np.cumsum(runs) - runs
            sums[:, 1:] = np.stack([np.add.reduceat(np.where(split, 0.0, v), start) for v in (word_n > 0, base, mixed)], 1)
        # Of two rare words, this group knows the total of one; the block adds the other's.
        halves = np.stack([word_n * (not by_context), pair_n * by_context, context_n * by_context], 1)[split].astype("<i8")
        split_docs = np.repeat(docs, runs)[split]
        # One answer for each block of texts that asked, so that a text costs no row in every group.
        answers: dict[str, list] = {k: [] for k in answer}
        at = half = 0
        for row in rows.select(["block", "docs", "places", "given_docs", "given"]).to_pylist():
            upto, half_upto = at + len(row["docs"]) // 8, half + len(row["places"]) // 4
            if upto > at or row["given_docs"]:
                answers["block"].append(row["block"])
                answers["docs"].append(row["docs"] + row["given_docs"])
                answers["sums"].append(sums[at:upto].tobytes() + row["given"])
                answers["places"].append(row["places"])
                answers["place_docs"].append(split_docs[half:half_upto].tobytes())
                answers["halves"].append(halves[half:half_upto].tobytes())
            at, half = upto, half_upto
        return pa.table(answers, pa.schema(list(answer.items())))

    def gather(rows: pa.Table) -> pa.Table:
        """The sums of each text of a block, whose size its words bound."""
        _, first, which = np.unique(_joined(rows, "places", "<i4"), return_index=True, return_inverse=True)
        halves = _joined(rows, "halves", "<i8").reshape(-1, 3)
        word_n, pair_n, context_n = (np.bincount(which, halves[:, i], len(first)) for i in range(3))
        split = np.stack([np.zeros(len(first)), word_n > 0, *_scores(shared.value, word_n, pair_n, context_n)], 1)
        docs = np.concatenate([_joined(rows, "docs", "<i8"), _joined(rows, "place_docs", "<i8")[first]])
        ids, which = np.unique(docs, return_inverse=True)
        sums = np.concatenate([_joined(rows, "sums", "<f8").reshape(-1, 4), split])
        tokens, known, base, mixed = (np.bincount(which, sums[:, i], len(ids)) for i in range(4))
        return pa.table(
            {
                "doc_id": pa.array(ids, mask=ids == _NO_ID),
                "n_tokens": tokens.astype(np.int64),
                "n_known": known.astype(np.int64),
                "base_score": base,
                "score": mixed,
            }
        )

    answers = packed.groupBy("part").applyInArrow(
        add_up, "block long, docs binary, sums binary, places binary, place_docs binary, halves binary"
    )
    texts = answers.groupBy("block").applyInArrow(gather, PART_SCHEMA)
    sums = texts.groupBy("doc_id").agg(*(F.sum(k).alias(k) for k in ("n_tokens", "n_known", "base_score", "score")))
    divisor, remainder = held_out
    marked = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor)) == remainder
    return sums.select(
        "doc_id",
        F.coalesce(marked, F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(counts.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def modelled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Learn from six sevenths of the documents, and score all."""
    docs = read(spark, root, "documents")
    training = F.expr("doc_id is null or pmod(crc32(cast(cast(doc_id as string) as binary)), 7) <> 2")
    return score(docs, training, learn(docs.filter(training)))
