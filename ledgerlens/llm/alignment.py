"""Which tokens of two tokenizers cover the same text, for every document.

A byte-level tokenizer (A) and a sentence-piece one (B) cut the same bytes at
different places. Every token points to the farthest-right token of the other
side that it overlaps. Doubling these pointers until they rest leads each token
to the last one of its group: the smallest stretch that both tokenizers cut at
both ends. Links are the overlapping pairs of an A and a B token.

How many documents hold a pair of ids linked is counted over the whole corpus.
Pairs that make up a fair share of all links are few by arithmetic and are sent
to every task; the counts of all others reach the documents by a shuffle.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import map_rows, read, written
from ledgerlens.llm.vocabulary import byte_characters, file_encoder, vocabulary_file

# A pair of ids is one number: the A id times this, plus the B id.
SIDE = 1 << 20
# Pairs with at least one in so many of all links are sent to every task, so at most this many.
FREQUENT = 1 << 18
# A task holds about this many different pairs before it passes their counts on.
HELD_PAIRS = 4_000_000

_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class Pair:
    """Both tokenizers, with the bytes that each id stands for."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece

        self.a = file_encoder(byte_level)
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        back = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = self.a.tokenizer.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for spelled, i in vocabulary.items():
            self.a_bytes[i] = bytes(back[c] for c in spelled)
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.a_length = np.array([len(x) for x in self.a_bytes], np.int64)
        self.b_length = np.array([len(x) for x in self.b_bytes], np.int64)
        # An id as text, with the sign that follows it: the next in its list, the other side, the next group.
        most = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [f"{i}{sign}" for i in range(most) for sign in ",|;"]

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_byte(i):
            return bytes([int(_BYTE_PIECE.fullmatch(piece)[1], 16)])
        return piece.replace("▁", " ").encode()

    def ids(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """A and B ids of each text with a space before it; none if either side's bytes are not the text's."""
        spaced = [" " + t for t in texts]
        a = [np.frombuffer(x, "<u4").astype(np.int64) for x in self.a.encode(spaced)]
        b = [np.array(x, np.int64) for x in self.b.encode(texts, num_threads=1)]
        for i, text in enumerate(spaced):
            data = text.encode()
            if len(data) == 1 or any(
                b"".join(map(table.__getitem__, ids.tolist())) != data for table, ids in ((self.a_bytes, a[i]), (self.b_bytes, b[i]))
            ):
                a[i] = b[i] = np.zeros(0, np.int64)
        return a, b


@lru_cache(maxsize=2)
def tokenizers(byte_level: str, pieces: str) -> Pair:
    """The tokenizers of two files, kept for the life of the worker."""
    return Pair(byte_level, pieces)


def last_of_group(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The B token that ends the group of each A and of each B token.

    The arguments are the ascending ends of the tokens in bytes; both sides
    cover the same bytes.
    """
    n = len(a_end)
    to_b = np.searchsorted(b_end, a_end)
    to_a = np.searchsorted(a_end, b_end)
    own = n + np.arange(len(b_end))
    # Where both end together, the B token is the last of its group and points to itself.
    points = np.concatenate([n + to_b, np.where(a_end[to_a] > b_end, to_a, own)])
    while True:
        doubled = points[points]
        if np.array_equal(doubled, points):
            return points[:n] - n, points[n:] - n
        points = doubled


def links(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of an A and a B token that overlap: one for each stretch between two neighbouring cuts."""
    cuts = np.union1d(a_end, b_end)
    return np.searchsorted(a_end, cuts), np.searchsorted(b_end, cuts)


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The aligned tokens of every whole text of ``docs``.

    ``groups`` lists the ids of all groups in order, such as ``5,7|9;3|4,8``:
    A ids, a bar, B ids. ``pairs`` holds the different linked pairs of ids
    (64-bit, see ``SIDE``) and ``times`` how often each occurs (32-bit). A
    text that is null or empty, or that a tokenizer does not give back byte
    for byte, has no tokens. ``row`` tells rows apart, also those that share
    a ``doc_id`` or have none. Other columns of ``docs`` are ignored.
    """

    def make():
        both = tokenizers(byte_level, pieces)

        def step(rows):
            a, b = both.ids([t or "" for t in rows["text"]])
            a_at, b_at = (np.cumsum([0, *map(len, side)]) for side in (a, b))
            a_ids, b_ids = np.concatenate(a), np.concatenate(b)
            # Both sides have the same bytes in every text, so all texts are aligned as one.
            a_end, b_end = np.cumsum(both.a_length[a_ids]), np.cumsum(both.b_length[b_ids])
            a_group, b_group = last_of_group(a_end, b_end)
            left, right = links(a_end, b_end)
            text_of = np.searchsorted(a_at, left, "right") - 1
            key, times = np.unique(text_of << 40 | a_ids[left] * SIDE + b_ids[right], return_counts=True)
            pair_at = np.searchsorted(key >> 40, np.arange(len(a) + 1))
            last_a = np.append(a_group[1:] != a_group[:-1], True)[: len(a_ids)]
            last_b = b_group == np.arange(len(b_ids))
            signed = np.empty(len(a_ids) + len(b_ids), np.int64)
            signed[np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)] = 3 * a_ids + last_a
            signed[np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")] = 3 * b_ids + 2 * last_b
            token_at = a_at + b_at
            ends = np.concatenate([[0], np.cumsum(last_b)])
            pairs, times = (key & (1 << 40) - 1).astype("<i8"), times.astype("<u4")
            spans = list(zip(pair_at[:-1], pair_at[1:], strict=True))
            yield {
                "doc_id": rows["doc_id"],
                "n_a": np.diff(a_at),
                "n_b": np.diff(b_at),
                "n_groups": np.diff(ends[b_at]),
                "n_links": np.bincount(text_of, minlength=len(a)),
                "groups": [
                    "".join(map(both.written.__getitem__, signed[lo:hi].tolist()))[:-1]
                    for lo, hi in zip(token_at[:-1], token_at[1:], strict=True)
                ],
                "pairs": [pairs[lo:hi].tobytes() for lo, hi in spans],
                "times": [times[lo:hi].tobytes() for lo, hi in spans],
            }

        return step

    return map_rows(
        docs.select("doc_id", "text"),
        make,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary",
        rows=128,
    ).withColumn("row", F.monotonically_increasing_id())


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, the number of rows of ``aligned`` that hold it (``docs``), and ``best``: none of its A id has more."""

    def make():
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            pairs, counts = (np.concatenate([h[i] for h in held]) for i in (0, 1))
            found, at = np.unique(pairs, return_inverse=True)
            return found, np.bincount(at, counts, len(found)).astype(np.int64)

        def finish():
            if held:
                found, counts = merged()
                held.clear()
                yield {"pair": found, "docs": counts}

        def step(rows):
            pairs = np.frombuffer(b"".join(rows["pairs"]), "<i8")
            held.append((pairs, np.ones(len(pairs), np.int64)))
            if sum(len(h[0]) for h in held) > HELD_PAIRS:
                held[:] = [merged()]
                if 2 * len(held[0][0]) > HELD_PAIRS:
                    yield from finish()

        step.finish = finish
        return step

    counts = map_rows(aligned.select("pairs"), make, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    side = F.expr(f"pair div {SIDE}")
    highest = counts.groupBy(side.alias("a")).agg(F.max("docs").alias("most"))
    return counts.withColumn("a", side).join(highest, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``row``, ``n_best`` (links whose pair is the best of its A id) and ``count_sum`` (over all links, their pair's count).

    Both arguments are stored tables, as they are read more than once.
    """
    total = counts.agg(F.sum("docs")).first()[0] or 0
    often = F.col("docs") * FREQUENT >= total
    # At most FREQUENT rows, as their counts add up to no more than the total.
    known = counts.filter(often).sort("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(known[c].to_numpy() for c in ("pair", "docs", "best")))

    def looked_up(rows):
        pair, docs, best = shared.value
        sizes = [len(p) // 8 for p in rows["pairs"]]
        pairs, times = np.frombuffer(b"".join(rows["pairs"]), "<i8"), np.frombuffer(b"".join(rows["times"]), "<u4").astype(np.int64)
        at = np.searchsorted(pair, pairs).clip(max=max(0, len(pair) - 1))
        found = pair[at] == pairs if len(pair) else np.zeros(len(pairs), bool)
        return np.repeat(np.arange(len(sizes)), sizes), pairs, times, at, found, docs, best

    def summing():
        def step(rows):
            row, _, times, at, found, docs, best = looked_up(rows)
            row, times, at = row[found], times[found], at[found]
            n_best, count_sum = np.zeros(len(rows["row"]), np.int64), np.zeros(len(rows["row"]), np.int64)
            np.add.at(n_best, row, times * best[at])
            np.add.at(count_sum, row, times * docs[at])
            yield {"row": rows["row"], "n_best": n_best, "count_sum": count_sum}

        return step

    def leaving():
        def step(rows):
            row, pairs, times, _, found, _, _ = looked_up(rows)
            yield {"row": np.array(rows["row"])[row[~found]], "pair": pairs[~found], "times": times[~found]}

        return step

    packed = aligned.select("row", "pairs", "times")
    near = map_rows(packed, summing, "row long, n_best long, count_sum long")
    rare = map_rows(packed, leaving, "row long, pair long, times long").join(counts.filter(~often), "pair")
    far = rare.select("row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("docs")).alias("count_sum"))
    return near.unionByName(far).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every document's alignment as counts and a digest, with how common its links are in the corpus."""
    files = vocabulary_file("byte_bpe_50k.json", folder), vocabulary_file("piece_bpe_32k.model", folder)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align(read(spark, root, "documents"), *files)
    stored = written(aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"), "alignment")
    support = link_support(stored, written(pair_counts(stored), "pair-counts"))
    return stored.join(support, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
