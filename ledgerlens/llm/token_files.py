"""Token files compressed by a grammar of pairs (Re-Pair), with random access.

A token file is a Parquet table with one row per shard, a run of documents in
``doc_id`` order. Within a shard, frequent pairs of neighbouring ids are
replaced by new symbols, pass after pass. The shard stores the rules, how
many ids each symbol expands to, and the symbols of every document, so a
single document or span can be decoded without the rest. The id that ends a
document is never part of a rule: symbols do not cross documents.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import map_rows, new_folder, read
from ledgerlens.llm.vocabulary import file_encoder, vocabulary_file

# Ids of one shard before compression; bounds the memory of a writing or reading task.
SHARD_IDS = 4_000_000
# A pair becomes a rule when it occurs this often in its shard.
LEAST_COUNT = 64
_BUCKETS = 1 << 19

SHARD_SCHEMA = (
    "part int, shard int, start_in_part long, n_tokens long, first_rule long, doc_ids array<long>, "
    "doc_symbols array<int>, rules binary, lengths binary, symbols binary"
)


def compress(ids: np.ndarray, first_rule: int, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules (pairs of symbols) that expand to ``ids``; rule ``i`` is symbol ``first_rule + i``.

    Each pass counts neighbouring pairs and replaces every pair that is
    frequent in the shard, from left to right, until none is. No occurrence of
    a replaced pair outlives its pass, so after the first pass only pairs with
    a symbol of the pass before can be frequent.
    """
    seq, rules, newest = ids.astype(np.int64), [], 0
    while True:
        new, inside = seq >= newest, seq != end_id
        at = np.flatnonzero((new[:-1] | new[1:]) & inside[:-1] & inside[1:])
        pairs = seq[at] << 32 | seq[at + 1]
        # No pair is more frequent than its bucket, which leaves few to be told apart.
        bucket = pairs * -7046029254386353131 >> 44 & (_BUCKETS - 1)
        likely = np.bincount(bucket, minlength=_BUCKETS)[bucket] >= LEAST_COUNT
        at, pairs = at[likely], pairs[likely]
        # Most pairs are numbered by their bucket, only those that share it with the pair kept there by sorting.
        which, found = bucket[likely], np.zeros(_BUCKETS, np.int64)
        found[which] = pairs
        others = np.flatnonzero(found[which] != pairs)
        more, number = np.unique(pairs[others], return_inverse=True)
        which[others], found = _BUCKETS + number, np.concatenate([found, more])
        frequent = np.bincount(which, minlength=len(found))[which] >= LEAST_COUNT
        at, which = at[frequent], which[frequent]
        if not len(at):
            break
        # Of overlapping pairs, every second one is replaced.
        run_start = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        in_run = np.arange(len(at)) - np.repeat(run_start, np.diff(run_start, append=len(at)))
        at, which = at[in_run % 2 == 0], which[in_run % 2 == 0]
        used = np.bincount(which, minlength=len(found)) > 0
        newest = first_rule + len(rules)
        rules += found[used].tolist()
        seq[at] = (np.cumsum(used) - 1 + newest)[which]
        stays = np.ones(len(seq), bool)
        stays[at + 1] = False
        seq = seq[stays]
    packed = np.array(rules, np.int64)
    return seq.astype("<u4"), np.stack([packed >> 32, packed & 0xFFFFFFFF], 1).astype("<u4").reshape(-1, 2)


class Grammar:
    """Expands symbols of one shard."""

    def __init__(self, first_rule: int, rules: np.ndarray, lengths: np.ndarray):
        """``lengths``: ids per rule, as stored beside the rules."""
        self.first_rule = first_rule
        self.starts = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        self.lengths = lengths.astype(np.int64)
        self.flat = np.empty(self.starts[-1], "<u4")
        for i, (a, b) in enumerate(rules.tolist()):
            at = int(self.starts[i])
            for s in (a, b):
                part = self.of(s)
                self.flat[at : at + len(part)] = part
                at += len(part)

    def of(self, symbol: int) -> np.ndarray:
        if symbol < self.first_rule:
            return np.array([symbol], "<u4")
        i = symbol - self.first_rule
        return self.flat[self.starts[i] : self.starts[i + 1]]

    def size(self, symbols: np.ndarray) -> np.ndarray:
        """Ids that each symbol expands to."""
        rule = symbols.astype(np.int64) - self.first_rule
        out = np.ones(len(symbols), np.int64)
        out[rule >= 0] = self.lengths[rule[rule >= 0]]
        return out

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        size = self.size(symbols)
        begin = np.cumsum(size) - size
        out = np.repeat(symbols.astype("<u4"), size)
        rule = symbols.astype(np.int64) - self.first_rule
        use = np.flatnonzero(rule >= 0)
        within = np.arange(size[use].sum()) - np.repeat(np.cumsum(size[use]) - size[use], size[use])
        out[np.repeat(begin[use], size[use]) + within] = self.flat[np.repeat(self.starts[rule[use]], size[use]) + within]
        return out

    def span(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of what ``symbols`` expand to, decoding only the symbols that hold them."""
        ends = np.cumsum(self.size(symbols))
        lo, hi = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        before = int(ends[lo - 1]) if lo else 0
        return self.expand(symbols[lo:hi])[start - before : stop - before]


def rule_lengths(first_rule: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule expands to; a rule only uses earlier rules."""
    out: list[int] = []
    for a, b in rules.tolist():
        out.append(sum(1 if s < first_rule else out[s - first_rule] for s in (a, b)))
    return np.array(out, "<u4")


def shard_grammar(row: dict) -> tuple[Grammar, np.ndarray]:
    """The grammar and the symbols of one row of a token file."""
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    return Grammar(row["first_rule"], rules, np.frombuffer(row["lengths"], "<u4")), np.frombuffer(row["symbols"], "<u4")


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text of ``docs``, append ``end_id``, and write the ids in ``doc_id`` order to ``path``.

    A null text counts as empty and leaves just the end id. Null ids come
    first; rows with equal ids keep no particular order among themselves.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def make():
        encoder = file_encoder(tokenizer)
        first_rule = max(encoder.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1)
        end = np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        doc_ids: list[int | None] = []
        coded: list[bytes] = []
        done = {"shard": 0, "start": 0}

        def shard() -> Iterable[dict[str, list]]:
            if not doc_ids:
                return
            ids = np.frombuffer(b"".join(coded), "<u4")
            # An end id inside a text is left alone like the closing one, so count documents by their ids.
            symbols, rules = compress(ids, first_rule, end_id)
            lengths = rule_lengths(first_rule, rules)
            ends = np.cumsum(Grammar(first_rule, rules, lengths).size(symbols))
            stops = np.searchsorted(ends, list(accumulate(len(c) // 4 for c in coded))) + 1
            yield {
                "part": [part],
                "shard": [done["shard"]],
                "start_in_part": [done["start"]],
                "n_tokens": [len(ids)],
                "first_rule": [first_rule],
                "doc_ids": [list(doc_ids)],
                "doc_symbols": [np.diff(stops, prepend=0).tolist()],
                "rules": [rules.tobytes()],
                "lengths": [lengths.tobytes()],
                "symbols": [symbols.tobytes()],
            }
            done["shard"] += 1
            done["start"] += len(ids)
            doc_ids.clear()
            coded.clear()

        def step(rows):
            for doc_id, ids in zip(rows["doc_id"], encoder.encode([t or "" for t in rows["text"]]), strict=True):
                doc_ids.append(doc_id)
                coded.append(ids + end)
                held[0] += len(ids) // 4 + 1
                if held[0] >= SHARD_IDS:
                    yield from shard()
                    held[0] = 0

        held = [0]
        step.finish = shard
        return step

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_rows(ordered, make, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary, with the end id) per document."""
    shards = spark.read.parquet(path)
    # One number per written file part, however many documents there are.
    totals = dict(shards.groupBy("part").agg(F.sum("n_tokens")).collect())
    parts = sorted(totals)
    before = dict(zip(parts, accumulate((totals[p] for p in parts), initial=0), strict=False))

    def make():
        def step(rows):
            row = {k: v[0] for k, v in rows.items()}
            grammar, symbols = shard_grammar(row)
            start, at = before[row["part"]] + row["start_in_part"], 0
            # A few documents at a time, so that one shard is never held decoded as Python objects.
            for lo in range(0, len(row["doc_ids"]), 256):
                doc_ids, counts = row["doc_ids"][lo : lo + 256], row["doc_symbols"][lo : lo + 256]
                mine = symbols[at : at + sum(counts)]
                at += len(mine)
                ids = grammar.expand(mine).tobytes()
                ends = np.concatenate([[0], np.cumsum(grammar.size(mine))])[np.cumsum([0, *counts])].tolist()
                yield {
                    "doc_id": doc_ids,
                    "start": [start + e for e in ends[:-1]],
                    "ids": [ids[4 * a : 4 * b] for a, b in zip(ends, ends[1:], strict=False)],
                }
                start += ends[-1]

        return step

    return map_rows(shards, make, "doc_id long, start long, ids binary", rows=1)


def token_file_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write all documents to a token file and read it back: each one's place, size and checksum of ids."""
    path = new_folder(spark, "tokens")
    write_token_file(read(spark, root, "documents"), path, vocabulary_file("byte_bpe_50k.json", folder))
    return read_token_file(spark, path).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
