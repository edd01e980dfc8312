"""Near copies by 64-bit SimHash, found with anchors of a covering code.

Two fingerprints that differ in at most 4 bits differ in at most one bit of
one of three blocks. Each block's space is covered by a code: anchors such
that every value lies within one bit of exactly one of them, its home. A
fingerprint is copied to every anchor within that radius plus one bit, so a
linked pair meets at a home anchor, where all 64 bits are compared.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.text import map_rows, read, words, written

SHINGLE = 4
MAX_BITS = 4
SEED = 42
# Start and width of each block. The Hamming code covers the low 15 bits of a block; the others are kept as they are.
BLOCKS = ((0, 21), (21, 21), (42, 22))
CODE_BITS = 15
# Fingerprints with one home anchor that are compared in one task.
MOST_AT_ANCHOR = 20_000
# Anchors that may hold more; with more fingerprints, MOST_AT_ANCHOR rises instead.
MOST_SPLIT_ANCHORS = 100_000


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Majority of the bits of all shingle hashes; zero for a text without words."""
    found = words(text.lower())
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = (ends - [len(w) + 1 for w in found]).tolist()
    stops = (ends[min(shingle, len(found)) - 1 :] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, stops, strict=False)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed 64-bit number. A null text has no words."""

    def make():
        def step(rows):
            prints = np.array([fingerprint(t or b"", shingle) for t in rows["text"]], np.uint64).view(np.int64)
            yield {"doc_id": rows["doc_id"], "print": prints}

        return step

    return map_rows(docs.select("doc_id", F.col("text").cast("binary").alias("text")), make, "doc_id long, print long")


def _syndrome(value: np.ndarray) -> np.ndarray:
    """Positions (from 1) of the set bits among the low ``CODE_BITS``, combined by exclusive or; 0 for code words."""
    out = np.zeros_like(value)
    for i in range(CODE_BITS):
        out ^= (value >> i & 1) * (i + 1)
    return out


def _nearby(width: int) -> dict[int, np.ndarray]:
    """For each syndrome, the bit changes of weight 2 or less that lead to an anchor, the nearest first."""
    changes = defaultdict(list)
    for weight in range(3):
        for bits in combinations(range(width), weight):
            change = sum(1 << b for b in bits)
            changes[int(_syndrome(np.array([change]))[0])].append((sum(b < CODE_BITS for b in bits) != weight, change))
    return {s: np.array([c for _, c in sorted(found, key=lambda x: (x[1].bit_count(), x[0]))]) for s, found in changes.items()}


NEARBY = [_nearby(width) for _, width in BLOCKS]


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors near each fingerprint: row, anchor (numbered over the blocks), and whether it is the home."""
    rows, found, home = [], [], []
    for block, (start, width) in enumerate(BLOCKS):
        value = (prints.view(np.uint64) >> np.uint64(start)).astype(np.int64) & ((1 << width) - 1)
        syndrome = _syndrome(value)
        for s, changes in NEARBY[block].items():
            at = np.flatnonzero(syndrome == s)
            rows.append(np.repeat(at, len(changes)))
            found.append((value[at, None] ^ changes).ravel() | block << 24)
            home.append(np.tile(np.arange(len(changes)) == 0, len(at)))
    return np.concatenate(rows), np.concatenate(found), np.concatenate(home)


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the pairs connect, one per vertex at most."""
    names, ends = np.unique(np.stack([a, b]), return_inverse=True)
    ends = ends.reshape(2, -1)
    root = np.arange(len(names))
    while True:
        low = np.minimum(root[ends[0]], root[ends[1]])
        new = root.copy()
        for side in ends:
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(names)))
    return names[root[moved]], names[moved]


def _links_at_anchors(rows: dict[str, np.ndarray], max_bits: int, step: int = 2_000_000):
    """Compare, within each key, the fingerprints at home with all that are near, a bounded number of pairs at a time."""
    order = np.argsort(rows["key"], kind="stable")
    key, prints, vertex, home = (rows[k][order] for k in ("key", "print", "vertex", "home"))
    prints = prints.view(np.uint64)
    at_home = np.flatnonzero(home)
    first, last = np.searchsorted(key, key[at_home], "left"), np.searchsorted(key, key[at_home], "right")
    pairs = np.cumsum(last - first)
    lo = 0
    while lo < len(at_home):
        hi = max(lo + 1, int(np.searchsorted(pairs, (pairs[lo - 1] if lo else 0) + step, "right")))
        n = (last - first)[lo:hi]
        left = np.repeat(at_home[lo:hi], n)
        right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[lo:hi], n)
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        near &= vertex[left] != vertex[right]
        if near.any():
            yield _forest(vertex[left[near]], vertex[right[near]])
        lo = hi


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of vertices that connect all fingerprints within ``max_bits`` (at most 4) of each other.

    ``prints`` holds distinct fingerprints ``print`` and a number ``vertex`` for each.
    """
    if max_bits > 4:
        raise ValueError("the three blocks find pairs that differ in at most 4 bits")

    def homes():
        def step(rows):
            _, found, home = anchors(np.array(rows["print"], np.int64))
            yield {"anchor": found[home]}

        return step

    most = max(MOST_AT_ANCHOR, len(BLOCKS) * prints.count() // MOST_SPLIT_ANCHORS)
    crowded = map_rows(prints.select("print"), homes, "anchor long").groupBy("anchor").count().filter(F.col("count") > most)
    # At most MOST_SPLIT_ANCHORS rows, whatever the number of fingerprints.
    cuts = {anchor: -(-n // most) for anchor, n in crowded.collect()}

    def copies():
        def step(rows):
            value, vertex = np.array(rows["print"], np.int64), np.array(rows["vertex"], np.int64)
            row, found, home = anchors(value)
            yield {"key": found << 24, "print": value[row], "vertex": vertex[row], "home": home} if not cuts else _split(
                value[row], vertex[row], found, home, cuts
            )

        return step

    schema = "key long, print long, vertex long, home boolean"
    copied = map_rows(prints.select("print", "vertex"), copies, schema, rows=20_000)
    dealt = copied.repartition("key")

    def compare(batches):
        parts = [b for b in batches if b.num_rows]
        if parts:
            table = pa.Table.from_batches(parts)
            rows = {k: table[k].to_numpy() for k in table.column_names}
            for a, b in _links_at_anchors(rows, max_bits):
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return dealt.mapInArrow(compare, "a long, b long")


def _split(prints, vertex, found, home, cuts: dict[int, int]) -> dict[str, np.ndarray]:
    """Deal out the fingerprints of crowded anchors: those at home in slices, each slice meeting each slice of all."""
    out = defaultdict(list)
    n = np.array([cuts.get(a, 1) for a in found.tolist()])
    mine = np.abs(vertex) % n
    for i in range(int(n.max(initial=1))):
        use = np.flatnonzero(n > i)
        for at_home in (True, False):
            # As a home member it goes to row `mine` of the grid, as a near one to column `mine`.
            at = use[home[use]] if at_home else use
            cell = (mine[at] << 12 | i) if at_home else (i << 12 | mine[at])
            out["key"].append(found[at] << 24 | cell)
            out["print"].append(prints[at])
            out["vertex"].append(vertex[at])
            out["home"].append(np.full(len(at), at_home))
    return {k: np.concatenate(v) for k, v in out.items()}


def near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every row of ``docs``.

    The component of a document is the smallest ``doc_id`` that a chain of
    links reaches. Equal texts have equal fingerprints and are linked. A row
    without ``doc_id`` links nothing, and takes the component of an equal
    fingerprint if there is one. Columns other than ``doc_id`` and ``text``
    are ignored.
    """
    prints = written(fingerprints(docs, shingle), "prints")
    distinct = prints.filter("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("vertex"))
    distinct = written(distinct, "prints")
    grouped = components(links(distinct, max_bits))
    named = distinct.join(grouped, "vertex", "left").select("print", F.coalesce("component", "vertex").alias("component_id"))
    return prints.join(named, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near copies, once each.

    Rows without ``doc_id`` can't be told apart by it and all stay.
    """
    first = near_copies(docs, shingle, max_bits).filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter("doc_id is null"))


def near_copy_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_copies(read(spark, root, "documents"))
