"""Packing documents into training sequences of fixed length with little padding.

Documents are encoded and cut where a sequence is full; what is left of each
is packed by first-fit decreasing. That runs by itself in random groups of
documents, each small enough for one task and large enough that holes find
something to fill them. A tournament tree over the free room of a group's
sequences finds the first one with enough room in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.deploy import ship_package
from ledgerlens.llm.text import map_rows, read
from ledgerlens.llm.vocabulary import file_encoder, vocabulary_file

SEQUENCE = 2048
GROUP_DOCUMENTS = 8192

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
IDS = ", ids binary"


class RoomTree:
    """The free room of a row of equal bins, as a tournament: each node holds the most room below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room for it; return the bin and the room it had."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            node += room[node] < size
        had, at = room[node], node - self.leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return at, had


def first_fit_decreasing(sizes: Iterable[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each size, largest sizes placed first; equal sizes keep their order."""
    sizes = list(sizes)
    tree = RoomTree(len(sizes), capacity)
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        bins[i], had = tree.place(sizes[i])
        offsets[i] = capacity - had
    return bins, offsets


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``sequence`` ids of every text, the last with ``end_id`` behind it.

    ``with_ids`` adds the ids themselves (unsigned 32-bit). A null text counts as empty: one piece that holds the end id alone. A
    null ``doc_id`` is kept; columns other than ``doc_id`` and ``text`` are
    ignored.
    """

    schema = PIECE_SCHEMA + IDS * with_ids

    def make():
        encoder = file_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()

        def step(rows):
            out: dict[str, list] = {k.split()[0]: [] for k in schema.split(", ")}
            for doc_id, ids in zip(rows["doc_id"], encoder.encode([t or "" for t in rows["text"]]), strict=True):
                ids += end
                for at in range(0, len(ids), 4 * sequence):
                    piece = ids[at : at + 4 * sequence]
                    fields = (doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, *[piece] * with_ids)
                    for name, value in zip(out, fields, strict=True):
                        out[name].append(value)
            yield out

        return step

    return map_rows(docs.select("doc_id", "text"), make, schema)


def pack(pieces: DataFrame, documents: int, sequence: int = SEQUENCE, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies, without gaps from offset 0.

    ``documents`` sets the number of groups, about ``group_documents`` each;
    pieces fall into them by hash, so no key can fill one group.
    """
    ship_package(pieces.sparkSession)
    schema = PIECE_SCHEMA + IDS * ("ids" in pieces.columns)
    groups = max(1, -(-documents // group_documents))

    def in_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), *((k, "ascending") for k in ("doc_id", "start", "ids_crc32"))])
        bins, offsets = first_fit_decreasing(rows["length"].to_pylist(), sequence)
        first = rows["pack_group"][0].as_py() << 32
        return (
            rows.drop_columns("pack_group")
            .append_column("sequence_id", pa.array([first + b for b in bins], pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )

    spread = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", "doc_tokens"), F.lit(groups))
    return (
        pieces.withColumn("pack_group", spread)
        .groupBy("pack_group")
        .applyInArrow(in_group, f"{schema}, sequence_id long, offset long")
    )


def packed(docs: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """Every document of ``docs`` cut and packed, null texts as empty ones."""
    return pack(cut_pieces(docs, tokenizer, with_ids=with_ids), docs.count())


def packed_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 ids."""
    return packed(read(spark, root, "documents"), vocabulary_file("word_bpe_49k.json", folder))
