"""Byte-level BPE encoding and decoding from a file of byte ranks.

The ranks become a vocabulary and merge list of the tokenizers library,
which works on characters: every byte is written as one printable character
(``byte_characters``). Decoding reverses that table. A token may hold only
part of a character; offsets say where each token starts in characters, and
decoding joins the bytes of all tokens before it reads characters.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from ledgerlens.llm.text import map_rows, read
from ledgerlens.llm.vocabulary import WordEncoder, byte_characters, vocabulary_file

# The split pattern that belongs to the rank files.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two tokens whose merge makes ``token``: merge by lower ranks until two parts are left."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank >= ranks[token]:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


class ByteCodec:
    """Encoder and decoder of one rank file."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        letters = byte_characters()
        spell = lambda token: "".join(letters[b] for b in token)
        ordered = sorted(ranks, key=ranks.__getitem__)
        merges = [(spell(pair[0]), spell(pair[1])) for t in ordered if len(t) > 1 and (pair := _halves(t, ranks))]
        # A piece that is a token as a whole takes that token, whatever the merges say.
        tokenizer = Tokenizer(models.BPE({spell(t): r for t, r in ranks.items()}, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(Regex(PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self.encoder = WordEncoder(tokenizer)
        # The reversed byte table: each token's characters back to its bytes.
        back = {c: b for b, c in enumerate(letters)}
        self.bytes_of: list[bytes] = [b""] * (max(ranks.values(), default=-1) + 1)
        for spelled, rank in tokenizer.get_vocab(with_added_tokens=False).items():
            self.bytes_of[rank] = bytes(back[c] for c in spelled)
        self.length = np.array([len(b) for b in self.bytes_of], np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def offsets(self, ids: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Each token's first character, and whether the token starts inside it.

        ``data`` is the UTF-8 text that ``ids`` encode.
        """
        starts = np.cumsum(self.length[ids]) - self.length[ids]
        leads = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
        character = np.cumsum(leads) - 1
        return character[starts], ~leads[starts]


@lru_cache(maxsize=2)
def codec(path: str) -> ByteCodec:
    """The codec of a rank file, kept for the life of the worker."""
    return ByteCodec(path)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` (binary, unsigned 32-bit), ``offsets`` (binary, the first character of each
    token, unsigned 32-bit) and ``split_tokens`` (tokens that start inside a character).

    A null text counts as empty and has no ids; a null ``doc_id`` is kept.
    Other columns of ``docs`` are ignored.
    """

    def make():
        own = codec(ranks)

        def step(rows):
            texts = [t or "" for t in rows["text"]]
            coded = own.encoder.encode(texts)
            offsets, split = [], []
            for text, ids in zip(texts, coded, strict=True):
                first, inside = own.offsets(np.frombuffer(ids, "<u4"), text.encode())
                offsets.append(first.astype("<u4").tobytes())
                split.append(int(inside.sum()))
            yield {"doc_id": rows["doc_id"], "ids": coded, "offsets": offsets, "split_tokens": split}

        return step

    return map_rows(docs.select("doc_id", "text"), make, "doc_id long, ids binary, offsets binary, split_tokens long")


def decode(coded: DataFrame, ranks: str) -> DataFrame:
    """``coded`` with ``data``, the bytes that ``ids`` stand for, in place of the offsets."""

    def make():
        own = codec(ranks)

        def step(rows):
            data = [own.decode(np.frombuffer(ids, "<u4")) for ids in rows["ids"]]
            yield {**rows, "data": data}

        return step

    return map_rows(
        coded.select("doc_id", "ids", "split_tokens"), make, "doc_id long, ids binary, split_tokens long, data binary"
    )


def encoded_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every document's ids and decoded bytes as digests, with the number of tokens that split a character."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken", folder)
    back = decode(encode(read(spark, root, "documents"), ranks), ranks)
    return back.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
        "split_tokens",
    )
