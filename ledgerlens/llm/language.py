"""Language identification by cross-parsing with suffix automata.

For each language, a suffix automaton of sample text knows every substring of
it. A text is parsed greedily into the longest phrases that the sample
contains; the language whose sample needs the fewest phrases, for the
information that a place in it carries, wins. Letters are parsed as bytes, so
that scripts of any size have few codes. Samples are bounded, texts are parsed
whole.
"""

from __future__ import annotations

import math
import re
import sys
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import id_remainder, map_rows, read

# Letters of sample text for each language, and different texts that they come from.
SAMPLE_LETTERS = 30_000
SAMPLE_DOCUMENTS = 60
# Parsing starts a new phrase after so many bytes, so that parts of long texts are parsed side by side.
RUN = 1024
_GAP = 0


def letter_bytes(text: str, letters: np.ndarray) -> np.ndarray:
    """UTF-8 bytes of the lower-cased letters of ``text``, one gap for any run of other characters.

    ``letters`` tells for every code point whether it is a letter.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    kept = letters[points]
    points = np.where(kept, points, _GAP)[kept | np.concatenate([[True], kept[:-1]])[: len(kept)]]
    return np.frombuffer(points.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)


def suffix_automaton(letters: list[int], alphabet: int) -> np.ndarray:
    """Transitions of the automaton of all substrings of ``letters``; state 0 is the start, -1 leads nowhere."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in letters:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in following[p]:
            following[p][c] = new
            p = link[p]
        if p >= 0:
            q = following[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(following)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and following[p].get(c) == q:
                    following[p][c] = copy
                    p = link[p]
        last = new
    table = np.full((len(following), alphabet), -1, np.int32)
    for state, to in enumerate(following):
        for c, target in to.items():
            table[state, c] = target
    return table


class CrossParser:
    """The automata of all languages in one table."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.letters = np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool)
        found = {name: letter_bytes(samples[name], self.letters) for name in self.languages}
        # Bytes of the samples are numbered from 1, all others share the last code.
        known = np.setdiff1d(np.concatenate([*found.values(), np.zeros(0, np.uint8)]), [_GAP]).astype(int)
        self.codes = np.full(256, len(known) + 1, np.uint8)
        self.codes[_GAP] = _GAP
        self.codes[known] = np.arange(1, len(known) + 1)
        self.alphabet = len(known) + 2
        tables, self.roots, size = [], [], 0
        self.bits = []
        for name in self.languages:
            letters = self.codes[found[name]]
            table = suffix_automaton(letters.tolist(), self.alphabet)
            tables.append(np.where(table >= 0, table + size, -1).astype(np.int32))
            self.roots.append(size)
            self.bits.append(math.log2(len(letters) + 2))
            size += len(table)
        self.table = np.concatenate([t.ravel() for t in tables] or [np.zeros(0, np.int32)])

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text needs in each language."""
        runs = [(i, t[at : at + RUN]) for i, t in enumerate(texts) for at in range(0, len(t), RUN)]
        runs.sort(key=lambda r: -len(r[1]))
        sizes = np.array([len(r) for _, r in runs])
        letters = np.zeros((RUN, len(runs)), np.uint8)
        for i, (_, run) in enumerate(runs):
            letters[: len(run), i] = run
        root = np.array(self.roots, np.int64)[:, None]
        state = np.repeat(root, len(runs), axis=1)
        count = np.zeros_like(state)
        for at in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-sizes, -at, "left"))
            c = letters[at, :live].astype(np.int64)
            to = self.table[state[:, :live] * self.alphabet + c]
            ended = to < 0
            # At the root no phrase is open: one begins here, also behind a letter that the sample lacks.
            count[:, :live] += ended | (state[:, :live] == root)
            # The letter that ended a phrase begins the next; one that the sample lacks is a phrase by itself.
            again = self.table[root * self.alphabet + c]
            state[:, :live] = np.where(ended, np.where(again < 0, root, again), to)
        out = np.zeros((len(texts), len(self.languages)))
        np.add.at(out, [i for i, _ in runs], count.T)
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and confidence (0.5 to 1: the runner-up's share of its and the winner's cost) of each text."""
        coded = [self.codes[letter_bytes(t or "", self.letters)] for t in texts]
        known = [bool(len(c) and c.any()) and bool(self.languages) for c in coded]
        cost = self.phrases(coded) * np.array(self.bits)
        names, scores = [], []
        for ok, row in zip(known, cost, strict=True):
            order = np.argsort(row, kind="stable")
            names.append(self.languages[order[0]] if ok else "und")
            scores.append(float(row[order[1]] / (row[order[0]] + row[order[1]])) if ok and len(order) > 1 else float(ok))
        return names, scores


def join_pieces(texts: list[str], letters: int = SAMPLE_LETTERS) -> str:
    """A piece of every text, ``letters`` in all; what short texts leave of their equal shares goes to longer ones."""
    plain = sorted((" ".join(re.findall(r"[^\W\d_]+", t.lower())) for t in texts), key=lambda t: (len(t), t))
    pieces, left = [], letters
    for i, text in enumerate(plain):
        size = max(0, min(len(text), left // (len(plain) - i) - 1))
        start = zlib.crc32(text.encode("utf-8", "replace")) % (len(text) - size + 1)
        pieces.append(text[start : start + size])
        left -= size + 1
    return "\n".join(pieces)


def sample_texts(labelled: DataFrame) -> dict[str, str]:
    """Pieces of about ``SAMPLE_DOCUMENTS`` different texts of each language, chosen by hash, ``SAMPLE_LETTERS`` letters in all."""
    usable = labelled.filter("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("print"))
    # Copies have one hash, so they count and are drawn as one text.
    different = usable.groupBy("lang").agg(F.approx_count_distinct("print")).collect()
    share = {lang: SAMPLE_DOCUMENTS / max(1, n) for lang, n in different}
    if not share:
        return {}
    draw = F.pmod(F.xxhash64("print", F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for lang, part in share.items():
        chosen = chosen | ((F.col("lang") == lang) & (draw < part))
    # Of a long text, a stretch that begins anywhere in it.
    most = SAMPLE_LETTERS // 10
    start = F.pmod(F.xxhash64("print", F.lit("start")), F.greatest(F.length("text") - most, F.lit(0)) + 1) + 1
    part = F.col("text").substr(start.cast("int"), F.lit(most)).alias("part")
    found: dict[str, list[str]] = {}
    for lang, text in usable.filter(chosen).select("lang", part).distinct().limit(4 * SAMPLE_DOCUMENTS * len(share)).collect():
        found.setdefault(lang, []).append(text)
    return {lang: join_pieces(texts) for lang, texts in found.items()}


def identify(docs: DataFrame, parser: CrossParser, held_out: int = 5) -> DataFrame:
    """Predicted language of every whole text of ``docs``.

    ``lang_pred`` is ``und`` and ``score`` 0 if a text is null or has no
    letters. ``held_out`` marks documents that no sample is taken from; a row
    without ``doc_id`` is not held out. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)

    def make():
        own = shared.value

        def step(rows):
            names, scores = own.predict(rows["text"])
            yield {
                "doc_id": rows["doc_id"],
                "held_out": [id_remainder(i, held_out) == 0 for i in rows["doc_id"]],
                "lang_pred": names,
                "score": scores,
            }

        return step

    return map_rows(docs.select("doc_id", "text"), make, "doc_id long, held_out boolean, lang_pred string, score double")


def identified_documents(spark: SparkSession, root: str) -> DataFrame:
    """Learn from four fifths of the documents, and predict the language of all."""
    docs = read(spark, root, "documents")
    learn = docs.filter("doc_id is not null and pmod(crc32(cast(cast(doc_id as string) as binary)), 5) <> 0")
    return identify(docs, CrossParser(sample_texts(learn)))
