"""Quality rules as a cascade: the rule that rejects most per unit of cost runs first.

Every text gets the basic counts. Texts that are too short or mostly repeat
themselves fail at once. The others meet the rules of ``RULES`` until one
rejects them. The order comes from a sample: each rule's time per text and
its share of rejections. Order changes the work, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import WHITE, keep_rows, map_rows, read, words

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
# Texts whose verdicts set the order of the rules.
SAMPLE_TEXTS = 1000

_LETTER_RUN = re.compile(r"[^\W\d_]+")


@dataclass
class Counts:
    """A text and its basic counts."""

    text: bytes
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def base_failed(self) -> bool:
        return self.n_words < 10 or 100 * self.n_repeat_words > 20 * self.n_words


def repeated_words(found: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice."""
    runs = list(zip(*(found[i:] for i in range(window)), strict=False))
    if len(set(runs)) == len(runs):
        return 0
    often, covered, total = Counter(runs), 0, 0
    for i, run in enumerate(runs):
        if often[run] > 1:
            total += i + window - max(covered, i)
            covered = i + window
    return total


def repeated_lines(text: bytes) -> int:
    """Lines with a word in them that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def count(text: bytes) -> Counts:
    found = words(text)
    return Counts(
        text,
        len(found),
        len(b"".join(found).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        repeated_lines(text),
        repeated_words(found),
    )


def too_many_symbols(c: Counts) -> bool:
    """More than one markup or table character for ten words."""
    return 10 * c.n_symbols > c.n_words


def shouting(c: Counts) -> bool:
    """Over a third of the letters are capitals."""
    letters = "".join(_LETTER_RUN.findall(c.text.decode("utf-8", "replace")))
    return 3 * sum(map(str.isupper, letters)) > len(letters)


def repeats_lines(c: Counts) -> bool:
    """Over half of the lines repeat an earlier one."""
    return 2 * c.n_dup_lines > c.text.count(b"\n") + 1


def stutters(c: Counts) -> bool:
    """Over a quarter of the words repeat the word before them."""
    found = words(c.text)
    return 4 * sum(map(eq, found, found[1:])) > c.n_words


def odd_word_length(c: Counts) -> bool:
    """Words are on average shorter than 2 or longer than 20 characters."""
    return not 2 * c.n_words <= c.word_chars <= 20 * c.n_words


RULES: dict[str, Callable[[Counts], bool]] = {
    "too_many_symbols": too_many_symbols,
    "shouting": shouting,
    "repeats_lines": repeats_lines,
    "stutters": stutters,
    "odd_word_length": odd_word_length,
}


def rule_order(docs: DataFrame, sample: int = SAMPLE_TEXTS) -> list[str]:
    """Names of ``RULES`` by rejections per second, measured on at most ``sample`` texts of ``docs``."""

    def make():
        def step(rows):
            spent, rejected = Counter(), Counter()
            for text in rows["text"]:
                c = count(text or b"")
                if not c.base_failed:
                    for name, rejects in RULES.items():
                        began = time.perf_counter()
                        rejected[name] += rejects(c)
                        spent[name] += time.perf_counter() - began
            yield {"rule": list(RULES), "seconds": [spent[r] for r in RULES], "rejected": [rejected[r] for r in RULES]}

        return step

    texts = docs.select(F.col("text").cast("binary").alias("text")).limit(sample)
    seen = map_rows(texts, make, "rule string, seconds double, rejected long")
    rate = {r: n / (s + 1e-9) for r, s, n in seen.groupBy("rule").agg(F.sum("seconds"), F.sum("rejected")).collect()}
    return sorted(RULES, key=lambda r: -rate.get(r, 0.0))


def judge(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Counts and verdict of every text: ``base_failed``, and ``kept`` if no rule rejects it either.

    A null text has no words and fails. A null ``doc_id`` is kept as it is;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    cascade = [RULES[name] for name in order or rule_order(docs)]

    def make():
        def step(rows):
            counts = [count(t or b"") for t in rows["text"]]
            yield {
                "doc_id": rows["doc_id"],
                **{
                    k: [getattr(c, k) for c in counts]
                    for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
                },
                "kept": [not c.base_failed and not any(rejects(c) for rejects in cascade) for c in counts],
            }

        return step

    return map_rows(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")),
        make,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the basic counts and all rules, with all their columns."""
    cascade = [RULES[name] for name in rule_order(docs)]

    def make():
        def passes(text: str | None) -> bool:
            c = count((text or "").encode())
            return not c.base_failed and not any(rejects(c) for rejects in cascade)

        return passes

    return keep_rows(docs, make)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(read(spark, root, "documents"))
