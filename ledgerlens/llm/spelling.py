"""Words that differ by one letter, and the common spelling each belongs to.

All words form a trie stored as a table of edges. Every word walks it as a
state (word, position, node, edits), one join with the edge table for each
level. At a node where its path meets others a word may replace a letter or
take in one more, once; after that it must match exactly. States that reach
the end of another word make the two neighbours. Letting a word leave a letter
out is not needed: the other word then takes one in.

Two things keep the frontier small. Each word also walks a trie of reversed
words, so it starts halfway: any edit lies in the second half of one of the
two. And edges span all letters up to the next node where paths part, so long
words need few levels.

All joins are merge joins. These tables take many times their stored size in
memory, and Spark, which goes by the stored size, would broadcast some of them.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import map_rows, written

# Runs of letters of Western European languages.
LETTERS = "[A-Za-zÀ-ÿ]+"
# Closes every word in the trie; it sorts before all letters.
_END = " "
# Different words that a task counts before it passes the counts on.
HELD_WORDS = 500_000


def word_counts(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """``word`` and its occurrences ``n`` in all whole texts of ``docs``.

    Words are the longest runs of ``letters`` with only A to Z lower-cased. A
    null text has none.
    """
    run = re.compile(letters)

    def make():
        held: Counter[str] = Counter()

        def finish():
            yield {"word": list(held), "n": list(held.values())}
            held.clear()

        def step(rows):
            for text in rows["text"]:
                # Lower-casing bytes changes A to Z only.
                held.update(run.findall((text or b"").lower().decode("utf-8", "replace")))
            if len(held) > HELD_WORDS:
                yield from finish()

        step.finish = finish
        return step

    counts = map_rows(docs.select(F.col("text").cast("binary").alias("text")), make, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _from(text: str | Column, at: Column, size: Column | int = 1 << 30) -> Column:
    """``size`` letters of ``text`` from position ``at``, counted from 0."""
    text = F.col(text) if isinstance(text, str) else text
    return F.substring(text, at + 1, size if isinstance(size, Column) else F.lit(size))


def _paths(words: DataFrame) -> DataFrame:
    """Every word's nodes where paths part, in both directions, from half its length on.

    ``letters`` is the word as spelled in that direction with its end mark;
    ``path`` holds ``at`` (letters before the node) and ``node`` in order.
    """
    ways = F.array(*[F.struct(F.lit(way).alias("way"), F.concat(spelled, F.lit(_END)).alias("letters")) for way, spelled in enumerate((F.col("word"), F.reverse("word")))])
    both = words.select("word", F.inline(ways))
    places = F.sequence(F.floor(F.length("word") / 2).cast("int"), F.length("word"))
    steps = both.select("word", "way", "letters", F.explode(places).alias("at"))
    steps = steps.withColumn("node", F.xxhash64("way", _from("letters", F.lit(0), F.col("at"))))
    following = _from("letters", F.col("at"), 1)
    parting = steps.groupBy("node").agg(F.min(following).alias("a"), F.max(following).alias("b")).filter("a < b").select("node")
    return steps.join(parting.hint("merge"), "node").groupBy("word", "way", "letters").agg(F.sort_array(F.collect_list(F.struct("at", "node"))).alias("path"))


def _edges(paths: DataFrame) -> DataFrame:
    """``node``, ``label`` (the letters to the next node), ``child``, and at a word's end ``ends``, the word."""
    pairs = F.transform(
        "path",
        lambda here, i: F.struct(here.node.alias("node"), here.at.alias("at"), F.try_element_at("path", i + 2).alias("next")),
    )
    steps = paths.select("word", "letters", F.inline(pairs))
    size = F.coalesce(F.col("next.at"), F.length("letters")) - F.col("at")
    label = _from("letters", F.col("at"), size).alias("label")
    ends = F.when(F.col("next").isNull(), F.col("word")).alias("ends")
    return steps.select("node", label, F.col("next.node").alias("child"), ends).distinct()


def _moves() -> Column:
    """Where a state gets along an edge: letters passed and edits made, for every way that fits."""
    left, rest, size = _from("letters", F.col("at")), _from("label", F.lit(1)), F.length("label")
    own, new = left.substr(1, 1), F.col("label").substr(1, 1)
    fresh, letter = F.col("edits") == 0, new > _END

    def move(passed: Column, made: Column) -> Column:
        return F.struct(passed.alias("passed"), made.alias("made"))

    same = F.when(left.startswith(F.col("label")), move(size, F.col("edits")))
    # Replacing finds a pair from either side, so only later letters replace earlier ones.
    replaced = F.when(fresh & (own > _END) & (new > own) & _from(left, F.lit(1)).startswith(rest), move(size, F.lit(1)))
    # A letter before an equal one is the same as one behind it, where the paths part.
    taken_in = F.when(fresh & letter & (new != own) & left.startswith(rest), move(size - 1, F.lit(1)))
    return F.array_compact(F.array(same, replaced, taken_in))


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` that differ by one inserted, deleted or replaced letter, both ways round.

    ``words`` holds different words. Each level's states are stored in the
    shared work folder.
    """
    paths = written(_paths(words.select("word")), "word-paths")
    edges = written(_edges(paths), "trie-edges")
    first = F.col("path")[0]
    states = paths.select("word", "letters", first.at.alias("at"), first.node.alias("node"), F.lit(0).alias("edits"))
    found = []
    while True:
        moved = states.join(edges.hint("merge"), "node").select("word", "letters", "at", "child", "ends", F.inline(_moves()))
        # A word that comes to its own end unchanged has met nobody.
        moved = moved.filter("ends is null or made = 1")
        level = written(
            moved.select("word", "letters", (F.col("at") + F.col("passed")).alias("at"), F.col("child").alias("node"), F.col("made").alias("edits"), "ends"),
            "trie-level",
        )
        found.append(level.filter("ends is not null").select("word", F.col("ends").alias("near")))
        states = level.filter("ends is null").drop("ends")
        if states.isEmpty():
            break
    pairs = reduce(DataFrame.union, found)
    # Nodes are known by a hash, so a pair counts only if the words themselves agree.
    pairs = pairs.distinct().filter(F.levenshtein("word", "near", 1) == 1)
    return pairs.union(pairs.select("near", "word")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends."""
    now = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = written(now.join(on.hint("merge"), "root", "left").select("word", "root", "further"), "roots")
        if further.filter("further is not null").isEmpty():
            return now
        now = further.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Words of at least ``least_letters`` letters that occur ``least`` times or more, with their common spelling.

    ``form`` is the most frequent neighbour of a word (of equals, the first
    in code point order) if it occurs at least ``times`` as often as the
    word, else null. ``root`` is the last form on the way from word to form;
    the word itself if it has none. ``n_near`` counts neighbours, ``n`` and
    ``form_n`` occurrences. Repeated rows of ``docs`` count each time; null
    texts, null ids and other columns don't matter. Without words the result
    is empty.
    """
    words = written(word_counts(docs).filter((F.length("word") >= least_letters) & (F.col("n") >= least)), "words")
    near_n = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = neighbours(words).join(near_n.hint("merge"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    known = written(
        words.join(best.hint("merge"), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")
        ),
        "spellings",
    )
    roots = _roots(known.filter("form is not null"))
    return known.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
