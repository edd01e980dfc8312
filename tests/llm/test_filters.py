"""Quality rules, toxicity, language, the word-pair model and near copies on small documents."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm import language, language_model, quality, simhash, toxicity


def test_repeated_words_equal_a_plain_count():
    draw = random.Random(4)
    for _ in range(50):
        found = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, 40))]
        runs = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
        marked = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
        assert quality.repeated_words(found) == len(marked)


def test_quality_verdicts(spark, docs, texts):
    clean = "It was a plain day in the town, and people went about their work as usual."
    cases = {1: clean, 2: clean.upper() + " " + "LOUD WORDS", 3: " | ".join(clean.split()), 4: "short text", 5: None, 6: "so so so so of of of of it it it it"}
    df = spark.createDataFrame(list(cases.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in quality.judge(df).collect()}
    assert {i for i, r in got.items() if r.kept} == {1}
    assert got[5].n_words == 0 and got[4].base_failed and not got[3].base_failed
    assert got[3].n_symbols == 15 and got[1].word_chars == len(clean.replace(" ", ""))
    assert [r.doc_id for r in quality.keep_good(df).collect()] == [1]
    assert quality.judge(docs).count() == len(texts)
    assert quality.judge(docs.limit(0)).isEmpty()


def test_toxicity_finds_pairs_and_stays_calm_without_labels(spark, docs, texts):
    # Two made-up words that are toxic only together.
    rows = [(i, " ".join(["plain words here", *(["grub"] if i & 1 else []), *(["folk"] if i & 2 else [])])) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = df.select("doc_id", F.when(F.pmod("doc_id", F.lit(4)) == 3, 1).otherwise(0).alias("toxic"))
    got = toxicity.score(df, toxicity.learn(df, labels)).filter("held_out").collect()
    assert len(got) > 100 and all(r.predicted == (r.doc_id % 4 == 3) for r in got)
    calm = toxicity.score(docs, toxicity.learn(docs, labels.limit(0))).collect()
    assert len(calm) == len(texts) and all(r.score < 0.01 for r in calm)


def test_language_of_held_out_texts(spark, docs, texts):
    draw = random.Random(5)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "lich"]}
    word = lambda lang: "".join(draw.choices(syllables[lang], k=draw.randint(1, 4)))
    samples = {lang: " ".join(word(lang) for _ in range(600)) for lang in syllables}
    parser = language.CrossParser(samples)
    tests = [(lang, " ".join(word(lang) for _ in range(5))) for lang in syllables for _ in range(30)]
    names, scores = parser.predict([t for _, t in tests])
    assert names == [lang for lang, _ in tests] and all(0.5 <= s <= 1 for s in scores)
    got = {r.doc_id: r for r in language.identify(docs, parser).collect()}
    assert {got[i].lang_pred for i in (63, 64, 66)} == {"und"} and got[64].score == 0
    assert language.identify(docs, parser).count() == len(texts)
    assert [r.lang_pred for r in language.identify(docs, language.CrossParser({})).collect()] == ["und"] * len(texts)


def test_phrases_equal_a_plain_greedy_parser():
    draw = random.Random(12)
    samples = {"x": "".join(draw.choices("abc", k=60)), "y": "".join(draw.choices("bcd", k=60)), "z": "d"}
    parser = language.CrossParser(samples)

    def phrases(text: str, sample: str) -> int:
        count = 0
        while text:
            size = next((n for n in range(len(text), 1, -1) if text[:n] in sample), 1)
            count, text = count + 1, text[size:]
        return count

    texts = ["".join(draw.choices("abcde", k=draw.randint(1, 50))) for _ in range(300)]
    got = parser.phrases([parser.codes[language.letter_bytes(t, parser.letters)] for t in texts])
    assert got.tolist() == [[phrases(t, samples[k]) for k in parser.languages] for t in texts]


def test_languages_of_a_script_with_many_letters():
    # Made-up words: three languages, each with 300 Chinese characters of its own.
    draw = random.Random(8)
    word = lambda k: "".join(chr(0x4E00 + 300 * k + draw.randrange(300)) for _ in range(2))
    parser = language.CrossParser({str(k): " ".join(word(k) for _ in range(2000)) for k in range(3)})
    tests = [(str(k), " ".join(word(k) for _ in range(20))) for k in range(3) for _ in range(20)]
    assert parser.predict([t for _, t in tests])[0] == [k for k, _ in tests]


def test_language_sample_holds_every_text_once(spark):
    # Made-up texts: many copies of one that sorts first, and forty others with a word of their own.
    own = ["".join(chr(97 + i // 10**k % 10) for k in range(2)) * 4 for i in range(40)]
    rows = [(i, "xx", "aaa copy " * 400) for i in range(300)] + [(300 + i, "xx", f"{w} " * 400) for i, w in enumerate(own)]
    sample = language.sample_texts(spark.createDataFrame(rows, "doc_id long, lang string, text string"))["xx"]
    assert len(sample) <= language.SAMPLE_LETTERS and all(w in sample for w in own)
    assert 0 < sample.count("copy") < 100


def test_automaton_knows_exactly_the_substrings():
    letters = np.random.default_rng(6).integers(0, 3, 60).tolist()
    table = language.suffix_automaton(letters, 3)
    inside = {tuple(letters[i:j]) for i in range(60) for j in range(i + 1, min(60, i + 6) + 1)}
    for n in range(1, 6):
        for code in range(3**n):
            word, state = tuple(code // 3**k % 3 for k in range(n)), 0
            for c in word:
                state = table[state, c] if state >= 0 else -1
            assert (state >= 0) == (word in inside)


@pytest.mark.parametrize("frequent", [1 << 20, 50])
def test_model_scores_equal_a_plain_count(docs, texts, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "GROUP_WORDS", 2000)
    counts = language_model.learn(docs)
    got = {r.doc_id: r for r in language_model.score(docs, docs, counts).collect()}
    within = {r.doc_id: r for r in language_model.score(docs, F.lit(True), counts).collect()}
    assert {k: r.score for k, r in within.items()} == pytest.approx({k: r.score for k, r in got.items()})
    end, words, pairs, each = b"\n", Counter(), Counter(), {}
    for i, t in texts:
        found = [*(t or "").encode().lower().split(), end]
        words.update(found)
        pairs.update(zip([end, *found], found, strict=False))
        each.setdefault(i, []).append(found)
    total, distinct = sum(words.values()), len(words)
    assert (counts.total, counts.distinct) == (total, distinct) and set(got) == set(each)
    for i, parts in each.items():
        score = base = 0.0
        for found in parts:
            for before, word in zip([end, *found], found, strict=False):
                n = words[before]
                w = counts.weights[math.frexp(n)[1]]
                score += math.log10((w[0] * pairs[before, word] / n if n else 0) + w[1] * words[word] / total + w[2] / (distinct + 1))
                base += math.log10((words[word] + 1) / (total + distinct + 1))
        assert got[i].score == pytest.approx(score) and got[i].base_score == pytest.approx(base)
        assert got[i].n_tokens == sum(map(len, parts))
    assert np.allclose(counts.weights.sum(1), 1)


def test_weights_do_not_depend_on_what_is_broadcast(docs, monkeypatch):
    every = language_model.learn(docs).weights
    monkeypatch.setattr(language_model, "FREQUENT", 50)
    monkeypatch.setattr(language_model, "GROUP_WORDS", 2000)
    assert np.allclose(language_model.learn(docs).weights, every)


def _plain_print(text: str | None) -> int:
    found = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(found[i : i + 4]), 42) for i in range(max(1, len(found) - 3))] if found else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_near_copies_equal_all_comparisons(spark, docs, texts):
    prints = {i: _plain_print(t) for i, t in texts if i is not None}
    got = simhash.near_copies(docs).collect()
    known = {r.doc_id: r for r in got if r.doc_id is not None}
    assert len(got) == len(texts)
    assert {i: int(r.fingerprint, 16) for i, r in known.items()} == prints
    assert {i: r.component_id for i, r in known.items()} == _components(prints)
    assert simhash.near_copies(docs.limit(0)).isEmpty()
    kept = simhash.keep_one_of_each(docs.union(docs.filter("doc_id = 3"))).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted({*_components(prints).values()})


@pytest.mark.parametrize("most", [20_000, 7])
def test_links_within_four_bits(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "MOST_AT_ANCHOR", most)
    monkeypatch.setattr(simhash, "MOST_SPLIT_ANCHORS", 10**9)
    draw, prints = random.Random(7), set()
    for _ in range(8):
        centre = draw.getrandbits(64)
        for _ in range(25):
            near = centre
            for _ in range(draw.randint(0, 5)):
                near ^= 1 << draw.randrange(64)
            prints.add(near)
    numbered = dict(enumerate(sorted(prints)))
    rows = [(i, p - (p >> 63 << 64)) for i, p in numbered.items()]
    got = dict(simhash.components(simhash.links(spark.createDataFrame(rows, "vertex long, print long"))).collect())
    assert {i: got.get(i, i) for i in numbered} == _components(numbered)
