"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

from ledgerlens.llm import spelling
from ledgerlens.llm.text import written


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and b[same + 1 :] in ((a[same + 1 :],) if len(a) == len(b) else (a[same:],))


def variants(counts: dict[str, int], times: int) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= times * counts[w]}
    out = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, counts[w], len(near[w]), counts[form[w]] if w in form else None)
    return out


def test_neighbours_equal_a_comparison_of_all_words(spark):
    draw = random.Random(1)
    words = {"".join(draw.choices("abcé", k=draw.randint(1, 7))) for _ in range(400)}
    words |= {"a" * n for n in range(1, 30)} | {"b" * 3000 + "c", "b" * 3001 + "c", "b" * 3000 + "dc"}
    got = spelling.neighbours(spark.createDataFrame([(w,) for w in words], "word string"))
    assert sorted(map(tuple, got.collect())) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_forms_and_roots(spark):
    draw = random.Random(9)
    counts: Counter[str] = Counter({"receive": 500, "recieve": 40, "recive": 60, "reciv": 7, "Éclair": 5, "house's": 3})
    counts.update({"".join(draw.choices("ab", k=draw.randint(3, 6))): draw.choice([1, 2, 3, 20, 100]) for _ in range(60)})
    said = [w for w, n in counts.items() for _ in range(n)]
    draw.shuffle(said)
    rows = [(i % 7, " ".join(said[i::50]).upper() if i % 2 else "-".join(said[i::50])) for i in range(50)]
    docs = spark.createDataFrame([*rows, (None, None), (3, ""), (None, "  ")], "n long, text string")
    plain: Counter[str] = Counter()
    for _, text in rows:
        plain.update("".join(c.lower() if c.isascii() else c for c in text).replace("'", "-").replace(" ", "-").split("-"))
    kept = {w: n for w, n in plain.items() if len(w) >= 3 and n >= 2}
    got = spelling.spelling_variants(docs, least_letters=3, least=2, times=3)
    assert {r.word: tuple(r)[1:] for r in got.collect()} == variants(kept, 3)


def test_odd_and_empty_tables(spark, docs):
    assert spelling.spelling_variants(docs.limit(0)).isEmpty()
    assert all(r.n >= 5 and len(r.word) >= 6 for r in spelling.spelling_variants(docs).collect())


def test_no_step_broadcasts_a_table_of_words(spark, docs, monkeypatch, capsys):
    def explained(df, purpose):
        df.explain()
        return written(df, purpose)

    monkeypatch.setattr(spelling, "written", explained)
    spelling.spelling_variants(docs, least_letters=3, least=2, times=2).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
