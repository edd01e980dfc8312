"""Token alignment against a plain walk over both token lists."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import alignment
from ledgerlens.llm.text import written
from ledgerlens.llm.vocabulary import vocabulary_file

FILES = vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")


def test_groups_and_links_of_random_cuts():
    draw = random.Random(4)
    for _ in range(300):
        size = draw.randint(1, 40)
        a, b = (np.array(sorted({size, *(draw.randint(1, size) for _ in range(draw.randint(0, 20)))})) for _ in range(2))
        shared = sorted(set(a) & set(b))
        to_a, to_b = alignment.last_of_group(a, b)
        assert [b[i] for i in to_a] == [next(s for s in shared if s >= end) for end in a]
        assert [b[i] for i in to_b] == [next(s for s in shared if s >= end) for end in b]
        begin = lambda ends, i: ends[i - 1] if i else 0
        overlap = {(i, j) for i in range(len(a)) for j in range(len(b)) if begin(a, i) < b[j] and begin(b, j) < a[i]}
        assert sorted(zip(*map(np.ndarray.tolist, alignment.links(a, b)), strict=True)) == sorted(overlap)


def plain(text: str | None, both: alignment.Pair) -> tuple[str, int, int, list[tuple[int, int]]]:
    """Groups as text, token numbers and links, by walking along both sides."""
    a = both.a.tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
    b = both.b.encode(text) if text else []
    if any(b"".join(t[i] for i in ids) != f" {text}".encode() for t, ids in ((both.a_bytes, a), (both.b_bytes, b))):
        return "", 0, 0, []
    groups, links, i, j, x, y, first = [], [], 0, 0, 0, 0, (0, 0)
    while i < len(a):
        links.append((a[i], b[j]))
        end_a, end_b = x + len(both.a_bytes[a[i]]), y + len(both.b_bytes[b[j]])
        if end_a <= end_b:
            i, x = i + 1, end_a
        if end_b <= end_a:
            j, y = j + 1, end_b
        if end_a == end_b:
            groups.append("|".join(",".join(map(str, side)) for side in (a[first[0] : i], b[first[1] : j])))
            first = (i, j)
    return ";".join(groups), len(a), len(b), links


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 200, 0])
def test_alignment_and_counts_equal_a_plain_walk(spark, docs, texts, frequent, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    both = alignment.tokenizers(*FILES)
    # The mark that stands for a space in pieces does not come back as itself.
    odd = [(70, "a▁b"), (71, "a  b \t"), (72, "one"), (72, "one")]
    rows = docs.select("doc_id", "text", "score").unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True)
    aligned = written(alignment.align(rows, *FILES), "test-alignment")
    support = alignment.link_support(aligned, written(alignment.pair_counts(aligned), "test-counts"))
    expected = [(i, *plain(t, both)) for i, t in [*texts, *odd]]
    count = Counter(link for *_, links in expected for link in set(links))
    most: dict[int, int] = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    want = [
        (i, groups, n_a, n_b, groups.count(";") + (n_a > 0), len(links), sum(count[x] == most[x[0]] for x in links), sum(count[x] for x in links))
        for i, groups, n_a, n_b, links in expected
    ]
    got = aligned.join(support, "row").select("doc_id", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_empty_table(spark, docs):
    aligned = written(alignment.align(docs.limit(0), *FILES), "test-alignment")
    assert alignment.link_support(aligned, written(alignment.pair_counts(aligned), "test-counts")).isEmpty()
