"""WARC round trips and exact vector search against plain versions."""

from __future__ import annotations

import gzip
import io
import uuid

import numpy as np

from ledgerlens.llm import search, warc
from ledgerlens.sources.tables import work_root


def test_pages_come_back_from_normalised_archives(spark):
    rows = [(3, "http://a/ b\r\nX: y", "same"), (1, None, "same"), (2, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n" * 90_000), (None, "u", "same"), (None, "u", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    a, b = (f"{work_root(spark)}/{uuid.uuid4().hex}" for _ in range(2))
    got = warc.read_records(warc.normalise_archives(warc.write_archives(pages, a), a, b), b).collect()
    found = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got}
    size = lambda t: (len((t or "").encode()), warc.payload_digest((t or "").encode()))
    assert len(got) == len(rows) and found == {
        (1, *size("same"), "response", None),
        (3, *size("same"), "revisit", 1),
        (None, *size("same"), "revisit", 1),
        (2, *size(""), "response", None),
        (4, *size(""), "revisit", 2),
        (5, *size(rows[4][2]), "response", None),
        (None, *size("alone"), "response", None),
    }
    empty = warc.write_archives(pages.limit(0), a)
    assert warc.read_records(warc.normalise_archives(empty, a, b), b).isEmpty()


def test_every_member_stands_alone():
    raw = [warc.record(i, "u", b"x" * i, None, "1970-01-01T00:00:00Z") for i in range(5)]
    out = io.BytesIO()
    index = list(warc.normalise(io.BytesIO(gzip.compress(b"".join(raw))), out))
    assert [gzip.decompress(out.getvalue()[at : at + n]) for at, n, _ in index] == raw


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 4)  # several blocks of queries
    draw = np.random.default_rng(8)
    x = np.round(draw.normal(0, 0.2, (400, 20)), 1)
    rows = [(int(i), v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (950, [0.1, None]), (901, [float("nan")] * 20), (902, [float("inf")] * 20), (None, [9.0] * 20), (1000, [0.5])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    got = search.nearest(vectors, vectors.filter("vec_id % 50 = 0"), 5).collect()
    whole = {i: np.floor(256 * np.pad(np.array(v, float), (0, 20 - len(v)))).astype(int) for i, v in [*rows, odd[-1]]}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert search.nearest(vectors.limit(0), vectors.limit(0)).isEmpty()


def test_bounds_reject_most_pairs_and_never_a_best_one():
    draw = np.random.default_rng(3)
    x = np.floor(256 * draw.normal(0, 0.125, (6000, 64)))
    ids = np.arange(len(x))
    best = search.Best(ids[:100], x[:100], search.leading_axes(x[:100]), 5)
    for lo in range(0, len(x), 2000):
        best.offer(ids[lo : lo + 2000], x[lo : lo + 2000])
    scores = x[:100] @ x.T
    scores[ids[:100], ids[:100]] = -np.inf
    assert (np.sort(best.scores) == np.sort(scores)[:, -5:]).all()
    assert best.multiplied < 0.1 * scores.size
