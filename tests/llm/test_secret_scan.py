"""Secrets found by patterns and by the network."""

from __future__ import annotations

import random
import re
import string

import pytest

from ledgerlens.llm import secret_scan as scan

# All credentials in this file are made up for the tests.
HIDDEN = "the file has gh_9fKq27LmXw04TzRb81Nc in it"


def plain_patterns(text: str) -> list[tuple[int, int, str]]:
    """Every match of the patterns in full, the short ones dropped afterwards."""
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(start, end, ("assign", "access", "hex")[kind]) for start, kind, end in sorted(found)]


def test_patterns_equal_full_matches_on_random_text():
    draw = random.Random(2)
    parts = ["token", "api_key", "Secret", "PASSWD", "=", ": ", '"', "'", " ", "AKIA", "AKIAX" + "Q" * 11, "0a" * 16, "abcdefgh", "abc", "ſecret", "é", "\n"]
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        assert [(f.start, f.end, f.kind) for f in scan.patterns_found(text)] == plain_patterns(text)


def random_value(draw: random.Random, letters: str) -> str:
    return "".join(draw.choices(letters, k=32))


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 9)))
    rows = []
    for i in range(400):
        said = " ".join(word() for _ in range(12))
        extra = f'token = "{random_value(draw, "0123456789abcdef")}"' if i % 2 else f"{word()}.{i}@mail{i % 9}.example.com"
        rows.append((i, f"{said} {extra} {word()}"))
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_network_finds_what_patterns_miss_and_leaves_addresses_alone(spark, labelled):
    network = scan.learn(labelled)
    got = {r.doc_id: r.secrets for r in scan.scan(labelled, network).collect()}
    assert all([s.kind for s in got[i]] == (["assign", "hex"] if i % 2 else []) for i in got)
    (secret,) = scan.scan(spark.createDataFrame([(1, HIDDEN)], "doc_id long, text string"), network).first().secrets
    assert HIDDEN[secret.start : secret.end] == "gh_9fKq27LmXw04TzRb81Nc" and secret.kind == "learned" and secret.score > 0.5


def test_thresholds_find_the_share_asked_for(labelled):
    found = [tuple(r) for r in scan.labelled_findings(labelled).collect()]
    network = scan.train(sorted(found), recall=0.9)
    secrets = [f[:3] for f in found if f[3]]
    passed = [s >= network.thresholds[scan.shape(p[1])] for s, p in zip(network.scores(secrets), secrets, strict=True)]
    assert sum(passed) >= 0.85 * len(passed)
    assert all(0.5 <= t <= 1 for t in network.thresholds)


def test_slopes_equal_small_differences():
    network = scan.Network(filters=3)
    network.p["bias"] += 0.05  # away from the bend at 0, where gaps would lie
    pieces, labels = [("ab ", "x9y8z7", " c"), ("", "q1", "")], scan.np.array([1.0, 0.0])
    loss = lambda: -scan.np.mean(scan.np.log(scan.np.where(labels == 1, p := scan._chance(network.raw_scores(pieces)), 1 - p)))
    slopes = network.slopes(pieces, labels)
    for name, values in network.p.items():
        at = scan.np.unravel_index(scan.np.argmax(abs(slopes[name])), values.shape)
        values[at] += 1e-5
        above = loss()
        values[at] -= 2e-5
        assert (above - loss()) / 2e-5 == pytest.approx(slopes[name][at], rel=1e-3)
        values[at] += 1e-5


def test_odd_rows_and_too_little_to_learn_from(spark, docs, texts):
    network = scan.learn(docs)
    assert network.thresholds.min() > 1
    got = scan.scan(docs, network).collect()
    assert len(got) == len(texts) and not any(r.secrets for r in got)
    assert scan.scan(docs.limit(0), scan.learn(docs.limit(0))).isEmpty()
