"""Secrets in texts: fixed patterns, and a small convolutional network for what they miss.

The patterns find values that are named as secrets, access keys and long
hexadecimal runs. A candidate is any run of characters that secrets are made of
with a digit and a letter in it. The network reads the characters of every
candidate and around it. It learns from labelled findings: candidates that the
patterns found, against those that they passed over. So that it knows a secret
also by its own looks, findings are shown to it again with another random value
and in surroundings where no secret was named; made-up dates, versions and
links show it what else mixes digits and letters.

Findings that take no part in training calibrate its scores and set the
thresholds: for each kind of value the highest one that still finds the share
of secrets asked for.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import map_rows, read

# Findings come from about this many documents, and at most this many are learned from.
SAMPLE_TEXTS = 20_000
SAMPLE_FINDINGS = 20_000
# Share of known secrets that each threshold must find.
RECALL = 0.98
# Characters read before and behind a candidate.
BEFORE, BEHIND = 24, 8

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile("[0-9a-f]+")
# Patterns, the group that holds the secret, and its least length.
PATTERNS = {"assign": (ASSIGNED, 1, 8), "access": (ACCESS_KEY, 0, 16), "hex": (re.compile("[0-9a-f]{32,}"), 0, 32)}
KINDS = [*PATTERNS, "learned"]

_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
_LETTER, _DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")

# Codes of characters: letters by themselves, all digits as one, common signs by themselves, all others as one; 0 is none.
_SIGNS = " \n\"'`:=+-/_.,;@#%&?!<>()[]{}|\\*$~"
_CODES = np.full(128, 1, np.int64)
for _i, _c in enumerate(string.ascii_letters + _SIGNS):
    _CODES[ord(_c)] = 3 + _i
_CODES[[ord(c) for c in string.digits]] = 2
# Characters of the candidate itself have codes of their own.
_INSIDE = 3 + len(string.ascii_letters + _SIGNS)
WIDTH = 5


@dataclass
class Finding:
    """A candidate with its place in the text; ``kind`` is the pattern that found it, None if none did."""

    start: int
    end: int
    value: tuple[int, int]
    kind: str | None


def patterns_found(text: str) -> list[Finding]:
    """What the patterns find, by start, then in the order of ``PATTERNS``."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind != "access" or "AKIA" in text:
            found += [Finding(*m.span(), m.span(group), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found, key=lambda f: f.start)


def passed_over(text: str, found: list[Finding]) -> list[Finding]:
    """Candidates that overlap nothing in ``found``, without dots and equals signs around them."""
    taken = sorted((f.start, f.end) for f in found)
    out, at = [], 0
    for m in _CANDIDATE.finditer(text):
        run = m[0]
        if run.isalpha() or not _DIGIT.search(run) or not _LETTER.search(run):
            continue
        start, end = m.start() + len(run) - len(run.lstrip(".=")), m.end() - len(run) + len(run.rstrip(".="))
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if end - start >= 8 and not any(lo < end and start < hi for lo, hi in taken[at:]):
            out.append(Finding(start, end, (start, end), None))
    return out


def surroundings(text: str, f: Finding) -> tuple[str, str, str]:
    """Characters before the secret, the secret, and characters behind it."""
    lo, hi = f.value
    return text[max(0, lo - BEFORE) : lo], text[lo:hi], text[hi : hi + BEHIND]


def shape(value: str) -> int:
    """0 for hexadecimal digits, 1 for letters of one case, 2 for anything else."""
    return 0 if HEXADECIMAL.fullmatch(value.lower()) else 1 if value in (value.lower(), value.upper()) else 2


def coded(pieces: list[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all pieces in a row, parted by gaps, and where each begins."""
    gap = np.zeros(WIDTH - 1, np.int64)
    parts, sizes = [], []
    for piece in pieces:
        row = [_CODES[np.minimum(np.frombuffer(p.encode("utf-32-le", "replace"), "<u4"), 127)] for p in piece]
        row[1] = row[1] + _INSIDE
        parts += [*row, gap]
        sizes.append(sum(map(len, row)) + len(gap))
    return np.concatenate([*parts, gap]), np.cumsum([0, *sizes])[:-1]


class Network:
    """One layer of character filters; their highest and mean responses are weighed into a score."""

    def __init__(self, filters: int = 24, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.p = {
            "filters": draw.normal(0, 0.15, (WIDTH, 2 * _INSIDE, filters)),
            "bias": np.zeros(filters),
            "weights": draw.normal(0, 0.1, 2 * filters),
            "offset": np.zeros(1),
        }
        self.p["filters"][:, 0] = 0
        self.scale = np.array([1.0, 0.0])
        self.thresholds = np.full(3, 2.0)

    def _layers(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        n = len(codes) - WIDTH + 1
        raw = self.p["bias"] + sum(self.p["filters"][k][codes[k : k + n]] for k in range(WIDTH))
        high = np.maximum(raw, 0)
        sizes = np.diff([*starts, n])[:, None]
        top = np.maximum.reduceat(high, starts)
        return high, top, np.add.reduceat(high, starts) / sizes, sizes

    def raw_scores(self, pieces: list[tuple[str, str, str]]) -> np.ndarray:
        if not pieces:
            return np.zeros(0)
        _, top, mean, _ = self._layers(*coded(pieces))
        return np.concatenate([top, mean], 1) @ self.p["weights"] + self.p["offset"][0]

    def scores(self, pieces: list[tuple[str, str, str]]) -> np.ndarray:
        """Calibrated chance that each candidate is a secret."""
        return _chance(self.scale[0] * self.raw_scores(pieces) + self.scale[1])

    def slopes(self, pieces: list[tuple[str, str, str]], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss for every parameter."""
        codes, starts = coded(pieces)
        high, top, mean, sizes = self._layers(codes, starts)
        seen, half = np.concatenate([top, mean], 1), top.shape[1]
        error = (_chance(seen @ self.p["weights"] + self.p["offset"][0]) - labels) / len(labels)
        row = np.repeat(np.arange(len(starts)), sizes[:, 0])
        to_top, to_mean = error[:, None] * self.p["weights"][:half], error[:, None] * self.p["weights"][half:] / sizes
        highest = high == top[row]
        # Equal responses share the slope of the highest.
        back = (highest * (to_top / np.add.reduceat(highest, starts, dtype=float))[row] + to_mean[row]) * (high > 0)
        filters = np.zeros_like(self.p["filters"])
        for k in range(WIDTH):
            order = np.argsort(codes[k : k + len(high)], kind="stable")
            found, at = np.unique(codes[k : k + len(high)][order], return_index=True)
            filters[k][found] = np.add.reduceat(back[order], at)
        filters[:, 0] = 0
        return {"filters": filters, "bias": back.sum(0), "weights": error @ seen, "offset": np.array([error.sum()])}


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def _redrawn(piece: tuple[str, str, str], others: list[tuple[str, str, str]], draw: np.random.Generator) -> tuple[str, str, str]:
    """A finding with a random value, in half of all cases in the surroundings of another candidate."""
    alphabets = (string.hexdigits[:16], string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, string.ascii_letters + string.digits + "+/_-")
    value = "".join(draw.choice(list(alphabets[draw.integers(len(alphabets))]), draw.integers(16, 49)))
    before, _, behind = others[draw.integers(len(others))] if others and draw.random() < 0.5 else piece
    return before, value, behind


def _harmless(draw: np.random.Generator) -> str:
    """A made-up date with a time, version, link or numbered name."""
    n = draw.integers(1, 13, 6)
    word = "".join(draw.choice(list(string.ascii_lowercase), draw.integers(4, 10)))
    return (
        f"20{n[0] + 10}-{n[1]:02}-{n[2]:02}T{n[3]:02}",
        f"{word}-{n[0]}.{n[1]}.{n[2]}-beta{n[3]}",
        f"//www.{word}.com/20{n[0] + 10}/{n[1]:02}/{word[::-1]}{n[2]}.html",
        f"{word}-{word[::-1]}-v{n[0]}",
        f"{word}_{word[::-1]}_{n[0]}.txt",
    )[draw.integers(5)]


def train(findings: list[tuple[str, str, str, bool]], recall: float = RECALL, passes: int = 30) -> Network:
    """A network trained on ``(before, value, behind, is a secret)``.

    A quarter of the findings is kept for calibration and thresholds. With
    fewer than 20 secrets or no other candidates the network finds nothing.
    """
    net, draw = Network(), np.random.default_rng(11)
    findings = [findings[i] for i in draw.permutation(len(findings))]
    secrets, others = ([f[:3] for f in findings if f[3] is flag] for flag in (True, False))
    if len(secrets) < 20 or not others:
        return net
    parts = []
    for quarter in (False, True):
        yes, no = ([x for i, x in enumerate(side) if (i % 4 == 0) is quarter] for side in (secrets, others))
        yes = yes + [_redrawn(x, no, draw) for x in yes for _ in range(3)]
        no = no + [(before, _harmless(draw), behind) for before, _, behind in no]
        parts.append((yes + no, np.array([1.0] * len(yes) + [0.0] * len(no))))
    (pieces, labels), (kept, truth) = parts
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    step = 0
    for _ in range(passes):
        order = draw.permutation(len(pieces))
        for lo in range(0, len(order), 64):
            batch, step = order[lo : lo + 64], step + 1
            for name, slope in net.slopes([pieces[i] for i in batch], labels[batch]).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                net.p[name] -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    raw = net.raw_scores(kept)
    net.scale = _calibrated(raw, truth)
    chance = net.scores(kept)
    shapes = np.array([shape(p[1]) for p in kept])
    for i in range(len(net.thresholds)):
        known = np.sort(chance[(shapes == i) & (truth == 1)])
        if len(known):
            # A secret must also be likelier than not.
            net.thresholds[i] = max(0.5, known[int((1 - recall) * len(known))])
    return net


def _calibrated(raw: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Slope and offset that turn raw scores into chances, by Newton's method with a little pull to 0."""
    scale = np.array([1.0, 0.0])
    x = np.stack([raw, np.ones_like(raw)], 1)
    # Labels a little off 0 and 1 keep the slope finite where both sides part cleanly.
    yes = truth.sum()
    aim = np.where(truth == 1, (yes + 1) / (yes + 2), 1 / (len(truth) - yes + 2))
    for _ in range(50):
        p = _chance(x @ scale)
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        scale = scale - np.clip(np.linalg.solve(bend, x.T @ (p - aim) + 1e-3 * scale), -1, 1)
    return scale


def labelled_findings(docs: DataFrame, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """``before``, ``value``, ``behind`` and ``secret`` of the candidates in about ``sample`` documents, chosen by hash."""
    draw = F.pmod(F.xxhash64("doc_id", F.lit("findings sample")), F.lit(1 << 30)) / (1 << 30)
    chosen = docs.filter(draw < sample / max(1, docs.count()))

    def make():
        def step(rows):
            out = []
            for text in filter(None, rows["text"]):
                found = patterns_found(text)
                out += [(*surroundings(text, f), f.kind is not None) for f in found + passed_over(text, found)]
            names = ("before", "value", "behind", "secret")
            yield {n: [o[i] for o in out] for i, n in enumerate(names)}

        return step

    return map_rows(chosen.select("text"), make, "before string, value string, behind string, secret boolean").distinct()


def learn(docs: DataFrame, findings: int = SAMPLE_FINDINGS) -> Network:
    """A network trained on at most ``findings`` labelled candidates of ``docs``, chosen by hash."""
    known = labelled_findings(docs)
    return train([tuple(r) for r in known.orderBy(F.xxhash64(*known.columns), *known.columns).limit(findings).collect()])


def scan(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``secrets``, everything found in each whole text.

    A secret has ``kind`` (a pattern's name or ``learned``), ``start`` and
    ``end`` in code points, and ``score``, the network's chance. Order is by
    start, then as in ``KINDS``. What a pattern finds stays whatever its
    score. A null text has no secrets; rows with the same or no ``doc_id``
    are scanned one by one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def make():
        net = shared.value

        def step(rows):
            found, pieces = [], []
            for i, text in enumerate(rows["text"]):
                known = patterns_found(text or "")
                for f in known + passed_over(text or "", known):
                    found.append((i, f))
                    pieces.append(surroundings(text, f))
            secrets = [[] for _ in rows["text"]]
            for (i, f), piece, score in zip(found, pieces, net.scores(pieces).tolist(), strict=True):
                if f.kind or score >= net.thresholds[shape(piece[1])]:
                    secrets[i].append({"kind": f.kind or "learned", "start": f.start, "end": f.end, "score": score})
            for s in secrets:
                s.sort(key=lambda x: (x["start"], KINDS.index(x["kind"])))
            yield {"doc_id": rows["doc_id"], "secrets": secrets}

        return step

    return map_rows(
        docs.select("doc_id", "text"), make, "doc_id long, secrets array<struct<kind: string, start: long, end: long, score: double>>"
    )


def scanned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Learn from the findings in a sample of the documents, and scan all of them."""
    docs = read(spark, root, "documents")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def spans(secrets: F.Column) -> F.Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    base = F.filter("secrets", lambda s: s.kind != "learned")
    return scan(docs, learn(docs)).select(
        "doc_id", *map(number, PATTERNS), F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"), number("learned")
    )
