"""Small documents with odd rows for the text operators."""

from __future__ import annotations

import random

import pytest

# Made-up words for the tests.
COMMON = "the of and to in is that it was for on are with as be at by this from or".split()


def sentence(draw: random.Random, n: int) -> str:
    return " ".join(draw.choice(COMMON) if draw.random() < 0.5 else "".join(draw.choices("abcdeimnorst", k=draw.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    draw = random.Random(3)
    rows: list[tuple[int | None, str | None]] = [(i, sentence(draw, draw.randint(1, 90))) for i in range(60)]
    long = sentence(draw, 9000)
    return [
        *rows,
        (60, rows[5][1]),
        (61, long),
        (62, long + " end"),
        (63, ""),
        (64, None),
        (65, "  \n\t two  spaces \n\n 123 naïve ÉCOLE 東京 🙂 <|endoftext|> it's x\x1c y"),
        (66, "!!! ... ???"),
        (-7, "one"),
        (None, "no id"),
        (None, None),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with extra columns named like results of the operators."""
    rows = [(i, t, "x", 1.0, True, 9) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, start double, kept boolean, n_tokens int").repartition(3)
