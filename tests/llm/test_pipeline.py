"""All stages of the corpus pipeline on a small corpus with odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm.vocabulary import vocabulary_file
from tests.llm.conftest import sentence


def test_pipeline_packs_each_good_text_once(spark, tmp_path):
    draw = random.Random(17)
    plain = lambda: sentence(draw, draw.randint(30, 400)) + "."
    good = {i: plain() for i in range(400)}
    # Made-up insults; every fourth document from 1000 on has one.
    toxic = {1000 + i: f"{plain()} you grubling oaf {plain()}" for i in range(300)}
    copies = {2000 + i: good[7] for i in range(50)}
    poor: dict[int | None, str | None] = {3000: None, 3001: "", 3002: "too short", 3003: "again and again and " * 40, None: " | # | ".join(plain().split())}
    rows = [(i, t, "xx", "web", len(t or "")) for i, t in {**good, **toxic, **copies, **poor}.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*good, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = defaultdict(list)
    sequences = defaultdict(list)
    for p in pieces:
        kept[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    one_copy = set(kept) & {7, *copies}
    assert len(one_copy) == 1 and set(kept) - one_copy == set(good) - {7}
    tokenizer = Tokenizer.from_file(vocabulary_file("word_bpe_49k.json"))
    for i, own in kept.items():
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in sorted(own, key=lambda p: p.start)])
        assert ids.tolist() == [*tokenizer.encode((good | copies)[i], add_special_tokens=False).ids, 1]
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([len(p.ids) // 4 for p in own])
        assert [p.offset for p in own] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_pipeline_of_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
