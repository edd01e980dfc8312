"""Token files, byte-level BPE and packing against the tokenizer libraries, used directly."""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from ledgerlens.llm import byte_bpe, packing, token_files
from ledgerlens.llm.vocabulary import WordEncoder, file_encoder, vocabulary_file
from ledgerlens.sources.tables import work_root


def _ids(name, texts):
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    tokenizer.encode_special_tokens = True
    return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch([t or "" for _, t in texts], add_special_tokens=False)]


def test_plain_texts_of_any_shape_have_the_library_ids():
    draw = np.random.default_rng(21)
    parts = ["word", "Été", "IT'S", "don't", "'s", "'", " ", "  ", "\n", "\n\n", "42", "7", ".", "--", "({", "x1y2", "<|endoftext|>", "ß", "\t", "…"]
    texts = [(0, "".join(draw.choice(parts[: len(parts) - 2 * (i % 2)], draw.integers(0, 25)))) for i in range(1500)]
    want = [ids.tobytes() for ids in _ids("byte_bpe_50k.json", texts)]
    assert file_encoder(vocabulary_file("byte_bpe_50k.json")).encode([t for _, t in texts]) == want
    assert byte_bpe.codec(vocabulary_file("byte_bpe_50k.tiktoken")).encoder.encode([t for _, t in texts]) == want
    want = [ids.tobytes() for ids in _ids("word_bpe_49k.json", texts)]
    assert file_encoder(vocabulary_file("word_bpe_49k.json")).encode([t for _, t in texts]) == want


def test_plain_texts_are_cut_by_a_pattern_for_both_tokenizers():
    texts = ["It's 2024, said Élodie:\n\n  \"don't!\" (x1)", "ÇA va"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = WordEncoder(file_encoder(vocabulary_file(name)).tokenizer)
        assert encoder.encode(texts) == [ids.tobytes() for ids in _ids(name, list(enumerate(texts)))]
        assert not encoder.first and not encoder.after_space


def test_token_file_returns_all_ids_in_order(spark, docs, texts):
    path = f"{work_root(spark)}/{uuid.uuid4().hex}"
    token_files.write_token_file(docs, path, vocabulary_file("byte_bpe_50k.json"))
    got = token_files.read_token_file(spark, path).collect()
    want = [(i, np.append(ids, 0).astype("<u4").tobytes()) for (i, _), ids in zip(texts, _ids("byte_bpe_50k.json", texts), strict=True)]
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, bytes(r.ids)) for r in got), key=key) == sorted(want, key=key)
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += len(r.ids) // 4
    ids = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))


def test_token_file_of_an_empty_table(spark, docs):
    path = f"{work_root(spark)}/{uuid.uuid4().hex}"
    token_files.write_token_file(docs.limit(0), path, vocabulary_file("byte_bpe_50k.json"))
    assert token_files.read_token_file(spark, path).isEmpty()


def test_grammar_expands_and_reads_spans():
    draw = np.random.default_rng(1)
    ids = np.concatenate([draw.choice([5, 6, 7, 7, 0], 20_000), np.full(999, 7), np.tile([5, 6, 6], 500)]).astype("<u4")
    symbols, rules = token_files.compress(ids, 100, 0)
    grammar = token_files.Grammar(100, rules, token_files.rule_lengths(100, rules))
    assert len(symbols) < len(ids) / 2 and (grammar.expand(symbols) == ids).all()
    for start, stop in ((0, 1), (17, 18), (5000, 5100), (len(ids) - 3, len(ids))):
        assert (grammar.span(symbols, start, stop) == ids[start:stop]).all()


def test_no_frequent_pair_is_left():
    draw = np.random.default_rng(9)
    phrases = draw.integers(1, 5000, (400, 100))
    ids = np.concatenate([np.append(phrases[i], 0) for i in np.repeat(np.arange(400), 80)]).astype("<u4")
    symbols, rules = token_files.compress(ids, 5000, 0)
    inside = (symbols[:-1] != 0) & (symbols[1:] != 0)
    pairs = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
    assert np.unique(pairs[inside], return_counts=True)[1].max(initial=0) < token_files.LEAST_COUNT
    grammar = token_files.Grammar(5000, rules, token_files.rule_lengths(5000, rules))
    assert np.array_equal(grammar.expand(symbols), ids)


def test_byte_bpe_equals_tiktoken_and_decodes(docs, texts):
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    direct = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    want = [(i, np.array(direct.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in texts]
    coded = byte_bpe.encode(docs, ranks)
    got = [(r.doc_id, bytes(r.ids), bytes(r.data)) for r in byte_bpe.decode(coded, ranks).collect()]
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(got, key=key) == sorted(want, key=key)
    row = coded.filter("doc_id = 65").first()
    assert row.split_tokens > 0 and len(row.offsets) == len(row.ids)


def test_packing_cuts_and_places_every_id_once(docs, texts):
    ids = _ids("word_bpe_49k.json", texts)
    rows = packing.packed(docs, vocabulary_file("word_bpe_49k.json")).collect()
    whole = {i: np.append(x, 1).astype("<u4") for (i, _), x in zip(texts, ids, strict=True) if i is not None}
    places: dict[int, list] = {}
    for r in rows:
        if r.doc_id is not None:
            assert r.ids_crc32 == zlib.crc32(whole[r.doc_id][r.start : r.start + r.length].tobytes())
            assert r.doc_tokens == len(whole[r.doc_id])
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(len(x) + 1 for x in ids)
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE


def test_first_fit_decreasing_equals_a_plain_search():
    sizes = np.random.default_rng(2).integers(1, 100, 300).tolist()
    bins, offsets = packing.first_fit_decreasing(sizes, 100)
    room, want = [100] * len(sizes), {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        b = next(b for b, free in enumerate(room) if free >= sizes[i])
        want[i] = (b, 100 - room[b])
        room[b] -= sizes[i]
    assert {i: (bins[i], offsets[i]) for i in range(len(sizes))} == want
