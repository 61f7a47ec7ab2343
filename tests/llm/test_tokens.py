"""Packed sequences and token files give back every document's ids."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agencyledger.llm import packing, token_files, tokens
from agencyledger.llm.tokens import WordTokenizer


def whole(path, rows, end):
    model = Tokenizer.from_file(path)
    return Counter((r.doc_id, tuple(model.encode(r.text or "", add_special_tokens=False).ids) + (end,)) for r in rows)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_give_the_ids_of_the_whole_text(tokenizer, name):
    texts = ["", " ", "\n\n a  b \n", "it's  I'll\n\n\nsay 'so'", "a\t b\r\n c", "é ́x É", "x<|endoftext|> y", "\x1c a\x1c!", "日本 語。",
             "Añejo, STRASSE; façade?! foo_, it's, 3.14, x). (y), ÿ÷×ß \nß. a.b, नहीं, ½, ²,"]
    model = Tokenizer.from_file(tokenizer(name))
    mine = WordTokenizer(tokenizer(name))
    for _ in range(2):
        assert [np.frombuffer(b, mine.dtype).tolist() for b in mine.encode(texts)] \
            == [model.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_forgotten_words_keep_their_ids(tokenizer, name, monkeypatch):
    """Made-up words over a memory that is full after a few texts."""
    monkeypatch.setattr(tokens, "_GENERATION", 40)
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñßZ.,'1_-", k=rng.randrange(1, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, weights=range(1, 301), k=20)) for _ in range(200)]
    model = Tokenizer.from_file(tokenizer(name))
    mine = WordTokenizer(tokenizer(name))
    for text in texts:
        assert np.frombuffer(mine.encode([text])[0], mine.dtype).tolist() == model.encode(text, add_special_tokens=False).ids
    assert 0 < len(mine) < 70 and len(mine.old) < 70


def test_white_space_and_capitals_keep_the_ids(tokenizer):
    """Made-up texts with every white space, separators, special words in capitals, and accents that only small letters join."""
    path = tokenizer("word_bpe_49k.json")
    texts = ["Ab\xa0cd\x85ef\u2028gh\u3000ij\x0bkl\x0cmn\top", "A\x1dB", "X <|ENDOFTEXT|> Y", "H\u0331 T\u0308 J\u030c", "ΟΔΟΣ Σ.",
             "İI I\u0307", "ÀÉ, ÞÐ! ªº µ", "a.5: (B), c\u200bD \u180eE", "IT'S, 'Tis don'T!"]
    model = Tokenizer.from_file(path)
    mine = WordTokenizer(path)
    assert [np.frombuffer(b, mine.dtype).tolist() for b in mine.encode(texts)] \
        == [model.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_word_is_merged_once_however_it_is_written(tokenizer):
    mine, merged = WordTokenizer(tokenizer("word_bpe_49k.json")), []
    merge = mine.merges
    mine.merges = lambda word: merged.append(word) or merge(word)
    mine.encode(["Granero granero\ngranero, GRANERO. \n granero"])
    assert merged == ["granero"]


def test_smallest_hash_of_a_document(spark):
    least = spark.range(1).select(packing._spread(F.lit(-2 ** 31).cast("int")).alias("spread"))
    assert least.first()["spread"] == 2 ** 31


def test_token_files_round_trip(spark, odd_docs, no_docs, tokenizer, workdir):
    path = tokenizer("word_bpe_49k.json")
    token_files.write_token_files(odd_docs, workdir + "/ids", path, 2, partitions=3)
    rows = token_files.read_token_files(spark, workdir + "/ids").collect()
    ids = [(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows]
    assert Counter(ids) == whole(path, odd_docs.collect(), 2)
    at = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == at
        at += len(r.ids) // 4
    order = [r.doc_id for r in sorted(rows, key=lambda r: r.start) if r.doc_id is not None]
    assert order == sorted(order)
    token_files.write_token_files(no_docs, workdir + "/none", path, 2)
    assert token_files.read_token_files(spark, workdir + "/none").count() == 0


def test_blocks_with_outliers():
    rng = np.random.default_rng(3)
    for size in (1, 1023, 1024, 5000):
        ids = rng.integers(5, 90, size).astype(np.uint32)
        ids[::97] = rng.integers(0, 2**32, len(ids[::97]), dtype=np.uint32)
        body, starts = token_files.encode_ids(ids)
        assert np.array_equal(np.concatenate([token_files.decode_block(body, at) for at in starts]), ids)


def test_pieces_make_up_documents_and_sequences(odd_docs, no_docs, tokenizer):
    path = tokenizer("byte_bpe_50k.json")
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(docs, path).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    found = Counter((k, tuple(np.frombuffer(b"".join(p.ids for p in sorted(v, key=lambda p: p.start)), "<u4").tolist()))
                    for k, v in by_doc.items())
    assert found == whole(path, docs.collect(), 0)
    for members in by_sequence.values():
        at = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024 and at & (at - 1) == 0
    assert packing.pack_documents(no_docs, path).count() == 0


def test_ranges_are_even_and_measured_on_all_documents(spark, tokenizer):
    docs = spark.range(12000).selectExpr("id AS doc_id", "concat_ws(' ', hex(id * 7919), hex(id * 104729)) AS text")
    tokenized = packing._tokenized(docs, tokenizer("byte_bpe_50k.json"), 0, "doc_id", "text").checkpoint()
    centre, scale, bounds = packing._fit(tokenized, 100)
    points = np.array([r.point for r in tokenized.select("point").collect()])
    assert np.allclose(centre, points.mean(axis=0)) and np.allclose(scale, points.std(axis=0))
    keys = packing.curve_keys(points, np.array([r.spread for r in tokenized.select("spread").collect()]), centre, scale)
    sizes = np.bincount(np.searchsorted(bounds, keys, side="right"))
    assert len(sizes) == 100 and sizes.max() < 2 * sizes.mean()


def test_neighbours_on_the_curve_are_adjacent_cells():
    side = 8
    cells = np.stack(np.meshgrid(*[np.arange(side)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(side ** 3))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
