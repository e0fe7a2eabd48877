"""Packed sequences: every id once, in order, with little padding."""

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from stockroom.llm import packing
from tests.llm.rows import ODD_TEXTS, documents

ODD_WORDS = ["ΑΣ Σ", "a ́b", "é ́", "<|endoftext|>x <|startoftext|>", "a\tb\x0bc\x1cd e　f", "don't I'LL", "﻿x", "İstanbul ǅ ß"]


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    return [e.ids + [1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check(rows, expected, most_padding):
    """``expected``: ids by document.  The rows must hold each id exactly once, and fill sequences without gaps."""
    by_doc, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(by_doc) == set(expected)
    for doc, ids in expected.items():
        at = 0
        for r in sorted(by_doc[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    padding = 0
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
        padding += 2048 - at if at & (at - 1) else 0
    assert padding <= most_padding


def test_stored_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    expected = dict(zip([d.doc_id for d in docs], plain_ids([d.text for d in docs])))
    check(packing.pack_documents(spark, sf01).collect(), expected, 0)


def test_odd_texts_and_an_empty_table(spark, tmp_path):
    texts = [*ODD_TEXTS, *ODD_WORDS]
    documents(spark, texts).write.parquet(str(tmp_path / "a" / "documents.parquet"))
    check(packing.pack_documents(spark, str(tmp_path / "a")).collect(), dict(enumerate(plain_ids(texts))), 0)
    documents(spark, texts).where("false").write.parquet(str(tmp_path / "b" / "documents.parquet"))
    assert packing.pack_documents(spark, str(tmp_path / "b")).collect() == []


def test_rows_without_an_id_and_repeated_rows(spark):
    docs = documents(spark, ["one two three"] * 4).selectExpr("if(doc_id < 2, null, 9007199254740993) as doc_id", "text", "doc_id as part", "text as ids")
    rows = packing.pack(docs, packing.tokenizer_file()).collect()
    assert sum(r.length for r in rows) == 16
    assert {r.doc_id for r in rows} == {None, 9007199254740993}


def test_first_fit_decreasing_equals_a_plain_scan():
    rng = random.Random(3)
    for n in (0, 1, 5, 300):
        sizes = [rng.choice([1, 7, 64, rng.randint(1, 100), 100]) for _ in range(n)]
        bins = []
        for piece in sorted(range(n), key=lambda i: -sizes[i]):
            fits = next((b for b in bins if sum(sizes[p] for p in b) + sizes[piece] <= 100), None)
            if fits is None:
                bins.append(fits := [])
            fits.append(piece)
        assert packing.first_fit(sizes, 100) == bins


def test_equal_documents_that_do_not_fit_together_are_cut():
    sizes = [1100] * 1000
    sequences = packing.without_gaps(packing.first_fit(sizes), sizes)
    lengths = [sum(n for *_, n in s) for s in sequences]
    assert sum(lengths) == 1_100_000 and sum(n < 2048 for n in lengths) <= 11
    assert all(n & (n - 1) == 0 for n in lengths)
