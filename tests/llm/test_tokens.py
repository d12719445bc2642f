"""Token counts, encoding, decoding and packing against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from decanter.llm import queries
from decanter.llm.bpe_codec import encode_decode
from decanter.llm.packing import pack, packed_sequences
from decanter.llm.token_counts import token_counts

SCHEMA = "doc_id long, text string, id int, n_tokens string"


@pytest.fixture(scope="module")
def texts():
    """Texts made up of white space, contractions, marks, special strings and letters of several scripts."""
    pick = random.Random(5)
    pool = "ab  \n\t'sd1²é́Σς<|>\x1c\x85  😀ẞıİ中"
    odd = [None, "", " ", "a  b", "<|endoftext|>", "x <|endoftext|> y", "<|startoftext|>x", "it's we'll DON'T", "ΑΣ Σ", "\x1c \x1f\x85 a"]
    odd += ["long" * 3_000, "word " * 9_000, "ab " * 20 + " "]
    return odd + ["".join(pick.choice(pool) for _ in range(pick.randrange(40))) for _ in range(2_000)]


def library(name):
    tokenizer = Tokenizer.from_str(queries.vocabulary(name))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def rows_of(spark, texts):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)] + [(None, "no id", 7, "x")], SCHEMA)


def test_counts_match_the_library(spark, texts):
    encoded = library("byte_bpe_50k.json").encode_batch([t or "" for t in texts], add_special_tokens=False)
    got = {r.doc_id: r for r in token_counts(rows_of(spark, texts), queries.vocabulary("byte_bpe_50k.json")).collect()}
    assert [got[i].n_tokens for i in range(len(texts))] == [len(e.ids) for e in encoded]
    assert [got[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert got[None].n_tokens == 2


def test_ids_and_decoded_text_match_the_library(spark, texts):
    tokenizer = library("word_bpe_49k.json")
    encoded = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    got = {r.doc_id: r for r in encode_decode(rows_of(spark, texts), queries.vocabulary("word_bpe_49k.json")).collect()}
    for i, e in enumerate(encoded):
        assert (got[i].ids, got[i].n_tokens) == (" ".join(map(str, e.ids)), len(e.ids)), texts[i]
        assert got[i].decoded == tokenizer.decode(e.ids, skip_special_tokens=False)


def test_pack_keeps_every_id_once():
    pick = random.Random(1)
    for _ in range(200):
        lengths = [pick.choice([1, 5, pick.randrange(1, 40), pick.randrange(1, 9)]) for _ in range(pick.randrange(60))]
        seen, used = Counter(), Counter()
        for document, start, length, sequence, offset in pack(lengths, 16):
            assert length > 0 and offset == used[sequence]
            used[sequence] += length
            seen.update((document, i) for i in range(start, start + length))
        assert seen == Counter((d, i) for d, n in enumerate(lengths) for i in range(n))
        assert all(n <= 16 for n in used.values()) and sum(n < 16 for n in used.values()) <= 1


def test_pieces_hold_the_ids_of_the_library(spark, texts):
    encoded = library("byte_bpe_50k.json").encode_batch([t or "" for t in texts], add_special_tokens=False)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed_sequences(rows_of(spark, texts), queries.vocabulary("byte_bpe_50k.json"), with_ids=True).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
    for i, e in enumerate(encoded):
        own = sorted(pieces[i], key=lambda r: r.start)
        assert [x for r in own for x in r.ids] == [*e.ids, 1]
        assert all(r.doc_tokens == len(e.ids) + 1 for r in own)
    assert None in pieces
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 2048


def test_empty_tables(spark):
    rows = spark.createDataFrame([], SCHEMA)
    assert token_counts(rows, queries.vocabulary("byte_bpe_50k.json")).count() == 0
    assert encode_decode(rows, queries.vocabulary("word_bpe_49k.json")).count() == 0
    assert packed_sequences(rows, queries.vocabulary("byte_bpe_50k.json")).count() == 0


def test_millions_of_spaces_are_packed(spark):
    text = "a" + " " * 3_000_000 + "b"
    pieces = packed_sequences(rows_of(spark, [text]), queries.vocabulary("byte_bpe_50k.json"))
    longest = pieces.groupBy("doc_id").sum("length").agg({"sum(length)": "max"}).first()[0]
    assert longest == len(library("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids) + 1
