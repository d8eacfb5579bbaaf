import os
import random
import sys
import tracemalloc

import pytest
from tokenizers import Tokenizer

from xrayflow.llm.token_counts import count_tokens
from xrayflow.llm.word_bpe import WordEncoder, decode_ids, encode_texts


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def odd_texts():
    """Made-up texts: white space of all kinds, runs, special strings, random characters."""
    rnd = random.Random(5)
    letters = [chr(c) for c in range(sys.maxunicode) if c < 0x3100 and not 0xD800 <= c < 0xE000]
    texts = [None, "", " ", "\n\n  x\t", "aaaaaaaaaaa" * 7, "don't WE'LL it's", "a<|endoftext|>b <|startoftext|><|endoftext|>",
             "ΑΣ ΣΑΣ", "été Å", "  x\u0085y", "1234 56,78!!! ###$$$", "x" * 3000, "word " * 20000,
             "ab\x1cc\x1fd ᠎ ​ ﻿ z", "ı İ ẞ ß ŉ ǰ"]
    texts += ["".join(rnd.choice("the internationalisation of EU-regulations ") for _ in range(200)) for _ in range(150)]
    texts += ["".join(rnd.choice(letters[:0x250]) for _ in range(60)) for _ in range(200)]
    return texts


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")


def stored_texts(spark, sf001, odd):
    return [r.text for folder in (sf001, odd) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


@pytest.mark.parametrize("stored", [False, True])
def test_token_counts_match_the_library(spark, sf001, odd, stored):
    texts = stored_texts(spark, sf001, odd) if stored else odd_texts()
    expected = [(len((t or "").encode()), len(e.ids)) for t, e in zip(
        texts, library("byte_bpe_50k.json").encode_batch([t or "" for t in texts], add_special_tokens=False))]
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == expected


@pytest.mark.parametrize("stored", [False, True])
def test_word_ids_and_decoded_texts_match_the_library(spark, sf001, odd, stored):
    texts, known = stored_texts(spark, sf001, odd) if stored else odd_texts(), library("word_bpe_49k.json")
    got = {r.doc_id: r for r in decode_ids(encode_texts(frame(spark, texts))).collect()}
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert (text, got[i].ids) == (text, ids)
        assert got[i].decoded == known.decode(ids, skip_special_tokens=False)


def test_memory_grows_with_the_length_of_a_word():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    word = "".join(random.Random(7).choices("abcdefgh", k=100_000)) + "a" * 100_000
    tracemalloc.start()
    ids = next(encoder.encode([word]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids == library("word_bpe_49k.json").encode(word, add_special_tokens=False).ids
    assert peak < 200e6


def invented_words(seed, count):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abdegiklmnorstu", k=rnd.randrange(4, 10))) for _ in range(count))


def word_encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return WordEncoder(file.read())


def test_words_are_merged_together():
    """Invented words: each takes less than one Python call, however many merges it needs."""
    encoder, text, calls = word_encoder(), invented_words(1, 50_000), 0

    def count(frame, event, arg):
        nonlocal calls
        calls += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        ids = next(encoder.encode([text]))
    finally:
        sys.setprofile(None)
    assert ids == library("word_bpe_49k.json").encode(text, add_special_tokens=False).ids
    assert calls < 50_000


def test_words_of_earlier_texts_take_no_memory():
    """Invented words: as strings in a dictionary, those of all texts would take over 20 MB."""
    encoder = word_encoder()
    tracemalloc.start()
    try:
        for seed in range(10):
            next(encoder.encode([invented_words(seed, 20_000)]))
        left = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert left < 2e6


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert count_tokens(empty).count() == 0
    assert decode_ids(encode_texts(empty)).count() == 0
