"""Recursive contraction equals the tiktoken library, and decoding returns the text."""

import os
import random

import pytest
import tiktoken

from farebox.llm import byte_bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
LETTERS = ["etaoinshrdlu", "a", "ab", "0123456789", "éèçñüßœ", "日本語テキスト中文", "สวัสดีครับ", "🙂👍🏽", "ابتثج", " \n\t \x1c\x85", "'stvre !?#"]


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.read_ranks(FILE)
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_whole_texts_round_trip(spark, library):
    rng = random.Random(3)
    # Made-up rows: random strings in several scripts, null, empty, repeated and without a break.
    texts = ["".join(rng.choices(rng.choice(LETTERS) + rng.choice(LETTERS), k=rng.choice([1, 3, 20, 300]))) for _ in range(300)]
    texts += [None, "", " ", "Hello  World's\r\n\n 42", "Hello  World's\r\n\n 42", "<|endoftext|>", "nowordbreak" * 3000, "a" * 5001, " " * 777]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in byte_bpe.encode_texts(docs, FILE).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert list(rows[i].ids) == library.encode_ordinary(text or ""), text
        assert bytes(rows[i].decoded) == (text or "").encode()


@pytest.mark.parametrize("longest", [0, 200])
def test_merges_that_enable_earlier_ones_keep_their_order(monkeypatch, longest):
    # A made-up vocabulary in which joining a and b enables the earlier token abc, and that one abca.
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"abca": 257, b"ab": 258, b"aa": 259, b"aaa": 260, b"aaaa": 261}
    encoder = byte_bpe.PieceEncoder(ranks, byte_bpe.merge_table(ranks))
    library = tiktoken.Encoding("tiny", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    monkeypatch.setattr(byte_bpe, "LONG_PIECE", longest)
    pieces = ["abcab", "ababab", *{"".join(rng.choices("abc", k=rng.randrange(2, 30))) for _ in range(400)}]
    encoder.learn(pieces)
    for piece in pieces:
        assert encoder.known[piece].tolist() == library.encode_ordinary(piece), piece


def test_empty_table(spark):
    assert byte_bpe.encode_texts(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
