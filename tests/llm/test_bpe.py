"""Encoding equals the tokenizers library on whole texts, long unsplit ones included."""

import os
import random

import pytest
from tokenizers import Tokenizer

from farebox.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ALPHABETS = ["abcdeth", "a", "ab'sl!", "0123x", "éèçñüß", "éạ́", "日本語テキスト", "🙂👍🏽a", "ΣσİAb", "<|endoftext|>", "\xa0ab "]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


@pytest.mark.parametrize("letters", ALPHABETS)
def test_tree_concatenation_equals_one_pass(tokenizer, letters):
    rng = random.Random(7)
    units = [letters] if "|" in letters else list(letters)
    for size in (1, 2, 9, 130, 700, 3000):
        text = "".join(rng.choice([*units, rng.choice("aeth'")]) for _ in range(size))
        assert bpe.encode_long(tokenizer, text, leaf=40) == tokenizer.encode(text, add_special_tokens=False).ids


def test_whole_texts_round_trip(spark, tokenizer):
    # Made-up rows: null, empty, white space only, repeated, mixed scripts and a long text without a blank.
    texts = [None, "", " \n\t", "Hello  World's\n42", "Hello  World's\n42", "é\xa0ü \x1f x", "<|endoftext|> a<|endoftext|>b", "nowordbreak" * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in bpe.encode_texts(docs, FILE).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert list(rows[i].ids) == ids
        assert rows[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_tokenizers_that_keep_white_space_are_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError, match="white space"):
        bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert bpe.encode_texts(docs.limit(0), FILE).count() == 0
