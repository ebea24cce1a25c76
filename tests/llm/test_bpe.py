"""Byte-level BPE against the tokenizer library on whole texts."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import bpe


@pytest.fixture(scope="module")
def tokenizer(spark):
    return bpe.Tokenizer.from_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def odd_texts():
    # Made-up strings that stress pre-token boundaries.
    pick = random.Random(7)
    signs = ["a", "bc", " ", "  ", "\n", "\n\n", "'", "'re", "'s", "12", "é", "ß", "漢字", "🙂", " ", "!?", "\t", "x" * 9]
    texts = [None, "", " ", "<|endoftext|>", "\r\n", "w" * 900, "word " * 300, " " * 700 + "end", "7" * 500 + " a b"]
    return texts + ["".join(pick.choice(signs) for _ in range(pick.choice([5, 80, 600]))) for _ in range(60)] + ["same text here"] * 3


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, tokenizer):
    texts = odd_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").withColumn("TEXT_KEY", F.lit(1))
    encoded = bpe.encode(rows, tokenizer, chunk_chars=50, overlap_chars=30)
    got = {r.n: r for r in bpe.decode(encoded, tokenizer).collect()}
    assert len(got) == len(texts)
    for n, text in enumerate(texts):
        want = tokenizer.encoding().encode_ordinary(text or "")
        assert np.frombuffer(got[n].ids, "<u4").tolist() == want, repr(text)
        assert bytes(got[n].decoded) == (text or "").encode()


def test_an_empty_table(spark, tokenizer):
    rows = spark.createDataFrame([], "text string")
    assert bpe.decode(bpe.encode(rows, tokenizer), tokenizer).collect() == []
