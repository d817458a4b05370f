"""Byte pairs against the library whose ids they reproduce. All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import byte_pairs

ODD = ["", " ", "  two  spaces ", "aaaaaaaaaaaaaaa", "banana bananas anana", "it's they'll I'D", "x<|endoftext|>  y<|endoftext|>", "<|endoftext", "\r\n\t\n x",
       "Straße 東京 😀😀 ½ ำ​ \x1c\x85", "new letters \U000323b0Ᲊ꟎!", "é�\x00", "12345 678,90", "hello " * 20_000, "z" * 30_000]


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("most", [4_000_000, 50])
def test_ids_and_texts_match_the_library(spark, vocabulary, monkeypatch, most):
    monkeypatch.setattr(byte_pairs, "MOST_CHARACTERS", most)
    rnd = random.Random(1)
    texts = ODD + ["".join(rnd.choice("abest hing'1 .é日") for _ in range(rnd.randrange(80))) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id int, text string").repartition(2)
    encode, decode = byte_pairs.encoder(spark, vocabulary), byte_pairs.decoder(spark, vocabulary)
    rows = docs.withColumn("ids", encode(F.col("text"))).withColumn("back", decode(F.col("ids"))).collect()
    both = {r.doc_id: r for r in byte_pairs.round_trip(docs, vocabulary).collect()}
    library = Tokenizer.from_file(vocabulary)
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids == both[row.doc_id].ids and both[row.doc_id].decoded == row.back
        assert row.back == library.decode(ids, skip_special_tokens=False) == (row.text or "")


def test_broken_characters_and_unknown_ids(spark, vocabulary):
    ids = Tokenizer.from_file(vocabulary).encode("日").ids
    rows = spark.createDataFrame([(ids[:-1],), ([ids[0], 99_999_999],), ([],), (None,)], "ids array<int>")
    got = [r[0] for r in rows.select(byte_pairs.decoder(spark, vocabulary)(F.col("ids"))).collect()]
    assert got[2:] == ["", ""] and set(got[0] + got[1]) == {"�"}
