import os
import random

import numpy as np
import pytest
from corpus import frame, made_up
from pyspark.sql import functions as F

from mercato.llm.byte_pairs import BytePairs, decode_ids, encode_texts


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def unsplit(n, letters, seed=1):
    return "".join(random.Random(seed).choices(letters, k=n))


#: Made-up texts with long stretches that no blank or change of letters splits.
ODD = [
    unsplit(3000, "abcdeést"), "x " + unsplit(700, "étion ") + unsplit(900, "0123456789"), " " * 1500, " " * 900 + "x" + "\n" * 800 + " y",
    unsplit(1200, "thein") + "'s" + unsplit(1200, "!?'-"), "'" * 500 + "s" * 500, unsplit(800, "ab1;'s"), "🎉é" * 400, "日本語" * 300,
    "a<|endoftext|>b " + "c" * 600 + "<|endoftext|>" * 3 + " " * 300 + "<|endoftext|>", "tab\tand\r\nline  end  ",
]


@pytest.mark.parametrize("part_chars", [50_000, 64, 7])
def test_ids_equal_the_library_and_decode_to_the_text(spark, vocabulary, library, part_chars):
    texts = made_up(10) + ODD
    docs = frame(spark, texts)
    got = encode_texts(docs.unionByName(docs), vocabulary, part_chars=part_chars, with_text=True).withColumn("back", decode_ids("ids", vocabulary)).collect()
    assert sorted(r.doc_id for r in got) == sorted([*range(len(texts))] * 2)
    for r in got:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library(text), text[:50]
        assert r.back == r.text == text


def test_joins_agree_with_merging_the_whole(vocabulary):
    own, rng = BytePairs(vocabulary), random.Random(2)
    for _ in range(300):
        word = "".join(rng.choices(["in", "the", "s", "é", "ation", "x", "aa"], k=rng.randint(2, 60))).encode()
        at = rng.randint(1, len(word) - 1)
        assert own.join(own.merge(word[:at]), own.merge(word[at:]), window=1).tolist() == own.merge(word).tolist()


def test_a_million_blanks(spark, vocabulary):
    docs = spark.createDataFrame([(None, " " * 1_000_000 + "a")], "doc_id long, text string")
    row = encode_texts(docs, vocabulary).withColumn("back", decode_ids("ids", vocabulary)).select(F.length("back").alias("n")).first()
    assert row.n == 1_000_001


def test_empty_table(spark, vocabulary):
    assert encode_texts(frame(spark, ["x"]).where("false"), vocabulary).count() == 0
