import hashlib
import os
import re
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from corpus import frame, made_up, words

from mercato.llm.fingerprints import edited_fingerprints
from mercato.llm.license_scan import TEMPLATES, license_scan
from mercato.llm.packing import pack_documents, solve_patterns
from mercato.llm.personal_data import mask_personal_data, personal_data
from mercato.llm.pieces import with_pieces
from mercato.llm.toxicity import with_toxicity

#: Made-up personal data.
PRIVATE = [
    "Mail ann.b@mail7.example.com now, or call +1 (269) 555-3296 today.",
    "é🎉 host 10.0.0.256 and 10.0.0.7, card 4111 1111 1111 1111 or 4111 1111 1111 1112",
    "a@b a@b.c..d x@y.z@q.r +12 +1234567890123456 1.2.3.4.5.6.7.8",
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    """Personal data by plain patterns, as (start, kind, end)."""
    number = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(number(m)) <= 19 and luhn(number(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text or "") if valid(m))


def test_personal_data_equals_plain_patterns(spark):
    texts = made_up(10) + PRIVATE
    for r in personal_data(frame(spark, texts)).collect():
        assert [tuple(s) for s in r.base] == base_spans(texts[r.doc_id])


def test_words_before_known_data_reveal_more(spark):
    texts = [f"please dial +1 555 010 {1000 + i} soon" for i in range(30)] + ["please dial 555 010 2222 soon", "she paid 555 010 3333 then"]
    docs = frame(spark, texts)
    found = {r.doc_id: r.added for r in personal_data(docs).collect()}
    assert found[30] and not found[31]
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r.text for r in masked.where("doc_id in (0, 30, 31)").collect()} == {"please dial <PHONE> soon", texts[31]}


def test_later_items_of_a_list_and_starts_of_texts_have_words_before_them(spark):
    """The numbers are made up."""
    texts = [f"please dial +1 555 010 {1000 + i} or +1 555 010 {3000 + i} soon" for i in range(30)] + [f"Tel +1 555 010 {5000 + i}" for i in range(30)]
    texts += ["please dial 555 010 2222 or 555 010 3333", "Tel 555 010 4444", "she has Tel 555 010 6666"]
    masked = {r.doc_id: r.text for r in mask_personal_data(frame(spark, texts)).collect()}
    assert [masked[i] for i in (60, 61, 62)] == ["please dial <PHONE> or <PHONE>", "Tel <PHONE>", texts[62]]


@pytest.mark.parametrize("range_chars", [4_000_000, 900])
def test_fingerprints_and_edited_texts(spark, range_chars):
    texts = made_up(15)
    docs = frame(spark, texts)
    found = edited_fingerprints(docs.unionByName(docs), range_chars=range_chars).collect()
    assert len(found) == 2 * len(texts)
    rows = {r.doc_id: r for r in found}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + plain[i - 1][:cut]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[0].fingerprint == rows[1].fingerprint


def test_short_texts_are_compared_by_all_shingles(spark):
    long = [" ".join(f"w{i}x{k}" for k in range(400)) for i in range(12)]
    short = [" ".join(t.split()[:11]) for t in long]
    texts = [t for pair in zip(long, short) for t in pair] + [t for pair in zip(short, long) for t in pair]
    shingles = lambda t: {tuple(words(t)[i : i + 5]) for i in range(len(words(t)) - 4)}
    share = lambda a, b: len(a & b) / min(len(a), len(b))
    for r in edited_fingerprints(frame(spark, texts)).collect():
        text, after = texts[r.doc_id], texts[r.doc_id - 1]
        cut = len(text) // 3
        assert r.near_next == share(shingles(text), shingles(after))
        if len(text) < 100:
            assert r.near_edited == share(shingles(text), shingles(text[: len(text) - cut] + after[:cut]))


def test_licenses(spark):
    texts = ["Released under the MIT License.", "the mit license mit license, General-Public license", "Licensed under CC BY 4.0", "mit licenses", None, "éMIT license"]
    rows = {r.doc_id: r for r in license_scan(frame(spark, texts)).collect()}
    assert [(rows[i].n_words, rows[i].n_base, rows[i].first_word, rows[i].last_word, rows[i].base_labels) for i in range(6)] == [
        (5, 1, 3, 3, "mit"), (8, 3, 1, 5, "gpl,mit"), (6, 0, None, None, ""), (2, 0, None, None, ""), (0, 0, None, None, ""), (2, 0, None, None, ""),
    ]
    assert rows[2].labels == "cc-by" and rows[2].score == 1 and rows[3].score == 0


def test_license_notices_across_lines_and_side_by_side(spark):
    notice = dict(TEMPLATES)["bsd"].split()
    wrapped = "\n".join("# " + " ".join(notice[i : i + 7]) for i in range(0, len(notice), 7))
    scattered = " ".join(f"{w} {'other ' * 60}" for w in notice)
    both = "Text licensed under CC BY-SA 4.0\nCode licensed under CC BY 4.0"
    texts = [f"some code\n{wrapped}\nmore code", scattered, both, "Licensed under CC\nBY-NC 4.0"]
    rows = {r.doc_id: r.labels for r in license_scan(frame(spark, texts)).collect()}
    assert rows == {0: "bsd", 1: "", 2: "cc-by,cc-by-sa", 3: "cc-by-nc"}


def test_packing_places_every_token_once(spark, tokenizers):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    texts = made_up(40) + ["long " * 3000, "  a\n\n b '  ", "<|endoftext|>", " " * 1_000_000 + "a"]
    encoder.encode_special_tokens = True
    ids = [np.array(encoder.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for t in texts]
    pieces = pack_documents(frame(spark, texts), f"{tokenizers}/byte_bpe_50k.json").toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        assert own["start"].tolist() == np.cumsum([0, *own["length"]])[:-1].tolist() and own["length"].sum() == len(ids[doc])
        assert all(zlib.crc32(ids[doc][a : a + n].tobytes()) == c for a, n, c in zip(own["start"], own["length"], own["ids_crc32"]))
    assert pieces["doc_id"].nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == np.cumsum([0, *own["length"]])[:-1].tolist() and own["length"].sum() <= 1024


def test_patterns_meet_demand_with_little_waste():
    half = np.random.default_rng(3).integers(0, 400, 31)
    demand = np.array([*half, 50, *half[::-1], 0])  # every length has as many partners that fill its sequence
    patterns = solve_patterns(demand, 64)
    assert (sum(p * n for p, n in patterns) == demand).all() and all(p @ np.arange(1, 65) <= 64 for p, _ in patterns)
    assert sum(n for _, n in patterns) <= 1.02 * (demand @ np.arange(1, 65)) / 64 + 1


def test_pieces_equal_the_model_and_decode_exactly(spark, tokenizers):
    import sentencepiece

    path = f"{tokenizers}/piece_bpe_32k.model"
    texts = made_up(20) + ["  two  blanks ", "日本 🎉\x00\t1234", "x" * 300]
    rows = with_pieces(frame(spark, texts), path).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert all(r.restored and list(r.ids) == model.encode(texts[r.doc_id] or "") for r in rows) and len(rows) == len(texts)


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "host 10.0.0.7", "x", "y", 5.0), (2, None, "x", "y", 5.0)], "doc_id long, text string, _id string, `a.b` string, toxicity double")
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted(map(tuple, masked.collect())) == [(1, "host <IP>", "x", "y", 5.0), (2, None, "x", "y", 5.0)]
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    scored = with_toxicity(docs, labels)
    assert sorted(scored.columns) == sorted(docs.columns) and {r.toxicity for r in scored.collect()} == {0.0}
