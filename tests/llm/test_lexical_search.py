import math
import re
from collections import Counter

import numpy as np
import pytest
from corpus import LOWER, frame, made_up

from mercato.llm import lexical_search
from mercato.llm.lexical_search import search_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, (text or "").translate(LOWER))


def by_definition(texts, items, k):
    """Every document scored for every item."""
    docs = [Counter(terms(t)) for t in texts]
    n, total = sum(map(bool, docs)), sum(sum(d.values()) for d in docs)
    df = Counter(w for d in docs for w in d)
    weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))

    def score(doc, item):
        m = 100 - 75 + 75 * sum(doc.values()) * n // total
        return sum(weight(w) * (10**9 * doc[w] // (1000 * doc[w] + 8 * m)) for w in terms(item) if w in doc)

    out = set()
    for i, item in enumerate(items):
        ranked = sorted((-score(d, item), j) for j, d in enumerate(docs))
        out |= {(i, rank + 1, j, -s) for rank, (s, j) in enumerate(ranked[:k]) if s}
    return out


def as_items(spark, texts):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "item_id long, text string, rank int, score string")


@pytest.mark.parametrize("cells, sample, block_chars", [(2**23, 5000, 10**6), (2000, 20, 150)])
def test_ranks_follow_the_definition(spark, monkeypatch, cells, sample, block_chars):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    texts = made_up(60)
    texts += [texts[10]] * 15 + ["x-ray,x_ray X" * 40, "é·É 7"]
    items = [t[:200] for t in texts[6:30:3] if t] + [None, "", "?!", "absentword", "one one ONE two", "x é 7"]
    got = search_documents(frame(spark, texts).repartition(3), as_items(spark, items), block_chars=block_chars, sample=sample)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == by_definition(texts, items, 10)


def test_empty_tables_and_missing_ids(spark):
    docs, items = frame(spark, ["one two", "one"]), as_items(spark, ["one"])
    assert search_documents(docs.where("false"), items).count() == 0
    assert search_documents(docs, items.where("false")).count() == 0
    nameless = spark.createDataFrame([(None, "one"), (2**60 + 1, "one"), (3, "two")], "doc_id long, text string")
    assert [r.doc_id for r in search_documents(nameless, items).collect()] == [2**60 + 1]


def test_blocks_spare_documents():
    """Most documents of a shard are never scored once ten good ones are known."""
    rng = np.random.default_rng(4)
    own = [" ".join(f"w{w}" for w in rng.integers(40 * (i % 20), 40 * (i % 20) + 40, 30)) + " the of" for i in range(2000)]
    queries = lexical_search.Queries([own[5]])
    rows = lexical_search.count_words(own, queries.words).assign(doc_id=range(2000))
    weights = np.where(queries.words == lexical_search.Queries(["the"]).words[0], 1, 5000)
    shard, best = lexical_search.Shard(rows, queries, weights, 2000, 64000), lexical_search.Best(10, 0)
    assert lexical_search.search_shard(shard, *queries.items[0], best) < 200
    assert best.ids[0] == 5
