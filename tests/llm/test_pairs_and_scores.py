import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from corpus import LOWER, frame, made_up, words
from pyspark.sql import functions as F
from mercato.llm.katz import HIGH, LOW, add_up, answer, ask, discounts, fall_back, katz_scores, measure


def gram_set(text, width):
    w = words((text or "").translate(LOWER))
    return {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())


def brute_components(texts, width, percent):
    sets, name = [gram_set(t, width) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and name[i] != name[j] and 100 * len(a & b) >= percent * len(a | b):
                    name[i] = name[j] = min(name[i], name[j])
                    changed = True
    return {i: (len(s), name[i]) for i, s in enumerate(sets)}


def katz_by_definition(texts, held_out):
    """Log10 scores from plain dictionaries, word by word."""
    tokens = [words((t or "").translate(LOWER)) + [None] for t in texts]
    pairs, singles, contexts = Counter(), Counter(), Counter()
    for t, out in zip(tokens, held_out):
        if not out:
            before = ["^", *t[:-1]]
            pairs.update(zip(before, t)), singles.update(t), contexts.update(before)
    of = lambda counts: [sum(v == k for v in counts.values()) for k in range(1, LOW + 2)]
    factor = lambda factors: lambda n: factors[n - 1] if n <= LOW else 1 - HIGH
    by_pair, by_word, total = factor(discounts(of(pairs))), factor(discounts(of(singles))), sum(singles.values())
    single = {w: by_word(n) * n / total for w, n in singles.items()}
    unknown, seen = 1 - sum(single.values()), {}
    for (a, b), n in pairs.items():
        seen.setdefault(a, {})[b] = by_pair(n) * n / contexts[a]

    def p(a, b):
        if a in seen and b in seen[a]:
            return seen[a][b]
        weight = (1 - sum(seen[a].values())) / (1 - sum(single[w] for w in seen[a])) if a in seen else 1
        return weight * single.get(b, unknown)

    for context in list(seen)[:5]:  # probabilities of all words and the unknown one sum to 1
        assert math.isclose(sum(p(context, w) for w in [*singles, "?unknown"]), 1)
    return [sum(math.log10(p(a, b)) for a, b in zip(["^", *t[:-1]], t)) for t in tokens], singles, tokens


def test_katz_scores_follow_the_definition(spark):
    texts = made_up(40)
    out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    scores, singles, tokens = katz_by_definition(texts, out)
    rows = katz_scores(frame(spark, texts), F.crc32(F.col("doc_id").cast("string")) % 7 == 2, block_chars=3000, shard_chars=7000).collect()
    assert len(rows) == len(texts)
    n, v = sum(singles.values()), len(singles)
    for r in rows:
        t = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[r.doc_id], len(t), sum(w in singles for w in t), n)
        assert np.isclose(r.base_score, sum(math.log10((singles[w] + 1) / (n + v + 1)) for w in t))
        assert np.isclose(r.score, scores[r.doc_id])


def test_shards_answer_a_block_at_once():
    """More shards must not mean more rows for each document."""
    shards, texts = 16, [t for t in made_up(80) if t]
    block = pd.DataFrame({"doc_id": range(len(texts)), "text": texts, "held_out": [i % 2 == 0 for i in range(len(texts))], "block": 0})
    answers = pd.concat([answer(x) for _, x in ask(block, shards).groupby(["kind", "shard"])])
    parts = measure(block, answers, shards)
    parts = parts[parts["shard"].notna()]
    rows = [fall_back(x, 1000, discounts([0] * 6), discounts([0] * 6)) for _, x in parts.groupby("shard")]
    assert 1 < sum(map(len, rows)) <= shards
    documents = add_up(parts[parts["falls"].notna()], pd.concat(rows))
    assert documents["at"].is_unique and shards < len(documents) <= len(texts)
