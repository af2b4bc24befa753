"""Katz backoff language model over words, trained and applied on Spark.

Good-Turing discounting moves probability from counted word pairs to unseen
ones; a context's backoff weight spreads exactly that mass over the words not
seen after it. Documents are dealt into blocks. Each block asks for the corpus
counts of its distinct words and pairs once, so a frequent word costs one entry
per block however often it occurs. Counts are held in shards by hash, contexts'
sums likewise; every sum is of whole numbers, and the discounts, which need the
whole corpus, enter only at the end.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.hashing import mix, word_hashes
from mercato.llm.text import read_table, stored
from mercato.session import ship_python_code

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
#: Counts up to this are discounted by Good-Turing.
LOW = 5
#: Share taken off higher counts, so that every context has something left for unseen words.
HIGH = 1e-3


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as differences, byte plane by byte plane, which compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Whole numbers, most of them small, compressed byte plane by byte plane.

    Spark then holds few bytes for each, also where it reads many rows at once.
    """
    return zlib.compress(np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def by_shard(keys: np.ndarray, shards: int):
    """Slices of the sorted keys for each shard that has any; shards are equal ranges of the hash."""
    cuts = np.searchsorted(keys, [np.uint64((i << 64) // shards) for i in range(1, shards)])
    for shard, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(keys)])):
        if b > a:
            yield shard, slice(a, b)


class BlockTokens:
    """Words, contexts and distinct keys of one block of documents.

    A document's tokens are its words and one end; `owner` is each token's document.
    """

    def __init__(self, texts: list[str], trained: np.ndarray):
        words, counts = word_hashes(texts)
        self.n_tokens = counts + 1
        ends = np.cumsum(self.n_tokens) - 1
        self.tokens = np.empty(len(words) + len(texts), np.uint64)
        is_word = np.ones(len(self.tokens), bool)
        is_word[ends] = False
        self.tokens[is_word], self.tokens[ends] = words, END
        before = np.concatenate(([START], self.tokens[:-1]))
        before[ends[:-1] + 1] = START
        self.owner = np.repeat(np.arange(len(texts)), self.n_tokens)
        self.trained = trained[self.owner]
        self.words, self.word_at = np.unique(self.tokens, return_inverse=True)
        with np.errstate(over="ignore"):
            pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + self.tokens)
        self.pairs, first, self.pair_at = np.unique(pairs, return_index=True, return_inverse=True)
        # Positions of each distinct pair's context and word among the distinct words; -1: start of text.
        self.pair_context = np.where(before[first] == START, -1, np.searchsorted(self.words, before[first]))
        self.pair_word = self.word_at[first]

    def keys(self, kind: str) -> tuple[np.ndarray, np.ndarray]:
        keys, at = (self.words, self.word_at) if kind == "word" else (self.pairs, self.pair_at)
        return keys, np.bincount(at[self.trained], minlength=len(keys))


def ask(block: pd.DataFrame, shards: int) -> pd.DataFrame:
    """A block's distinct words and pairs with their training counts, for each shard."""
    tokens = BlockTokens(block["text"].tolist(), ~block["held_out"].to_numpy(bool))
    out = []
    for kind in ("word", "pair"):
        keys, counts = tokens.keys(kind)
        out += [(kind, shard, int(block["block"].iloc[0]), pack(keys[s]), pack_numbers(counts[s])) for shard, s in by_shard(keys, shards)]
    return pd.DataFrame(out, columns=["kind", "shard", "block", "keys", "counts"])


def answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts of a shard's keys for every block that asked, doubled, plus one in the first block that trains on the key.

    The first row also has the shard's sum of counts, its number of counted keys and its counts of counts.
    """
    asked = asked.sort_values("block")
    keys = [unpack(x) for x in asked["keys"]]
    counts = np.concatenate([unpack_numbers(x) for x in asked["counts"]])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.int64)
    trained = np.flatnonzero(counts)
    _, first = np.unique(at[trained], return_index=True)
    owned = np.zeros(len(at), np.int64)
    owned[trained[first]] = 1
    replies = np.split(totals[at] * 2 + owned, np.cumsum([len(k) for k in keys])[:-1])
    of_counts = np.bincount(np.minimum(totals, LOW + 2), minlength=LOW + 3)
    summary = [int(totals.sum()), int((totals > 0).sum()), *of_counts[1 : LOW + 2].tolist()]
    return pd.DataFrame(
        {
            "kind": asked["kind"].to_numpy(), "shard": asked["shard"].to_numpy(), "block": asked["block"].to_numpy(),
            "reply": [pack_numbers(r) for r in replies],
            "summary": [summary if i == 0 else None for i in range(len(replies))],
        }
    )


def tally(groups: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """For each of n groups how many members have count 1, 2, ... LOW."""
    low = (counts > 0) & (counts <= LOW)
    return np.bincount(groups[low] * LOW + counts[low] - 1, minlength=n * LOW).reshape(n, LOW)


def measure(block: pd.DataFrame, replies: pd.DataFrame, shards: int) -> pd.DataFrame:
    """What the score of each document needs, and the block's part of every context's sums.

    Document rows carry numbers that become a score once discounts are known.
    Context rows carry, for the pairs this block counts for the corpus, how
    many have each low count, and the counts of their second words; of which of
    them the block wants the backoff weight; and which documents fall back from
    these, how often, which the block keeps for `add_up`.
    """
    tokens = BlockTokens(block["text"].tolist(), ~block["held_out"].to_numpy(bool))
    got = {}
    for kind in ("word", "pair"):
        rows = replies[replies["kind"] == kind].sort_values("shard")
        got[kind] = np.concatenate([unpack_numbers(r) for r in rows["reply"]])
    words, pairs, owned = got["word"] >> 1, got["pair"] >> 1, (got["pair"] & 1).astype(bool)
    n, owner = len(block), tokens.owner
    count, pair = words[tokens.word_at], pairs[tokens.pair_at]
    context = tokens.pair_context[tokens.pair_at]
    before = np.where(context < 0, -1, words[context])  # -1: the start, whose count is the number of training texts
    seen = pair > 0
    total = lambda values, where: np.bincount(owner[where], weights=values[where], minlength=n)
    log = lambda x: np.log10(np.maximum(x, 1))
    every = np.ones(len(owner), bool)
    numbers = np.column_stack(
        [
            tokens.n_tokens, total(count > 0, every), total(np.log10(count + 1.0), every),
            total(log(pair) - np.where(before > 0, log(before), 0), seen), total(before < 0, seen),
            total(log(count), ~seen), total(count > 0, ~seen), total(count == 0, ~seen),
        ]
    )
    low = np.hstack([tally(owner[seen], pair[seen], n), tally(owner[~seen], count[~seen], n)])
    first = block["block"].iloc[0]
    out = [pd.DataFrame({"block": first, "at": np.arange(n), "doc_id": block["doc_id"].to_numpy(), "held_out": block["held_out"].to_numpy(), "numbers": list(numbers), "low": list(low)})]

    # Contexts: distinct words, and the start in front of them.
    names = np.concatenate(([START], tokens.words))
    mine, size = np.flatnonzero(owned), len(names)
    of, second = tokens.pair_context[mine] + 1, words[tokens.pair_word[mine]]
    sums = np.column_stack([np.bincount(of, weights=pairs[mine], minlength=size), np.bincount(of, weights=second, minlength=size), tally(of, pairs[mine], size), tally(of, second, size)]).astype(np.int64)
    fall = np.flatnonzero(~seen & (before != 0))
    wanted, times = np.unique(np.column_stack([context[fall] + 1, owner[fall]]), axis=0, return_counts=True) if len(fall) else (np.empty((0, 2), np.int64), np.empty(0, np.int64))
    used = np.zeros(size, bool)
    used[of] = used[wanted[:, 0]] = True
    keep = np.flatnonzero(used)
    order = keep[np.argsort(names[keep])]
    place = np.empty(size, np.int64)
    place[order] = np.arange(len(order))
    rows = []
    at = place[wanted[:, 0]]
    by_place = np.argsort(at, kind="stable")
    at, wanted, times = at[by_place], wanted[by_place], times[by_place]
    for shard, s in by_shard(names[order], shards):
        a, b = np.searchsorted(at, [s.start, s.stop])
        places, which = np.unique(at[a:b] - s.start, return_inverse=True)
        need = np.column_stack([which, wanted[a:b, 1], times[a:b]])
        rows.append((first, shard, pack(names[order][s]), pack_numbers(sums[order][s].T.ravel()), *((pack_numbers(places), pack_numbers(need.ravel())) if b > a else (None, None))))
    out.append(pd.DataFrame(rows, columns=["block", "shard", "keys", "sums", "wanted", "falls"]))
    # Objects, as missing whole numbers would turn the others into floats.
    both = pd.concat([x.astype(object) for x in out], ignore_index=True)[["doc_id", "block", "at", "held_out", "numbers", "low", "shard", "keys", "sums", "wanted", "falls"]]
    return both.where(both.notna(), None)


def discounts(of_counts: list[int]) -> np.ndarray:
    """Katz's factors for counts 1 to LOW from the numbers of keys with counts 1 to LOW + 1.

    Where Good-Turing gives no factor between 0 and 1, as in small samples, half a count is taken off.
    """
    n = np.array(of_counts, float)
    r = np.arange(1, LOW + 1)
    fixed = (r - 0.5) / r
    if (n <= 0).any():
        return fixed
    cut = (LOW + 1) * n[LOW] / n[0]
    factors = ((r + 1) * n[1:] / (r * n[:-1]) - cut) / (1 - cut) if cut < 1 else fixed
    return np.where((factors > 0) & (factors < 1), factors, fixed)


def fall_back(parts: pd.DataFrame, total: int, pair_factors: np.ndarray, word_factors: np.ndarray) -> pd.DataFrame:
    """Log backoff weights of a shard's contexts for the blocks that want them, each context once a block."""
    keys = [unpack(k) for k in parts["keys"]]
    sums = np.concatenate([unpack_numbers(s).reshape(2 + 2 * LOW, -1) for s in parts["sums"]], axis=1)
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    whole = np.array([np.bincount(at, weights=s, minlength=len(distinct)) for s in sums])
    counts = np.arange(1, LOW + 1)[:, None]

    def taken_off(all_counts: np.ndarray, low: np.ndarray, factors: np.ndarray) -> np.ndarray:
        low = low * counts
        return (low * (1 - factors[:, None])).sum(0) + HIGH * (all_counts - low.sum(0))

    left = taken_off(whole[0], whole[2 : 2 + LOW], pair_factors) / np.maximum(whole[0], 1)
    unseen = 1 - (whole[1] - taken_off(whole[1], whole[2 + LOW :], word_factors)) / total
    weight = np.where(whole[0] > 0, np.log10(np.maximum(left, 1e-12)) - np.log10(np.maximum(unseen, 1e-12)), 0)
    out, offset = [], 0
    for block, shard, k, wanted in zip(parts["block"], parts["shard"], keys, parts["wanted"]):
        if wanted is not None:
            out.append((block, shard, weight[at[offset + unpack_numbers(wanted)]].tobytes()))
        offset += len(k)
    return pd.DataFrame(out, columns=["block", "shard", "weights"])


def add_up(falls: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
    """The sum of log backoff weights of each document of a block that falls back, from all shards."""
    both = falls.merge(weights[["shard", "weights"]], on="shard")
    need = [unpack_numbers(x).reshape(-1, 3) for x in both["falls"]]
    parts = [np.frombuffer(w)[n[:, 0]] * n[:, 2] for w, n in zip(both["weights"], need)]
    docs, where = np.unique(np.concatenate([n[:, 1] for n in need]), return_inverse=True)
    return pd.DataFrame({"block": falls["block"].iloc[0], "at": docs, "weight": np.bincount(where, weights=np.concatenate(parts))})


ASKED = "kind string, shard int, block long, keys binary, counts binary"
ANSWERED = "kind string, shard int, block long, reply binary, summary array<long>"
MEASURED = "block long, at long, held_out boolean, numbers array<double>, low array<long>, shard int, keys binary, sums binary, wanted binary, falls binary"


def katz_scores(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", block_chars: int = 4_000_000, shard_chars: int = 12_000_000) -> DataFrame:
    """Score every text by a word-pair model learned from the rows where `held_out` is not true.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one smoothed single words) and score (log10
    probability under the Katz model). A text's tokens are its words in ASCII
    lower case and one end. The mass that discounting takes off single words
    is the probability of any unknown word.

    Null texts count as empty, a null `held_out` as false; repeated rows are
    trained on as often as they occur; other columns are ignored. Without
    training rows every word is unknown and scores are based on one count.

    A task holds one block of about `block_chars` characters, or the counts of
    one shard; there is a shard for every `shard_chars` characters of the corpus.
    """
    ship_python_code()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chars, trained = rows.agg(F.sum(F.length("text") + 1), F.count_if(~F.col("held_out"))).first()
    blocks, shards = 1 + (chars or 0) // block_chars, 1 + (chars or 0) // shard_chars
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    order = ["text", "doc_id"]  # the same in both passes over a block

    def ask_block(block: pd.DataFrame) -> pd.DataFrame:
        return ask(block.sort_values(order), shards)

    def measure_block(block: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        return measure(block.sort_values(order), replies, shards)

    answers = stored(rows.groupBy("block").applyInPandas(ask_block, ASKED).groupBy("kind", "shard").applyInPandas(answer, ANSWERED), "katz-counts")
    sums = {r.kind: list(r)[1:] for r in answers.groupBy("kind").agg(*(F.sum(F.col("summary")[i]) for i in range(LOW + 3))).collect()}
    total, distinct, *of_words = sums.get("word", [0] * (LOW + 3))
    pair_factors, word_factors = discounts(sums.get("pair", [0] * (LOW + 3))[2:]), discounts(of_words)
    total = max(total, 1)

    kind = docs.schema[doc_id].dataType.simpleString()
    measured = stored(
        rows.groupBy("block").cogroup(answers.select("kind", "shard", "block", "reply").groupBy("block")).applyInPandas(measure_block, f"doc_id {kind}, {MEASURED}"), "katz-measures"
    )
    weights = (
        measured.where("shard IS NOT NULL").select("shard", "block", "keys", "sums", "wanted").groupBy("shard")
        .applyInPandas(lambda parts: fall_back(parts, total, pair_factors, word_factors), "block long, shard int, weights binary")
    )
    fallen_back = measured.where("falls IS NOT NULL").select("block", "shard", "falls").groupBy("block").cogroup(weights.groupBy("block")).applyInPandas(add_up, "block long, at long, weight double")
    n_tokens, n_known, log_counts, log_pairs, from_start, log_fallen, fallen, unknown = (F.col("numbers")[i] for i in range(8))
    n_low = lambda start: sum(F.col("low")[start + i] for i in range(LOW))
    by_low = lambda start, factors: sum(F.col("low")[start + i] * math.log10(f) for i, f in enumerate(factors))
    unseen_word = 1 - (total - _taken_off(total, of_words, word_factors)) / total
    score = (
        log_pairs - from_start * math.log10(max(trained, 1)) + by_low(0, pair_factors) + (n_tokens - fallen - unknown - n_low(0)) * math.log10(1 - HIGH)
        + log_fallen - fallen * math.log10(total) + by_low(LOW, word_factors) + (fallen - n_low(LOW)) * math.log10(1 - HIGH)
        + unknown * math.log10(unseen_word) + F.coalesce("weight", F.lit(0.0))
    )
    return measured.where("at IS NOT NULL").join(fallen_back, ["block", "at"], "left").select(
        "doc_id",
        "held_out",
        n_tokens.cast("long").alias("n_tokens"),
        n_known.cast("long").alias("n_known"),
        F.lit(sums.get("word", [0])[0]).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * math.log10(total + distinct + 1)).alias("base_score"),
        score.alias("score"),
    )


def _taken_off(total: int, of_counts: list[int], factors: np.ndarray) -> float:
    """What discounting takes off all counts together; half a count if that is nothing."""
    low = np.array(of_counts[:LOW], float) * np.arange(1, LOW + 1)
    return float((low * (1 - factors)).sum() + HIGH * (total - low.sum())) or 0.5


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents, chosen by id, is held out from training."""
    return katz_scores(read_table(spark, sf_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
