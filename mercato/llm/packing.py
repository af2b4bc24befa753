"""Pack tokenised documents into fixed-length sequences with little padding.

Documents are cut into full sequences and one shorter rest. Which rests share a
sequence is a cutting-stock problem: a linear program over patterns (how many
rests of each length class fill one sequence) is solved by column generation,
where a knapsack over the current prices proposes the next pattern. The program
sees only the histogram of length classes, so its size does not depend on the
corpus; its patterns are then dealt out to the ranked rests by Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.byte_pairs import load_vocabulary
from mercato.llm.text import default_tokenizer, in_slices, read_table, stored
from mercato.session import ship_python_code

END_ID = 0


def cut_documents(batches: Iterator[pd.DataFrame], vocabulary: str, length: int, grain: int) -> Iterator[pd.DataFrame]:
    """Rows for the pieces of each document.

    `part` and `number` tell a partition's pieces apart; rests have a length
    `bin` and are numbered within it, full pieces have bin 0.
    """
    from pyspark import TaskContext

    encode, part = load_vocabulary(vocabulary, special=False).encode_whole, TaskContext.get().partitionId()
    used = np.zeros(length // grain + 2, np.int64)
    for batch in in_slices(batches):
        out = []
        for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
            ids = np.append(encode(text), np.array([END_ID], "<u4"))
            for start in range(0, len(ids), length):
                piece = ids[start : start + length]
                group = -(-len(piece) // grain) if len(piece) < length else 0
                out.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), part, group, int(used[group])))
                used[group] += 1
        yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "bin", "number"])


def best_pattern(prices: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable set of lengths 1, 2, ... that fits, by dynamic programming over the capacity."""
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        sizes = np.arange(1, min(room, len(prices)) + 1)
        worth = value[room - sizes] + prices[sizes - 1]
        k = int(worth.argmax())
        if worth[k] > value[room - 1]:
            value[room], last[room] = worth[k], k + 1
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(len(prices), int), capacity
    while room:
        if last[room]:
            pattern[last[room] - 1] += 1
            room -= last[room]
        else:
            room -= 1
    return pattern


def solve_patterns(demand: np.ndarray, capacity: int, rounds: int = 2000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that all `demand[i]` pieces of length i + 1 are placed.

    The linear program starts from one pattern per length and improves by
    simplex steps until no pattern is worth more than one sequence. Amounts are
    rounded down; the few pieces left go largest first into the fullest
    sequence with room.
    """
    m = len(demand)
    columns = np.diag(capacity // np.arange(1, m + 1)).astype(float)
    inverse, amounts = np.diag(1 / np.diag(columns)), demand / np.diag(columns)
    for _ in range(rounds):
        prices = inverse.sum(0)
        pattern = best_pattern(np.maximum(prices, 0), capacity)
        if pattern @ prices <= 1 + 1e-7:
            break
        direction = inverse @ pattern
        ratio = np.where(direction > 1e-9, np.maximum(amounts, 0) / np.where(direction > 1e-9, direction, 1), np.inf)
        leaving = int(ratio.argmin())
        step = ratio[leaving]
        amounts -= step * direction
        amounts[leaving] = step
        columns[:, leaving] = pattern
        pivot = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot)
        inverse[leaving] = pivot
    chosen, left = [], demand.astype(int).copy()
    for j in np.argsort(-amounts):
        pattern = columns[:, j].astype(int)
        times = min(int(amounts[j] + 1e-6), *(left[pattern > 0] // pattern[pattern > 0]).tolist())
        if times > 0:
            chosen.append((pattern, times))
            left -= times * pattern
    room, extra = np.empty(0, int), []
    for size in range(m, 0, -1):
        for _ in range(left[size - 1]):
            fits = np.flatnonzero(room >= size)
            if not len(fits):
                room, fits = np.append(room, capacity), np.array([len(room)])
                extra.append(np.zeros(m, int))
            at = fits[room[fits].argmin()]
            room[at] -= size
            extra[at][size - 1] += 1
    return chosen + [(pattern, 1) for pattern in extra]


def deal_out(patterns: list[tuple[np.ndarray, int]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length class where runs of ranked pieces begin and the first sequence of each run.

    A pattern used t times takes t pieces in a row for each of its places, one per sequence.
    """
    runs: dict[int, list[tuple[int, int]]] = {}
    placed, sequence = {}, 0
    for pattern, times in patterns:
        for i in np.flatnonzero(pattern).tolist():
            for _ in range(pattern[i]):
                runs.setdefault(i + 1, []).append((placed.get(i, 0), sequence))
                placed[i] = placed.get(i, 0) + times
        sequence += times
    return {size: tuple(np.array(x, np.int64) for x in zip(*r)) for size, r in runs.items()}


def pack_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", length: int = 1024, grain: int = 8) -> DataFrame:
    """Cut and pack all documents; one row per piece.

    `vocabulary` is the path of a file of the tokenizers library with a byte-level
    BPE vocabulary, which every executor can read. A document's tokens are those of its text and one `END_ID`. Returns
    doc_id, start (tokens of the document before the piece), length, ids_crc32
    (of its ids as little-endian 32-bit numbers), doc_tokens, sequence_id and
    offset, gapless from 0 in every sequence. Lengths are classed in steps of
    `grain` tokens for the packing only.

    Null texts count as empty and yield one piece with the end token. Repeated
    rows and null ids are packed like any others; other columns are ignored.
    """
    ship_python_code()
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, part int, bin int, number long"
    pieces = stored(rows.mapInPandas(lambda it: cut_documents(it, vocabulary, length, grain), schema), "pieces")

    counts = pieces.where("bin > 0").groupBy("bin", "part").count()
    before = Window.partitionBy("bin").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.where("bin > 0").join(counts.select("bin", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")), ["bin", "part"])
    demand = np.zeros(length // grain, np.int64)
    for size, n in counts.groupBy("bin").agg(F.sum("count")).collect():
        demand[size - 1] = n
    runs = deal_out(solve_patterns(demand, length // grain))

    @F.pandas_udf("long")
    def sequence(size: pd.Series, rank: pd.Series) -> pd.Series:
        out = pd.Series(0, index=size.index, dtype="int64")
        for own, ranks_of in rank.groupby(size):
            starts, first = runs[own]
            run = np.searchsorted(starts, ranks_of.to_numpy(), side="right") - 1
            out[ranks_of.index] = first[run] + ranks_of.to_numpy() - starts[run]
        return out

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "bin", "rank").rowsBetween(Window.unboundedPreceding, -1)
    packed = ranked.withColumn("rank", F.col("before") + F.col("number")).withColumn("sequence_id", sequence("bin", "rank")).withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    # Full pieces are sequences of their own, numbered apart from the packed ones.
    full = pieces.where("bin = 0").withColumn("sequence_id", F.shiftleft(F.col("part").cast("long") + 1, 40) + F.col("number")).withColumn("offset", F.lit(0).cast("long"))
    return full.select(columns).unionByName(packed.select(columns))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents of the corpus packed into sequences of 1024 tokens; the vocabulary lies in TOKENIZER_DIR."""
    return pack_documents(read_table(spark, sf_dir, "documents"), default_tokenizer("byte_bpe_50k.json"))
