"""Find the documents that match a text best by its words, with posting lists cut into blocks.

Documents are dealt into shards. A shard groups its documents by similarity, and
cuts the posting list of each query word along these groups into small blocks. A
block's summary has, for every word, the most that any of its documents gains
from it, so the summed summary bounds what a query can score in the block. Only
blocks whose bound reaches the query's tenth-best score so far are opened, and
their documents are scored exactly; nothing is left out that could be in the result.

Words that cannot lift a document into the result without rarer ones need no
blocks: their gains together stay below that score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.hashing import word_hashes
from mercato.llm.text import in_slices, read_table, stored
from mercato.session import ship_python_code

#: ASCII but digits and letters separates words.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Documents in a block of a posting list, and in a similarity group on average.
BLOCK, GROUP = 32, 64
#: Numbers that a shard's table of documents and words holds, and that its summaries do.
CELLS = 2**23


class Queries:
    """The distinct words of some texts, and each text's words (as places in `words`) with their repeats.

    `partners` has for each word the sorted words of all texts that hold it.
    """

    def __init__(self, texts: list[str]):
        hashes, counts = word_hashes(texts, BREAKS)
        self.words, places = np.unique(hashes, return_inverse=True)
        self.items = [np.unique(part, return_counts=True) for part in np.split(places, np.cumsum(counts)[:-1])]
        together = [[] for _ in self.words]
        for own, _ in self.items:
            for word in own:
                together[word].append(own)
        self.partners = [np.unique(np.concatenate(own)) for own in together]


def count_words(texts: list[str], words: np.ndarray) -> pd.DataFrame:
    """For each text how many words it has, and which of the sorted `words` it holds how often."""
    hashes, n = word_hashes(texts, BREAKS)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    hit = words[at] == hashes
    owner = np.repeat(np.arange(len(texts)), n)[hit]
    found, times = np.unique(owner * len(words) + at[hit], return_counts=True)
    cuts = np.searchsorted(found, np.arange(1, len(texts)) * len(words))
    as_bytes = lambda values: [part.tobytes() for part in np.split(values.astype(np.int32), cuts)]
    return pd.DataFrame({"n": n, "places": as_bytes(found % len(words)), "times": as_bytes(times)})


class Shard:
    """Documents with what they gain from each word, and blocks of the words' posting lists, made when asked for."""

    def __init__(self, rows: pd.DataFrame, queries: Queries, weights: np.ndarray, documents: int, length: int):
        owner = np.repeat(np.arange(len(rows)), rows["places"].str.len() // 4)
        places, times = (np.frombuffer(b"".join(rows[c]), np.int32).astype(np.int64) for c in ("places", "times"))
        size = 25 + 75 * rows["n"].to_numpy(np.int64) * documents // max(length, 1)
        gains = weights[places] * (1_000_000_000 * times // (1000 * times + 8 * size[owner]))
        # Whole numbers, whose sums stay far below 2**53, so floating point keeps them exact.
        table = np.zeros((len(rows), len(weights)))
        table[owner, places] = gains
        group = self.similar(table)
        order = np.argsort(group, kind="stable")
        self.table, self.group, self.ids = table[order], group[order], rows["doc_id"].to_numpy(np.int64)[order]
        self.most, self.partners = table.max(0), queries.partners
        self.blocks, self.held = {}, 0

    @staticmethod
    def similar(table: np.ndarray) -> np.ndarray:
        """A group number for each document: the most similar of some evenly spaced documents, by cosine."""
        short = table.astype(np.float32)
        short /= np.maximum(np.sqrt(np.einsum("ij,ij->i", short, short)), 1)[:, None]
        return (short @ short[::GROUP].T).argmax(1)

    def posting(self, word: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word's documents, where their blocks begin, and the blocks' summaries over the word's partners."""
        if word not in self.blocks:
            docs = np.flatnonzero(self.table[:, word])
            new = np.diff(self.group[docs], prepend=-1) != 0
            first = np.maximum.accumulate(np.where(new, np.arange(len(docs)), 0))
            starts = np.flatnonzero((np.arange(len(docs)) - first) % BLOCK == 0)
            if self.held > CELLS:
                self.blocks, self.held = {}, 0
            self.blocks[word] = docs, starts, np.maximum.reduceat(self.table[np.ix_(docs, self.partners[word])], starts) if len(docs) else np.empty((0, len(self.partners[word])))
            self.held += self.blocks[word][2].size
        return self.blocks[word]


class Best:
    """The k best (score, document) of one query; equal scores by ascending document."""

    def __init__(self, k: int, floor: int):
        self.k, self.scores, self.ids, self.limit = k, np.empty(0), np.empty(0, np.int64), max(floor, 1)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.limit
        if good.any():
            scores, ids = np.concatenate((self.scores, scores[good])), np.concatenate((self.ids, ids[good]))
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.k:
                self.limit = max(self.limit, self.scores[-1])


def search_shard(shard: Shard, words: np.ndarray, times: np.ndarray, best: Best) -> int:
    """Add the shard's documents that belong to the query's best; returns how many were scored."""
    gain = shard.most[words] * times
    if gain.sum() < best.limit:
        return 0
    seen = np.zeros(len(shard.ids), bool)

    def score(docs: np.ndarray) -> None:
        docs = np.unique(docs[~seen[docs]])
        seen[docs] = True
        best.add(shard.table[np.ix_(docs, words)] @ times, shard.ids[docs])

    order = np.argsort(gain)
    if len(best.ids) < best.k:  # a first limit, from some documents with the strongest word
        score(np.flatnonzero(shard.table[:, words[order[-1]]])[: 4 * best.k])
    # Documents that only hold words before this place stay below the limit.
    bounds, members = [], []
    for word in words[order[np.cumsum(gain[order]) >= best.limit]]:
        docs, starts, summary = shard.posting(word)
        bounds.append(summary[:, np.searchsorted(shard.partners[word], words)] @ times)
        members += np.split(docs, starts[1:]) if len(docs) else []
    bounds = np.concatenate(bounds)
    ranked = np.argsort(-bounds)
    for at in range(0, len(ranked), BLOCK):
        some = [i for i in ranked[at : at + BLOCK] if bounds[i] >= best.limit]
        if not some:
            break
        score(np.concatenate([members[i] for i in some]))
    return int(seen.sum())


def search_index(index: DataFrame, queries: Queries, weights: np.ndarray, documents: int, length: int, k: int, floors: list[int]) -> DataFrame:
    """(item, doc_id, score) of the k best documents of each partition that reach the item's floor."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, size = [Best(k, floor) for floor in floors], max(CELLS // len(weights), 1)
        for batch in batches:
            for at in range(0, len(batch), size):
                shard = Shard(batch.iloc[at : at + size], queries, weights, documents, length)
                for (words, times), own in zip(queries.items, best):
                    if len(words):
                        search_shard(shard, words, times, own)
        found = [pd.DataFrame({"item": i, "doc_id": own.ids, "score": own.scores.astype(np.int64)}) for i, own in enumerate(best) if len(own.ids)]
        if found:
            yield pd.concat(found)

    return index.mapInPandas(search, "item int, doc_id long, score long")


def search_block(docs: DataFrame, items: list, k: int, sample: int) -> DataFrame:
    """The k best of `docs` (doc_id, named, text) for each of the items (item_id, text); only documents that are `named` are ranked."""
    queries = Queries([i.text for i in items])
    words = queries.words

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in in_slices(batches):
            yield count_words(part["text"].tolist(), words).assign(doc_id=part["doc_id"].to_numpy(), named=part["named"].to_numpy())

    def holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["places"]), np.int32), minlength=len(words))
        held = np.flatnonzero(total)
        yield pd.DataFrame({"place": held, "df": total[held]})

    index = stored(docs.mapInPandas(count, "doc_id long, named boolean, n long, places binary, times binary").where("n > 0"), "postings")
    documents, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One number for each word of the queries.
    held = {r.place: r.df for r in index.select("places").mapInPandas(holders, "place int, df long").groupBy("place").agg(F.sum("df").alias("df")).collect()}
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(words))], np.int64)
    search = lambda rows, floors: search_index(rows.where("named"), queries, weights, documents, length, k, floors)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    # The k-th best of some documents is a limit that the k-th best of all reaches too; it only saves work.
    some = search(index.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 + documents // sample)) == 0), [0] * len(items))
    floors = {r.item: r.score for r in some.withColumn("rank", rank).where(F.col("rank") == k).collect()}
    names = docs.sparkSession.createDataFrame([(i, x.item_id) for i, x in enumerate(items)], "item int, item_id long")
    found = search(index, [floors.get(i, 0) for i in range(len(items))]).withColumn("rank", rank).where(F.col("rank") <= k)
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", block_chars: int = 1_000_000, sample: int = 5000) -> DataFrame:
    """The `k` documents that score highest for each item: item_id, rank (from 1), doc_id and score.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, A-Z in lower case. A document gains from a word by how often
    it holds it, by its own length against the mean, and by how few documents hold
    the word; a word repeated in the item counts each time. All of this is computed
    in whole numbers. Equal scores are ranked by ascending doc_id; documents
    without a gain have no row.

    Items are searched in blocks of about `block_chars` characters, each of
    which reads the documents once. `sample` is about how many documents give a
    first idea of each item's best scores. Null and blank texts match nothing;
    repeated items count once, items that share an id but not a text are ranked
    apart; repeated documents are ranked one by one; ids are whole numbers, and
    documents without an id are left out of the ranks but not of the counts of
    words; other columns are ignored.
    """
    ship_python_code()
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(0)).alias("doc_id"), F.col(doc_id).isNotNull().alias("named"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    items = items.select(F.col(item_id).cast("long").alias("item_id"), F.coalesce(F.col(item_text), F.lit("")).alias("text")).distinct()
    out, block, size = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long"), [], 0
    for item in items.toLocalIterator():
        block.append(item)
        size += len(item.text)
        if size > block_chars:
            out, block, size = out.unionByName(search_block(rows, block, k, sample)), [], 0
    return out.unionByName(search_block(rows, block, k, sample)) if size else out


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents of the corpus that match each benchmark item best."""
    return search_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
