"""Score documents for toxicity with boosted trees over a few dense features.

Words that mark toxic texts are learned from labelled documents as word
beginnings, so inflected forms and every language with labels are covered. The
features are how dense such words are, how close they stand to words that
address the reader, and rates of capitals, punctuation and disguised spelling.
An isotonic fit turns the trees' output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.text import read_table, stored
from mercato.session import ship_python_code

#: Digits and signs that stand in for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Words that address the reader.
ADDRESS = "you your yours u ur tu te ti toi vous votre vos usted ustedes vosotros du dich dir dein deine ihr euch".split()
#: Lengths in bytes of the word beginnings that are learned.
STEMS = (4, 5, 6)

_FOLD = np.zeros(256, np.uint8)
_FOLD[ord("a") : ord("z") + 1] = range(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)
_FOLD[128:] = range(128, 256)
for _sign, _letter in DISGUISES.items():
    _FOLD[ord(_sign)] = ord(_letter)
_DISGUISED = np.isin(np.arange(256), [ord(x) for x in DISGUISES])
_CAPITAL = np.isin(np.arange(256), range(65, 91))
_LETTER = (_FOLD > 0) & ~_DISGUISED
_MARK = np.isin(np.arange(256), [ord(x) for x in "!?"])
_SIGN = np.isin(np.arange(256), [ord(x) for x in "#*$%&|<>~^=_"])


def stem(word: str, length: int = 8) -> int:
    """The first bytes of a word as one number."""
    return int.from_bytes(word.encode()[:length], "little")


def word_starts(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's bytes, and for each word its first eight bytes in plain spelling and whether it mixes letters with other signs."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    plain = np.concatenate((_FOLD[data], np.zeros(8, np.uint8)))
    edges = np.flatnonzero(np.diff((plain > 0).view(np.int8), prepend=0))
    starts, ends = edges[::2], edges[1::2]
    heads, inside = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for k in range(8):
        inside &= starts + k < ends
        heads |= np.where(inside, plain[np.minimum(starts + k, len(plain) - 1)], 0).astype(np.uint64) << np.uint64(8 * k)
    odd, letters = np.concatenate(([0], np.cumsum(_DISGUISED[data]))), np.concatenate(([0], np.cumsum(_LETTER[data])))
    return data, heads, (odd[ends] > odd[starts]) & (letters[ends] > letters[starts])


def features(text: str, lexicon: np.ndarray) -> np.ndarray:
    """The dense features of one text; all are 0 for an empty one."""
    data, heads, mixed = word_starts(text)
    if not len(heads):
        return np.zeros(9)
    hit = np.zeros(len(heads), bool)
    for length in STEMS:
        hit |= np.isin(heads & np.uint64((1 << 8 * length) - 1), lexicon)
    at, near = np.flatnonzero(hit), 0
    if len(at):
        address = np.flatnonzero(np.isin(heads, np.array([stem(w) for w in ADDRESS], np.uint64)))
        near = int((np.searchsorted(address, at + 5, side="right") > np.searchsorted(address, at - 5)).sum())
    n, chars, letters = len(heads), len(data), max(int(_LETTER[data].sum()), 1)
    return np.array([len(at) / n, np.log1p(len(at)), near / n, (hit & mixed).sum() / n, mixed.sum() / n, _CAPITAL[data].sum() / letters, _MARK[data].sum() / chars, _SIGN[data].sum() / chars, np.log1p(n)])


def learn_lexicon(rows: DataFrame, min_ratio: float = 20, min_docs: int = 3, size: int = 300) -> np.ndarray:
    """Word beginnings that occur in at least `min_ratio` times as large a share of toxic texts (column label) as of others.

    At most `size` are kept, those in most toxic texts first.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [np.unique(np.concatenate([heads & np.uint64((1 << 8 * k) - 1) for k in STEMS])) for _, heads, _ in map(word_starts, batch["text"])]
            labels = np.repeat(batch["label"].to_numpy(float), [len(k) for k in keys])
            stems, at = np.unique(np.concatenate(keys), return_inverse=True)
            yield pd.DataFrame({"stem": stems.view(np.int64), "toxic": np.bincount(at, weights=labels), "other": np.bincount(at, weights=1 - labels)})

    toxic, other = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.coalesce(F.sum(1 - F.col("label")), F.lit(0.0))).first()
    sums = rows.select("text", "label").mapInPandas(count, "stem long, toxic double, other double").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    ratio = (F.col("toxic") / max(toxic, 1)) / ((F.col("other") + 0.5) / max(other, 1))
    found = sums.where((F.col("toxic") >= min_docs) & (ratio >= min_ratio)).orderBy(F.desc("toxic"), "stem").limit(size)
    return np.array([r.stem for r in found.collect()], np.int64).view(np.uint64)


def with_toxicity(docs: DataFrame, labels: DataFrame, score: str = "toxicity", usable: Column | None = None, doc_id: str = "doc_id", text: str = "text", max_labels: int = 20_000, trees: int = 12) -> DataFrame:
    """The rows of `docs` with a probability from 0 to 1 in column `score`, which replaces one of that name.

    Trained on documents with a row in `labels` (doc_id, toxic) for which
    `usable`, a condition on doc_id, holds; of these at most `max_labels`,
    chosen by a hash of the id. Half of them teach the lexicon and the
    calibration, the others the trees. Without both kinds of label every score
    is the share of toxic ones (0 if there are none).

    Null and empty texts get a score like any other; null ids and null labels
    are not trained on; an id with several labels counts as toxic if one says so.
    """
    ship_python_code()
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    known = known.where(usable) if usable is not None else known
    chosen = known.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = stored(texts.join(F.broadcast(chosen), "doc_id").withColumn("half", F.xxhash64("doc_id", F.lit(1)) % 2 == 0), "labelled")
    share, kinds = rows.agg(F.avg("label"), F.count_distinct("half", "label")).first()
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != score)).alias("row"), F.col(text).alias("text"))
    if kinds < 4:
        return row.select("row.*", F.lit(float(share or 0)).alias(score))
    lexicon = learn_lexicon(rows.where("half"))

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([features(x, lexicon) for x in texts])

    def measured(frame: DataFrame) -> DataFrame:
        return frame.withColumn("features", array_to_vector(measure(F.coalesce("text", F.lit("")))))

    model = GBTClassifier(maxIter=trees, maxDepth=3, maxBins=64, stepSize=0.3, seed=1).fit(stored(measured(rows.where("NOT half")).select("label", "features"), "features"))
    raw = lambda frame: model.transform(measured(frame)).withColumn("raw", vector_to_array("probability")[1])
    curve = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(raw(rows.where("half")).select("label", "raw"))
    return curve.transform(raw(row)).select("row.*", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias(score))


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.3, **options) -> DataFrame:
    """The documents whose toxicity lies below `limit`."""
    return with_toxicity(docs, labels, "_toxicity", **options).where(F.col("_toxicity") < limit).drop("_toxicity")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of the ids are held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = with_toxicity(read_table(spark, sf_dir, "documents").select("doc_id", "text"), read_table(spark, sf_dir, "labels"), "score", ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
