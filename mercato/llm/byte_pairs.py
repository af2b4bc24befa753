"""Encode texts with a byte-level BPE vocabulary, long ones in parts that are joined exactly, and decode them.

The vocabulary's pattern splits a text before merging, so a text can be cut
wherever the pattern always splits. A stretch that it never splits, such as a
very long word, is cut in halves until they are short. All parts are encoded in
parallel. Where a stretch was cut, the tokens next to the join are encoded
again, in a window that grows until its first token is that of the left side and its
last token that of the right side. A sequence of tokens is what merging gives if this
holds for each two neighbours, so tokens beyond the window need no second look.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.text import default_tokenizer, document_key, in_slices, read_table
from mercato.session import ship_python_code

#: How a byte-level BPE vocabulary splits text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = regex.compile(PIECES)
#: A blank that follows another character always begins a piece.
SURE_CUT = regex.compile(r"(?<=\S)(?=\s)")


class BytePairs:
    """Encoder and decoder for a vocabulary file of the tokenizers library.

    Unless `special`, names of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, special: bool = True):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # In the file, bytes that are no printable characters are written as the characters from 256 on.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        names = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in names}
        names = names if special else {}
        self.encoding = tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens=names)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text."""
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4")

    def merge(self, data: bytes) -> np.ndarray:
        """Ids of bytes that are not split before merging."""
        return np.array(self.encoding._encode_single_piece(data), "<u4")

    def bytes_of(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist())

    def decode(self, ids: np.ndarray) -> str:
        return self.bytes_of(ids).decode("utf-8", "replace")

    def join(self, left: np.ndarray, right: np.ndarray, window: int = 4) -> np.ndarray:
        """Ids of a stretch from those of its two parts."""
        while True:
            a, b = left[-window:], right[:window]
            both = self.merge(self.bytes_of(np.concatenate((a, b))))
            # At the outer ends of the stretch there is nothing to agree with.
            fits = (len(a) == len(left) or both[0] == a[0]) and (len(b) == len(right) or both[-1] == b[-1])
            if fits:
                return np.concatenate((left[: len(left) - len(a)], both, right[len(b) :]))
            window *= 2

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """Ids of a stretch from those of its parts, neighbours first."""
        while len(parts) > 1:
            parts = [self.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]

    def cut(self, text: str, size: int) -> Iterator[tuple[int, str]]:
        """Parts of about `size` characters as (stretch, part); parts of one long unsplit stretch share its number, others have -1."""
        stretches = 0
        for segment in self.special.split(text) if self.special else [text]:
            if segment in self.encoding.special_tokens_set:
                yield -1, segment
                continue
            at = 0
            while len(segment) - at > size:
                found = SURE_CUT.search(segment, at + size // 2, at + size)
                if found:
                    yield -1, segment[at : found.start()]
                    at = found.start()
                    continue
                # No blank in reach: end with the last whole piece, or cut up a piece that is too long itself.
                end = at
                for piece in PIECE.finditer(segment, at):
                    if piece.end() > at + size:
                        break
                    end = piece.end()
                if end > at:
                    yield -1, segment[at:end]
                else:
                    end = piece.end()
                    yield from ((stretches, part) for part in halves(segment[at:end], size))
                    stretches += 1
                at = end
            if at < len(segment):
                yield -1, segment[at:]


    def assemble(self, stretches: np.ndarray, ids: list[np.ndarray]) -> np.ndarray:
        """Ids of a text from those of its parts, in the order of `cut`."""
        starts = np.flatnonzero((stretches < 0) | (np.diff(stretches, prepend=-2) != 0)).tolist()
        return np.concatenate([self.join_all(ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])])

    def encode_part(self, stretch: int, part: str) -> np.ndarray:
        return self.encode(part) if stretch < 0 else self.merge(part.encode())

    def encode_whole(self, text: str, size: int = 50_000) -> np.ndarray:
        """Ids of a text of any length, all in this task."""
        if len(text) <= size:
            return self.encode(text)
        stretches, parts = zip(*self.cut(text, size))
        return self.assemble(np.array(stretches), list(map(self.encode_part, stretches, parts)))


def halves(text: str, size: int) -> Iterator[str]:
    """The text cut in two again and again until no part is longer than `size`."""
    if len(text) <= size:
        yield text
    else:
        yield from halves(text[: len(text) // 2], size)
        yield from halves(text[len(text) // 2 :], size)


@lru_cache(maxsize=2)
def load_vocabulary(path: str, special: bool = True) -> BytePairs:
    return BytePairs(path, special)


def encode_texts(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", part_chars: int = 50_000, with_text: bool = False) -> DataFrame:
    """One row per document: doc_id and `ids`, its tokens as little-endian 32-bit numbers.

    `vocabulary` is the path of a file of the tokenizers library with a
    byte-level BPE vocabulary, which every executor can read. Texts of more than
    `part_chars` characters are encoded in parts of that size, which Spark deals out
    anew, so no task has to encode a very long text alone. Names of special
    tokens in a text are encoded as these tokens. `with_text` adds column `text`,
    what the tokens decode to. Null texts count as empty and
    have no tokens; repeated rows each get their row; other columns are ignored.
    """
    ship_python_code()
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    is_long = F.length("text") > part_chars

    def described(doc_ids: pd.Series, ids: list[np.ndarray]) -> pd.DataFrame:
        out = pd.DataFrame({"doc_id": doc_ids.astype(object), "ids": [x.tobytes() for x in ids]})
        return out.assign(text=list(map(load_vocabulary(vocabulary).decode, ids))) if with_text else out

    def encode_short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_vocabulary(vocabulary).encode
        for part in in_slices(batches, chars=1_000_000):
            yield described(part["doc_id"], [encode(x) for x in part["text"]])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = load_vocabulary(vocabulary)
        for batch in batches:
            for doc_id, key, value in zip(batch["doc_id"].astype(object), batch["key"], batch["text"]):
                stretches, parts = zip(*own.cut(value, part_chars))
                yield pd.DataFrame({"doc_id": pd.Series([doc_id] * len(parts), dtype=object), "key": [key] * len(parts), "number": range(len(parts)), "stretch": stretches, "text": parts})

    def encode_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = load_vocabulary(vocabulary)
        for part in in_slices(batches):
            yield part.drop(columns="text").assign(ids=[own.encode_part(s, x).tobytes() for s, x in zip(part["stretch"], part["text"])])

    def assemble(parts: pd.DataFrame) -> pd.DataFrame:
        """One row for each copy of a document from its parts, which together are about as large as its text."""
        copies = parts.loc[parts["number"] == 0, "doc_id"].astype(object)
        own, parts = load_vocabulary(vocabulary), parts.sort_values("number").drop_duplicates("number")
        ids = own.assemble(parts["stretch"].to_numpy(), [np.frombuffer(x, "<u4") for x in parts["ids"]])
        return described(copies, [ids] * len(copies))

    part = f"doc_id {kind}, key struct<id:string,h:bigint,n:int>, number int, stretch int"
    long = rows.where(is_long).withColumn("key", document_key("doc_id", "text"))
    dealt = long.mapInPandas(cut, f"{part}, text string").repartition("key", "number").mapInPandas(encode_parts, f"{part}, ids binary")
    encoded = f"doc_id {kind}, ids binary" + (", text string" if with_text else "")
    return rows.where(~is_long).mapInPandas(encode_short, encoded).unionByName(dealt.groupBy("key").applyInPandas(assemble, encoded))


def decode_ids(ids: str | Column, vocabulary: str) -> Column:
    """The text of tokens given as by `encode_texts`; null for null."""

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        own = load_vocabulary(vocabulary)
        return pd.Series([None if x is None else own.decode(np.frombuffer(x, "<u4")) for x in values], dtype=object)

    return decode(ids)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document of the corpus as a count and a digest, and a digest of the text that they decode to.

    The vocabulary lies in the folder that TOKENIZER_DIR names.
    """
    encoded = encode_texts(read_table(spark, sf_dir, "documents"), default_tokenizer("byte_bpe_50k.json"), with_text=True)
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
