"""Encode texts into the pieces of a SentencePiece BPE model, and decode them.

Texts are cut into words that carry their leading blank mark; no piece reaches
across two of them. The distinct words of a batch are sorted, so neighbours
share prefixes, and walked like a trie: for each prefix the last piece of its
best segmentation is kept, and a word continues from the prefix that it shares
with the one before. A piece extends a prefix if the model, given the previous
piece and this one alone, would not merge across their border; exactly one
piece per prefix passes, which makes the walk agree with the model's own merges.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.text import in_slices, read_table
from mercato.session import ship_python_code

BLANK = "▁"
#: A word: its blank marks and all up to the next one.
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


class PieceEncoder:
    """Encoder and decoder for a BPE model file with byte fallback."""

    def __init__(self, model: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        size = self.model.get_piece_size()
        usual = [i for i in range(size) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        ids = {self.model.id_to_piece(i): i for i in usual}
        self.rank = {piece: -self.model.get_score(i) for piece, i in ids.items()}
        self.longest = max(map(len, ids))
        #: Pieces that merging their own characters gives; no others occur.
        self.whole = {piece: i for piece, i in ids.items() if len(self.merge(piece)) == 1}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        #: What each id stands for in a text.
        self.data = {i: piece.replace(BLANK, " ").encode() for piece, i in ids.items()} | {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.borders: dict[tuple[str, str], bool] = {}
        #: Words met so far with their ids, as most words of a text are common ones.
        self.known: dict[str, list[int]] = {}

    def merge(self, text: str) -> tuple[str, ...]:
        """The pieces that repeated merging of the best-ranked neighbours gives; for a piece or two, not for whole texts."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts)

    def border(self, left: str, right: str) -> bool:
        """Whether merging leaves a border between two pieces that follow each other."""
        if len(self.borders) > 200_000:
            self.borders.clear()
        self.borders[left, right] = found = self.merge(left + right) == (left, right)
        return found

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Piece ids of each of the distinct words."""
        out, before, last = {}, "", [""]  # last[i]: the last piece of the first i characters
        whole, borders = self.whole, self.borders
        for word in sorted(words):
            shared, size = 0, min(len(before), len(word))
            while shared < size and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - self.longest), end):
                    piece = word[start:end]
                    if piece in whole or end - start == 1:
                        left = last[start]
                        fits = borders.get((left, piece)) if left else True
                        if fits or fits is None and self.border(left, piece):
                            last.append(piece)
                            break
            pieces, end = [], len(word)
            while end:
                piece = last[end]
                pieces.append(piece)
                end -= len(piece)
            pieces.reverse()
            try:
                out[word] = [whole[piece] for piece in pieces]
            except KeyError:  # characters that the model spells in bytes
                out[word] = [i for piece in pieces for i in ([whole[piece]] if piece in whole else [self.bytes[b] for b in piece.encode("utf-8", "replace")])]
            before = word
        return out

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Piece ids of each text; none for an empty one."""
        # Without neighbouring blanks, words are what stands between blanks.
        split = [WORD.findall(BLANK + text.replace(" ", BLANK)) if "  " in text or BLANK in text or text[:1] == " " or text[-1:] == " " else (BLANK + text.replace(" ", f" {BLANK}")).split(" ") if text else [] for text in texts]
        if len(self.known) > 200_000:
            self.known.clear()
        self.known.update(self.encode_words(list(set().union(*split) - self.known.keys())))
        return [list(chain.from_iterable(map(self.known.__getitem__, words))) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids."""
        return b"".join(map(self.data.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def load_encoder(model: str) -> PieceEncoder:
    return PieceEncoder(model)


def with_pieces(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, ids (its pieces) and restored.

    `restored` tells whether decoding the ids gives back the text, in which
    the blank mark itself counts as a blank. `model` is the path of a model file
    that every executor can read. Null texts count as empty and have no pieces;
    repeated rows each get their row; other columns are ignored.
    """
    ship_python_code()
    kind = docs.schema[doc_id].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = load_encoder(model)
        for batch in in_slices(batches, chars=1_000_000):
            texts = batch["text"].tolist()
            ids = encoder.encode(texts)
            restored = [encoder.decode(x) == text.replace(BLANK, " ") for x, text in zip(ids, texts)]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype(object), "ids": ids, "restored": restored})

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInPandas(encode, f"doc_id {kind}, ids array<int>, restored boolean")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document of the corpus; the model lies in TOKENIZER_DIR."""
    return with_pieces(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
