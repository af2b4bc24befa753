"""Column expressions that the native text operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import new_run_dir

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and every other character unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def space_words(text: Column) -> Column:
    """The text's words, split at ASCII white space; an empty array when there are none."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def document_key(doc_id: str, text: str) -> Column:
    """A value that rows share only if they agree in id and text.

    Results that are gathered per document are joined back on it, so ids that
    are null or used by several rows neither drop nor multiply rows.
    """
    return F.struct(F.col(doc_id).cast("string").alias("id"), F.xxhash64(F.col(text)).alias("h"), F.length(text).alias("n"))


def stored(frame: DataFrame, job: str) -> DataFrame:
    """The frame written once to the shared folder and read from there.

    Later steps then neither compute it again nor depend on executors that held
    it, and Spark knows its size when it picks a join.
    """
    path = new_run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def in_slices(batches: Iterator[pd.DataFrame], text: str = "text", chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The rows of the batches in slices of about `chars` characters of text, so that what is made of a slice fits in memory.

    A text is never cut; one longer than that is a slice of its own.
    """
    for batch in batches:
        ends = batch[text].str.len().fillna(0).cumsum()
        for _, part in batch.groupby((ends // chars).to_numpy(), sort=False):
            yield part
