"""Prepare a text corpus for training: drop toxic and junk documents and near
copies, mask personal data and pack what remains into sequences.

`STAGES` lists the steps in order. Each takes the documents that its
predecessor kept and returns those it keeps, with the same columns; the last
returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.jaccard_join import without_near_copies
from mercato.llm.packing import pack_documents
from mercato.llm.personal_data import mask_personal_data
from mercato.llm.text import default_tokenizer, read_table
from mercato.llm.text_quality import without_junk
from mercato.llm.toxicity import without_toxic
from mercato.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    return without_junk(docs, read_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word sequences agree by 80 percent or more: that with the smallest id."""
    return without_near_copies(docs, width=5, percent=80)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with e-mail addresses, IP addresses, card and phone numbers masked."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 1024; the vocabulary lies in TOKENIZER_DIR."""
    return pack_documents(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = [("toxicity", drop_toxic), ("text quality", drop_junk), ("near copies", drop_near_copies), ("personal data", mask_private), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus. Each stage's result is written to shared storage and read by the next."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
