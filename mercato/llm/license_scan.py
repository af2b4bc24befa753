"""Find licence notices in documents by set similarity with notice templates.

A text carries a template's licence where at least a given share of the
template's distinct words stand close together, however the lines are broken.
The join is exact and never compares all places with all templates: words are
ordered from rare to frequent over the whole corpus, and a stretch that reaches
the threshold must hold one of the template's few rarest words, so only the
surroundings of those are looked at.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.text import ascii_lower, document_key, read_table

#: Phrases whose words, standing one after the other, name a licence.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening sentences of common licence notices, by label.
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
)

#: Everything in ASCII but digits and lower-case letters; other characters belong to words.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """The words with a space before, between and after them; one space when there are none."""
    return F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.concat(ascii_lower(text), F.lit(" ")), BREAKS, " ")))


def count_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(plain: Column, phrase: str) -> Column:
    """How often the phrase stands in the plain words, and the word numbers of its first and last place; null if nowhere."""
    spaced = f" {phrase} "
    first = F.locate(spaced, plain) - 1
    last = F.length(plain) - F.locate(spaced[::-1], F.reverse(plain)) + 1 - len(spaced)
    words_before = lambda chars: count_spaces(F.substring(plain, F.lit(1), chars)).cast("long")
    # Neighbouring places share a space, so the count looks ahead for the last one.
    places = F.regexp_count(plain, F.lit(f" {phrase}(?= )")).cast("long")
    return F.when(
        F.contains(plain, F.lit(spaced)),
        F.struct(places.alias("n"), words_before(first).alias("first"), words_before(last).alias("last")),
    )


def order_words(docs: DataFrame, text: str, words: list[str]) -> list[str]:
    """`words` from the rarest in the corpus, by documents that hold it, to the most frequent.

    Reads back at most one row per given word.
    """
    held = F.array_intersect(F.split(plain_words(F.col(text)), " "), F.array(*map(F.lit, words)))
    found = {r.word: r["count"] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    return sorted(words, key=lambda w: (found.get(w, 0), w))


def template_matches(docs: DataFrame, templates=TEMPLATES, threshold: float = 0.9, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every (document key, word, label, share) where at least `threshold` of a template's distinct words stand around a word.

    They may lie as many words before or after it as the template is long.
    Words are numbered from 0. Where matches use the same word, the one with
    most words in common, less those in between, has it, as short notices are
    parts of longer ones. Null and blank texts match nothing.
    """
    split = [(label, len(words.split()), sorted(set(words.split()))) for label, words in templates]
    place = {w: i for i, w in enumerate(order_words(docs, text, sorted({w for *_, words in split for w in words})))}
    signatures = []
    for label, reach, words in split:
        need = math.ceil(threshold * len(words) - 1e-9)
        ranked = sorted(words, key=place.get)
        # A stretch with `need` of the words misses at most the rest, so it holds one of the first len - need + 1.
        signatures += [(w, label, reach, ranked, need) for w in ranked[: len(ranked) - need + 1]]
    prefixes = docs.sparkSession.createDataFrame(signatures, "word string, label string, reach int, ranked array<string>, need int")
    rare, farthest = sorted({x[0] for x in signatures}), max(x[2] for x in signatures)

    def surroundings(at: Column) -> Column:
        before = F.slice("words", F.greatest(at - farthest, F.lit(0)) + 1, F.least(at, F.lit(farthest)))
        return F.struct(at.alias("at"), F.get("words", at).alias("word"), F.reverse(before).alias("before"), F.slice("words", at + 1, F.lit(farthest + 1)).alias("after"))

    def nearest(word: Column) -> Column:
        """How far the word's nearest place is, negative before; null if out of reach."""
        ahead, back = F.array_position("after", word) - 1, F.array_position("before", word)
        ahead, back = F.when(ahead.between(0, F.col("reach")), ahead), F.when(back.between(1, F.col("reach")), back)
        return F.when(back.isNull() | (ahead <= back), ahead).otherwise(-back)

    words = docs.select(document_key(doc_id, text).alias("key"), F.split(F.trim(plain_words(F.col(text))), " ").alias("words"))
    hits = words.withColumn("hits", F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(rare), i)))).where(F.size("hits") > 0)
    found = (
        hits.select("key", F.explode(F.transform("hits", surroundings)).alias("hit")).select("key", "hit.*")
        .join(F.broadcast(prefixes), "word")
        .withColumn("places", F.array_compact(F.transform("ranked", nearest)))
        .where(F.size("places") >= F.col("need"))
    )
    between = F.array_max("places") - F.array_min("places") + 1 - F.size("places")
    match = F.struct((between - F.size("places")).alias("o"), "label", (F.size("places") / F.size("ranked")).alias("share"))
    return (
        found.withColumn("match", match).select("key", "at", "match", F.explode("places").alias("place"))
        .groupBy("key", (F.col("at") + F.col("place")).alias("word"))
        .agg(F.min("match").alias("best"), F.collect_set(F.when(F.col("place") == 0, F.col("match.label"))).alias("own"))
        .where(F.array_contains("own", F.col("best.label")))
        .select("key", "word", "best.label", "best.share")
    )


def license_scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases=PHRASES, templates=TEMPLATES, threshold: float = 0.9) -> DataFrame:
    """One row per document: its licence phrases, their places, all labels and a score.

    Words are runs of digits, letters and non-ASCII characters after A-Z are
    lower-cased. `n_base`, `first_word`, `last_word` and `base_labels` tell of
    the phrases; `labels` adds those of the templates found in the text.
    `score` is 1 for documents with a phrase, otherwise the largest share of a
    matched template, or 0. Null texts count as empty; repeated rows each get
    their row; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = template_matches(rows, templates, threshold).groupBy("key").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    names = [f"p{i}" for i in range(len(phrases))]
    base = rows.select("doc_id", document_key("doc_id", "text").alias("key"), plain_words(F.col("text")).alias("plain"))
    base = base.select("doc_id", "key", (count_spaces(F.col("plain")) - 1).cast("long").alias("n_words"), *(phrase_places(F.col("plain"), p).alias(n) for n, p in zip(names, phrases)))
    each = lambda field: [F.col(f"{n}.{field}") for n in names]
    labels = F.array_compact(F.array(*(F.when(F.col(n).isNotNull(), F.lit(label)) for n, label in zip(names, phrases.values()))))
    return base.join(found, "key", "left").select(
        "doc_id",
        "n_words",
        sum(F.coalesce(x, F.lit(0).cast("long")) for x in each("n")).alias("n_base"),
        F.array_min(F.array(*each("first"))).alias("first_word"),
        F.array_max(F.array(*each("last"))).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size(labels) > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document of the corpus."""
    return license_scan(read_table(spark, sf_dir, "documents"))
