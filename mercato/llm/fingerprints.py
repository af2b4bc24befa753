"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A shingle's hash is kept when it lies below a threshold that is the same for
every document. The fingerprint therefore grows with its text, two of them
merge by union, and the share of a small document that lies within a very long
one can be read off the hashes they have in common. Where a fingerprint has too
few hashes for that, all shingles of both texts are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.text import ascii_lower, document_key, read_table, space_words

HASH_BITS = 48


def with_sketch(rows: DataFrame, text: str, sketch: str, width: int = 5, fraction: float = 0.125) -> DataFrame:
    """Add array column `sketch`: the sorted distinct shingle hashes below `fraction` of the hash range.

    Column `<sketch>_all` has the hashes of all shingles in their order.

    A shingle is `width` words in ASCII lower case; a shorter text is one
    shingle. When no hash is low enough the smallest one is kept, so only
    texts without words have an empty sketch.
    """
    parts = ", ".join(f"_w[i + {k}]" for k in range(width))
    shingles = f"""
        CASE WHEN size(_w) = 0 THEN CAST(array() AS array<bigint>)
             WHEN size(_w) < {width} THEN array(shiftrightunsigned(xxhash64(_w), {64 - HASH_BITS}))
             ELSE transform(sequence(0, size(_w) - {width}), i -> shiftrightunsigned(xxhash64({parts}), {64 - HASH_BITS})) END"""
    low = F.filter("_h", lambda h: h < int(fraction * 2**HASH_BITS))
    return (
        rows.withColumn("_w", space_words(ascii_lower(F.col(text))))
        .withColumn("_h", F.expr(shingles))
        .withColumn("_low", low)
        .withColumn(sketch, F.when((F.size("_low") > 0) | (F.size("_h") == 0), F.array_sort(F.array_distinct("_low"))).otherwise(F.array(F.array_min("_h"))))
        .withColumnRenamed("_h", f"{sketch}_all")
        .drop("_w", "_low")
    )


def as_text(sketch: str) -> Column:
    """The sketch as hexadecimal digits, twelve per hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), HASH_BITS // 4, "0")), "")


def containment(a: str | Column, b: str | Column) -> Column:
    """Share of the smaller set of hashes that the larger one holds; 1 for two empty ones, 0 if one is empty."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def likeness(a: str, b: str, enough: int) -> Column:
    """Containment of two sketches, or of all shingles where one has fewer than `enough` hashes."""
    every = containment(F.array_distinct(f"{a}_all"), F.array_distinct(f"{b}_all"))
    return F.when((F.size(a) < enough) | (F.size(b) < enough), every).otherwise(containment(a, b))


def with_range(rows: DataFrame, range_chars: int, most: int = 1000) -> DataFrame:
    """Add column `range`: ranges of ascending doc_id with about `range_chars` characters of text each; null ids are in range -1.

    Up to `most` borders are quantiles of the ids; where more ranges are needed, each of these is cut evenly.
    """
    wanted = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // range_chars
    n = min(wanted, most)
    cuts = rows.agg(F.array_union(F.percentile_approx("doc_id", [i / n for i in range(n + 1)], 10 * n), F.array(F.max("doc_id")))).first()[0]
    cuts, parts = sorted(set(cuts or [0])), -(-wanted // n)
    borders = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    at = F.greatest(F.size(F.filter(borders, lambda c: c <= F.col("doc_id"))) - 1, F.lit(0))
    low, high = F.get(borders, at), F.coalesce(F.get(borders, at + 1), F.lit(cuts[-1] + 1))
    inner = F.floor((F.col("doc_id") - low) / (high - low) * parts)
    return rows.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(at * parts + F.greatest(F.least(inner, F.lit(parts - 1)), F.lit(0))).cast("long"))


def with_next_text(rows: DataFrame, range_chars: int) -> DataFrame:
    """Add column `next`: the text of the next document by descending id, for the last one that of the first.

    Rows are dealt out once, by ranges of ids. The first document of each range
    is also given to the range before it, whose last document it follows.
    """
    rows = with_range(rows.withColumn("key", document_key("doc_id", "text")), range_chars)
    place = F.struct("doc_id", F.col("key.h").alias("h"), F.col("key.n").alias("n"))
    # One row per range.
    heads = rows.groupBy("range").agg(F.max(F.struct(place.alias("place"), "key")).alias("head"))
    lower = Window.partitionBy(F.lit(0)).orderBy("range")
    whole = lower.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    given = heads.select("head.key", F.coalesce(F.lead("range").over(lower), F.first("range").over(whole)).alias("to"))
    first = rows.drop("range").join(F.broadcast(given), "key").dropDuplicates(["key"]).withColumnRenamed("to", "range")
    both = rows.withColumn("given", F.lit(False)).unionByName(first.withColumn("given", F.lit(True)))
    order = Window.partitionBy("range").orderBy("given", F.desc_nulls_last("doc_id"), F.desc("key.h"), F.desc("key.n"))
    # Copies of a document have the same place, so the next place has another document.
    after = Window.partitionBy("range").orderBy("place").rangeBetween(1, 1)
    return both.withColumn("place", F.dense_rank().over(order)).withColumn("next", F.first("text").over(after)).where("NOT given").drop("range", "given", "place", "key")


def edited_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, fraction: float = 0.125, enough: int = 8, range_chars: int = 4_000_000) -> DataFrame:
    """Fingerprint every document and a version of it whose end is taken from the next document.

    The edited text has the last third of the characters (rounded down)
    replaced by as many from the start of the next document by descending id,
    or all it has. `near_edited` and `near_next` are the containment of the
    document's fingerprint with those of its edited text and of the next
    document; where one of the two has fewer than `enough` hashes, all shingles are
    compared. Null texts count as empty, null ids come last, repeated rows are
    one document in the order and each get their row; ids are whole numbers;
    other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = with_next_text(rows, range_chars).withColumn("n_chars", F.length("text").cast("long"))
    rows = rows.withColumn("edited", F.expr("concat(substring(text, 1, int(n_chars - n_chars div 3)), substring(next, 1, int(n_chars div 3)))"))
    for source, name in (("text", "own"), ("edited", "of_edited"), ("next", "of_next")):
        rows = with_sketch(rows, source, name, width, fraction)
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text("own").alias("fingerprint"),
        as_text("of_edited").alias("edited_fingerprint"),
        likeness("own", "of_edited", enough).alias("near_edited"),
        likeness("own", "of_next", enough).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document of the corpus and of its edited version."""
    return edited_fingerprints(read_table(spark, sf_dir, "documents"))
