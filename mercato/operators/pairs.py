"""Co-occurrence counting of item pairs within groups (orders, persons).

The count of a pair is the number of distinct groups holding both items. Three
things keep it scalable:

* Groups of a single row, which most orders are, hold no pair and go first.
* Pruning: an item in fewer than `min_count` groups cannot be in a pair that
  reaches `min_count`, so such items are dropped before any pair exists.
* Blocking: a group with more than `block` items is split by a hash of the
  item into S = ceil(size / block) buckets, and the pairs of bucket i with
  bucket j are produced under the key (group, i, j). One huge group thus
  spreads over S(S+1)/2 tasks of at most block x block pairs, instead of one
  task producing size^2 rows. Small groups have S = 1 and join as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_support(df: DataFrame, group: str, item: str) -> DataFrame:
    """Distinct groups per item: columns (item, support)."""
    return df.groupBy(item).agg(F.countDistinct(group).alias("support"))


def co_occurrence(
    df: DataFrame,
    group: str,
    item: str,
    min_count: int = 1,
    block: int = 2048,
) -> DataFrame:
    """Unordered pairs (item_a < item_b) with the number of groups holding both.

    Returns columns item_a, item_b, n; only pairs with n >= min_count.
    """
    rows = df.select(group, item).filter(F.col(item).isNotNull())
    several = rows.groupBy(group).agg(F.count(F.lit(1)).alias("__rows")).filter("__rows > 1").select(group)
    distinct = rows.join(several, group, "left_semi").distinct()
    if min_count > 1:
        frequent = (
            distinct.groupBy(item)
            .agg(F.count(F.lit(1)).alias("__support"))
            .filter(F.col("__support") >= min_count)
            .select(item)
        )
        distinct = distinct.join(frequent, item, "left_semi")
    sizes = distinct.groupBy(group).agg(F.count(F.lit(1)).alias("__size"))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("__size") / F.lit(block))).cast("int")
    rows = (
        distinct.join(sizes, group)
        .withColumn("__s", buckets)
        .withColumn("__b", F.pmod(F.xxhash64(F.col(item)), F.col("__s")).cast("int"))
    )
    left = rows.select(
        F.col(group),
        F.col("__b").alias("__i"),
        F.explode(F.sequence(F.col("__b"), F.col("__s") - 1)).alias("__j"),
        F.col(item).alias("__x"),
    )
    right = rows.select(
        F.col(group),
        F.explode(F.sequence(F.lit(0), F.col("__b"))).alias("__i"),
        F.col("__b").alias("__j"),
        F.col(item).alias("__y"),
    )
    joined = left.join(right, [group, "__i", "__j"])
    # Inside a diagonal block each pair appears twice (x, y) and (y, x);
    # across blocks exactly once, in either orientation.
    kept = joined.filter(
        ((F.col("__i") == F.col("__j")) & (F.col("__x") < F.col("__y")))
        | ((F.col("__i") != F.col("__j")) & (F.col("__x") != F.col("__y")))
    )
    pairs = kept.select(
        F.least("__x", "__y").alias("item_a"),
        F.greatest("__x", "__y").alias("item_b"),
    )
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n"))
    if min_count > 1:
        counted = counted.filter(F.col("n") >= min_count)
    return counted
