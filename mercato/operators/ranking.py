"""Ranking operators that stay distributed.

A window with an ORDER BY but no PARTITION BY runs in a single task in Spark.
`global_rank` and `ntile` avoid that: rows are range-partitioned on the sort
key (Spark samples the key to pick balanced boundaries), counted per range,
and each row's global rank is its range's offset plus its position inside the
range. Only one row per range travels to the offsets table, so the plan holds
at any size. The ranged rows are checkpointed once, so both uses see the
same range boundaries even if the input arrives in another order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import shared_root


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows by a total order, for reports whose k rows fit in one task.

    Spark merges the first k of each partition; nothing is sorted as a whole.
    """
    return df.orderBy(*order).limit(k)


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row aggregate to every row of `df`.

    The aggregate becomes a scalar subquery: Spark runs it once and inlines
    its value, so no join (and no Cartesian product) is planned.
    """
    cols = one_row.columns
    packed = one_row.select(F.struct(*[F.col(c) for c in cols]).alias("__scalar")).scalar()
    return df.withColumn("__scalar", packed).select(
        "*", *[F.col(f"__scalar.{c}").alias(c) for c in cols]
    ).drop("__scalar")


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "rank",
    ranges: int | None = None,
) -> DataFrame:
    """Adds a dense 1-based row number by `order`, which must be a total order.

    Range partitioning puts equal sort keys in one range, and a total order
    means ranks never depend on task scheduling.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = list(order)
    ranged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("__range", F.spark_partition_id())
    )
    # Inside a sorted range, the position is the row's index in its partition:
    # monotonically_increasing_id is (partition index << 33) + row index.
    local = ranged.withColumn(
        "__pos",
        F.monotonically_increasing_id() - F.shiftleft(F.col("__range").cast("long"), 33) + 1,
    )
    # Range boundaries are sampled from the input; a second evaluation of this
    # plan could sample others. Materializing once in the shared checkpoint
    # folder makes positions and range sizes come from the same rows.
    shared_root(spark)
    local = local.checkpoint(eager=True)
    # One row per range: the offsets table has at most `n` rows.
    sizes = local.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__size").over(
                Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("__range", "__offset")
    return (
        local.join(F.broadcast(offsets), "__range")
        .withColumn(out, (F.col("__offset") + F.col("__pos")).cast("long"))
        .drop("__range", "__pos", "__offset")
    )


def ntile(
    df: DataFrame,
    tiles: int,
    order: Sequence[Column],
    out: str,
    ranges: int | None = None,
) -> DataFrame:
    """NTILE(tiles) over `order` without a single-partition window.

    With N rows, q = N div tiles and m = N mod tiles, the first m tiles hold
    q + 1 rows and the rest q, exactly as SQL NTILE assigns them.
    """
    ranked = global_rank(df, order, "__r", ranges)
    # Counted on the stored rows, so that `df` is worked out once.
    total = ranked.agg(F.count(F.lit(1)).alias("__n"))
    r = F.col("__r") - 1
    q = F.floor(F.col("__n") / tiles)
    m = F.col("__n") - q * tiles
    big = m * (q + 1)
    tile = F.when(r < big, F.floor(r / (q + 1)) + 1).otherwise(
        m + F.floor((r - big) / q) + 1
    )
    return (
        attach_scalar(ranked, total)
        .withColumn(out, tile.cast("int"))
        .drop("__r", "__n")
    )
