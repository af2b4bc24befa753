"""Category and product sales over all order statuses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.functions import sql_text as S
from mercato.operators.ranking import global_rank, top_k
from mercato.sources.tables import Marketplace


def _items_with_category(mk: Marketplace, clean_ids: bool = False) -> DataFrame:
    """Item rows whose product exists, with the product's English category."""
    items = mk.items()
    cats = mk.product_categories()
    if clean_ids:
        items = items.withColumn("product_key", C.clean_id("product_id"))
        cats = (
            cats.withColumn("product_key", C.clean_id("product_id"))
            .drop("product_id")
            .dropDuplicates(["product_key"])
        )
        return items.join(cats, "product_key").drop("product_key")
    return items.join(cats, "product_id")


def _category_agg(items: DataFrame) -> DataFrame:
    return items.groupBy(F.col("category").alias("category_en")).agg(
        F.countDistinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").alias("sum_price"),
        F.sum("freight_value").alias("sum_freight"),
    )


def category_sales(spark: SparkSession, source) -> DataFrame:
    """Orders, units, revenue and mean price and freight per category, NULL included."""
    mk = Marketplace.of(spark, source)
    return _category_agg(_items_with_category(mk, clean_ids=True)).select(
        "category_en",
        "order_count",
        "item_count",
        F.col("sum_price").cast("decimal(20,2)").alias("total_revenue"),
        C.mean_money("sum_price", "item_count").alias("avg_price"),
        C.mean_money("sum_freight", "item_count").alias("avg_freight"),
    )


def _ranked_categories(mk: Marketplace, k: int) -> DataFrame:
    agg = _category_agg(_items_with_category(mk)).filter(F.col("category_en").isNotNull())
    t = agg.select(
        "category_en",
        "order_count",
        "item_count",
        F.col("sum_price").cast("decimal(20,2)").alias("total_revenue"),
        C.mean_money("sum_price", "item_count").alias("avg_price"),
    )
    return top_k(t, k, [F.col("total_revenue").desc(), F.col("category_en")])


def top_categories(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k categories with the highest item revenue, any order status."""
    return _ranked_categories(Marketplace.of(spark, source), k)


def category_revenue_ranking(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k categories by item revenue, for a bar chart."""
    return _ranked_categories(Marketplace.of(spark, source), k).drop("item_count")


def top_products(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k products with the highest summed item price, any order status."""
    mk = Marketplace.of(spark, source)
    agg = (
        _items_with_category(mk)
        .groupBy("product_id", "category")
        .agg(
            F.countDistinct("order_id").alias("order_count"),
            F.sum("price").alias("sum_price"),
            F.count(F.lit(1)).alias("n"),
        )
        .select(
            "product_id",
            "category",
            "order_count",
            F.col("sum_price").cast("decimal(20,2)").alias("total_revenue"),
            C.mean_money("sum_price", "n").alias("avg_price"),
        )
    )
    return top_k(agg, k, [F.col("total_revenue").desc(), F.col("product_id")])


def price_freight_sample(
    spark: SparkSession,
    source,
    categories: Sequence[str] | None = None,
    n: int = 3000,
    seed: int = 42,
    max_price: float = 2000,
    max_freight: float = 200,
) -> DataFrame:
    """A uniform random sample of n eligible items, for a price/freight scatter.

    Every eligible row gets a pseudo-random key from a hash of its key and the
    seed, and the rows with the n smallest keys are kept: an exact-size uniform
    sample that a rerun reproduces. Rows are ranked over all tasks, so n may be
    as large as the table. The default categories are the six with the most
    item rows (ties by name).
    """
    mk = Marketplace.of(spark, source)
    items = mk.distinct_rows("order_items")
    items = items.join(mk.product_categories(), "product_id")
    if categories is None:
        chosen = top_k(
            items.filter(F.col("category").isNotNull())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("rows")),
            6,
            [F.col("rows").desc(), F.col("category")],
        ).select("category")
    else:
        chosen = spark.createDataFrame([(c,) for c in categories], "category string")
    eligible = items.join(chosen, "category").filter(
        (F.col("price") < F.lit(max_price)) & (F.col("freight_value") < F.lit(max_freight))
    )
    draw = F.xxhash64(F.col("order_id"), F.col("order_item_id"), F.lit(seed))
    keyed = eligible.withColumn("__draw", draw)
    ranked = global_rank(keyed, [F.col("__draw"), F.col("order_id"), F.col("order_item_id")], "__rank")
    return ranked.filter(F.col("__rank") <= n).select("order_id", "order_item_id", "price", "freight_value", "category")


# ---- oracle statements (DuckDB) -------------------------------------------

CATEGORY_SALES_SQL = (
    "WITH "
    + S.CTES
    + f""",
pk AS (SELECT DISTINCT ON (lower(trim(product_id))) lower(trim(product_id)) AS pk, category FROM pc)
SELECT pk.category AS category_en, count(DISTINCT i.order_id)::BIGINT AS order_count,
       count(*)::BIGINT AS item_count, CAST(sum(i.price) AS DECIMAL(20,2)) AS total_revenue,
       {S.rnd_money('sum(i.price)', 'count(*)')} AS avg_price,
       {S.rnd_money('sum(i.freight_value)', 'count(*)')} AS avg_freight
FROM i JOIN pk ON lower(trim(i.product_id)) = pk.pk GROUP BY 1
"""
)

TOP_CATEGORIES_SQL = (
    "WITH "
    + S.CTES
    + f"""
SELECT pc.category AS category_en, count(DISTINCT i.order_id)::BIGINT AS order_count,
       count(*)::BIGINT AS item_count, CAST(sum(i.price) AS DECIMAL(20,2)) AS total_revenue,
       {S.rnd_money('sum(i.price)', 'count(*)')} AS avg_price
FROM i JOIN pc USING (product_id) WHERE pc.category IS NOT NULL
GROUP BY 1 ORDER BY total_revenue DESC, category_en LIMIT 10
"""
)

TOP_PRODUCTS_SQL = (
    "WITH "
    + S.CTES
    + f"""
SELECT i.product_id, pc.category, count(DISTINCT i.order_id)::BIGINT AS order_count,
       CAST(sum(i.price) AS DECIMAL(20,2)) AS total_revenue,
       {S.rnd_money('sum(i.price)', 'count(*)')} AS avg_price
FROM i JOIN pc USING (product_id) GROUP BY 1, 2 ORDER BY total_revenue DESC, product_id LIMIT 10
"""
)

CATEGORY_REVENUE_RANKING_SQL = (
    "WITH "
    + S.CTES
    + f"""
SELECT pc.category AS category_en, count(DISTINCT i.order_id)::BIGINT AS order_count,
       CAST(sum(i.price) AS DECIMAL(20,2)) AS total_revenue,
       {S.rnd_money('sum(i.price)', 'count(*)')} AS avg_price
FROM i JOIN pc USING (product_id) WHERE pc.category IS NOT NULL
GROUP BY 1 ORDER BY total_revenue DESC, category_en LIMIT 10
"""
)
