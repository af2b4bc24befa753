"""Inventory reports on the stock snapshot: status, health, turnover, backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.functions import sql_text as S
from mercato.operators.ranking import top_k
from mercato.plans.sales import share_of_total
from mercato.sources.lasting import store_part
from mercato.sources.tables import Marketplace


def _stock(mk: Marketplace) -> DataFrame:
    """Inventory rows as given, with the column defaults applied."""
    return mk.table("inventory").select(
        "product_id",
        C.stock_or_default("stock_qty").alias("stock_qty"),
        C.safety_or_default("safety_stock").alias("safety_stock"),
        "last_updated",
    )


def inventory_status(spark: SparkSession, source) -> DataFrame:
    """Each inventory row's stock against its safety level, with the product's category."""
    mk = Marketplace.of(spark, source)
    return (
        _stock(mk)
        .join(mk.product_categories(), "product_id", "left")
        .select(
            "product_id",
            "category",
            "stock_qty",
            "safety_stock",
            (F.col("stock_qty") - F.col("safety_stock")).alias("surplus"),
            C.stock_status("stock_qty", "safety_stock").alias("stock_status"),
            "last_updated",
        )
    )


def _health(mk: Marketplace, places: int) -> DataFrame:
    per_status = (
        _stock(mk)
        .groupBy(C.stock_status("stock_qty", "safety_stock").alias("stock_status"))
        .agg(F.count(F.lit(1)).alias("product_count"))
    )
    return share_of_total(per_status, "product_count", "pct", places).orderBy(
        F.col("product_count").desc(), "stock_status"
    )


def inventory_health(spark: SparkSession, source) -> DataFrame:
    """Products and share (two places) per stock status."""
    return _health(Marketplace.of(spark, source), 2)


def inventory_health_shares(spark: SparkSession, source) -> DataFrame:
    """Products per stock status with shares to one place, for a pie chart."""
    return _health(Marketplace.of(spark, source), 1)


def low_stock_report(spark: SparkSession, source) -> DataFrame:
    """All products at or below their safety level, the most short first."""
    mk = Marketplace.of(spark, source)
    return (
        _stock(mk)
        .filter(F.col("stock_qty") <= F.col("safety_stock"))
        .join(mk.product_categories(), "product_id", "left")
        .select(
            "product_id",
            "category",
            "stock_qty",
            "safety_stock",
            (F.col("stock_qty") - F.col("safety_stock")).alias("surplus"),
            "last_updated",
        )
        .orderBy("surplus", "product_id")
    )


def _turnover(mk: Marketplace, delivered_only: bool = False) -> DataFrame:
    """Per product: stock, units, orders, revenue, exact and rounded ratio, class.

    Units count item rows of any order status; `delivered_only` counts only
    items of delivered orders instead.
    """
    products = mk.product_categories()
    items = mk.items()
    if delivered_only:
        delivered = mk.orders().filter(F.col("order_status") == "delivered").select("order_key")
        items = items.withColumn("order_key", C.clean_id("order_id")).join(delivered, "order_key", "left_semi")
    sold = items.groupBy("product_id").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_units_sold"),
        F.sum("price").alias("sum_price"),
    )
    stock = _stock(mk).dropDuplicates(["product_id"])
    t = products.join(stock, "product_id", "left").join(sold, "product_id", "left")
    units = F.coalesce(F.col("total_units_sold"), F.lit(0))
    stock_ok = F.col("stock_qty").isNotNull() & (F.col("stock_qty") != 0)
    ratio = F.when(stock_ok, units.cast("double") / F.col("stock_qty").cast("double"))
    return t.select(
        "product_id",
        "category",
        F.col("stock_qty").alias("current_stock"),
        "safety_stock",
        F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        units.alias("total_units_sold"),
        C.mean_money("sum_price", "total_units_sold").alias("avg_selling_price"),
        F.col("sum_price").cast("decimal(20,2)").alias("total_revenue"),
        F.when(stock_ok, C.round_ratio(units, F.col("stock_qty"), 4)).cast("double").alias(
            "turnover_ratio"
        ),
        ratio.alias("__ratio"),
        F.when(units == 0, "Dead Stock")
        .when(ratio < 0.1, "Slow Moving")
        .when(ratio < 0.5, "Normal")
        .otherwise("Fast Moving")
        .alias("movement_class"),
    )


def inventory_turnover(spark: SparkSession, source, delivered_only: bool = False) -> DataFrame:
    """Units sold against current stock per product, classed from dead to fast moving."""
    return _turnover(Marketplace.of(spark, source), delivered_only).drop("__ratio")


TURNOVER_COLUMNS = [
    "product_id",
    "category",
    "current_stock",
    "total_units_sold",
    "turnover_ratio",
    "movement_class",
]


def _fastest(mk: Marketplace, k: int) -> DataFrame:
    t = _turnover(mk).filter(F.col("__ratio").isNotNull())
    return top_k(t, k, [F.col("__ratio").desc(), F.col("product_id")])


def _slowest(mk: Marketplace, k: int) -> DataFrame:
    return top_k(_turnover(mk), k, [F.col("__ratio").asc_nulls_first(), F.col("product_id")])


def fastest_turnover(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k products with the highest turnover ratio."""
    return _fastest(Marketplace.of(spark, source), k).select(*TURNOVER_COLUMNS)


def slowest_turnover(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k products with the lowest turnover ratio, NULL ratios first."""
    return _slowest(Marketplace.of(spark, source), k).select(*TURNOVER_COLUMNS)


def turnover_extremes(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k fastest and k slowest products side by side, with short labels."""
    mk = Marketplace.of(spark, source)
    from pyspark.sql import Window

    def side(df: DataFrame, name: str, order) -> DataFrame:
        # At most k rows per side: ranking them needs no distribution.
        w = Window.orderBy(*order)
        return df.select(
            F.lit(name).alias("side"),
            F.row_number().over(w).cast("int").alias("rank"),
            "product_id",
            F.concat(F.substring("product_id", 1, 8), F.lit("...")).alias("label"),
            "turnover_ratio",
            "movement_class",
        )

    fast = side(_fastest(mk, k), "fastest", [F.col("__ratio").desc(), F.col("product_id")])
    slow = side(
        _slowest(mk, k), "slowest", [F.col("__ratio").asc_nulls_first(), F.col("product_id")]
    )
    return fast.unionByName(slow)


def initial_stock_alerts(
    spark: SparkSession, source, alert_table: str | None = None
) -> DataFrame:
    """An open LOW_STOCK alert for every product opening at or below its safety level.

    They are this job's part of the lasting alert table, `alert_table` or one that belongs to the source.
    """
    mk = Marketplace.of(spark, source)
    alerts = (
        _stock(mk)
        .filter(F.col("stock_qty") <= F.col("safety_stock"))
        .select(
            "product_id",
            F.lit("LOW_STOCK").alias("alert_type"),
            F.format_string(
                "Initial stock %d is at or below safety level %d", "stock_qty", "safety_stock"
            ).alias("alert_msg"),
            F.lit(0).cast("tinyint").alias("is_resolved"),
            F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
        )
    )
    return store_part(spark, mk, "stock_alert", "opening", alerts, alert_table)


def inventory_init_log(spark: SparkSession, source, log_table: str | None = None) -> DataFrame:
    """An INIT stock-log row per inventory row, as this job's part of the lasting stock log (`log_table` or the source's own)."""
    mk = Marketplace.of(spark, source)
    log = _stock(mk).select(
        "product_id",
        F.col("stock_qty").alias("change_qty"),
        F.lit(0).alias("old_stock"),
        F.col("stock_qty").alias("new_stock"),
        F.lit("INIT").alias("change_type"),
        F.lit(None).cast("string").alias("reference_id"),
        F.col("last_updated").alias("created_at"),
    )
    return store_part(spark, mk, "stock_log", "opening", log, log_table)


def apply_column_defaults(
    spark: SparkSession, source, run_time: str | dt.datetime = "2025-01-01 00:00:00"
) -> DataFrame:
    """Inventory with omitted values filled; last_updated moves when a row changed."""
    mk = Marketplace.of(spark, source)
    inv = mk.table("inventory")
    filled = F.col("stock_qty").isNull() | F.col("safety_stock").isNull()
    now = F.lit(str(run_time)).cast("timestamp_ntz")
    return inv.select(
        "product_id",
        C.stock_or_default("stock_qty").alias("stock_qty"),
        C.safety_or_default("safety_stock").alias("safety_stock"),
        F.when(filled | F.col("last_updated").isNull(), now)
        .otherwise(F.col("last_updated"))
        .alias("last_updated"),
        (filled | F.col("last_updated").isNull()).alias("defaulted"),
    )


def seed_inventory(
    spark: SparkSession,
    source,
    seed: int = 42,
    run_time: str | dt.datetime = "2025-01-01 00:00:00",
    low_share: float = 0.05,
) -> DataFrame:
    """A stand-in opening stock per product: ~5% get 1-8 units, the rest 50-499.

    Each draw is a hash of the product id, the seed and a salt, so a rerun or
    a retried task gives the same rows.
    """
    mk = Marketplace.of(spark, source)
    products = mk.table("products").select(F.lower("product_id").alias("product_id")).distinct()

    def uniform(salt: str):
        h = F.xxhash64(F.col("product_id"), F.lit(seed), F.lit(salt))
        return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)

    low = uniform("low") < low_share
    return products.select(
        "product_id",
        F.when(low, 1 + F.floor(uniform("qty") * 8))
        .otherwise(50 + F.floor(uniform("qty") * 450))
        .cast("int")
        .alias("stock_qty"),
        (10 + F.floor(uniform("safety") * 40)).cast("int").alias("safety_stock"),
        F.lit(str(run_time)).cast("timestamp_ntz").alias("last_updated"),
    )


# ---- oracle statements (DuckDB) -------------------------------------------

_STOCK = (
    "WITH "
    + S.CTES
    + """,
inv AS (SELECT product_id, coalesce(stock_qty, 100) AS stock_qty, coalesce(safety_stock, 20) AS safety_stock,
               last_updated FROM inventory),
st AS (SELECT *, CASE WHEN stock_qty = 0 THEN 'Out of Stock' WHEN stock_qty <= safety_stock THEN 'Low Stock'
                      WHEN stock_qty <= 2 * safety_stock THEN 'Warning' ELSE 'Healthy' END AS stock_status
       FROM inv)
"""
)

INVENTORY_STATUS_SQL = (
    _STOCK
    + """
SELECT st.product_id, pc.category, st.stock_qty, st.safety_stock, st.stock_qty - st.safety_stock AS surplus,
       st.stock_status, st.last_updated
FROM st LEFT JOIN pc USING (product_id)
"""
)

INVENTORY_HEALTH_SQL = (
    _STOCK
    + f""",
g AS (SELECT stock_status, count(*)::BIGINT AS n FROM st GROUP BY 1)
SELECT stock_status, n AS product_count, {S.rnd('100 * n', '(SELECT sum(n) FROM g)', 2)} AS pct FROM g
"""
)

LOW_STOCK_REPORT_SQL = (
    _STOCK
    + """
SELECT st.product_id, pc.category, st.stock_qty, st.safety_stock, st.stock_qty - st.safety_stock AS surplus,
       st.last_updated
FROM st LEFT JOIN pc USING (product_id) WHERE st.stock_qty <= st.safety_stock
"""
)

_TURNOVER = (
    _STOCK
    + f""",
sold AS (SELECT product_id, count(DISTINCT order_id) AS o, count(*) AS u, sum(price) AS sp FROM i GROUP BY 1),
tv AS (
  SELECT pc.product_id, pc.category, inv.stock_qty AS current_stock, inv.safety_stock,
         coalesce(sold.o, 0)::BIGINT AS total_orders, coalesce(sold.u, 0)::BIGINT AS total_units_sold,
         {S.rnd_money('sold.sp', 'sold.u')} AS avg_selling_price,
         CAST(sold.sp AS DECIMAL(20,2)) AS total_revenue,
         CASE WHEN inv.stock_qty <> 0 THEN {S.rnd('coalesce(sold.u, 0)', 'inv.stock_qty', 4)} END AS turnover_ratio,
         CASE WHEN inv.stock_qty <> 0 THEN coalesce(sold.u, 0) / inv.stock_qty END AS ratio
  FROM pc LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM inv) inv USING (product_id)
  LEFT JOIN sold USING (product_id)),
tc AS (SELECT *, CASE WHEN total_units_sold = 0 THEN 'Dead Stock' WHEN ratio < 0.1 THEN 'Slow Moving'
                      WHEN ratio < 0.5 THEN 'Normal' ELSE 'Fast Moving' END AS movement_class
       FROM tv)
"""
)

INVENTORY_TURNOVER_SQL = (
    _TURNOVER
    + """
SELECT product_id, category, current_stock, safety_stock, total_orders, total_units_sold, avg_selling_price,
       total_revenue, turnover_ratio, movement_class
FROM tc
"""
)

FASTEST_TURNOVER_SQL = (
    _TURNOVER
    + """
SELECT product_id, category, current_stock, total_units_sold, turnover_ratio, movement_class
FROM tc WHERE ratio IS NOT NULL ORDER BY ratio DESC, product_id LIMIT 10
"""
)

SLOWEST_TURNOVER_SQL = (
    _TURNOVER
    + """
SELECT product_id, category, current_stock, total_units_sold, turnover_ratio, movement_class
FROM tc ORDER BY ratio ASC NULLS FIRST, product_id LIMIT 10
"""
)

INITIAL_STOCK_ALERTS_SQL = (
    _STOCK
    + """
SELECT product_id, 'LOW_STOCK' AS alert_type,
       'Initial stock ' || stock_qty || ' is at or below safety level ' || safety_stock AS alert_msg,
       CAST(0 AS TINYINT) AS is_resolved, CAST(NULL AS TIMESTAMP) AS resolved_at
FROM st WHERE stock_qty <= safety_stock
"""
)

INVENTORY_HEALTH_SHARES_SQL = (
    _STOCK
    + f""",
g AS (SELECT stock_status, count(*)::BIGINT AS n FROM st GROUP BY 1)
SELECT stock_status, n AS product_count, {S.rnd('100 * n', '(SELECT sum(n) FROM g)', 1)} AS pct FROM g
"""
)

INVENTORY_INIT_LOG_SQL = """
SELECT product_id, coalesce(stock_qty, 100) AS change_qty, 0 AS old_stock, coalesce(stock_qty, 100) AS new_stock,
       'INIT' AS change_type, CAST(NULL AS VARCHAR) AS reference_id, last_updated AS created_at
FROM inventory
"""
