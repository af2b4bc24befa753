"""Order-level sales reports: the wide order view and what is built on it.

Items and reviews are aggregated per order *before* joining the order
headers, so no join ever multiplies rows. The source view joined items and
reviews together, which multiplied an order's totals by its number of reviews;
that figure is kept on purpose (`review_fanout=True`) and applied as a
multiplier, which gives the same numbers without the row blow-up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.functions import sql_text as S
from mercato.operators.ranking import attach_scalar, top_k
from mercato.sources.tables import Marketplace

MONTH = "yyyy-MM"


def item_totals(mk: Marketplace) -> DataFrame:
    """Per cleaned order key: item rows, distinct products and sellers, sums."""
    return (
        mk.items()
        .withColumn("order_key", C.clean_id("order_id"))
        .groupBy("order_key")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.countDistinct("product_id").alias("product_count"),
            F.countDistinct("seller_id").alias("seller_count"),
            F.sum("price").alias("sum_price"),
            F.sum("freight_value").alias("sum_freight"),
        )
    )


def review_totals(mk: Marketplace) -> DataFrame:
    """Per cleaned order key: number of reviews and their score sum."""
    return (
        mk.reviews()
        .withColumn("order_key", C.clean_id("order_id"))
        .groupBy("order_key")
        .agg(
            F.count(F.lit(1)).alias("review_rows"),
            F.sum(F.col("review_score").cast("long")).alias("score_sum"),
        )
    )


def order_full(spark: SparkSession, source, review_fanout: bool = True) -> DataFrame:
    """One wide row per order of a known customer, any status.

    Totals are NULL for an order without items; with `review_fanout` they are
    multiplied by the order's review count when it has two or more.
    """
    mk = Marketplace.of(spark, source)
    customers = mk.customers_clean().select(
        "customer_key", "customer_unique_id", "customer_city", "customer_state"
    )
    orders = mk.orders().join(customers, "customer_key", "inner")
    joined = orders.join(item_totals(mk), "order_key", "left").join(
        review_totals(mk), "order_key", "left"
    )
    mult = (
        F.greatest(F.coalesce(F.col("review_rows"), F.lit(1)), F.lit(1))
        if review_fanout
        else F.lit(1)
    )

    def total(c):
        return (F.col(c) * mult).cast("decimal(20,2)")

    return joined.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"),
        F.coalesce("seller_count", F.lit(0)).cast("bigint").alias("seller_count"),
        total("sum_price").alias("total_price"),
        total("sum_freight").alias("total_freight"),
        ((F.col("sum_price") + F.col("sum_freight")) * mult).cast("decimal(20,2)").alias(
            "total_amount"
        ),
        (F.col("score_sum") / F.col("review_rows")).cast("double").alias("avg_review_score"),
    )


def _delivered_full(spark, source) -> DataFrame:
    return order_full(spark, source).filter(F.col("order_status") == "delivered")


def monthly_sales(spark: SparkSession, source) -> DataFrame:
    """Delivered orders, distinct customers and revenue per purchase month."""
    return (
        _delivered_full(spark, source)
        .groupBy(F.date_format("order_purchase_timestamp", MONTH).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.countDistinct("customer_id").alias("unique_customers"),
            F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"),
        )
        .orderBy("month")
    )


def revenue_trend(spark: SparkSession, source) -> DataFrame:
    """Delivered orders and revenue per purchase month, for the trend chart."""
    return (
        _delivered_full(spark, source)
        .groupBy(F.date_format("order_purchase_timestamp", MONTH).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        )
        .orderBy("month")
    )


def _state_totals(spark, source) -> DataFrame:
    return (
        _delivered_full(spark, source)
        .groupBy(C.clean_state("customer_state").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
            F.count("total_amount").alias("priced_orders"),
        )
    )


def top_states(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k customer states with the highest delivered revenue."""
    t = _state_totals(spark, source).select(
        "state",
        F.col("orders").alias("order_count"),
        F.col("revenue").alias("total_revenue"),
        C.mean_money("revenue", "priced_orders").alias("avg_order_value"),
    )
    return top_k(t, k, [F.col("total_revenue").desc_nulls_last(), F.col("state").asc_nulls_first()])


def state_revenue_ranking(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The k states by delivered revenue, for a bar chart."""
    t = _state_totals(spark, source).select("state", "orders", "revenue")
    return top_k(t, k, [F.col("revenue").desc_nulls_last(), F.col("state").asc_nulls_first()])


def state_profile(spark: SparkSession, source) -> DataFrame:
    """Orders, revenue and mean order value of every customer state."""
    return (
        _state_totals(spark, source)
        .select(
            "state",
            "orders",
            "revenue",
            C.mean_money("revenue", "priced_orders").alias("avg_order_value"),
        )
        .orderBy("state")
    )


def _delivered_item_orders(mk: Marketplace) -> DataFrame:
    """Delivered orders that have items, one row per order with item sums."""
    items = (
        mk.items()
        .withColumn("order_key", C.clean_id("order_id"))
        .groupBy("order_key")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.sum(F.col("price") + F.col("freight_value")).alias("amount"),
        )
    )
    return mk.orders().filter(F.col("order_status") == "delivered").join(items, "order_key")


def monthly_revenue(spark: SparkSession, source) -> DataFrame:
    """Monthly revenue of delivered orders with items; the average is per item row."""
    mk = Marketplace.of(spark, source)
    return (
        _delivered_item_orders(mk)
        .groupBy(F.date_format("order_purchase_timestamp", MONTH).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.countDistinct("customer_id").alias("unique_customers"),
            F.sum("amount").alias("revenue"),
            F.sum("item_rows").alias("items"),
        )
        .select(
            "month",
            "order_count",
            "unique_customers",
            F.col("revenue").cast("decimal(20,2)").alias("total_revenue"),
            C.mean_money("revenue", "items").alias("avg_order_value"),
        )
        .orderBy("month")
    )


def state_monthly_revenue(
    spark: SparkSession, source, state: str | None = None, year: int = 2024
) -> DataFrame:
    """Monthly delivered revenue for one customer state and one purchase year.

    Without a state, the state with the most customers is used (ties by name);
    it is found inside the plan as a one-row frame, never collected.
    """
    mk = Marketplace.of(spark, source)
    customers = mk.customers_clean().withColumn("state", C.clean_state("customer_state"))
    if state is None:
        chosen = (
            customers.filter(F.col("state").isNotNull())
            .groupBy("state")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("state"))
            .limit(1)
            .select("state")
        )
    else:
        chosen = spark.createDataFrame([(state.strip().upper(),)], "state string")
    in_state = customers.join(F.broadcast(chosen), "state").select("customer_key")
    start = dt.datetime(year, 1, 1)
    end = dt.datetime(year + 1, 1, 1)
    orders = _delivered_item_orders(mk).filter(
        (F.col("order_purchase_timestamp") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("order_purchase_timestamp") < F.lit(end).cast("timestamp_ntz"))
    )
    return (
        orders.join(in_state, "customer_key")
        .groupBy(F.date_format("order_purchase_timestamp", MONTH).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("amount").cast("decimal(20,2)").alias("total_revenue"),
        )
        .orderBy("month")
    )


def orders_in_period(
    spark: SparkSession,
    source,
    status: str = "delivered",
    start: str | dt.datetime = "2024-11-01 00:00:00",
    end: str | dt.datetime = "2024-11-30 23:59:59",
) -> DataFrame:
    """Orders of one status purchased within an inclusive time range."""
    mk = Marketplace.of(spark, source)
    lo = F.lit(str(start)).cast("timestamp_ntz")
    hi = F.lit(str(end)).cast("timestamp_ntz")
    return (
        mk.orders()
        .filter(F.col("order_status") == status.strip().lower())
        .filter(F.col("order_purchase_timestamp").between(lo, hi))
        .select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    )


def shipping_days(spark: SparkSession, source) -> DataFrame:
    """Days from purchase to delivery per order; NULL unless delivered with a time."""
    mk = Marketplace.of(spark, source)
    days = C.shipping_days("order_purchase_timestamp", "order_delivered_customer_date")
    return mk.orders().select(
        "order_id",
        F.when(F.col("order_status") == "delivered", days).cast("int").alias("shipping_days"),
    )


def order_total(spark: SparkSession, source) -> DataFrame:
    """Price plus freight of every order, 0.00 when it has no items."""
    mk = Marketplace.of(spark, source)
    items = (
        mk.items()
        .withColumn("order_key", C.clean_id("order_id"))
        .groupBy("order_key")
        .agg(F.sum(F.col("price") + F.col("freight_value")).alias("amount"))
    )
    return mk.orders().join(items, "order_key", "left").select(
        "order_id",
        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(20,2)").alias("order_total"),
    )


def hourly_orders(spark: SparkSession, source) -> DataFrame:
    """Orders per purchase hour; the earliest hour with the top count is the peak."""
    mk = Marketplace.of(spark, source)
    per_hour = (
        mk.orders()
        .groupBy(F.hour("order_purchase_timestamp").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .filter(F.col("hour_of_day").isNotNull())
    )
    # At most 24 rows remain, so the peak is found on one tiny frame.
    peak = per_hour.agg(
        F.min_by("hour_of_day", F.struct(-F.col("order_count"), F.col("hour_of_day"))).alias(
            "peak_hour"
        )
    )
    return (
        attach_scalar(per_hour, peak)
        .select(
            F.col("hour_of_day").cast("int").alias("hour_of_day"),
            "order_count",
            (F.col("hour_of_day") == F.col("peak_hour")).alias("is_peak"),
        )
        .orderBy("hour_of_day")
    )


def order_status_mix(spark: SparkSession, source) -> DataFrame:
    """Orders per cleaned status with their share of all orders."""
    mk = Marketplace.of(spark, source)
    per_status = mk.orders().groupBy("order_status").agg(F.count(F.lit(1)).alias("count"))
    return share_of_total(per_status, "count", "pct", 2).orderBy(F.col("count").desc(), "order_status")


def share_of_total(df: DataFrame, count_col: str, out: str, places: int) -> DataFrame:
    """Adds `out` = r(places) of 100 x count / total over an already aggregated frame.

    The total is a one-row aggregate joined back by broadcast, so the grouped
    rows never collapse into a single-partition window.
    """
    total = df.agg(F.sum(count_col).alias("__total"))
    return attach_scalar(df, total).withColumn(
        out, C.pct(F.col(count_col), F.col("__total"), places)
    ).drop("__total")


# ---- oracle statements (DuckDB) -------------------------------------------

_ORDER_FULL_CTE = (
    "WITH "
    + S.CTES
    + """,
ia AS (SELECT ok, sum(price + freight_value) AS amt, sum(price) AS sp, sum(freight_value) AS sf
       FROM i GROUP BY ok),
ra AS (SELECT ok, count(*) AS n, sum(review_score) AS ss FROM r GROUP BY ok),
fo AS (
  SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_state, o.order_status,
         o.order_purchase_timestamp, ia.amt * greatest(coalesce(ra.n, 1), 1) AS total_amount
  FROM o JOIN c ON o.ck = c.ck LEFT JOIN ia ON ia.ok = o.ok LEFT JOIN ra ON ra.ok = o.ok)
"""
)

MONTHLY_SALES_SQL = (
    _ORDER_FULL_CTE
    + """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
       count(*)::BIGINT AS total_orders,
       count(DISTINCT customer_id)::BIGINT AS unique_customers,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM fo WHERE order_status = 'delivered' GROUP BY 1
"""
)

REVENUE_TREND_SQL = (
    _ORDER_FULL_CTE
    + """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*)::BIGINT AS orders,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM fo WHERE order_status = 'delivered' GROUP BY 1
"""
)

STATE_PROFILE_SQL = (
    _ORDER_FULL_CTE
    + f"""
SELECT upper(trim(customer_state)) AS state, count(*)::BIGINT AS orders,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       {S.rnd_money('sum(total_amount)', 'count(total_amount)')} AS avg_order_value
FROM fo WHERE order_status = 'delivered' GROUP BY 1
"""
)

TOP_STATES_SQL = (
    _ORDER_FULL_CTE
    + f"""
SELECT upper(trim(customer_state)) AS state, count(*)::BIGINT AS order_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       {S.rnd_money('sum(total_amount)', 'count(total_amount)')} AS avg_order_value
FROM fo WHERE order_status = 'delivered' GROUP BY 1
ORDER BY total_revenue DESC NULLS LAST, state ASC NULLS FIRST LIMIT 10
"""
)

MONTHLY_REVENUE_SQL = (
    "WITH "
    + S.CTES
    + f"""
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
       count(DISTINCT o.order_id)::BIGINT AS order_count,
       count(DISTINCT o.customer_id)::BIGINT AS unique_customers,
       CAST(sum(i.price + i.freight_value) AS DECIMAL(20,2)) AS total_revenue,
       {S.rnd_money('sum(i.price + i.freight_value)', 'count(*)')} AS avg_order_value
FROM o JOIN i ON i.ok = o.ok WHERE o.order_status = 'delivered' GROUP BY 1
"""
)

ORDER_TOTAL_SQL = (
    "WITH "
    + S.CTES
    + """
SELECT o.order_id,
       CAST(coalesce((SELECT sum(price + freight_value) FROM i WHERE i.ok = o.ok), 0) AS DECIMAL(20,2))
         AS order_total
FROM o
"""
)

SHIPPING_DAYS_SQL = (
    "WITH "
    + S.CTES
    + """
SELECT order_id,
       CASE WHEN order_status = 'delivered'
            THEN CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                                CAST(order_delivered_customer_date AS DATE)) AS INTEGER) END
         AS shipping_days
FROM o
"""
)

HOURLY_ORDERS_SQL = (
    "WITH "
    + S.CTES
    + """,
h AS (SELECT CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour_of_day, count(*)::BIGINT AS order_count
      FROM o GROUP BY 1)
SELECT hour_of_day, order_count,
       hour_of_day = (SELECT hour_of_day FROM h ORDER BY order_count DESC, hour_of_day LIMIT 1) AS is_peak
FROM h
"""
)

ORDER_STATUS_MIX_SQL = (
    "WITH "
    + S.CTES
    + f""",
s AS (SELECT order_status, count(*)::BIGINT AS n FROM o GROUP BY 1)
SELECT order_status, n AS count, {S.rnd('100 * n', '(SELECT sum(n) FROM s)', 2)} AS pct FROM s
"""
)

ORDERS_IN_PERIOD_SQL = (
    "WITH "
    + S.CTES
    + """
SELECT order_id, customer_id, order_status, order_purchase_timestamp FROM o
WHERE order_status = 'delivered'
  AND order_purchase_timestamp BETWEEN TIMESTAMP '2024-11-01 00:00:00' AND TIMESTAMP '2024-11-30 23:59:59'
"""
)

STATE_MONTHLY_REVENUE_SQL = (
    "WITH "
    + S.CTES
    + """,
st AS (SELECT upper(trim(customer_state)) AS state FROM c WHERE customer_state IS NOT NULL
       GROUP BY 1 ORDER BY count(*) DESC, state LIMIT 1),
ia AS (SELECT ok, sum(price + freight_value) AS amt FROM i GROUP BY ok)
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, count(*)::BIGINT AS order_count,
       CAST(sum(ia.amt) AS DECIMAL(20,2)) AS total_revenue
FROM o JOIN ia ON ia.ok = o.ok JOIN c ON c.ck = o.ck
WHERE o.order_status = 'delivered' AND upper(trim(c.customer_state)) = (SELECT state FROM st)
  AND o.order_purchase_timestamp >= TIMESTAMP '2024-01-01' AND o.order_purchase_timestamp < TIMESTAMP '2025-01-01'
GROUP BY 1
"""
)
