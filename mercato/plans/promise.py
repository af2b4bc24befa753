"""Delivery promises learned from past deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.sources.lasting import store_part
from mercato.sources.tables import Marketplace

#: What an order can be grouped by when it is placed, finest first.
GROUPS = (("seller_state", "customer_state"), ("customer_state",), ())


def learn_delivery_days(deliveries: DataFrame, share: float, least: int) -> DataFrame:
    """Days within which `share` of the deliveries of each group arrived: level, seller_state, customer_state, days.

    Level 0 has the finest groups, the last level all deliveries together. A
    group needs `least` deliveries, except for the last.
    """
    quantile = F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY days)").cast("int")
    found = []
    for level, columns in enumerate(GROUPS):
        rows = deliveries.groupBy(*columns).agg(quantile.alias("days"), F.count(F.lit(1)).alias("n"))
        rows = rows.filter(F.col("n") >= (least if columns else 1))
        states = [F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in GROUPS[0]]
        found.append(rows.select(F.lit(level).alias("level"), *states, "days"))
    return found[0].unionByName(found[1]).unionByName(found[2])


def delivery_promise(
    spark: SparkSession, source, cutoff: str = "2024-07-01 00:00:00", share: float = 0.9, least: int = 300, output: str | None = None
) -> DataFrame:
    """A delivery time for each order purchased from `cutoff` on that `share` of them should keep.

    Learned from orders purchased and delivered before `cutoff`, per pair of
    seller and customer state where there were enough, else per customer state,
    else overall; what was learned is stored for new orders. An order from
    several states takes the longest time. Without earlier deliveries the promise
    is 14 days.
    """
    mk = Marketplace.of(spark, source)
    customers = mk.customers_clean().select("customer_key", C.clean_state("customer_state").alias("customer_state"))
    sellers = mk.table("sellers").select(C.clean_id("seller_id").alias("seller_key"), C.clean_state("seller_state").alias("seller_state")).dropDuplicates(["seller_key"])
    from_states = (
        mk.items().select(C.clean_id("order_id").alias("order_key"), C.clean_id("seller_id").alias("seller_key"))
        .join(sellers, "seller_key").select("order_key", "seller_state").distinct()
    )
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    days = C.shipping_days("order_purchase_timestamp", "order_delivered_customer_date")
    orders = mk.orders().join(customers, "customer_key", "left").join(from_states, "order_key", "left").withColumn("actual_days", F.when(delivered, days))
    start = F.lit(cutoff).cast("timestamp_ntz")
    past = orders.filter(delivered & (F.col("order_purchase_timestamp") < start) & (F.col("order_delivered_customer_date") < start))
    learned = learn_delivery_days(past.withColumn("days", F.greatest("actual_days", F.lit(0))), share, least)
    learned = store_part(spark, mk, "delivery_days", cutoff[:10], learned, output)

    new = orders.filter(F.col("order_purchase_timestamp") >= start)
    for level, columns in enumerate(GROUPS[:2]):
        known = learned.filter(F.col("level") == level).select(*columns, F.col("days").alias(f"days{level}"))
        new = new.join(known, list(columns), "left")
    overall = learned.filter(F.col("level") == 2).agg(F.max("days").alias("days")).first().days
    promise = F.coalesce("days0", "days1", F.lit(14 if overall is None else overall))
    return new.groupBy("order_id").agg(F.max(promise).cast("int").alias("promised_days"), F.max("actual_days").cast("int").alias("actual_days"))
