"""Restock planning: expected demand for the next days against stock on hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators import ledger as L
from mercato.operators.ranking import attach_scalar
from mercato.sources.tables import Marketplace


def restock_forecast(
    spark: SparkSession,
    source,
    horizon_days: int = 7,
    window_days: int = 28,
    recent_weight: float = 0.7,
) -> DataFrame:
    """Seven-day stock need per product from its past turnover.

    The daily rate blends the product's ORDER commands over the last
    `window_days` of the command period with its long-run rate in the sales
    history (item rows per day of history). The forecast over `horizon_days`
    is compared with the stock after the ledger: restock_qty is what brings
    stock back to forecast plus safety stock, and days_of_cover is how long the
    stock lasts at that rate.
    """
    mk = Marketplace.of(spark, source)
    cmds = L.commands_from_tables(mk.table("stock_commands"), None)
    led = L.stock_ledger(cmds, mk.table("inventory"))
    last = led.filter("applied").groupBy("product_id").agg(
        F.max_by("new_stock", F.struct("seq", "position")).alias("__closing")
    )
    opening = L.opening_stock(mk.table("inventory"))
    stock_now = opening.join(last, "product_id", "left").select(
        "product_id",
        F.coalesce("__closing", "s0").alias("current_stock"),
        F.col("safety").alias("safety_stock"),
    )

    end = cmds.agg(F.max("ts").alias("__end"))
    recent = (
        attach_scalar(cmds.filter(F.col("kind") == "ORDER"), end)
        .filter(F.col("ts") > F.col("__end") - F.expr(f"INTERVAL {window_days} DAYS"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("__recent_units"))
    )
    items = mk.items().withColumn("product_id", C.clean_id("product_id"))
    span = items.agg(
        F.greatest(
            F.lit(1),
            F.datediff(F.max("shipping_limit_date"), F.min("shipping_limit_date")) + 1,
        ).alias("__days")
    )
    history = attach_scalar(items.groupBy("product_id").agg(F.count(F.lit(1)).alias("__units")), span)
    rates = (
        stock_now.join(recent, "product_id", "left")
        .join(history.select("product_id", "__units", "__days"), "product_id", "left")
        .withColumn("__recent_rate", F.coalesce(F.col("__recent_units"), F.lit(0)) / F.lit(float(window_days)))
        .withColumn("__history_rate", F.coalesce(F.col("__units") / F.col("__days"), F.lit(0.0)))
        .withColumn(
            "daily_rate",
            F.lit(recent_weight) * F.col("__recent_rate") + F.lit(1 - recent_weight) * F.col("__history_rate"),
        )
    )
    forecast = F.col("daily_rate") * F.lit(float(horizon_days))
    need = F.ceil(forecast) + F.col("safety_stock") - F.col("current_stock")
    return rates.select(
        "product_id",
        F.round("daily_rate", 4).alias("daily_rate"),
        F.round(forecast, 2).alias("forecast_units"),
        F.col("current_stock").cast("int").alias("current_stock"),
        F.col("safety_stock").cast("int").alias("safety_stock"),
        F.greatest(F.lit(0), need).cast("int").alias("restock_qty"),
        F.when(F.col("daily_rate") > 0, F.round(F.col("current_stock") / F.col("daily_rate"), 1)).alias(
            "days_of_cover"
        ),
    )
