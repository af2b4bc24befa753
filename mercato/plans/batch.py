"""Batch runs that chain the jobs: the analysis report, chart datasets, full refresh."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans import customers, inventory, load, logistics, payments, products, recommend, sales, stock
from mercato.plans import quality
from mercato.session import new_run_dir
from mercato.sources import sinks
from mercato.sources.schemas import SALES_TABLES
from mercato.sources.tables import REPEATED, Marketplace

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, object], DataFrame]

ANALYSIS: list[tuple[str, Job]] = [
    ("monthly_sales", sales.monthly_sales),
    ("top_states", sales.top_states),
    ("top_categories", products.top_categories),
    ("payment_mix", payments.payment_mix),
    ("delivery_by_state", logistics.delivery_by_state),
    ("repurchase_buckets", customers.repurchase_buckets),
    ("rfm_segments", customers.rfm_segments),
    ("review_vs_delivery", logistics.review_vs_delivery),
    ("top_products", products.top_products),
    ("top_pairs_by_count", recommend.top_pairs_by_count),
    ("inventory_health", inventory.inventory_health),
    ("fastest_turnover", inventory.fastest_turnover),
    ("slowest_turnover", inventory.slowest_turnover),
    ("top_pairs_by_lift", recommend.top_pairs_by_lift),
    ("top_cross_sell", recommend.top_cross_sell),
    ("alert_trend", stock.alert_trend),
]

CHARTS: list[tuple[str, Job]] = [
    ("revenue_trend", sales.revenue_trend),
    ("state_revenue_ranking", sales.state_revenue_ranking),
    ("category_revenue_ranking", products.category_revenue_ranking),
    ("payment_shares", payments.payment_shares),
    ("delivery_bands", logistics.delivery_bands),
    ("review_distribution", logistics.review_distribution),
    ("rfm_labels", customers.rfm_labels),
    ("hourly_orders", sales.hourly_orders),
    ("order_status_mix", sales.order_status_mix),
    ("price_freight_sample", products.price_freight_sample),
    ("state_profile", sales.state_profile),
    ("lift_pair_labels", recommend.lift_pair_labels),
    ("cross_sell_matrix", recommend.cross_sell_matrix),
    ("inventory_health_shares", inventory.inventory_health_shares),
    ("turnover_extremes", inventory.turnover_extremes),
]


def _store(spark: SparkSession, df: DataFrame, path: str) -> int:
    sinks.write_table(df, path)
    return spark.read.parquet(path).count()


def run_analysis_report(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Runs the sixteen analysis queries, stores each result, stops at the first failure."""
    run = new_run_dir(spark, "analysis_report", output)
    source = Marketplace.of(spark, source).with_distinct_rows(new_run_dir(spark, "distinct_rows"))
    rows = []
    for name, job in ANALYSIS:
        rows.append((name, _store(spark, job(spark, source), f"{run}/{name}")))
    return spark.createDataFrame(rows, "query_name string, row_count bigint")


def refresh_chart_datasets(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Stores the fifteen chart datasets; a failing one is reported and the rest still run."""
    run = new_run_dir(spark, "chart_datasets", output)
    source = Marketplace.of(spark, source).with_distinct_rows(new_run_dir(spark, "distinct_rows"))
    rows = []
    for name, job in CHARTS:
        try:
            rows.append((name, _store(spark, job(spark, source), f"{run}/{name}"), True))
        except Exception:  # reported as a failed dataset; the others continue
            rows.append((name, None, False))
    return spark.createDataFrame(rows, "dataset_name string, row_count bigint, ok boolean")


def full_refresh(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Load, opening alerts, row counts, analysis report and chart datasets, in order.

    Later stages read what the load wrote: the eight sales tables come from the
    loaded run, stock tables from the source. A failing stage ends the run and
    later stages are not reported.
    """
    run = new_run_dir(spark, "full_refresh", output)
    mk = Marketplace.of(spark, source)
    stages: list[tuple[str, int, int]] = []

    def loaded() -> Marketplace:
        # The load keeps one row per key.
        return mk.with_tables(**{t: spark.read.parquet(f"{run}/load/{t}") for t in SALES_TABLES}).without_repeats(*REPEATED)

    plan = [
        ("load", lambda: int(load.load_marketplace(spark, mk, run_dir=f"{run}/load").agg(F.sum("kept_rows")).first()[0])),
        ("initial_alerts", lambda: _store(spark, inventory.initial_stock_alerts(spark, mk), f"{run}/inventory_alert")),
        ("row_counts", lambda: _store(spark, quality.table_row_counts(spark, loaded()), f"{run}/row_counts")),
        ("analysis", lambda: int(run_analysis_report(spark, loaded(), output=f"{run}/analysis").agg(F.sum("row_count")).first()[0])),
        ("charts", lambda: int(refresh_chart_datasets(spark, loaded(), output=f"{run}/charts").agg(F.sum("row_count")).first()[0] or 0)),
    ]
    for order, (name, step) in enumerate(plan, start=1):
        try:
            written = step()
        except Exception:
            log.exception("Stage %s failed; the run ends there", name)
            break
        stages.append((name, order, written))
    return spark.createDataFrame(stages, "stage string, stage_order int, rows_written bigint")
