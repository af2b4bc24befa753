"""Runs of the shop on one lasting stock: orders, restocks and adjustments, their log and alerts.

Every run starts from the stock, open alerts and accepted requests that the run
before it left in lasting tables, and adds its own part to them. Monthly batch
runs and the micro-batches of a stream are such runs alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators import ledger as L
from mercato.operators.ranking import global_rank
from mercato.plans.stock import check_requests, order_rows, request_outcomes, resolve_by_next_restock, settle_requests
from mercato.sources.lasting import LastingTables, Run, lasting_root
from mercato.sources.tables import Marketplace

INVENTORY = "product_id string, stock_qty int, safety_stock int, last_updated timestamp_ntz, last_seq bigint"
LEDGER = (
    "product_id string, seq bigint, position int, ts timestamp_ntz, kind string, change_qty int, reference string, applied boolean, "
    "old_stock int, new_stock int, safety_stock int, reject_reason string, alert boolean, bucket bigint"
)
ALERT = (
    "alert_id bigint, product_id string, alert_type string, alert_msg string, is_resolved tinyint, resolved_at timestamp_ntz, created_at timestamp_ntz"
)
ACCEPTED = "request_key string, accepted_seq bigint"
OUTCOMES = "request_id string, seq bigint, accepted boolean, reject_reason string, order_id string, new_stock int"
SUMMARY = "commands bigint, requests bigint, orders_placed bigint, last_log_id bigint, last_alert_id bigint, closing_units bigint, open_alerts bigint"


def first_stock(mk: Marketplace) -> DataFrame:
    """The stock that the first run starts from."""
    return mk.table("inventory").select(
        C.clean_id("product_id").alias("product_id"),
        C.stock_or_default("stock_qty").cast("int").alias("stock_qty"),
        C.safety_or_default("safety_stock").cast("int").alias("safety_stock"),
        "last_updated",
        F.lit(None).cast("long").alias("last_seq"),
    ).dropDuplicates(["product_id"])


def _numbered(rows: DataFrame, order: list, name: str, after: int) -> DataFrame:
    return global_rank(rows, order, name).withColumn(name, F.col(name) + F.lit(after))


def run_shop(mk: Marketplace, run: Run, commands: DataFrame | None, requests: DataFrame | None, late: bool = False) -> DataFrame:
    """One run: applies `commands` and `requests` in (seq, position) order to the stock that earlier runs left.

    Stores this run's parts of the lasting tables: stock_ledger (every command
    with its outcome), request_outcomes, order_headers, order_items, inventory
    (the new snapshot), inventory_log, inventory_alert (alerts raised or
    resolved in this run), open_alert, rejected and summary. With `late`, a row whose
    seq is at or below one that an earlier run applied to its product is
    rejected as 'late', and rows that repeat an earlier run's seq are skipped.
    Returns the run's one-row summary.
    """
    spark = run.spark
    before = run.last("summary", SUMMARY)
    totals = before.first() if before is not None else None
    stock = run.last("inventory", INVENTORY)
    stock = first_stock(mk) if stock is None else stock
    last_seq = stock.select("product_id", "stock_qty", "safety_stock", "last_seq").where("last_seq IS NOT NULL")

    def split_late(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
        """Rows on time, and late ones with the stock they met."""
        if not late or not run.earlier:
            return rows, None
        met = rows.join(last_seq.withColumnRenamed("product_id", key), key, "left")
        is_late = F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False))
        return met.where(~is_late).select(rows.columns), met.where(is_late)

    seen = run.all_earlier("stock_ledger", LEDGER).select("seq", "position") if late else None
    if commands is not None and late:
        commands = commands.join(seen, ["seq", "position"], "left_anti")
    tried = None
    if requests is not None:
        if late:
            requests = requests.join(run.all_earlier("request_outcomes", OUTCOMES).select("seq"), "seq", "left_anti")
        tried = check_requests(mk, requests).join(run.all_earlier("accepted_request", ACCEPTED), "request_key", "left")
        # Checked once; every later step reads the stored rows.
        tried = run.write("checked_request", tried)
    late_commands = late_requests = None
    if commands is not None:
        commands, late_commands = split_late(commands, "product_id")
    if tried is not None:
        valid, late_requests = split_late(tried.where("static_reason IS NULL AND accepted_seq IS NULL"), "product_key")
    inventory = stock.select("product_id", "stock_qty", "safety_stock")
    ledger = settle_requests(valid, inventory, commands) if tried is not None else L.stock_ledger(commands, inventory)
    if late_commands is not None:
        ledger = ledger.unionByName(
            late_commands.select(
                "product_id", "seq", "position", "ts", "kind", F.when(F.col("kind") == "ORDER", -1).otherwise(F.col("change_qty")).cast("int").alias("change_qty"),
                "reference", F.lit(False).alias("applied"), F.col("stock_qty").alias("old_stock"), F.col("stock_qty").alias("new_stock"), "safety_stock",
                F.lit("late").alias("reject_reason"), F.lit(False).alias("alert"), F.lit(-1).cast("long").alias("bucket"),
            )
        )
    ledger = run.write("stock_ledger", ledger)
    applied = ledger.where("applied")

    orders_placed = 0
    if tried is not None:
        if late_requests is not None:
            tried = tried.join(late_requests.select("seq", F.lit(True).alias("is_late")), "seq", "left")
        outcomes = run.write("request_outcomes", request_outcomes(tried, ledger))
        headers, items = order_rows(outcomes.where("accepted"))
        run.write("order_headers", headers)
        run.write("order_items", items)
        accepted = outcomes.where("accepted").select("request_key", F.col("seq").alias("accepted_seq"))
        orders_placed = run.write("accepted_request", accepted).count()
        run.write("rejected_request", outcomes.where("NOT accepted"))
    run.write("rejected_command", ledger.where("reject_reason IS NOT NULL").select("product_id", "seq", "position", "ts", "kind", "change_qty", "reference", "reject_reason"))

    last = applied.groupBy("product_id").agg(F.max_by(F.struct("new_stock", "ts", "seq"), F.struct("seq", "position")).alias("last"))
    closing = stock.join(last, "product_id", "left").select(
        "product_id",
        F.coalesce("last.new_stock", "stock_qty").alias("stock_qty"),
        "safety_stock",
        F.coalesce("last.ts", "last_updated").alias("last_updated"),
        F.greatest("last.seq", "last_seq").alias("last_seq"),
        C.stock_status(F.coalesce("last.new_stock", "stock_qty"), F.col("safety_stock")).alias("stock_status"),
    )
    closing = run.write("inventory", closing)

    log = applied.select(
        "seq", "position", "product_id", (F.col("new_stock") - F.col("old_stock")).alias("change_qty"), "old_stock", "new_stock", F.col("kind").alias("change_type"),
        F.when(F.col("kind") == "ADJUST", F.substring("reference", 1, 32)).alias("reference_id"), F.col("ts").alias("created_at"),
    )
    first_log = totals.last_log_id if totals else 0
    n_log = run.write("inventory_log", _numbered(log, [F.col("seq"), F.col("position")], "log_id", first_log)).count()
    last_alert, open_alerts = _run_alerts(run, stock, applied, totals.last_alert_id if totals else 0)
    n_commands = (ledger if tried is None else ledger.join(tried.select("seq"), "seq", "left_anti")).count()
    units = closing.agg(F.coalesce(F.sum(F.col("stock_qty").cast("long")), F.lit(0))).first()[0]
    summary = run.write("summary", spark.createDataFrame([(n_commands, 0 if tried is None else outcomes.count(), orders_placed, first_log + n_log, last_alert, units, open_alerts)], SUMMARY))
    run.finish()
    return summary


def _run_alerts(run: Run, stock: DataFrame, applied: DataFrame, last_id: int) -> tuple[int, int]:
    """Raise and resolve alerts; returns the highest alert id so far and how many alerts are open now."""
    open_before = run.last("open_alert", ALERT)
    order = [F.col("seq"), F.col("position"), F.col("product_id")]
    raised = applied.where("alert").select(
        "product_id", "seq", "position", "bucket", F.format_string("Stock dropped to %d (safety: %d)", "new_stock", "safety_stock").alias("alert_msg"), F.col("ts").alias("created_at")
    )
    if open_before is None:
        low = stock.where("stock_qty <= safety_stock").select(
            "product_id", F.lit(-1).cast("long").alias("seq"), F.lit(0).alias("position"), F.lit(-1).cast("long").alias("bucket"),
            F.format_string("Initial stock %d is at or below safety level %d", "stock_qty", "safety_stock").alias("alert_msg"), F.lit(None).cast("timestamp_ntz").alias("created_at"),
        )
        raised = low.unionByName(raised)
    raised = _numbered(raised, order, "alert_id", last_id)
    if open_before is not None:
        raised = raised.unionByName(
            open_before.select("product_id", F.lit(-1).cast("long").alias("seq"), F.lit(0).alias("position"), F.lit(-1).cast("long").alias("bucket"), "alert_msg", "created_at", "alert_id")
        )
    restocks = applied.where("kind = 'RESTOCK'").select("product_id", "seq", "position", "bucket", F.col("ts").alias("__restock_ts"))
    resolved = resolve_by_next_restock(raised, restocks).select(
        "alert_id", "product_id", F.lit("LOW_STOCK").alias("alert_type"), "alert_msg", F.col("__resolved_at").isNotNull().cast("tinyint").alias("is_resolved"),
        F.col("__resolved_at").alias("resolved_at"), "created_at",
    )
    alerts = run.write("alert_state", resolved)
    run.write("inventory_alert", alerts.where((F.col("is_resolved") == 1) | (F.col("alert_id") > last_id)))
    still_open = run.write("open_alert", alerts.where("is_resolved = 0"))
    highest = alerts.agg(F.max("alert_id")).first()[0]
    return max(highest or 0, last_id), still_open.count()


def current_alerts(tables: LastingTables) -> DataFrame:
    """All alerts ever raised, each as the latest run that touched it left it."""
    every = tables.read("inventory_alert", ALERT)
    newest = F.max_by(F.struct(*(c for c in every.columns if c != "alert_id")), "is_resolved").alias("a")
    return every.groupBy("alert_id").agg(newest).select("alert_id", "a.*")


def monthly_operations(spark: SparkSession, source, output: str | None = None, months: list[str] | None = None) -> DataFrame:
    """Runs the shop month by month on lasting tables; one row per run so far.

    Each calendar month of the commands' and requests' times is a run that carries
    stock, log numbers, alerts and accepted requests on from the month before.
    `months` (yyyy-MM) names the runs to do or repeat; by default all that have rows.
    """
    mk = Marketplace.of(spark, source)
    tables = LastingTables(spark, lasting_root(spark, mk, "monthly_operations", output))
    month = F.date_format("ts", "yyyy-MM")
    commands = L.commands_from_tables(mk.table("stock_commands"), mk.table("bulk_restocks"))
    requests = mk.table("order_requests").dropDuplicates()
    if months is None:
        found = commands.select(month.alias("m")).union(requests.select(month.alias("m"))).distinct()
        months = sorted(r.m for r in found.collect())
    for name in months:
        run_shop(mk, tables.begin(name), commands.where(month == name), requests.where(month == name))
    rows = []
    for name, folder in tables.finished().items():
        s = spark.read.schema(SUMMARY).parquet(f"{folder}/summary").first()
        rows.append((name, s.commands, s.requests, s.orders_placed, s.last_log_id, s.closing_units, s.open_alerts))
    return spark.createDataFrame(
        rows, "run_month string, commands bigint, requests bigint, orders_placed bigint, last_log_id bigint, closing_units bigint, open_alerts bigint"
    )
