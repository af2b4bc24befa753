"""Stock bookkeeping built on the ledger: outcomes, snapshot, log, alerts, intake.

Jobs that must store several tables compute the ledger once, write it to a
fresh run folder in shared storage, and derive every other table from that
stored copy, so all outputs agree and lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.functions import sql_text as S
from mercato.operators import ledger as L
from mercato.operators.ranking import global_rank
from mercato.session import new_run_dir, shared_root
from mercato.sources import sinks
from mercato.sources.lasting import LastingTables, lasting_root, store_part
from mercato.sources.tables import Marketplace

LEDGER_COLUMNS = [
    "product_id",
    "seq",
    "position",
    "kind",
    "change_qty",
    "applied",
    "old_stock",
    "new_stock",
    "safety_stock",
    "reject_reason",
    "alert",
]


def _commands(mk: Marketplace, with_bulk: bool = True) -> DataFrame:
    return L.commands_from_tables(mk.table("stock_commands"), mk.table("bulk_restocks") if with_bulk else None)


def ledger_frame(spark: SparkSession, source, chunks: int = 64) -> DataFrame:
    """The full ledger with ts and reference, not stored."""
    mk = Marketplace.of(spark, source)
    return L.stock_ledger(_commands(mk), mk.table("inventory"), chunks=chunks)


def inventory_ledger(
    spark: SparkSession, source, output: str | None = None, write: bool = True, chunks: int = 64
) -> DataFrame:
    """Applies every stock command and bulk entry in sequence; one row per command.

    With `write`, adds its part to lasting tables: the ledger, the closing
    snapshot, the stock log, the alerts with their resolutions and the
    rejected commands, all derived from the stored ledger. A repeated run takes
    the place of the earlier one. Returns the ledger.
    """
    mk = Marketplace.of(spark, source)
    led = ledger_frame(spark, mk, chunks)
    if not write:
        return led.select(*LEDGER_COLUMNS)
    run = LastingTables(spark, lasting_root(spark, mk, "inventory_ledger", output)).begin("commands")
    stored = run.write("ledger", led)
    run.write("inventory", _closing(mk, stored))
    run.write("inventory_log", _change_log(stored))
    run.write("inventory_alert", _alerts(mk, stored))
    run.write("rejected_commands", stored.filter(F.col("reject_reason").isNotNull()))
    run.finish()
    return stored.select(*LEDGER_COLUMNS)


def _closing(mk: Marketplace, led: DataFrame) -> DataFrame:
    inv = mk.table("inventory").select(
        C.clean_id("product_id").alias("product_id"),
        C.stock_or_default("stock_qty").alias("stock_qty"),
        C.safety_or_default("safety_stock").alias("safety_stock"),
        "last_updated",
    ).dropDuplicates(["product_id"])
    last = (
        led.filter("applied")
        .groupBy("product_id")
        .agg(
            F.max_by(F.struct("new_stock", "ts"), F.struct("seq", "position")).alias("__last")
        )
    )
    return inv.join(last, "product_id", "left").select(
        "product_id",
        F.coalesce(F.col("__last.new_stock"), F.col("stock_qty")).cast("int").alias("stock_qty"),
        F.col("safety_stock").cast("int").alias("safety_stock"),
        F.when(F.col("__last").isNotNull(), F.col("__last.ts"))
        .otherwise(F.col("last_updated"))
        .alias("last_updated"),
    )


def closing_inventory(spark: SparkSession, source, output: str | None = None, write: bool = True) -> DataFrame:
    """The inventory snapshot after the ledger: new stock and update time per product.

    With `write`, the new snapshot takes the place of the last one in the
    lasting table; the returned frame is read back from it.
    """
    mk = Marketplace.of(spark, source)
    snap = _closing(mk, ledger_frame(spark, mk))
    if not write:
        return snap
    return store_part(spark, mk, "inventory", "closing", snap, output)


def _change_log(led: DataFrame) -> DataFrame:
    applied = led.filter("applied").select(
        "product_id",
        "seq",
        "position",
        (F.col("new_stock") - F.col("old_stock")).cast("int").alias("change_qty"),
        "old_stock",
        "new_stock",
        F.col("kind").alias("change_type"),
        F.when(F.col("kind") == "ADJUST", F.substring("reference", 1, 32)).alias("reference_id"),
        F.col("ts").alias("created_at"),
    )
    numbered = global_rank(applied, [F.col("seq"), F.col("position")], "log_id")
    return numbered.select(
        "log_id", "product_id", "change_qty", "old_stock", "new_stock", "change_type",
        "reference_id", "created_at",
    )


def inventory_change_log(spark: SparkSession, source) -> DataFrame:
    """One stock-log row per applied change, log_id numbered in (seq, position) order."""
    return _change_log(ledger_frame(spark, source))


def _alerts(mk: Marketplace, led: DataFrame) -> DataFrame:
    """Opening and crossing LOW_STOCK alerts, each closed by the next applied restock."""
    opening = L.opening_stock(mk.table("inventory")).filter(F.col("s0") <= F.col("safety"))
    initial = opening.select(
        "product_id",
        F.lit(0).cast("long").alias("seq"),
        F.lit(-1).alias("position"),
        F.lit(-1).cast("long").alias("bucket"),
        F.format_string("Initial stock %d is at or below safety level %d", "s0", "safety").alias("alert_msg"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
    )
    crossing = led.filter("alert").select(
        "product_id",
        "seq",
        "position",
        "bucket",
        F.format_string("Stock dropped to %d (safety: %d)", "new_stock", "safety_stock").alias("alert_msg"),
        F.col("ts").alias("created_at"),
    )
    alerts = initial.unionByName(crossing)
    restocks = led.filter(F.col("applied") & (F.col("kind") == "RESTOCK")).select(
        "product_id", "seq", "position", "bucket", F.col("ts").alias("__restock_ts")
    )
    return resolve_by_next_restock(alerts, restocks).select(
        "product_id",
        "seq",
        F.lit("LOW_STOCK").alias("alert_type"),
        "alert_msg",
        F.when(F.col("__resolved_at").isNotNull(), 1).otherwise(0).cast("tinyint").alias("is_resolved"),
        F.col("__resolved_at").alias("resolved_at"),
        "created_at",
    )


def resolve_by_next_restock(alerts: DataFrame, restocks: DataFrame) -> DataFrame:
    """Adds `__resolved_at`: the time of the product's first applied restock after each alert.

    An as-of match that stays bounded per task, over the ledger's seq chunks
    (`bucket`): inside each (product, chunk) a window finds the next restock;
    alerts after a chunk's last restock form one tail per chunk, matched to the
    first restock of the next chunk holding one through a window over at most
    two rows per chunk.
    """
    events = alerts.withColumn("__is_alert", F.lit(1)).unionByName(
        restocks.withColumn("__is_alert", F.lit(0)), allowMissingColumns=True
    )
    w_in = Window.partitionBy("product_id", "bucket").orderBy(F.col("seq").desc(), F.col("position").desc())
    events = events.withColumn(
        "__next_in", F.last("__restock_ts", ignorenulls=True).over(w_in.rowsBetween(Window.unboundedPreceding, -1))
    )
    found = events.filter(F.col("__is_alert") == 1)
    firsts = (
        events.filter(F.col("__is_alert") == 0)
        .groupBy("product_id", "bucket")
        .agg(F.min_by("__restock_ts", F.struct("seq", "position")).alias("__first_ts"))
        .withColumn("__tail", F.lit(0))
    )
    tails = (
        found.filter(F.col("__next_in").isNull())
        .select("product_id", "bucket")
        .distinct()
        .withColumn("__first_ts", F.lit(None).cast("timestamp_ntz"))
        .withColumn("__tail", F.lit(1))
    )
    # Per product, later chunks first; a tail sorts before its own chunk's restocks.
    w_b = Window.partitionBy("product_id").orderBy(F.col("bucket").desc(), F.col("__tail").desc())
    cross = (
        tails.unionByName(firsts)
        .withColumn("__next_cross", F.last("__first_ts", ignorenulls=True).over(w_b.rowsBetween(Window.unboundedPreceding, -1)))
        .filter(F.col("__tail") == 1)
        .select("product_id", "bucket", "__next_cross")
    )
    return found.join(cross, ["product_id", "bucket"], "left").withColumn(
        "__resolved_at", F.coalesce("__next_in", "__next_cross")
    )


def stock_alerts(spark: SparkSession, source) -> DataFrame:
    """Low-stock alerts from opening stock and from crossings, closed by later restocks."""
    mk = Marketplace.of(spark, source)
    return _alerts(mk, ledger_frame(spark, mk))


def _review_alerts(mk: Marketplace) -> DataFrame:
    first_item = (
        mk.items()
        .withColumn("order_key", C.clean_id("order_id"))
        .groupBy("order_key")
        .agg(F.min_by("product_id", "order_item_id").alias("product_id"))
    )
    bad = mk.reviews().filter(F.col("review_score") <= 2).withColumn("order_key", C.clean_id("order_id"))
    return bad.join(first_item, "order_key").select(
        "review_id",
        "order_id",
        "product_id",
        F.lit("NEGATIVE_REVIEW").alias("alert_type"),
        F.format_string("Order %s received score %d", F.col("order_id"), F.col("review_score")).alias(
            "alert_msg"
        ),
        F.lit(0).cast("tinyint").alias("is_resolved"),
        F.col("review_creation_date").alias("created_at"),
    )


def negative_review_alerts(spark: SparkSession, source, alert_table: str | None = None) -> DataFrame:
    """One alert per review scored 2 or less, on the product of the order's first item.

    They are this job's part of the lasting alert table, `alert_table` or one that belongs to the source.
    """
    mk = Marketplace.of(spark, source)
    return store_part(spark, mk, "review_alert", "reviews", _review_alerts(mk), alert_table)


def alert_trend(spark: SparkSession, source, opening_time: str = "2025-01-01 00:00:00") -> DataFrame:
    """Alerts raised and resolved per creation month and type.

    Opening-stock alerts have no creation time of their own; they are dated
    at `opening_time`, the start of the command period.
    """
    mk = Marketplace.of(spark, source)
    low = _alerts(mk, ledger_frame(spark, mk)).select(
        "alert_type",
        "is_resolved",
        F.coalesce("created_at", F.lit(opening_time).cast("timestamp_ntz")).alias("created_at"),
    )
    review = _review_alerts(mk).select("alert_type", "is_resolved", "created_at")
    return (
        low.unionByName(review)
        .groupBy(F.date_format("created_at", "yyyy-MM").alias("month"), "alert_type")
        .agg(
            F.count(F.lit(1)).alias("alert_count"),
            F.count_if(F.col("is_resolved") == 1).alias("resolved_count"),
        )
        .withColumn("resolution_rate_pct", C.pct("resolved_count", "alert_count", 2))
        .orderBy("month", "alert_type")
    )


def deduct_stock(spark: SparkSession, source) -> DataFrame:
    """One unit per ORDER command, in sequence, rejecting products without stock."""
    mk = Marketplace.of(spark, source)
    orders = L.commands_from_tables(mk.table("stock_commands"), None).filter(F.col("kind") == "ORDER")
    led = L.stock_ledger(orders, mk.table("inventory"))
    return led.select(
        "product_id",
        "seq",
        F.col("applied").alias("accepted"),
        "old_stock",
        "new_stock",
        "reject_reason",
    )


def restock(spark: SparkSession, source) -> DataFrame:
    """Positive RESTOCK commands summed per inventory product; others rejected or ignored.

    Additions commute, so this is a plain aggregation.
    """
    mk = Marketplace.of(spark, source)
    cmds = L.commands_from_tables(mk.table("stock_commands"), None).filter(
        (F.col("kind") == "RESTOCK") & (F.col("change_qty") > 0)
    )
    added = cmds.groupBy("product_id").agg(
        F.sum(F.col("change_qty").cast("long")).alias("added"), F.count(F.lit(1)).alias("restocks")
    )
    opening = L.opening_stock(mk.table("inventory"))
    return added.join(opening, "product_id").select(
        "product_id",
        "added",
        (F.col("s0") + F.col("added")).cast("long").alias("stock_qty"),
        F.col("safety").cast("int").alias("safety_stock"),
        "restocks",
    )


def bulk_restock(spark: SparkSession, source) -> DataFrame:
    """Every listed product restocked by its list's quantity, each repeat again."""
    mk = Marketplace.of(spark, source)
    entries = L.bulk_entries(mk.table("bulk_restocks").dropDuplicates()).filter(F.col("change_qty") > 0)
    added = entries.groupBy("product_id").agg(F.sum(F.col("change_qty").cast("long")).alias("added"))
    opening = L.opening_stock(mk.table("inventory"))
    return added.join(opening, "product_id").select(
        "product_id", "added", (F.col("s0") + F.col("added")).cast("long").alias("stock_qty")
    )


def adjust_inventory(spark: SparkSession, source) -> DataFrame:
    """Signed corrections in sequence, rejecting unknown products and negative results."""
    mk = Marketplace.of(spark, source)
    adjusts = L.commands_from_tables(mk.table("stock_commands"), None).filter(F.col("kind") == "ADJUST")
    led = L.stock_ledger(adjusts, mk.table("inventory"))
    return led.select(
        "product_id",
        "seq",
        "old_stock",
        "new_stock",
        F.substring("reference", 1, 32).alias("adjustment_reason"),
        "reject_reason",
    )


def _unit_orders(requests: DataFrame) -> DataFrame:
    """Ledger commands that take one unit per request."""
    return requests.select(
        F.col("product_key").alias("product_id"),
        "seq",
        F.lit(0).alias("position"),
        "ts",
        F.lit("ORDER").alias("kind"),
        F.lit(-1).alias("change_qty"),
        F.col("request_id").alias("reference"),
    )


def settle_requests(valid: DataFrame, inventory: DataFrame, commands: DataFrame | None = None) -> DataFrame:
    """The ledger of `commands` and of the valid requests that may take stock, all in sequence on one stock.

    A request may take stock unless an earlier one with its id was accepted.
    The first request of each id always may. Whether later ones may depends on
    the outcome, so they join or leave until that changes nothing; each time only the
    products that this touches are replayed. Outcomes up to the first difference
    are final, so this ends, and with the result of going request by request.
    """
    tries = valid.select("request_key", "product_key", "seq", "ts", "request_id")

    def replay(requests: DataFrame, others: DataFrame | None) -> DataFrame:
        orders = _unit_orders(requests)
        return L.stock_ledger(orders if others is None else others.unionByName(orders), inventory)

    firsts = tries.groupBy("request_key").agg(F.min("seq").alias("seq"), F.count(F.lit(1)).alias("tries"))
    competing = tries.join(firsts.select("request_key", "seq"), ["request_key", "seq"], "left_semi")
    ledger = replay(competing, commands)
    if firsts.filter("tries > 1").isEmpty():
        return ledger
    shared_root(valid.sparkSession)
    ledger = ledger.checkpoint()
    while True:
        got = ledger.filter("applied").join(competing, "seq").groupBy("request_key").agg(F.min("seq").alias("got"))
        now = tries.join(got, "request_key", "left").filter("got IS NULL OR seq <= got").drop("got").checkpoint()
        moved = now.join(competing, "seq", "left_anti").unionByName(competing.join(now, "seq", "left_anti"))
        products = moved.select("product_key").distinct().checkpoint()
        if products.isEmpty():
            return ledger
        touched = products.withColumnRenamed("product_key", "product_id")
        again = replay(now.join(products, "product_key", "left_semi"), None if commands is None else commands.join(touched, "product_id", "left_semi"))
        ledger, competing = ledger.join(touched, "product_id", "left_anti").unionByName(again).checkpoint(), now


def check_requests(mk: Marketplace, requests: DataFrame) -> DataFrame:
    """The requests with cleaned keys and `static_reason`, the first failing check that needs no stock."""
    rows = requests.withColumns({f"{c}_key": C.clean_id(f"{c}_id") for c in ("request", "customer", "seller", "product")})
    for name in ("customer", "seller", "product"):
        known = mk.table(f"{name}s").select(C.clean_id(f"{name}_id").alias(f"{name}_key")).distinct()
        rows = rows.join(known.withColumn(f"__{name}", F.lit(True)), f"{name}_key", "left")
    stocked = mk.table("inventory").select(C.clean_id("product_id").alias("product_key"), F.lit(True).alias("__stocked")).distinct()
    invalid = F.col("price").isNull() | F.col("freight_value").isNull() | (F.col("price") < 0) | (F.col("freight_value") < 0)
    reason = (
        F.when(F.col("__customer").isNull(), "unknown_customer")
        .when(F.col("__seller").isNull(), "unknown_seller")
        .when(invalid, "invalid_amount")
        .when(F.col("__product").isNull() | F.col("__stocked").isNull(), "product_not_found")
    )
    return rows.join(stocked, "product_key", "left").withColumn("static_reason", reason).drop("__customer", "__seller", "__product", "__stocked")


def request_outcomes(checked: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per checked request with its outcome and the stock it met.

    Columns `accepted_seq` (an earlier run accepted the id) and `is_late` of
    `checked` are heeded where present.
    """
    flag = lambda name, kind: F.col(name) if name in checked.columns else F.lit(None).cast(kind)
    taken = ledger.select("seq", "applied", "old_stock", "new_stock", "safety_stock", "alert", F.col("reject_reason").alias("stock_reason"))
    rows = checked.join(taken, "seq", "left")
    got = rows.filter("applied").groupBy("request_key").agg(F.min("seq").alias("got"))
    reason = (
        F.when(flag("accepted_seq", "long").isNotNull() | (F.col("seq") > F.col("got")), "duplicate_request")
        .when(F.col("static_reason").isNotNull(), F.col("static_reason"))
        .when(flag("is_late", "boolean"), "late")
        .when(~F.coalesce("applied", F.lit(False)), F.coalesce("stock_reason", F.lit("insufficient_stock")))
    )
    accepted = reason.isNull()
    return rows.join(got, "request_key", "left").select(
        "request_id", "seq", accepted.alias("accepted"), reason.alias("reject_reason"),
        F.when(accepted, F.md5(F.col("request_id"))).alias("order_id"),
        F.when(accepted, F.col("new_stock")).cast("int").alias("new_stock"),
        "ts", "customer_id", "product_id", "product_key", "seller_id", "price", "freight_value", "request_key", "old_stock", "safety_stock", "alert",
    )


def order_rows(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The order_headers and order_items rows of accepted requests."""
    headers = accepted.select(
        "order_id",
        "customer_id",
        F.lit("created").alias("order_status"),
        F.col("ts").alias("order_purchase_timestamp"),
        F.lit(None).cast("timestamp_ntz").alias("order_approved_at"),
        F.lit(None).cast("timestamp_ntz").alias("order_delivered_carrier_date"),
        F.lit(None).cast("timestamp_ntz").alias("order_delivered_customer_date"),
        (F.col("ts") + F.expr("INTERVAL 14 DAYS")).alias("order_estimated_delivery_date"),
    )
    items = accepted.select(
        "order_id",
        F.lit(1).alias("order_item_id"),
        "product_id",
        "seller_id",
        (F.col("ts") + F.expr("INTERVAL 3 DAYS")).alias("shipping_limit_date"),
        "price",
        "freight_value",
    )
    return headers, items


OUTCOME_COLUMNS = ["request_id", "seq", "accepted", "reject_reason", "order_id", "new_stock"]


def place_orders(
    spark: SparkSession, source, output: str | None = None, write: bool = True
) -> DataFrame:
    """Checkout requests to orders and items, one unit of stock each, all or nothing.

    Static checks (customer, seller, amounts, product) need no order. Requests
    that pass take stock through the ledger in seq order, unless an earlier one
    with the same id was accepted. A rejected request writes nothing.
    """
    mk = Marketplace.of(spark, source)
    checked = check_requests(mk, mk.table("order_requests").dropDuplicates())
    run = new_run_dir(spark, "place_orders", output)
    if write:
        # Checked once; the search for repeated tries and the outcomes read the stored rows.
        sinks.write_table(checked, f"{run}/checked_requests")
        checked = spark.read.schema(checked.schema).parquet(f"{run}/checked_requests")
    outcomes = request_outcomes(checked, settle_requests(checked.filter("static_reason IS NULL"), mk.table("inventory")))
    if not write:
        return outcomes.select(*OUTCOME_COLUMNS)
    # Orders, items, log, alerts and stock all derive from the stored outcomes, so the ledger runs once.
    sinks.write_table(outcomes, f"{run}/outcomes")
    stored = spark.read.parquet(f"{run}/outcomes")
    ok = stored.filter("accepted")
    headers, items = order_rows(ok)
    sinks.append(headers, f"{run}/order_headers")
    sinks.append(items, f"{run}/order_items")
    sinks.append(
        ok.select(
            F.col("product_key").alias("product_id"),
            F.lit(-1).alias("change_qty"),
            "old_stock",
            "new_stock",
            F.lit("ORDER").alias("change_type"),
            F.lit(None).cast("string").alias("reference_id"),
            F.col("ts").alias("created_at"),
        ),
        f"{run}/inventory_log",
    )
    sinks.append(
        ok.filter("alert").select(
            F.col("product_key").alias("product_id"),
            F.lit("LOW_STOCK").alias("alert_type"),
            F.format_string("Stock dropped to %d (safety: %d)", "new_stock", "safety_stock").alias("alert_msg"),
            F.lit(0).cast("tinyint").alias("is_resolved"),
            F.lit(None).cast("timestamp_ntz").alias("resolved_at"),
            F.col("ts").alias("created_at"),
        ),
        f"{run}/inventory_alert",
    )
    after = ok.groupBy(F.col("product_key").alias("product_id")).agg(F.min("new_stock").alias("__after"))
    inv_after = L.opening_stock(mk.table("inventory")).join(after, "product_id", "left").select(
        "product_id",
        F.coalesce("__after", "s0").cast("int").alias("stock_qty"),
        F.col("safety").cast("int").alias("safety_stock"),
    )
    sinks.write_table(inv_after, f"{run}/inventory")
    sinks.write_table(stored.filter(~F.col("accepted")), f"{run}/rejected_requests")
    return stored.select(*OUTCOME_COLUMNS)


def daily_stock_movement(spark: SparkSession, source) -> DataFrame:
    """Units ordered, restocked and adjusted per product and day, for trend charts."""
    moved = F.col("new_stock").cast("long") - F.col("old_stock")
    units = lambda kind, sign: F.coalesce(F.sum(F.when(F.col("kind") == kind, moved * sign)), F.lit(0)).cast("long")
    return (
        ledger_frame(spark, source).filter("applied")
        .groupBy("product_id", F.to_date("ts").alias("day"))
        .agg(units("ORDER", -1).alias("units_ordered"), units("RESTOCK", 1).alias("units_restocked"), units("ADJUST", 1).alias("units_adjusted"))
    )


def stockout_periods(spark: SparkSession, source) -> DataFrame:
    """Every period in which a product was out of stock, with the orders turned away in it, to judge missed sales.

    The ledger's rows are matched to the start of their period inside each seq
    chunk; a period that reaches across chunks is carried over from one row per
    chunk, so a product's whole history never meets in one task.
    """
    mk = Marketplace.of(spark, source)
    led = ledger_frame(spark, mk).filter("old_stock IS NOT NULL")
    starts, ends = F.col("applied") & (F.col("old_stock") >= 1) & (F.col("new_stock") < 1), F.col("applied") & (F.col("old_stock") < 1) & (F.col("new_stock") >= 1)
    missed = (F.col("kind") == "ORDER") & ~F.col("applied")
    rows = led.select("product_id", "bucket", "seq", "position", "ts", starts.alias("starts"), ends.alias("ends"), missed.alias("missed")).filter("starts OR ends OR missed")
    opening = L.opening_stock(mk.table("inventory")).filter("s0 < 1").select(
        "product_id", F.lit(-1).cast("long").alias("bucket"), F.lit(0).cast("long").alias("seq"), F.lit(-1).alias("position"), F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(True).alias("starts"), F.lit(False).alias("ends"), F.lit(False).alias("missed"),
    )
    run = new_run_dir(spark, "stockout_periods")
    sinks.write_table(rows.unionByName(opening), f"{run}/changes")
    rows = spark.read.parquet(f"{run}/changes")
    own_start = F.when(F.col("starts"), F.col("seq"))
    inside = Window.partitionBy("product_id", "bucket").orderBy("seq", "position").rowsBetween(Window.unboundedPreceding, 0)
    over_chunks = Window.partitionBy("product_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("product_id", "bucket").agg(F.max(own_start).alias("last")).withColumn("carried", F.last("last", ignorenulls=True).over(over_chunks)).drop("last")
    return (
        rows.withColumn("start_seq", F.last(own_start, ignorenulls=True).over(inside))
        .join(carried, ["product_id", "bucket"])
        .groupBy("product_id", F.coalesce("start_seq", "carried").alias("start_seq"))
        .agg(F.max(F.when(F.col("starts"), F.col("ts"))).alias("started_at"), F.max(F.when(F.col("ends"), F.col("ts"))).alias("ended_at"), F.count_if("missed").alias("missed_orders"))
    )


# ---- oracle statements (DuckDB) -------------------------------------------

_OPENING = """
op AS (SELECT DISTINCT ON (lower(trim(product_id))) lower(trim(product_id)) AS product_id,
              coalesce(stock_qty, 100) AS s0, coalesce(safety_stock, 20) AS safety
       FROM inventory)
"""

RESTOCK_SQL = (
    "WITH "
    + _OPENING
    + """,
rs AS (SELECT lower(trim(product_id)) AS product_id, sum(change_qty) AS added, count(*) AS n
       FROM (SELECT DISTINCT ON (seq) * FROM stock_commands)
       WHERE upper(trim(kind)) = 'RESTOCK' AND change_qty > 0 GROUP BY 1)
SELECT rs.product_id, rs.added::BIGINT AS added, (op.s0 + rs.added)::BIGINT AS stock_qty,
       CAST(op.safety AS INTEGER) AS safety_stock, rs.n::BIGINT AS restocks
FROM rs JOIN op USING (product_id)
"""
)

BULK_RESTOCK_SQL = (
    "WITH "
    + _OPENING
    + """,
e AS (SELECT lower(trim(x)) AS product_id, qty
      FROM (SELECT DISTINCT ON (seq) * FROM bulk_restocks), unnest(string_split(product_id_list, ',')) AS t(x)
      WHERE trim(x) <> '' AND qty > 0),
a AS (SELECT product_id, sum(qty) AS added FROM e GROUP BY 1)
SELECT a.product_id, a.added::BIGINT AS added, (op.s0 + a.added)::BIGINT AS stock_qty
FROM a JOIN op USING (product_id)
"""
)

NEGATIVE_REVIEW_ALERTS_SQL = (
    "WITH "
    + S.CTES
    + """,
fi AS (SELECT ok, arg_min(product_id, order_item_id) AS product_id FROM i GROUP BY ok)
SELECT r.review_id, r.order_id, fi.product_id, 'NEGATIVE_REVIEW' AS alert_type,
       'Order ' || r.order_id || ' received score ' || r.review_score AS alert_msg,
       CAST(0 AS TINYINT) AS is_resolved, r.review_creation_date AS created_at
FROM r JOIN fi ON fi.ok = r.ok WHERE r.review_score <= 2
"""
)

# With orders alone the ledger has a closed form: per product the first
# max(opening, 0) orders in seq order are accepted.
DEDUCT_STOCK_SQL = (
    "WITH "
    + _OPENING
    + """,
od AS (SELECT lower(trim(product_id)) AS product_id, seq,
              row_number() OVER (PARTITION BY lower(trim(product_id)) ORDER BY seq) AS k
       FROM (SELECT DISTINCT ON (seq) * FROM stock_commands) WHERE upper(trim(kind)) = 'ORDER')
SELECT od.product_id, od.seq, coalesce(od.k <= op.s0, false) AS accepted,
       CASE WHEN op.s0 IS NULL THEN NULL WHEN op.s0 <= 0 THEN op.s0 ELSE greatest(op.s0 - (od.k - 1), 0) END::INTEGER
         AS old_stock,
       CASE WHEN op.s0 IS NULL THEN NULL WHEN op.s0 <= 0 THEN op.s0 ELSE greatest(op.s0 - od.k, 0) END::INTEGER
         AS new_stock,
       CASE WHEN op.s0 IS NULL THEN 'product_not_found' WHEN od.k > op.s0 THEN 'insufficient_stock' END
         AS reject_reason
FROM od LEFT JOIN op USING (product_id)
"""
)
