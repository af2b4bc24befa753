"""Structured Streaming jobs: the ledger, order intake, review alerts, live status.

Command tables are read as file streams; reference tables are static. Every
micro-batch is one run of the shop (`mercato.plans.operations`): it goes through
the same ledger as the batch jobs, starts from the stock, open alerts and accepted
requests that the last micro-batch left in lasting tables, and adds its own part to
them. A row whose seq is at or below the last seq applied for its product in an
earlier micro-batch is rejected 'late' and changes nothing.

Progress is checkpointed, and a replayed micro-batch takes the place of its first
attempt, so a restart neither repeats nor loses rows. Reading everything in one
micro-batch gives the batch result exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.operators import ledger as L
from mercato.plans.operations import LEDGER, OUTCOMES, first_stock, run_shop
from mercato.session import new_run_dir
from mercato.sources.lasting import LastingTables
from mercato.sources.schemas import SCHEMAS
from mercato.sources.tables import Marketplace


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.getFileStatus(p).isDirectory()


def read_table_stream(
    spark: SparkSession, source: str, name: str, max_files: int | None = None
) -> DataFrame:
    """A table of the source folder as a file stream with its explicit schema."""
    path = f"{source.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source.rstrip("/"))


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _run_shop_stream(spark: SparkSession, source: str, stream: DataFrame, root: str, apply) -> LastingTables:
    """Feeds a stream to `apply(market, run, rows)`, one run of the shop per micro-batch; returns the tables they left.

    A micro-batch that is replayed after a failure takes the place of its first attempt.
    """

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        session = rows.sparkSession
        apply(Marketplace.of(session, source), LastingTables(session, root).begin(f"{batch_id:012d}"), rows)

    _run(stream.writeStream.foreachBatch(run_batch), f"{root}/_checkpoint")
    return LastingTables(spark, root)


def _command_stream(spark: SparkSession, source: str, root: str, max_files: int | None) -> LastingTables:
    """Applies arriving commands and bulk restocks."""
    commands = L.commands_from_tables(
        read_table_stream(spark, source, "stock_commands", max_files), read_table_stream(spark, source, "bulk_restocks", max_files), distinct=False
    )
    once = lambda rows: rows.dropDuplicates(["seq", "position"])
    return _run_shop_stream(spark, source, commands, root, lambda mk, run, rows: run_shop(mk, run, once(rows), None, late=True))


def stream_stock_ledger(
    spark: SparkSession, source: str, output: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The inventory ledger run continuously over arriving commands and bulk restocks; returns all of it.

    Each micro-batch starts from the stock, last seq and open alerts that the
    one before left in lasting tables, and adds its log, alerts and rejects to them.
    """
    tables = _command_stream(spark, source, output or new_run_dir(spark, "stream_stock_ledger"), max_files)
    return tables.read("stock_ledger", LEDGER).select(
        "product_id", "seq", "position", "kind", "change_qty", "applied", "old_stock", "new_stock",
        "safety_stock", "reject_reason", "alert",
    )


def stream_inventory_status(
    spark: SparkSession, source: str, output: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Each product's stock status kept current as commands arrive: the table that the latest micro-batch left."""
    tables = _command_stream(spark, source, output or new_run_dir(spark, "stream_inventory_status"), max_files)
    latest = list(tables.finished().values())[-1:]
    stock = spark.read.parquet(f"{latest[0]}/inventory") if latest else first_stock(Marketplace.of(spark, source))
    return stock.select("product_id", "stock_qty", "safety_stock", C.stock_status("stock_qty", "safety_stock").alias("stock_status"))


def stream_order_intake(
    spark: SparkSession, source: str, output: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Places orders from arriving checkout requests; stock and accepted request ids are carried on in lasting tables."""
    requests = read_table_stream(spark, source, "order_requests", max_files)
    root = output or new_run_dir(spark, "stream_order_intake")
    once = lambda rows: rows.dropDuplicates(["seq"])
    tables = _run_shop_stream(spark, source, requests, root, lambda mk, run, rows: run_shop(mk, run, None, once(rows), late=True))
    return tables.read("request_outcomes", OUTCOMES)


# ---- review alerts --------------------------------------------------------------


def stream_review_alerts(
    spark: SparkSession, source: str, output: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Negative-review alerts raised as reviews arrive; a repeated review alerts once."""
    mk = Marketplace.of(spark, source)
    run = output or new_run_dir(spark, "stream_review_alerts")
    first_item = (
        mk.items()
        .withColumn("order_key", C.clean_id("order_id"))
        .groupBy("order_key")
        .agg(F.min_by("product_id", "order_item_id").alias("product_id"))
    )
    reviews = (
        read_table_stream(spark, source, "order_reviews", max_files)
        .filter(F.col("review_score").between(1, 2))
        .dropDuplicates()
        .withColumn("order_key", C.clean_id("order_id"))
    )
    alerts = reviews.join(first_item, "order_key").select(
        "review_id",
        "order_id",
        "product_id",
        F.lit("NEGATIVE_REVIEW").alias("alert_type"),
        F.format_string("Order %s received score %d", F.col("order_id"), F.col("review_score")).alias("alert_msg"),
        F.lit(0).cast("tinyint").alias("is_resolved"),
        F.col("review_creation_date").alias("created_at"),
    )
    _run(
        alerts.writeStream.format("parquet").option("path", f"{run}/inventory_alert").outputMode("append"),
        f"{run}/_checkpoint",
    )
    schema = (
        "review_id string, order_id string, product_id string, alert_type string, alert_msg string, "
        "is_resolved tinyint, created_at timestamp_ntz"
    )
    return spark.read.schema(schema).parquet(f"{run}/inventory_alert")
