"""Constrained loading of the marketplace exports, parent tables first.

Each table is read with its explicit schema, cleaned, checked (NOT NULL,
value rules, references to already *kept* parents), de-duplicated on its key
and written. Rejected rows carry their reason and a copy count, so a row
repeated many times is stored once. Children check their references against
the parents as written, so a rejected parent rejects its children too. Every
rejected row keeps the first rule it failed: not_null, check, missing_parent
or duplicate_key.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.session import new_run_dir, shared_root
from mercato.sources import sinks
from mercato.sources.schemas import PRIMARY_KEYS, SALES_TABLES, SCHEMAS
from mercato.sources.tables import Marketplace

ID_COLUMNS = {"customer_id", "customer_unique_id", "seller_id", "product_id", "order_id", "review_id"}

# Columns that may be NULL; every other column of a loaded table is required.
OPTIONAL = {
    "products": {
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    },
    "order_headers": {"order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"},
    "order_reviews": {"review_comment_title", "review_comment_message", "review_answer_timestamp"},
}


def _value_rules(name: str) -> list[Column]:
    """Value rules of a table; a rule evaluating to NULL passes."""
    rules = {
        "order_headers": lambda: [F.col("order_status").isin(*C.ORDER_STATUSES)],
        "order_items": lambda: [F.col("price") >= 0, F.col("freight_value") >= 0],
        "order_payments": lambda: [F.col("payment_value") >= 0, F.col("payment_installments") >= 1],
        "order_reviews": lambda: [F.col("review_score").between(1, 5)],
    }
    return rules.get(name, list)()


# References to parent tables: (child column, parent table, parent column).
PARENTS = {
    "products": [("product_category_name", "category_translation", "product_category_name")],
    "order_headers": [("customer_id", "customers", "customer_id")],
    "order_items": [
        ("order_id", "order_headers", "order_id"),
        ("product_id", "products", "product_id"),
        ("seller_id", "sellers", "seller_id"),
    ],
    "order_reviews": [("order_id", "order_headers", "order_id")],
}


def clean_table(name: str, df: DataFrame) -> DataFrame:
    """Trim strings (empty to NULL), lower-case ids, names and status, upper-case states."""
    cols = []
    for field in SCHEMAS[name].fields:
        c = field.name
        if field.dataType.typeName() != "string":
            cols.append(F.col(c))
            continue
        if c == "product_category_name":
            e = C.clean_category_name(c)
        elif c == "product_category_name_english":
            e = C.clean_english_name(c)
        elif c in ID_COLUMNS or c == "order_status":
            e = F.lower(C.blank_to_null(c))
        elif c.endswith("_state"):
            e = F.upper(C.blank_to_null(c))
        else:
            e = C.blank_to_null(c)
        cols.append(e.alias(c))
    return df.select(*cols)


def _first_failure(
    name: str, df: DataFrame, kept: dict[str, DataFrame], unique_person: bool = False
) -> DataFrame:
    """Adds `reason`: the first failing rule, or NULL when the row passes.

    With `unique_person`, customers also keep one row per customer_unique_id,
    as the source schema declared it unique (which drops repeat buyers' later
    customer ids and, through the references, their orders).
    """
    required = [c for c in df.columns if c not in OPTIONAL.get(name, set())]
    not_null = F.lit(False)
    for c in required:
        not_null = not_null | F.col(c).isNull()
    check = F.lit(False)
    for rule in _value_rules(name):
        check = check | ~F.coalesce(rule, F.lit(True))
    keys = list(PRIMARY_KEYS[name])
    others = [c for c in df.columns if c not in keys]
    # Repeated rows first collapse into one row with a copy count (combined
    # map-side, so a key repeated on a third of all rows never reaches one task as rows).
    out = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    missing = F.lit(False)
    # The reference that is part of the key comes last: rows then already lie together by key.
    for i, (ccol, parent, pcol) in enumerate(sorted(PARENTS.get(name, []), key=lambda ref: ref[0] == keys[0])):
        flag = f"__p{i}"
        found = kept[parent].select(F.col(pcol).alias(ccol)).distinct().withColumn(flag, F.lit(True))
        out = out.join(found, ccol, "left")
        missing = missing | (F.col(ccol).isNotNull() & F.col(flag).isNull())
    reason = (
        F.when(not_null, "not_null").when(check, "check").when(missing, "missing_parent")
    )
    out = out.withColumn("reason", reason).select(*df.columns, "reason", "copies")
    # Among passing rows one per key is kept, the smallest; every other copy is
    # a duplicate. Failed rows take no part and are spread by their content.
    passed = F.col("reason").isNull()
    apart = F.when(~passed, F.xxhash64(*df.columns))
    place = F.row_number().over(Window.partitionBy(*keys, apart).orderBy(*others))
    marked = out.withColumn("__is_kept", passed & (place == 1))
    if unique_person and name == "customers":
        # The person id is unique too: of the kept rows, the smallest customer_id per person stays.
        least = F.min(F.when(F.col("__is_kept"), F.col("customer_id"))).over(Window.partitionBy("customer_unique_id"))
        marked = marked.withColumn("__is_kept", F.col("__is_kept") & (F.col("customer_id") == least))
    one = F.col("__is_kept").cast("long")
    accepted = F.struct(F.lit(None).cast("string").alias("reason"), one.alias("copies"))
    rejected = F.struct(F.coalesce("reason", F.lit("duplicate_key")).alias("reason"), (F.col("copies") - one).alias("copies"))
    parts = F.filter(F.array(accepted, rejected), lambda part: part["copies"] > 0)
    return marked.select(*df.columns, F.explode(parts).alias("part")).select(*df.columns, "part.*")


# Tables by depth in the key graph: a level only references earlier levels, so
# the tables of one level load concurrently.
LEVELS = (
    ("customers", "sellers", "category_translation", "order_payments"),
    ("products", "order_headers"),
    ("order_items", "order_reviews"),
)


def _load(
    spark: SparkSession, source, run: str | None, unique_person: bool = False
) -> list[tuple[str, int, int, DataFrame]]:
    """Loads every table parent-first; returns (name, input rows, kept rows, checked) per table.

    With a run folder, accepted rows are written to `<run>/<table>` and
    rejected rows with their reason to `<run>/rejected/<table>`, both from the
    checked rows in `<run>/checked/<table>`, and children check references against the accepted tables as written.
    """
    mk = Marketplace.of(spark, source)
    kept: dict[str, DataFrame] = {}
    results: dict[str, tuple[str, int, int, DataFrame]] = {}

    def one(name: str) -> tuple[str, int, int, DataFrame, DataFrame]:
        raw = mk.table(name)
        checked = _first_failure(name, clean_table(name, raw), kept, unique_person)
        if run is not None:
            # Stored first, so that the checks run once for both kinds of rows.
            checked = spark.read.schema(checked.schema).parquet(sinks.write_table(checked, f"{run}/checked/{name}"))
        accepted = checked.filter(F.col("reason").isNull()).drop("reason", "copies")
        if run is None:
            return name, 0, 0, checked, accepted
        sinks.write_table(accepted, f"{run}/{name}")
        sinks.write_table(checked.filter(F.col("reason").isNotNull()), f"{run}/rejected/{name}")
        stored = spark.read.parquet(f"{run}/{name}")
        return name, raw.count(), stored.count(), checked, stored

    for level in LEVELS:
        if run is None:
            done = [one(n) for n in level]
        else:
            with ThreadPoolExecutor(max_workers=len(level)) as pool:
                done = list(pool.map(one, level))
        for name, n_in, n_kept, checked, accepted in done:
            kept[name] = accepted
            results[name] = (name, n_in, n_kept, checked)
    return [results[n] for n in SALES_TABLES]


def load_marketplace(
    spark: SparkSession,
    source,
    output: str | None = None,
    run_dir: str | None = None,
    unique_person: bool = False,
) -> DataFrame:
    """Loads the eight sales tables and reports input, kept and rejected rows per table.

    Accepted rows go to `<run>/<table>`, rejected rows with their reason to
    `<run>/rejected/<table>`; the run folder is fresh for every call unless a
    caller names it with `run_dir`.
    """
    run = run_dir or new_run_dir(spark, "load_marketplace", output)
    rows = [
        (name, n_in, n_kept, n_in - n_kept)
        for name, n_in, n_kept, _ in _load(spark, source, run, unique_person)
    ]
    return spark.createDataFrame(
        rows, "table_name string, input_rows bigint, kept_rows bigint, rejected_rows bigint"
    )


def load_reject_summary(
    spark: SparkSession, source, output: str | None = None, unique_person: bool = False
) -> DataFrame:
    """Rejected rows of the marketplace load per table and first failing rule.

    The load runs into a fresh run folder, parents before children, and the
    summary is read from the stored rejected rows.
    """
    run = new_run_dir(spark, "load_reject_summary", output)
    _load(spark, source, run, unique_person)
    frames = [
        spark.read.parquet(f"{run}/rejected/{name}")
        .groupBy("reason")
        .agg(F.sum("copies").alias("rejected_rows"))
        .select(F.lit(name).alias("table_name"), "reason", "rejected_rows")
        for name in SALES_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_partitioned_orders(
    spark: SparkSession, source, output: str | None = None
) -> DataFrame:
    """Stores each order once in folders by status and purchase month; reruns replace it.

    Filters on status or month then read only matching folders. Returns one
    row per written folder with its order count, read back from storage.
    """
    mk = Marketplace.of(spark, source)
    path = output or f"{shared_root(spark)}/mercato/orders_by_status_month"
    orders = (
        mk.table("order_headers")
        .dropDuplicates()
        .withColumn("order_status", C.clean_status("order_status"))
        .withColumn("purchase_month", F.date_format("order_purchase_timestamp", "yyyy-MM"))
    )
    sinks.write_table(
        orders,
        path,
        mode="overwrite",
        partition_by=["order_status", "purchase_month"],
        sort_within=["order_purchase_timestamp"],
    )
    return (
        spark.read.parquet(path)
        .groupBy("order_status", "purchase_month")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
