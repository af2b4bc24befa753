"""The stock ledger: stock commands applied per product in sequence.

Rules, per product in (seq, position) order from its opening stock:

* ORDER takes one unit; rejected 'insufficient_stock' when stock < 1;
* RESTOCK adds its quantity; rejected 'non_positive_quantity' when <= 0;
* ADJUST adds a signed quantity; rejected 'negative_stock' if the result < 0;
* without an inventory row ORDER and ADJUST are 'product_not_found' and a
  positive RESTOCK does nothing.

A rejected command changes nothing, so later commands depend on earlier
outcomes and a plain running sum is wrong. The ledger is still computed
without putting a product's whole history into one task:

1. Orders, restocks and non-negative adjustments on a non-negative stock
   compose in closed form. Taking P as the running sum of their deltas and
   m = min(0, running min of P), the stock after a run that started at s is
   P + max(s, -m): orders that would go below zero are exactly the rejected
   ones. Running sums and minima are computed per chunk, where a chunk is a
   product's commands within one of `chunks` equal slices of the seq range.
   A hot product's history is therefore spread over many tasks.
2. Negative adjustments can be rejected whatever the run before them did, so
   they are breakpoints. Per product, a short sequential fold visits only the
   breakpoints and one (sum, min) summary per run, in order, to find the
   stock at the start of each run. Its input is bounded by the number of
   breakpoints plus chunks, not by the number of commands.
3. A product that opens with negative stock is folded command by command:
   until it turns non-negative the closed form does not hold. Such products
   are rare (bad opening data).

`replay_ledger` is the plain one-command-at-a-time model used to check it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import columns as C
from mercato.operators.ranking import attach_scalar
from mercato.session import ship_python_code

KINDS = ("ORDER", "RESTOCK", "ADJUST")

LEDGER_SCHEMA = (
    "product_id string, seq bigint, position int, kind string, change_qty int, applied boolean, "
    "old_stock int, new_stock int, safety_stock int, reject_reason string, alert boolean"
)


def commands_from_tables(stock_commands: DataFrame, bulk_restocks: DataFrame | None, distinct: bool = True) -> DataFrame:
    """Unified command stream: product_id, seq, position, ts, kind, change_qty, reference.

    stock_commands repeat a seq only as copies, so one row per seq is kept
    (position 0). Each non-blank entry of a bulk restock list becomes a RESTOCK
    of the list's quantity at (seq, 1, 2, ...). Without `distinct`, copies stay.
    """
    once = (lambda df: df.dropDuplicates()) if distinct else (lambda df: df)
    cmds = once(stock_commands).select(
        C.clean_id("product_id").alias("product_id"),
        F.col("seq").cast("long").alias("seq"),
        F.lit(0).alias("position"),
        "ts",
        F.upper(F.trim("kind")).alias("kind"),
        F.col("change_qty").cast("int").alias("change_qty"),
        "reference",
    )
    if bulk_restocks is None:
        return cmds
    return cmds.unionByName(bulk_entries(once(bulk_restocks)))


def bulk_entries(bulk_restocks: DataFrame) -> DataFrame:
    """Bulk restock lists exploded to one RESTOCK per non-blank entry; lists have no length limit."""
    ids = F.filter(
        F.transform(F.split(F.col("product_id_list"), ","), lambda x: F.lower(F.trim(x))),
        lambda x: x != "",
    )
    return bulk_restocks.select(
        "seq", "ts", "qty", F.posexplode(ids).alias("__pos", "product_id")
    ).select(
        "product_id",
        F.col("seq").cast("long").alias("seq"),
        (F.col("__pos") + 1).cast("int").alias("position"),
        "ts",
        F.lit("RESTOCK").alias("kind"),
        F.col("qty").cast("int").alias("change_qty"),
        F.lit(None).cast("string").alias("reference"),
    )


def opening_stock(inventory: DataFrame) -> DataFrame:
    """Opening stock per cleaned product id, defaults filled: product_id, s0, safety."""
    return (
        inventory.select(
            C.clean_id("product_id").alias("product_id"),
            C.stock_or_default("stock_qty").alias("s0"),
            C.safety_or_default("safety_stock").alias("safety"),
        )
        .dropDuplicates(["product_id"])
    )


def _fold_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("bucket", T.LongType()),
            T.StructField("seg", T.LongType()),
            T.StructField("run_start", T.LongType()),
            T.StructField("brk_old", T.LongType()),
            T.StructField("brk_new", T.LongType()),
            T.StructField("brk_reason", T.StringType()),
        ]
    )


def _apply_one(kind: str, d: int, s: int) -> tuple[int, str | None]:
    if kind == "ORDER":
        return (s - 1, None) if s >= 1 else (s, "insufficient_stock")
    if kind == "RESTOCK":
        return (s + d, None) if d > 0 else (s, "non_positive_quantity")
    return (s + d, None) if s + d >= 0 else (s, "negative_stock")


def _fold_partition(batches):
    """Sequential pass over segment summaries, product by product.

    Rows arrive hash-partitioned by product and sorted by (product, bucket,
    seg), one per segment: the run of closed-form commands (a = sum of deltas,
    b = -min(0, min prefix), mapping s to a + max(s, b)) followed by at most
    one breakpoint command. One pass with a carried state handles every
    product of the partition, across Arrow batch boundaries.
    """
    current = None
    s = 0
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        pids = pdf["product_id"].to_numpy()
        s0 = pdf["s0"].to_numpy()
        a = pdf["a"].to_numpy()
        b = pdf["b"].to_numpy()
        has_run = pdf["has_run"].to_numpy()
        has_break = pdf["has_break"].to_numpy()
        kinds = pdf["brk_kind"].to_numpy()
        deltas = pdf["brk_d"].to_numpy()
        run_start = np.zeros(n, dtype=np.int64)
        brk_old = np.zeros(n, dtype=np.int64)
        brk_new = np.zeros(n, dtype=np.int64)
        reason: list[str | None] = [None] * n
        for i in range(n):
            if pids[i] != current:
                current = pids[i]
                s = int(s0[i])
            run_start[i] = s
            if has_run[i]:
                s = int(a[i]) + max(s, int(b[i]))
            brk_old[i] = s
            if has_break[i]:
                s, reason[i] = _apply_one(kinds[i], int(deltas[i]), s)
            brk_new[i] = s
        yield pd.DataFrame(
            {
                "product_id": pids,
                "bucket": pdf["bucket"].to_numpy(),
                "seg": pdf["seg"].to_numpy(),
                "run_start": run_start,
                "brk_old": brk_old,
                "brk_new": brk_new,
                "brk_reason": reason,
            }
        )


def with_seq_buckets(df: DataFrame, chunks: int) -> DataFrame:
    """Adds `bucket`: which of `chunks` equal slices of the seq range a row falls in.

    The slices are fixed by the min and max seq alone, so every evaluation of
    a plan assigns a row the same bucket.
    """
    bounds = df.agg(F.min("seq").alias("__lo"), F.max("seq").alias("__hi"))
    width = F.greatest(
        F.lit(1).cast("decimal(38,0)"),
        F.ceil(
            (F.col("__hi").cast("decimal(38,0)") - F.col("__lo").cast("decimal(38,0)") + F.lit(1))
            / F.lit(chunks)
        ),
    )
    return attach_scalar(df, bounds).withColumn(
        "bucket",
        F.floor(
            (F.col("seq").cast("decimal(38,0)") - F.col("__lo").cast("decimal(38,0)")) / width
        ).cast("long"),
    ).drop("__lo", "__hi")


def stock_ledger(commands: DataFrame, inventory: DataFrame, chunks: int = 64) -> DataFrame:
    """One row per command: the ledger with old and new stock, outcome and alert flag.

    `commands` has product_id (cleaned), seq, position, ts, kind, change_qty,
    reference. Output columns follow LEDGER_SCHEMA plus ts, reference and the
    seq chunk (`bucket`) each command was processed in.
    """
    ship_python_code()
    opening = opening_stock(inventory)
    cmds = commands.join(opening, "product_id", "left")
    delta = F.when(F.col("kind") == "ORDER", F.lit(-1)).otherwise(F.col("change_qty"))
    cmds = cmds.withColumn("d", delta.cast("long"))

    known = cmds.filter(F.col("s0").isNotNull())
    unknown = cmds.filter(F.col("s0").isNull()).select(
        "product_id",
        "seq",
        "position",
        "ts",
        "kind",
        "change_qty",
        "reference",
        F.lit(False).alias("applied"),
        F.lit(None).cast("int").alias("old_stock"),
        F.lit(None).cast("int").alias("new_stock"),
        F.lit(None).cast("int").alias("safety_stock"),
        F.when((F.col("kind") == "RESTOCK") & (F.col("change_qty") <= 0), "non_positive_quantity")
        .when(F.col("kind") == "RESTOCK", F.lit(None))
        .otherwise("product_not_found")
        .alias("reject_reason"),
        F.lit(False).alias("alert"),
        F.lit(-1).cast("long").alias("bucket"),
    )

    # Chunks: equal slices of the global seq range.
    known = with_seq_buckets(known, chunks)

    is_break = (F.col("s0") < 0) | ((F.col("kind") == "ADJUST") & (F.col("d") < 0))
    known = known.withColumn("is_break", is_break.cast("int"))
    # Non-positive restocks are rejected whatever the stock: a zero step.
    # Breakpoints take no step in the running sums; the fold applies them.
    step = F.when(
        (F.col("is_break") == 1) | ((F.col("kind") == "RESTOCK") & (F.col("d") <= 0)),
        F.lit(0).cast("long"),
    ).otherwise(F.col("d"))
    known = known.withColumn("step", step)

    # A segment is a chunk's run of closed-form commands up to and including
    # the next breakpoint: seg counts the breakpoints before a row.
    order = [F.col("seq"), F.col("position")]
    w_chunk = Window.partitionBy("product_id", "bucket").orderBy(*order)
    known = known.withColumn(
        "seg",
        F.coalesce(
            F.sum("is_break").over(w_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).cast("long"),
    )
    w_seg = Window.partitionBy("product_id", "bucket", "seg").orderBy(*order)
    zero = F.lit(0).cast("long")
    rows = (
        known.withColumn("P", F.sum("step").over(w_seg.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("m", F.least(zero, F.min("P").over(w_seg.rowsBetween(Window.unboundedPreceding, 0))))
        .withColumn("P_prev", F.col("P") - F.col("step"))
        .withColumn(
            "m_prev",
            F.least(zero, F.coalesce(F.min("P").over(w_seg.rowsBetween(Window.unboundedPreceding, -1)), zero)),
        )
    )
    brk = F.col("is_break") == 1
    segments = rows.groupBy("product_id", "bucket", "seg").agg(
        F.first("s0").alias("s0"),
        F.sum("step").alias("a"),
        (-F.least(zero, F.min("P"))).alias("b"),
        F.max(1 - F.col("is_break")).cast("boolean").alias("has_run"),
        F.max("is_break").cast("boolean").alias("has_break"),
        F.first(F.when(brk, F.col("kind")), ignorenulls=True).alias("brk_kind"),
        F.coalesce(F.first(F.when(brk, F.col("d")), ignorenulls=True), zero).alias("brk_d"),
    )
    folded = (
        segments.repartition("product_id")
        .sortWithinPartitions("product_id", "bucket", "seg")
        .mapInPandas(_fold_partition, schema=_fold_schema())
    )
    joined = rows.join(folded, ["product_id", "bucket", "seg"])
    run_old = F.col("P_prev") + F.greatest(F.col("run_start"), -F.col("m_prev"))
    run_new = F.col("P") + F.greatest(F.col("run_start"), -F.col("m"))
    old = F.when(brk, F.col("brk_old")).otherwise(run_old)
    new = F.when(brk, F.col("brk_new")).otherwise(run_new)
    run_reason = F.when(
        (F.col("kind") == "RESTOCK") & (F.col("d") <= 0), "non_positive_quantity"
    ).when((F.col("kind") == "ORDER") & (run_old < 1), "insufficient_stock")
    reason = F.when(brk, F.col("brk_reason")).otherwise(run_reason)
    resolved = joined.select(
        "product_id",
        "seq",
        "position",
        "ts",
        "kind",
        F.col("d").cast("int").alias("change_qty"),
        "reference",
        reason.isNull().alias("applied"),
        old.cast("int").alias("old_stock"),
        new.cast("int").alias("new_stock"),
        F.col("safety").cast("int").alias("safety_stock"),
        reason.alias("reject_reason"),
        (reason.isNull() & (new <= F.col("safety")) & (F.col("safety") < old)).alias("alert"),
        "bucket",
    )
    unknown = unknown.withColumn(
        "change_qty",
        F.when(F.col("kind") == "ORDER", F.lit(-1)).otherwise(F.col("change_qty")).cast("int"),
    )
    return resolved.unionByName(unknown)


def replay_ledger(commands: pd.DataFrame, inventory: pd.DataFrame) -> pd.DataFrame:
    """One command at a time, in plain Python: the model the ledger must equal.

    Used by tests on small inputs; not a job step.
    """
    stock: dict[str, int] = {}
    safety: dict[str, int] = {}
    for r in inventory.itertuples(index=False):
        pid = str(r.product_id).strip().lower()
        if pid in stock:
            continue
        stock[pid] = 100 if pd.isna(r.stock_qty) else int(r.stock_qty)
        safety[pid] = 20 if pd.isna(r.safety_stock) else int(r.safety_stock)
    out = []
    for r in commands.sort_values(["seq", "position"]).itertuples(index=False):
        pid = r.product_id
        d = -1 if r.kind == "ORDER" else int(r.change_qty)
        if pid not in stock:
            reason = (
                "non_positive_quantity"
                if r.kind == "RESTOCK" and d <= 0
                else None
                if r.kind == "RESTOCK"
                else "product_not_found"
            )
            out.append((pid, r.seq, r.position, r.kind, d, False, None, None, None, reason, False))
            continue
        s = stock[pid]
        new, reason = _apply_one(r.kind, d, s)
        stock[pid] = new
        ok = reason is None
        alert = ok and new <= safety[pid] < s
        out.append((pid, r.seq, r.position, r.kind, d, ok, s, new, safety[pid], reason, alert))
    return pd.DataFrame(
        out,
        columns=[
            "product_id", "seq", "position", "kind", "change_qty", "applied", "old_stock",
            "new_stock", "safety_stock", "reject_reason", "alert",
        ],
    )
