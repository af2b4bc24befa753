"""Runs of the shop on lasting tables, against going command by command (all data made up)."""

import datetime as dt
import os
import random

from builders import frame, market, money

from mercato.plans import inventory, operations, stock
from mercato.sources.lasting import LastingTables
from mercato.streaming import jobs


def made_up(seed, n=90):
    """Commands and requests of three months on few products, with rejects of every kind and repeated request ids."""
    rng, commands, requests = random.Random(seed), [], []
    for seq in range(1, n + 1):
        ts, product = dt.datetime(2025, 1 + seq * 3 // (n + 1), 5, 0, seq % 60), rng.choice(["a", "a", "b", "c", "zz"])
        if rng.random() < 0.5:
            kind = rng.choice(["ORDER", "ORDER", "RESTOCK", "ADJUST"])
            qty = -1 if kind == "ORDER" else rng.randint(-4, 4)
            commands.append({"product_id": product, "seq": seq, "ts": ts, "kind": kind, "change_qty": qty, "reference": "r"})
        else:
            requests.append({
                "request_id": f"q{rng.randint(1, n // 3)}", "seq": seq, "ts": ts, "customer_id": rng.choice(["k", "k", "k", "?"]), "product_id": product,
                "seller_id": "s", "price": money(2), "freight_value": rng.choice([money(1), money(1), money(1), None]),
            })
    return commands, requests


STOCK = [{"product_id": "a", "stock_qty": 3, "safety_stock": 2}, {"product_id": "b", "stock_qty": None, "safety_stock": None}, {"product_id": "c", "stock_qty": 0, "safety_stock": 1}]


def shop(commands, requests):
    return {
        "inventory": STOCK, "stock_commands": commands, "order_requests": requests, "customers": [{"customer_id": "k"}], "sellers": [{"seller_id": "s"}],
        "products": [{"product_id": p} for p in "abc"],
    }


def by_definition(commands, requests):
    """Per month the counts that a run reports, and all outcomes by seq."""
    left, safety = {"a": 3, "b": 100, "c": 0}, {"a": 2, "b": 20, "c": 1}
    open_alerts, accepted, outcomes, months, log = ["c"], set(), {}, {}, 0
    rows = sorted([(c["seq"], c, False) for c in commands] + [(r["seq"], r, True) for r in requests], key=lambda x: x[0])
    for seq, row, is_request in rows:
        month = months.setdefault(row["ts"].strftime("%Y-%m"), [0, 0, 0])
        month[is_request] += 1
        product, reason = row["product_id"], None
        have = left.get(product)
        if is_request:
            change, kind = -1, "ORDER"
            if row["request_id"] in accepted:
                reason = "duplicate_request"
            elif row["customer_id"] != "k":
                reason = "unknown_customer"
            elif row["freight_value"] is None:
                reason = "invalid_amount"
        else:
            change, kind = row["change_qty"], row["kind"]
            if kind == "RESTOCK" and change <= 0:
                reason = "non_positive_quantity"
        if reason is None and have is None:
            reason = "nothing" if kind == "RESTOCK" else "product_not_found"
        if reason is None and kind == "ORDER" and have < 1:
            reason = "insufficient_stock"
        if reason is None and have + change < 0:
            reason = "negative_stock"
        outcomes[seq] = reason
        if reason is None:
            left[product], log = have + change, log + 1
            if is_request:
                accepted.add(row["request_id"])
                month[2] += 1
            if kind == "RESTOCK":
                open_alerts = [p for p in open_alerts if p != product]
            if have > safety[product] >= have + change:
                open_alerts.append(product)
        month[3:] = [log, sum(left.values()), len(open_alerts)]
    return [(m, *v) for m, v in sorted(months.items())], outcomes, left


def test_months_carry_stock_alerts_and_requests_on(spark, tmp_path):
    for seed in (2,):
        commands, requests = made_up(seed)
        want, outcomes, left = by_definition(commands, requests)
        mk, root = market(spark, **shop(commands, requests)), str(tmp_path / str(seed))
        assert [tuple(r) for r in operations.monthly_operations(spark, mk, output=root).collect()] == want
        tables = LastingTables(spark, root)
        got = {r.seq: r.reject_reason for r in tables.read("request_outcomes", operations.OUTCOMES).collect()}
        assert got == {r["seq"]: outcomes[r["seq"]] for r in requests}
    # The latest run once more: nothing is doubled, numbers go on from the month before.
    assert [tuple(r) for r in operations.monthly_operations(spark, mk, output=root, months=[want[-1][0]]).collect()] == want
    ids = sorted(r.log_id for r in tables.read("inventory_log", "log_id bigint").collect())
    assert ids == list(range(1, want[-1][4] + 1))
    alerts = operations.current_alerts(tables).collect()
    assert sorted(r.alert_id for r in alerts) == list(range(1, len(alerts) + 1))
    assert sum(r.is_resolved == 0 for r in alerts) == want[-1][6]
    last = list(tables.finished().values())[-1]
    assert {r.product_id: r.stock_qty for r in spark.read.parquet(f"{last}/inventory").collect()} == left


def test_append_jobs_write_once(spark, tmp_path):
    mk, root = market(spark, inventory=STOCK), str(tmp_path)
    for _ in range(2):
        assert [r.product_id for r in inventory.initial_stock_alerts(spark, mk, alert_table=root).collect()] == ["c"]
    assert LastingTables(spark, root).read("stock_alert", "product_id string").count() == 1
    assert stock.closing_inventory(spark, mk).count() == 3


def test_streams_in_several_micro_batches_equal_one_pass(spark, tmp_path):
    commands, requests = made_up(3, 60)
    source = str(tmp_path / "source")
    for name, rows in shop([], []).items():
        if name not in ("stock_commands", "order_requests"):
            frame(spark, name, rows).coalesce(1).write.parquet(os.path.join(source, f"{name}.parquet"))
    frame(spark, "bulk_restocks", []).coalesce(1).write.parquet(os.path.join(source, "bulk_restocks.parquet"))
    ledger = outcomes = None
    for part in range(3):  # each time new files arrive, which repeat the last row that came before
        for name, rows in (("stock_commands", commands), ("order_requests", requests)):
            new = rows[max(len(rows) * part // 3 - 1, 0) : len(rows) * (part + 1) // 3]
            frame(spark, name, new).coalesce(1).write.mode("append").parquet(os.path.join(source, f"{name}.parquet"))
        ledger = jobs.stream_stock_ledger(spark, source, output=str(tmp_path / "ledger")).collect()
        outcomes = jobs.stream_order_intake(spark, source, output=str(tmp_path / "intake")).collect()
    status = jobs.stream_inventory_status(spark, source).collect()
    batch = stock.inventory_ledger(spark, source, write=False).collect()
    assert sorted(map(tuple, ledger), key=repr) == sorted(map(tuple, batch), key=repr)
    assert sorted(map(tuple, outcomes), key=repr) == sorted(map(tuple, stock.place_orders(spark, source, write=False).collect()), key=repr)
    closing = {r.product_id: r.stock_qty for r in stock.closing_inventory(spark, source, write=False).collect()}
    assert {r.product_id: r.stock_qty for r in status} == closing
