"""Stock periods, daily movement, delivery promises and CSV exports on small made-up tables."""

import datetime as dt
import os
import random
from collections import Counter

from builders import market, money

from mercato.plans import promise, stock
from mercato.sources import csv

T0 = dt.datetime(2025, 1, 1)


def stock_commands(n=400, seed=5):
    """One busy product that often runs out, and two that start without stock."""
    rng, out = random.Random(seed), []
    for seq in range(1, n + 1):
        kind = rng.choice(["ORDER"] * 6 + ["RESTOCK", "ADJUST"])
        qty = -1 if kind == "ORDER" else rng.randint(-2, 4)
        out.append({"product_id": rng.choice(["hot"] * 8 + ["zero", "minus"]), "seq": seq, "ts": T0 + dt.timedelta(hours=seq), "kind": kind, "change_qty": qty})
    return out


def test_stockouts_and_daily_movement_follow_the_commands(spark):
    commands = stock_commands()
    opening = {"hot": 2, "zero": 0, "minus": -2}
    mk = market(spark, stock_commands=commands, inventory=[{"product_id": p, "stock_qty": s, "safety_stock": 1} for p, s in opening.items()])
    left, periods, moved = dict(opening), {p: [[0, None, None, 0]] for p, s in opening.items() if s < 1}, Counter()
    for c in commands:
        p, have, change = c["product_id"], left[c["product_id"]], c["change_qty"]
        rejected = have < 1 if c["kind"] == "ORDER" else change <= 0 if c["kind"] == "RESTOCK" else have + change < 0
        if rejected:
            if c["kind"] == "ORDER":
                periods[p][-1][3] += 1
            continue
        left[p] += change
        moved[p, c["ts"].date(), c["kind"]] += abs(change) if c["kind"] == "ORDER" else change
        if have >= 1 > left[p]:
            periods.setdefault(p, []).append([c["seq"], c["ts"], None, 0])
        if have < 1 <= left[p]:
            periods[p][-1][2] = c["ts"]
    got = {tuple(r) for r in stock.stockout_periods(spark, mk).collect()}
    assert got == {(p, *row) for p, rows in periods.items() for row in rows} and len(got) > 10
    days = {(r.product_id, r.day): (r.units_ordered, r.units_restocked, r.units_adjusted) for r in stock.daily_stock_movement(spark, mk).collect()}
    assert days == {(p, d): tuple(moved[p, d, k] for k in ("ORDER", "RESTOCK", "ADJUST")) for p, d, _ in moved}


def delivered(i, state, days, when):
    return (
        {"order_id": f"o{i}", "customer_id": state, "order_status": "delivered", "order_purchase_timestamp": when,
         "order_delivered_customer_date": when + dt.timedelta(days=days), "order_estimated_delivery_date": when},
        {"order_id": f"o{i}", "order_item_id": 1, "product_id": "p", "seller_id": "s", "shipping_limit_date": when, "price": money(1), "freight_value": money(1)},
    )


def test_promises_come_from_earlier_deliveries_of_the_lane(spark, tmp_path):
    early, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 8, 1)
    rows = [delivered(i, "near", 1 + i % 10, early) for i in range(50)] + [delivered(100 + i, "far", 11 + i % 10, early) for i in range(50)]
    rows += [delivered(200, "near", 70, new), delivered(201, "far", 1, new), delivered(202, "unknown", 3, new)]
    tables = {
        "order_headers": [h for h, _ in rows], "order_items": [i for _, i in rows[:-1]], "sellers": [{"seller_id": "s", "seller_state": "SP"}],
        "customers": [{"customer_id": "near", "customer_state": " sp"}, {"customer_id": "far", "customer_state": "AM"}],
    }
    found = promise.delivery_promise(spark, market(spark, **tables), least=30, output=str(tmp_path)).collect()
    assert {r.order_id: (r.promised_days, r.actual_days) for r in found} == {"o200": (9, 70), "o201": (19, 1), "o202": (18, 3)}
    tables["order_headers"] = tables["order_headers"][-3:]
    assert {r.promised_days for r in promise.delivery_promise(spark, market(spark, **tables)).collect()} == {14}


def test_nine_in_ten_promises_are_kept(spark, data_dir):
    rows = promise.delivery_promise(spark, os.path.join(data_dir, "sf0.1")).where("actual_days IS NOT NULL").collect()
    assert len(rows) >= 500 and 0.85 <= sum(r.actual_days <= r.promised_days for r in rows) / len(rows) <= 0.95
    enough = sorted(r.actual_days for r in rows)[-(-9 * len(rows) // 10) - 1]
    assert sum(r.promised_days for r in rows) / len(rows) <= enough + 2


def test_csv_exports_lose_nothing(spark, tmp_path):
    odd = ['a "quoted", text', "line\r\nbreak\n\nand\rmore", " outer  ", "back\\slash\\", '"', '\\"', "﻿mark\r", "🎉é", "NULL", "#x", "'", "a,b", ",", "\t", "007", ""]
    reviews = [
        {"review_id": f"r{i}", "order_id": "o", "review_score": 1, "review_comment_title": t, "review_comment_message": t[::-1],
         "review_creation_date": T0, "review_answer_timestamp": T0 + dt.timedelta(microseconds=i)}
        for i, t in enumerate(odd)
    ]
    mk = market(spark, order_reviews=reviews + reviews[:2] + [{"review_id": None}], category_translation=[{"product_category_name": t, "product_category_name_english": t} for t in odd])
    counts = {r.table_name: tuple(r)[1:] for r in csv.load_csv_exports(spark, mk, output=str(tmp_path)).collect()}
    run = next(tmp_path.iterdir())
    for name in ("order_reviews", "category_translation"):
        want = sorted((tuple(v or None if isinstance(v, str) else v for v in r) for r in mk.table(name).collect()), key=repr)
        assert sorted(map(tuple, spark.read.parquet(f"{run}/tables/{name}.parquet").collect()), key=repr) == want
        texts = [v for r in want for v in r if isinstance(v, str)]
        assert counts[name] == (len(want), sum(v is not None for r in want for v in r), sum(map(len, texts)))
    assert counts["sellers"] == (0, 0, 0)
