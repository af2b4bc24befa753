"""Streams resume from their checkpoint without repeating or losing rows (data made up)."""

import datetime as dt
import os

from mercato.sources.schemas import SCHEMAS
from mercato.streaming import jobs

T0 = dt.datetime(2025, 1, 1)


def _write(spark, folder, name, rows, part):
    path = os.path.join(folder, f"{name}.parquet")
    schema = SCHEMAS[name]
    df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    df.coalesce(1).write.mode("append").parquet(path)
    return path


def _cmd(pid, seq, kind, qty):
    return {"product_id": pid, "seq": seq, "ts": T0 + dt.timedelta(minutes=seq), "kind": kind, "change_qty": qty}


def test_stock_ledger_stream_restarts_cleanly(spark, tmp_path):
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    _write(spark, src, "inventory", [{"product_id": "p", "stock_qty": 2, "safety_stock": 1}], 0)
    _write(spark, src, "bulk_restocks", [{"seq": 5, "ts": T0, "product_id_list": "p, q", "qty": 3}], 0)
    _write(spark, src, "stock_commands", [_cmd("p", 1, "ORDER", -1), _cmd("p", 2, "ORDER", -1), _cmd("p", 3, "ORDER", -1)], 0)
    first = {(r.seq, r.position): r for r in jobs.stream_stock_ledger(spark, src, output=out).collect()}
    assert [first[(s, 0)].new_stock for s in (1, 2, 3)] == [1, 0, 0]
    assert first[(3, 0)].reject_reason == "insufficient_stock"
    assert first[(5, 1)].new_stock == 3 and first[(5, 2)].reject_reason is None
    # A second file: a new order, a late order (seq 4 < 5, already applied) and a copy of seq 2.
    _write(spark, src, "stock_commands", [_cmd("p", 6, "ORDER", -1), _cmd("p", 4, "ORDER", -1), _cmd("p", 2, "ORDER", -1)], 1)
    rows = jobs.stream_stock_ledger(spark, src, output=out).collect()
    keys = [(r.seq, r.position) for r in rows]
    assert len(keys) == len(set(keys))
    by_key = {(r.seq, r.position): r for r in rows}
    assert by_key[(6, 0)].new_stock == 2
    assert by_key[(4, 0)].reject_reason == "late"
    assert sorted(keys) == sorted([(1, 0), (2, 0), (3, 0), (4, 0), (5, 1), (5, 2), (6, 0)])


def test_review_alert_stream_restarts_cleanly(spark, tmp_path):
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    _write(spark, src, "order_items", [
        {"order_id": "o1", "order_item_id": 1, "product_id": "p", "seller_id": "s", "shipping_limit_date": T0},
        {"order_id": "o2", "order_item_id": 1, "product_id": "q", "seller_id": "s", "shipping_limit_date": T0},
    ], 0)
    review = {"review_id": "r1", "order_id": "o1", "review_score": 1, "review_creation_date": T0}
    _write(spark, src, "order_reviews", [review], 0)
    assert len(jobs.stream_review_alerts(spark, src, output=out).collect()) == 1
    second = {"review_id": "r2", "order_id": "o2", "review_score": 2, "review_creation_date": T0}
    _write(spark, src, "order_reviews", [review, second], 1)
    got = sorted((r.review_id, r.product_id) for r in jobs.stream_review_alerts(spark, src, output=out).collect())
    assert got == [("r1", "p"), ("r2", "q")]
