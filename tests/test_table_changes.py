"""Deletes, new keys, defaults, cleaning, stock logs and batch runs on small tables; expected rows are worked out by hand.

All ids, texts and amounts are made up for the tests.
"""

import datetime as dt

import pytest
from builders import T0, market, money

from mercato.plans import batch, inventory, load, sales, stock

FEB = dt.datetime(2025, 2, 3, 9, 0, 0)


def order(order_id, customer="c1", status="delivered"):
    return {"order_id": order_id, "customer_id": customer, "order_status": status, "order_purchase_timestamp": T0, "order_estimated_delivery_date": T0}


def item(order_id, number, product, price=1):
    return {
        "order_id": order_id, "order_item_id": number, "product_id": product, "seller_id": "s1", "shipping_limit_date": T0,
        "price": money(price), "freight_value": money(0),
    }


def report(frame):
    return {r.table_name: (r.rows_before, r.rows_deleted, r.rows_after) for r in frame.collect()}


def written(spark, folder, table):
    """Rows of a table that a job wrote in its only run below `folder`."""
    (run,) = [path for path in folder.iterdir() if path.is_dir()]
    return spark.read.parquet(str(run / table)).collect()


def test_defaults_fill_omitted_stock_and_move_the_update_time(spark):
    rows = [("a", None, 5, T0), ("b", 3, None, None), ("c", 1, 2, T0), ("d", 1, 2, None)]
    mk = market(spark, inventory=[dict(zip(("product_id", "stock_qty", "safety_stock", "last_updated"), r)) for r in rows])
    got = {tuple(r) for r in inventory.apply_column_defaults(spark, mk, run_time=FEB).collect()}
    assert got == {("a", 100, 5, FEB, True), ("b", 3, 20, FEB, True), ("c", 1, 2, T0, False), ("d", 1, 2, FEB, True)}


def stock_market(spark):
    commands = [(1, "ORDER", -1, None), (2, "ADJUST", -1, "broken"), (3, "RESTOCK", 4, None), (4, "ADJUST", -100, "typo")]
    return market(
        spark,
        inventory=[{"product_id": "a", "stock_qty": 5, "safety_stock": 4}, {"product_id": "b", "stock_qty": 1, "safety_stock": 2}],
        stock_commands=[{"product_id": "a", "seq": s, "ts": FEB, "kind": k, "change_qty": q, "reference": r} for s, k, q, r in commands],
        order_items=[item("o1", 2, "b"), item("o1", 1, "a")],
        order_reviews=[{"review_id": "r1", "order_id": "o1", "review_score": 1, "review_creation_date": FEB}],
    )


def test_change_log_numbers_applied_changes(spark):
    got = stock.inventory_change_log(spark, stock_market(spark)).collect()
    assert sorted((r.log_id, r.change_qty, r.old_stock, r.new_stock, r.change_type, r.reference_id) for r in got) == [
        (1, -1, 5, 4, "ORDER", None), (2, -1, 4, 3, "ADJUST", "broken"), (3, 4, 3, 7, "RESTOCK", None),
    ]


def test_adjustments_below_zero_are_rejected(spark):
    got = sorted(stock.adjust_inventory(spark, stock_market(spark)).collect(), key=lambda r: r.seq)
    assert [(r.seq, r.old_stock, r.new_stock, r.adjustment_reason, r.reject_reason) for r in got] == [
        (2, 5, 4, "broken", None), (4, 4, 4, "typo", "negative_stock"),
    ]


def test_alert_trend_counts_raised_and_resolved_alerts(spark):
    got = stock.alert_trend(spark, stock_market(spark)).collect()
    assert [(r.month, r.alert_type, r.alert_count, r.resolved_count, float(r.resolution_rate_pct)) for r in got] == [
        ("2025-01", "LOW_STOCK", 1, 0, 0.0),  # b opens below its safety level
        ("2025-02", "LOW_STOCK", 1, 1, 100.0),  # a falls to its safety level and is restocked
        ("2025-02", "NEGATIVE_REVIEW", 1, 0, 0.0),
    ]


def test_states_rank_by_delivered_revenue(spark):
    mk = market(
        spark,
        customers=[{"customer_id": c, "customer_unique_id": c, "customer_state": s} for c, s in (("c1", "sp"), ("c2", "RJ"), ("c3", "BA"))],
        order_headers=[order("o1", "c1"), order("o2", "c2"), order("o3", "c3", "shipped"), order("o4", "c1")],
        order_items=[item("o1", 1, "a", 3), item("o2", 1, "a", 5), item("o3", 1, "a", 99), item("o4", 1, "a", 4)],
    )
    got = sales.state_revenue_ranking(spark, mk).collect()
    assert [(r.state, r.orders, r.revenue) for r in got] == [("SP", 2, money(7)), ("RJ", 1, money(5))]
    assert len(sales.state_revenue_ranking(spark, mk, k=1).collect()) == 1


def test_turnover_extremes_list_both_ends(spark):
    units = {"fast-product": 4, "slow-product": 1, "idle-product": 0}
    mk = market(
        spark,
        products=[{"product_id": p} for p in units],
        inventory=[{"product_id": p, "stock_qty": 8, "safety_stock": 1} for p in units],
        order_items=[item(f"{p}{n}", 1, p) for p, count in units.items() for n in range(count)],
    )
    got = inventory.turnover_extremes(spark, mk, k=2).collect()
    assert sorted((r.side, r["rank"], r.product_id, r.label) for r in got if r.side == "fastest") == [
        ("fastest", 1, "fast-product", "fast-pro..."), ("fastest", 2, "slow-product", "slow-pro..."),
    ]
    assert [r.product_id for r in got if r.side == "slowest" and r["rank"] == 1] == ["idle-product"]


def test_load_summary_names_the_first_failing_rule(spark, tmp_path):
    customer = {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": "1", "customer_city": "x", "customer_state": "SP"}
    payment = {"order_id": "o1", "payment_sequential": 1, "payment_type": "card", "payment_installments": 1, "payment_value": money(-1)}
    mk = market(
        spark, customers=[customer, customer, customer, customer | {"customer_id": " "}], order_headers=[order("o1"), order("o2", "gone")], order_payments=[payment],
    )
    got = {(r.table_name, r.reason, r.rejected_rows) for r in load.load_reject_summary(spark, mk, output=str(tmp_path)).collect()}
    assert got == {
        ("customers", "duplicate_key", 2), ("customers", "not_null", 1), ("order_headers", "missing_parent", 1), ("order_payments", "check", 1),
    }


def test_load_checks_each_row_once(spark, tmp_path):
    """Accepted and rejected rows are taken from the same stored rows."""
    payment = {"order_id": "o1", "payment_sequential": 1, "payment_type": "card", "payment_installments": 1, "payment_value": money(1)}
    mk = market(spark, order_payments=[payment, payment, payment | {"payment_type": "slip"}, payment | {"order_id": "o2", "payment_value": money(-1)}])
    load.load_marketplace(spark, mk, run_dir=str(tmp_path / "run"))
    rows = lambda folder: sorted((r.order_id, r.payment_type) for r in spark.read.parquet(f"{tmp_path}/run/{folder}/order_payments").collect())
    assert rows("checked") == sorted(rows("") + rows("rejected")) and rows("") == [("o1", "card")]


def test_load_stores_repeated_rejected_rows_once(spark, tmp_path):
    """Copies collapse before they are checked, so that each is moved and stored once, whatever it fails."""
    payment = {"order_id": "o1", "payment_sequential": 1, "payment_type": "card", "payment_installments": 1, "payment_value": money(1)}
    unpaid, unknown = payment | {"order_id": "o2", "payment_value": money(-1)}, payment | {"order_id": None}
    mk = market(spark, order_payments=[payment] * 4 + [unpaid] * 3 + [unknown] * 2, order_headers=[order("o3", "gone")] * 5)
    load.load_marketplace(spark, mk, run_dir=str(tmp_path / "run"))
    rows = lambda table: sorted((r.reason, r.copies) for r in spark.read.parquet(f"{tmp_path}/run/rejected/{table}").collect())
    assert rows("order_payments") == [("check", 3), ("duplicate_key", 3), ("not_null", 2)]
    assert rows("order_headers") == [("missing_parent", 5)]


def broken(spark, source):
    raise ValueError("made to fail for the test")


def test_charts_go_on_after_a_failure_and_reports_stop(spark, tmp_path, monkeypatch):
    mk = market(spark, order_headers=[order("o1"), order("o2")])
    jobs = [("broken", broken), ("order_status_mix", sales.order_status_mix)]
    monkeypatch.setattr(batch, "CHARTS", jobs)
    monkeypatch.setattr(batch, "ANALYSIS", jobs)
    got = batch.refresh_chart_datasets(spark, mk, output=str(tmp_path / "charts")).collect()
    assert [tuple(r) for r in got] == [("broken", None, False), ("order_status_mix", 1, True)]
    with pytest.raises(ValueError):
        batch.run_analysis_report(spark, mk, output=str(tmp_path / "report"))
    monkeypatch.setattr(batch, "ANALYSIS", jobs[1:])
    assert [tuple(r) for r in batch.run_analysis_report(spark, mk, output=str(tmp_path / "report")).collect()] == [("order_status_mix", 1)]
