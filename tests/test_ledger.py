"""The stock ledger against a one-command-at-a-time model (inputs made up)."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mercato.operators import ledger as L
from mercato.plans import stock

from builders import T0, market, money

LEDGER_COLS = ["product_id", "seq", "position", "kind", "change_qty", "applied", "old_stock",
               "new_stock", "safety_stock", "reject_reason", "alert"]


def _value(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, float):
        return int(v)
    return v.item() if hasattr(v, "item") else v


def _norm(df):
    df = df[LEDGER_COLS].sort_values(["seq", "position"]).reset_index(drop=True)
    return [tuple(_value(v) for v in row) for row in df.itertuples(index=False)]


def _commands(spark, rows):
    return spark.createDataFrame(
        [(p, s, 0, T0 + dt.timedelta(seconds=s), k, q, None) for p, s, k, q in rows],
        "product_id string, seq long, position int, ts timestamp_ntz, kind string, change_qty int, reference string",
    )


def test_documented_sequence(spark):
    inv = spark.createDataFrame([("p", 3, 1, T0)], "product_id string, stock_qty int, safety_stock int, last_updated timestamp_ntz")
    rows = [("p", 1, "ORDER", -1), ("p", 2, "ORDER", -1), ("p", 3, "ORDER", -1), ("p", 4, "ORDER", -1),
            ("p", 5, "RESTOCK", 5), ("p", 6, "ADJUST", -9), ("p", 7, "ADJUST", -4)]
    got = L.stock_ledger(_commands(spark, rows), inv, chunks=3).orderBy("seq").collect()
    assert [r.new_stock for r in got] == [2, 1, 0, 0, 5, 5, 1]
    assert [r.reject_reason for r in got] == [None, None, None, "insufficient_stock", None, "negative_stock", None]
    assert [r.alert for r in got] == [False, True, False, False, False, False, True]


def test_no_alert_without_crossing(spark):
    inv = spark.createDataFrame([("p", 5, 5, T0)], "product_id string, stock_qty int, safety_stock int, last_updated timestamp_ntz")
    got = L.stock_ledger(_commands(spark, [("p", 1, "ORDER", -1)]), inv).first()
    assert (got.new_stock, got.alert) == (4, False)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "zz"]),
            st.sampled_from(["ORDER", "ORDER", "ORDER", "RESTOCK", "ADJUST"]),
            st.integers(-6, 6),
        ),
        min_size=1,
        max_size=60,
    ),
    st.integers(-3, 6),
    st.integers(1, 9),
)
def test_ledger_equals_sequential_model(spark, cmds, opening, chunks):
    rows = [(p, i + 1, k, -1 if k == "ORDER" else q) for i, (p, k, q) in enumerate(cmds)]
    inv_pd = pd.DataFrame({"product_id": ["a", "b"], "stock_qty": [opening, 2], "safety_stock": [2, 1]})
    inv = spark.createDataFrame(
        [(r.product_id, int(r.stock_qty), int(r.safety_stock), T0) for r in inv_pd.itertuples()],
        "product_id string, stock_qty int, safety_stock int, last_updated timestamp_ntz",
    )
    c = _commands(spark, rows)
    got = _norm(L.stock_ledger(c, inv, chunks=chunks).toPandas())
    want = _norm(L.replay_ledger(c.toPandas(), inv_pd))
    assert got == want


def test_bulk_restock_counts_repeats(spark):
    mk = market(
        spark,
        inventory=[{"product_id": "a", "stock_qty": 1, "safety_stock": 1}, {"product_id": "b", "stock_qty": None, "safety_stock": 1}],
        bulk_restocks=[{"seq": 1, "ts": T0, "product_id_list": " a, b,,a,zz", "qty": 5}],
    )
    got = {r.product_id: (r.added, r.stock_qty) for r in stock.bulk_restock(spark, mk).collect()}
    assert got == {"a": (10, 11), "b": (5, 105)}


def test_negative_review_alert_needs_items(spark):
    mk = market(
        spark,
        order_items=[
            {"order_id": "o1", "order_item_id": 2, "product_id": "late", "seller_id": "s", "shipping_limit_date": T0, "price": money(1), "freight_value": money(0)},
            {"order_id": "o1", "order_item_id": 1, "product_id": "first", "seller_id": "s", "shipping_limit_date": T0, "price": money(1), "freight_value": money(0)},
            {"order_id": "o2", "order_item_id": 1, "product_id": "x", "seller_id": "s", "shipping_limit_date": T0, "price": money(1), "freight_value": money(0)},
        ],
        order_reviews=[
            {"review_id": "r1", "order_id": "o1", "review_score": 2, "review_creation_date": T0},
            {"review_id": "r2", "order_id": "o2", "review_score": 3, "review_creation_date": T0},
            {"review_id": "r3", "order_id": "o3", "review_score": 1, "review_creation_date": T0},
        ],
    )
    got = stock.negative_review_alerts(spark, mk).collect()
    assert [(r.review_id, r.product_id, r.alert_msg) for r in got] == [("r1", "first", "Order o1 received score 2")]


def test_intake_is_all_or_nothing(spark, tmp_path):
    mk = market(
        spark,
        customers=[{"customer_id": "c1", "customer_unique_id": "u1"}],
        sellers=[{"seller_id": "s1"}],
        products=[{"product_id": "p1"}],
        inventory=[{"product_id": "p1", "stock_qty": 1, "safety_stock": 0}],
        order_requests=[
            {"request_id": "r1", "seq": 1, "ts": T0, "customer_id": "nobody", "product_id": "p1", "seller_id": "s1", "price": money(5), "freight_value": money(1)},
            {"request_id": "r2", "seq": 2, "ts": T0, "customer_id": "c1", "product_id": "p1", "seller_id": "s1", "price": money(5), "freight_value": money(1)},
            {"request_id": "r2", "seq": 3, "ts": T0, "customer_id": "c1", "product_id": "p1", "seller_id": "s1", "price": money(5), "freight_value": money(1)},
            {"request_id": "r3", "seq": 4, "ts": T0, "customer_id": "c1", "product_id": "p1", "seller_id": "s1", "price": money(5), "freight_value": money(1)},
        ],
    )
    got = {r.seq: (r.accepted, r.reject_reason, r.new_stock) for r in stock.place_orders(spark, mk, output=str(tmp_path)).collect()}
    assert got == {
        1: (False, "unknown_customer", None),
        2: (True, None, 0),
        3: (False, "duplicate_request", None),
        4: (False, "insufficient_stock", None),
    }


def test_request_can_be_retried_for_another_product(spark, tmp_path):
    ask = lambda request, seq, product: {
        "request_id": request, "seq": seq, "ts": T0, "customer_id": "c1", "product_id": product, "seller_id": "s1", "price": money(5), "freight_value": money(1)
    }
    mk = market(
        spark,
        customers=[{"customer_id": "c1", "customer_unique_id": "u1"}],
        sellers=[{"seller_id": "s1"}],
        products=[{"product_id": p} for p in ("p1", "p2", "p3")],
        inventory=[{"product_id": "p1", "stock_qty": 0, "safety_stock": 0}, {"product_id": "p2", "stock_qty": 1, "safety_stock": 0}, {"product_id": "p3", "stock_qty": 9, "safety_stock": 0}],
        order_requests=[
            ask("r1", 1, "p1"), ask("r1", 2, "p2"), ask("r1", 3, "p3"),
            # The retry of r1 takes the unit that r2 would have had, so r2 moves on as well.
            ask("r2", 4, "p2"), ask("r2", 5, "p3"),
        ],
    )
    got = {r.seq: (r.accepted, r.reject_reason) for r in stock.place_orders(spark, mk, output=str(tmp_path)).collect()}
    assert got == {1: (False, "insufficient_stock"), 2: (True, None), 3: (False, "duplicate_request"), 4: (False, "insufficient_stock"), 5: (True, None)}


def test_alerts_close_at_next_applied_restock(spark, data_dir):
    import os

    sf = os.path.join(data_dir, "sf0.01")
    led = stock.ledger_frame(spark, sf, chunks=5).toPandas()
    alerts = stock.stock_alerts(spark, sf).toPandas()
    restocks = led[led.applied & (led.kind == "RESTOCK")].sort_values(["seq", "position"])
    assert len(alerts) > 0
    for a in alerts.itertuples():
        later = restocks[(restocks.product_id == a.product_id) & (restocks.seq > a.seq)]
        if later.empty:
            assert a.is_resolved == 0 and pd.isna(a.resolved_at)
        else:
            assert a.is_resolved == 1 and pd.Timestamp(a.resolved_at) == pd.Timestamp(later.iloc[0].ts)
