"""Report semantics on small hand-made tables (all values made up)."""

from decimal import Decimal

from mercato.plans import inventory, sales

from builders import T0, market, money


def _orders(*specs):
    return [
        {
            "order_id": o,
            "customer_id": c,
            "order_status": s,
            "order_purchase_timestamp": T0,
            "order_estimated_delivery_date": T0,
        }
        for o, c, s in specs
    ]


def _items(*specs):
    return [
        {"order_id": o, "order_item_id": i, "product_id": p, "seller_id": "s1", "shipping_limit_date": T0,
         "price": money(pr), "freight_value": money(fr)}
        for o, i, p, pr, fr in specs
    ]


def test_review_fanout_and_empty_order(spark):
    mk = market(
        spark,
        customers=[{"customer_id": "c1", "customer_unique_id": "u1", "customer_state": "sp"}],
        order_headers=_orders(("o1", "c1", "delivered"), ("o2", "c1", "delivered")),
        order_items=_items(("o1", 1, "p1", 10, 1), ("o1", 2, "p2", 20, 2)),
        order_reviews=[
            {"review_id": "r1", "order_id": "o1", "review_score": 5, "review_creation_date": T0},
            {"review_id": "r2", "order_id": "o1", "review_score": 2, "review_creation_date": T0},
        ],
    )
    rows = {r.order_id: r for r in sales.order_full(spark, mk).collect()}
    assert rows["o1"].total_amount == Decimal("66.00")
    assert rows["o1"].avg_review_score == 3.5
    assert rows["o2"].product_count == 0 and rows["o2"].total_amount is None
    once = {r.order_id: r for r in sales.order_full(spark, mk, review_fanout=False).collect()}
    assert once["o1"].total_amount == Decimal("33.00")
    totals = {r.order_id: r.order_total for r in sales.order_total(spark, mk).collect()}
    assert totals == {"o1": Decimal("33.00"), "o2": Decimal("0.00")}
    month = sales.monthly_revenue(spark, mk).first()
    assert month.avg_order_value == Decimal("16.50")


def test_inventory_classes(spark):
    mk = market(
        spark,
        inventory=[{"product_id": f"p{s}", "stock_qty": s, "safety_stock": 10} for s in (0, 10, 11, 20, 21)],
    )
    got = {r.product_id: r.stock_status for r in inventory.inventory_status(spark, mk).collect()}
    assert got == {"p0": "Out of Stock", "p10": "Low Stock", "p11": "Warning", "p20": "Warning", "p21": "Healthy"}


def test_turnover_classes(spark):
    cases = {"a": (0, 10), "b": (0, 0), "c": (1, 11), "d": (1, 10), "e": (5, 10), "f": (3, 0)}
    items = []
    for p, (units, _) in cases.items():
        items += _items(*[(f"o{p}{i}", 1, p, 1, 0) for i in range(units)])
    mk = market(
        spark,
        products=[{"product_id": p} for p in cases],
        inventory=[{"product_id": p, "stock_qty": s, "safety_stock": 1} for p, (_, s) in cases.items()],
        order_items=items,
    )
    got = {r.product_id: (r.turnover_ratio, r.movement_class) for r in inventory.inventory_turnover(spark, mk).collect()}
    assert got == {
        "a": (0.0, "Dead Stock"), "b": (None, "Dead Stock"), "c": (0.0909, "Slow Moving"),
        "d": (0.1, "Normal"), "e": (0.5, "Fast Moving"), "f": (None, "Fast Moving"),
    }
