"""Options that reproduce documented behaviour of the original system (rows made up)."""

from mercato.plans import inventory

from builders import T0, market, money


def _items(specs):
    return [
        {"order_id": o, "order_item_id": i, "product_id": p, "seller_id": "s", "shipping_limit_date": T0,
         "price": money(1), "freight_value": money(0)}
        for o, i, p in specs
    ]


def test_delivered_only_turnover_ignores_other_statuses(spark):
    mk = market(
        spark,
        products=[{"product_id": "p"}],
        inventory=[{"product_id": "p", "stock_qty": 10, "safety_stock": 1}],
        order_headers=[
            {"order_id": "o1", "customer_id": "c", "order_status": "delivered",
             "order_purchase_timestamp": T0, "order_estimated_delivery_date": T0},
            {"order_id": "o2", "customer_id": "c", "order_status": "canceled",
             "order_purchase_timestamp": T0, "order_estimated_delivery_date": T0},
        ],
        order_items=_items([("o1", 1, "p"), ("o2", 1, "p")]),
    )
    assert inventory.inventory_turnover(spark, mk).first().total_units_sold == 2
    assert inventory.inventory_turnover(spark, mk, delivered_only=True).first().total_units_sold == 1
