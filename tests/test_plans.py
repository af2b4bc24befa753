"""Physical plans of the reports stay scalable: no Cartesian products or per-row Python."""

import os

import pytest

from mercato.plans import customers, inventory, products, sales, stock

QUERIES = [
    sales.order_full, sales.monthly_sales, sales.top_states, sales.hourly_orders, sales.order_status_mix,
    products.category_sales, products.top_products, products.price_freight_sample,
    
    customers.customer_rfm, customers.repurchase_buckets,
    
    
    inventory.inventory_turnover, inventory.turnover_extremes,
    stock.stock_alerts, stock.inventory_change_log, stock.deduct_stock,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_cartesian_or_row_udf(spark, data_dir, query):
    df = query(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{query.__name__} plans {op}"


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = sales.orders_in_period(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "order_delivered_carrier_date" not in plan.split("ReadSchema")[-1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp)" in plan
