"""Jobs whose output is random or a plan, checked by their stated properties on sf0.01."""

import math
import os

from pyspark.sql import functions as F

from mercato.plans import forecast, inventory, products


def test_price_freight_sample_is_exact_reproducible_and_proportional(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    a = products.price_freight_sample(spark, sf, n=1000, seed=7)
    rows = a.collect()
    assert len(rows) == 1000
    assert len({(r.order_id, r.order_item_id) for r in rows}) == 1000
    again = products.price_freight_sample(spark, sf, n=1000, seed=7).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    everything = products.price_freight_sample(spark, sf, n=10**9, seed=7)
    total = everything.count()
    assert total > 1000
    eligible = {r.category: r.n / total for r in everything.groupBy("category").agg(F.count("*").alias("n")).collect()}
    assert len(eligible) == 6
    sample = {r.category: r.n / 1000 for r in a.groupBy("category").agg(F.count("*").alias("n")).collect()}
    for cat, share in eligible.items():
        assert abs(sample.get(cat, 0.0) - share) <= 0.03
    assert all(r.price < 2000 and r.freight_value is not None and r.freight_value < 200 for r in rows)


def test_seed_inventory_ranges_and_low_share(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    rows = inventory.seed_inventory(spark, sf, seed=3).collect()
    assert len(rows) > 1000
    low = [r for r in rows if r.stock_qty < 50]
    assert all(1 <= r.stock_qty <= 8 for r in low)
    assert all(50 <= r.stock_qty <= 499 for r in rows if r.stock_qty >= 50)
    assert all(10 <= r.safety_stock <= 49 for r in rows)
    assert 0.03 <= len(low) / len(rows) <= 0.07
    assert sorted(map(tuple, rows)) == sorted(map(tuple, inventory.seed_inventory(spark, sf, seed=3).collect()))


def test_restock_forecast_follows_its_rule(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    rows = forecast.restock_forecast(spark, sf).collect()
    assert len(rows) == len({r.product_id for r in rows}) > 0
    for r in rows:
        assert r.daily_rate >= 0 and r.forecast_units >= 0
        need = math.ceil(round(r.daily_rate * 7, 9)) + r.safety_stock - r.current_stock
        assert abs(r.restock_qty - max(0, need)) <= 1
        if r.daily_rate > 0:
            assert r.days_of_cover is not None
