"""Peers' items against a person-by-person count, and the files of a large folder."""

import datetime as dt
import random

import pytest
from builders import market

from mercato.operators.pairs import co_occurrence
from mercato.plans.load import write_partitioned_orders


def by_hand(owned, targets, candidates):
    """For every target, peers and units of each item it doesn't own, one peer at a time."""
    out = {}
    for t in targets & owned.keys():
        for peer, items in owned.items():
            if peer != t and items.keys() & owned[t].keys():
                for item in items.keys() & candidates - owned[t].keys():
                    n, units = out.get((t, item), (0, 0))
                    out[t, item] = n + 1, units + items[item]
    return out


def test_pairs_ignore_groups_without_two_items(spark):
    # Order 1 repeats a row, order 2 holds one item twice, order 3 a single one; two rows lack an order or an item.
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, "a"), (3, "b"), (4, "a"), (4, "b"), (4, "c"), (None, "a"), (None, "b"), (5, None), (5, "a")]
    got = co_occurrence(spark.createDataFrame(rows, "g int, i string"), "g", "i", block=2)
    assert {(r.item_a, r.item_b): r.n for r in got.collect()} == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}


def test_large_month_fills_several_files(spark, tmp_path):
    day = lambda month, n: dt.datetime(2024, month, 1 + n % 28, n % 24)
    rows = [("delivered", 1, 6000), ("delivered", 2, 5), ("canceled", 1, 3)]
    orders = [
        {"order_id": f"{status}-{month}-{n}", "customer_id": f"c{n}", "order_status": status, "order_purchase_timestamp": day(month, n)}
        for status, month, count in rows for n in range(count)
    ]
    # Files of 32 kB, so that 6,000 orders are a large month.
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    for name, size in small.items():
        spark.conf.set(name, size)
    try:
        mk = market(spark, order_headers=orders)
        got = write_partitioned_orders(spark, mk, output=str(tmp_path / "orders"))
        assert {(r.order_status, r.purchase_month, r.order_count) for r in got.collect()} == {(s, f"2024-0{m}", n) for s, m, n in rows}
    finally:
        for name in small:
            spark.conf.unset(name)
    files = {folder.parent.name + "/" + folder.name: len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "orders").glob("*/*")}
    assert files["order_status=delivered/purchase_month=2024-01"] > 1
