"""CSV exports, the SQL catalog and the load's options (all rows made up)."""

import datetime as dt
from mercato.plans import load
from mercato.sources.csv import read_csv_table

from builders import T0, market, money


def test_csv_export_round_trip(spark, tmp_path):
    path = tmp_path / "order_reviews.csv"
    # A made-up export: byte-order mark, CRLF ends, a quoted comma, doubled quotes,
    # a quoted line break, a trailing backslash and blank text.
    path.write_bytes(
        (
            "﻿review_id,order_id,review_score,review_comment_title,review_comment_message,"
            "review_creation_date,review_answer_timestamp\r\n"
            'r1,o1,5,"Good, fast","He said ""wow""",2024-01-02 00:00:00,2024-01-03 10:00:00\r\n'
            'r2,o2,1,,"line one\r\nline two\\",2024-01-02 00:00:00,\r\n'
            "r3,o3,x,  ,,2024-01-02 00:00:00,\r\n"
        ).encode("utf-8")
    )
    df = read_csv_table(spark, str(path), "order_reviews")
    rows = {r.review_id: r for r in df.collect()}
    assert len(rows) == 3
    assert rows["r1"].review_comment_title == "Good, fast"
    assert rows["r1"].review_comment_message == 'He said "wow"'
    # The quoted line break survives; the parser normalizes CRLF to LF.
    assert rows["r2"].review_comment_message.replace("\r\n", "\n") == "line one\nline two\\"
    assert rows["r2"].review_answer_timestamp is None
    assert rows["r3"].review_score is None
    assert rows["r1"].review_creation_date == dt.datetime(2024, 1, 2)


def test_unique_person_rejects_second_customer_and_its_children(spark, tmp_path):
    mk = market(
        spark,
        customers=[
            {"customer_id": "c1", "customer_unique_id": "u", "customer_zip_code_prefix": "01", "customer_city": "x", "customer_state": "SP"},
            {"customer_id": "c2", "customer_unique_id": "u", "customer_zip_code_prefix": "01", "customer_city": "x", "customer_state": "SP"},
        ],
        sellers=[{"seller_id": "s", "seller_zip_code_prefix": "1", "seller_city": "y", "seller_state": "RJ"}],
        products=[{"product_id": "p"}],
        order_headers=[
            {"order_id": f"o{i}", "customer_id": f"c{i}", "order_status": "delivered",
             "order_purchase_timestamp": T0, "order_estimated_delivery_date": T0}
            for i in (1, 2)
        ],
        order_items=[
            {"order_id": f"o{i}", "order_item_id": 1, "product_id": "p", "seller_id": "s",
             "shipping_limit_date": T0, "price": money(1), "freight_value": money(1)}
            for i in (1, 2)
        ],
        order_payments=[
            {"order_id": f"o{i}", "payment_sequential": 1, "payment_type": "boleto",
             "payment_installments": 1, "payment_value": money(2)}
            for i in (1, 2)
        ],
    )
    plain = {r.table_name: r.kept_rows for r in load.load_marketplace(spark, mk, output=str(tmp_path / "a")).collect()}
    strict = {
        r.table_name: r.kept_rows
        for r in load.load_marketplace(spark, mk, output=str(tmp_path / "b"), unique_person=True).collect()
    }
    assert (plain["customers"], plain["order_headers"], plain["order_items"]) == (2, 2, 2)
    assert (strict["customers"], strict["order_headers"], strict["order_items"]) == (1, 1, 1)
    assert strict["order_payments"] == 2


def test_repeated_rows_are_removed_once_for_many_jobs(spark, tmp_path):
    rows = [{"order_id": "o1", "order_item_id": 1, "product_id": "p", "seller_id": "s", "price": money(1)}] * 3
    mk = market(spark, order_items=rows)
    prepared = mk.with_distinct_rows(str(tmp_path / "distinct"))
    assert spark.read.parquet(str(tmp_path / "distinct/order_items")).count() == 1
    assert prepared.items().collect() == mk.items().collect()
    assert prepared.table("order_items").count() == 3
    assert prepared.with_tables(order_items=mk.table("order_items").limit(0)).items().count() == 0
