from decimal import Decimal

from pyspark.sql import functions as F

from mercato.functions import columns as C


def test_round_ratio_is_exact_half_up(spark):
    rows = [(1, 8, 2), (1, 3, 2), (-1, 8, 2), (5, 1000, 2), (1249999, 10000000, 2), (2, 0, 2)]
    df = spark.createDataFrame(rows, "n long, d long, p int")
    got = [
        r[0]
        for r in df.select(C.round_ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()
    ]
    assert got == [Decimal("0.13"), Decimal("0.33"), Decimal("-0.13"), Decimal("0.01"), Decimal("0.12"), None]


def test_round_ratio_with_negative_divisor_and_huge_counts(spark):
    ratio = lambda n, d: C.round_ratio(F.lit(str(n)).cast("decimal(38,0)"), F.lit(str(d)).cast("decimal(38,0)"), 4)
    got = spark.range(1).select(ratio(1, -32), ratio(-1, -32), ratio(10**7 * 10**12, 10**9 * 10**9)).first()
    assert list(got) == [Decimal("-0.0313"), Decimal("0.0313"), Decimal("10.0000")]


def test_mean_money_rounds_on_exact_value(spark):
    df = spark.createDataFrame([(Decimal("10.05"), 2)], "s decimal(20,2), n long")
    assert df.select(C.mean_money("s", "n")).first()[0] == Decimal("5.03")


def test_cleaning_helpers(spark):
    # Made-up dirty names: a byte-order mark, padding, upper case, a carriage return.
    df = spark.createDataFrame([("\ufeff Moveis ", "furniture\r "), ("  ", " ")], "a string, b string")
    rows = df.select(C.clean_category_name("a"), C.clean_english_name("b")).collect()
    assert rows[0][0] == "moveis" and rows[0][1] == "furniture"
    assert rows[1][0] is None and rows[1][1] is None


def test_shipping_days_counts_calendar_days(spark):
    df = spark.createDataFrame(
        [("2024-01-01 23:59:00", "2024-01-02 00:01:00")], "p string, d string"
    ).select(F.col("p").cast("timestamp_ntz").alias("p"), F.col("d").cast("timestamp_ntz").alias("d"))
    assert df.select(C.shipping_days("p", "d")).first()[0] == 1


def test_stock_status_boundaries(spark):
    df = spark.createDataFrame([(s, 10) for s in (0, 10, 11, 20, 21, -3)], "s int, t int")
    got = [r[0] for r in df.select(C.stock_status("s", "t")).collect()]
    assert got == ["Out of Stock", "Low Stock", "Warning", "Warning", "Healthy", "Low Stock"]
