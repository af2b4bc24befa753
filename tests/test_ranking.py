import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.operators.ranking import global_rank, ntile


def test_ntile_sizes_follow_sql(spark):
    df = spark.createDataFrame([(f"p{i}", i) for i in range(7)], "k string, v int")
    got = ntile(df, 5, [F.col("v"), F.col("k")], "t").orderBy("v").select("t").collect()
    assert [r[0] for r in got] == [1, 1, 2, 2, 3, 4, 5]


def test_ntile_equals_window_ntile_on_random_data(spark):
    rnd = random.Random(7)
    for n in (1, 4, 5, 23, 301):
        rows = [(f"id{i:04d}", rnd.randint(0, 5)) for i in range(n)]
        df = spark.createDataFrame(rows, "k string, v int")
        ours = ntile(df, 5, [F.col("v").desc(), F.col("k")], "t", ranges=4)
        ref = df.withColumn("t", F.ntile(5).over(Window.orderBy(F.col("v").desc(), F.col("k"))))
        a = sorted(ours.select("k", "t").collect())
        b = sorted(ref.select("k", "t").collect())
        assert a == b


def test_global_rank_is_dense_and_total(spark):
    df = spark.range(0, 1000).withColumn("g", (F.col("id") * 7) % 13)
    r = global_rank(df, [F.col("g"), F.col("id")], "rank", ranges=6)
    stats = r.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank")).first()
    assert tuple(stats) == (1, 1000, 1000)


def test_ntile_works_out_its_rows_once(spark, capsys):
    ntile(spark.range(50), 5, [F.col("id")], "t").explain()
    assert "Range" not in capsys.readouterr().out  # tiles are read from the stored rows only
