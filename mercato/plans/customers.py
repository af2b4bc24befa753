"""Customer value reports: RFM scoring and repeat purchase buckets.

Quintiles use the distributed NTILE of `mercato.operators.ranking`, so scoring
millions of persons never funnels them through one task. Ties are broken by
customer_unique_id, which makes every score reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.functions import sql_text as S
from mercato.operators.ranking import attach_scalar, ntile
from mercato.plans.sales import share_of_total
from mercato.sources.tables import Marketplace

SEGMENT_LABELS = {
    "5": "Champions",
    "4": "Loyal Customers",
    "3": "Potential Loyalists",
    "2": "At Risk",
    "1": "Lost Customers",
}

CHART_LABELS = {
    "5": "Champions",
    "4": "Loyal",
    "3": "Potential",
    "2": "At Risk",
    "1": "Lost",
}


def _label(col, labels: dict[str, str]):
    expr = None
    for digit, name in labels.items():
        cond = F.substring(col, 1, 1) == digit
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def _person_orders(mk: Marketplace) -> DataFrame:
    """Delivered orders with items and a known customer: person, purchase time, price sum."""
    items = (
        mk.items()
        .withColumn("order_key", C.clean_id("order_id"))
        .groupBy("order_key")
        .agg(F.sum("price").alias("price_sum"))
    )
    customers = mk.customers_clean().select("customer_key", "customer_unique_id")
    return (
        mk.orders()
        .filter(F.col("order_status") == "delivered")
        .join(items, "order_key")
        .join(customers, "customer_key")
        .select("order_id", "customer_unique_id", "order_purchase_timestamp", "price_sum")
    )


def customer_rfm(spark: SparkSession, source, tiles: int = 5) -> DataFrame:
    """Recency, frequency and monetary quintiles per buying person, and the segment."""
    mk = Marketplace.of(spark, source)
    anchor = mk.orders().agg(F.max("order_purchase_timestamp").alias("__latest"))
    persons = (
        _person_orders(mk)
        .groupBy("customer_unique_id")
        .agg(
            F.max("order_purchase_timestamp").alias("__last"),
            F.countDistinct("order_id").alias("frequency"),
            F.sum("price_sum").cast("decimal(20,2)").alias("monetary"),
        )
    )
    persons = attach_scalar(persons, anchor).select(
        "customer_unique_id",
        F.datediff(F.to_date("__latest"), F.to_date("__last")).cast("int").alias("recency"),
        "frequency",
        "monetary",
    )
    uid = F.col("customer_unique_id").asc()
    scored = ntile(persons, tiles, [F.col("recency").desc(), uid], "r_score")
    scored = ntile(scored, tiles, [F.col("frequency").asc(), uid], "f_score")
    scored = ntile(scored, tiles, [F.col("monetary").asc(), uid], "m_score")
    return scored.select(
        "customer_unique_id",
        "recency",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(
            F.col("r_score").cast("string"),
            F.col("f_score").cast("string"),
            F.col("m_score").cast("string"),
        ).alias("rfm_segment"),
    )


def rfm_segments(spark: SparkSession, source) -> DataFrame:
    """Persons, mean value, frequency and recency per RFM segment, labelled by recency."""
    rfm = customer_rfm(spark, source)
    return (
        rfm.groupBy("rfm_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.sum("monetary").alias("m_sum"),
            F.sum("frequency").alias("f_sum"),
            F.sum(F.col("recency").cast("long")).alias("r_sum"),
        )
        .select(
            "rfm_segment",
            "customer_count",
            C.mean_money("m_sum", "customer_count").alias("avg_monetary"),
            C.mean_int("f_sum", "customer_count", 1).alias("avg_frequency"),
            C.mean_int("r_sum", "customer_count", 1).alias("avg_recency"),
            _label(F.col("rfm_segment"), SEGMENT_LABELS).alias("segment_label"),
        )
        .orderBy(F.col("rfm_segment").desc())
    )


def rfm_labels(spark: SparkSession, source) -> DataFrame:
    """Persons and mean value per chart label of the recency digit."""
    rfm = customer_rfm(spark, source)
    return (
        rfm.groupBy(_label(F.col("rfm_segment"), CHART_LABELS).alias("segment_label"))
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.sum("monetary").alias("m_sum"),
        )
        .select(
            "segment_label",
            "customer_count",
            C.mean_money("m_sum", "customer_count").alias("avg_monetary"),
        )
        .orderBy(F.col("customer_count").desc(), "segment_label")
    )


def repurchase_buckets(spark: SparkSession, source) -> DataFrame:
    """Persons by number of delivered orders: once, 2-3, 4-5 or 6+ times."""
    mk = Marketplace.of(spark, source)
    customers = mk.customers_clean().select("customer_key", "customer_unique_id")
    per_person = (
        mk.orders()
        .filter(F.col("order_status") == "delivered")
        .join(customers, "customer_key")
        .groupBy("customer_unique_id")
        .agg(F.countDistinct("order_id").alias("n"))
    )
    bucket = (
        F.when(F.col("n") == 1, "One-time")
        .when(F.col("n") <= 3, "2-3 times")
        .when(F.col("n") <= 5, "4-5 times")
        .otherwise("6+ times")
    )
    per_bucket = per_person.groupBy(bucket.alias("purchase_frequency")).agg(
        F.count(F.lit(1)).alias("customer_count")
    )
    return share_of_total(per_bucket, "customer_count", "pct", 2).orderBy(
        F.col("customer_count").desc()
    )


def cohort_retention(spark: SparkSession, source) -> DataFrame:
    """How many persons of each first-purchase month buy again in each later month."""
    mk = Marketplace.of(spark, source)
    customers = mk.customers_clean().select("customer_key", "customer_unique_id")
    month = F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp") - 1
    bought = mk.orders().filter(F.col("order_status") == "delivered").join(customers, "customer_key").select("customer_unique_id", month.alias("month")).distinct()
    # A person's months meet in one task; their number is bounded by the calendar.
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    active = bought.withColumn("first", first).groupBy("first", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = active.filter("month = first").select("first", F.col("active_customers").alias("cohort_size"))
    return active.join(sizes, "first").select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("first")).cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        C.pct("active_customers", "cohort_size", 2).alias("retention_pct"),
    )


# ---- oracle statements (DuckDB) -------------------------------------------

_RFM = (
    "WITH "
    + S.CTES
    + """,
ia AS (SELECT ok, sum(price) AS sp FROM i GROUP BY ok),
po AS (SELECT o.order_id, c.customer_unique_id AS uid, o.order_purchase_timestamp AS ts, ia.sp
       FROM o JOIN ia ON ia.ok = o.ok JOIN c ON c.ck = o.ck WHERE o.order_status = 'delivered'),
p AS (SELECT uid,
             CAST(date_diff('day', CAST(max(ts) AS DATE),
                  (SELECT CAST(max(order_purchase_timestamp) AS DATE) FROM o)) AS INTEGER) AS recency,
             count(DISTINCT order_id)::BIGINT AS frequency, CAST(sum(sp) AS DECIMAL(20,2)) AS monetary
      FROM po GROUP BY uid),
s AS (SELECT uid, recency, frequency, monetary,
             CAST(ntile(5) OVER (ORDER BY recency DESC, uid) AS INTEGER) AS r_score,
             CAST(ntile(5) OVER (ORDER BY frequency, uid) AS INTEGER) AS f_score,
             CAST(ntile(5) OVER (ORDER BY monetary, uid) AS INTEGER) AS m_score
      FROM p)
"""
)

CUSTOMER_RFM_SQL = (
    _RFM
    + """
SELECT uid AS customer_unique_id, recency, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_segment
FROM s
"""
)

RFM_SEGMENTS_SQL = (
    _RFM
    + f""",
g AS (SELECT CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS seg, *
      FROM s)
SELECT seg AS rfm_segment, count(*)::BIGINT AS customer_count,
       {S.rnd_money('sum(monetary)', 'count(*)')} AS avg_monetary,
       {S.rnd('sum(frequency)', 'count(*)', 1)} AS avg_frequency,
       {S.rnd('sum(recency)', 'count(*)', 1)} AS avg_recency,
       CASE left(seg, 1) WHEN '5' THEN 'Champions' WHEN '4' THEN 'Loyal Customers'
            WHEN '3' THEN 'Potential Loyalists' WHEN '2' THEN 'At Risk' WHEN '1' THEN 'Lost Customers' END
         AS segment_label
FROM g GROUP BY seg
"""
)

REPURCHASE_BUCKETS_SQL = (
    "WITH "
    + S.CTES
    + f""",
n AS (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
      FROM o JOIN c ON c.ck = o.ck WHERE o.order_status = 'delivered' GROUP BY 1),
b AS (SELECT CASE WHEN n = 1 THEN 'One-time' WHEN n <= 3 THEN '2-3 times' WHEN n <= 5 THEN '4-5 times'
                  ELSE '6+ times' END AS purchase_frequency, count(*)::BIGINT AS customer_count
      FROM n GROUP BY 1)
SELECT purchase_frequency, customer_count,
       {S.rnd('100 * customer_count', '(SELECT sum(customer_count) FROM b)', 2)} AS pct
FROM b
"""
)

RFM_LABELS_SQL = (
    _RFM
    + f"""
SELECT CASE r_score WHEN 5 THEN 'Champions' WHEN 4 THEN 'Loyal' WHEN 3 THEN 'Potential'
            WHEN 2 THEN 'At Risk' WHEN 1 THEN 'Lost' END AS segment_label,
       count(*)::BIGINT AS customer_count, {S.rnd_money('sum(monetary)', 'count(*)')} AS avg_monetary
FROM s GROUP BY 1
"""
)

COHORT_RETENTION_SQL = (
    "WITH "
    + S.CTES
    + f""",
b AS (SELECT DISTINCT customer_unique_id AS p, date_trunc('month', order_purchase_timestamp) AS m
      FROM o JOIN c USING (ck) WHERE order_status = 'delivered'),
f AS (SELECT p, min(m) AS first FROM b GROUP BY 1),
z AS (SELECT first, count(*) AS cohort_size FROM f GROUP BY 1),
a AS (SELECT first, m, count(*) AS n FROM b JOIN f USING (p) GROUP BY ALL)
SELECT strftime(first, '%Y-%m') AS cohort_month, date_diff('month', first, m) AS months_since, cohort_size, n AS active_customers,
       {S.rnd('100 * n', 'cohort_size', 2)} AS retention_pct
FROM a JOIN z USING (first)
"""
)
