"""DuckDB SQL fragments for the oracle statements kept beside each query.

The statements state a query's result in plain relational form over the raw
tables (registered as views under their names), independent of the Spark plan,
and serve as test oracles.
"""

from __future__ import annotations


def rnd(num: str, den: str, places: int) -> str:
    """num / den rounded half away from zero, in exact integer arithmetic, as DOUBLE."""
    scale = 10**places
    return (
        f"(CASE WHEN ({den}) = 0 OR ({den}) IS NULL THEN NULL ELSE "
        f"sign({num}) * ((2 * abs(CAST({num} AS HUGEINT)) * {scale} + CAST({den} AS HUGEINT)) "
        f"// (2 * CAST({den} AS HUGEINT))) / {scale}.0 END)"
    )


def rnd_money(total: str, count: str, places: int = 2) -> str:
    """Mean of a two-place decimal total over a count, exact, as DECIMAL(14,places)."""
    cents = f"CAST(round(({total}) * 100) AS HUGEINT)"
    return f"CAST({rnd(cents, f'(({count}) * 100)', places)} AS DECIMAL(14,{places}))"


# Orders once per id with the cleaned status and join keys; items once per key
# with NULL freight as 0; reviews once per key with scores 1-5; customers by
# cleaned id; categories by cleaned name.
CTES = """
o AS (
  SELECT DISTINCT ON (order_id) order_id, customer_id,
         lower(trim(order_status)) AS order_status,
         order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
         lower(trim(order_id)) AS ok, lower(trim(customer_id)) AS ck
  FROM order_headers),
c AS (
  SELECT DISTINCT ON (lower(trim(customer_id))) lower(trim(customer_id)) AS ck,
         customer_unique_id, customer_city, customer_state
  FROM customers),
i AS (
  SELECT DISTINCT ON (order_id, order_item_id) order_id, order_item_id, product_id, seller_id,
         price, coalesce(freight_value, 0) AS freight_value, lower(trim(order_id)) AS ok
  FROM order_items),
r AS (
  SELECT DISTINCT ON (review_id, order_id) review_id, order_id, review_score, review_creation_date,
         lower(trim(order_id)) AS ok
  FROM order_reviews WHERE review_score BETWEEN 1 AND 5),
t AS (
  SELECT nullif(lower(trim(replace(product_category_name, chr(65279), ''))), '') AS cat,
         min(nullif(trim(product_category_name_english, ' ' || chr(13)), '')) AS en
  FROM category_translation GROUP BY 1 HAVING cat IS NOT NULL),
pc AS (
  SELECT DISTINCT ON (p.product_id) p.product_id, t.en AS category
  FROM products p
  LEFT JOIN t ON nullif(lower(trim(replace(p.product_category_name, chr(65279), ''))), '') = t.cat)
"""
