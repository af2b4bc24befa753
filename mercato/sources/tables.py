"""Access to the marketplace tables, raw and in their shared cleaned forms.

Every job takes a `source`: either a folder holding one Parquet file (or
folder) per table, or a `Marketplace` built from DataFrames. The cleaned views
below encode the conventions all reports share, so each job states only its
own logic:

* orders: one row per order_id, status trimmed and lower-cased;
* items: one row per (order_id, order_item_id), NULL freight as 0;
* reviews: one row per (review_id, order_id), scores outside 1-5 dropped;
* categories: product id -> English category name, with names cleaned.

Rows repeating a key are whole-row copies in these exports, so repeats are
removed on the whole row. Unlike keeping one row per key, that commutes with
filters, which Catalyst then pushes below the shuffle and into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import columns as C
from mercato.sources.schemas import SCHEMAS

#: Tables whose repeated rows many jobs remove.
REPEATED = ("order_headers", "order_items", "order_payments", "order_reviews")


class Marketplace:
    """Lazy handle on the marketplace tables."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        distinct: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._frames = dict(frames or {})
        self._distinct = dict(distinct or {})

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Marketplace") -> "Marketplace":
        if isinstance(source, Marketplace):
            return source
        return cls(spark, path=str(source).rstrip("/"))

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Marketplace":
        return cls(spark, frames=frames)

    def with_tables(self, **frames: DataFrame) -> "Marketplace":
        """A copy with some tables replaced, e.g. by a job's own output."""
        merged = dict(self._frames)
        merged.update(frames)
        return Marketplace(self.spark, self.path, merged, {t: df for t, df in self._distinct.items() if t not in frames})

    def with_distinct_rows(self, folder: str) -> "Marketplace":
        """A copy for runs of many jobs: repeated rows are removed once, in `folder`, not by each job.

        Jobs then also read only the columns that they need.
        """
        distinct = dict(self._distinct)
        for name in REPEATED:
            if name not in distinct:
                self.distinct_rows(name).write.parquet(f"{folder}/{name}")
                distinct[name] = self.spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}")
        return Marketplace(self.spark, self.path, self._frames, distinct)

    def without_repeats(self, *names: str) -> "Marketplace":
        """A copy that takes the named tables as free of repeated rows."""
        return Marketplace(self.spark, self.path, self._frames, self._distinct | {name: self.table(name) for name in names})

    def distinct_rows(self, name: str) -> DataFrame:
        """The raw table with repeated rows once."""
        return self._distinct[name] if name in self._distinct else self.table(name).dropDuplicates()

    def table(self, name: str) -> DataFrame:
        """The raw table with its explicit schema."""
        if name in self._frames:
            return self._frames[name]
        if self.path is None:
            raise KeyError(f"table {name!r} is not available")
        schema = SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    # ---- shared cleaned views -------------------------------------------------

    def orders(self) -> DataFrame:
        """One row per order_id, status cleaned, customer key cleaned for joins."""
        return (
            self.distinct_rows("order_headers")
            .withColumn("order_status", C.clean_status("order_status"))
            .withColumn("order_key", C.clean_id("order_id"))
            .withColumn("customer_key", C.clean_id("customer_id"))
        )

    def items(self) -> DataFrame:
        """One row per (order_id, order_item_id), one unit each, NULL freight as 0."""
        return (
            self.distinct_rows("order_items")
            .withColumn("freight_value", F.coalesce("freight_value", F.lit(0).cast("decimal(10,2)")))
        )

    def reviews(self) -> DataFrame:
        """One row per (review_id, order_id) with a score of 1 to 5."""
        return (
            self.distinct_rows("order_reviews")
            .filter(F.col("review_score").between(1, 5))
        )

    def customers_clean(self) -> DataFrame:
        """Customers with a join key; duplicates of a cleaned id collapse to one row."""
        return (
            self.table("customers")
            .withColumn("customer_key", C.clean_id("customer_id"))
            .dropDuplicates(["customer_key"])
        )

    def translation(self) -> DataFrame:
        """Cleaned category name -> English name; the smallest English name wins a clash."""
        t = self.table("category_translation").select(
            C.clean_category_name("product_category_name").alias("product_category_name"),
            C.clean_english_name("product_category_name_english").alias(
                "product_category_name_english"
            ),
        )
        return (
            t.filter(F.col("product_category_name").isNotNull())
            .groupBy("product_category_name")
            .agg(F.min("product_category_name_english").alias("product_category_name_english"))
        )

    def product_categories(self) -> DataFrame:
        """product_id (as stored) -> English category, NULL when absent or unmatched.

        The translation has one row per category name, so it is small by nature;
        Spark's size-checked broadcast threshold decides how to join it.
        """
        products = self.table("products").select(
            "product_id", C.clean_category_name("product_category_name").alias("cat_key")
        )
        t = self.translation().withColumnRenamed("product_category_name", "cat_key")
        return products.join(t, "cat_key", "left").select(
            "product_id", F.col("product_category_name_english").alias("category")
        )
