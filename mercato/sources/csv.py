"""Reading the marketplace CSV exports and storing them as Parquet tables.

Exports are UTF-8 with one header row, comma separators, optional double
quotes (doubled inside a field) and columns bound by position. Text may hold
quoted line breaks, and files that do are read with `multiLine`, which Spark
cannot split; exports are therefore written as many files of bounded size. By default
only reviews are read that way, other files in parallel splits. Fields are read as
strings, then cast with `try_cast`, so a malformed value becomes NULL and is
caught by the load's rules instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.session import new_run_dir
from mercato.sources import sinks
from mercato.sources.schemas import SALES_TABLES, SCHEMAS
from mercato.sources.tables import Marketplace

# Geolocation points per zip prefix, only loaded and counted.
GEOLOCATION_SCHEMA = T.StructType(
    [
        T.StructField("geolocation_zip_code_prefix", T.StringType()),
        T.StructField("geolocation_lat", T.DecimalType(12, 8)),
        T.StructField("geolocation_lng", T.DecimalType(12, 8)),
        T.StructField("geolocation_city", T.StringType()),
        T.StructField("geolocation_state", T.StringType()),
    ]
)

MULTILINE_TABLES = {"order_reviews"}


def schema_of(name: str) -> T.StructType:
    return GEOLOCATION_SCHEMA if name == "geolocation" else SCHEMAS[name]


def read_csv_table(spark: SparkSession, path: str, name: str, multi_line: bool | None = None) -> DataFrame:
    """One CSV export as a typed DataFrame with the table's schema.

    Columns bind by position; empty fields become NULL; timestamps use
    `yyyy-MM-dd HH:mm:ss`, with or without a fraction. `multi_line` tells
    whether fields may hold line breaks.
    """
    schema = schema_of(name)
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.schema(as_text)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", name in MULTILINE_TABLES if multi_line is None else multi_line)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name))
        if isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(c.try_cast("timestamp_ntz").alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_csv_table(df: DataFrame, path: str, rows_per_file: int = 200_000) -> None:
    """Exports a table as CSV files that `read_csv_table` reads back without loss, but for empty strings, which become NULL."""
    (
        df.write.option("header", True).option("quoteAll", True).option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
        .option("nullValue", "").option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", rows_per_file).csv(path)
    )


def load_csv_exports(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Exports the eight raw tables as CSV, imports them again and reports what arrived.

    One row per table: its rows, its values that are not NULL and the characters
    of all its text. The imported tables lie below `output`, in a folder that other
    jobs take as their source.
    """
    mk = Marketplace.of(spark, source)
    run, rows = new_run_dir(spark, "csv_exports", output), []
    for name in SALES_TABLES:
        table = mk.table(name)
        write_csv_table(table.select(*(F.col(c).cast("string").alias(c) for c in table.columns)), f"{run}/csv/{name}")
        path = sinks.write_table(read_csv_table(spark, f"{run}/csv/{name}", name, multi_line=True), f"{run}/tables/{name}.parquet")
        stored = spark.read.schema(schema_of(name)).parquet(path)
        texts = [F.sum(F.length(f.name)) for f in schema_of(name).fields if isinstance(f.dataType, T.StringType)]
        total = lambda sums: sum((F.coalesce(x, F.lit(0)) for x in sums), F.lit(0)).cast("long")
        rows.append((name, *stored.agg(F.count(F.lit(1)), total([F.count(c) for c in stored.columns]), total(texts)).first()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, filled_values bigint, text_length bigint")


def csv_to_parquet(
    spark: SparkSession, csv_folder: str, output: str, tables: list[str] | None = None
) -> DataFrame:
    """Converts `<csv_folder>/<table>.csv` exports to `<output>/<table>.parquet`.

    Returns one row per table with the rows written.
    """
    names = tables or list(SCHEMAS)
    rows = []
    for name in names:
        df = read_csv_table(spark, f"{csv_folder.rstrip('/')}/{name}.csv", name)
        target = f"{output.rstrip('/')}/{name}.parquet"
        sinks.write_table(df, target, mode="overwrite")
        rows.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
