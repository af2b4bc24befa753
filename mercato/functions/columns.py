"""Column expressions shared by every job.

All helpers return JVM-side Column expressions, so they stay inside whole-stage
codegen. Nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight order statuses of the marketplace, as cleaned (trimmed, lower-case).
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)

# Byte-order mark that prefixes the first category name of the translation export.
BOM = "\ufeff"

# Defaults of the inventory table for omitted values.
DEFAULT_STOCK = 100
DEFAULT_SAFETY = 20


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_id(col: str | Column) -> Column:
    """Key as compared across tables: trimmed and lower-cased."""
    return F.lower(F.trim(_c(col)))


def clean_status(col: str | Column) -> Column:
    return F.lower(F.trim(_c(col)))


def clean_state(col: str | Column) -> Column:
    return F.upper(F.trim(_c(col)))


def clean_category_name(col: str | Column) -> Column:
    """Category name without byte-order mark, trimmed, lower-cased; empty is NULL."""
    cleaned = F.lower(F.trim(F.regexp_replace(_c(col), BOM, "")))
    return F.when(cleaned == "", F.lit(None)).otherwise(cleaned)


def clean_english_name(col: str | Column) -> Column:
    """English category name stripped of spaces and carriage returns at both ends."""
    cleaned = F.btrim(_c(col), F.lit(" \r"))
    return F.when(cleaned == "", F.lit(None)).otherwise(cleaned)


def clean_text(col: str | Column) -> Column:
    """Free text trimmed of white space (space, tab, CR, LF) at both ends; blank is NULL."""
    cleaned = F.btrim(_c(col), F.lit(" \t\r\n"))
    return F.when(cleaned == "", F.lit(None)).otherwise(cleaned)


def blank_to_null(col: str | Column) -> Column:
    cleaned = F.trim(_c(col))
    return F.when(cleaned == "", F.lit(None)).otherwise(cleaned)


def stock_or_default(col: str | Column = "stock_qty") -> Column:
    return F.coalesce(_c(col), F.lit(DEFAULT_STOCK))


def safety_or_default(col: str | Column = "safety_stock") -> Column:
    return F.coalesce(_c(col), F.lit(DEFAULT_SAFETY))


def shipping_days(purchase: str | Column, delivered: str | Column) -> Column:
    """Calendar days from purchase date to delivery date (23:59 to 00:01 is one day)."""
    return F.datediff(F.to_date(_c(delivered)), F.to_date(_c(purchase)))


def stock_status(stock: str | Column, safety: str | Column) -> Column:
    """First match: 0 Out of Stock; <= safety Low Stock; <= 2 x safety Warning; else Healthy."""
    s, t = _c(stock), _c(safety)
    return (
        F.when(s == 0, "Out of Stock")
        .when(s <= t, "Low Stock")
        .when(s <= 2 * t, "Warning")
        .otherwise("Healthy")
    )


def _as_integer_units(col: Column, scale: int) -> Column:
    """An exact numeric value times 10^scale as DECIMAL(38,0)."""
    return (col * F.lit(10**scale)).cast("decimal(38,0)")


def round_ratio(
    num: str | Column,
    den: str | Column,
    places: int,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """num / den rounded half away from zero to `places`, computed exactly.

    `num` and `den` are exact values (integers or decimals with the given
    scales). The quotient is formed in integer arithmetic,
    sign(n / d) * floor((2|n| 10^p + |d|) / (2|d|)), so no intermediate rounding can
    move a value across a rounding boundary. Returns DECIMAL(38, places), NULL
    when den is 0 or NULL.
    """
    n = _as_integer_units(_c(num), num_scale)
    d = _as_integer_units(_c(den), den_scale)
    # Rescale both to the same unit: value = (n / 10^ns) / (d / 10^ds).
    if num_scale > den_scale:
        d = d * F.lit(10 ** (num_scale - den_scale)).cast("decimal(38,0)")
    elif den_scale > num_scale:
        n = n * F.lit(10 ** (den_scale - num_scale)).cast("decimal(38,0)")
    n = n.cast("decimal(38,0)")
    sign = (F.signum(n) * F.signum(d)).cast("decimal(38,0)")
    d = F.abs(d.cast("decimal(38,0)"))
    scaled = (F.abs(n) * F.lit(2 * 10**places)).cast("decimal(38,0)") + d
    two_d = (d * F.lit(2)).cast("decimal(38,0)")
    q = F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(
        _integral_divide(scaled, two_d) * sign
    )
    return (q.cast("decimal(38,0)") / F.lit(10**places)).cast(f"decimal(38,{places})")


def _integral_divide(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative DECIMAL(38,0) a and positive b.

    The decimal quotient is rounded to a few places, so its floor can be off by
    one; one comparison each way corrects it.
    """
    q0 = F.floor(a / b).cast("decimal(38,0)")
    too_big = F.when((q0 * b).cast("decimal(38,0)") > a, 1).otherwise(0)
    too_small = F.when(((q0 + F.lit(1)) * b).cast("decimal(38,0)") <= a, 1).otherwise(0)
    return (q0 - too_big + too_small).cast("decimal(38,0)")


def pct(count: str | Column, total: str | Column, places: int = 2) -> Column:
    """Share 100 x count / total, rounded half-up, as DOUBLE."""
    return round_ratio(_c(count) * F.lit(100), total, places).cast("double")


def mean_money(total: str | Column, count: str | Column, places: int = 2) -> Column:
    """Mean of a DECIMAL(x,2) sum over a row count, rounded exactly, DECIMAL(14,places)."""
    return round_ratio(total, count, places, num_scale=2).cast(f"decimal(14,{places})")


def mean_int(total: str | Column, count: str | Column, places: int = 1) -> Column:
    """Mean of an integer sum over a count, rounded exactly, as DOUBLE."""
    return round_ratio(total, count, places).cast("double")
