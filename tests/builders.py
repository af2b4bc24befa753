"""Small hand-made marketplace tables for tests; all values are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.sources.schemas import SCHEMAS
from mercato.sources.tables import Marketplace

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def frame(spark, name, rows):
    """A table with the full schema; each row is a dict of the columns it sets."""
    schema = SCHEMAS[name]
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(tuples, schema)


def market(spark, **tables):
    """A Marketplace with every table present; unnamed tables are empty."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return Marketplace.from_frames(spark, **frames)


def money(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))
