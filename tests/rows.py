"""Small hand-built source tables for tests.

``table(spark, name, rows)`` makes a DataFrame with the declared schema of a source
table; each row is a dict and columns left out are NULL.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, LongType, TimestampNTZType

from branchwise.sources.schemas import SOURCE_SCHEMAS
from branchwise.sources.tables import Tables


def _value(kind, v):
    if v is None:
        return None
    if isinstance(kind, DecimalType):
        return Decimal(str(v))
    if isinstance(kind, LongType):
        return int(v)
    if isinstance(kind, TimestampNTZType) and isinstance(v, str):
        return datetime.fromisoformat(v)
    return v


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    data = [tuple(_value(f.dataType, r.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **named: list[dict]) -> Tables:
    """A ``Tables`` holding the given hand-built tables and empty ones for the rest."""
    frames = {name: table(spark, name, named.get(name, [])) for name in SOURCE_SCHEMAS}
    return Tables(spark, frames=frames)
