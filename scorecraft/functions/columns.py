"""Small column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values pass unchanged."""
    return F.when(~F.isnan(c), c)


def nan_free(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, keeping column order and types."""
    return df.select(
        *[
            nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def as_double_or_null(c: Column) -> Column:
    """Cast to double and turn NaN into null."""
    return nan_to_null(c.cast("double"))


def safe_log_ratio(num: Column, den: Column) -> Column:
    """ln(num / den), null when either side is not positive."""
    return F.when((num > 0) & (den > 0), F.log(num / den))


def utc_date(ts: str) -> Column:
    """Calendar day of a timestamp column in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
