"""Binding a frame to a declared table schema, as an insert would."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from bolsaflow.functions.dates import utc_date


def cast_column(c: Column, source: DataType, target: DataType, name: str) -> Column:
    """``c`` converted from ``source`` to ``target``: timestamps become their
    UTC day, fractional numbers are rounded (not truncated) into integers, and
    text that does not convert fails the job."""
    if source == target:
        return c
    if isinstance(target, DateType) and isinstance(source, TimestampType):
        return utc_date(c)
    if isinstance(target, IntegralType) and isinstance(source, (DoubleType, FloatType, DecimalType)):
        return F.round(c).cast(target)
    converted = c.try_cast(target)
    if isinstance(source, StringType):
        message = F.concat(F.lit(f"cannot read {name} as {target.simpleString()}: '"), c, F.lit("'"))
        return F.when(c.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(converted)
    return c.cast(target)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema``, bound by name and converted to its types; a
    missing column fails, extra columns are dropped."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the table: {', '.join(missing)}")
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[cast_column(F.col(f.name), types[f.name], f.dataType, f.name).alias(f.name)
                       for f in schema.fields])
