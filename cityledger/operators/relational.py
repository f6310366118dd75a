"""Relational helpers whose semantics go beyond a single DataFrame call."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cityledger.sources.files import require_columns


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``df`` to a record type by field name: same names, order and types.

    Fails when a field of ``schema`` is missing, instead of letting Spark fill
    it with nulls; extra columns are dropped and types are cast.
    """
    require_columns(df, schema.fieldNames(), "record")
    return df.to(schema)


def exclude_values(df: DataFrame, col: str, values: DataFrame, values_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` is not among ``values``; other duplicates stay.

    A left anti-join: unlike ``subtract`` it keeps repeated rows, and unlike
    ``exceptAll`` it removes every copy of an excluded value.
    """
    excluded = values.select(values[values_col or col].alias("__value")).distinct()
    return df.join(excluded, df[col] == excluded["__value"], "left_anti")
