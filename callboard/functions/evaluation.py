"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however many filters reference them.

    Predicate pushdown through a projection copies the projected expression into the filter for
    each reference. Spark does not push a filter below the generator that produces its input.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
