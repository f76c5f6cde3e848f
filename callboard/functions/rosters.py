"""Rosters as sets of member ids, stored in sorted arrays so that ``==`` tests set equality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ids_or_empty(ids: Column | str) -> Column:
    """Replace a null id array with an empty array."""
    return F.coalesce(ids, F.array().cast("array<bigint>"))


def sorted_distinct_ids(ids: Column | str) -> Column:
    """Return the distinct ids in ascending order, or an empty array for null input."""
    return F.sort_array(F.array_distinct(ids_or_empty(ids)))


def join_ids(ids: Column | str, separator: str = ",") -> Column:
    """Concatenate the ids in array order, returning ``''`` for an empty or null array."""
    return F.concat_ws(separator, ids_or_empty(ids).cast("array<string>"))


def with_ids_as_text(df: DataFrame) -> DataFrame:
    """Convert ``member_ids`` to a comma-separated string for consumers without array support."""
    return df.withColumn("member_ids", join_ids("member_ids"))
