"""JDBC reader for the stored tables of an existing deployment."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callboard.sources.tables import SCHEMAS
from callboard.state import State


def read_database_state(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    source_columns: Mapping[str, str] | None = None,
    num_partitions: int = 8,
) -> State:
    """Read ``shows``, ``members`` and ``show_members``, each in ``num_partitions`` id ranges.

    ``source_columns`` maps column names to their database names where they differ. The tables
    are not read in a single transaction, so they should not be written to during the read.
    """
    properties, source_columns = dict(properties or {}), source_columns or {}

    def read_table(table: str) -> DataFrame:
        schema = StructType.fromDDL(SCHEMAS[table])
        target_fields = {
            source_columns.get(field.name, field.name): field for field in schema
        }
        key = next(iter(target_fields))
        bounds_query = (
            f"(SELECT min({key}) AS low, max({key}) AS high FROM {table}) bounds"
        )
        low, high = spark.read.jdbc(url, bounds_query, properties=properties).first()
        df = spark.read.jdbc(
            url, table, key, low or 0, high or 0, num_partitions, None, properties
        )
        return df.select(
            *(
                F.col(name).cast(f.dataType).alias(f.name)
                for name, f in target_fields.items()
            )
        )

    return State(read_table("shows"), read_table("members"), read_table("show_members"))
