"""Strict JSON parsing that distinguishes missing keys, null values and type mismatches.

``from_json`` turns all three into SQL null, which would let a malformed cast list clear a roster.
Documents are therefore parsed into declared structs with variant leaf fields: a missing key is
SQL null, and any other value keeps its JSON type until one of the accessors below is applied.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.evaluation import with_columns_once

# Parsers stop after the first value. To detect trailing content, wrap the input in an array that
# ends with a sentinel object, which must parse as the second element. The sentinel key is random
# so that the input cannot forge it.
_SENTINEL_KEY = f"end_{uuid4().hex}"
_SENTINEL_SUFFIX = f',{{"{_SENTINEL_KEY}":[]}}]'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_document(rows: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Add a column with ``text`` parsed as ``schema``; null unless it is exactly one JSON object.

    Fields that do not match their declared type are null. Intended for response bodies: the
    input is parsed into a single variant, which is limited to 128 MiB.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(_SENTINEL_SUFFIX)))
    parsed = with_columns_once(
        rows, **{name: as_array(wrapped, _with_sentinel_key(schema))}
    )
    return _unwrap_parsed_json(parsed, name, F.col(name))


def with_file_document(
    rows: DataFrame, name: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` into a column; null unless it is exactly one JSON object matching ``schema``.

    Only leaf fields become variants, so the input is limited only by the maximum row size. Maps
    retain all entries for duplicate keys.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(_SENTINEL_SUFFIX + "}")
    )
    wrapper_schema = (
        f"{_SENTINEL_KEY} array<{_with_sentinel_key(schema)}>, corrupt string"
    )
    parsed = F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)
    elements = F.when(F.col(name)["corrupt"].isNull(), F.col(name)[_SENTINEL_KEY])
    return _unwrap_parsed_json(
        with_columns_once(rows, **{name: parsed}), name, elements
    )


def as_array(value: Column, element_type: str = "variant") -> Column:
    """Return a JSON array as an array of ``element_type``, or null for any other value."""
    return F.try_variant_get(value, "$", f"array<{element_type}>")


def as_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return _cast_if_type(value, "BIGINT")


def as_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return _cast_if_type(value, "STRING")


def as_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return _cast_if_type(value, "BOOLEAN")


def is_integer(value: Column) -> Column:
    """Check that a key is present and holds an integer of at most 64 bits. Never returns null."""
    return F.schema_of_variant(value).eqNullSafe("BIGINT")


def is_text_or_null(value: Column) -> Column:
    """Check that a key is present and holds a string or JSON null. Never returns null."""
    return value.isNotNull() & F.schema_of_variant(value).isin("STRING", "VOID")


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``json_null``."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return (
        F.when(type_name.isin("string", "boolean", "array", "object"), type_name)
        .when(type_name == "void", "json_null")
        .when(type_name.isNotNull(), "number")
    )


def json_strings(*columns: Column | str) -> Column:
    """Serialize columns as comma-separated, ASCII-only JSON strings; nulls become ``null``."""
    json_array = F.to_json(
        F.array(*columns), {"writeNonAsciiCharacterAsCodePoint": "true"}
    )
    return F.btrim(json_array, F.lit("[]"))


def _with_sentinel_key(schema: str) -> str:
    is_struct = schema.startswith("struct<")
    return (
        schema.replace("<", f"<{_SENTINEL_KEY}: array<int>, ", 1)
        if is_struct
        else schema
    )


def _unwrap_parsed_json(rows: DataFrame, name: str, elements: Column) -> DataFrame:
    # Use the last value of a duplicate key, as most clients do. This can only be set per session.
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return rows.withColumn(
        name, F.when(F.get(elements, 1)[_SENTINEL_KEY].isNotNull(), F.get(elements, 0))
    )


def _cast_if_type(value: Column, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == sql_type, value.try_cast(sql_type))
