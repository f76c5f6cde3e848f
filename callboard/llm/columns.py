"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression in a higher-order function's lambda per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column, data_type: str = "bigint") -> Column:
    """Return the sum of an array."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums in O(n log n). Appending to an array would be O(n^2)."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, i: F.coalesce(x + F.get(sums, i - offset), x)
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.size(values) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, add_shifted)

    return let(numbers, scan)


def document_key() -> Column:
    """Build the key that identifies and orders documents: id (nulls last), then text hash.

    Rows are the same document only if both id and text match; a shared or null id is not enough.
    """
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    # Every field is nullable when read back from Parquet. Even a nullability mismatch would add a
    # cast to the join key and reshuffle rows that are already partitioned by it.
    return key.cast("struct<anonymous: boolean, doc_id: bigint, text_hash: bigint>")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the key as ``doc`` and all columns as a ``row`` struct, avoiding join name clashes."""
    return docs.select(document_key().alias("doc"), F.struct("*").alias("row"))


def with_struct_fields(
    df: DataFrame, struct_col: Column, *, packed_in: str | None = None
) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any with the same names.

    The struct is evaluated once per row because it is emitted by a single-row generator, which
    blocks filter pushdown. If ``packed_in`` is given, that struct's fields are the base columns.
    """
    return with_exploded_fields(df, F.array(struct_col), packed_in=packed_in)


def with_exploded_fields(
    df: DataFrame, structs: Column, *, packed_in: str | None = None
) -> DataFrame:
    """Like ``with_struct_fields``, but emit one row per element of an array of structs."""
    new_cols = df.select(structs).schema[0].dataType.elementType.names
    if packed_in is None:
        col_refs = {name: "`" + name.replace("`", "``") + "`" for name in df.columns}
    else:
        field_names = df.schema[packed_in].dataType.names
        col_refs = {name: f"{packed_in}_{i}" for i, name in enumerate(field_names)}
        df = df.withColumns(
            {alias: F.col(packed_in)[name] for name, alias in col_refs.items()}
        )
    retained_cols = [
        name for name in col_refs if name.lower() not in map(str.lower, new_cols)
    ]
    return df.select(*map(col_refs.get, retained_cols), F.inline(structs)).toDF(
        *retained_cols, *new_cols
    )
