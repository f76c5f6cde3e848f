"""Small corpora and helpers for testing the corpus operators. All text here is synthetic."""

import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from callboard.llm.tables import SCHEMAS
from callboard.llm.vocabulary import TOKENIZER_DIR_ENV_VAR

needs_tokenizers = pytest.mark.skipif(
    TOKENIZER_DIR_ENV_VAR not in os.environ,
    reason=f"{TOKENIZER_DIR_ENV_VAR} names no vocabulary files",
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "12 345 ... !!!",
    "\n\nline\r\nline\r\n\nline\n",
    "no break em\x1cfield\x85next line",
    "É é İ ß 😀 é 中文 \x00 end",
    "a a a a a a a a a a a a",
]


def generate_text(seed: int, num_words: int, line_words: int = 12) -> str:
    """Generate seed-specific text from synthetic words interleaved with English stop words."""
    rng = random.Random(seed)
    syllables = ["ba", "ko", "ri", "tu", "men", "sal", "vi", "dor", "ne", "pla"]
    words = [
        (
            rng.choice(["the", "of", "and"])
            if i % 4 == 3
            else "".join(rng.choices(syllables, k=3))
        )
        for i in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, num_words, line_words)
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return spark.createDataFrame(
        _make_documents_table(rows), SCHEMAS["documents"]
    ).repartition(3)


def write_documents_folder(folder, rows: list[tuple]) -> str:
    pq.write_table(_make_documents_table(rows), folder / "documents.parquet")
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus others that may collide or need quoting."""
    extra_columns = [*names, "row", "doc", "shard", "x", "a.b", "with space"]
    return df.selectExpr("*", *(f"'theirs' AS `{name}`" for name in extra_columns))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def remove_spans(text: str, spans: list) -> str:
    removed_offsets = {i for start, end in spans for i in range(start, end)}
    return "".join(char for i, char in enumerate(text) if i not in removed_offsets)


def _make_documents_table(rows: list[tuple]) -> pa.Table:
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    string, int64 = pa.string(), pa.int64()
    schema = pa.schema(
        dict(doc_id=int64, text=string, lang=string, source=string, n_chars=int64)
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in full_rows], schema
    )
