"""Helpers for building small input tables and comparing results. All data is synthetic."""

import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from callboard.plans.sql import build_expected_sql
from callboard.schemas import CAST
from callboard.sources.tables import SCHEMAS

ABSENT = object()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "cast": pa.list_(
        pa.struct(
            {"member_id": pa.int64(), "name": pa.string(), "member_type": pa.string()}
        )
    ),
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string, interpreting it as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


DEFAULT_FETCHED_AT = parse_utc("2025-03-01T06:00")
SHOW_DATE = parse_utc("2025-03-05T17:00")
SHOW_DATE_TEXT = "2025-03-05T17:00:00.000Z"


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        fields = (field.split() for field in schema.replace(CAST, "cast").split(", "))
        arrow_schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in fields}
        )
        table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows.get(name, [])], arrow_schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def show(schedule_id, title="Gala", date=SHOW_DATE, kind="SHOW", code=ABSENT) -> tuple:
    return schedule_id, f"C{schedule_id}" if code is ABSENT else code, title, date, kind


def make_member(member_id) -> tuple:
    return member_id, f"M{member_id}", "CORE"


def links(schedule_id, *member_ids) -> list[tuple]:
    return [(schedule_id, member_id) for member_id in member_ids]


def make_listing(
    run_id,
    *codes,
    kind="SHOW",
    month=3,
    status=200,
    body=ABSENT,
    fetched=DEFAULT_FETCHED_AT,
) -> tuple:
    if body is ABSENT:
        body = json.dumps({"data": [{"reference_code": code} for code in codes]})
    return run_id, 2025, month, kind, 1, fetched, status, body


def make_detail(
    run_id,
    schedule_id,
    *member_ids,
    kind="SHOW",
    status=200,
    fetched=DEFAULT_FETCHED_AT,
    **overrides,
) -> tuple:
    """Build the detail response for ``C<id>``; ``overrides`` set payload keys (ABSENT omits a key)."""
    kind_fields = {"theater_show_id": schedule_id}
    if kind == "EVENT":
        kind_fields = {"event_id": schedule_id, "is_in_theater": True}
    members = [{"member_id": m, "name": f"M{m}", "type": "CORE"} for m in member_ids]
    code = f"C{schedule_id}"
    defaults = {
        "code": code,
        "title": "Gala",
        "date": SHOW_DATE_TEXT,
        "members": members,
    }
    body = json.dumps({"data": drop_absent_fields(kind_fields | defaults | overrides)})
    return (
        run_id,
        "events" if kind == "EVENT" else "theater-shows",
        code,
        fetched,
        status,
        body,
    )


def record(
    record_id, schedule_id, *member_ids, title="Gala", date=SHOW_DATE_TEXT, code="C"
) -> tuple:
    members = [make_member(member_id) for member_id in member_ids]
    return (
        record_id,
        1,
        DEFAULT_FETCHED_AT,
        "SHOW",
        None,
        schedule_id,
        code,
        title,
        date,
        None,
        members,
    )


def drop_absent_fields(fields: dict) -> dict:
    return {key: value for key, value in fields.items() if value is not ABSENT}


def collect_rows(df: DataFrame) -> Counter:
    """Collect a DataFrame as a multiset of tuples, with UTC timestamps and rounded floats."""
    return Counter(
        _normalize_row(row, lambda t: t.astimezone(UTC)) for row in df.collect()
    )


def multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def run_sql_query(name: str, folder: str) -> tuple[list[str], Counter]:
    """Run a query's reference SQL on ``folder`` in DuckDB and return its columns and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        result = connection.sql(build_expected_sql(name))
        rows = (
            _normalize_row(row, lambda t: t.replace(tzinfo=UTC))
            for row in result.fetchall()
        )
        return result.columns, Counter(rows)


def _normalize_row(row, to_utc) -> tuple:
    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        if isinstance(value, list | tuple):
            return tuple(map(normalize, value))
        return to_utc(value) if isinstance(value, datetime) else value

    return normalize(row)
