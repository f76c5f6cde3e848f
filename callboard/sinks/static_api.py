"""The static API: ``schedules/YYYY-MM.json`` and ``members/members.json``.

Both are compact, ASCII-only JSON. The character sequence that separates two tuples or two
entries is escaped wherever it occurs inside a string. That changes no JSON value, and it lets
:mod:`callboard.sources.static_api` read one large file with many tasks.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.json_values import json_strings
from callboard.functions.rosters import join_ids
from callboard.sinks.documents import write_documents

# The layout of the published folder and files, which clients rely on.
SCHEDULES_FOLDER = "schedules"
MEMBERS_FOLDER = "members"
MEMBERS_FILE = "members.json"
EXTENSION = ".json"
MONTH_OPENING = '{"schedules":['
MONTH_CLOSING = "]}"

TUPLE_BOUNDARY = "]],["
_ESCAPED_TUPLE_BOUNDARY = r"]],\u005B"
ENTRY_BOUNDARY = ',"'
_ESCAPED_ENTRY_BOUNDARY = r'\u002C"'


def format_tuple_json() -> Column:
    """Format an export row as a JSON array: id, code, title, epoch seconds, flag and member ids."""
    string_fields = json_strings("reference_code", "title")
    fields = F.concat_ws(
        ",",
        "schedule_id",
        F.replace(string_fields, F.lit(TUPLE_BOUNDARY), F.lit(_ESCAPED_TUPLE_BOUNDARY)),
        "epoch_seconds",
        F.concat(F.lit('"'), "type_flag", F.lit('"')),
        F.concat(F.lit("["), join_ids("member_ids"), F.lit("]")),
    )
    return F.concat(F.lit("["), fields, F.lit("]"))


def write_months(
    rows: DataFrame, folder: str, even_if_empty: Collection[str] = ()
) -> list[str]:
    """Write export ``rows`` to one file per month, sorted by date and id, and return the months."""
    file_name = F.concat("month_key", F.lit(EXTENSION))
    written_files = write_documents(
        rows.withColumns({"file_name": file_name, "text": format_tuple_json()}),
        f"{folder}/{SCHEDULES_FOLDER}",
        order=["show_date", "schedule_id"],
        opening=MONTH_OPENING,
        closing=MONTH_CLOSING,
        even_if_empty=[month + EXTENSION for month in even_if_empty],
    )
    return [name.removesuffix(EXTENSION) for name in written_files]


def write_member_dictionary(members: DataFrame, folder: str) -> None:
    """Write a JSON object mapping member id to name, sorted by id. Null names become JSON null."""
    name = F.replace(
        json_strings("name"), F.lit(ENTRY_BOUNDARY), F.lit(_ESCAPED_ENTRY_BOUNDARY)
    )
    entry = F.concat(F.lit('"'), F.col("member_id").cast("string"), F.lit('":'), name)
    write_documents(
        members.select(
            "member_id", F.lit(MEMBERS_FILE).alias("file_name"), entry.alias("text")
        ),
        f"{folder}/{MEMBERS_FOLDER}",
        order=["member_id"],
        opening="{",
        closing="}",
        even_if_empty=[MEMBERS_FILE],
    )
