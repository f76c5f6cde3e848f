"""Decode the JSON detail responses for shows and events into a common typed schema."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.dates import parse_instant
from callboard.functions.json_values import (
    as_array,
    as_boolean,
    as_integer,
    as_text,
    is_integer,
    is_text_or_null,
    with_document,
)
from callboard.functions.schedules import EVENT_ENDPOINT
from callboard.operators.skew import choose_fixed_partition_count, estimate_task_count
from callboard.schemas import CAST, DETAIL_KEY

MIN_HTTP_ERROR_STATUS = 400
HTTP_THROTTLED = 429

DEFAULT_ROSTER_FIELD = "members"

# Approximate limit on response bodies per task, since deduplication has to sort them.
BODIES_PER_TASK = 50_000

# Payload and cast entry schemas, using the upstream field names.
PAYLOAD_SCHEMA = (
    "struct<event_id: variant, theater_show_id: variant, code: variant, title: variant, "
    "date: variant, is_in_theater: variant, `{roster_field}`: variant>"
)
CAST_ENTRY_SCHEMA = "struct<member_id: variant, name: variant, type: variant>"
TYPED_CAST_ENTRY_SCHEMA = "struct<member_id: bigint, name: string, type: string>"


def detail_failed() -> Column:
    """Return whether a detail response has an HTTP error status, regardless of its body."""
    return F.col("status") >= MIN_HTTP_ERROR_STATUS


def is_throttled() -> Column:
    """Return whether the request was rate limited upstream."""
    return F.col("status") == HTTP_THROTTLED


def with_payload(responses: DataFrame, schema: str) -> DataFrame:
    """Replace ``body`` with ``payload``: its ``data`` object parsed as ``schema``, or null."""
    body = F.when(~detail_failed(), F.col("body"))
    parsed = with_document(responses, "payload", body, f"struct<data: {schema}>")
    return parsed.withColumn("payload", F.col("payload.data")).drop("body")


def decode_and_deduplicate(
    responses: DataFrame, decode: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Decode responses before deduplicating them, so that raw bodies are not shuffled.

    ``decode`` must be a row-wise transformation that preserves the key.
    """
    return decode(responses).dropDuplicates(DETAIL_KEY)


def with_responses(items: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join items to deduplicated ``responses`` on the detail key."""
    # Deduplication has already partitioned and sorted the responses by the join key.
    return items.join(responses.hint("merge"), DETAIL_KEY, "left")


def decode_details(
    responses: DataFrame,
    roster_field: str = DEFAULT_ROSTER_FIELD,
    *,
    kept_in_full: bool = False,
    for_items: DataFrame | None = None,
) -> DataFrame:
    """Decode responses into deduplicated, typed rows. Fields of the wrong JSON type become null.

    The cause of a null is recorded in ``has_payload``, ``has_title``, ``title_is_sound``,
    ``roster_state`` (``absent``, ``json_null``, ``array`` or ``other``) and ``roster_is_sound``.
    ``members`` holds the entries under ``roster_field``, converted on a best-effort basis.

    Set ``kept_in_full`` when all decoded columns are retained. Such rows are larger than the raw
    bodies, so the bodies are shuffled instead.

    Passing ``for_items`` implies ``kept_in_full`` and returns one row per item, including the
    item's columns. ``status`` is null for unmatched items, and unmatched responses are not decoded.
    """
    columns = DETAIL_KEY if for_items is None else for_items.columns
    schema = PAYLOAD_SCHEMA.format(roster_field=roster_field)
    entries = as_array(F.col("payload")[roster_field], CAST_ENTRY_SCHEMA)

    def decode(df: DataFrame) -> DataFrame:
        return (
            with_payload(df, schema)
            .withColumns(
                {"entries": entries, "date_text": as_text(F.col("payload.date"))}
            )
            .select(*columns, "status", *_typed_fields(roster_field))
        )

    if kept_in_full or for_items is not None:
        # Spark would size these tasks by compressed bytes, a poor estimate of decoding cost.
        num_partitions = max(
            choose_fixed_partition_count(responses),
            estimate_task_count(responses, BODIES_PER_TASK),
        )
        bodies = responses.repartition(num_partitions, *DETAIL_KEY).dropDuplicates(
            DETAIL_KEY
        )
        if for_items is not None:
            bodies = with_responses(
                for_items, bodies.select(*DETAIL_KEY, "status", "body")
            )
        return decode(bodies)
    return decode_and_deduplicate(responses, decode)


@cache
def _typed_fields(roster_field: str) -> tuple[Column, ...]:
    """Build the typed column expressions, cached because every micro-batch reuses them."""
    payload = F.col("payload")
    roster = payload[roster_field]
    is_event = F.col("endpoint") == EVENT_ENDPOINT
    schedule_id = F.when(is_event, payload.event_id).otherwise(payload.theater_show_id)
    roster_state = (
        F.when(roster.isNull(), "absent")
        .when(F.is_variant_null(roster), "json_null")
        .when(F.isnotnull("entries"), "array")
        .otherwise("other")
    )
    entries_are_valid = F.forall("entries", _is_valid_entry).eqNullSafe(True)
    return (
        payload.isNotNull().alias("has_payload"),
        as_integer(schedule_id).alias("schedule_id"),
        as_text(payload.code).alias("code"),
        as_text(payload.title).alias("title"),
        payload.title.isNotNull().alias("has_title"),
        is_text_or_null(payload.title).alias("title_is_sound"),
        F.col("date_text"),
        parse_instant("date_text").alias("show_date"),
        as_boolean(payload.is_in_theater).alias("is_in_theater"),
        roster_state.alias("roster_state"),
        (roster.isNull() | entries_are_valid).alias("roster_is_sound"),
        F.when(roster.isNull(), 0)
        .otherwise(F.array_size("entries"))
        .alias("entry_count"),
        as_array(roster, TYPED_CAST_ENTRY_SCHEMA).cast(CAST).alias("members"),
    )


def _is_valid_entry(entry: Column) -> Column:
    has_id = is_integer(entry["member_id"])
    return has_id & is_text_or_null(entry["name"]) & is_text_or_null(entry["type"])
