"""Join listed items to their details and classify them as accepted, rejected or out of scope."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.rosters import sorted_distinct_ids
from callboard.functions.schedules import is_accepted, is_rejected, validation_outcome
from callboard.operators.details import detail_failed, with_responses
from callboard.operators.listings import item_position, listed_items, listing_failed
from callboard.schemas import ITEM_KEY, LISTING_KEY

_PAYLOAD_COLUMNS = ["schedule_id", "code", "title", "date_text", "show_date", "members"]


def validate_items(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Join the items in parsed ``listings`` to decoded ``details`` and add an ``outcome``.

    Unmatched responses are ignored; items without a response are marked ``fetch_failed``.
    """
    return validate_joined_items(with_responses(listed_items(listings), details))


def validate_joined_items(items: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`validate_items`, for items already joined to their details. Keeps ``columns``."""
    payload_outcome = validation_outcome(
        lacks_title="NOT title_is_sound", has_bad_roster="NOT roster_is_sound"
    )
    outcome = (
        F.when(F.isnull("status") | detail_failed(), "fetch_failed")
        .when(~F.col("has_payload"), "bad_payload")
        .otherwise(payload_outcome)
    )
    return items.select(
        *ITEM_KEY,
        "reference_code",
        "status",
        outcome.alias("outcome"),
        *_PAYLOAD_COLUMNS,
        *columns,
    )


def accepted_items(validated_items: DataFrame) -> DataFrame:
    """Return the items to merge, with their ``position`` in processing order and ``member_ids``."""
    return validated_items.filter(is_accepted()).select(
        item_position().alias("position"),
        *ITEM_KEY,
        *_PAYLOAD_COLUMNS,
        sorted_distinct_ids("members.member_id").alias("member_ids"),
    )


def build_rejects(listings: DataFrame, validated_items: DataFrame) -> DataFrame:
    """Return every rejected item with its type, listed code and ``reason``.

    A listing that was fetched but cannot be parsed adds one ``bad_listing`` row with item number 0.
    """
    bad_listings = listings.filter(~listing_failed() & ~F.col("readable")).select(
        *LISTING_KEY,
        F.lit(0).alias("item_no"),
        F.lit(None).cast("string").alias("reference_code"),
        F.lit("bad_listing").alias("reason"),
    )
    return (
        validated_items.filter(is_rejected())
        .select(*ITEM_KEY, "reference_code", F.col("outcome").alias("reason"))
        .unionByName(bad_listings)
    )
