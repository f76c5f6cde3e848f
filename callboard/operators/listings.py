"""Parse monthly listings into the ordered reference codes that each poll must process."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions.json_values import as_array, as_text, with_document
from callboard.functions.schedules import detail_endpoint, is_event
from callboard.schemas import ITEM_KEY, LISTING_KEY

HTTP_OK = 200

LISTING_BODY_SCHEMA = "struct<data: variant>"
LISTING_ENTRY_SCHEMA = "struct<reference_code: variant>"


def listing_failed() -> Column:
    """Return whether a listing response has a non-200 status, regardless of its body."""
    return F.col("status") != HTTP_OK


def is_listing_month(year: int, month: int) -> Column:
    """Return whether a row comes from the given month's listing, regardless of its own date."""
    return (F.col("listing_year") == year) & (F.col("listing_month") == month)


def listing_month_key() -> Column:
    """Format the requested listing month as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", "listing_year", "listing_month")


def item_position() -> Column:
    """Return the processing order sort key: run, month, shows before events, then item number."""
    events_last = is_event("schedule_type").alias("is_event")
    return F.struct("run_id", "listing_year", "listing_month", events_last, "item_no")


def with_codes(responses: DataFrame) -> DataFrame:
    """Replace each listing's body with ``readable`` and ``codes``.

    A listing is readable if the request succeeded and its ``data`` is an array or absent.
    ``codes`` has one value per array element, null where the element has no non-empty string code.
    """
    body = F.when(~listing_failed(), F.col("body"))
    data = F.col("document.data")
    parsed = with_document(responses, "document", body, LISTING_BODY_SCHEMA)
    return (
        parsed.withColumn("entries", as_array(data, LISTING_ENTRY_SCHEMA))
        .withColumn(
            "readable",
            F.isnotnull("document") & (data.isNull() | F.isnotnull("entries")),
        )
        .withColumn(
            "codes", F.transform("entries", lambda entry: as_text(entry.reference_code))
        )
        .drop("body", "document", "entries")
    )


def parse_listings(responses: DataFrame) -> DataFrame:
    """Deduplicate listing responses and parse them with :func:`with_codes`."""
    return with_codes(responses.dropDuplicates(LISTING_KEY))


def listed_items(listings: DataFrame) -> DataFrame:
    """Explode parsed listings into one row per code, with ``item_no`` and the detail ``endpoint``.

    Elements without a code are skipped, leaving gaps in ``item_no``. Codes are not normalized.
    """
    entries = listings.select(
        "*", F.posexplode_outer("codes").alias("item_no", "reference_code")
    )
    return (
        entries.filter(F.col("reference_code") != "")
        .withColumns(
            {
                "item_no": F.col("item_no") + 1,
                "endpoint": detail_endpoint("schedule_type"),
            }
        )
        .drop("codes", "readable", "status")
    )


def build_work_list(responses: DataFrame) -> DataFrame:
    """Return the listed items with ``run_order``, a gapless sequence number within each run.

    Offsets come from a running total of item counts over the run's preceding listings (two per
    polled month), which avoids shuffling the exploded items.
    """
    numbered_items = F.transform(
        "codes",
        lambda code, i: F.struct(
            (i + 1).alias("item_no"), code.alias("reference_code")
        ),
    )
    preceding_window = (
        Window.partitionBy("run_id")
        .orderBy("listing_year", "listing_month", is_event("schedule_type"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        parse_listings(responses)
        .withColumn(
            "items", F.filter(numbered_items, lambda item: item.reference_code != "")
        )
        .withColumn(
            "earlier", F.zeroifnull(F.sum(F.array_size("items")).over(preceding_window))
        )
        .select(
            *LISTING_KEY, "earlier", F.posexplode_outer("items").alias("place", "item")
        )
        .filter(F.isnotnull("item"))
        .select(
            *LISTING_KEY,
            "item.*",
            F.expr("int(earlier + place + 1)").alias("run_order")
        )
        .select(*ITEM_KEY, "reference_code", "run_order")
    )
